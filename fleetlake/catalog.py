"""Job registry and the reference SQL that defines each job's expected output."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("fleetlake.plans", "fleetlake.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a `(spark, data_dir, **options)` function as a job, which also exposes it as a CLI subcommand."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Jobs with approximate or open-ended results do not."""
    return name in _find_sql_files()


def load_reference_sql(name: str) -> str:
    """Load the single-node DuckDB query that defines a job's output with default options.

    An `{{other}}` placeholder expands to the contents of `other.sql`, so shared definitions are written only once.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_reference_sql(match.group(1)), sql
    )
