"""Small inputs with hand-computed results, covering the boundary values, ties and nulls that each job must handle.

Expected results are independent of the reference SQL, so they also catch bugs shared by a job and its SQL. All data in
this package is synthetic, including the log lines and the password hash prefixes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from tests.awkward import START

Tables = dict[str, list[dict]]


@dataclass(frozen=True)
class Example:
    """A job's input `tables` and `expected` rows for the space-separated `columns`. Unlisted tables are empty."""

    job: str
    tables: Tables
    columns: str
    expected: Sequence[tuple]


def rows(columns: str, *values: tuple, **constants: object) -> list[dict]:
    """Build one row dict per tuple, keyed by the space-separated `columns`, with `constants` added to every row."""
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in values]


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `START` (2025-03-29 23:00)."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)
