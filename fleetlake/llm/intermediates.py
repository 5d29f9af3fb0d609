"""Lifecycle of the corpus-sized intermediate tables that back an operator's lazy result.

An operator cannot know when its result is no longer needed, so by default these tables stay in the shared folder.
Callers that do know can wrap the work in `released_afterwards` to clean them up.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import Scratch, output_folder

_current_scratch: ContextVar[Scratch | None] = ContextVar("owner", default=None)


def intermediate_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a new folder for an intermediate table."""
    scratch = _current_scratch.get()
    return scratch.new_folder() if scratch else output_folder(spark, None, purpose)


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit. Results that depend on them must be written first."""
    with Scratch(spark, "intermediates") as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)
