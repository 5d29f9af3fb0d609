"""Apply a change data capture (CDC) log to tables using an aggregation instead of a loop.

Each change becomes a *version* of its row: the key, the values, `is_deleted`, and the `position` of the change in
commit order. Rows from the initial snapshot have a null position, which sorts first. A row's current state is its
latest version, unless that is a delete or precedes a truncate. Duplicate or out-of-order changes do not affect the
result, so the same logic works for batch replay and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small
from fleetlake.operators.ranking import first_per_group


def latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_group(versions, keys, [F.desc("position")])


def live_rows(latest: DataFrame, truncates: DataFrame, table_col: str) -> DataFrame:
    """Return the latest versions that are neither deleted nor older than a truncate (`table_col`, `position`)."""
    latest_truncates = broadcast_if_small(
        truncates.groupBy(table_col).agg(F.max("position").alias("emptied_at"))
    )
    return (
        latest.join(latest_truncates, table_col, "left")
        .filter("NOT is_deleted AND (emptied_at IS NULL OR position > emptied_at)")
        .drop("emptied_at")
    )
