"""Upserts into a large keyed table that rewrite only the affected partitions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import bisect_right
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import materialize

ROWS_PER_RANGE = 1_000_000
INITIAL_RANGES = 4

_MIN_ID = -(2**63)


class UpsertTable:
    """A stored table range-partitioned on an integer `key`, with `first_id` as each partition's inclusive lower bound.

    Boundaries follow the actual key distribution, even for sparse keys. Oversized ranges are split on their next write.
    """

    def __init__(self, root: SharedPath, key: str) -> None:
        self.table = StoredTable(root, partition_by=["first_id"], sort_by=[key])
        self.key = key

    def read(self) -> DataFrame:
        return self.table.read().drop("first_id")

    def with_unseen(self, rows: DataFrame) -> DataFrame:
        """Return a job's initial state: stored rows plus input rows with new keys. `is_changed` flags the latter."""
        incoming = rows.withColumn("is_changed", F.lit(True))
        if not self.table.folders:
            return incoming
        existing = self.read().withColumn("is_changed", F.lit(False))
        return existing.unionByName(incoming.join(existing, self.key, "left_anti"))

    def _range_among(self, lower_bounds: Iterable[int]) -> Column:
        sorted_bounds = sorted({_MIN_ID, *lower_bounds})
        bounds_array = F.from_json(F.lit(json.dumps(sorted_bounds)), "array<bigint>")
        return F.get(
            bounds_array,
            bisect_right(bounds_array, F.col(self.key), len(sorted_bounds)) - 1,
        )

    def save(self, rows: DataFrame) -> None:
        """Upsert the rows flagged `is_changed` by key. Partitions without changed rows are not rewritten."""
        output_df = materialize(rows.filter("is_changed").drop("is_changed"))
        range_start = self._range_among(
            int(partition.removeprefix("first_id="))
            for partition in self.table.partitions
        )
        affected_ranges = output_df.agg(F.collect_set(range_start)).first()[0]
        if self.table.exists() and not affected_ranges:
            return
        is_affected = {
            f"first_id={first_id}" for first_id in affected_ranges
        }.__contains__
        min_ranges = INITIAL_RANGES
        if self.table.folders:
            unchanged_df = (
                self.table.read(is_affected)
                .drop("first_id")
                .join(output_df, self.key, "left_anti")
            )
            output_df = output_df.unionByName(unchanged_df)
            min_ranges = 1
        num_ranges = max(output_df.count() // ROWS_PER_RANGE, min_ranges)
        splits = []
        if num_ranges > 2 * len(affected_ranges) > 0:
            quantiles = [i / num_ranges for i in range(1, num_ranges)]
            splits = output_df.agg(
                F.percentile_approx(self.key, quantiles, 100 * num_ranges)
            ).first()[0]
        self.table.replace(
            output_df.withColumn(
                "first_id", self._range_among([*affected_ranges, *splits])
            ),
            is_affected,
        )
