"""Stored tables that support streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small, fits_broadcast
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import (
    MAX_WRITES_PER_PARTITION,
    PartitionFilter,
    StoredTable,
    every_partition,
)


class UpsertTable(StoredTable):
    """A merge-on-read table that keeps the row with the highest `order` values for each key.

    A merge only appends the deduplicated batch as a delta, so its cost scales with the batch rather than the table.
    Reads deduplicate only the keys upserted since the first write (the base); other base rows are not shuffled. Keys
    must not be null.
    """

    def __init__(
        self, root: SharedPath, key: Sequence[str], order: Sequence[str]
    ) -> None:
        super().__init__(root)
        self.key, self.order = key, order

    def _settled(self, df: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(*self.key).orderBy(*map(F.desc, self.order))
        return (
            df.withColumn("_place", F.row_number().over(dedup_window))
            .filter("_place = 1")
            .drop("_place")
        )

    def merge(self, df: DataFrame) -> None:
        self.append(self._settled(df))

    def read(self, partition_filter: PartitionFilter = every_partition) -> DataFrame:
        if len(self.folders) <= 1:
            return super().read(partition_filter)
        base = self._scan(self.folders[:1], self.schema)
        deltas = self._scan(self.folders[1:], self.schema)
        delta_keys = broadcast_if_small(deltas.select(*self.key))
        unmatched, matched = (
            base.join(delta_keys, list(self.key), how)[base.columns]
            for how in ("left_anti", "left_semi")
        )
        return unmatched.union(self._settled(matched.union(deltas)))

    def compact(self, max_writes: int = MAX_WRITES_PER_PARTITION) -> None:
        """Compact the deltas into one, or merge them into the base once their key set is too large to broadcast."""
        if len(self.folders) > max_writes:
            compacted_delta = self._settled(self._scan(self.folders[1:], self.schema))
            if fits_broadcast(compacted_delta.select(*self.key)):
                self._commit(
                    [self.folders[0], *self._write(compacted_delta)], self.schema
                )
            else:
                self.replace(self.read())
