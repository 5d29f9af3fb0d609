"""Utilities for writing streams to stored tables in micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.times import HOUR, floor_time
from fleetlake.operators.ranking import first_per_group
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import (
    BYTES_PER_LANE,
    MAX_WRITES_PER_PARTITION,
    StoredTable,
)
from fleetlake.sources.tables import literal_table, stream_table
from fleetlake.sources.timed import ALL_TIME, Span, TimePartitionedTable
from fleetlake.sources.workspace import estimated_bytes, shuffle_partitions


@dataclass(frozen=True)
class StreamOptions:
    """Trigger interval and batch size for a stream. By default, all new files are processed once, in a single batch."""

    every_seconds: float | None = None
    files_per_batch: int | None = None

    def follow(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        return stream_table(spark, data_dir, table, self.files_per_batch)


SINGLE_PASS = StreamOptions()


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return literal_table(stream.sparkSession, [], stream.schema)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: SharedPath,
    pace: StreamOptions,
    tables: Sequence[StoredTable],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its id, checkpointing under `folder`.

    The last batch may be replayed after a restart, so `process_batch` must be idempotent. The `tables` it writes are
    cleaned up and compacted between batches.
    """

    def compact_and_process(batch: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.release_superseded()
            table.compact()
        process_batch(batch, batch_id)

    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(compact_and_process).option(
        "checkpointLocation", str(folder / "progress")
    )
    writer.outputMode(output_mode).trigger(**trigger).start().awaitTermination()


class Journal(TimePartitionedTable):
    """A deduplicated log of a stream's rows, stored under `<folder>/journal`.

    Results are recomputed from the journal for the time range each batch affects, so out-of-order data and replayed
    batches do not change them.
    """

    def __init__(
        self,
        stream: DataFrame,
        time: str,
        key: Sequence[str],
        folder: SharedPath,
        pace: StreamOptions,
    ) -> None:
        super().__init__(folder / "journal", time)
        self.stream = stream
        self.key = key
        self.folder = folder
        self.pace = pace
        self._series: list[str] = []

    def written_by_series(self) -> "Journal":
        """Repartition writes by hour and series. The key must consist of the series columns and the time column.

        This co-locates duplicates, so deduplication needs no extra shuffle. Files are sorted by hour, series and time,
        so adjacent rows are similar and compress well when a reader shuffles them by series.
        """
        self._series = [column for column in self.key if column != self.time]
        # `_distribute` already returns the rows in their final sort order.
        self.sort_by = []
        return self

    def _distribute(self, df: DataFrame) -> DataFrame:
        if not self._series:
            return super()._distribute(df)
        # Sorting uses up to twice the memory of hashing, so target half the usual partition size.
        num_partitions = min(
            1 + estimated_bytes(df) // BYTES_PER_LANE,
            2 * shuffle_partitions(df.sparkSession),
        )
        df = df.select(floor_time(self.time, HOUR).alias("_hour"), "*")
        # Hashing makes every task write a file per time partition. Range partitioning avoids that but adds a sampling pass.
        repartition = (
            df.repartition
            if num_partitions <= MAX_WRITES_PER_PARTITION
            else df.repartitionByRange
        )
        # Put the file sort columns first so that deduplication and the write share one sort.
        dedup_columns = list(
            dict.fromkeys(
                [*self.partition_by, "_hour", *self._series, self.time, *df.columns]
            )
        )
        return first_per_group(
            repartition(num_partitions, "_hour", *self._series),
            dedup_columns,
            [self.time],
        ).drop("_hour")

    def feed(
        self,
        targets: Sequence[StoredTable],
        refresh: Callable[[Span], None],
        per: str | None = None,
    ) -> None:
        """Run the stream, appending each batch to the journal and calling `refresh` with its span to update `targets`.

        Set `per` to a column whose values can be recomputed independently. The span then covers only the values in the
        batch, each starting at its own earliest timestamp.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if span := self.span_to_update(batch, per):
                self.add_unseen(
                    batch if self._series else batch.distinct(), self.key, span
                )
                refresh(span)

        run_stream(self.stream, process_batch, self.folder, self.pace, [self, *targets])
        if not all(table.exists() for table in targets):
            self.create(self.stream)
            refresh(ALL_TIME)

    def maintain(
        self,
        target: TimePartitionedTable,
        transform: Callable[[DataFrame], DataFrame],
        lookback: timedelta = timedelta(),
    ) -> DataFrame:
        """Incrementally maintain `target` as the result of applying `transform` to the whole journal.

        An output row may depend only on input within the preceding `lookback`. If `target` is bucketed, the bucket
        column's values must be independent of each other, as only those in the batch are recomputed.
        """

        def refresh(span: Span) -> None:
            affected_span = span.widened(after=lookback)
            target.replace_span(
                transform(self.during(affected_span.widened(before=lookback))),
                affected_span,
            )

        self.feed([target], refresh, per=target.bucket_by)
        return target.during()
