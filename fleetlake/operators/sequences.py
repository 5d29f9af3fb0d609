"""Window functions for keys of any size.

A plain window gives all rows of a key to one task. Here a key is cut into chunks along its order, each chunk is
windowed by itself, and the little that a chunk must know of its past reaches it in one of two ways:

* `ChunkedSequence` condenses each chunk to one row and runs a second window over those. It looks back without limit.
* `with_lookback` copies the last minutes of each chunk into the next. It looks back a fixed time and needs no join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.functions.times import HOUR, floor_time, interval
from fleetlake.operators.joins import broadcast_if_fits
from fleetlake.operators.ranking import number_rows
from fleetlake.sources.workspace import is_evidently_small, materialize

# A chunk is at least this many times as long as its lookback, which bounds the share of copied rows.
CHUNKS_PER_LOOKBACK = 4
# A chunk of time with more rows than this is a burst, and is cut into pieces of this many.
BURST_ROWS = 500_000


def _last_non_null(value: str) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class ChunkedSequence:
    """The rows of each key in ascending `order`, which must be unique within the key.

    `keys` are never null, and `chunk` never decreases along the order: the hour of a time, say. Unless a chunk is
    bounded by its definition, set `may_burst`: crowded chunks are then cut further, at the price of a counting pass.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column
    may_burst: bool = False

    @staticmethod
    def over_time(
        keys: Sequence[str], order: Sequence[str], length: timedelta = HOUR
    ) -> "ChunkedSequence":
        """A sequence whose order begins with a time. Any number of a key's rows may fall into one instant."""
        return ChunkedSequence(
            keys, order, floor_time(order[0], length), may_burst=True
        )

    def running_sum(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the sum of `value` up to and including each row."""
        both = self._scan(rows, value, F.sum("_value"), F.sum, Window.currentRow)
        return both.select(
            *rows.columns,
            (fill_null("_inside", 0) + fill_null("_before", 0)).alias(name),
        )

    def running_max(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the greatest `value` up to and including each row."""
        both = self._scan(rows, value, F.max("_value"), F.max, Window.currentRow)
        return both.select(*rows.columns, F.greatest("_inside", "_before").alias(name))

    def latest(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the last non-null `value` up to and including each row."""
        return self._carry(rows, value, name, Window.currentRow)

    def previous(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the last non-null `value` before each row."""
        return self._carry(rows, value, name, -1)

    def with_chunks(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's chunk, for callers that window and combine the chunks of a key themselves."""
        return self._with_bursts_cut(
            rows.withColumn("_chunk", self.chunk)
        ).withColumnRenamed("_chunk", name)

    def _carry(
        self, rows: DataFrame, value: Column, name: str, up_to: int
    ) -> DataFrame:
        closing = F.max_by(
            "_value", F.when(F.col("_value").isNotNull(), F.struct(*self.order))
        )
        both = self._scan(rows, value, closing, _last_non_null, up_to)
        return both.select(*rows.columns, F.coalesce("_inside", "_before").alias(name))

    def _with_bursts_cut(self, chunked: DataFrame) -> DataFrame:
        """Refine `_chunk` so that none has over `BURST_ROWS` rows. Only the rows of bursts are sorted for that."""
        if not self.may_burst or is_evidently_small(chunked):
            return chunked
        chunk_key = [*self.keys, "_chunk"]
        bursts = materialize(
            chunked.groupBy(*chunk_key)
            .count()
            .filter(F.col("count") > BURST_ROWS)
            .select(*chunk_key)
        )
        if bursts.isEmpty():
            return chunked
        bursts = broadcast_if_fits(bursts)
        calm = chunked.join(bursts, chunk_key, "left_anti").withColumn(
            "_row_no", F.lit(0)
        )
        crowded = number_rows(
            chunked.join(bursts, chunk_key, "left_semi"),
            [*self.keys, *self.order],
            "_row_no",
        )
        piece = F.struct("_chunk", F.expr(f"_row_no DIV {BURST_ROWS} AS _piece"))
        return calm.unionByName(crowded).withColumn("_chunk", piece).drop("_row_no")

    def _scan(
        self,
        rows: DataFrame,
        value: Column,
        of_chunk: Column,
        accumulate: Callable[[str], Column],
        up_to: int,
    ) -> DataFrame:
        """Accumulate `value` over each row's own chunk into `_inside`, and over all earlier chunks into `_before`."""
        chunk_key = [*self.keys, "_chunk"]
        # The join adds these filters to one side anyway. With them on both, the sides share the shuffles of `rows`.
        has_key = " AND ".join(f"{column} IS NOT NULL" for column in chunk_key)
        chunked = self._with_bursts_cut(
            rows.withColumns({"_chunk": self.chunk, "_value": value}).filter(has_key)
        )
        earlier_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        earlier_rows = (
            Window.partitionBy(*chunk_key)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, up_to)
        )
        before = (
            chunked.groupBy(*chunk_key)
            .agg(of_chunk.alias("_value"))
            .select(
                *chunk_key, accumulate("_value").over(earlier_chunks).alias("_before")
            )
            .filter("_before IS NOT NULL")
        )
        return chunked.withColumn(
            "_inside", accumulate("_value").over(earlier_rows)
        ).join(before, chunk_key, "left")


def chunk_length(lookback: timedelta) -> timedelta:
    return max(HOUR, lookback * CHUNKS_PER_LOOKBACK)


def with_lookback(rows: DataFrame, time: str, lookback: timedelta) -> DataFrame:
    """Assign rows to chunks of time, such that a chunk also holds all rows up to `lookback` before its start.

    Adds `chunk_start`, and `is_copy` for the rows that are there only as history and must not be reported.
    """
    length = chunk_length(lookback)
    own = F.col("_own_chunk")
    following = own + interval(length)
    starts = F.when(
        F.col(time) + interval(lookback) >= following, F.array(own, following)
    ).otherwise(F.array(own))
    return (
        rows.withColumn("_own_chunk", floor_time(time, length))
        .select(*rows.columns, F.explode(starts).alias("chunk_start"))
        .withColumn("is_copy", F.col(time) < F.col("chunk_start"))
    )


def chunk_window(keys: Sequence[str], *order: str) -> WindowSpec:
    """The window over one key's rows in one chunk of `with_lookback`."""
    return Window.partitionBy(*keys, "chunk_start").orderBy(*order)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Give each probe, as the struct `match`, the newest history row at or before its time.

    A row that is `tolerance` old or older does not match, and probes without a match are left out.
    """
    known = history.select(
        *keys,
        time,
        F.struct(*history.columns).alias("match"),
        F.lit(False).alias("_is_probe"),
    )
    merged = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        known, allowMissingColumns=True
    )
    return (
        with_lookback(merged, time, tolerance)
        .filter("NOT (_is_probe AND is_copy)")
        .withColumn(
            "match",
            _last_non_null("match").over(
                cumulative_window(chunk_window(keys, time, "_is_probe"))
            ),
        )
        .filter(
            F.col("_is_probe")
            & (F.col("match")[time] > F.col(time) - interval(tolerance))
        )
        .select(*probes.columns, "match")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    measures: Sequence[Column],
) -> DataFrame:
    """Merge the time spans of a key that overlap or lie at most `gap` apart, and aggregate `measures` over them.

    A key's spans pass through one task, so callers first condense their rows to a few spans per slot of time.
    """
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = fill_null(F.col(start) > reached + interval(gap), True)
    return (
        spans.withColumn("_opened_at", F.when(opens, F.col(start)))
        .withColumn("_opened_at", F.max("_opened_at").over(in_order))
        .groupBy(*keys, "_opened_at")
        .agg(F.max(end).alias(end), *measures)
        .withColumnRenamed("_opened_at", start)
    )
