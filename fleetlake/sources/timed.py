"""Time-partitioned tables that are read and overwritten one time span at a time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.functions.times import DAY, HOUR, floor_time, interval, time_literal
from fleetlake.operators.joins import broadcast_if_fits
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import materialize

MAX_HOURLY_WRITE_SPAN = 2 * DAY
# A span excludes at most this many gaps (the longest ones) to keep its filter predicate small.
MAX_GAPS = 8
KEY_BUCKETS = 8


def _time_partition_name(time: datetime, like: str) -> str:
    """Return the partition name for `time`, truncated to the granularity of `like` (day or hour)."""
    return f"period={time.isoformat()}"[: len(like)]


def key_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), KEY_BUCKETS)


@dataclass(frozen=True)
class Keys:
    """The distinct values of key column `name` in a batch, each with its first row's offset from the batch start.

    `delays` holds that offset per key as `_delay`, and `buckets` holds the minimum offset per hash bucket.
    """

    name: str
    delays: DataFrame
    buckets: Mapping[int, timedelta]

    @staticmethod
    def of(df: DataFrame, key: str, time: str, batch_start: datetime) -> "Keys":
        delay = (F.min(time) - time_literal(batch_start)).alias("_delay")
        delays = materialize(df.filter(F.isnotnull(key)).groupBy(key).agg(delay))
        bucket_delays = delays.groupBy(key_bucket(key)).agg(F.min("_delay"))
        return Keys(key, broadcast_if_fits(delays), dict(bucket_delays.collect()))


@dataclass(frozen=True)
class Span:
    """The inclusive time range from `first` to `last`, excluding the open intervals in `gaps`.

    An open-ended span has no upper bound. If `keys` is set, the span covers only those keys, and each key's start is
    offset by its delay. A late row therefore extends reprocessing only for its own key.
    """

    first: datetime = datetime.min
    last: datetime = datetime.max
    gaps: tuple[tuple[datetime, datetime], ...] = ()
    open_ended: bool = False
    keys: Keys | None = None

    @staticmethod
    def of(df: DataFrame, time: str) -> "Span | None":
        """Return the span of a non-null time column, or None if empty. Gaps keep outliers from inflating the span."""
        by_hour = df.groupBy(floor_time(time, HOUR))
        hours = sorted(
            by_hour.agg(F.min(time).alias("first"), F.max(time).alias("last")).collect()
        )
        gaps = [
            (earlier.last, later.first)
            for earlier, later in pairwise(hours)
            if later.first - earlier.last > HOUR
        ]
        longest_gaps = sorted(gaps, key=lambda gap: gap[1] - gap[0])[-MAX_GAPS:]
        return (
            Span(hours[0].first, hours[-1].last, tuple(longest_gaps)) if hours else None
        )

    @property
    def length(self) -> timedelta:
        return (
            self.last
            - self.first
            - sum((end - start for start, end in self.gaps), timedelta())
        )

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> "Span":
        """Return the span with each interval padded by `before` and `after`, clamped to the `datetime` range."""
        return replace(
            self,
            first=self.first - min(before, self.first - datetime.min),
            last=self.last + min(after, datetime.max - self.last),
            gaps=tuple(
                (start + after, end - before)
                for start, end in self.gaps
                if end - start > before + after
            ),
        )

    def onwards(self) -> "Span":
        return replace(self, gaps=(), open_ended=True)

    def holds(self, time: str) -> Column:
        timestamp = F.col(time)
        in_span = timestamp >= time_literal(self.first)
        for start, end in self.gaps:
            in_span &= (timestamp <= time_literal(start)) | (
                timestamp >= time_literal(end)
            )
        return (
            in_span
            if self.open_ended
            else in_span & (timestamp <= time_literal(self.last))
        )

    def touches(self, partition: str) -> bool:
        """Return whether a `TimePartitionedTable` partition overlaps the span."""
        period, _, bucket = partition.partition("/bucket=")
        delay = (
            self.keys.buckets.get(int(bucket)) if self.keys and bucket else timedelta()
        )
        if delay is None:
            return False
        to_period = partial(_time_partition_name, like=period)
        if any(to_period(start) < period < to_period(end) for start, end in self.gaps):
            return False
        return to_period(self.first + delay) <= period and (
            self.open_ended or period <= to_period(self.last)
        )

    def with_start(self, df: DataFrame) -> DataFrame:
        """Add a `span_start` column with the start time for each row's key, or null for keys outside the span."""
        if not self.keys:
            return df.withColumn("span_start", time_literal(self.first))
        start = (time_literal(self.first) + F.col("_delay")).alias("span_start")
        return df.join(self.keys.delays, self.keys.name, "left").select(
            *df.columns, start
        )

    def inside(self, df: DataFrame, time: str) -> DataFrame:
        return (
            self.with_start(df)
            .filter(self._has_begun(time) & self.holds(time))
            .drop("span_start")
        )

    def outside(self, df: DataFrame, time: str) -> DataFrame:
        return (
            self.with_start(df)
            .filter(~fill_null(self._has_begun(time) & self.holds(time), False))
            .drop("span_start")
        )

    @staticmethod
    def _has_begun(time: str) -> Column:
        return F.col(time) >= F.col("span_start")


ALL_TIME = Span()


class TimePartitionedTable(StoredTable):
    """A stored table partitioned by a non-null time column. Operations on a span list only that span's partitions.

    Long spans, such as an initial load, are written as daily partitions and short spans as hourly ones. A running
    stream therefore rewrites an hour at a time, without splitting historical data into thousands of small files.

    If a late row changes all later rows for its key, set `bucket_by` to that key. Each period is then subpartitioned
    by the key's hash, so files in unaffected buckets are not rewritten.
    """

    def __init__(
        self, root: SharedPath, time: str, bucket_by: str | None = None
    ) -> None:
        super().__init__(
            root,
            partition_by=["period", "bucket"] if bucket_by else ["period"],
            sort_by=[time],
        )
        self.time, self.bucket_by = time, bucket_by

    def _in_periods(self, df: DataFrame, span: Span) -> DataFrame:
        period = F.col(self.time).cast("date").cast("string")
        if span.length <= MAX_HOURLY_WRITE_SPAN:
            period = F.concat(
                period, F.lit("T"), F.lpad(F.hour(self.time).cast("string"), 2, "0")
            )
        df = df.withColumn("period", period)
        return (
            df.withColumn("bucket", key_bucket(self.bucket_by))
            if "bucket" in self.partition_by
            else df
        )

    def create(self, like: DataFrame) -> None:
        super().create(self._in_periods(like, ALL_TIME))

    def span_to_update(self, df: DataFrame, key: str | None = None) -> Span | None:
        """Return the span affected by new rows, limited to their `key` values if given, or None if `df` is empty.

        If the table is empty, return `ALL_TIME` to avoid a scan.
        """
        if not self.folders:
            return ALL_TIME
        span = Span.of(df, self.time)
        return (
            replace(span, keys=Keys.of(df, key, self.time, span.first))
            if span and key
            else span
        )

    def during(self, span: Span = ALL_TIME) -> DataFrame:
        return span.inside(self.read(span.touches).drop(*self.partition_by), self.time)

    def before(self, span: Span, lookback: timedelta | None = None) -> DataFrame:
        """Return the rows that precede the span's start for their key, optionally limited to `lookback`."""
        scan_span = Span(span.first, span.last).widened(
            before=lookback or timedelta.max
        )
        time = F.col(self.time)
        start = F.col("span_start")
        prior_df = span.with_start(self.during(scan_span)).filter(time < start)
        return (
            prior_df.filter(time + interval(lookback) >= start)
            if lookback
            else prior_df
        ).drop("span_start")

    def unseen(self, df: DataFrame, key_cols: Sequence[str], span: Span) -> DataFrame:
        """Return the rows whose key is not stored yet. Duplicates share a timestamp, so only `span` is scanned."""
        return (
            df.join(self.during(span), list(key_cols), "left_anti")[df.columns]
            if self.folders
            else df
        )

    def add(self, df: DataFrame, span: Span) -> None:
        """Append rows, all of which must fall within the span."""
        self.append(self._in_periods(df, span))

    def add_unseen(self, df: DataFrame, key_cols: Sequence[str], span: Span) -> None:
        self.add(self.unseen(df, key_cols, span), span)

    def replace_span(
        self, df: DataFrame, span: Span, batch_id: int | None = None
    ) -> None:
        """Overwrite the stored rows in the span with the rows of `df` that fall within it."""
        output_df = span.inside(df, self.time)
        if self.folders:
            output_df = output_df.unionByName(
                span.outside(
                    self.read(span.touches).drop(*self.partition_by), self.time
                )
            )
        self.replace(self._in_periods(output_df, span), span.touches, batch_id=batch_id)

    def purge_before(self, cutoff: datetime) -> None:
        """Delete rows before `cutoff`. Only boundary partitions are rewritten, and only if they have expired rows."""
        retained = Span(cutoff)
        boundary = Span(cutoff, cutoff)
        self.drop(lambda partition: not retained.touches(partition))
        boundary_df = self.read(boundary.touches)
        if not boundary_df.filter(~retained.holds(self.time)).isEmpty():
            self.replace(
                self._in_periods(
                    boundary_df.filter(retained.holds(self.time)), boundary
                ),
                boundary.touches,
            )
