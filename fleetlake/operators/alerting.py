"""Alerts that fire once a condition has held for a minimum duration, and reset-aware counter rates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.functions.times import (
    MICROSECOND,
    MINUTE,
    epoch_micros,
    evaluation_times,
    interval,
    seconds_between,
)
from fleetlake.operators.joins import spread_unless_small
from fleetlake.operators.sequences import (
    chunk_length,
    merge_spans,
    cumulative_window,
    with_lookback,
    chunk_window,
)

# A series with no samples for longer than this is stale, and its alert state resets.
MAX_GAP = 5 * MINUTE


def firing_points(
    points: DataFrame, keys: Sequence[str], max_hold: timedelta
) -> DataFrame:
    """Return the points at which a condition has held continuously for at least its hold duration.

    `points` has one row per key and `ts`, with `meets` and `hold_minutes` columns. Whether a point fires depends only
    on the preceding `max_hold + MAX_GAP`. Adds `active_at`, the start of the point's run, truncated to the lookback.
    """
    window_spec = chunk_window(keys, "ts")
    continues_run = F.lag("meets").over(window_spec) & (
        F.col("ts") <= F.lag("ts").over(window_spec) + interval(MAX_GAP)
    )
    return (
        with_lookback(points, "ts", max_hold + MAX_GAP)
        .transform(spread_unless_small, *keys, "chunk_start")
        .withColumn("active_at", F.when(~fill_null(continues_run, False), F.col("ts")))
        .withColumn(
            "active_at", F.max("active_at").over(cumulative_window(window_spec))
        )
        .filter(
            "meets AND NOT is_copy AND ts >= active_at + hold_minutes * INTERVAL 1 MINUTE"
        )
    )


def firing_runs(
    points: DataFrame,
    keys: Sequence[str],
    max_hold: timedelta,
    at_firing: Sequence[str] = (),
) -> DataFrame:
    """Return one row per contiguous run of points that fires, with its `active_at`, `fired_at` and `last_at`.

    Columns listed in `at_firing` take their values as of `fired_at`. A run that spans chunks is detected as partial
    runs, which overlap because of the lookback. Only partial runs at a chunk boundary need to be merged.
    """

    def build_firing_aggs(time_col: str) -> list:
        return [
            F.min(time_col).alias("fired_at"),
            *[F.min_by(column, time_col).alias(column) for column in at_firing],
        ]

    # A point that fails the condition can only end a run, so null out its values to reduce shuffle size.
    points = points.withColumns(
        {column: F.when(F.col("meets"), F.col(column)) for column in at_firing}
    )
    partial_runs = (
        firing_points(points, keys, max_hold)
        .groupBy(*keys, "chunk_start", "active_at")
        .agg(F.max("ts").alias("last_at"), *build_firing_aggs("ts"))
    )
    chunk_end = F.col("chunk_start") + interval(chunk_length(max_hold + MAX_GAP))
    is_complete_run = (F.col("active_at") >= F.col("chunk_start")) & (
        F.col("last_at") + interval(MAX_GAP) < chunk_end
    )
    partial_runs = partial_runs.withColumn(
        "_whole_run", F.when(is_complete_run, F.col("active_at"))
    )
    runs = merge_spans(
        partial_runs,
        [*keys, "_whole_run"],
        "active_at",
        "last_at",
        timedelta(),
        build_firing_aggs("fired_at"),
    )
    return runs.select(*keys, "active_at", "fired_at", "last_at", *at_firing)


def counter_deltas(
    samples: DataFrame, series: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Chunk deduplicated counter samples (see `with_lookback`) and add `previous_ts` and `step`, the delta since then.

    A decrease is treated as a counter reset to zero, so the delta is the new value.
    """
    window_spec = chunk_window(series, "ts")
    value = F.col("sample_value")
    previous_value = F.lag("sample_value").over(window_spec)
    return with_lookback(samples, "ts", lookback).withColumns(
        {
            "previous_ts": F.lag("ts").over(window_spec),
            "step": F.when(value < previous_value, value).otherwise(
                value - previous_value
            ),
        }
    )


def trailing_increase(
    samples: DataFrame, series: Sequence[str], window: timedelta
) -> DataFrame:
    """Add the `increase` and per-second `rate` of a counter over the window that ends at each distinct sample.

    The window start is exclusive. Samples with no earlier sample in their window are dropped.
    """
    preceding_window = chunk_window(series, "micros").rangeBetween(
        1 - window // MICROSECOND, -1
    )
    value = F.col("sample_value")
    next_value = F.lead("sample_value").over(chunk_window(series, "micros"))
    return (
        with_lookback(samples.withColumn("micros", epoch_micros("ts")), "ts", window)
        .withColumn(
            "next_step",
            F.when(next_value < value, next_value).otherwise(next_value - value),
        )
        .withColumns(
            {
                "increase": F.sum("next_step").over(preceding_window),
                "since": F.min("micros").over(preceding_window),
            }
        )
        .filter("NOT is_copy AND increase IS NOT NULL")
        .selectExpr(
            *samples.columns, "increase", "increase / ((micros - since) / 1e6) AS rate"
        )
    )


def counter_rates(
    samples: DataFrame, series: Sequence[str], window: timedelta, every: timedelta
) -> DataFrame:
    """Compute `samples`, `increase` and per-second `rate` for each series over the trailing window at each `eval_at`.

    A rate requires at least two samples. It is measured from the window's first sample to its last, without
    extrapolation.
    """
    chunk_end = F.col("chunk_start") + interval(chunk_length(window))
    delta_in_window = F.when(
        F.col("previous_ts") > F.col("eval_at") - interval(window), F.col("step")
    )
    return (
        counter_deltas(samples, series, window)
        .withColumn("eval_times", evaluation_times("ts", window, every))
        .withColumn("eval_at", F.explode("eval_times"))
        # Each chunk contains every sample its evaluations need, so the aggregation avoids another shuffle.
        .filter(
            (F.col("eval_at") >= F.col("chunk_start")) & (F.col("eval_at") < chunk_end)
        )
        .groupBy(*series, "chunk_start", "eval_at")
        .agg(
            F.count("*").alias("samples"),
            F.sum(delta_in_window).alias("increase"),
            seconds_between(F.min("ts"), F.max("ts")).alias("seconds"),
        )
        .filter("samples >= 2")
        .select(
            *series,
            "eval_at",
            "samples",
            "increase",
            F.try_divide("increase", "seconds").alias("rate")
        )
    )
