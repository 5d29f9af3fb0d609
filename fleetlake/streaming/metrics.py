"""Streaming jobs that derive metric samples from session captures and rates from counters."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import fill_null
from fleetlake.functions.times import MINUTE
from fleetlake.operators.alerting import counter_rates
from fleetlake.plans.metrics import samples
from fleetlake.plans.metrics.samples import as_samples, format_labels
from fleetlake.plans.performance.captures import (
    CAPTURE_KEY,
    WAITS_FOR_LOCK,
    explode_session_locks,
    query_age,
    with_blockers,
)
from fleetlake.sources.timed import TimePartitionedTable
from fleetlake.sources.workspace import output_folder
from fleetlake.streaming.runner import SINGLE_PASS, Journal, StreamOptions

COUNTERS = (samples.COMMITS, samples.BLOCKS_HIT, samples.BLOCKS_READ, samples.DEADLOCKS)


def session_metrics(sessions: DataFrame) -> DataFrame:
    """Compute per-capture samples: session count and max query age by state, locks by mode, and blocked sessions."""
    by_state = sessions.groupBy(
        *CAPTURE_KEY, fill_null("state", "").alias("state")
    ).agg(F.count("*").alias("count"), F.max(query_age()).alias("max_age"))
    by_mode = (
        explode_session_locks(sessions)
        .dropna(subset=["is_granted", "lock_mode"])
        .groupBy(*CAPTURE_KEY, "is_granted", "lock_mode")
        .count()
    )
    blocked = (
        sessions.select(*CAPTURE_KEY, F.lit(0).alias("pairs"))
        .union(
            with_blockers(sessions.filter(WAITS_FOR_LOCK), sessions).select(
                *CAPTURE_KEY, F.lit(1)
            )
        )
        .groupBy(*CAPTURE_KEY)
        .agg(F.sum("pairs").alias("pairs"))
    )
    activity = as_samples(
        by_state,
        format_labels(state=F.col("state")),
        pg_stat_activity_count="count",
        pg_stat_activity_max_duration_seconds="max_age",
    )
    locks = as_samples(
        by_mode,
        format_labels(granted=F.col("is_granted"), mode=F.col("lock_mode")),
        pg_locks_count="count",
    )
    return activity.union(locks).union(
        as_samples(blocked, format_labels(), pg_blocking_queries_blocked_count="pairs")
    )


@job
def metrics_export_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
) -> DataFrame:
    """Export captured sessions and locks as labelled samples to `metrics`. A capture may span several micro-batches."""
    folder = output_folder(spark, out_dir, "metrics-export")
    sessions = pace.follow(spark, data_dir, "session_samples").select(
        *CAPTURE_KEY,
        "pid",
        "state",
        "wait_type",
        "query_start",
        "blocked_by",
        "lock_list"
    )
    journal = Journal(sessions, "captured_at", [*CAPTURE_KEY, "pid"], folder, pace)
    return journal.maintain(
        TimePartitionedTable(folder / "metrics", "ts"), session_metrics
    )


@job
def counter_rates_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    counters: Sequence[str] = COUNTERS,
    window_minutes: int = 5,
) -> DataFrame:
    """Maintain the increase and per-second rate of each counter series in `rates`, evaluated every minute.

    Counter resets are handled. A late sample triggers recomputation only for its own instance.
    """
    folder = output_folder(spark, out_dir, "counter-rates")
    window = window_minutes * MINUTE
    counter_samples = samples.measured(
        pace.follow(spark, data_dir, "metric_samples"), counters
    )
    compute_rates = partial(
        counter_rates, series=samples.SERIES_KEYS, window=window, every=MINUTE
    )
    journal = Journal(counter_samples, "ts", samples.SAMPLE_KEYS, folder, pace)
    return journal.maintain(
        TimePartitionedTable(folder / "rates", "eval_at", bucket_by="instance"),
        compute_rates,
        window,
    )
