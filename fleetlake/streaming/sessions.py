"""Streaming monitor for database sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import fill_null
from fleetlake.functions.times import HOUR, floor_time
from fleetlake.operators.ranking import top_per_group
from fleetlake.operators.sequences import ChunkedSequence
from fleetlake.plans.performance.captures import CAPTURE_KEY, IS_BUSY, query_age
from fleetlake.sources.timed import Span, TimePartitionedTable
from fleetlake.sources.workspace import output_folder
from fleetlake.streaming.runner import SINGLE_PASS, Journal, StreamOptions

PROCESS_KEY = ["instance", "pid"]


def longest_running(
    sessions: DataFrame, earlier_waits: DataFrame, count: int
) -> DataFrame:
    """Return the `count` longest-running busy sessions per capture, with each process's cumulative wait count.

    `earlier_waits` holds the `waits` from before the first of these captures and may have multiple rows per process.
    """
    process_sequence = ChunkedSequence.over_time(PROCESS_KEY, ["captured_at"])
    busy_sessions = process_sequence.running_sum(
        sessions, F.col("waits"), "recent_waits"
    ).filter(IS_BUSY)
    return (
        top_per_group(busy_sessions, CAPTURE_KEY, [F.desc("age_s"), "pid"], count)
        .join(
            earlier_waits.groupBy(*PROCESS_KEY).agg(
                F.sum("waits").alias("earlier_waits")
            ),
            PROCESS_KEY,
            "left",
        )
        .selectExpr(
            *CAPTURE_KEY,
            "place",
            "pid",
            "state",
            "age_s",
            "wait_type",
            "recent_waits + coalesce(earlier_waits, 0) AS waits_so_far",
        )
    )


@job
def session_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    count: int = 8,
) -> DataFrame:
    """Maintain each capture's longest-running sessions and their cumulative wait counts in the `monitor` table.

    Waits are also pre-aggregated by process and hour, so a batch recomputes only the instances it contains, each
    starting at the hour of its earliest row in the batch.
    """
    folder = output_folder(spark, out_dir, "session-monitor")
    sessions = pace.follow(spark, data_dir, "session_samples").select(
        *CAPTURE_KEY,
        "pid",
        "state",
        query_age().alias("age_s"),
        fill_null("wait_type", "CPU").alias("wait_type"),
        F.isnotnull("wait_event").cast("int").alias("waits"),
        floor_time("captured_at", HOUR).alias("hour"),
    )
    journal = Journal(sessions, "hour", [*CAPTURE_KEY, "pid"], folder, pace)
    hourly_waits = TimePartitionedTable(
        folder / "hourly_waits", "hour", bucket_by="instance"
    )
    monitor = TimePartitionedTable(
        folder / "monitor", "captured_at", bucket_by="instance"
    )

    def refresh(span: Span) -> None:
        affected_span = span.onwards()
        recent_sessions = journal.during(affected_span)
        by_hour = recent_sessions.filter("waits > 0").groupBy(*PROCESS_KEY, "hour")
        hourly_waits.replace_span(
            by_hour.agg(F.sum("waits").alias("waits")), affected_span
        )
        earlier_waits = hourly_waits.before(affected_span)
        monitor.replace_span(
            longest_running(recent_sessions, earlier_waits, count), affected_span
        )

    journal.feed([hourly_waits, monitor], refresh, per="instance")
    return monitor.during()
