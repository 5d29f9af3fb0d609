"""Fleet-wide health checks that combine several kinds of statistics."""

import itertools
from functools import reduce
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    all_matching_labels,
    first_matching_label,
    percent,
)
from fleetlake.functions.json import json_object
from fleetlake.functions.text import contains_ignore_case
from fleetlake.operators.ranking import top_per_group
from fleetlake.plans.events.services import in_last_hour, is_error
from fleetlake.plans.performance.captures import (
    IS_BUSY,
    WAITS_FOR_LOCK,
    read_latest_sessions,
    read_latest_statements,
    is_long_running,
    with_blockers,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import literal_table, read_table
from fleetlake.sources.workspace import output_folder

SECTIONS = (
    "connections",
    "busy",
    "blocking",
    "long_queries",
    "backlog",
    "recent_errors",
)


def _to_findings(
    rows: DataFrame, alert_type: str, measure: str, critical_condition: str = "false"
) -> DataFrame:
    return rows.select(
        "instance",
        F.lit(alert_type).alias("alert_type"),
        (F.col("snapshot_id") if "snapshot_id" in rows.columns else F.lit(None)).alias(
            "snapshot_id"
        ),
        F.col(measure).cast("double").alias("measure"),
        first_matching_label({"CRITICO": F.expr(critical_condition)}, "ATENCION").alias(
            "severity"
        ),
    )


@job
def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alerts per instance: slow queries, temp files, low cache hit ratio, lock contention and blocking."""
    statements = read_latest_statements(spark, data_dir)
    candidates = statements.filter(~contains_ignore_case("query_text", "pg_stat"))

    def get_top_statements(measure: str, condition: str, limit: int) -> DataFrame:
        return top_per_group(
            candidates.filter(condition),
            ["instance"],
            [F.desc(measure), "snapshot_id"],
            limit,
        )

    hit_pct = percent(F.sum("blks_hit"), F.sum("blks_hit") + F.sum("blks_read")).alias(
        "hit_pct"
    )
    cache_stats = statements.groupBy("instance").agg(hit_pct)
    lock_waits = read_table(spark, data_dir, "session_samples").filter(WAITS_FOR_LOCK)
    lock_ticks = lock_waits.groupBy("instance").agg(F.sum("ticks").alias("ticks"))
    blocked_counts = (
        read_latest_sessions(spark, data_dir)
        .filter(WAITS_FOR_LOCK)
        .groupBy("instance")
        .count()
    )
    findings = [
        _to_findings(
            get_top_statements("mean_ms", "mean_ms > 100 AND calls > 10", 5),
            "slow_query",
            "mean_ms",
            "mean_ms >= 1000",
        ),
        _to_findings(
            get_top_statements("temp_blks", "temp_blks > 100", 3),
            "temp_files",
            "temp_blks",
        ),
        _to_findings(
            cache_stats.filter("hit_pct < 99"),
            "low_cache_hit",
            "hit_pct",
            "hit_pct < 95",
        ),
        _to_findings(
            lock_ticks.filter("ticks >= 100"),
            "lock_contention",
            "ticks",
            "ticks >= 1000",
        ),
        _to_findings(
            blocked_counts.filter("count >= 3"),
            "blocked_sessions",
            "count",
            "count > 10",
        ),
    ]
    return reduce(DataFrame.unionByName, findings)


def _session_items(sessions: DataFrame) -> DataFrame:
    section_conditions = {
        "connections": F.lit(True),
        "busy": F.expr(IS_BUSY),
        "long_queries": is_long_running(),
    }
    blocked = with_blockers(sessions.filter(WAITS_FOR_LOCK), sessions).withColumn(
        "section", F.lit("blocking")
    )
    detail = json_object("pid", "user_name", "state", "wait_type", "blocking_pid")
    return (
        sessions.withColumn(
            "section", F.explode(all_matching_labels(section_conditions))
        )
        .unionByName(blocked, allowMissingColumns=True)
        .select("section", "instance", "query_start", detail)
    )


def _event_items(events: DataFrame) -> DataFrame:
    section_conditions = {
        "backlog": ~F.col("processed"),
        "recent_errors": F.expr("is_error AND in_last_hour"),
    }
    return (
        events.select("*", is_error(), in_last_hour(events))
        .withColumn("section", F.explode(all_matching_labels(section_conditions)))
        .select(
            "section",
            "origin",
            "created_at",
            json_object("event_id", "event_type", "severity"),
        )
        .distinct()
    )


def diagnostic_items(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each finding's `section`, `source` (instance or origin), `since` timestamp and JSON `detail`."""
    return (
        _session_items(sessions)
        .union(_event_items(events))
        .toDF("section", "source", "since", "detail")
    )


@job
def diagnostic_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every_seconds: float | None = None,
    runs: int | None = None,
) -> DataFrame:
    """Report fleet-wide connections, blocking, long-running queries, event backlog and recent errors.

    Each run overwrites the `items` table, partitioned by section; the result summarizes that table. If `every_seconds`
    is set, the report repeats at that interval, `runs` times or until interrupted.
    """
    items_table = StoredTable(
        output_folder(spark, out_dir, "diagnosis") / "items", partition_by=["section"]
    )
    for run_number in itertools.count(1):
        items_table.replace(
            diagnostic_items(
                read_latest_sessions(spark, data_dir),
                read_table(spark, data_dir, "app_events"),
            )
        )
        if every_seconds is None or run_number == runs:
            break
        sleep(every_seconds)
        items_table.release_superseded()

    summary = (
        items_table.read()
        .groupBy("section")
        .agg(
            F.count("*").alias("findings"),
            F.count_distinct("source").alias("affected"),
            F.min("since").alias("oldest_at"),
        )
    )
    sections = literal_table(
        spark, [[section] for section in SECTIONS], "section string"
    )
    return sections.join(summary, "section", "left").fillna(0)
