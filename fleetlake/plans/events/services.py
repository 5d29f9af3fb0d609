"""Dashboards over service events.

Events are delivered at least once, so each report deduplicates them first, using the narrowest possible projection.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import ColumnOrName, percent
from fleetlake.functions.json import json_number, parse_document
from fleetlake.functions.times import DAY, HOUR, seconds_between
from fleetlake.operators.joins import join_on_substring
from fleetlake.operators.ranking import newest, top_overall
from fleetlake.plans.logs.app_reports import timed_requests
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize


def is_error() -> Column:
    return F.col("severity").isin("error", "critical").alias("is_error")


def in_last_hour(events: DataFrame) -> Column:
    return (F.col("created_at") > newest(events, "created_at", less=HOUR)).alias(
        "in_last_hour"
    )


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `event_id` and the given columns, and drop duplicate rows."""
    return events.select("event_id", *columns).distinct()


def _reported_latency() -> Column:
    return json_number(parse_document("payload", "latencia_ms"), "latencia_ms").alias(
        "latency_ms"
    )


@job
def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, backlog and reported latency by type, severity and origin.

    Also registers the result as the `event_summary` temp view.
    """
    events = read_table(spark, data_dir, "app_events")
    keys = ["event_type", "severity", "origin"]
    event_stats = materialize(
        deduplicate_events(
            events, *keys, "processed", "created_at", _reported_latency()
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("events"),
            F.count_if(~F.col("processed")).alias("pending"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.max("created_at").alias("last_event_at"),
        )
    )
    severity_shares = (
        event_stats.groupBy("severity")
        .agg(F.sum("events").alias("events"))
        .select(
            "severity",
            percent("events", event_stats.agg(F.sum("events")).scalar()).alias(
                "severity_pct"
            ),
        )
    )
    summary = event_stats.join(severity_shares, "severity").select(
        *event_stats.columns, "severity_pct"
    )
    summary.createOrReplaceTempView("event_summary")
    return summary


@job
def error_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate of each service or sensor, overall and in the last hour.

    Also registers the result as the `error_rate_by_origin` temp view.
    """
    events = read_table(spark, data_dir, "app_events")
    rates = (
        deduplicate_events(events, "origin", "created_at", is_error())
        .select("*", in_last_hour(events))
        .groupBy("origin")
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_error").alias("errors"),
            percent(F.count_if("is_error"), F.count("*")).alias("error_pct"),
            F.expr("max(created_at) FILTER (WHERE is_error) AS last_error_at"),
            F.count_if("in_last_hour").alias("hour_events"),
            percent(
                F.expr("count_if(is_error AND in_last_hour)"),
                F.count_if("in_last_hour"),
            ).alias("hour_error_pct"),
        )
    )
    rates.createOrReplaceTempView("error_rate_by_origin")
    return rates


@job
def event_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of the unprocessed event backlog by origin and severity."""
    events = read_table(spark, data_dir, "app_events")
    return (
        deduplicate_events(
            events.filter("NOT processed"), "origin", "severity", "created_at"
        )
        .groupBy("origin", "severity")
        .agg(
            F.count("*").alias("pending"),
            F.min(F.struct("created_at", "event_id")).alias("oldest"),
        )
        .selectExpr(
            "origin",
            "severity",
            "pending",
            "oldest.created_at AS oldest_at",
            "oldest.event_id AS oldest_event_id",
        )
        .withColumn(
            "age_minutes",
            seconds_between("oldest_at", newest(events, "created_at")) / 60,
        )
    )


@job
def origin_endpoint_match(
    spark: SparkSession, data_dir: str, days: int = 7, count: int = 20
) -> DataFrame:
    """Compare each service's reported latency with that measured at endpoints whose path contains its name prefix.

    Every event matches every request to such an endpoint. To avoid this many-to-many join, both sides are
    pre-aggregated and the number of pairs is computed as the product of their counts.
    """
    events = read_table(spark, data_dir, "app_events")
    recent = events.filter(
        F.col("created_at") > newest(events, "created_at", less=days * DAY)
    )
    service_stats = materialize(
        deduplicate_events(recent, "origin", "event_type", _reported_latency())
        .groupBy("origin", "event_type")
        .agg(F.count("*").alias("events"), F.avg("latency_ms").alias("payload_avg_ms"))
        .withColumn("stem", F.substring_index("origin", "-", 1))
    )
    endpoint_stats = (
        timed_requests(spark, data_dir)
        .groupBy("endpoint")
        .agg(F.count("*").alias("requests"), F.sum("response_ms").alias("total_ms"))
    )
    measured_latency = (
        join_on_substring(
            endpoint_stats, "endpoint", service_stats.select("stem").distinct(), "stem"
        )
        .groupBy("stem")
        .agg(
            F.sum("requests").alias("requests"),
            F.expr("sum(total_ms) / sum(requests) AS endpoint_avg_ms"),
        )
    )
    matched = service_stats.join(measured_latency, "stem").selectExpr(
        "origin",
        "event_type",
        "events * requests AS pairs",
        "endpoint_avg_ms",
        "payload_avg_ms",
    )
    return top_overall(matched, [F.desc("pairs"), "origin", "event_type"], count).drop(
        "place"
    )
