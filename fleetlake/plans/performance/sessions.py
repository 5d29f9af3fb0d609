"""Reports on database connections and long-running queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    first_matching_label,
    make_struct,
    explode_records,
)
from fleetlake.functions.text import subnet
from fleetlake.plans.performance.captures import (
    CAPTURE_KEY,
    LONG_QUERY_SECONDS,
    WAITS_FOR_LOCK,
    read_latest_sessions,
    is_long_running,
    query_age,
)
from fleetlake.sources.tables import read_table

PREVIEW_LENGTH = 200


@job
def instance_health_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connection counts and a color-coded lock wait severity per instance and capture."""
    max_wait_s = F.col("max_wait_s")
    lock_severity = first_matching_label(
        {
            "green": F.col("locks_waiting") == 0,
            "yellow": max_wait_s < 5,
            "orange": max_wait_s < 30,
        },
        "red",
    )
    return (
        read_table(spark, data_dir, "session_samples")
        .select(
            "*",
            query_age().alias("age_s"),
            F.expr("coalesce(array_size(array_compact(lock_list)), 0) AS locks"),
            F.expr(
                "coalesce(array_size(filter(lock_list, lock -> NOT lock.is_granted)), 0) AS waiting"
            ),
        )
        .groupBy(*CAPTURE_KEY)
        .agg(
            F.count("*").alias("sessions"),
            F.expr("count_if(state = 'active') AS active"),
            F.expr("count_if(state = 'idle') AS idle"),
            F.expr("count_if(state = 'idle in transaction') AS idle_in_tx"),
            F.count_if(F.expr(WAITS_FOR_LOCK)).alias("blocked"),
            F.expr("max(age_s) FILTER (WHERE state = 'active') AS max_active_s"),
            F.sum("locks").alias("lock_count"),
            F.sum("waiting").alias("locks_waiting"),
            F.expr("coalesce(max(age_s) FILTER (WHERE waiting > 0), 0) AS max_wait_s"),
        )
        .withColumn("light", lock_severity)
    )


@job
def long_running_queries(
    spark: SparkSession, data_dir: str, min_seconds: float = LONG_QUERY_SECONDS
) -> DataFrame:
    """Return the latest sample of each long-running execution and register the `long_running_queries` temp view."""
    sample = F.struct(
        query_age().alias("duration_s"),
        "user_name",
        "wait_type",
        F.substring("query_text", 1, PREVIEW_LENGTH).alias("query_preview"),
    )
    execution_key = ["instance", "pid", "query_start"]
    executions = (
        read_table(spark, data_dir, "session_samples")
        .filter(is_long_running(min_seconds))
        .groupBy(*execution_key)
        .agg(
            F.count("*").alias("sightings"),
            F.max("captured_at").alias("last_seen"),
            F.max_by(sample, "captured_at").alias("latest"),
        )
        .select(*execution_key, "sightings", "last_seen", "latest.*")
    )
    executions.createOrReplaceTempView("long_running_queries")
    return executions


@job
def sessions_by_subnet(
    spark: SparkSession, data_dir: str, prefixes: Sequence[int] = (32, 24)
) -> DataFrame:
    """Count open sessions across the fleet by client subnet, for each prefix length."""
    subnets = [
        make_struct(prefix_bits=bits, subnet=subnet("client_addr", bits))
        for bits in prefixes
    ]
    return (
        read_latest_sessions(spark, data_dir)
        .filter("client_addr IS NOT NULL")
        .select("instance", "backend_start", explode_records(*subnets))
        .groupBy("prefix_bits", "subnet")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("instance").alias("instances"),
            F.min("backend_start").alias("oldest_start"),
        )
    )
