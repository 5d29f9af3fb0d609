"""Instance readiness checks for serving traffic and patching, and status reports for scheduled jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    first_matching_label,
    fill_null,
    percent,
    make_struct,
    explode_records,
)
from fleetlake.functions.times import seconds_between
from fleetlake.operators.ranking import top_per_group
from fleetlake.plans.performance.captures import (
    IS_BUSY,
    read_latest_sessions,
    query_age,
)
from fleetlake.sources.tables import read_table

# The transaction ID (XID) age at wraparound, and the exclusive lower bound of each risk tier.
MAX_XID_AGE = 2_100_000_000
XID_AGE_TIERS = {
    "CRITICO": 1_800_000_000,
    "ALERTA": 1_500_000_000,
    "ATENCION": 1_000_000_000,
}


def with_settings(catalogs: DataFrame) -> DataFrame:
    """Add a `settings` map column. Looking up a missing setting returns null."""
    return catalogs.withColumn("settings", F.map_from_entries("setting_list"))


def _positive_int_setting(name: str) -> Column:
    """Return a setting as a double, or null if it is not a positive integer."""
    raw_value = F.col("settings")[name]
    return F.when(raw_value.rlike(r"^0*[1-9]\d*\z"), raw_value.cast("double"))


def _check(
    name: str, measure: Column, warn: Column | None = None, fail: Column | None = None
) -> Column:
    conditions = {
        "FAIL": F.lit(fail).cast("boolean"),
        "WARN": measure.isNull() | F.lit(warn),
    }
    return make_struct(
        check_name=name,
        measure=measure.cast("bigint"),
        result=first_matching_label(conditions, "PASS"),
    )


def _session_load(sessions: DataFrame) -> DataFrame:
    ungranted_locks = F.array_size(F.filter("lock_list", lambda lock: ~lock.is_granted))
    return sessions.groupBy("instance").agg(
        F.count_if(F.expr(IS_BUSY)).alias("busy"),
        F.sum(F.when(query_age() > 30, ungranted_locks)).alias("lock_waits"),
        F.count_if(F.col("query_text").startswith("autovacuum:")).alias("workers"),
        F.count_if(
            F.expr(IS_BUSY) & (seconds_between("xact_start", "captured_at") > 300)
        ).alias("long_transactions"),
    )


@job
def readiness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight PASS/WARN/FAIL checks per instance. A check returns WARN if its limit is not configured."""
    load = _session_load(read_latest_sessions(spark, data_dir))
    catalogs = with_settings(read_table(spark, data_dir, "instance_catalogs"))

    usage_pct = F.round(percent("busy", _positive_int_setting("max_connections")))
    max_workers = _positive_int_setting("autovacuum_max_workers")
    workers = F.when(max_workers.isNotNull(), F.col("workers"))
    lock_waits = F.col("lock_waits")
    long_transactions = F.col("long_transactions")
    archive_failures = F.col("archive_failures")
    xid_age = F.col("xid_age")
    inactive = fill_null(
        F.array_size(F.filter("slot_list", lambda slot: ~slot.is_active)), 0
    )
    streaming = fill_null(
        F.array_size(
            F.filter("replica_list", lambda replica: replica.state == "streaming")
        ),
        0,
    )
    checks = explode_records(
        _check("connections", usage_pct, warn=usage_pct >= 85, fail=usage_pct >= 95),
        _check("lock_waits", lock_waits, warn=lock_waits > 0),
        _check("autovacuum", workers, warn=workers >= max_workers),
        _check("long_transactions", long_transactions, fail=long_transactions > 0),
        _check("archiver", archive_failures, fail=archive_failures != 0),
        _check(
            "wraparound",
            xid_age,
            warn=xid_age >= 1_000_000_000,
            fail=xid_age >= 1_500_000_000,
        ),
        _check("inactive_slots", inactive, warn=inactive > 0),
        _check("streaming_replicas", streaming, warn=streaming < 2),
    )
    return (
        catalogs.join(load, "instance", "left")
        .fillna(0, load.columns)
        .select("instance", checks)
    )


@job
def connection_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current connections per instance, database and state, with their percentage of `max_connections`."""
    limits = with_settings(read_table(spark, data_dir, "instance_catalogs")).select(
        "instance", _positive_int_setting("max_connections").alias("max_connections")
    )
    return (
        read_latest_sessions(spark, data_dir)
        .groupBy("instance", "db_name", "state")
        .agg(F.count("*").alias("connections"), F.max(query_age()).alias("max_age_s"))
        .join(limits, "instance", "left")
        .withColumn("limit_pct", percent("connections", "max_connections"))
        .drop("max_connections")
    )


@job
def wraparound_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instance's remaining transaction IDs before wraparound, and its risk tier."""
    age = F.col("xid_age")
    return read_table(spark, data_dir, "instance_catalogs").select(
        "instance",
        "xid_age",
        (MAX_XID_AGE - age).alias("xids_left"),
        percent(age, F.lit(MAX_XID_AGE)).alias("risk_pct"),
        first_matching_label(
            {tier: age > threshold for tier, threshold in XID_AGE_TIERS.items()}, "OK"
        ).alias("tier"),
    )


def read_scheduled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instance and scheduled job, with a possibly empty `runs` array."""
    jobs = read_table(spark, data_dir, "instance_catalogs").select(
        "instance", F.inline("job_list")
    )
    return jobs.withColumn("runs", F.coalesce("runs", F.array()))


@job
def scheduled_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest status and failure history of each scheduled job, including jobs that never ran."""
    latest = F.expr(
        "array_max(transform(runs, run -> struct(run.started_at, run.run_no, run.ended_at, run.status)))"
    )
    return (
        read_scheduled_jobs(spark, data_dir)
        .withColumns(
            {
                "latest": latest,
                "failed": F.expr("filter(runs, run -> run.status = 'failed')"),
            }
        )
        .select(
            "instance",
            "job_name",
            "is_active",
            F.size("runs").cast("bigint").alias("run_count"),
            F.size("failed").cast("bigint").alias("failures"),
            F.array_max("failed.started_at").alias("last_failure_at"),
            F.col("latest.started_at").alias("last_started_at"),
            F.col("latest.status").alias("last_status"),
            seconds_between("latest.started_at", "latest.ended_at").alias(
                "last_duration_s"
            ),
        )
    )


@job
def scheduled_job_history(
    spark: SparkSession, data_dir: str, status: str | None = None, count: int = 20
) -> DataFrame:
    """Return the latest `count` scheduled job runs per instance with durations, optionally filtered by `status`."""
    runs = read_scheduled_jobs(spark, data_dir).select(
        "instance", "job_name", F.inline("runs")
    )
    if status is not None:
        runs = runs.filter(F.col("status") == status)
    runs_with_duration = runs.withColumn(
        "duration_s", seconds_between("started_at", "ended_at")
    )
    return top_per_group(
        runs_with_duration,
        ["instance"],
        [F.desc("started_at"), "job_name", F.desc("run_no")],
        count,
    )
