"""Wait event analysis for instances and statements, based on profiler ticks from session samples."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import first_matching_label, fill_null, percent
from fleetlake.operators.ranking import top_per_group
from fleetlake.plans.performance.captures import read_latest_statements, is_workload
from fleetlake.sources.tables import read_table


def _max_by_ticks(column: str) -> Column:
    """Aggregate `column` to its value in the row with the most ticks, breaking ties by the smallest value."""
    return F.min_by(column, F.struct(-F.col("ticks"), column))


@job
def wait_profile(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return each instance's top wait events, with their percentage of total ticks and the processes affected."""
    wait_key = ["instance", "wait_type", "wait_event"]
    waits = (
        read_table(spark, data_dir, "session_samples")
        .fillna({"wait_type": "CPU", "wait_event": "-"})
        .groupBy(*wait_key, "pid")
        .agg(F.sum("ticks").alias("ticks"))
        .groupBy(*wait_key)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.count("*").alias("sessions"),
            _max_by_ticks("pid").alias("top_pid"),
        )
        .withColumn(
            "pct", percent("ticks", F.sum("ticks").over(Window.partitionBy("instance")))
        )
    )
    return top_per_group(
        waits, ["instance"], [F.desc("ticks"), "wait_type", "wait_event"], count
    ).drop("place")


def ticks_by_category(sessions: DataFrame) -> DataFrame:
    """Sum ticks per instance and `category`: 'CPU' if not waiting, 'I/O' for IO waits, otherwise the wait type."""
    category = F.expr(
        "CASE WHEN wait_type IS NULL THEN 'CPU' WHEN wait_type = 'IO' THEN 'I/O' ELSE wait_type END"
    )
    return sessions.groupBy("instance", category.alias("category")).agg(
        F.sum("ticks").alias("ticks")
    )


@job
def wait_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute I/O, lock and CPU time percentages per instance, and flag I/O bottlenecks and lock contention."""

    def category_pct(category: str) -> Column:
        return fill_null(
            percent(
                F.sum(F.when(F.col("category") == category, F.col("ticks"))),
                F.sum("ticks"),
            ),
            0.0,
        )

    return (
        ticks_by_category(read_table(spark, data_dir, "session_samples"))
        .groupBy("instance")
        .agg(
            F.sum("ticks").alias("ticks"),
            category_pct("I/O").alias("io_pct"),
            category_pct("Lock").alias("lock_pct"),
            category_pct("CPU").alias("cpu_pct"),
            _max_by_ticks("category").alias("dominant"),
        )
        .withColumn(
            "io_verdict",
            first_matching_label(
                {"CRITICO": F.col("io_pct") > 30, "ATENCION": F.col("io_pct") > 10},
                "OK",
            ),
        )
        .withColumn("lock_contended", F.col("lock_pct") > 20)
    )


def ticks_by_statement(sessions: DataFrame) -> DataFrame:
    """Sum ticks per instance, statement and wait event across all captures."""
    return (
        sessions.filter("queryid IS NOT NULL AND wait_event IS NOT NULL")
        .groupBy(
            "instance",
            "queryid",
            fill_null("wait_type", "-").alias("wait_type"),
            "wait_event",
        )
        .agg(F.sum("ticks").alias("ticks"))
    )


@job
def slow_statements_with_waits(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the wait events of each instance's top statements by total time, using '-' if none were sampled."""
    candidates = read_latest_statements(spark, data_dir).filter(
        is_workload() & (F.col("calls") > 5)
    )
    return (
        top_per_group(
            candidates, ["instance"], [F.desc("total_ms"), "snapshot_id"], count
        )
        .join(
            ticks_by_statement(read_table(spark, data_dir, "session_samples")),
            ["instance", "queryid"],
            "left",
        )
        .fillna({"wait_type": "-", "wait_event": "-", "ticks": 0})
        .select(
            "snapshot_id",
            "wait_type",
            "wait_event",
            "instance",
            "queryid",
            "calls",
            "total_ms",
            "ticks",
        )
    )


@job
def waits_by_statement(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return each instance's top (statement, wait event) pairs by ticks, for statements in its latest capture."""
    statements = (
        read_latest_statements(spark, data_dir)
        .groupBy("instance", "queryid")
        .agg(
            F.min("query_text").alias("query_text"),
            F.expr("try_divide(sum(total_ms), sum(calls)) AS mean_ms"),
        )
    )
    waits = ticks_by_statement(read_table(spark, data_dir, "session_samples")).join(
        statements, ["instance", "queryid"]
    )
    return top_per_group(
        waits,
        ["instance"],
        [F.desc("ticks"), "queryid", "wait_type", "wait_event"],
        count,
    )


@job
def wait_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's percentage of time per wait category, for a fleet-wide heat map."""
    categories = ticks_by_category(read_table(spark, data_dir, "session_samples"))
    return categories.withColumn(
        "pct", percent("ticks", F.sum("ticks").over(Window.partitionBy("instance")))
    )


@job
def process_wait_history(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return each instance's most frequently sampled (process, wait event) pairs, with first and last sample times."""
    process_waits = (
        read_table(spark, data_dir, "session_samples")
        .filter("wait_event IS NOT NULL")
        .groupBy(
            "instance",
            "pid",
            fill_null("wait_type", "-").alias("wait_type"),
            "wait_event",
        )
        .agg(
            F.count("*").alias("samples"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    return top_per_group(
        process_waits,
        ["instance"],
        [F.desc("samples"), "pid", "wait_type", "wait_event"],
        count,
    )
