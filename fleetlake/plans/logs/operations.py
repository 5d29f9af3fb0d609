"""Ingestion and reports for backup script, backup validation and cluster manager logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import first_matching_label, fill_null
from fleetlake.functions.times import (
    DATE_TIME_PATTERN,
    try_parse_timestamp,
    strict_time,
)
from fleetlake.plans.logs.parsing import (
    FILE_KEYS,
    LINE_KEYS,
    file_line_sequence,
    read_log_lines,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import output_folder

# Line regex for each log job. The three capture groups are timestamp, status and message.
LINE_FORMATS = {
    "backup": rf"(?s)^\[({DATE_TIME_PATTERN})\] +(INICIO|FIN|PASS|FAIL|INFO|ERROR) *:? *(.*)",
    "validate": rf"(?s)^\[({DATE_TIME_PATTERN})\] +(PASS|FAIL) *:? *(.*)",
    "ha": rf"(?s)^({DATE_TIME_PATTERN},\d{{3}}) (INFO|WARNING|ERROR|DEBUG|CRITICAL) +(.*)",
}

# Cluster manager events by class. Unlisted events are classified as 'INFO'.
EVENT_CLASSES = {
    "FAILOVER": ("repmgrd_failover_promote", "standby_promote"),
    "RECOVERY": ("repmgrd_upstream_reconnect", "standby_register"),
    "INIT": ("primary_register",),
    "DAEMON": ("repmgrd_reload", "repmgrd_start"),
}


def _line_field(group_index: int) -> Column:
    return F.coalesce(
        *[
            F.when(
                F.col("job") == job_name,
                F.regexp_extract("line_text", pattern, group_index),
            )
            for job_name, pattern in LINE_FORMATS.items()
        ]
    )


@job
def operations_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse backup, validation and cluster manager logs into the `operations` table, partitioned by job.

    Unparseable lines keep their full text as the message. Lines that are already stored are skipped.
    """
    is_parsed = F.isnotnull("logged_at")
    lines = (
        read_log_lines(spark, data_dir, *LINE_FORMATS)
        .distinct()
        .withColumn(
            "logged_at", try_parse_timestamp(F.translate(_line_field(1), ",", "."))
        )
        .select(
            *LINE_KEYS,
            "job",
            is_parsed.alias("parsed"),
            "logged_at",
            F.when(is_parsed, _line_field(2)).alias("status"),
            F.when(is_parsed, _line_field(3))
            .otherwise(F.col("line_text"))
            .alias("message"),
        )
    )
    operations = StoredTable(
        output_folder(spark, out_dir, "operations-logs") / "operations",
        partition_by=["job"],
    )
    operations.append_new(lines, LINE_KEYS)
    return operations.read()


@job
def backup_validation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed checks per backup validation run, and classify the run as failed, valid or unfinished."""
    status = F.regexp_extract("line_text", r"^\[[^\]]+\] +(INICIO|FIN|PASS|FAIL)", 1)
    status_lines = (
        read_log_lines(spark, data_dir, "validate")
        .select(*LINE_KEYS, status.alias("status"))
        .filter("status != ''")
        .distinct()
    )
    return (
        file_line_sequence()
        .latest(
            status_lines,
            F.expr("if(status = 'INICIO', line_no, NULL)"),
            "start_line_no",
        )
        .filter("start_line_no IS NOT NULL")
        .groupBy(*FILE_KEYS, "start_line_no")
        .agg(
            F.expr("count_if(status = 'PASS') AS passed"),
            F.expr("count_if(status = 'FAIL') AS failed"),
            F.expr("""CASE WHEN any(status = 'FAIL') THEN 'failed'
                           WHEN any(status = 'FIN') THEN 'valid'
                           ELSE 'unfinished' END AS verdict"""),
        )
    )


@job
def failover_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the cluster manager's `node|event|success|time|detail` notifications and append them to `events`."""
    node, event, success, time, detail = (
        F.nullif(F.get("fields", index), F.lit("")) for index in range(5)
    )
    classified = (
        read_log_lines(spark, data_dir, "failover")
        .distinct()
        .withColumn("fields", F.split("line_text", r"\|", 5))
        .select(
            *LINE_KEYS,
            fill_null(node, "?").alias("node"),
            fill_null(event, "unknown").alias("event"),
            first_matching_label(
                {name: event.isin(*members) for name, members in EVENT_CLASSES.items()},
                "INFO",
            ).alias("event_class"),
            first_matching_label({"OK": success == "1"}, "FAIL").alias("status"),
            strict_time(time).alias("event_at"),
            fill_null(detail, "sin detalle").alias("detail"),
        )
    )
    events = StoredTable(output_folder(spark, out_dir, "failover-events") / "events")
    events.append_new(classified, LINE_KEYS)
    return events.read()
