"""Streaming jobs over the server logs."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import first_matching_label, fill_null
from fleetlake.functions.times import DAY, MINUTE, ceil_time, evaluation_times
from fleetlake.plans.logs.parsing import LINE_KEYS, parse_server_lines, severity_of
from fleetlake.sources.stored import ControlTable, StoredTable
from fleetlake.sources.timed import TimePartitionedTable
from fleetlake.sources.workspace import output_folder
from fleetlake.streaming.runner import SINGLE_PASS, Journal, StreamOptions, run_stream

RATE_WINDOW = 5 * MINUTE
RATE_LOG_LEVELS = {"error_rate": "ERROR", "warning_rate": "WARNING", "log_rate": "LOG"}


def _stream_parsed_lines(
    spark: SparkSession, data_dir: str, pace: StreamOptions
) -> DataFrame:
    return parse_server_lines(
        pace.follow(spark, data_dir, "log_lines").filter("job = 'server'")
    )


def _count_lines_per_day(
    lines_table: StoredTable, changed_days: Collection[str]
) -> dict[date, int]:
    """Return the line count for each stored day, scanning only partitions that changed or have no cached count."""
    counts = ControlTable(lines_table.root.parent / "lines_per_day")
    days = {partition.removeprefix("day=") for partition in lines_table.partitions} - {
        "unparsed"
    }
    stale_partitions = {
        f"day={day}" for day in days if day in changed_days or day not in counts.values
    }
    counts.upsert(
        **dict(
            lines_table.read(stale_partitions.__contains__)
            .groupBy("day")
            .count()
            .collect()
        )
    )
    return {date.fromisoformat(day): int(counts.values[day]) for day in days}


def _latest_day_with_min_support(lines_per_day: Mapping[date, int]) -> date | None:
    """Return the latest day with at least two lines, and at least 1% of all lines, dated on or after it."""
    lines_needed = max(2, sum(lines_per_day.values()) / 100)
    for day in sorted(lines_per_day, reverse=True):
        lines_needed -= lines_per_day[day]
        if lines_needed <= 0:
            return day
    return None


@job
def server_log_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    retention_days: int | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest parsed, labelled and deduplicated server log lines into the `lines` table.

    The table is partitioned by day. Lines that fail to parse are stored in full in the 'unparsed' partition. With
    `retention_days`, partitions more than that many days before `as_of` are dropped. `as_of` defaults to the latest day
    with at least two lines, and 1% of all lines, dated on or after it, so one misdated line cannot expire any data.
    """
    folder = output_folder(spark, out_dir, "server-logs")
    lines_table = StoredTable(folder / "lines", partition_by=["day"], sort_by=LINE_KEYS)
    lines = _stream_parsed_lines(spark, data_dir, pace).select(
        *LINE_KEYS,
        "parsed",
        "logged_at",
        "pid",
        "user_name",
        "db_name",
        "log_level",
        severity_of("log_level").alias("severity"),
        "message",
        fill_null(F.expr("string(date(logged_at))"), "unparsed").alias("day"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A redelivered line has the same day, so deduplication only needs to check the batch's own day partitions.
        batch_days = (
            batch.agg(F.collect_set("day")).first()[0] if lines_table.folders else []
        )
        lines_table.append_new(
            batch.distinct(),
            LINE_KEYS,
            lambda partition: partition.removeprefix("day=") in batch_days,
        )
        if retention_days is not None:
            if reference_date := as_of or _latest_day_with_min_support(
                _count_lines_per_day(lines_table, batch_days)
            ):
                lines_table.drop(
                    lambda partition: partition
                    < f"day={reference_date - retention_days * DAY}"
                )

    lines_table.create(lines)
    run_stream(lines, process_batch, folder, pace, [lines_table])
    return lines_table.read().drop("day")


def log_rates(entries: DataFrame) -> DataFrame:
    """Compute trailing-window log rates and alerts per instance and minute. Entries are pre-aggregated by minute."""
    count_conditions = {
        name: F.col("log_level") == level for name, level in RATE_LOG_LEVELS.items()
    }
    count_conditions |= {
        "deadlocks": F.col("is_deadlock"),
        "fatals": F.col("log_level") == "FATAL",
    }
    return (
        entries.groupBy("instance", ceil_time("logged_at", MINUTE).alias("minute"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn(
            "eval_at", F.explode(evaluation_times("minute", RATE_WINDOW, MINUTE))
        )
        .groupBy("instance", "eval_at")
        .agg(
            *[
                (F.sum(rate_col) / RATE_WINDOW.total_seconds()).alias(rate_col)
                for rate_col in RATE_LOG_LEVELS
            ],
            F.sum("deadlocks").alias("deadlocks"),
            F.sum("fatals").alias("fatals"),
        )
        .withColumn(
            "severity",
            first_matching_label(
                {"critical": F.col("fatals") > 0, "warning": F.col("deadlocks") > 0}
            ),
        )
    )


@job
def log_rate_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
) -> DataFrame:
    """Maintain five-minute log rates per level in the `rates` table, with a severity for deadlocks and fatal errors."""
    folder = output_folder(spark, out_dir, "log-rates")
    entries = (
        _stream_parsed_lines(spark, data_dir, pace)
        .filter("parsed")
        .select(
            *LINE_KEYS,
            "logged_at",
            "log_level",
            F.col("message").contains("deadlock detected").alias("is_deadlock"),
        )
    )
    journal = Journal(entries, "logged_at", LINE_KEYS, folder, pace)
    return journal.maintain(
        TimePartitionedTable(folder / "rates", "eval_at"), log_rates, RATE_WINDOW
    )
