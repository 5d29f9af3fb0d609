"""Load, export and retention jobs for application logs."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    first_matching_label,
    is_null_or_not_in,
    fill_null,
)
from fleetlake.functions.times import DAY, naive_utc, time_literal, utc_now
from fleetlake.operators.reconcile import require_same_rows
from fleetlake.sources.csv_files import read_csv, write_csv
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import ControlTable, StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder

# Values allowed by the log table's constraints.
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
ENVIRONMENTS = ("production", "staging", "development", "testing")
MAX_NAME_LENGTH = 100

EXPORT_SCHEMA = "logged_at timestamp_ntz, http_method string, message string"


def normalise(records: DataFrame) -> DataFrame:
    """Trim and uppercase `log_level`, and trim and lowercase `environment`."""
    return records.withColumns(
        {
            "log_level": F.upper(F.trim("log_level")),
            "environment": F.lower(F.trim("environment")),
        }
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add `reject_reason`, the first constraint violated after normalisation. Original values are preserved."""
    violations = {
        "time": F.isnull("logged_at"),
        "level": is_null_or_not_in("log_level", LEVELS),
        "application": fill_null(F.length("application") > MAX_NAME_LENGTH, True),
        "environment": is_null_or_not_in("environment", ENVIRONMENTS),
        "message": F.isnull("message"),
    }
    normalised = normalise(records.withColumn("original", F.struct("*")))
    return normalised.select(
        "original.*", first_matching_label(violations).alias("reject_reason")
    )


def _open_records_table(folder: SharedPath) -> StoredTable:
    return StoredTable(
        folder / "records", partition_by=["log_date"], sort_by=["logged_at"]
    )


def _with_date(records: DataFrame) -> DataFrame:
    return records.withColumn("log_date", F.col("logged_at").cast("date"))


@job
def app_log_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise and load application log records, quarantining those that fail validation.

    Valid records go to `records`, partitioned by day, and rejected records go to `quarantine` unmodified. IDs that
    are already stored are skipped.
    """
    folder = output_folder(spark, out_dir, "app-logs")
    validated = with_reject_reason(read_table(spark, data_dir, "app_logs"))
    accepted = normalise(validated.filter("reject_reason IS NULL")).drop(
        "reject_reason"
    )
    records = _open_records_table(folder)
    records.append_new(_with_date(accepted), ["log_id"])
    quarantine = StoredTable(folder / "quarantine")
    quarantine.append_new(validated.filter("reject_reason IS NOT NULL"), ["log_id"])
    return (
        records.read()
        .unionByName(normalise(quarantine.read()), allowMissingColumns=True)
        .select(
            "log_id",
            "logged_at",
            "log_level",
            "application",
            "environment",
            "reject_reason",
        )
    )


@job
def app_log_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention_days: float = 2,
    as_of: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Delete expired log records, compact the rest in timestamp order, and report row counts per day.

    Operates on the `records` table from `app_log_load`. If it is missing, the first run creates it from the input.
    Fully expired partitions are dropped without a rewrite. Only the cutoff partition and partitions fragmented by
    multiple loads are compacted, and the rewrite is committed only if its checksum matches the rows to retain.

    A dry run reports counts without writing. Retention is measured back from `as_of`, which defaults to the latest
    record's timestamp. Records with a null timestamp are retained.
    """
    table = _open_records_table(output_folder(spark, out_dir, "app-log-retention"))
    if not table.exists() and not dry_run:
        table.replace(_with_date(read_table(spark, data_dir, "app_logs")))
    before = (
        table.read()
        if table.exists()
        else _with_date(read_table(spark, data_dir, "app_logs"))
    )

    cutoff = (
        naive_utc(as_of or before.agg(F.max("logged_at")).first()[0] or utc_now())
        - retention_days * DAY
    )
    is_expired = fill_null(F.col("logged_at") < time_literal(cutoff), False)
    if not dry_run:
        cutoff_partition = f"log_date={cutoff.date()}"
        # The null-date partition's name sorts last, so it is never dropped.
        table.drop(lambda partition: partition < cutoff_partition)
        to_compact = table.crowded_partitions(max_writes=1)
        if not table.read(cutoff_partition.__eq__).filter(is_expired).isEmpty():
            to_compact.add(cutoff_partition)
        if to_compact:
            to_keep = table.read(to_compact.__contains__).filter(~is_expired)
            table.replace(
                to_keep,
                to_compact.__contains__,
                lambda df: require_same_rows(to_keep, df, "compacted days"),
            )

    counted = before.select(
        "log_date", F.lit(1).alias("before"), is_expired.cast("int").alias("deleted")
    )
    retained = (before.filter(~is_expired) if dry_run else table.read()).select(
        "log_date", F.lit(1).alias("kept")
    )
    return (
        counted.unionByName(retained, allowMissingColumns=True)
        .groupBy("log_date")
        .agg(
            *[
                fill_null(F.sum(metric), 0).alias(f"rows_{metric}")
                for metric in ("before", "deleted", "kept")
            ]
        )
    )


def read_current_export(
    spark: SparkSession, out_dir: str, export_date: date, level: str = "INFO"
) -> DataFrame:
    """Read the latest verified export for a date and level. Raises KeyError if there is none."""
    exports = ControlTable(SharedPath(spark, out_dir) / "exports")
    return read_csv(spark, exports.values[f"{export_date} {level}"], EXPORT_SCHEMA)


@job
def app_log_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "INFO",
    export_date: date | None = None,
) -> DataFrame:
    """Export the timestamp, HTTP method and message for one log level to CSV, and return the rows read back.

    Each export is written to a new folder under its date, today by default. The `exports` control table tracks the
    current folder for each date and level, and is updated only after the files are reconciled with the source.
    Use `read_current_export` to read the current export.
    """
    folder = output_folder(spark, out_dir, "app-log-export")
    records = read_table(spark, data_dir, "app_logs").filter(
        F.col("log_level") == level
    )
    records = records.select("logged_at", "http_method", "message")
    day = (export_date or utc_now().date()).isoformat()
    export_path = str(folder / day / uuid.uuid4().hex)
    write_csv(records, export_path)
    exported = read_csv(spark, export_path, EXPORT_SCHEMA)
    require_same_rows(records, exported, f"CSV export to {export_path}")
    ControlTable(folder / "exports").upsert(**{f"{day} {level}": export_path})
    return exported
