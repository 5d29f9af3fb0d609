"""User activity reports built from the `AUDIT:` entries in the server logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.text import join_distinct_names
from fleetlake.functions.times import HOUR
from fleetlake.operators.ranking import newest
from fleetlake.plans.logs.parsing import LINE_KEYS, read_server_entries
from fleetlake.sources.stored import ControlTable, StoredTable
from fleetlake.sources.workspace import output_folder

AUDIT_PREFIX = "AUDIT: "
SATURDAY = 5


def read_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read audit entries without deduplicating. Format: `AUDIT: kind,n,n,class,operation,object type,object,...`."""
    return (
        read_server_entries(spark, data_dir, containing=AUDIT_PREFIX)
        .withColumn("fields", F.split("message", ",", 8))
        .filter(F.col("message").startswith(AUDIT_PREFIX) & (F.size("fields") >= 7))
        .selectExpr(
            *LINE_KEYS,
            "logged_at",
            "user_name",
            "fields[4] AS operation",
            "nullif(fields[6], '') AS object_name"
        )
    )


@job
def audit_activity_by_user(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Count audit entries per instance, user and operation within `hours` hours of the latest entry."""
    entries = read_audit_entries(spark, data_dir)
    return (
        entries.filter(
            F.col("logged_at") > newest(entries, "logged_at", less=hours * HOUR)
        )
        .distinct()
        .groupBy("instance", "user_name", "operation")
        .agg(F.count("*").alias("operations"), F.max("logged_at").alias("last_at"))
    )


@job
def audit_access_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audited accesses and list distinct users per instance and UTC hour of day."""
    return (
        read_audit_entries(spark, data_dir)
        .select(*LINE_KEYS, "user_name", F.hour("logged_at").alias("hour_of_day"))
        .distinct()
        .groupBy("instance", "hour_of_day")
        .agg(
            F.count("*").alias("operations"),
            join_distinct_names("user_name").alias("user_names"),
        )
    )


@job
def off_hours_access(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_zone: str = "Europe/Madrid",
    first_hour: int = 8,
    last_hour: int = 20,
) -> DataFrame:
    """Find audited accesses outside local working hours (`first_hour` to `last_hour` inclusive) or on a UTC weekend.

    Writes the entries to `accesses`, and their count to `verdict` with 'OK' if there are none or 'REVIEW' otherwise.
    """
    output_path = output_folder(spark, out_dir, "off-hours")
    accesses_table = StoredTable(output_path / "accesses")
    accesses_table.replace(
        read_audit_entries(spark, data_dir)
        .withColumn(
            "local_hour",
            F.hour(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "logged_at")),
        )
        .withColumn("weekend", F.weekday("logged_at") >= SATURDAY)
        .filter(F.col("weekend") | ~F.col("local_hour").between(first_hour, last_hour))
        .distinct()
    )
    access_count = accesses_table.read().count()
    ControlTable(output_path / "verdict").upsert(
        accesses=access_count, verdict="REVIEW" if access_count else "OK"
    )
    return accesses_table.read()
