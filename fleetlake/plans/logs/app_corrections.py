"""Validate and apply correction requests for application log records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    first_matching_label,
    is_null_or_not_in,
    fill_null,
)
from fleetlake.operators.joins import join_dimension, join_lookup
from fleetlake.operators.ranking import first_per_group
from fleetlake.operators.upserts import UpsertTable
from fleetlake.plans.logs.app_store import ENVIRONMENTS, LEVELS, MAX_NAME_LENGTH
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder

CORRECTABLE_FIELDS = (
    "log_level",
    "message",
    "application",
    "environment",
    "server_name",
    "http_status",
)


def _value_for_field(values: dict[str, Column]) -> Column:
    """Look up each row's `field_name` in `values`, returning null if there is no entry."""
    return F.coalesce(
        *[
            F.when(F.col("field_name") == field, value)
            for field, value in values.items()
        ]
    )


def validate_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add each request's normalised `value` and its `outcome`: 'applied', or the first matching rejection reason."""
    trimmed = F.btrim("new_value", F.lit(" \t\n\r"))
    value = F.col("value")
    case_normalised = _value_for_field(
        {"log_level": F.upper(trimmed), "environment": F.lower(trimmed)}
    )
    validation_rules = {
        "log_level": value.isin(*LEVELS),
        "environment": value.isin(*ENVIRONMENTS),
        "application": F.length(value) <= MAX_NAME_LENGTH,
        "server_name": F.length(value) <= MAX_NAME_LENGTH,
        "http_status": value.rlike(r"^[0-9]+\z") & value.try_cast("int").isNotNull(),
    }
    rejection_rules = {
        "no_record": F.isnull("is_stored"),
        "bad_field": is_null_or_not_in("field_name", CORRECTABLE_FIELDS),
        "empty": fill_null(value, "") == "",
        "bad_value": ~_value_for_field(validation_rules),
    }
    existing_ids = records.select("log_id", F.lit(True).alias("is_stored"))
    return (
        join_dimension(requests, existing_ids, ["log_id"], "request_id", "left")
        .withColumn("value", F.coalesce(case_normalised, trimmed))
        .select(
            *requests.columns,
            "value",
            first_matching_label(rejection_rules, "applied").alias("outcome")
        )
    )


def apply_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest requested `value` for each record and field, and set `is_changed` on records that change."""
    latest = first_per_group(
        corrections,
        ["log_id", "field_name"],
        [F.desc("requested_at"), F.desc("request_id")],
    )
    values_by_field = F.map_from_entries(
        F.collect_list(F.struct("field_name", "value"))
    )
    edits = latest.groupBy("log_id").agg(values_by_field.alias("edits"))
    updates = {
        field: F.coalesce(
            F.col("edits")[field].cast(records.schema[field].dataType), field
        )
        for field in CORRECTABLE_FIELDS
    }
    updates["is_changed"] = F.col("is_changed") | (
        F.struct(*updates.values()) != F.struct(*CORRECTABLE_FIELDS)
    )
    return (
        join_lookup(records, edits, ["log_id"], "left")
        .withColumns(updates)
        .select(*records.columns)
    )


@job
def app_log_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate correction requests, apply the valid ones, and return each request with the currently stored value.

    The `records` table holds the corrected records, and `requests` holds the full request history with outcomes. Later
    runs add new records and requests incrementally. Corrections are applied in request time order across runs, so a
    duplicate or late-arriving request never overwrites a newer one. Only id ranges that contain a changed record are
    rewritten.
    """
    folder = output_folder(spark, out_dir, "app-log-corrections")
    records_table = UpsertTable(folder / "records", "log_id")
    requests_table = StoredTable(folder / "requests")
    current_records = records_table.with_unseen(read_table(spark, data_dir, "app_logs"))
    validated = validate_requests(
        read_table(spark, data_dir, "log_corrections").distinct(), current_records
    )
    requests_table.append_new(validated, ["request_id"])
    records_table.save(
        apply_corrections(
            current_records, requests_table.read().filter("outcome = 'applied'")
        )
    )

    stored_fields = records_table.read().select("log_id", *CORRECTABLE_FIELDS)
    stored_value = _value_for_field(
        {field: F.col(field).cast("string") for field in CORRECTABLE_FIELDS}
    )
    return join_dimension(
        requests_table.read(), stored_fields, ["log_id"], "request_id", "left"
    ).select(
        "request_id",
        "log_id",
        "field_name",
        "outcome",
        stored_value.alias("stored_value"),
    )
