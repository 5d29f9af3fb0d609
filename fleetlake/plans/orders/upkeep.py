"""Order table maintenance jobs: merge incoming orders and purge old ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    first_matching_label,
    is_null_or_not_in,
    fill_null,
)
from fleetlake.functions.times import DAY, interval, time_literal
from fleetlake.operators.joins import join_dimension
from fleetlake.operators.ranking import first_per_group, number_rows
from fleetlake.operators.upserts import UpsertTable
from fleetlake.plans.orders.model import (
    COMMIT_ORDER,
    POSITION_TYPE,
    ROW_VALUES,
    STATUSES,
    commit_position,
    read_order_changes,
    row_image,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder

MERGE_MODES = ("upsert", "keep_existing")


def validate_incoming_orders(changes: DataFrame) -> DataFrame:
    """Convert inserts and updates to order rows with a normalized status, setting `reject_reason` on invalid rows."""
    reject_conditions = {
        "status": is_null_or_not_in("status", STATUSES),
        "order_id": F.isnull("order_id"),
        "customer_id": F.isnull("customer_id"),
        "total": fill_null(F.col("total") < 0, True),
    }
    return (
        changes.filter("op IN ('I', 'U')")
        .select("*", *row_image("new"))
        .withColumn("status", F.lower(F.trim("status")))
        .withColumn("reject_reason", first_matching_label(reject_conditions))
    )


def with_merge_columns(orders: DataFrame) -> DataFrame:
    """Add the metadata columns that `merge_orders` maintains, set to their initial values."""
    null_columns = {
        "actor_id": F.lit(None).cast("bigint"),
        "position": F.lit(None).cast(POSITION_TYPE),
    }
    return orders.withColumns({"outcome": F.lit("kept"), **null_columns})


def merge_orders(existing: DataFrame, incoming: DataFrame, mode: str) -> DataFrame:
    """Merge incoming rows, recording each order's `outcome` and the applied change's `actor_id` and `position`.

    'upsert' applies the latest incoming row per order; 'keep_existing' only inserts new orders, using the earliest row.
    Commit positions are compared across merges, so the result does not depend on how incoming rows are batched.
    `is_changed` is set on every order that has a row applied.
    """
    if mode not in MERGE_MODES:
        raise ValueError(f"the merge mode must be one of {MERGE_MODES}, not {mode!r}")
    overwrite = mode == "upsert"
    update_columns = [*ROW_VALUES, "actor_id", "position"]
    deduplicated = first_per_group(
        incoming.select("*", commit_position()),
        ["order_id"],
        [F.desc("position") if overwrite else F.asc("position")],
    )
    joined = existing.join(
        deduplicated.select("order_id", F.struct(*update_columns).alias("offer")),
        "order_id",
        "full",
    )
    is_newer = F.expr(
        "offer IS NOT NULL AND (position IS NULL OR offer.position > position)"
    )
    should_apply = F.isnull("outcome") | (
        is_newer if overwrite else F.expr("offer.position < position")
    )
    is_inserted = fill_null("outcome", "inserted") == "inserted"
    outcome = first_matching_label(
        {"inserted": is_inserted, "updated": should_apply}, F.col("outcome")
    )
    merged_columns = {
        name: F.when(should_apply, F.col("offer")[name]).otherwise(F.col(name))
        for name in update_columns
    }
    is_changed = should_apply | F.col("is_changed")
    return joined.withColumns(
        {**merged_columns, "outcome": outcome, "is_changed": is_changed}
    ).select(*existing.columns)


@job
def order_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge valid incoming orders into the order table in both 'upsert' and 'keep_existing' modes.

    Writes one table per mode, `quarantine` with the invalid rows, and `access_log` with a row per updated order.
    Subsequent runs merge into the stored tables and rewrite only the ID ranges containing changed orders. The merge
    is idempotent: reprocessing the same rows writes and logs nothing.
    """
    output_path = output_folder(spark, out_dir, "order-upsert")
    incoming = validate_incoming_orders(read_order_changes(spark, data_dir))
    invalid = incoming.filter("reject_reason IS NOT NULL").drop(*ROW_VALUES).distinct()
    StoredTable(output_path / "quarantine").append_new(invalid, ["change_id"])

    orders = with_merge_columns(read_table(spark, data_dir, "shop_orders"))
    merged_by_mode = {}
    for mode in MERGE_MODES:
        table = UpsertTable(output_path / mode, "order_id")
        table.save(
            merge_orders(
                table.with_unseen(orders),
                incoming.filter("reject_reason IS NULL"),
                mode,
            )
        )
        merged_by_mode[mode] = table.read().withColumn("merge_mode", F.lit(mode))

    log_columns = (
        "'UPDATE' AS operation",
        "order_id",
        "position.change_id",
        "actor_id",
        "position.commit_ts",
    )
    updates = (
        merged_by_mode["upsert"].filter("outcome = 'updated'").selectExpr(*log_columns)
    )
    StoredTable(output_path / "access_log").append_new(updates, ["change_id"])
    return (
        merged_by_mode["upsert"]
        .union(merged_by_mode["keep_existing"])
        .select("merge_mode", "order_id", *ROW_VALUES, "outcome")
    )


@job
def order_status_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only the status from each update request, provided the status is valid and the order exists.

    Each request is 'applied', 'superseded' by a later valid one, or rejected as 'illegal_status' or 'unknown_order'.
    Writes the updated `orders` and appends each request and its outcome to `access_log` once. Subsequent runs resume
    from the stored orders, which track the commit position of their status, and rewrite only the ID ranges
    containing changed orders.
    """
    output_path = output_folder(spark, out_dir, "status-update")
    requests = validate_incoming_orders(
        read_order_changes(spark, data_dir).filter("op = 'U'")
    )
    requests = requests.select(
        *COMMIT_ORDER, "order_id", "actor_id", "status"
    ).distinct()
    is_invalid_status = is_null_or_not_in("status", STATUSES)
    latest_valid = first_per_group(
        requests.filter(~is_invalid_status),
        ["order_id"],
        [F.desc(column) for column in COMMIT_ORDER],
    )
    status_updates = latest_valid.select(
        "order_id", F.struct(commit_position(), "status").alias("requested")
    )

    orders_table = UpsertTable(output_path / "orders", "order_id")
    initial_orders = read_table(spark, data_dir, "shop_orders").withColumn(
        "position", F.lit(None).cast(POSITION_TYPE)
    )
    latest = F.greatest("requested", F.struct("position", "status"))
    is_changed = F.col("is_changed") | ~latest.position.eqNullSafe(F.col("position"))
    joined = orders_table.with_unseen(initial_orders).join(
        status_updates, "order_id", "left"
    )
    updated = joined.withColumns(
        {"status": latest.status, "position": latest.position, "is_changed": is_changed}
    )
    orders_table.save(updated.drop("requested"))

    outcome_conditions = {
        "illegal_status": is_invalid_status,
        "unknown_order": F.isnull("position"),
        "applied": F.col("change_id") == F.col("position.change_id"),
    }
    positions = orders_table.read().select("order_id", "position")
    log_entries = join_dimension(
        requests, positions, ["order_id"], "change_id", "left"
    ).select(
        "change_id",
        "order_id",
        "actor_id",
        "commit_ts",
        "status",
        first_matching_label(outcome_conditions, "superseded").alias("outcome"),
    )
    access_log = StoredTable(output_path / "access_log")
    access_log.append_new(log_entries, ["change_id"])
    return access_log.read()


def plan_housekeeping(
    orders: DataFrame, cancelled_years: int, pending_days: int, batch_size: int
) -> DataFrame:
    """Add `outcome` and `new_status` to each order, and `batch_no` to processed orders."""
    as_of = time_literal(orders.agg(F.max("created_at")).first()[0])
    status = F.col("status")
    created_at = F.col("created_at")
    outcome_conditions = {
        "purged": (status == "cancelado")
        & (created_at < as_of - F.make_ym_interval(F.lit(cancelled_years))),
        "processed": (status == "pendiente")
        & (created_at < as_of - interval(pending_days * DAY)),
    }
    classified = orders.withColumn(
        "outcome", first_matching_label(outcome_conditions, "kept")
    ).withColumn(
        "new_status",
        F.expr(
            "CASE outcome WHEN 'kept' THEN status WHEN 'processed' THEN 'procesado' END"
        ),
    )
    numbered = number_rows(
        classified.filter("outcome = 'processed'"), ["created_at", "order_id"], "row_no"
    )
    batched = numbered.select(
        *classified.columns, F.ceil(F.col("row_no") / batch_size).alias("batch_no")
    )
    return classified.filter("outcome != 'processed'").unionByName(
        batched, allowMissingColumns=True
    )


@job
def order_housekeeping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cancelled_years: int = 1,
    pending_days: int = 90,
    batch_size: int = 1000,
) -> DataFrame:
    """Purge old cancelled orders and process stale pending orders in numbered batches, oldest first.

    Writes the updated `orders` and `outcome_counts`. The table is replaced atomically and depends only on the input,
    so rerunning after an interruption neither loses an order nor processes one twice.
    """
    output_path = output_folder(spark, out_dir, "order-housekeeping")
    orders = read_table(spark, data_dir, "shop_orders")
    planned = plan_housekeeping(orders, cancelled_years, pending_days, batch_size)
    retained = planned.filter("outcome != 'purged'").withColumn(
        "status", F.col("new_status")
    )
    StoredTable(output_path / "orders").replace(
        retained.select(*orders.columns, "batch_no")
    )
    StoredTable(output_path / "outcome_counts").replace(
        planned.groupBy("outcome").count()
    )
    return planned.select("order_id", "outcome", "new_status", "batch_no")
