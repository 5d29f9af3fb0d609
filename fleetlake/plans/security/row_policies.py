"""Row-level security policies on the order table.

The administrator sees every order, a client ('client:<id>') sees their own, and an agent sees the orders that are
not cancelled in the regions granted to them. A session may write only rows of the customer it acts for.
"""

import re
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import MONEY_SUM, map_value
from fleetlake.functions.json import json_string, parse_document
from fleetlake.functions.times import utc_now
from fleetlake.operators.joins import join_lookup
from fleetlake.plans.orders.model import ORDER_TABLE, read_order_changes
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import literal_table, read_table
from fleetlake.sources.workspace import materialize, output_folder

ADMINISTRATOR = "admin"
CLIENT_PREFIX = "client:"
VISIBLE_TO_AGENTS = "status != 'cancelado'"

# Default region grants, used when no grants table is provided.
GRANT_SCHEMA = "principal string, region string"
DEFAULT_GRANTS = (
    ("agente_norte", "Norte"),
    ("agente_norte", "Este"),
    ("agente_sur", "Sur"),
    ("agente_sur", "Oeste"),
)

# Fallback principal for sessions without a customer, keyed by the node they are connected to.
NODE_PRINCIPALS = {"n1": ADMINISTRATOR, "n2": "agente_norte", "n3": "agente_sur"}
ACCESS_LOG_SCHEMA = (
    "request_id bigint, accessed_at timestamp_ntz, user_name string, row_count bigint"
)


def read_agent_grants(spark: SparkSession, grants_path: str | None) -> DataFrame:
    if grants_path is None:
        return literal_table(spark, DEFAULT_GRANTS, GRANT_SCHEMA)
    return spark.read.schema(GRANT_SCHEMA).parquet(grants_path).distinct()


def read_orders_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    region = json_string(parse_document("payment", "region"), "region")
    return read_table(spark, data_dir, "shop_orders").withColumn("region", region)


def session_principal() -> Column:
    """Return the principal of the session that made a change."""
    client = F.concat(F.lit(CLIENT_PREFIX), F.col("actor_id").cast("string"))
    return F.coalesce(client, map_value("node", NODE_PRINCIPALS), F.lit("unknown"))


def _filter_visible_orders(
    orders: DataFrame, principal: str, grants: DataFrame
) -> DataFrame:
    if principal == ADMINISTRATOR:
        return orders
    if re.fullmatch(rf"{CLIENT_PREFIX}-?[0-9]+", principal):
        return orders.filter(
            F.col("customer_id")
            == F.lit(principal.removeprefix(CLIENT_PREFIX)).try_cast("bigint")
        )
    principal_grants = grants.filter(F.col("principal") == principal)
    return (
        orders.filter(VISIBLE_TO_AGENTS)
        .join(principal_grants, "region", "left_semi")
        .select(*orders.columns)
    )


def readable_orders(orders: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one row per order and authorized `reader`. Grants apply to agents only."""
    agent_grants = grants.filter(
        (F.col("principal") != ADMINISTRATOR)
        & ~F.col("principal").startswith(CLIENT_PREFIX)
    )
    orders_by_role = (
        orders.withColumn("reader", F.lit(ADMINISTRATOR)),
        orders.withColumn(
            "reader",
            F.concat(F.lit(CLIENT_PREFIX), F.col("customer_id").cast("string")),
        ),
        orders.filter(VISIBLE_TO_AGENTS).join(
            agent_grants.withColumnRenamed("principal", "reader"), "region"
        ),
    )
    return reduce(DataFrame.unionByName, orders_by_role)


def _expand_by_principal(order_aggregates: DataFrame, grants: DataFrame) -> DataFrame:
    """Expand aggregates by `customer_id`, `region` and `open_to_agents` to one row per authorized `principal`."""
    admin_and_client = F.array(
        F.lit(ADMINISTRATOR),
        F.concat(F.lit(CLIENT_PREFIX), F.col("customer_id").cast("string")),
    )
    agent_aggregates = order_aggregates.filter("open_to_agents").join(grants, "region")
    return order_aggregates.withColumn(
        "principal", F.explode(admin_and_client)
    ).unionByName(agent_aggregates)


def _append_access_log(access_events: DataFrame, folder: SharedPath) -> DataFrame:
    """Append `ACCESS_LOG_SCHEMA` rows to `access_log`, skipping requests already logged, and return the table."""
    access_log = StoredTable(folder / "access_log")
    constants = "'SELECT' AS operation", f"'{ORDER_TABLE}' AS object_name"
    entries = access_events.selectExpr(
        "request_id", "accessed_at", "user_name", *constants, "row_count"
    )
    access_log.append_new(entries, ["request_id"])
    return access_log.read()


@job
def visible_orders(
    spark: SparkSession,
    data_dir: str,
    principal: str = "agente_norte",
    grants_path: str | None = None,
    status: str | None = None,
    out_dir: str | None = None,
    request_id: int | None = None,
) -> DataFrame:
    """Return the orders that `principal` may read, optionally filtered by `status`. Unknown principals get no rows.

    `grants_path` points to a Parquet grants table. The read is recorded in `access_log` once per `request_id`, which
    defaults to a random negative id.
    """
    orders = read_orders_with_region(spark, data_dir).select(
        "order_id", "customer_id", "status", "total", "region"
    )
    requested_orders = (
        orders if status is None else orders.filter(F.col("status") == status)
    )
    visible = _filter_visible_orders(
        requested_orders, principal, read_agent_grants(spark, grants_path)
    )
    entry = (
        -1 - secrets.randbits(62) if request_id is None else request_id,
        utc_now(),
        principal,
        visible.count(),
    )
    _append_access_log(
        literal_table(spark, [entry], ACCESS_LOG_SCHEMA),
        output_folder(spark, out_dir, "order-access"),
    )
    return visible


@job
def order_access_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grants_path: str | None = None,
) -> DataFrame:
    """Record in `access_log` the read that precedes each order change, with the number of orders visible to it.

    Each read filters on the change's old status, or covers all statuses if that is null. Reads are not executed
    individually: order counts are aggregated once per principal and status, then joined to the requests.
    """
    order_counts = materialize(
        read_orders_with_region(spark, data_dir)
        .groupBy(
            "customer_id",
            "region",
            "status",
            F.expr(VISIBLE_TO_AGENTS).alias("open_to_agents"),
        )
        .count()
    )
    # A null status means "all statuses". Wrapping it in a struct makes the join key null-safe.
    visible_counts = (
        _expand_by_principal(order_counts, read_agent_grants(spark, grants_path))
        .withColumn(
            "status", F.explode(F.array_distinct(F.array("status", F.lit(None))))
        )
        .groupBy(
            F.col("principal").alias("user_name"), F.struct("status").alias("asked_for")
        )
        .agg(F.sum("count").alias("row_count"))
    )
    requests = read_order_changes(spark, data_dir).select(
        F.col("change_id").alias("request_id"),
        F.col("commit_ts").alias("accessed_at"),
        session_principal().alias("user_name"),
        F.struct(F.col("old_status").alias("status")).alias("asked_for"),
    )
    access_events = join_lookup(
        requests.distinct(),
        visible_counts,
        ["user_name", "asked_for"],
        "left",
        salt_by="request_id",
    )
    return _append_access_log(
        access_events.fillna(0, "row_count"),
        output_folder(spark, out_dir, "order-access"),
    )


@job
def row_policy_reads(
    spark: SparkSession, data_dir: str, grants_path: str | None = None
) -> DataFrame:
    """Summarize the orders visible to the administrator, each agent and each client, per region.

    Orders are pre-aggregated by customer and region, so the policies are applied to the aggregates.
    """
    order_aggregates = materialize(
        read_orders_with_region(spark, data_dir)
        .groupBy(
            "customer_id", "region", F.expr(VISIBLE_TO_AGENTS).alias("open_to_agents")
        )
        .agg(F.count("*").alias("orders"), F.sum("total").alias("total"))
    )
    return (
        _expand_by_principal(order_aggregates, read_agent_grants(spark, grants_path))
        .groupBy("principal", "region")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total").cast(MONEY_SUM).alias("total_sum"),
        )
    )


@job
def row_policy_write_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split order inserts and updates into the `accepted` and `refused` tables, and return the refused writes."""
    reason = F.expr(
        """
        CASE WHEN actor_id IS NULL THEN 'no_actor'
             WHEN op = 'U' AND old_customer_id IS DISTINCT FROM actor_id THEN 'foreign_row'
             WHEN new_customer_id IS DISTINCT FROM actor_id THEN 'foreign_result' END"""
    )
    writes = (
        read_order_changes(spark, data_dir)
        .filter("op IN ('I', 'U')")
        .distinct()
        .withColumn("reason", reason)
    )
    folder = output_folder(spark, out_dir, "write-check")
    StoredTable(folder / "accepted").replace(
        writes.filter("reason IS NULL").drop("reason")
    )
    refused_table = StoredTable(folder / "refused")
    refused_table.replace(writes.filter("reason IS NOT NULL"))
    return refused_table.read().select(
        "change_id", "order_id", "op", "actor_id", "reason"
    )
