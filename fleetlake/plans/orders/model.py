"""Shared model for the order, migration and replication jobs: valid statuses and CDC row versioning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.replay import latest_versions, live_rows
from fleetlake.sources.tables import read_table

# Valid order statuses.
STATUSES = ("pendiente", "confirmado", "enviado", "entregado", "cancelado")

# Writer nodes and their regions, ordered by node number.
NODE_REGIONS = {"n1": "eu-west-1", "n2": "us-east-1", "n3": "ap-southeast-1"}

ORDER_TABLE = "shop_orders"
ROW_KEY = ["target_table", "order_id"]
ROW_VALUES = ["customer_id", "status", "total"]
COMMIT_ORDER = ["commit_ts", "node", "change_id"]
POSITION_TYPE = "struct<commit_ts timestamp_ntz, node string, change_id bigint>"
IS_ROW_CHANGE = "op IN ('I', 'U', 'D') AND order_id IS NOT NULL"


def read_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read change events for the main order table, including duplicates."""
    return read_table(spark, data_dir, "order_changes").filter(
        F.col("target_table") == ORDER_TABLE
    )


def commit_position() -> Column:
    return F.struct(*COMMIT_ORDER).alias("position")


def row_image(prefix: str) -> list[Column]:
    """Return a change's before ('old') or after ('new') image, aliased to the table's column names."""
    return [F.col(f"{prefix}_{column}").alias(column) for column in ROW_VALUES]


def initial_versions(orders: DataFrame) -> DataFrame:
    """Convert the order table extract to row versions that sort before every change."""
    return orders.select(
        F.lit(ORDER_TABLE).alias("target_table"),
        "order_id",
        *ROW_VALUES,
        F.lit(False).alias("is_deleted"),
        F.lit(None).cast(POSITION_TYPE).alias("position"),
    )


def change_versions(changes: DataFrame) -> DataFrame:
    """Convert inserts, updates and deletes to row versions."""
    return changes.filter(IS_ROW_CHANGE).select(
        *ROW_KEY, *row_image("new"), F.expr("op = 'D' AS is_deleted"), commit_position()
    )


def truncates(changes: DataFrame) -> DataFrame:
    return changes.filter("op = 'T'").select("target_table", commit_position())


def replay(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` in commit order and return the latest version of each live row."""
    latest = latest_versions(versions.unionByName(change_versions(changes)), ROW_KEY)
    return live_rows(latest, truncates(changes), "target_table")


def versions_to_rows(versions: DataFrame) -> DataFrame:
    """Convert live versions to table rows, each with the ID of the last change applied to it."""
    return versions.select(
        *ROW_KEY, *ROW_VALUES, F.col("position.change_id").alias("last_change_id")
    )
