"""Table summaries and JSON exports for comparing data across systems with no common file format."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import MONEY_SUM, finite_or_null
from fleetlake.functions.json import json_object
from fleetlake.sources.tables import read_table

# Table name -> (ID column, amount column, timestamp column), with None where the table has no such column.
INVENTORY_TABLES = {
    "customer": ("c_custkey", "c_acctbal", None),
    "part": ("p_partkey", "p_retailprice", None),
    "orders": ("o_orderkey", "o_totalprice", "o_orderdate"),
    "lineitem": (None, "l_extendedprice", "l_shipdate"),
    "shop_orders": ("order_id", "total", "created_at"),
}


@job
def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table before a migration or rollback: row count, next ID, total amount and latest timestamp."""
    summaries = [
        read_table(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.expr(f"coalesce(max({id_col}) + 1, 1)" if id_col else "NULL").alias(
                "next_id"
            ),
            F.sum(finite_or_null(amount_col).cast(MONEY_SUM))
            .cast(MONEY_SUM)
            .alias("amount_sum"),
            F.expr(f"max({timestamp_col})" if timestamp_col else "NULL").alias(
                "newest_at"
            ),
        )
        for name, (id_col, amount_col, timestamp_col) in INVENTORY_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


@job
def rows_as_json(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("customer", "part", "shop_orders"),
) -> DataFrame:
    """Export each row of the given tables as its table name and a JSON object, preserving nulls and nested values."""
    exports = [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), json_object("*").alias("row_json")
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, exports)
