"""Sales reports. Facts are pre-aggregated by key before dimension joins to avoid customer or product skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import MONEY_SUM, finite_or_null
from fleetlake.functions.times import DAY
from fleetlake.operators.joins import join_dimension, join_lookup
from fleetlake.operators.ranking import newest, top_overall
from fleetlake.sources.tables import read_table

PAID_STATUS = "P"


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers, adding `o_custkey` as the join key for orders."""
    return read_table(spark, data_dir, "customer").withColumn(
        "o_custkey", F.col("c_custkey")
    )


def _read_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products, adding `l_partkey` as the join key for line items."""
    return read_table(spark, data_dir, "part").withColumn(
        "l_partkey", F.col("p_partkey")
    )


@job
def top_customers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top customers by spend on paid orders, rounding each order to cents before summing."""
    order_total = finite_or_null("o_totalprice").cast(MONEY_SUM)
    customer_spend = (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderstatus") == PAID_STATUS)
        .groupBy("o_custkey")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(order_total).cast(MONEY_SUM).alias("spend"),
        )
        .join(_read_customers(spark, data_dir), "o_custkey")
        .select("c_custkey", "c_name", "order_count", "spend")
    )
    return top_overall(customer_spend, [F.desc("spend"), "c_custkey"], count)


@job
def best_sellers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by units sold, with their revenue before discounts."""
    product_sales = (
        read_table(spark, data_dir, "lineitem")
        .groupBy("l_partkey")
        .agg(
            F.sum(finite_or_null("l_quantity")).alias("units"),
            F.sum(finite_or_null("l_extendedprice")).alias("revenue"),
        )
        .join(_read_parts(spark, data_dir), "l_partkey")
        .select("p_partkey", "p_name", "units", "revenue")
    )
    return top_overall(product_sales, [F.desc("units"), "p_partkey"], count)


@job
def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item count, order count and revenue per product category.

    Only line items with a matching product, order and customer are included.
    """
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"),
        "o_custkey",
        (F.col("o_orderstatus") == PAID_STATUS).alias("is_paid"),
    )
    customers = _read_customers(spark, data_dir).select("o_custkey")
    parts = _read_parts(spark, data_dir).select(
        "l_partkey",
        F.col("p_type").alias("category"),
        (finite_or_null("p_retailprice") > 50).alias("is_over_50"),
    )
    return (
        join_dimension(
            read_table(spark, data_dir, "lineitem"), parts, ["l_partkey"], "l_orderkey"
        )
        .groupBy("l_orderkey", "category")
        .agg(
            F.count("*").alias("lines"),
            F.sum(finite_or_null("l_extendedprice")).alias("revenue"),
            F.count_if("is_over_50").alias("lines_over_50"),
        )
        .join(
            join_dimension(orders, customers, ["o_custkey"], "l_orderkey", "left_semi"),
            "l_orderkey",
        )
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.expr("sum(if(is_paid, lines_over_50, 0)) AS paid_lines_over_50"),
        )
    )


@job
def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average, minimum and maximum order value per customer segment."""
    customer_totals = (
        read_table(spark, data_dir, "orders")
        .select("o_custkey", finite_or_null("o_totalprice").alias("price"))
        .groupBy("o_custkey")
        .agg(
            F.count("*").alias("order_count"),
            F.count("price").alias("priced_orders"),
            F.sum("price").alias("revenue"),
            F.min("price").alias("min_ticket"),
            F.max("price").alias("max_ticket"),
        )
    )
    return (
        customer_totals.join(_read_customers(spark, data_dir), "o_custkey")
        .groupBy(F.col("c_mktsegment").alias("segment"))
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.expr("try_divide(sum(revenue), sum(priced_orders)) AS avg_ticket"),
            F.min("min_ticket").alias("min_ticket"),
            F.max("max_ticket").alias("max_ticket"),
        )
    )


@job
def orders_of_country(
    spark: SparkSession, data_dir: str, country: str = "NATION_1"
) -> DataFrame:
    """Return the orders placed by customers in the given country."""
    nation = read_table(spark, data_dir, "nation").filter(F.col("n_name") == country)
    customers = _read_customers(spark, data_dir).join(
        nation, F.expr("c_nationkey = n_nationkey"), "left_semi"
    )
    orders = read_table(spark, data_dir, "orders")
    matched = join_lookup(
        orders,
        customers.select("o_custkey"),
        ["o_custkey"],
        "left_semi",
        salt_by="o_orderkey",
    )
    return matched.select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"
    )


@job
def recent_order_details(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return recent orders with customer name and line item count and register the `recent_order_details` temp view."""
    orders = read_table(spark, data_dir, "orders")
    recent = orders.filter(
        F.col("o_orderdate") >= newest(orders, "o_orderdate", less=days * DAY)
    )
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS o_orderkey"
    )
    recent_line_items = join_lookup(
        line_items, recent.select("o_orderkey"), ["o_orderkey"], "left_semi"
    )
    details = (
        join_dimension(
            recent,
            _read_customers(spark, data_dir).select("o_custkey", "c_name"),
            ["o_custkey"],
            "o_orderkey",
        )
        .join(
            recent_line_items.groupBy("o_orderkey").agg(
                F.count("*").alias("line_count")
            ),
            "o_orderkey",
        )
        .select(
            "o_orderkey",
            "c_name",
            "o_orderstatus",
            "o_totalprice",
            "o_orderdate",
            "line_count",
        )
    )
    details.createOrReplaceTempView("recent_order_details")
    return details
