"""Reports on nested order lines and payment JSON."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import MONEY_SUM, fill_null
from fleetlake.functions.json import (
    json_contains,
    json_number,
    json_text,
    parse_document,
    parse_pattern,
)
from fleetlake.sources.tables import read_table
from fleetlake.sources.timed import Span


@job
def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored total differs from the sum of their lines minus the discount. Prices include tax."""
    lines_sum = F.aggregate(
        "order_lines",
        F.lit(0).cast(MONEY_SUM),
        lambda acc, line: (acc + fill_null(line.quantity * line.unit_price, 0)).cast(
            MONEY_SUM
        ),
    )
    return (
        read_table(spark, data_dir, "shop_orders")
        .withColumn("lines_sum", fill_null(lines_sum, 0))
        .select(
            "order_id",
            fill_null(F.array_size("order_lines"), 0).alias("line_count"),
            "lines_sum",
            "total",
            F.expr("total - (lines_sum - discount)")
            .cast(MONEY_SUM)
            .alias("difference"),
        )
        .filter("difference != 0")
    )


@job
def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and amounts by status, payment gateway and currency."""
    return (
        read_table(spark, data_dir, "shop_orders")
        .withColumn(
            "payment", parse_document("payment", "pasarela", "moneda", "importe")
        )
        .select(
            "status",
            "total",
            json_text("payment", "pasarela").alias("gateway"),
            json_text("payment", "moneda").alias("currency"),
            json_number("payment", "importe").alias("amount"),
        )
        .groupBy("status", "gateway", "currency")
        .agg(
            F.count("*").alias("order_count"),
            F.count("amount").alias("with_amount"),
            F.avg("amount").alias("avg_amount"),
            F.sum("total").cast(MONEY_SUM).alias("total_sum"),
        )
    )


@job
def order_search(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "pendiente",
    payment_has: str = '{"moneda": "EUR"}',
    day: date | None = None,
    customer_id: int | None = None,
    order_id: int | None = None,
) -> DataFrame:
    """Return orders matching all given filters. Defaults to pending orders paid in euros.

    `payment_has` is a JSON object that the order's payment must contain, including nested objects and arrays. Filter
    values are passed as literals, never interpolated into SQL. `day` is converted to a timestamp range to allow
    Parquet predicate pushdown.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    for column, value in {
        "status": status or None,
        "customer_id": customer_id,
        "order_id": order_id,
    }.items():
        if value is not None:
            orders = orders.filter(F.col(column) == F.lit(value))
    if day is not None:
        orders = orders.filter(
            Span(
                datetime.combine(day, time.min), datetime.combine(day, time.max)
            ).holds("created_at")
        )
    matching_orders = orders.filter(
        json_contains("payment", parse_pattern(payment_has, "payment_has"))
    )
    return matching_orders.select(
        "order_id", "customer_id", "created_at", "status", "total", "payment"
    )
