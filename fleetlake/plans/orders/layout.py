"""Orders partitioned by calendar quarter, enabling partition pruning for date range queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import MONEY_SUM
from fleetlake.functions.times import time_literal
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder

_QUARTER_START = "make_date(order_year, order_quarter * 3 - 2, 1)"


class QuarterlyOrders:
    """The order table, partitioned by the year and quarter of `created_at` and sorted by it within each file."""

    def __init__(self, root: SharedPath) -> None:
        self.table = StoredTable(
            root, partition_by=["order_year", "order_quarter"], sort_by=["created_at"]
        )

    @staticmethod
    def _with_quarter(orders: DataFrame) -> DataFrame:
        return orders.withColumns(
            {
                "order_year": F.year("created_at"),
                "order_quarter": F.quarter("created_at"),
            }
        )

    def store(self, orders: DataFrame) -> None:
        self.table.replace(self._with_quarter(orders))

    def rewrite_quarter(self, orders: DataFrame, year: int, quarter: int) -> None:
        """Overwrite one quarter's partition with the matching rows of `orders`, leaving other partitions untouched."""
        quarter_orders = self._with_quarter(orders).filter(
            (F.col("order_year") == year) & (F.col("order_quarter") == quarter)
        )
        self.table.replace(
            quarter_orders,
            lambda partition: partition == f"order_year={year}/order_quarter={quarter}",
        )

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return orders created between `start` (inclusive) and `end` (exclusive)."""
        start_ts = time_literal(start)
        end_ts = time_literal(end)
        quarter_start = F.expr(_QUARTER_START)
        return (
            self.table.read()
            .filter(
                (quarter_start < end_ts) & (F.add_months(quarter_start, 3) > start_ts)
            )
            .filter((F.col("created_at") >= start_ts) & (F.col("created_at") < end_ts))
        )


@job
def quarterly_order_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all orders partitioned by calendar quarter, then summarize the stored table by quarter and status."""
    quarterly_orders = QuarterlyOrders(
        output_folder(spark, out_dir, "quarterly-orders") / "orders"
    )
    quarterly_orders.store(read_table(spark, data_dir, "shop_orders"))
    quarter_end = F.date_sub(F.add_months(F.expr(_QUARTER_START), 3), 1)
    return (
        quarterly_orders.table.read()
        .groupBy("order_year", "order_quarter", "status")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total").cast(MONEY_SUM).alias("total_sum"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
            F.count_if(F.col("created_at").cast("date") == quarter_end).alias(
                "last_day_orders"
            ),
        )
    )
