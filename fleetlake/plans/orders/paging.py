"""List orders newest first: offset pagination, cursor pagination and latest orders per customer.

For a single page, query the order table directly. For many pages, `order_listing` writes a presorted table once, so
each request reads only the few Parquet pages that hold its rows, regardless of offset.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.times import time_literal
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.ranking import number_rows, top_per_group
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder

PAGE_SIZE = 20
LISTING_COLUMNS = ["order_id", "customer_id", "created_at", "status", "total"]

# With OFFSET n, every task sends n rows to a single task. Above this total, use row numbering instead.
MAX_SKIPPED_ROWS = 1_000_000
# Each listing row stores a `horizon` for data skipping: the timestamp of a row at least this many positions before it.
HORIZON_ROWS = 1024


def _newest_first() -> list[Column]:
    return [F.desc("created_at"), F.desc("order_id")]


@job
def order_page_cursors(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all orders, newest first, and return one row per page with the cursor for the next page."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "created_at")
    return (
        number_rows(orders, _newest_first(), "row_no")
        .groupBy(F.ceil(F.col("row_no") / page_size).alias("page_no"))
        .agg(
            F.count("*").cast("int").alias("order_count"),
            F.min_by("order_id", "row_no").alias("first_order_id"),
            F.min("created_at").alias("last_created_at"),
            F.max_by("order_id", "row_no").alias("last_order_id"),
        )
    )


@job
def order_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all orders, numbered newest first, to the `listing` table so pages can be read without a full scan.

    Pass the output directory as `listing_dir` to `order_page_by_offset` or `order_page_by_cursor`. The listing is a
    snapshot of the orders as of this run.
    """
    numbered = number_rows(
        read_table(spark, data_dir, "shop_orders").select(*LISTING_COLUMNS),
        _newest_first(),
        "row_no",
    )
    block = F.expr(f"(row_no - 1) div {HORIZON_ROWS}")
    block_starts = numbered.filter((F.col("row_no") - 1) % HORIZON_ROWS == 0)
    horizons = block_starts.select(
        (block + 1).alias("block"), F.col("created_at").alias("horizon")
    )
    with_horizons = join_lookup(
        numbered.withColumn("block", block), horizons, ["block"], "left"
    )
    listing = StoredTable(
        output_folder(spark, out_dir, "order-listing") / "listing", sort_by=["row_no"]
    )
    horizon = F.coalesce("horizon", time_literal(datetime.max)).alias("horizon")
    listing.replace(
        with_horizons.select("row_no", *LISTING_COLUMNS, horizon).repartitionByRange(
            "row_no"
        )
    )
    return listing.read().drop("horizon")


def _read_listing(spark: SparkSession, listing_dir: str) -> DataFrame:
    return StoredTable(SharedPath(spark, listing_dir) / "listing").read()


@job
def order_page_by_offset(
    spark: SparkSession,
    data_dir: str,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    listing_dir: str | None = None,
) -> DataFrame:
    """Return a page of orders by 1-based page number, using the stored listing if `listing_dir` is given."""
    offset = (page_no - 1) * page_size
    if listing_dir:
        numbered = _read_listing(spark, listing_dir)
    else:
        orders = read_table(spark, data_dir, "shop_orders").select(*LISTING_COLUMNS)
        if offset * orders.rdd.getNumPartitions() <= MAX_SKIPPED_ROWS:
            return orders.orderBy(*_newest_first()).offset(offset).limit(page_size)
        numbered = number_rows(orders, _newest_first(), "row_no")
    page = numbered.filter(F.col("row_no").between(offset + 1, offset + page_size))
    return page.orderBy("row_no").limit(page_size).select(*LISTING_COLUMNS)


@job
def order_page_by_cursor(
    spark: SparkSession,
    data_dir: str,
    last_created_at: datetime | None = None,
    last_order_id: int | None = None,
    page_size: int = PAGE_SIZE,
    listing_dir: str | None = None,
) -> DataFrame:
    """Return the page of orders after a cursor, or the first page if no cursor is given.

    The scan skips orders newer than the cursor. If `listing_dir` is given, it reads the stored listing and also skips
    much older orders.
    """
    if (last_created_at is None) != (last_order_id is None):
        raise ValueError("a cursor consists of both last_created_at and last_order_id")
    if last_created_at is None:
        return order_page_by_offset(spark, data_dir, 1, page_size, listing_dir)
    orders = (
        _read_listing(spark, listing_dir)
        if listing_dir
        else read_table(spark, data_dir, "shop_orders")
    )
    created_at = F.col("created_at")
    cursor_ts = time_literal(last_created_at)
    page_filter = (created_at < cursor_ts) | (
        (created_at == cursor_ts) & (F.col("order_id") < last_order_id)
    )
    if listing_dir and page_size <= HORIZON_ROWS:
        page_filter &= F.col("horizon") >= cursor_ts
    return (
        orders.filter(page_filter)
        .select(*LISTING_COLUMNS)
        .orderBy(*_newest_first())
        .limit(page_size)
    )


@job
def customer_latest_orders(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest `count` orders for each customer."""
    latest = top_per_group(
        read_table(spark, data_dir, "shop_orders"),
        ["customer_id"],
        _newest_first(),
        count,
    )
    return latest.select(
        "customer_id", "place", "order_id", "created_at", "status", "total"
    )
