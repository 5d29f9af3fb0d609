"""Table and index maintenance reports. Each instance's inventory is one input row, which bounds window sizes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import select_struct_fields, fill_null, percent
from fleetlake.functions.text import size_text
from fleetlake.functions.times import seconds_between
from fleetlake.operators.ranking import top_per_group
from fleetlake.sources.tables import read_table

RELATION_KEYS = ["instance", "schema_name", "relation_name"]
MIN_DEAD_ROWS = 100


def read_relations(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the instance catalogs as one row per instance and table, with the given table fields."""
    tables = select_struct_fields(
        "relation_list", "schema_name", "relation_name", *fields
    )
    return read_table(spark, data_dir, "instance_catalogs").select(
        "instance", "captured_at", F.inline(tables)
    )


def sum_over_indexes(field: str) -> Column:
    """Sum a field over a table's indexes, returning 0 if the table has none."""
    return fill_null(
        F.aggregate(
            f"index_list.{field}",
            F.lit(0).cast("bigint"),
            lambda total, value: total + value,
        ),
        0,
    )


@job
def vacuum_plan(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    min_dead_pct: float = 20,
    max_idle_hours: float = 24,
) -> DataFrame:
    """List tables that are bloated or overdue for a vacuum, ranked by priority within each instance."""
    tables = read_relations(
        spark, data_dir, "live_rows", "dead_rows", "last_vacuum", "last_autovacuum"
    )
    if schema is not None:
        tables = tables.filter(F.col("schema_name") == schema)
    is_bloated = (F.col("dead_rows") > MIN_DEAD_ROWS) & (
        F.round("dead_pct", 1) >= min_dead_pct
    )
    priority_window = Window.partitionBy("instance").orderBy(
        F.desc("bloated"), F.desc("dead_rows"), *RELATION_KEYS
    )
    return (
        tables.withColumn(
            "dead_pct", percent("dead_rows", F.expr("live_rows + dead_rows"))
        )
        .withColumn(
            "idle_hours",
            seconds_between(F.coalesce("last_autovacuum", "last_vacuum"), "captured_at")
            / 3600,
        )
        .select(
            *RELATION_KEYS,
            "dead_rows",
            "dead_pct",
            fill_null(is_bloated, False).alias("bloated"),
            "idle_hours",
            fill_null(F.col("idle_hours") > max_idle_hours, True).alias("stale"),
        )
        .filter("bloated OR stale")
        .withColumn("place", F.row_number().over(priority_window))
    )


@job
def index_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused and duplicate indexes.

    An index is a duplicate if another index on the same table has the same key columns and a name that sorts earlier.
    """
    earlier_duplicates = F.expr(
        """
        filter(index_list, twin ->
            size(key_columns) > 0 AND twin.key_columns = key_columns AND twin.index_name < index_name)"""
    )
    return (
        read_relations(spark, data_dir, "index_list")
        .select(*RELATION_KEYS, "index_list", F.inline("index_list"))
        .select(
            *RELATION_KEYS,
            "index_name",
            (F.col("scans") == 0).alias("unused"),
            F.array_min(earlier_duplicates["index_name"]).alias("duplicate_of"),
            "index_bytes",
        )
        .filter("unused OR duplicate_of IS NOT NULL")
    )


@job
def storage_ranking(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Rank the largest tables of each instance, with their schema size, index usage and cache hit ratio."""
    table_sizes = (
        read_relations(
            spark,
            data_dir,
            "data_bytes",
            "seq_scans",
            "blks_hit",
            "blks_read",
            "index_list",
        )
        .withColumns(
            {
                "index_bytes": sum_over_indexes("index_bytes"),
                "index_scans": sum_over_indexes("scans"),
            }
        )
        .withColumn("total_bytes", F.expr("data_bytes + index_bytes"))
        .withColumn(
            "schema_bytes",
            F.sum("total_bytes").over(Window.partitionBy("instance", "schema_name")),
        )
    )
    return top_per_group(
        table_sizes,
        ["instance"],
        [F.desc("total_bytes"), "schema_name", "relation_name"],
        count,
    ).select(
        "instance",
        "place",
        "schema_name",
        "relation_name",
        "total_bytes",
        "index_bytes",
        "schema_bytes",
        size_text("total_bytes").alias("size_text"),
        percent("index_scans", F.expr("index_scans + seq_scans + 1")).alias(
            "index_scan_pct"
        ),
        fill_null(percent("blks_hit", F.expr("blks_hit + blks_read")), 100.0).alias(
            "cache_hit_pct"
        ),
    )


@job
def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize table count, row counts, size and cache hit ratio per instance and schema."""
    total_bytes = F.sum(F.col("data_bytes") + sum_over_indexes("index_bytes"))
    return (
        read_relations(
            spark,
            data_dir,
            "live_rows",
            "dead_rows",
            "data_bytes",
            "blks_hit",
            "blks_read",
            "index_list",
        )
        .groupBy("instance", "schema_name")
        .agg(
            F.count("*").alias("table_count"),
            F.sum("live_rows").alias("live_rows"),
            F.sum("dead_rows").alias("dead_rows"),
            total_bytes.alias("total_bytes"),
            fill_null(
                percent(F.sum("blks_hit"), F.expr("sum(blks_hit + blks_read)")), 100.0
            ).alias("cache_hit_pct"),
        )
        .withColumn("size_text", size_text("total_bytes"))
    )
