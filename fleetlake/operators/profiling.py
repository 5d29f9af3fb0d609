"""Table profiling in a single scan, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    map_value,
    fill_null,
    make_struct,
    explode_records,
)
from fleetlake.operators.ranking import top_per_group
from fleetlake.sources.tables import literal_table

# Sketch sizes: distinct counts are typically within 0.8%, and frequencies within 0.1% of the row count.
HLL_LOG_BUCKETS = 14
TRACKED_VALUES = 5000


def breakdown(
    df: DataFrame,
    dimensions: Mapping[str, str],
    aggs: Sequence[Column],
    largest_by: str,
    limits: Mapping[str, int],
) -> DataFrame:
    """Compute `aggs` per `dimension` and `member`, plus a grand total row in which both are 'all'.

    `dimensions` maps each dimension name to a string column. A dimension listed in `limits` keeps only its top N
    members, ranked by the aggregate `largest_by`.
    """
    members = explode_records(
        *[
            make_struct(dimension=name, member=F.col(column))
            for name, column in dimensions.items()
        ]
    )
    groups = df.select("*", members).groupBy("dimension", "member").agg(*aggs)
    is_limited = F.col("dimension").isin(*limits)
    order_by = [F.desc(largest_by), F.asc_nulls_last("member")]
    top_members = top_per_group(
        groups.filter(is_limited), ["dimension"], order_by, max(limits.values())
    )
    return (
        df.agg(F.lit("all").alias("dimension"), F.lit("all").alias("member"), *aggs)
        .unionByName(groups.filter(~is_limited))
        .unionByName(
            top_members.filter(F.col("place") <= map_value("dimension", limits)).drop(
                "place"
            )
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact null fraction and sketch estimates of its distinct count and most common value."""
    unpivoted = df.select(
        explode_records(
            *[
                make_struct(column_name=name, value=F.col(name).cast("string"))
                for name in columns
            ]
        )
    )
    stats = unpivoted.groupBy("column_name").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("filled"),
        # The HLL sketch ignores empty strings, so hash the values first.
        F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.when(F.isnotnull("value"), F.xxhash64("value")), HLL_LOG_BUCKETS
            )
        ).alias("distinct_estimate"),
        # Request the top two values, since the most frequent may be null.
        F.expr(
            f"get(filter(approx_top_k(value, 2, {TRACKED_VALUES}), top -> top.item IS NOT NULL), 0) AS common"
        ),
        F.min("value").alias("any_value"),
    )
    column_names = literal_table(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    # The sketch returns nothing if there are no heavy hitters; any value is then about as common as the others.
    return column_names.join(stats, "column_name", "left").select(
        "column_name",
        fill_null("row_count", 0).alias("row_count"),
        F.expr("(row_count - filled) / row_count AS null_fraction"),
        fill_null(F.least("distinct_estimate", "filled"), 0).alias("distinct_estimate"),
        F.coalesce("common.item", "any_value").alias("common_value"),
        F.expr("coalesce(common.count, if(filled > 0, 1, NULL)) AS common_count"),
    )


def order_correlation(scan: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Compute the correlation (-1 to 1) between each numeric column of a Parquet scan and the physical row order.

    Near -1 or 1, a range filter on the column skips most row groups; near 0 it skips none. Correlation is computed
    per file and averaged, weighted by each file's non-null count.
    """
    unpivot_expr = explode_records(
        *[
            make_struct(column_name=name, value=value.cast("double"))
            for name, value in columns.items()
        ]
    )
    correlation = "try_divide(covar_pop(position, value), stddev_pop(position) * stddev_pop(value))"
    return (
        scan.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("position"),
            unpivot_expr,
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "file")
        .agg(F.count("*").alias("filled"), F.expr(correlation).alias("of_file"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("files"),
            F.sum("filled").alias("filled"),
            F.expr(
                "sum(of_file * filled) / sum(filled) FILTER (WHERE of_file IS NOT NULL) AS correlation"
            ),
        )
    )
