"""Top-k selection, latest records, sampling and row numbering."""

import itertools
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName
from fleetlake.functions.times import interval
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.tables import literal_table
from fleetlake.sources.workspace import materialize

MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def newest(df: DataFrame, time_col: str, less: timedelta = timedelta()) -> Column:
    """Return the latest timestamp minus `less`. Reports measure age against it so that reruns are reproducible.

    The subtraction is inside the scalar subquery because only a bare subquery is pushed down as a Parquet filter.
    """
    return df.agg(F.max(time_col) - interval(less)).scalar()


def latest_time_with_quorum(df: DataFrame, time_col: ColumnOrName) -> date | None:
    """Return the latest timestamp or date reached by at least two rows and 1% of rows, or None if there is none.

    Retention cutoffs are based on this value, so that one bad clock cannot expire all other data.
    """
    count = df.agg(F.count(time_col)).first()[0]
    return (
        df.agg(F.percentile_approx(time_col, min(0.99, 1 - 1.5 / count))).first()[0]
        if count > 1
        else None
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark applies the limit map-side, which shrinks skewed groups before the shuffle. It only does so for `k` up to a
    session threshold; above that, an extra window limits each input partition first.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", rank).filter(F.col("place") <= k)

    if k > int(df.sparkSession.conf.get(MAP_SIDE_LIMIT_SETTING)):
        df = take_top_k(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return take_top_k(df, *keys)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1).drop("place")


def top_overall(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows, with their rank in `place`. Each task keeps its own top `k`, avoiding a global sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def sample_approx(
    df: DataFrame, key: str, size: int, row_count: int, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of about `size` out of `row_count` rows. `key` must be unique."""
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), key), max(row_count, 1)) < size)


def sample_at_most(
    df: DataFrame, key: str, size: int, row_count: int, seed: int = 42
) -> DataFrame:
    """Like `sample_approx`, but capped at `size` rows. Sampling first avoids fetching `size` rows from every task."""
    return (
        sample_approx(df, key, 2 * size, row_count, seed)
        .orderBy(F.xxhash64(F.lit(seed), key))
        .limit(size)
    )


def latest_rows_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the rows with the latest timestamp for each key, including ties."""
    latest = broadcast_if_small(df.groupBy(key).agg(F.max(time_col).alias(time_col)))
    return df.join(latest, [key, time_col], "left_semi")


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 in a total order, without moving the data to a single partition.

    The data is range-partitioned and sorted, and each partition is offset by the row count of those before it. It is
    materialized in between because Spark resamples the range boundaries every time a plan is executed.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition, regardless of table size.
    stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    start_numbers = itertools.accumulate((size for _, size, _ in stats), initial=1)
    offsets = [
        (part_id, start - min_id)
        for (part_id, _, min_id), start in zip(stats, start_numbers, strict=False)
    ]
    joined = sorted_df.join(
        F.broadcast(
            literal_table(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return joined.select(*df.columns, F.expr("_serial + _shift").alias(output_col))
