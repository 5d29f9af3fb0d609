"""Distributed global ordering of a table that is deterministic across task retries."""

import bisect
import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetlake.functions.columns import bisect_right
from fleetlake.operators.ranking import sample_approx
from fleetlake.sources.workspace import shuffle_partitions

SAMPLED_ROWS_PER_RANGE = 100


def range_partition_id(
    df: DataFrame, order_by: Sequence[str], num_partitions: int, weight: str = "1"
) -> Column:
    """Return an expression assigning each row to one of `num_partitions` contiguous ranges of roughly equal `weight`.

    `order_by` names integer columns, the last of which must be unique, so even a skewed leading key is split. Bounds
    are sampled and affect only partition balance. Unlike with `repartitionByRange`, they stay fixed across evaluations.
    """
    keyed_df = df.select(
        F.struct(*order_by).alias("key"), F.expr(weight).alias("weight")
    )
    sample = sorted(
        sample_approx(
            keyed_df,
            f"key.{order_by[-1]}",
            num_partitions * SAMPLED_ROWS_PER_RANGE,
            df.count(),
        ).collect()
    )
    cum_weights = list(itertools.accumulate(row.weight for row in sample))
    bound_indices = (
        [
            bisect.bisect_left(cum_weights, cum_weights[-1] * i / num_partitions)
            for i in range(1, num_partitions)
        ]
        if sample
        else []
    )
    bounds_json = json.dumps([sample[i].key.asDict() for i in bound_indices])
    bounds = F.from_json(F.lit(bounds_json), ArrayType(keyed_df.schema["key"].dataType))
    return bisect_right(bounds, F.struct(*order_by), num_partitions)


def with_running_offset(
    df: DataFrame, order_by: Sequence[str], length_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `length_col` over all preceding rows. See `range_partition_id` for the `order_by` requirements.

    The input should be materialized. It is shuffled once and returned sorted; two more passes read only its keys.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    ranged_df = df.withColumn(
        "_range", range_partition_id(df, order_by, num_partitions, length_col)
    )
    partition_totals = dict(
        ranged_df.groupBy("_range").agg(F.sum(length_col)).collect()
    )
    partition_offsets = list(
        itertools.accumulate(
            (partition_totals.get(i, 0) for i in range(num_partitions)), initial=0
        )
    )
    range_start = F.get(
        F.from_json(F.lit(json.dumps(partition_offsets)), "array<bigint>"), "_range"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = range_start + F.sum(length_col).over(running_window) - F.col(length_col)
    return (
        ranged_df.repartitionById(num_partitions, "_range")
        .withColumn(output_col, offset)
        .drop("_range")
    )
