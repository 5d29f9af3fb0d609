"""Exact percentiles for groups of any size. Spark's own `percentile` holds a group's values in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small
from fleetlake.operators.sequences import ChunkedSequence
from fleetlake.sources.workspace import materialize


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    chunk_width: float = 65_536,
) -> DataFrame:
    """Compute continuous percentiles per key from a histogram with one row per (key, value), counted in `frequency`.

    The percentile at fraction p is the value at position p * (n - 1), interpolated between its two neighbours.
    `extra_aggs` are additional aggregate expressions over the histogram's rows.
    """
    histogram = materialize(histogram)
    sequence = ChunkedSequence(
        keys, [value_col], F.floor(F.col(value_col) / chunk_width)
    )
    group_sizes = broadcast_if_small(
        histogram.groupBy(*keys).agg(F.sum("frequency").alias("_size"))
    )
    ranked = sequence.running_sum(histogram, F.col("frequency"), "_up_to").join(
        group_sizes, list(keys)
    )

    def percentile(fraction: float) -> Column:
        position = (F.col("_size") - 1) * fraction
        lower, upper = (
            F.min(F.when(F.col("_up_to") > rank, F.col(value_col).cast("double")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *extra_aggs, *[percentile(p).alias(name) for name, p in fractions.items()]
    )
