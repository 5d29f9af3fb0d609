"""Broadcast, salting and repartitioning helpers for joins with unevenly sized or skewed inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from fleetlake.functions.columns import fill_null
from fleetlake.sources.workspace import (
    estimated_bytes,
    has_small_inputs,
    is_evidently_small,
    materialize,
    shuffle_partitions,
)

MAX_BROADCAST_BYTES = 64 << 20
# Per-row overhead of a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 48
# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 << 20
TILE_KEYS = ["left_block", "right_block"]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on the in-memory size of a value within a row, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return fill_null(F.octet_length(value), 0).cast("bigint") + 16
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(16).cast("bigint"),
        )
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _estimate_value_bytes(
            F.map_keys(value), keys_type
        ) + _estimate_value_bytes(F.map_values(value), values_type)
    if isinstance(kind, ArrayType):
        overhead_bytes = F.lit(24).cast("bigint")
        return fill_null(
            F.aggregate(
                value,
                overhead_bytes,
                lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
            ),
            8,
        )
    return F.lit(24 if kind.typeName() == "decimal" else 8).cast("bigint")


def fits_broadcast(side: DataFrame) -> bool:
    """Check whether the estimated size, including strings and arrays, fits the broadcast limit. Triggers one scan."""
    row_bytes = _estimate_value_bytes(F.struct("*"), side.schema) + ROW_OVERHEAD_BYTES
    return side.agg(fill_null(F.sum(row_bytes), 0)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_fits(materialized: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the limit; otherwise the join shuffles."""
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def broadcast_if_count_fits(side: DataFrame, count: int) -> DataFrame:
    """Like `broadcast_if_fits`, but skip the scan for all-numeric schemas by estimating size from the row count."""
    if not all(isinstance(field.dataType, NumericType) for field in side.schema):
        return broadcast_if_fits(side)
    row_bytes = ROW_OVERHEAD_BYTES + 24 * len(side.columns)
    return F.broadcast(side) if count * row_bytes <= MAX_BROADCAST_BYTES else side


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join with a large DataFrame that may have a hot key.

    By default, Spark only detects that the aggregate is small after shuffling the other side. If it is large, Spark
    does not split a hot key, because the aggregate is already partitioned by the join key. Once materialized and
    measured, the aggregate is either broadcast or reshuffled, which lets adaptive query execution (AQE) handle the skew.
    """
    return side if is_evidently_small(side) else broadcast_if_fits(materialize(side))


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys by `row_id` to distribute them across partitions.

    A key is hot if its row count exceeds half the average partition size, so there are at most twice as many hot keys
    as partitions. Only the `table` rows for hot keys are replicated, once per half partition of rows. Detecting hot
    keys takes a pass over `rows`, unless `counted_in` names a column of `table` that holds the row count per key.
    """
    keys = list(keys)
    max_salts = 2 * shuffle_partitions(rows.sparkSession)
    key_counts = (
        table.select(*keys, counted_in) if counted_in else rows.groupBy(*keys).count()
    ).toDF(*keys, "_rows")
    salt_count = F.ceil(
        F.col("_rows") * max_salts / key_counts.agg(F.sum("_rows")).scalar()
    ).alias("_salts")
    hot_keys = F.broadcast(
        materialize(
            key_counts.filter("_rows > 1")
            .select(*keys, salt_count)
            .filter("_salts > 1")
        )
    )
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    row_salt = F.pmod(
        F.xxhash64(row_id),
        F.when(has_null_key, max_salts).otherwise(fill_null("_salts", 1)),
    )
    all_salts = F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    salted_rows = (
        rows.join(hot_keys, keys, "left").withColumn("_salt", row_salt).drop("_salts")
    )
    replicated_table = (
        table.join(hot_keys, keys, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_dimension(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join with a file-backed dimension table, by broadcast if its file size allows and `join_salted` otherwise."""
    if is_evidently_small(table):
        return rows.join(table, list(keys), how)
    return join_salted(rows, table, keys, row_id, how)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Materialize a lookup table and join with it, using a broadcast join if its measured size allows.

    Larger tables use a sort-merge join. If a key may be hot, set `salt_by` to a column that distinguishes its rows.
    """
    materialized = materialize(table)
    if fits_broadcast(materialized):
        return rows.join(F.broadcast(materialized), list(keys), how)
    if salt_by:
        return join_salted(rows, materialized, keys, salt_by, how)
    return rows.join(materialized.hint("merge"), list(keys), how)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions for a CPU-bound stage.

    AQE coalesces partitions by size alone, which would leave such a stage with too few tasks.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def spread_unless_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition highly compressible rows for a sort, where coalescing by shuffle size would overload each task.

    Partitions of a small input can still be coalesced, to avoid the overhead of many empty tasks.
    """
    return rows.repartition(*keys) if has_small_inputs(rows) else spread(rows, *keys)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan before a CPU-bound stage if it is too small to give every core a full input split."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if estimated_bytes(scan) < parallelism * ROW_GROUP_BYTES
        else scan
    )


def split_into_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join so that it can run on `keys + TILE_KEYS` in tiles of bounded size.

    For each key, both sides are hashed by row id into blocks of about `block_rows` rows, and each pair of left and
    right blocks forms one tile. Any two rows with equal keys are therefore paired exactly once. Rows of small keys are
    not replicated. If `keys` is empty, all rows are treated as one key.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / block_rows).alias("left_blocks"),
        F.ceil(F.count_if(~F.col("is_left")) / block_rows).alias("right_blocks"),
    )
    if keys:
        hot_keys = broadcast_if_small(
            block_counts.filter("left_blocks > 1 OR right_blocks > 1")
        )
        sides_with_counts = [
            side.join(hot_keys, list(keys), "left") for side in (left, right)
        ]
    else:
        count_literals = {
            name: F.lit(block_count)
            for name, block_count in block_counts.first().asDict().items()
        }
        sides_with_counts = [side.withColumns(count_literals) for side in (left, right)]

    def assign_tiles(
        rows: DataFrame, row_id: str, this_side: str, other_side: str
    ) -> DataFrame:
        this_block_count = fill_null(f"{this_side}_blocks", 1)
        other_block_count = fill_null(f"{other_side}_blocks", 1)
        return (
            rows.filter(other_block_count > 0)
            .withColumn(
                f"{this_side}_block", F.pmod(F.xxhash64(row_id), this_block_count)
            )
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0).cast("bigint"), other_block_count - 1)),
            )
            .drop("left_blocks", "right_blocks")
            .transform(spread, *keys, *TILE_KEYS)
        )

    return assign_tiles(sides_with_counts[0], ids[0], "left", "right"), assign_tiles(
        sides_with_counts[1], ids[1], "right", "left"
    )


def join_on_substring(
    texts: DataFrame, text: str, search_terms: DataFrame, term_col: str
) -> DataFrame:
    """Inner join where the `text` column contains `term_col`, using an equi-join instead of a filtered cross join.

    Each text is exploded into its distinct substrings, limited to the lengths that occur among the search terms.
    """
    term_lengths = search_terms.agg(F.collect_set(F.length(term_col))).scalar()

    def extract_substrings(length: Column) -> Column:
        start_positions = F.sequence(F.lit(1), F.length(text) - length + 1)
        return F.transform(start_positions, lambda start: F.substr(text, start, length))

    valid_lengths = F.filter("_lengths", lambda length: length <= F.length(text))
    candidates = F.explode(
        F.array_distinct(F.flatten(F.transform(valid_lengths, extract_substrings)))
    )
    return (
        texts.withColumn("_lengths", term_lengths)
        .select(*texts.columns, candidates.alias(term_col))
        .join(search_terms, term_col)
    )
