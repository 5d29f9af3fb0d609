"""Pairwise similarity within one vector collection: similar pairs, all pairs per group, and distribution statistics."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.vectors import cosine_similarity, l2_normalize, vector_key
from fleetlake.operators.joins import TILE_KEYS, split_into_tiles, spread
from fleetlake.operators.ranking import first_per_group
from fleetlake.operators.vector_search import as_list_array, as_matrix, normalise_rows
from fleetlake.sources.workspace import materialize

BUCKET_ROWS = 1024
SKETCH_BITS = 1024
# Tolerance, in standard deviations, for a sketch underestimating similarity. The false negative rate is 1 in 4000.
SKETCH_MARGIN = 3.5
MIN_PLANES = 4
GROUP_ROWS = 512

_PAIR_SCHEMA = pa.schema(
    {"a": pa.string(), "b": pa.string(), "similarity": pa.float64()}
)


def compare_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    min_similarity: float | None = None,
    get_vectors: Callable[[pa.Table], np.ndarray] = lambda tile: as_matrix(
        tile["embedding"]
    ),
) -> DataFrame:
    """Compute pairwise cosine `similarity` per `keys` group, as pairs `a < b` of the string column `id_col`.

    Groups are split into bounded tiles, and each tile emits only pairs at or above `min_similarity`. Without a
    threshold all pairs are emitted, and those with a zero vector have a null similarity.
    """

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _PAIR_SCHEMA.empty_table()
        cosine = (
            normalise_rows(get_vectors(left)) @ normalise_rows(get_vectors(right)).T
        )
        a, b = np.nonzero(
            np.full(cosine.shape, True)
            if min_similarity is None
            else cosine >= min_similarity
        )
        return pa.table(
            [
                left[id_col].take(a),
                right[id_col].take(b),
                pa.array(cosine[a, b], from_pandas=True),
            ],
            _PAIR_SCHEMA,
        )

    left, right = split_into_tiles(df, df, keys, (id_col, id_col), 2 * BUCKET_ROWS)
    # Re-alias the columns to avoid ambiguous references in the self-cogroup.
    right = right.select(*[F.col(column).alias(column) for column in right.columns])
    tiles = left.groupBy(*keys, *TILE_KEYS).cogroup(right.groupBy(*keys, *TILE_KEYS))
    return tiles.applyInArrow(
        compare_tile, "a string, b string, similarity double"
    ).where("a < b")


def choose_lsh_params(
    num_vectors: int, split_prob: float, recall: float, bucket_rows: int
) -> tuple[int, int]:
    """Return the number of LSH bands and of random hyperplanes per band for `num_vectors` vectors.

    Buckets hold up to about `bucket_rows` rows. For any input size, a pair that one hyperplane separates with
    probability `split_prob` collides in at least one band with probability `recall`.
    """
    planes = max(MIN_PLANES, math.floor(math.log2(max(num_vectors, 1) / bucket_rows)))
    collision_prob = min((1 - split_prob) ** planes, recall)
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)), planes


def _hyperplane_hashes(bands: int, planes: int, seed: int) -> Column:
    """Hash each embedding with random hyperplanes into a sign-bit `sketch` and LSH `buckets`, one per band."""

    @F.arrow_udf("struct<sketch binary, buckets array<bigint>>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        vectors = as_matrix(embeddings)
        normals = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], SKETCH_BITS + bands * planes)
        )
        sketch_bits, band_bits = np.split(vectors @ normals > 0, [SKETCH_BITS], axis=1)
        sketches = pa.array(map(bytes, np.packbits(sketch_bits, axis=1)), pa.binary())
        band_hashes = band_bits.reshape(len(vectors), bands, planes) @ (
            1 << np.arange(planes)
        )
        buckets = as_list_array((np.arange(bands) << planes) + band_hashes)
        return pa.StructArray.from_arrays([sketches, buckets], ["sketch", "buckets"])

    return hash_embeddings("embedding")


def _sketch_sign_vectors(tile: pa.Table) -> np.ndarray:
    """Unpack sketches into +1/-1 vectors, whose cosine is 1 minus twice the normalised Hamming distance."""
    bits = np.unpackbits(
        np.frombuffer(b"".join(tile["sketch"].to_pylist()), dtype=np.uint8)
    )
    return bits.reshape(len(tile), SKETCH_BITS).astype(np.float32) * 2 - 1


def _find_similar_vectors(
    unique_vectors: DataFrame,
    min_similarity: float,
    recall: float,
    bucket_rows: int,
    seed: int,
) -> DataFrame:
    """Find pairs of distinct vectors that meet the threshold, as `twins` keys `a` and `b` with exact `similarity`.

    A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002). Only the compact
    sketches are replicated to every band; the full vectors are joined back for the few candidate pairs.
    """
    split_prob = math.acos(min_similarity) / math.pi
    max_hamming_ratio = split_prob + SKETCH_MARGIN * math.sqrt(
        split_prob * (1 - split_prob) / SKETCH_BITS
    )
    hashes = _hyperplane_hashes(
        *choose_lsh_params(unique_vectors.count(), split_prob, recall, bucket_rows),
        seed
    )
    banded = materialize(
        unique_vectors.select("twins", hashes.alias("hashes"))
    ).selectExpr("twins", "hashes.sketch", "explode(hashes.buckets) AS bucket")
    candidates = (
        compare_within_groups(
            banded, ["bucket"], "twins", 1 - 2 * max_hamming_ratio, _sketch_sign_vectors
        )
        .select("a", "b")
        .distinct()
    )
    return (
        candidates.join(unique_vectors.toDF("a", "first"), "a")
        .join(unique_vectors.toDF("b", "second"), "b")
        .select("a", "b", cosine_similarity("first", "second").alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )


def similar_pairs(
    vectors: DataFrame,
    min_similarity: float,
    recall: float = 0.995,
    bucket_rows: int = BUCKET_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Find item pairs `id_a < id_b` whose exact cosine `similarity` is at least `min_similarity`.

    Identical vectors are deduplicated before the search and always match each other. Others are compared only within
    LSH buckets: a pair at the threshold is found with probability `recall`, and closer pairs with higher probability.
    """
    keyed = vectors.withColumn("twins", vector_key("embedding"))
    item_keys = materialize(keyed.select("item_id", "twins"))
    unique_vectors = materialize(
        first_per_group(keyed, ["twins"], ["item_id"]).select("twins", "embedding")
    )
    identical_pairs = (
        item_keys.groupBy("twins")
        .count()
        .where("count > 1")
        .selectExpr("twins", "twins", "1D")
    )
    key_pairs = _find_similar_vectors(
        unique_vectors, min_similarity, recall, bucket_rows, seed
    ).union(identical_pairs)

    # Heavily duplicated vectors fan out into many pairs, so the join from vector keys back to items is also tiled.
    first_items = materialize(key_pairs.join(item_keys.toDF("first_id", "a"), "a"))
    second_items = item_keys.toDF("second_id", "b")
    left, right = split_into_tiles(
        first_items, second_items, ["b"], ("first_id", "second_id"), bucket_rows
    )
    return (
        left.join(right, ["b", *TILE_KEYS])
        .where("a != b OR first_id < second_id")
        .selectExpr(
            "least(first_id, second_id) AS id_a",
            "greatest(first_id, second_id) AS id_b",
            "similarity",
        )
    )


def _summarise_groups(
    vectors: DataFrame,
    num_vectors: int,
    summarise: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
    seed: int = 42,
) -> DataFrame:
    """Hash-partition all `num_vectors` items into small groups by id and summarise the pairs within each group.

    `summarise` receives the pairs' cosines and a two-row array of their ids, smaller id first. Every item is included,
    every pair is equally likely to be sampled, and the sample is deterministic.
    """

    def summarise_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item_id")
        unit_vectors = normalise_rows(as_matrix(group["embedding"]))
        pairs = np.triu_indices(len(group), 1)
        return pa.table(
            summarise(
                (unit_vectors @ unit_vectors.T)[pairs],
                group["item_id"].to_numpy()[np.stack(pairs)],
            )
        )

    group_no = F.pmod(
        F.xxhash64(F.lit(seed), "item_id"), max(1, num_vectors // GROUP_ROWS)
    )
    bucketed = vectors.select("item_id", "embedding", group_no.alias("group_no"))
    return (
        spread(bucketed, "group_no")
        .groupBy("group_no")
        .applyInArrow(summarise_group, schema)
    )


def count_pairs_by_similarity(
    vectors: DataFrame, num_vectors: int, edges: Sequence[float]
) -> DataFrame:
    """Count uniformly sampled `pairs` by `band_no`, the number of ascending `edges` at or below their similarity."""

    def count_bands(cosines: np.ndarray, ids: np.ndarray) -> dict:
        bands = np.searchsorted(edges, cosines, side="right")
        return {
            "band_no": np.arange(len(edges) + 1),
            "pairs": np.bincount(bands, minlength=len(edges) + 1),
        }

    return _summarise_groups(
        vectors, num_vectors, count_bands, "band_no bigint, pairs bigint"
    )


def extreme_pairs(vectors: DataFrame, num_vectors: int) -> DataFrame:
    """Return `similarity`, `id_a` and `id_b` for the least and most similar pair in each group of a uniform sample.

    The sample covers all pairs or over 250,000 of them, so it almost certainly reaches the 0.01% tails.
    """

    def select_extremes(cosines: np.ndarray, ids: np.ndarray) -> dict:
        indices = [cosines.argmin(), cosines.argmax()] if len(cosines) else []
        return {
            "similarity": cosines[indices],
            "id_a": ids[0, indices],
            "id_b": ids[1, indices],
        }

    return _summarise_groups(
        vectors,
        num_vectors,
        select_extremes,
        "similarity double, id_a bigint, id_b bigint",
    )


def mean_similarity(vectors: DataFrame) -> Column:
    """Compute the exact mean pairwise cosine from the norm of the summed unit vectors; null if there are no pairs."""
    sums = (
        vectors.select(
            F.posexplode(l2_normalize(F.col("embedding").cast("array<double>")))
        )
        .groupBy("pos")
        .agg(F.sum("col").alias("total"), F.count("*").cast("double").alias("items"))
    )
    return sums.selectExpr(
        "try_divide(sum(total * total) - max(items), max(items) * (max(items) - 1))"
    ).scalar()
