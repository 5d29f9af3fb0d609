"""Near-duplicate detection for embeddings: p-stable LSH generates candidates, and exact cosine similarity verifies them.

Pairs are never materialized as rows. Tasks return only link counts and enough edges to preserve connectivity.

Large groups of duplicates also avoid pairwise comparison. Vectors within half the threshold angle of one *pivot* are
all within the full angle of each other, so each is compared only with the pivot and their link counts are derived from
the group size. Pivots are the minimum ids of the buckets.

A looser cluster around such an id (the `crowd` column) would collide in almost every hash table. It is therefore
treated as an extra bucket whose members are compared once, and the LSH buckets skip pairs within the same cluster.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import is_finite, fill_null
from fleetlake.functions.vectors import cosine_similarity
from fleetlake.llm import ragged
from fleetlake.llm.components import connected_components, to_star_edges
from fleetlake.llm.corpus import deduplicate_by_id
from fleetlake.llm.stable_hashing import StableHashing
from fleetlake.operators.joins import join_lookup, spread
from fleetlake.sources.workspace import Scratch, materialize

BLOCK_ROWS = 256
MATMUL_BATCH_ROWS = 1024
# Cluster radius, as a multiple of the threshold angle.
CLUSTER_RADIUS = 1.5
# Prevents rounding errors from putting two vectors with the same pivot just below the threshold.
PIVOT_MARGIN = 1e-9


def _normalize_rows(values: np.ndarray, count: int) -> np.ndarray:
    matrix = values.astype(np.float64).reshape(count, -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _shared_buckets(vectors: DataFrame, hashing: StableHashing) -> DataFrame:
    """Return `bucket`, `vec_id` and `leader` (the bucket's minimum id) for buckets with more than one vector."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in pc.unique(lengths):
                same_length = batch.filter(pc.equal(lengths, length))
                for start in range(0, len(same_length), MATMUL_BATCH_ROWS):
                    rows = same_length[start : start + MATMUL_BATCH_ROWS]
                    buckets = hashing.buckets(
                        _normalize_rows(
                            rows["embedding"].flatten().to_numpy(), len(rows)
                        )
                    )
                    ids = np.repeat(rows["vec_id"].to_numpy(), hashing.tables)
                    yield pa.record_batch({"bucket": buckets.ravel(), "vec_id": ids})

    entries = vectors.mapInArrow(hash_vectors, "bucket bigint, vec_id bigint")
    sizes = entries.groupBy("bucket").agg(
        F.min("vec_id").alias("leader"), F.count("*").alias("size")
    )
    return join_lookup(
        entries, sizes.filter("size > 1").drop("size"), ["bucket"], salt_by="vec_id"
    )


def _assign_pivots(
    members: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each member's `pivot`, with that pivot's member `count` and cluster id (`crowd`).

    The pivot is the smallest leader of the member's buckets within half the threshold angle, or else the member itself.
    The cluster id is the smallest leader within `CLUSTER_RADIUS` of any of the pivot's members.
    """
    candidates = materialize(
        members.select("vec_id", "leader").distinct().join(vectors, "vec_id")
    )
    leaders = candidates.filter("vec_id = leader").selectExpr(
        "leader", "embedding AS leading"
    )

    def min_leader_within(angle_factor: float) -> Column:
        is_close = (
            F.col("cosine")
            >= math.cos(angle_factor * math.acos(min_cosine)) + PIVOT_MARGIN
        )
        return F.min(F.when(is_close, F.col("leader")).otherwise(F.col("vec_id")))

    with_leaders = join_lookup(candidates, leaders, ["leader"], salt_by="vec_id")
    by_member = with_leaders.withColumn(
        "cosine", cosine_similarity("embedding", "leading")
    ).groupBy("vec_id")
    assignments = materialize(
        by_member.agg(
            min_leader_within(0.5).alias("pivot"),
            min_leader_within(CLUSTER_RADIUS).alias("crowd"),
        )
    )
    by_pivot = assignments.groupBy("pivot").agg(
        F.count("*").alias("count"), F.min("crowd").alias("crowd")
    )
    return join_lookup(assignments.drop("crowd"), by_pivot, ["pivot"], salt_by="vec_id")


def _assign_comparison_groups(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Assign each `vec_id` a group (`party`) in each LSH or cluster `bucket`. Pairs within a group are skipped."""
    lsh_members = join_lookup(
        members, pivots["vec_id", "crowd"], ["vec_id"]
    ).selectExpr("bucket", "vec_id", "crowd AS party")
    return lsh_members.union(pivots.select(F.xxhash64("crowd"), "vec_id", "pivot"))


def _tiles(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Split buckets into blocks and collect the `entries` of each block pair (`low`, `high`) to be compared.

    Members of a bucket's largest comparison group get dedicated blocks, which are not compared with each other.
    """
    group_sizes = members.groupBy("bucket", "party").count()
    layout = group_sizes.groupBy("bucket").agg(
        F.max_by("party", "count").alias("main_party"),
        F.ceil(F.max("count") / BLOCK_ROWS).alias("main_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK_ROWS).alias("other_blocks"),
    )
    id_hash = F.xxhash64("vec_id")
    is_main = F.col("party") == F.col("main_party")
    block = F.when(
        is_main, F.pmod(id_hash, "main_blocks") + F.col("other_blocks")
    ).otherwise(F.pmod(id_hash, "other_blocks"))
    n_partners = F.col("other_blocks") + F.when(is_main, 0).otherwise(
        F.col("main_blocks")
    )
    tile_rows = (
        join_lookup(
            members, layout.filter("other_blocks > 0"), ["bucket"], salt_by="vec_id"
        )
        .select(
            "bucket",
            "vec_id",
            "party",
            block.alias("block"),
            n_partners.alias("partners"),
        )
        .join(vectors, "vec_id")
        .withColumn("partner", F.expr("explode(sequence(0L, partners - 1))"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tile_keys = ["bucket", "low", "high"]
    entries = F.collect_list(F.struct("vec_id", "party", "block", "embedding"))
    return (
        spread(tile_rows, *tile_keys).groupBy(*tile_keys).agg(entries.alias("entries"))
    )


def _compare_tiles(
    tiles: pa.RecordBatch, hashing: StableHashing, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield a three-row array per tile with links: linked ids, their link counts and their minimum reachable ids."""
    entries = tiles["entries"].flatten()
    all_ids, all_groups, all_blocks = (
        entries.field(name).to_numpy() for name in ("vec_id", "party", "block")
    )
    values = entries.field("embedding").flatten().to_numpy()
    value_offsets = ragged.lengths_to_offsets(
        pc.list_value_length(entries.field("embedding")).to_numpy()
    )
    bounds = itertools.pairwise(
        ragged.lengths_to_offsets(pc.list_value_length(tiles["entries"]).to_numpy())
    )
    keys = zip(
        *(tiles[name].to_numpy() for name in ("bucket", "low", "high")), strict=True
    )
    for (start, end), (bucket, low, high) in zip(bounds, keys, strict=True):
        ids = all_ids[start:end]
        groups = all_groups[start:end]
        blocks = all_blocks[start:end]
        unit_vectors = _normalize_rows(
            values[value_offsets[start] : value_offsets[end]], end - start
        )
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        rows, columns = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )
        pairs = np.stack([left[rows], right[columns]])
        pairs = pairs[
            :,
            (groups[pairs[0]] != groups[pairs[1]])
            & ((low < high) | (pairs[0] < pairs[1])),
        ]
        if not pairs.size:
            continue
        # A pair may collide in several hash tables, so count it only in the first. Cluster buckets belong to no table.
        buckets = hashing.buckets(unit_vectors)
        for table in range(np.argmax(buckets[0] == bucket)):
            if not (
                pairs := pairs[:, buckets[pairs[0], table] != buckets[pairs[1], table]]
            ).size:
                break
        linked_ids, counts = np.unique(ids[pairs], return_counts=True)
        nodes, node_roots = to_star_edges(*ids[pairs])
        roots = linked_ids.copy()
        roots[np.searchsorted(linked_ids, nodes)] = node_roots
        yield np.stack([linked_ids, counts, roots])


def deduplicate_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.95, recall: float = 0.999
) -> DataFrame:
    """Link and group rows whose `embedding`s have a double-precision cosine similarity of at least `min_cosine`.

    Returns each `vec_id` with `n_links`, the number of directly linked vectors; `component_id`, the minimum id in its
    connected component; and `kept`, true if that id is its own. Pairs below the threshold are never linked. A pair
    exactly at it is found with probability `recall`, closer pairs with higher probability, and exact duplicates always.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked. Neither are two
    vectors of different lengths.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    rows = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("bigint"), "embedding"), "vec_id"
    )
    all_finite = F.forall("embedding", lambda value: fill_null(is_finite(value), False))
    vectors = rows.filter(all_finite & F.exists("embedding", lambda value: value != 0))
    hashing = StableHashing.for_unit_vectors(rows.count(), min_cosine, recall)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            if results := list(_compare_tiles(tiles, hashing, min_cosine)):
                yield pa.record_batch(
                    list(np.hstack(results)), ["node", "n_links", "root"]
                )

    with Scratch(rows.sparkSession, "embedding-dedup") as scratch:
        members = scratch.store(_shared_buckets(vectors, hashing))
        pivots = materialize(_assign_pivots(members, vectors, min_cosine))
        tiles = _tiles(_assign_comparison_groups(members, pivots), vectors)
        tile_matches = tiles.mapInArrow(
            compare_batches, "node bigint, n_links bigint, root bigint"
        )
        matches = materialize(
            tile_matches.union(pivots.selectExpr("vec_id", "count - 1", "pivot"))
        )
    components = connected_components(
        matches.filter("root < node").select("node", "root")
    )
    linked = (
        matches.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node", "left")
    )
    return rows.join(linked, F.col("vec_id") == F.col("node"), "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "root IS NULL AS kept",
    )
