"""Exact nearest-neighbour search.

Each task scores a bounded block of queries against a bounded block of items with one matrix product and emits only
each query's running top-k. A top-k window merges the partial results, so the cross join is never materialized as rows.

Queries have `query_id` and `embedding`, items have `item_id` and `embedding`, and all embeddings must be valid.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.functions.columns import map_value
from fleetlake.operators.joins import MAX_BROADCAST_BYTES, TILE_KEYS, split_into_tiles
from fleetlake.operators.ranking import top_per_group
from fleetlake.session import small_arrow_batches
from fleetlake.sources.workspace import materialize

MAX_BROADCAST_QUERIES = 10_000
TILE_ROWS = 4096
QUERIES_PER_PRODUCT = 256
ITEMS_PER_PRODUCT = 1024
TERMS_PER_PRODUCT = 1024
# Computing a hit's distance requires both of its full vectors.
HITS_PER_SLICE = 256

_HIT_SCHEMA = """
    ranking string, query_id bigint, item_id bigint, rank_score double, score double,
    similarity double, l2_distance double, dot_product double"""


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Convert one or more equal-length embeddings to a float64 matrix, optionally selecting only `rows`."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)[rows]
        .astype(np.float64)
    )


def iter_slices(rows: pa.Table | pa.Array, size: int) -> Iterator[pa.Table | pa.Array]:
    """Yield zero-copy slices of at most `size` rows."""
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row; an all-zero row becomes NaN."""
    with np.errstate(invalid="ignore"):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _incidence_matrix(lists: pa.ChunkedArray, terms: pa.Array) -> np.ndarray:
    """Build a binary matrix with a row per list and a column per term, set to 1 where the list contains the term."""
    term_idx = pc.index_in(pc.list_flatten(lists), terms).fill_null(-1).to_numpy()
    row_idx = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    incidence = np.zeros((len(lists), len(terms)), dtype=np.float32)
    incidence[row_idx[term_idx >= 0], term_idx[term_idx >= 0]] = 1
    return incidence


class ScoreBlock:
    """Pairwise metrics between queries and selected item `rows`. Each metric is a (queries, items) matrix."""

    def __init__(self, queries: pa.Table, items: pa.Table, rows: np.ndarray) -> None:
        self.queries = queries
        self.items = items.drop_columns("embedding").take(rows)
        self.rows = rows
        self.query_vectors = as_matrix(queries["embedding"])
        self.item_vectors = as_matrix(items["embedding"], rows)
        self.query_norms = np.sqrt(np.vecdot(self.query_vectors, self.query_vectors))
        self.item_norms = np.sqrt(np.vecdot(self.item_vectors, self.item_vectors))

    @cached_property
    def dot(self) -> np.ndarray:
        return self.query_vectors @ self.item_vectors.T

    @cached_property
    def cosine(self) -> np.ndarray:
        return self.dot / np.outer(self.query_norms, self.item_norms)

    @cached_property
    def distance(self) -> np.ndarray:
        scale = np.add.outer(self.query_norms**2, self.item_norms**2)
        squared = scale - 2 * self.dot
        # Nearly identical vectors suffer catastrophic cancellation here, so recompute their distances directly.
        is_imprecise = squared < 1e-6 * scale
        for query_idx in np.flatnonzero(is_imprecise.any(axis=1)):
            diffs = (
                self.item_vectors[is_imprecise[query_idx]]
                - self.query_vectors[query_idx]
            )
            squared[query_idx, is_imprecise[query_idx]] = (diffs**2).sum(axis=1)
        return np.sqrt(squared)

    def same(self, query_column: str, item_column: str) -> np.ndarray:
        """Return a mask of the query-item pairs with equal, non-null values in the given columns."""
        values = pc.unique(self.queries[query_column]).drop_null()
        query_codes = (
            pc.index_in(self.queries[query_column], values).fill_null(-1).to_numpy()
        )
        item_codes = (
            pc.index_in(self.items[item_column], values).fill_null(-2).to_numpy()
        )
        return query_codes[:, None] == item_codes

    def flag(self, column: str) -> np.ndarray:
        """Return a boolean item column as a mask, treating null as false."""
        return self.items[column].fill_null(False).to_numpy()

    def shared_terms(self, column: str) -> np.ndarray:
        """Return the fraction of each query's distinct terms found in each item; 0 for a query without terms."""
        query_terms = pc.unique(pc.list_flatten(self.queries[column]))
        common_terms = query_terms.filter(
            pc.is_in(query_terms, pc.unique(pc.list_flatten(self.items[column])))
        )
        match_counts = np.zeros((len(self.queries), len(self.items)))
        for start in range(0, len(common_terms), TERMS_PER_PRODUCT):
            terms = common_terms.slice(start, TERMS_PER_PRODUCT)
            match_counts += (
                _incidence_matrix(self.queries[column], terms)
                @ _incidence_matrix(self.items[column], terms).T
            )
        return (
            match_counts
            / np.maximum(pc.list_value_length(self.queries[column]).to_numpy(), 1)[
                :, None
            ]
        )


@dataclass(frozen=True)
class Ranking:
    """A ranking specification: the top `k` items by `score` among those that pass the `allowed` filter.

    Scores are rounded to `tie_decimals` so that the ranking does not depend on floating-point summation order. Ties
    are broken by ascending item id.
    """

    name: str
    k: int
    score: Callable[[ScoreBlock], np.ndarray] = lambda block: block.cosine
    allowed: Callable[[ScoreBlock], np.ndarray] | None = None
    tie_decimals: int | None = 6


def _top_k_indices(
    rank_scores: np.ndarray, k: int, min_scores: np.ndarray | float = -np.inf
) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's top `k` finite values at or above `min_scores`, breaking ties left to right."""
    selected = rank_scores >= np.maximum(min_scores, np.finfo(np.float64).min)
    rows_over_k = np.flatnonzero(selected.sum(axis=1) > k)
    if len(rows_over_k):
        candidate_scores = rank_scores[rows_over_k]
        kth_score = np.partition(candidate_scores, -k, axis=1)[:, [-k]]
        above = candidate_scores > kth_score
        tied = candidate_scores == kth_score
        remaining_slots = k - above.sum(axis=1)
        has_excess_ties = tied.sum(axis=1) > remaining_slots
        tied[has_excess_ties] &= (
            tied[has_excess_ties].cumsum(axis=1)
            <= remaining_slots[has_excess_ties, None]
        )
        selected[rows_over_k] = above | tied
    return np.divmod(np.flatnonzero(selected), selected.shape[1])


def _block_hits(
    block: ScoreBlock, ranking: Ranking, min_scores: np.ndarray | float
) -> pa.Table:
    """Return a block's top-k hits per query. `query` indexes the block's queries and `item` the full item batch."""
    scores = ranking.score(block)
    rank_scores = (
        scores
        if ranking.tie_decimals is None
        else np.round(scores, ranking.tie_decimals)
    )
    if ranking.allowed:
        rank_scores = np.where(ranking.allowed(block), rank_scores, -np.inf)
    query_idx, item_idx = _top_k_indices(rank_scores, ranking.k, min_scores)
    return pa.table(
        {
            "query": query_idx,
            "item": block.rows[item_idx],
            "rank_score": rank_scores[query_idx, item_idx],
            "score": scores[query_idx, item_idx],
            "similarity": block.cosine[query_idx, item_idx],
            "dot_product": block.dot[query_idx, item_idx],
        }
    )


def _top_k_hits(block_hits: Sequence[pa.Table], k: int) -> pa.Table:
    """Merge per-block hits into the top `k` per query. The blocks must be ordered by item id."""
    hits = pa.concat_tables(block_hits)
    if len(block_hits) == 1 or not len(hits):
        return hits
    order = np.argsort(hits["query"].to_numpy(), kind="stable")
    query_idx = hits["query"].to_numpy()[order]
    offsets = query_idx.searchsorted(np.arange(query_idx[-1] + 1))
    col_idx = np.arange(len(query_idx)) - offsets[query_idx]
    rank_scores = np.full((len(offsets), col_idx.max() + 1), -np.inf)
    rank_scores[query_idx, col_idx] = hits["rank_score"].to_numpy()[order]
    query_idx, col_idx = _top_k_indices(rank_scores, k)
    return hits.take(order[offsets[query_idx] + col_idx])


class _RunningTopK:
    """The scores and ids of the top `k` items seen so far for each query, in descending score order."""

    def __init__(self, query_count: int, k: int) -> None:
        self.k = k
        self.scores = np.empty((query_count, 0))
        self.item_ids = np.empty((query_count, 0), np.int64)

    def floors(self) -> np.ndarray | float:
        """Return the minimum score needed to enter each query's top-k, as a column vector."""
        return self.scores[:, -1:] if 0 < self.k == self.scores.shape[1] else -np.inf

    def admit(self, hits: pa.Table, item_ids: np.ndarray) -> pa.Table:
        """Merge `hits`, sorted by query, into the top-k and return those retained. The rest can never qualify."""
        if not len(hits):
            return hits
        query_idx = hits["query"].to_numpy()
        width = self.scores.shape[1]
        col_idx = width + np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
        padding = (0, 0), (0, col_idx.max() + 1 - width)
        scores = np.pad(self.scores, padding, constant_values=-np.inf)
        ids = np.pad(self.item_ids, padding)
        scores[query_idx, col_idx], ids[query_idx, col_idx] = (
            hits["rank_score"].to_numpy(),
            item_ids[hits["item"].to_numpy()],
        )
        top_idx = (
            np.arange(len(scores))[:, None],
            np.lexsort((ids, -scores))[:, : self.k],
        )
        self.scores, self.item_ids = scores[top_idx], ids[top_idx]
        in_top_k = np.zeros(scores.shape, dtype=bool)
        in_top_k[top_idx] = True
        return hits.filter(in_top_k[query_idx, col_idx])


def _build_hit_table(
    hits: pa.Table,
    queries: pa.Table,
    items: pa.Table,
    ranking: Ranking,
    schema: pa.Schema,
) -> pa.Table:
    query_idx = hits["query"].to_numpy()
    item_idx = hits["item"].to_numpy()
    diffs = as_matrix(queries["embedding"], query_idx) - as_matrix(
        items["embedding"], item_idx
    )
    hit_columns = {
        "ranking": pa.repeat(ranking.name, len(hits)),
        "query_id": queries["query_id"].take(query_idx),
        "l2_distance": np.linalg.norm(diffs, axis=1),
        **{
            name: hits[name]
            for name in ("rank_score", "score", "similarity", "dot_product")
        },
    }
    return pa.table(
        [
            hit_columns[name] if name in hit_columns else items[name].take(item_idx)
            for name in schema.names
        ],
        schema,
    )


class _BatchedSearch:
    """Incremental top-k search over item batches. Matrix size is bounded regardless of the query and item counts."""

    def __init__(
        self, queries: pa.Table, rankings: Sequence[Ranking], schema: pa.Schema
    ) -> None:
        self.rankings, self.schema = rankings, schema
        self.turns = [
            (
                query_batch,
                [_RunningTopK(len(query_batch), ranking.k) for ranking in rankings],
            )
            for query_batch in iter_slices(queries, QUERIES_PER_PRODUCT)
        ]

    def _best_of(
        self, block: ScoreBlock, top_k_states: Sequence[_RunningTopK]
    ) -> list[pa.Table]:
        """Return a block's hits per ranking. Only this call references the block, so it is freed before the next."""
        return [
            _block_hits(block, ranking, top_k.floors())
            for ranking, top_k in zip(self.rankings, top_k_states, strict=True)
        ]

    def hits_among(self, items: pa.Table) -> Iterator[pa.Table]:
        """Yield the hits from an item batch that enter a query's running top-k, as soon as they are computed."""
        # Sort only the row indices to avoid copying the whole item table.
        items, id_order = (
            items.combine_chunks(),
            pc.sort_indices(items["item_id"]).to_numpy(),
        )
        item_ids = (
            items["item_id"]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).min)
            .to_numpy()
        )
        blocks = [
            id_order[start : start + ITEMS_PER_PRODUCT]
            for start in range(0, len(items), ITEMS_PER_PRODUCT)
        ]
        for query_batch, top_k_states in self.turns if blocks else ():
            block_hits = [
                self._best_of(ScoreBlock(query_batch, items, rows), top_k_states)
                for rows in blocks
            ]
            for ranking, top_k, *ranking_hits in zip(
                self.rankings, top_k_states, *block_hits, strict=True
            ):
                for hits in iter_slices(
                    top_k.admit(_top_k_hits(ranking_hits, ranking.k), item_ids),
                    HITS_PER_SLICE,
                ):
                    yield _build_hit_table(
                        hits, query_batch, items, ranking, self.schema
                    )


def _search_tile(
    queries: pa.Table, items: pa.Table, rankings: Sequence[Ranking], schema: pa.Schema
) -> pa.Table:
    """Return all hits for one tile, which has a bounded number of queries, as a single table."""
    return pa.concat_tables(
        [
            schema.empty_table(),
            *_BatchedSearch(queries, rankings, schema).hits_among(items),
        ]
    )


def _filter_group(
    rows: pa.Table, within: str | None, value: pa.Scalar | None
) -> pa.Table:
    return rows if within is None else rows.filter(pc.equal(rows[within], value))


def _hit_schema(items: DataFrame, carry: Sequence[str]) -> StructType:
    schema = StructType.fromDDL(_HIT_SCHEMA)
    for column in carry:
        schema.add(column, items.schema[column].dataType)
    return schema


def _merge_hits(hits: DataFrame, rankings: Sequence[Ranking]) -> DataFrame:
    limits = {ranking.name: ranking.k for ranking in rankings}
    top_hits = top_per_group(
        hits,
        ["ranking", "query_id"],
        [F.desc("rank_score"), "item_id"],
        max(limits.values()),
    )
    return top_hits.where(F.col("place") <= map_value("ranking", limits)).drop(
        "rank_score"
    )


def nearest_in_tiles(
    queries: DataFrame,
    items: DataFrame,
    rankings: Sequence[Ranking],
    carry: Sequence[str] = (),
    within: str | None = None,
) -> DataFrame:
    """Run the `nearest` search for any number of queries by shuffling both sides into bounded tiles."""
    schema = _hit_schema(items, carry)
    arrow_schema = to_arrow_schema(schema)
    keys = [within] if within else []
    query_tiles, item_tiles = split_into_tiles(
        queries, items, keys, ("query_id", "item_id"), TILE_ROWS
    )
    tiles = query_tiles.groupBy(*keys, *TILE_KEYS).cogroup(
        item_tiles.groupBy(*keys, *TILE_KEYS)
    )
    hits = tiles.applyInArrow(
        lambda query_tile, item_tile: _search_tile(
            query_tile, item_tile, rankings, arrow_schema
        ),
        schema,
    )
    return _merge_hits(hits, rankings)


def nearest(
    queries: DataFrame,
    items: DataFrame,
    rankings: Sequence[Ranking],
    carry: Sequence[str] = (),
    within: str | None = None,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the top-k items for each query and ranking in a single scan of the items.

    The output has `ranking`, `query_id`, `place`, `item_id`, `score`, `similarity`, `l2_distance`, `dot_product` and
    the item columns in `carry`. With `within`, each query is compared only to items with the same value in that
    column, which is fastest when the items are clustered by it.

    Up to `max_broadcast` query rows are broadcast, which avoids shuffling the items. The broadcast search runs
    eagerly, streaming the items through Python one block at a time, and its result is materialized.
    """
    collected_queries = queries.limit(max_broadcast + 1).toArrow()
    if (
        len(collected_queries) > max_broadcast
        or collected_queries.nbytes > MAX_BROADCAST_BYTES
    ):
        return nearest_in_tiles(queries, items, rankings, carry, within)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(collected_queries)
    schema = _hit_schema(items, carry)
    arrow_schema = to_arrow_schema(schema)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_search = cache(
            lambda value: _BatchedSearch(
                _filter_group(broadcast_queries.value, within, value),
                rankings,
                arrow_schema,
            )
        )
        for item_batch in map(pa.table, batches):
            for value in pc.unique(item_batch[within]) if within else [None]:
                for hits in get_search(value).hits_among(
                    _filter_group(item_batch, within, value)
                ):
                    yield from hits.to_batches()

    with small_arrow_batches(items.sparkSession, ITEMS_PER_PRODUCT):
        return materialize(
            _merge_hits(items.mapInArrow(search_batches, schema), rankings)
        )


def mean_vectors(rows: DataFrame, key: str) -> DataFrame:
    """Compute the `members` count and element-wise mean `embedding` per key, using map-side partial aggregation."""
    return (
        rows.select(key, F.posexplode("embedding").alias("dimension", "value"))
        .groupBy(key, "dimension")
        .agg(F.count("*").alias("members"), F.avg("value").alias("mean"))
        .groupBy(key)
        .agg(
            F.max("members").alias("members"),
            F.sort_array(F.collect_list(F.struct("dimension", "mean")))["mean"].alias(
                "embedding"
            ),
        )
    )
