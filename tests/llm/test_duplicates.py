"""Test substring, Jaccard and embedding deduplication against brute-force references."""

import itertools
import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import (
    embedding_dedup,
    jaccard_join,
    prefix_tree,
    queries,
    shingle_sets,
    substring_dedup,
)
from fleetlake.llm.components import connected_components
from fleetlake.llm.stable_hashing import StableHashing, collision_chance
from fleetlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
    table,
    assign_random_ids,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal


def test_connected_components_on_long_chains_and_star_graph(spark, join_strategy):
    ids = random.Random(0).sample(range(-5000, 5000), 900)
    edges = [
        *itertools.pairwise(ids[:300]),
        *itertools.pairwise(sorted(ids[300:600])),
        *((ids[600], i) for i in ids[601:]),
    ]
    # Use tiny Arrow batches so that no single task can resolve a whole component locally.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    actual = connected_components(
        table(
            session,
            [(max(edge), min(edge)) for edge in edges],
            "node bigint, root bigint",
        )
    )
    assert_rows_equal(
        actual,
        [
            (node, root)
            for node, root in reference_connected_components(ids, edges).items()
            if node != root
        ],
    )


def brute_force_removal(texts: dict, window: int) -> dict[int, set[int]]:
    first_seen = {}
    removed = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        for start in range(len(tokens) - window + 1):
            if (
                first_seen.setdefault(tuple(tokens[start : start + window]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(start, start + window))
    return removed


def assert_removal_is_exact(spark, texts: dict, window: int) -> None:
    expected = brute_force_removal(texts, window)
    actual = remove_repeated_passages(documents(spark, texts), window).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts) and any(
        expected.values()
    )
    for row in actual:
        tokens, removed = words(texts[row.doc_id]), expected[row.doc_id]
        assert [i for start, end in row.repeats for i in range(start, end)] == sorted(
            removed
        )
        assert all(
            earlier.end < later.start
            for earlier, later in itertools.pairwise(row.repeats)
        )
        assert (row.n_words, row.n_removed) == (len(tokens), len(removed))
        assert words(row.text) == [
            word for i, word in enumerate(tokens) if i not in removed
        ]


def test_substring_dedup_handles_varied_lengths_and_overlaps(spark):
    rng = random.Random(2)
    source, common = prose(rng, 400), prose(rng, 70)
    docs = [prose(rng, 30) + common + prose(rng, rng.randrange(30)) for _ in range(80)]
    for length in [49, 50, 51, *rng.choices(range(25, 120), k=60)]:
        start = rng.randrange(400 - length)
        docs.append(
            prose(rng, rng.randrange(40))
            + source[start : start + length]
            + prose(rng, 5)
        )
    docs += [
        docs[90],
        docs[90],
        ["echo"] * 200,
        ["echo"] * 50,
        ["echo"] * 49,
        ["to", "fro"] * 80,
        ["fro", "to"] * 25,
    ]
    docs += [prose(rng, 60) * 3, prose(rng, 60_000) + source]
    assert_removal_is_exact(
        spark,
        assign_random_ids(
            [*EDGE_CASE_TEXTS, *(rng.choice(" \n\t").join(doc) for doc in docs)]
        ),
        50,
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (7, 3), (13, 2)])
def test_substring_dedup_handles_frequent_anchor_collisions(spark, window, vocabulary):
    rng = random.Random(window)
    texts = assign_random_ids(
        " ".join(prose(rng, rng.randrange(60), vocabulary)) for _ in range(120)
    )
    assert_removal_is_exact(spark, texts, window)


def test_substring_dedup_bounds_span_count_for_periodic_text(spark, monkeypatch):
    def count_and_merge(spans, merge=substring_dedup._merge):
        by_document = (
            spans.selectExpr("doc_id", "size(spans) n").groupBy("doc_id").sum("n")
        )
        span_counts.extend(count for _, count in by_document.collect())
        return merge(spans)

    span_counts, rng = [], random.Random(4)
    monkeypatch.setattr(substring_dedup, "_merge", count_and_merge)
    periodic_texts = ["to fro " * 300, "one and the same line\n" * 120] * 20
    assert_removal_is_exact(
        spark,
        assign_random_ids(" ".join([*prose(rng, 5), text]) for text in periodic_texts),
        50,
    )
    assert len(span_counts) == 38 and max(span_counts) < 15


def test_substring_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = {1: "a b c", 2: " x\n\ny  a\tb c z\n", 3: "a b c", 4: "A b c"}
    actual = remove_repeated_passages(documents(spark, texts), 3).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        actual, [(1, "a b c"), (2, " x\n\ny  z\n"), (3, ""), (4, "A b c")]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 1)), min_size=2
    ),
    st.integers(1, 100),
)
def test_prefix_tree_search_matches_brute_force(entries, threshold_pct):
    sets = [np.array(sorted(tokens)) * 100 for tokens, _ in entries]
    sizes = np.array([len(tokens) + n_omitted for tokens, n_omitted in entries])
    half = len(entries) // 2
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MAX_EDGE_TOKENS", 3)
        matches = prefix_tree.PrefixTree(sets[:half], sizes[:half]).search(
            sets, sizes, threshold_pct
        )
    overlaps = {
        (a, b): len(entries[a][0] & entries[b][0])
        for a in range(half)
        for b in range(len(entries))
    }
    expected = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * (sizes[a] + sizes[b] - overlap)
    ]
    assert (
        sorted((member, probe) for member, probes in matches for probe in probes)
        == expected
    )


def shingles(text: str | None) -> set[tuple]:
    tokens = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def near_duplicate_texts() -> list[str | None]:
    rng = random.Random(3)
    chain_base, cluster_base, pair_base = (
        prose(rng, length, 10**6) for length in (900, 100, 104)
    )
    # A chain of near-duplicates with dissimilar endpoints, plus pairs exactly at and just below the threshold.
    docs = [chain_base[start : start + 100] for start in range(0, 700, 10)]
    docs += [
        pair_base,
        pair_base[:84],
        [word + "x" for word in pair_base],
        [word + "x" for word in pair_base[:83]],
    ]
    for n_edits in rng.choices(range(5), k=150):
        edit_positions = rng.sample(range(100), n_edits)
        docs.append(
            [
                rng.choice("ab") if i in edit_positions else word
                for i, word in enumerate(cluster_base)
            ]
        )
    docs += [prose(rng, rng.randrange(40, 90), 2) for _ in range(120)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É a",
        "é a",
        *map(" ".join, docs),
    ]


@pytest.mark.parametrize(
    ("join_strategy", "count_links"),
    [("broadcast", False), ("salted", True)],
    indirect=["join_strategy"],
)
def test_jaccard_join_matches_brute_force_across_shards(
    spark, monkeypatch, join_strategy, count_links
):
    monkeypatch.setattr(jaccard_join, "SHARD_WEIGHT", 3000)
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 50_000)
    texts = assign_random_ids(near_duplicate_texts())
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.permutations(sets.items(), 2)
    edges = [
        (a, b)
        for (a, first), (b, second) in pairs
        if first and 100 * len(first & second) >= 80 * len(first | second)
    ]
    roots = reference_connected_components(texts, edges)
    degrees = Counter(a for a, _ in edges)
    expected = [
        (doc_id, len(sets[doc_id]), roots[doc_id], degrees[doc_id])[: 3 + count_links]
        for doc_id in texts
    ]
    assert_rows_equal(
        jaccard_join.jaccard_components(
            documents(spark, texts), count_links=count_links
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.shingle_duplicates]
)
def test_query_matches_reference_sql_on_sample_corpus(spark, sample, query):
    assert_matches_sql(query(spark, sample), query.__name__, sample)


def random_vector_at_cosine(
    rng: np.random.Generator, unit: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(
    rng: np.random.Generator, count: int, dimensions: int
) -> np.ndarray:
    vectors = rng.standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_embedding_dedup_handles_clusters_chains_and_pairs(
    spark, monkeypatch, join_strategy
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    vectors = list(random_unit_vectors(rng, 150, 24))
    vectors += [
        random_vector_at_cosine(rng, vectors[0], cosine)
        for cosine in rng.uniform(0.93, 1, 80)
    ] + [vectors[0]] * 40
    vectors += [
        random_vector_at_cosine(rng, vectors[i], 0.9501 if i % 2 else 0.9499) * 1e20
        for i in range(1, 41)
    ]
    vectors += itertools.accumulate(
        range(25),
        lambda prev, _: random_vector_at_cosine(rng, prev, 0.96),
        initial=vectors[50],
    )
    matrix = np.array(vectors, np.float32).astype(np.float64)
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [None] * 24,
        [math.nan] * 24,
        [math.inf] * 24,
        [1.0, None],
    ] * 2
    rows = assign_random_ids(
        [*matrix.tolist(), [3.0, 4.0], [6.0, 8.0], [3.0, 4.0, 0.0], *invalid_vectors]
    )
    ids = list(rows)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    index_pairs = [
        *np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)),
        (len(matrix), len(matrix) + 1),
    ]
    edges = [(ids[first], ids[second]) for first, second in index_pairs]

    roots = reference_connected_components(ids, edges)
    degrees = Counter(itertools.chain.from_iterable(edges))
    embeddings = table(spark, rows.items(), "vec_id bigint, embedding array<float>")
    actual = embedding_dedup.deduplicate_embeddings(embeddings, recall=1 - 1e-7)
    assert_rows_equal(
        actual,
        [
            (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
            for vec_id in ids
        ],
    )


def test_embedding_dedup_compares_loose_cluster_once_and_meets_default_recall(
    spark, monkeypatch
):
    def tiles_spy(members, vectors, tiles=embedding_dedup._tiles):
        replica_counts.append(
            tiles(members, vectors)
            .selectExpr("sum(size(filter(entries, e -> e.vec_id < 600)))")
            .first()[0]
        )
        return tiles(members, vectors)

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    rng, replica_counts = np.random.default_rng(2), []
    centroid, *unrelated = random_unit_vectors(rng, 501, 64)
    vectors = [random_vector_at_cosine(rng, centroid, 0.976) for _ in range(600)]
    vectors += [
        *unrelated,
        *(random_vector_at_cosine(rng, unit, 0.9505) for unit in unrelated),
    ]
    matrix = np.array(vectors, np.float32).astype(np.float64)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    degrees = (normalized @ normalized.T >= 0.95).sum(axis=1) - 1

    embeddings = table(
        spark, enumerate(matrix.tolist()), "vec_id bigint, embedding array<float>"
    )
    actual = np.array(
        [
            row.n_links
            for row in sorted(
                embedding_dedup.deduplicate_embeddings(embeddings).collect()
            )
        ]
    )
    assert (actual[:600] == degrees[:600]).all() and 100 < degrees[:600].mean() < 500
    assert (actual <= degrees).all() and actual[600:].mean() > 0.99
    assert replica_counts[0] < 8 * 600


@pytest.mark.parametrize("count", [100, 10**6])
def test_lsh_meets_recall_at_threshold_with_few_false_positives(count):
    rng = np.random.default_rng(1)
    lsh = StableHashing.for_unit_vectors(count, 0.95, 0.99)
    unit_vectors = random_unit_vectors(rng, 2000, 64)
    buckets = lsh.buckets(unit_vectors)
    neighbor_buckets = lsh.buckets(
        np.array([random_vector_at_cosine(rng, unit, 0.95) for unit in unit_vectors])
    )
    table_collision_prob = (
        collision_chance(math.sqrt(0.1), lsh.width) ** lsh.projections
    )
    assert (buckets == neighbor_buckets).mean() == pytest.approx(
        table_collision_prob, rel=0.3
    )
    assert (buckets == neighbor_buckets).any(axis=1).mean() > 0.97
    assert (buckets == np.roll(buckets, 1, axis=0)).any(axis=1).mean() < 0.02
