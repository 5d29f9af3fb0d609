"""Test vector jobs that have no SQL equivalent against brute-force reference implementations."""

import itertools
import json
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.catalog import load_reference_sql
from fleetlake.operators import vector_pairs, vector_search
from fleetlake.operators.vector_search import Ranking, nearest
from fleetlake.plans.search import analysis, loading, recommendations, retrieval
from fleetlake.plans.search.encoders import embed
from fleetlake.plans.search.records import read_documents, read_searches
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    run_sql,
    sample_tables_dir,
    stored,
)


class Collection:
    """In-memory collection of the valid records of one kind and their embeddings."""

    def __init__(self, data_dir: str, kind: str) -> None:
        records = run_sql(
            f"SELECT * FROM ({load_reference_sql('usable_records')}) WHERE kind = '{kind}' ORDER BY record_id",
            data_dir,
        )
        self.ids = records["record_id"].to_pylist()
        self.categories = records["category"].to_pylist()
        self.vectors = np.stack(records["embedding"].to_numpy())
        self.unit = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.place = {record_id: index for index, record_id in enumerate(self.ids)}


def validate_and_compute_recall(
    rows, queries: Collection, items: Collection, cosine_matrix: np.ndarray
) -> float:
    """Validate (query, item, place, similarity) rows, where place is the rank, and return recall@5."""
    assert sorted((row[0], row.place) for row in rows) == [
        (query_id, rank) for query_id in queries.ids for rank in range(1, 6)
    ]
    assert len({row[:2] for row in rows}) == len(rows)
    assert [row.similarity for row in rows] == pytest.approx(
        [cosine_matrix[queries.place[row[0]], items.place[row[1]]] for row in rows]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0], row.place))
    assert all(
        b.place == 1 or a.similarity >= b.similarity
        for a, b in itertools.pairwise(sorted_rows)
    )
    top5_thresholds = np.sort(cosine_matrix, axis=1)[:, -5]
    return np.mean(
        [
            row.similarity >= top5_thresholds[queries.place[row[0]]] - 1e-6
            for row in rows
        ]
    )


def make_axis_aligned_records(kind: str, axes: list[int]) -> list[dict]:
    """Build records whose embeddings are unit vectors along the given axes."""
    return [
        dict(record_id=i, kind=kind, embedding=np.eye(384)[axis].tolist())
        for i, axis in enumerate(axes)
    ]


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward) -> str:
    return awkward if request.param == "awkward" else sample_tables_dir("sf0.1")


def test_tiled_fallback_matches_broadcast_search(spark, awkward, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 8)
    queries_df = read_searches(spark, awkward)
    documents_df = read_documents(spark, awkward, "category")
    rankings = [
        Ranking("cosine", 5),
        Ranking("l2", 2, score=lambda block: -block.distance),
    ]
    broadcast_hits = nearest(queries_df, documents_df, rankings, ["category"]).collect()
    assert_rows_equal(
        nearest(queries_df, documents_df, rankings, ["category"], max_broadcast=3),
        broadcast_hits,
    )


@pytest.mark.parametrize(
    "search", [retrieval.hybrid_search, recommendations.profile_recommendations]
)
def test_term_matching_is_unchanged_by_tiling_and_small_matrix_blocks(
    spark, awkward, monkeypatch, search
):
    for limit_name in (
        "MAX_BROADCAST_BYTES",
        "QUERIES_PER_PRODUCT",
        "TERMS_PER_PRODUCT",
    ):
        monkeypatch.setattr(vector_search, limit_name, 2)
    assert_matches_sql(search(spark, awkward), search.__name__, awkward)


def test_near_duplicate_detection_has_no_false_positives_and_high_recall(
    spark, data_dir
):
    documents = Collection(data_dir, "document")
    cosine_matrix = documents.unit @ documents.unit.T
    expected = {
        (documents.ids[a], documents.ids[b]): cosine_matrix[a, b]
        for a, b in np.argwhere(np.triu(cosine_matrix, 1) >= 0.95)
    }
    exact_duplicates = {
        pair
        for pair in expected
        if np.array_equal(*(documents.vectors[documents.place[i]] for i in pair))
    }
    small_bucket_pairs_df = vector_pairs.similar_pairs(
        read_documents(spark, data_dir), 0.95, bucket_rows=len(cosine_matrix) // 20
    )

    for pairs in (
        analysis.near_duplicate_documents(spark, data_dir).collect(),
        small_bucket_pairs_df.collect(),
    ):
        actual = {row[:2]: row.similarity for row in pairs}
        assert len(actual) == len(pairs) >= 0.98 * len(expected)
        assert actual == pytest.approx({pair: expected[pair] for pair in actual})
        assert exact_duplicates and exact_duplicates <= set(actual)


def test_similarity_histogram_approximates_all_pairs_and_is_deterministic(
    spark, data_dir
):
    unit_vectors = Collection(data_dir, "document").unit
    cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
    expected_fractions = np.histogram(cosines, [-2, 0.3, 0.5, 0.7, 0.9, 2])[0] / len(
        cosines
    )
    bins = analysis.similarity_histogram(spark, data_dir).collect()
    assert {row.band: row.share for row in bins} == pytest.approx(
        dict(zip(analysis.SIMILARITY_BANDS, expected_fractions, strict=True)), abs=0.005
    )
    assert {row.total_pairs for row in bins} == {len(cosines)}
    assert bins == analysis.similarity_histogram(spark, data_dir).collect()


def test_similarity_summary_has_exact_mean_and_approximate_min_and_max_pairs(
    spark, data_dir
):
    documents = Collection(data_dir, "document")
    cosine_matrix = documents.unit @ documents.unit.T
    cosines = cosine_matrix[np.triu_indices(len(cosine_matrix), 1)]
    summary = analysis.similarity_summary(spark, data_dir).first()
    assert summary[:2] == (len(cosines), pytest.approx(cosines.mean(), abs=1e-9))
    for sign, (similarity, id_a, id_b) in {-1: summary[2:5], 1: summary[5:]}.items():
        assert id_a < id_b and similarity == pytest.approx(
            cosine_matrix[documents.place[id_a], documents.place[id_b]]
        )
        assert (sign * (cosines - similarity) > 1e-6).mean() <= 1e-4


def reference_k_means_error(vectors: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(vectors, 1)
    while len(centroids) < 5:
        squared_distances = np.min(
            [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )
        centroids = np.vstack(
            [
                centroids,
                rng.choice(vectors, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(30):
        labels = ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)
        centroids = np.stack(
            [
                vectors[labels == i].mean(axis=0) if i in labels else centroids[i]
                for i in range(5)
            ]
        )
    return ((vectors - centroids[labels]) ** 2).sum()


def test_clusters_converge_with_low_inertia_and_correct_metadata(spark, data_dir):
    documents = Collection(data_dir, "document")
    rows = sorted(analysis.document_clusters(spark, data_dir).collect())
    assert [row.record_id for row in rows] == documents.ids
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            np.linalg.norm(
                documents.vectors - documents.vectors[labels == i].mean(axis=0), axis=1
            )
            for i in range(5)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]

    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-6)
    assert (distances.argmin(axis=0) == labels).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 1.02 * np.median(
        [reference_k_means_error(documents.vectors, seed) for seed in range(10)]
    )
    for label, size, dominant_category in {
        (row.cluster_no, row.cluster_size, row.dominant_category) for row in rows
    }:
        category_counts = Counter(
            itertools.compress(documents.categories, labels == label)
        )
        most_common = min(
            set(category_counts) - {None},
            key=lambda name: (-category_counts[name], name),
            default=None,
        )
        assert (size, dominant_category) == (category_counts.total(), most_common)


def test_cluster_count_does_not_exceed_distinct_vector_count(spark, tmp_path):
    clusters_df = analysis.document_clusters(
        spark,
        add_rows(
            tmp_path,
            "vector_records",
            make_axis_aligned_records("document", [0] * 6 + [1]),
        ),
    )
    assert_rows_equal(
        clusters_df.select("distance", "cluster_size", "dominant_category"),
        [(0.0, 6, None)] * 6 + [(0.0, 1, None)],
    )


def test_exhaustive_search_returns_exact_neighbours(spark, sample):
    products = Collection(sample, "product")
    cosine_matrix = products.unit @ products.unit.T
    np.fill_diagonal(cosine_matrix, -np.inf)
    assert (
        validate_and_compute_recall(
            recommendations.similar_products(spark, sample, reach=1).collect(),
            products,
            products,
            cosine_matrix,
        )
        == 1
    )


def test_similar_products_has_high_recall(spark, data_dir):
    products = Collection(data_dir, "product")
    cosine_matrix = products.unit @ products.unit.T
    np.fill_diagonal(cosine_matrix, -np.inf)
    assert (
        validate_and_compute_recall(
            recommendations.similar_products(spark, data_dir).collect(),
            products,
            products,
            cosine_matrix,
        )
        > 0.95
    )


def test_similar_products_has_full_recall_with_many_duplicate_vectors(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        "vector_records",
        make_axis_aligned_records("product", [0] * 40 + [1] * 6 + [2, 3]),
    )
    products = Collection(data_dir, "product")
    cosine_matrix = products.unit @ products.unit.T
    np.fill_diagonal(cosine_matrix, -np.inf)
    assert (
        validate_and_compute_recall(
            recommendations.similar_products(spark, data_dir).collect(),
            products,
            products,
            cosine_matrix,
        )
        == 1
    )


def test_similar_products_returns_all_other_products_when_fewer_than_k(spark, tmp_path):
    similar_df = recommendations.similar_products(
        spark,
        add_rows(
            tmp_path, "vector_records", make_axis_aligned_records("product", [0, 0, 1])
        ),
    )
    assert_rows_equal(
        similar_df.select("product_id", "similar_id"),
        itertools.permutations(range(3), 2),
    )


def test_documents_round_trip_through_json_and_get_meaningful_unit_embeddings(
    spark, awkward, tmp_path
):
    documents = [
        row for row in read_rows(awkward, "vector_records") if row["kind"] == "document"
    ]
    texts = {
        row["record_id"]: f"{row['title']}. {row['body'] or ''}" for row in documents
    }
    loaded_df = loading.document_embedding_load(spark, awkward, str(tmp_path))
    assert_rows_equal(
        loaded_df.select("record_id", "input_text", "n_tokens", "dims"),
        [
            (key, text, len(re.findall(r"\S+", text, re.ASCII)), 384)
            for key, text in texts.items()
        ],
    )
    assert sum(
        len(json.loads(path.read_text())) for path in tmp_path.glob("exports/*/part-*")
    ) == len(documents)

    distinct_rows = loaded_df.select("input_text", "embedding").distinct().collect()
    vectors = {text: np.array(embedding) for text, embedding in distinct_rows}
    assert len(vectors) == len(distinct_rows)
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-6)
    assert (
        vectors["índice vector. "] @ vectors["Vector VECTOR 2 nada. "]
        > vectors["índice vector. "] @ vectors["100%s. "]
    )


@pytest.mark.parametrize("length", [4, 500])
def test_custom_encoder_embeddings_are_padded_or_truncated(spark, length):
    class OnesEncoder:
        name = "ones"

        def encode(self, texts_df):
            return texts_df.withColumn("embedding", F.array_repeat(F.lit(1), length))

    row = embed(spark.range(1), OnesEncoder()).first()
    retained_dims = min(length, 384)
    assert (row.model_name, row.embedding) == (
        "ones",
        pytest.approx(
            [retained_dims**-0.5] * retained_dims + [0] * (384 - retained_dims)
        ),
    )


def test_text_search_ranks_by_term_overlap(spark, tmp_path):
    titles = {
        1: "vacuum dead rows",
        2: "Replica lag",
        3: "replica slots lag bytes",
        4: "",
    }
    records = [
        dict(record_id=key, kind="document", title=title)
        for key, title in titles.items()
    ]
    data_dir = add_rows(
        tmp_path,
        "vector_records",
        [*records, dict(record_id=9, kind="search", title="LAG, replica?")],
    )
    assert_rows_equal(
        retrieval.text_search(spark, data_dir, count=2).drop("title"),
        [(9, 1, 2, 1.0), (9, 2, 3, 0.5**0.5)],
    )
    assert (
        retrieval.text_search(spark, data_dir, "when to vacuum", count=1).first().title
        == titles[1]
    )


def test_embedding_refresh_is_idempotent(spark, awkward, tmp_path):
    loading.embedding_refresh(spark, awkward, str(tmp_path))
    initial_rows = stored(spark, tmp_path / "documents").read().collect()
    assert_matches_sql(
        loading.embedding_refresh(spark, awkward, str(tmp_path)),
        "embedding_refresh",
        awkward,
    )
    assert_rows_equal(stored(spark, tmp_path / "documents").read(), initial_rows)


def test_rejects_and_prompts_are_stored(spark, awkward, tmp_path):
    invalid_count = sum(
        row.wrong_size + row.degenerate
        for row in loading.embedding_coverage(spark, awkward, str(tmp_path)).collect()
    )
    assert stored(spark, tmp_path / "rejects").read().count() == invalid_count > 0
    retrieval.rag_context(spark, awkward, str(tmp_path))
    prompts = stored(spark, tmp_path / "prompts").read().collect()
    assert prompts and all(
        row.prompt == retrieval.PROMPT % (row.context, row.question) for row in prompts
    )
