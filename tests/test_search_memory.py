"""Vector search tasks use bounded memory regardless of batch size and still return the correct top-k results."""

import gc
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.operators import vector_search
from fleetlake.operators.vector_search import Ranking, as_list_array, nearest
from fleetlake.plans.search.keywords import fused_search
from fleetlake.plans.search.loading import embedding_refresh
from fleetlake.plans.search.retrieval import (
    filtered_search,
    semantic_search,
    text_search,
)
from fleetlake.session import ARROW_BATCH_SETTING, small_arrow_batches
from tests.support import add_rows

FULL_BATCH_SIZE = 10_000
MAX_MEGABYTES = 32
MAX_ARROW_MEGABYTES = 6
MAX_BATCH_MEGABYTES = 2.5


def vectors(count: int, id_column: str) -> pa.Table:
    ids = np.arange(count)
    matrix = np.random.default_rng(count).normal(size=(count, 384)).astype(np.float32)
    filters = {
        "category": ids % 7,
        "is_document": ids % 2 == 0,
        "is_affordable": ids % 2 == 1,
    }
    return pa.table({id_column: ids, "embedding": as_list_array(matrix), **filters})


def search(queries: pa.Table, items: pa.Table, rankings: list[Ranking]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(vector_search._HIT_SCHEMA))
    return vector_search._search_tile(queries, items, rankings, schema)


def measure_peak_megabytes(func: Callable, *args: object) -> float:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def assert_memory_within_limit(rankings: list[Ranking]) -> None:
    assert (
        measure_peak_megabytes(
            search,
            vectors(300, "query_id"),
            vectors(FULL_BATCH_SIZE, "item_id"),
            rankings,
        )
        < MAX_MEGABYTES
    )


def test_full_batch_search_stays_within_memory_limit():
    assert_memory_within_limit([Ranking("cosine", 5, tie_decimals=None)])


def test_chunked_search_matches_unchunked_and_breaks_ties_by_lowest_id(monkeypatch):
    queries = vectors(9, "query_id")
    unique_items = vectors(12, "item_id")
    tied_items = pa.concat_tables([unique_items] * 5).set_column(
        0, "item_id", pa.array(np.random.default_rng(0).permutation(60))
    )
    rankings = [
        Ranking("cosine", 7),
        Ranking(
            "category",
            20,
            allowed=lambda block: block.same("category", "category")
            & (block.cosine > 0),
        ),
        Ranking("nothing", 3, allowed=lambda block: block.cosine > 2),
    ]
    sort_keys = [(name, "ascending") for name in ("ranking", "query_id", "item_id")]
    expected = search(queries, tied_items, rankings).sort_by(sort_keys).to_pylist()
    monkeypatch.setattr(vector_search, "ITEMS_PER_PRODUCT", 8)
    assert search(queries, tied_items, rankings).sort_by(sort_keys).to_pylist() == list(
        map(pytest.approx, expected)
    )


@pytest.mark.parametrize(
    "job",
    [semantic_search, filtered_search, fused_search, embedding_refresh, text_search],
)
def test_job_rankings_stay_within_memory_limit(spark, empty, monkeypatch, job):
    captured_rankings = []

    def spy_nearest(queries, items, rankings, **options):
        captured_rankings.append(rankings)
        return nearest(queries, items, rankings, **options)

    monkeypatch.setattr(f"{job.__module__}.nearest", spy_nearest)
    job(spark, empty)
    assert_memory_within_limit(*captured_rankings)


@pytest.fixture
def arrow_megabytes(spark, empty, monkeypatch) -> Callable[[Callable, int, int], float]:
    """Measure a task's peak Arrow allocation in MB, excluding its input. `tracemalloc` does not track Arrow memory."""

    def measure(job: Callable, query_count: int, item_count: int) -> float:
        allocated_bytes = []
        map_funcs = []
        dataframe_cls = type(spark.range(0))
        items = vectors(item_count, "item_id")
        map_in_arrow = dataframe_cls.mapInArrow
        items = items.append_column("revision_id", items["item_id"]).append_column(
            "title", items[0].cast("string")
        )
        memory_probe = Ranking(
            "watch",
            1,
            lambda block: allocated_bytes.append(pa.total_allocated_bytes())
            or block.cosine,
        )

        def nearest_with_probe(_, job_items, rankings, **options):
            queries = spark.createDataFrame(vectors(query_count, "query_id"))
            return nearest(queries, job_items, [*rankings, memory_probe], **options)

        def spy_map_in_arrow(df, func, schema):
            map_funcs.append(func)
            return map_in_arrow(df, func, schema)

        monkeypatch.setattr(f"{job.__module__}.nearest", nearest_with_probe)
        monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
        job(spark, empty)
        gc.collect()
        baseline_bytes = pa.total_allocated_bytes()
        assert sum(map(len, map_funcs[-1](items.to_batches()))) > query_count
        return (max(allocated_bytes) - baseline_bytes) / 1e6

    return measure


@pytest.mark.parametrize(
    "job",
    [semantic_search, filtered_search, fused_search, embedding_refresh, text_search],
)
def test_task_does_not_copy_input_batch(arrow_megabytes, job):
    assert arrow_megabytes(job, 100, FULL_BATCH_SIZE) < MAX_ARROW_MEGABYTES


def test_task_does_not_buffer_hits_for_all_queries(arrow_megabytes):
    assert arrow_megabytes(fused_search, 9000, 64) < MAX_ARROW_MEGABYTES


def records(kind: str, ids: range, **columns: object) -> list[dict]:
    embeddings = np.random.default_rng(ids.start).normal(size=(len(ids), 384)).tolist()
    return [
        {
            "record_id": i,
            "kind": kind,
            "code": str(i),
            "title": "vacuum",
            "embedding": embedding,
            **columns,
        }
        for i, embedding in zip(ids, embeddings, strict=True)
    ]


@pytest.fixture
def oversized_batches(
    spark, tmp_path, monkeypatch
) -> Callable[[Callable, list[dict]], int]:
    """Count the Arrow batches over `MAX_BATCH_MEGABYTES` sent to Python when a job searches the given documents."""

    def count_oversized(job: Callable, documents: list[dict]) -> int:
        dataframe_cls, oversized_count, row_count = type(spark.range(0)), *map(
            spark.sparkContext.accumulator, (0, 0)
        )
        map_in_arrow = dataframe_cls.mapInArrow
        max_bytes = MAX_BATCH_MEGABYTES * 1e6

        def track_batch(batch):
            oversized_count.add(batch.nbytes > max_bytes)
            row_count.add(len(batch))
            return batch

        def map_in_single_partition(df, func, schema):
            return map_in_arrow(
                df.coalesce(1), lambda batches: func(map(track_batch, batches)), schema
            )

        monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_single_partition)
        data_dir = add_rows(
            tmp_path,
            "vector_records",
            documents + records("search", range(9000, 9002), category="a"),
        )
        assert job(spark, data_dir).collect() and row_count.value == len(documents)
        return oversized_count.value

    return count_oversized


@pytest.mark.parametrize(
    "job",
    [semantic_search, filtered_search, fused_search, embedding_refresh, text_search],
)
def test_item_batches_stay_within_size_limit(oversized_batches, job):
    assert oversized_batches(job, records("document", range(2500), category="a")) == 0


def test_small_arrow_batches_restores_config_and_keeps_stricter_limit(spark):
    original_batch_size = spark.conf.get(ARROW_BATCH_SETTING)
    with pytest.raises(ZeroDivisionError), small_arrow_batches(spark, 7):
        with small_arrow_batches(spark, 8):
            assert spark.conf.get(ARROW_BATCH_SETTING) == "7"
        raise ZeroDivisionError
    assert spark.conf.get(ARROW_BATCH_SETTING) == original_batch_size


@pytest.mark.parametrize("within", [None, "category"])
def test_multi_batch_search_matches_single_batch_and_breaks_ties_by_lowest_id(
    spark, monkeypatch, within
):
    unique_items = vectors(14, "item_id")
    tied_items = pa.concat_tables([unique_items] * 9).set_column(
        0, "item_id", pa.array(np.random.default_rng(0).permutation(126))
    )
    queries = spark.createDataFrame(vectors(9, "query_id"))
    items = spark.createDataFrame(tied_items).coalesce(1)
    rankings = [
        Ranking("few", 4),
        Ranking("all", 10**9),
        Ranking("some", 12, allowed=lambda block: block.cosine > 0),
    ]

    def collect_hits() -> list:
        hits = nearest(queries, items, rankings, within=within)
        return sorted(hits.select("ranking", "query_id", "place", "item_id").collect())

    single_batch_hits = collect_hits()
    monkeypatch.setattr(vector_search, "ITEMS_PER_PRODUCT", 5)
    assert collect_hits() == single_batch_hits


def test_large_top_k_scoring_stays_within_memory_limit():
    assert (
        measure_peak_megabytes(
            search,
            vectors(256, "query_id"),
            vectors(64, "item_id"),
            [Ranking("cosine", 50)],
        )
        < 5
    )


def test_peak_memory_does_not_grow_beyond_one_query_block():
    items = vectors(1024, "item_id")
    rankings = [Ranking("cosine", 3)]
    search(vectors(1, "query_id"), items, rankings)
    single_block_mb, multi_block_mb = (
        measure_peak_megabytes(search, vectors(count, "query_id"), items, rankings)
        for count in (256, 2048)
    )
    assert multi_block_mb < single_block_mb + 0.5


def test_long_titles_do_not_cause_oversized_batches(oversized_batches):
    assert (
        oversized_batches(
            text_search, records("document", range(600), title="vacuum" + " " * 10_000)
        )
        == 0
    )
