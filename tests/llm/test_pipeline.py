"""End-to-end pipeline tests, plus edge-case input tests for all operators and stages."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlake.llm import queries
from fleetlake.llm.corpus import SCHEMAS, read_corpus_table, tokenizer_file
from fleetlake.sources.workspace import shared_folder
from tests.llm.support import EDGE_CASE_TEXTS, prose, table, words
from tests.support import assert_rows_equal, read_rows, stored

QUERIES = [
    queries.sentencepiece_round_trip,
    queries.quality_scores,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.shingle_duplicates,
    queries.warc_round_trip,
    queries.license_findings,
    queries.token_file_round_trip,
    queries.packed_pieces,
    queries.rule_verdicts,
    queries.main_texts,
]
UNSTAGED_QUERIES = [
    queries.sentencepiece_round_trip,
    queries.embedding_duplicates,
    queries.warc_round_trip,
    queries.license_findings,
    queries.token_file_round_trip,
]
# Column names that the operators use internally.
CLASHING_NAMES = """
    count host kept n_words score predicted block size node root component_id repeats ids start _salt
    bucket pivot crowd payload original window license retrieved"""


def write_corpus(spark, corpus_dir, **rows: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(spark, rows.get(name, []), schema).toArrow(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory) -> dict[str, str]:
    """Write three corpora and return their paths by name.

    "empty" has no rows and "tidy" has edge-case rows with unique ids. "untidy" extends "tidy" with
    exact duplicates, null-filled rows that reuse the same ids, and rows with a null id.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *["All rights reserved. " + " ".join(f"word{i}" for i in range(60))] * 2,
    ]
    tidy = {
        "documents": [(key, text, None, None, None) for key, text in enumerate(texts)],
        "labels": [(key, key % 2, None) for key in range(len(texts))],
        "embeddings": [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], None), (3, None, 1)],
        "pages": [(key, None, text) for key, text in enumerate(texts)],
    }
    untidy = {
        name: [
            row
            for key, *values in rows
            for row in [(key, *values)] * 2
            + [(None, *values), (key, *[None] * len(values))]
        ]
        for name, rows in tidy.items()
    }
    datasets = {"empty": {}, "tidy": tidy, "untidy": untidy}
    return {
        name: write_corpus(spark, tmp_path_factory.mktemp(name), **rows)
        for name, rows in datasets.items()
    }


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, corpora, side_by_side, request, query):
    side_by_side(
        request, lambda query: assert_rows_equal(query(spark, corpora["empty"]), [])
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_ignores_duplicate_and_null_ids(
    spark, corpora, side_by_side, request, query
):
    def check(query):
        expected = query(spark, corpora["tidy"]).collect()
        assert expected
        assert_rows_equal(query(spark, corpora["untidy"]), expected)

    side_by_side(request, check)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_ignores_duplicate_rows_and_conflicting_columns(
    spark, corpora, side_by_side, request, stage
):
    def check(stage):
        tidy_docs, untidy_docs = (
            read_corpus_table(spark, corpora[name], "documents")
            for name in ("tidy", "untidy")
        )
        actual = stage(
            spark,
            untidy_docs.withColumns(dict.fromkeys(CLASHING_NAMES.split(), F.lit("x"))),
            corpora["untidy"],
        )
        assert_rows_equal(actual, stage(spark, tidy_docs, corpora["tidy"]).collect())
        assert stage is corpus_pipeline.pack or actual.dtypes == tidy_docs.dtypes

    side_by_side(request, check)


@pytest.mark.parametrize("query", UNSTAGED_QUERIES)
def test_query_ignores_conflicting_columns(spark, corpora, monkeypatch, query):
    def read_with_conflicting_columns(*args):
        return read_corpus_table(*args).withColumns(
            dict.fromkeys(CLASHING_NAMES.split(), F.lit("x"))
        )

    expected = query(spark, corpora["tidy"]).collect()
    monkeypatch.setattr(queries, "read_corpus_table", read_with_conflicting_columns)
    assert_rows_equal(query(spark, corpora["tidy"]), expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_processes_long_texts_without_truncation(
    spark, corpora, side_by_side, request, name
):
    def check(name):
        head, tail, other = (
            prose(random.Random(seed), 60_000, 10**6) for seed in range(3)
        )
        texts = {
            1: head + tail,
            2: head + tail[:-1],
            3: head + other,
            4: other + ["again"] * 60_000,
        }
        rows = [
            (doc_id, " ".join(text), None, None, None) for doc_id, text in texts.items()
        ]
        actual = dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, rows, SCHEMAS["documents"]), corpora["empty"]
        )
        if name == "packing":
            tokenizer = Tokenizer.from_file(
                str(tokenizer_file(queries.PACKING_TOKENIZER))
            )
            lengths = [
                (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
                for doc_id, text, *_ in rows
            ]
            assert_rows_equal(actual.groupBy("doc_id").sum("length"), lengths)
            return
        changes = {"quality_rules": {4: None}, "jaccard_join": {2: None}}
        changes["substring_dedup"] = {2: [], 3: other, 4: ["again"] * 60_000}
        expected = {
            doc_id: text
            for doc_id, text in (texts | changes.get(name, {})).items()
            if text is not None
        }
        assert {row.doc_id: words(row.text) for row in actual.collect()} == expected

    side_by_side(request, check)


def test_pipeline_filters_deduplicates_and_packs_documents(spark, sample, tmp_path):
    rows, labels = read_rows(sample, "documents"), read_rows(sample, "labels")
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    word_pool = [
        word
        for row in rows
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
        for word in words(row["text"])
    ]
    rng = random.Random(0)
    original, unique_words, low_quality_words = (
        rng.choices(word_pool, k=300) for _ in range(3)
    )
    injected_docs = {
        9000: original,
        9001: original[:9],
        9002: [f"{word}$$$" for word in low_quality_words],
        9003: [*original[:150], "edited", *original[151:]],
        9004: [*unique_words[:100], *original[100:160], *unique_words[100:]],
    }
    rows += [
        {"doc_id": doc_id, "text": " ".join(text), "source": "src0"}
        for doc_id, text in injected_docs.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/labels.parquet"), tmp_path / "labels.parquet"
    )

    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_scratch_files = set(scratch_dir.rglob("*.parquet"))
    segments = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    )
    assert set(scratch_dir.rglob("*.parquet")) <= existing_scratch_files
    stage_outputs = [
        dict(
            stored(spark, tmp_path / "out" / name)
            .read()
            .select("doc_id", "text")
            .collect()
        )
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [sorted(set(injected_docs) - set(texts)) for texts in stage_outputs] == [
        [9001],
        [9001, 9002],
        *[[9001, 9002, 9003]] * 2,
    ]
    assert len(high_quality_ids & set(stage_outputs[1])) > 0.98 * len(
        high_quality_ids & set(stage_outputs[0])
    )
    assert (stage_outputs[3][9000], stage_outputs[3][9004]) == (
        " ".join(original),
        " ".join(unique_words),
    )

    assert {segment.doc_id for segment in segments} == set(stage_outputs[3])
    token_ids = np.frombuffer(
        b"".join(segment.ids for segment in segments if segment.doc_id == 9004), "<u4"
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.PACKING_TOKENIZER)))
    assert token_ids.tolist() == [
        *tokenizer.encode(" ".join(unique_words), add_special_tokens=False).ids,
        2,
    ]

    output_files = sorted((tmp_path / "out").rglob("*"))
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(segments)
    assert sorted((tmp_path / "out").rglob("*")) == output_files
    with pytest.raises(ValueError, match="holds stages of"):
        corpus_pipeline.run(spark, sample, str(tmp_path / "out"))
