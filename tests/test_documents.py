"""Test full-text ranking, JSON containment and vector literals against reference implementations."""

import itertools
import json
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.functions.json import json_contains
from fleetlake.functions.vector_text import to_literal
from fleetlake.operators import joins, text_index
from fleetlake.operators.text_index import TextIndex
from fleetlake.plans.orders.documents import (
    DOCUMENT_SETTINGS,
    SAVED_PATTERNS,
    json_containment_search,
    parse_patterns,
    search_documents,
)
from fleetlake.plans.search.exchange import embedding_text_exchange
from fleetlake.plans.search.keywords import fused_search, ranked_keyword_search
from fleetlake.session import clone_session
from fleetlake.sources.files import SharedPath
from fleetlake.sources.tables import literal_table
from tests.examples import rows
from tests.support import add_rows, assert_rows_equal, physical_plan, read_rows, stored


def reference_bm25(texts: dict[int, str], query: str, k: int) -> list[tuple]:
    term_freqs = {item_id: Counter(text.split()) for item_id, text in texts.items()}
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    mean_length = sum(counts.total() for counts in term_freqs.values()) / len(texts)
    hits = []
    for item_id, counts in term_freqs.items():
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        term_scores = [
            math.log(1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for term, tf in counts.items()
            if term in query.split()
        ]
        hits += [(item_id, len(term_scores), sum(term_scores))] * bool(term_scores)
    return sorted(hits, key=lambda hit: (-round(hit[2], 6), hit[0]))[:k]


def test_bm25_prunes_candidates_and_matches_brute_force(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    vocab = [f"w{rank}" for rank in range(300)]
    weights = [1 / (rank + 1) for rank in range(300)]
    texts = {
        item_id: " ".join(["the", *rng.choices(vocab, weights, k=rng.randrange(30))])
        for item_id in range(800)
    }
    queries = [f"the w0 {' '.join(rng.choices(vocab[20:], k=3))}" for _ in range(30)]
    queries += ["the", "w299 w299", "none", ""]
    index = TextIndex(SharedPath(spark, str(tmp_path)))
    index.build(literal_table(spark, texts.items(), "item_id bigint, text string"))
    queries_df = literal_table(
        spark, enumerate(queries), "query_id bigint, text string"
    )
    top_hits = {
        query_id: reference_bm25(texts, query, 5)
        for query_id, query in enumerate(queries)
    }
    expected = [
        (query_id, *hit, rank)
        for query_id, hits in top_hits.items()
        for rank, hit in enumerate(hits, 1)
    ]

    candidate_counts = dict(
        index.contenders(queries_df, 5).groupBy("query_id").count().collect()
    )
    assert (
        candidate_counts[30] == len(texts)
        and sum(candidate_counts.values()) < len(texts) * len(queries) / 5
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(text_index, "MAX_PUSHED_TERMS", 3)
    assert_rows_equal(index.search(queries_df, 5), expected)


def test_ad_hoc_search_reads_only_stored_index(spark, tmp_path):
    texts = (1, "Índice B-tree, índice"), (2, "indice"), (3, None), (4, "tree")
    records = rows("record_id body", *texts, kind="document")
    ranked_keyword_search(
        spark, add_rows(tmp_path, "vector_records", records), str(tmp_path / "out")
    )
    hits_df = ranked_keyword_search(
        spark, "unused", str(tmp_path / "out"), text="¿ÍNDICE tree?", count=1
    )
    (expected_hit,) = reference_bm25(
        {1: "índice b tree índice", 2: "indice", 3: "", 4: "tree"}, "índice tree", 1
    )
    assert_rows_equal(hits_df, [(-1, 1, *expected_hit)])


def test_rank_fusion_prefers_items_in_both_rankings(spark, tmp_path):
    def pad_vector(*values):
        return [*values, *[0.0] * (384 - len(values))]

    documents = [
        (1, "other", pad_vector(1)),
        (2, "lock wait now", pad_vector(1, 1)),
        (3, "lock", None),
    ]
    records = rows("record_id body embedding", *documents, kind="document")
    records.append(
        dict(record_id=9, kind="search", title="lock", embedding=pad_vector(1))
    )
    assert_rows_equal(
        fused_search(spark, add_rows(tmp_path, "vector_records", records)),
        [
            (9, 1, 2, 2, 2, 2 / 62),
            (9, 2, 1, 1, None, 1 / 61),
            (9, 3, 3, None, 1, 1 / 61),
        ],
    )


def reference_json_contains(value: object, pattern: object) -> bool:
    if type(value) is not type(pattern):
        return False
    if isinstance(pattern, dict):
        return all(
            key in value and reference_json_contains(value[key], subpattern)
            for key, subpattern in pattern.items()
        )
    if isinstance(pattern, list):
        return all(
            any(reference_json_contains(element, subpattern) for element in value)
            for subpattern in pattern
        )
    return value == pattern


def read_json(text: str | None) -> object:
    try:
        return json.loads(text or "", parse_int=Decimal, parse_float=Decimal)
    except ValueError:
        return None


def test_json_containment_matches_reference_for_all_pairs(spark):
    deeply_nested = '{"a":[' * 30 + "7" + "]}" * 30
    scalars = [
        "null",
        "true",
        '"true"',
        "2",
        "2.00",
        "2e0",
        '"2"',
        "0",
        "-0.0",
        "1e300",
        '""',
        '"{}"',
        '"[]"',
    ]
    scalars += ["9007199254740993", "9007199254740992", '"\\u00f1"', '"ñ"']
    arrays = [
        "[]",
        "[[]]",
        "[{}]",
        "[null]",
        "[2,2]",
        "[1,2]",
        "[[1],[2]]",
        "[[2,1]]",
        '[{"a":1},{"b":2}]',
    ]
    objects = ["{}", '{"a":null}', '{"a":1,"b":2}', '[{"b":2,"a":1}]', '{"A":1}']
    objects += ['{"a":{"k":1,"k":2}}', '{"a":{"k":1}}']
    objects += [
        '{"tags":["a"]}',
        '{"tags":["b","a"]}',
        '{"tags":"a"}',
        '{"a.k":2}',
        '{"\\"\'?":null,"":1}',
        '{"":1}',
    ]
    texts = [*scalars, *arrays, *objects, deeply_nested]
    session = clone_session(spark, DOCUMENT_SETTINGS)
    docs_df = literal_table(
        session,
        zip(texts + ["{", None], texts + ["{", None]),
        "text string, document string",
    )
    actual_df = search_documents(
        docs_df, parse_patterns({text: text for text in texts})
    )
    assert_rows_equal(
        actual_df,
        [
            (a, b)
            for a in texts
            for b in texts
            if reference_json_contains(read_json(b), read_json(a))
        ],
    )
    assert "Exchange" not in physical_plan(actual_df)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_saved_pattern_search_matches_reference(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    documents = {}
    for order in read_rows(data_dir, "shop_orders"):
        lines = [
            dict(sku=line["sku"], quantity=line["quantity"])
            for line in order["order_lines"] or []
            if line
        ]
        fields = dict(
            payment=read_json(order["payment"]),
            address=read_json(order["ship_address"]),
        )
        documents[order["order_id"]] = fields | read_json(
            json.dumps(dict(lines=lines, skus=[x["sku"] for x in lines]))
        )
    actual_df = json_containment_search(spark, data_dir, str(tmp_path))
    stored_rows = (
        stored(spark, tmp_path / "documents")
        .read()
        .select("order_id", "document")
        .collect()
    )
    assert {order_id: read_json(text) for order_id, text in stored_rows} == documents
    patterns = {name: read_json(text) for name, text in SAVED_PATTERNS.items()}
    pairs = itertools.product(patterns, documents)
    expected = [
        (name, order_id)
        for name, order_id in pairs
        if reference_json_contains(documents[order_id], patterns[name])
    ]
    assert_rows_equal(actual_df["search_name", "order_id"], expected)


def test_malformed_payments_become_null_and_malformed_patterns_raise(spark, tmp_path):
    payments = enumerate(
        ['{"a": 1} x', '1, "b": 2', "1}", "", "{'a': 1}", "NaN", '{"a": 0, "a": 1}']
    )
    data_dir = add_rows(tmp_path, "shop_orders", rows("order_id payment", *payments))
    patterns = ['{"payment": null}', '{"payment": {"a": 1}}']
    actual_df = json_containment_search(spark, data_dir, patterns=patterns)
    assert_rows_equal(
        actual_df["search_name", "order_id"], [(patterns[i == 6], i) for i in range(7)]
    )
    for pattern in ('{"a": 1', "[NaN]", "1 2"):
        with pytest.raises(ValueError, match="is not valid JSON"):
            json_containment_search(spark, data_dir, patterns=[pattern])


def test_json_contains_matches_nested_values(spark):
    cases = {
        '{"tags": ["a", "b"], "Tags": {"n": {"k": 2.0, "j": 1}}}': True,
        '{"tags": ["a"], "Tags": {}}': False,
    }
    df = literal_table(
        spark, [*cases.items(), (None, False)], "text string, wanted boolean"
    )
    is_match = json_contains("text", {"tags": ["a"], "Tags": {"n": {"k": 2}}})
    assert_rows_equal(df.select(is_match == F.col("wanted")), [(True,)] * 3)


def test_vector_literals_round_exact_float_values_half_to_even(spark):
    random_floats = (
        np.random.default_rng(0)
        .integers(0, 2**32, 3000, dtype=np.uint32)
        .view(np.float32)
    )
    edge_cases = [
        0.0,
        -0.0,
        -1e-9,
        1 / 128,
        3 / 128,
        0.9999995,
        2.0**25,
        2.0**25 - 2,
        2.0**60,
        3.4028235e38,
        math.inf,
    ]
    values = np.concatenate([random_floats, np.array(edge_cases, np.float32)]).tolist()
    df = spark.createDataFrame(
        pa.table(
            {"vector": pa.array([[*values, None], [], None], pa.list_(pa.float32()))}
        )
    )
    full, empty, missing = (
        literal for (literal,) in df.select(to_literal("vector")).collect()
    )
    assert full[1:-1].split(",") == [
        f"{value:.6f}" if math.isfinite(value) else "NaN"
        for value in [*values, math.nan]
    ]
    assert (empty, missing) == ("[]", None)


def test_external_vector_literals_are_loaded_or_quarantined_with_reason(
    spark, tmp_path
):
    valid = {1: " [ 1 , -2.5e-1 ] ", 2: "[0,.0]"}
    invalid = {
        "[1,NaN]": "bad_value",
        "[1,1e39]": "bad_value",
        "[1,2f]": "bad_value",
        "[1,]": "bad_value",
    }
    invalid |= {
        "[1]": "bad_size",
        "[ ]": "bad_size",
        "1,2": "malformed",
        "": "malformed",
    }
    lines = [
        f"{key}\t{text}"
        for key, text in [*valid.items(), *enumerate(invalid, 10), (3, "\\N")]
    ] + ["x\t[1,2]", "4"]
    (tmp_path / "vectors.txt").write_text("\n".join(lines))
    actual_df = embedding_text_exchange(
        spark,
        "unused",
        str(tmp_path / "out"),
        str(tmp_path / "vectors.txt"),
        dimensions=2,
    )
    assert_rows_equal(
        actual_df.filter("outcome = 'missing'"), [(3, None, "missing", None, None)]
    )
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "vectors").read(),
        [(1, [1.0, -0.25]), (2, [0.0, 0.0])],
    )
    expected_quarantined = [
        (key, *entry) for key, entry in enumerate(invalid.items(), 10)
    ]
    expected_quarantined += [(None, "x\t[1,2]", "malformed"), (None, "4", "malformed")]
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "quarantine").read(), expected_quarantined
    )
