"""Tests for the quality rules, quality classifier and license scan."""

import math
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import queries
from fleetlake.llm.corpus import read_corpus_table
from fleetlake.llm.license_notices import NOTICES
from fleetlake.llm.license_scan import WINDOW_SHINGLES, Banding, scan_licenses
from fleetlake.llm.quality_classifier import classify_quality, is_held_out
from fleetlake.llm.quality_rules import (
    apply_quality_rules,
    fit_beta_prior,
    extract_host,
)
from fleetlake.llm.rule_ensemble import fit_lasso_logistic, fit_rule_ensemble
from tests.llm.license_headers import HEADERS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    assign_random_ids,
    words,
)
from tests.support import assert_rows_equal, read_rows

CLEAN_TEXT = "These are twelve plain words which break none of the quality rules."
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    boundary_texts = [
        " ".join([*"abcde", *prose(rng, n_filler, 10**9), *"abcde"])
        for n_filler in (39, 40)
    ]
    repetitive_texts = [" ".join(prose(rng, rng.randrange(80), 3)) for _ in range(100)]
    extra_texts = [
        "a\n\na\n \n \na \na\r\na",
        "#a* $%&|<> ?",
        "a " * 5,
        "a " * 6,
        " ".join(prose(rng, 100_000, 12)),
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *boundary_texts, *repetitive_texts, *extra_texts]
    )
    actual_df = apply_quality_rules(documents(spark, texts), F.lit("host")).select(
        METRIC_COLUMNS
    )
    assert_rows_equal(
        actual_df, [reference_metrics(*document) for document in texts.items()]
    )


def test_rules_keep_clean_documents_in_sample_corpus(spark, sample):
    expected = [
        reference_metrics(row["doc_id"], row["text"])
        for row in read_rows(sample, "documents")
    ]
    assert_rows_equal(
        queries.rule_verdicts(spark, sample).select(*METRIC_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_failing_host_is_rejected_only_with_enough_documents(spark, join_strategy):
    counts = {f"ordinary{i}": (i % 4, 20) for i in range(40)}
    counts |= {"spam": (45, 5), "unlucky": (2, 1), "giant": (50, 600), None: (30, 1)}
    rows = [
        (host, text)
        for host, (bad, good) in counts.items()
        for text in [f"{CLEAN_TEXT} $$$"] * bad + [CLEAN_TEXT] * good
    ]
    docs_df = table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, source string, text string",
    )
    actual_df = (
        apply_quality_rules(docs_df, "source").groupBy("host").agg(F.count_if("kept"))
    )
    assert_rows_equal(
        actual_df,
        [(host, 0 if host == "spam" else sum(pair)) for host, pair in counts.items()],
    )


@pytest.mark.parametrize(
    "records",
    [
        {"a": (9, 1), "b": (1, 9), "tied": (5, 5)},
        {"a": (30, 2), "b": (3, 1), "c": (2, 40), "d": (0, 7), "e": (6, 9)},
    ],
)
def test_host_failure_rates_match_reference_and_host_at_threshold_passes(
    spark, records
):
    failures, sizes = np.array(
        [(bad, bad + good) for bad, good in records.values()], float
    ).T
    mean = failures.sum() / sizes.sum()
    n_hosts = len(sizes)
    chi_squared = (sizes * (failures / sizes - mean) ** 2).sum() / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        sizes.sum() - (sizes**2).sum() / sizes.sum() - (n_hosts - 1)
    )
    prior_strength = max(1 / correlation - 1, 2)
    rates = (failures + prior_strength * mean) / (sizes + prior_strength)

    rows = [
        (host, text)
        for host, (bad, good) in records.items()
        for text in ["too short"] * bad + [CLEAN_TEXT] * good
    ]
    docs_df = table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, source string, text string",
    )
    actual_df = (
        apply_quality_rules(docs_df, "source")
        .groupBy("host", "host_failure_rate")
        .agg(F.count_if("kept"))
    )
    by_host = zip(records.items(), rates.tolist(), strict=True)
    assert_rows_equal(
        actual_df,
        [(host, rate, good * (rate <= 0.5)) for (host, (_, good)), rate in by_host],
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    prior = fit_beta_prior(
        table(
            spark,
            zip(sizes, failures, strict=True),
            "host_docs bigint, host_failures bigint",
        )
    )
    assert (prior.alpha, prior.beta) == pytest.approx((3, 12), rel=0.1)


def test_extracts_normalized_host_from_url(spark):
    urls_df = table(
        spark,
        [("https://WWW.Example.org:80/a?b",), ("not a url",), (None,)],
        "url string",
    )
    assert_rows_equal(
        urls_df.select(extract_host("url")), [("example.org",), (None,), (None,)]
    )


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((3000, 30)) < 0.4
    labels = (
        rng.random(3000) < 1 / (1 + np.exp(1 - design_matrix[:, :3] @ [2, -1.5, 1]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(design_matrix, labels, [40.0] * 30)
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-intercept - design_matrix @ weights)) - labels
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx(-40 * np.sign(weights[:3]), abs=0.1)
        and np.abs(gradient[3:]).max() < 40
    )


def test_sparse_rule_ensemble_learns_conjunction_and_runs_as_spark_expression(spark):
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] <= 0.6)).astype(float)
    model = fit_rule_ensemble(
        dict(zip("xyz", features[:2000].T, strict=True)), labels[:2000]
    )
    assert len(model.weights) < 15 and " and " in str(model)
    test_df = table(
        spark,
        np.column_stack([features, labels])[2000:].tolist(),
        "x double, y double, z double, label double",
    )
    assert test_df.filter(F.round(model.probability()) != F.col("label")).count() < 15


def test_classifier_is_accurate_on_holdout_without_label_leakage(spark, sample):
    true_labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    scored = queries.quality_scores(spark, sample).collect()
    assert len(scored) == len(read_rows(sample, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label in (0, 1):
        holdout_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in holdout_rows]) > 0.8

    flipped_label = F.when(is_held_out("doc_id"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_corpus_table(spark, sample, "labels").withColumn(
        "quality", flipped_label
    )
    assert_rows_equal(
        classify_quality(
            read_corpus_table(spark, sample, "documents").repartition(5), labels_df
        ),
        scored,
    )


def reference_statistics(text: str) -> dict[str, float]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    n_bytes = len(text.encode())
    ratios = {
        "n_words": (len(tokens), 1),
        "chars_per_word": (len(text), len(tokens)),
        "words_per_line": (len(tokens), len(lines)),
        "short_word_share": (sum(len(word) <= 3 for word in tokens), len(tokens)),
        "distinct_word_share": (len(set(tokens)), len(tokens)),
        "echoed_word_share": (sum(map(str.__eq__, tokens, tokens[1:])), len(tokens)),
        "distinct_line_share": (len(set(lines)), len(lines)),
        "symbol_share": (sum(map(text.count, "#*$%&|<>")), n_bytes),
        "capital_share": (
            sum(unicodedata.category(character) == "Lu" for character in text),
            n_bytes,
        ),
        "digit_share": (sum(map(text.count, "0123456789")), n_bytes),
        "exclamation_share": (sum(map(text.count, "!?")), n_bytes),
        "stop_share": (sum(map(text.count, ".,;:")), n_bytes),
    }
    return {
        name: count / total if total else 0.0 for name, (count, total) in ratios.items()
    }


def test_scores_match_reference_implementation(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, " ".join(prose(random.Random(0), 200_000))], 10**6)
    )
    doc_stats = {
        doc_id: reference_statistics(text or "") for doc_id, text in texts.items()
    }
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    train_ids = sorted(
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5
    )
    features = {
        name: np.array([doc_stats[doc_id][name] for doc_id in train_ids])
        for name in reference_statistics("")
    }
    model = fit_rule_ensemble(
        features, np.array([labels[doc_id] for doc_id in train_ids], float)
    )

    def score(stats):
        matched = [
            rule
            for rule in model.weights
            if all((stats[c.feature] > c.threshold) == c.is_above for c in rule)
        ]
        return 1 / (
            1 + math.exp(-model.intercept - sum(map(model.weights.get, matched)))
        )

    scored_df = classify_quality(
        documents(spark, texts), read_corpus_table(spark, sample, "labels")
    )
    assert model.weights
    assert_rows_equal(
        scored_df["doc_id", "score"],
        [(doc_id, score(stats)) for doc_id, stats in doc_stats.items()],
    )


def test_score_at_threshold_is_predicted_positive(spark):
    docs_df = documents(spark, {1: CLEAN_TEXT})
    empty_labels_df = table(spark, [], "doc_id bigint, quality int")
    for threshold, predicted in ((0.5, 1), (math.nextafter(0.5, 1), 0)):
        assert_rows_equal(
            classify_quality(docs_df, empty_labels_df, threshold)["score", "predicted"],
            [(0.5, predicted)],
        )
    # With Laplace smoothing, 2 positive labels among 8 identical texts give (2 + 1) / (8 + 2) = 0.3.
    train_ids = [
        doc_id for doc_id in range(20) if zlib.crc32(str(doc_id).encode()) % 5
    ][:8]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id in train_ids[:2])) for doc_id in train_ids],
        "doc_id bigint, quality int",
    )
    row = classify_quality(
        documents(spark, dict.fromkeys(train_ids, CLEAN_TEXT)), labels_df
    ).first()
    assert row.score == pytest.approx(0.3) and row.predicted == (row.score >= 0.3)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (1, 1), (2, None), (3, 7), (None, 0)], 2 / 3)],
)
def test_uninformative_labels_give_constant_score(spark, labels, score):
    docs_df = documents(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    scored_df = classify_quality(
        docs_df, table(spark, labels, "doc_id bigint, quality int")
    )
    assert_rows_equal(
        scored_df.select("score", "predicted"), [(score, 1)] * len(EDGE_CASE_TEXTS)
    )


def trigrams(text: str | None) -> list[tuple]:
    terms = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(terms, terms[1:], terms[2:], strict=False))


TEMPLATES = [
    (name, set(shingles), -(-5 * len(shingles) // 4))
    for name in NOTICES
    for shingles in map(trigrams, NOTICES[name])
]


def brute_force_licenses(doc_id: int, text: str | None) -> list[tuple]:
    candidates = []
    shingles = trigrams(text)
    best = {}
    for name, template, span in TEMPLATES:
        hits = [start for start in range(len(shingles)) if shingles[start] in template]
        for i, start in enumerate(hits if len(hits) >= 0.8 * len(template) else []):
            window_hits = [pos for pos in hits[i : i + span] if pos < start + span]
            n_matched = len({shingles[pos] for pos in window_hits})
            if n_matched / len(template) >= 0.8:
                score = (
                    n_matched
                    - (len(template) - n_matched)
                    - (window_hits[-1] + 1 - start - len(window_hits))
                )
                candidates.append(
                    (
                        -n_matched / len(template),
                        start,
                        window_hits[-1] + 3,
                        score,
                        name,
                    )
                )
    for neg_coverage, start, end, score, name in sorted(candidates):
        higher_scoring = (
            other for other in candidates if other[3] > score and other[4] != name
        )
        if name not in best and all(
            2 * (min(end, other[2]) - max(start, other[1])) < end - start
            for other in higher_scoring
        ):
            best[name] = (doc_id, name, -neg_coverage, start)
    return list(best.values())


def test_detects_every_notice_at_any_offset_and_after_small_edits(spark, join_strategy):
    rng, texts = random.Random(0), [*EDGE_CASE_TEXTS, "all rights reserved " * 5000]
    for notice in (notice for notices in NOTICES.values() for notice in notices):
        texts += [
            " ".join([*prose(rng, offset), notice, *prose(rng, offset % 3 * 5)])
            for offset in range(9)
        ]
        for _ in range(3):
            edited = notice.upper().split()
            edited.insert(rng.randrange(len(edited)), "\n# the")
            texts.append(" ".join(edited))
    texts = assign_random_ids(texts)
    expected = [
        row for document in texts.items() for row in brute_force_licenses(*document)
    ]
    assert {row[1] for row in expected} == set(NOTICES) and any(
        row[2] < 1 for row in expected
    )
    assert_rows_equal(scan_licenses(documents(spark, texts)), expected)


def test_distinguishes_similar_licenses(spark):
    texts = {
        1: "Licensed under CC BY-NC 4.0.",
        2: "GNU General Public License, version 3. Apache License, Version 2.0",
        3: "all rights are reserved",
    }
    expected = [
        (1, "CC-BY-NC-4.0", 1.0, 2),
        (2, "GPL-3.0", 1.0, 0),
        (2, "Apache-2.0", 1.0, 6),
    ]
    assert_rows_equal(
        scan_licenses(
            documents(spark, texts), banding=Banding.guaranteeing(0.9999, rows=2)
        ),
        expected,
    )
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, texts), {"MIT": ["MIT License"]})


def test_real_world_headers_match_only_their_own_license(spark):
    texts = {
        **HEADERS,
        "BSD-3-Clause BSD-2-Clause": HEADERS["BSD-3-Clause"]
        + " filler" * 40
        + HEADERS["BSD-2-Clause"],
    }
    actual_df = scan_licenses(documents(spark, dict(enumerate(texts.values()))))
    assert_rows_equal(
        actual_df["doc_id", "license"],
        [(i, name) for i, names in enumerate(texts) for name in names.split()],
    )


def test_license_findings_match_brute_force_on_sample_corpus(spark, sample):
    rows = [
        row
        for row in read_rows(sample, "documents")
        if re.search("(?i)licen|rights", row["text"])
    ]
    expected = [
        finding
        for row in rows
        for finding in brute_force_licenses(row["doc_id"], row["text"])
    ]
    assert {finding[0] for finding in expected} == {row["doc_id"] for row in rows}
    assert_rows_equal(queries.license_findings(spark, sample), expected)


@pytest.mark.parametrize("rows", [1, 2])
def test_banding_uses_fewest_bands_for_target_recall(rows):
    banding = Banding.guaranteeing(0.9999, rows=rows)
    min_jaccard = 1 / WINDOW_SHINGLES
    assert (
        Banding(banding.bands - 1, rows).collision_chance(min_jaccard)
        < 0.9999
        <= banding.collision_chance(min_jaccard)
    )
