"""Test log index searches against full scans and log alerts against expected results. All log lines are synthetic."""

import itertools
import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.operators import joins, trigram_index
from fleetlake.operators.pattern_trigrams import build_trigram_query
from fleetlake.operators.trigram_index import RegexQuery
from fleetlake.plans.logs.pattern_search import (
    log_index_update,
    log_pattern_search,
    open_log_index,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.streaming.log_alerts import log_rule_alerts_stream
from fleetlake.streaming.runner import StreamOptions
from tests.examples import at
from tests.support import add_rows, assert_matches_sql, assert_rows_equal, stored
from tests.test_streams import remove_last_commit

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "B",
            "abc",
            "cab",
            ".",
            "[ab]",
            "[^a]",
            "[a-c]",
            r"\w",
            r"\.",
            "(?:^)",
            "(?!ab)",
        ]
    ),
    lambda inner: (
        st.lists(inner, min_size=2, max_size=4).map("".join)
        | st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        )
        | st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{0,2}", "+?"])).map(
            "(?:%s)%s".__mod__
        )
    ),
    max_leaves=7,
)
JAVA_PATTERNS = (
    "deadlock detected",
    "(?i)DEADLOCK|Archive.*FAILED",
    r"\Qhost=10.0.\E\d+",
    r"AUDIT: \p{Upper}+,\d,1,(READ|WRITE)\b",
    "[a-z&&[^b-z]]rchive",
    "[[d]x]uration",
    "(?x) dura tion",
    "(?iu)QUÓRUM",
    r"quórum|\x64etected\z",
    r"(\d)\1\1",
    "PA(SS|NIC)(?!: paso)",
    "^$",
    "",
)


def lines(texts, job="server", file_path="f", instance="db"):
    numbered = texts.items() if isinstance(texts, dict) else enumerate(texts, 1)
    return [
        dict(instance=instance, job=job, file_path=file_path, line_no=n, line_text=text)
        for n, text in numbered
    ]


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(["", "(?i)"]), PATTERNS, st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(flags, pattern, rng):
    query = build_trigram_query(flags + pattern)
    texts = [
        "".join(rng.choices(["a", "b", "B", "c", ".", "abc", "cab"], k=size % 7))
        for size in range(200)
    ]
    for text in filter(re.compile(flags + pattern).search, texts):
        assert not query or query.evaluate(text.lower().__contains__)


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("Lock.*wait", "loc ock wai ait"),
        ("PA(SS|NIC)", "pas ass pan ani nic"),
        ("colou?r", "col olo lor lou our"),
        (r"\Qa.b\E(xyz)+(not)*", "a.b xyz"),
        ("lock|up", ""),
        ("[0-9]+([.][0-9]+){3}", ""),
        ("[a-z&&[^b]]lock", ""),
    ],
)
def test_extracts_trigrams_from_pattern(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams == set(trigrams.split())


def test_index_search_matches_full_scan(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(trigram_index, "SEGMENT_ROWS", 256)
    monkeypatch.setattr(trigram_index, "SHARD_SEGMENTS", 8)
    log_index_update(spark, sample, str(tmp_path))
    lines_df = read_table(spark, sample, "log_lines").distinct()
    match_flags = F.array(
        *[F.col("line_text").rlike(f"(?s){pattern}") for pattern in JAVA_PATTERNS]
    )
    scanned = lines_df.select("instance", "file_path", "line_no", match_flags).collect()
    expected = [
        (pattern, *row[:3])
        for row in scanned
        for pattern in itertools.compress(JAVA_PATTERNS, row[3])
    ]
    assert {row[0] for row in expected} == set(JAVA_PATTERNS)
    for broadcast_bytes in (1 << 20, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
        hits_df = open_log_index(spark, str(tmp_path)).search(
            {pattern: RegexQuery(pattern) for pattern in JAVA_PATTERNS}
        )
        assert_rows_equal(
            hits_df["search_name", "instance", "file_path", "line_no"], expected
        )


def test_search_prunes_non_matching_shards(spark, tmp_path):
    def format_entry(pid, message):
        return f"2025-03-01 10:00:00 UTC [{pid}] ana@shop ERROR: {message}"

    out_dir = str(tmp_path / "out")
    log_index_update(
        spark,
        add_rows(tmp_path, "log_lines", lines([format_entry(1250, "disk full")] * 300)),
        out_dir,
    )
    new_lines = lines(
        [
            format_entry("0125", "a 🔒 lock\u2028timeout"),
            format_entry(7, "lock timeout"),
        ],
        file_path="g",
    )
    log_index_update(
        spark,
        add_rows(
            tmp_path,
            "log_lines",
            new_lines + lines([format_entry(125, "x")], "ha", "h"),
        ),
        out_dir,
    )
    for file in (tmp_path / "out").glob("index/rows/data/*/shard=0/*.parquet"):
        file.write_text("made unreadable for the test")

    def search(**patterns):
        return log_pattern_search(spark, "unused", out_dir, **patterns)[
            "file_path", "line_no"
        ]

    assert_rows_equal(search(line="🔒 lock.timeout"), [("g", 1)])
    assert_rows_equal(search(labels=["pid=125", "db_name=sh.p"]), [("g", 1)])
    assert_rows_equal(
        search(line="(?i)LOCK", labels=["user_name=ana|bo"]), [("g", 1), ("g", 2)]
    )
    assert_rows_equal(search(line="LOCK"), [])
    for patterns in (
        dict(line="(lock"),
        dict(labels=["pid=1)(2"]),
        dict(labels=["host=a"]),
        dict(labels=["pid"]),
    ):
        with pytest.raises(ValueError, match="typed|NAME=PATTERN"):
            search(**patterns)


def test_lines_without_postings_are_searchable_and_indexed_on_next_update(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(index, df):
        raise OSError("simulated stop")

    out_dir = str(tmp_path / "out")
    log_index_update(
        spark, add_rows(tmp_path, "log_lines", lines(["first lock"])), out_dir
    )
    data_dir = add_rows(tmp_path, "log_lines", lines(["first lock", "second lock"]))
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="simulated stop"
    ):
        patched.setattr(trigram_index.TrigramIndex, "_postings_of", simulate_crash)
        log_index_update(spark, data_dir, out_dir)
    assert_rows_equal(
        log_pattern_search(spark, data_dir, out_dir, line="second").select("line_no"),
        [(2,)],
    )
    assert_rows_equal(log_index_update(spark, data_dir, out_dir), [("server", 2, 1)])
    assert (
        open_log_index(spark, out_dir).candidates([RegexQuery("second")]).count() == 1
    )


def test_late_line_forward_fills_timestamp_and_updates_alert(spark, tmp_path):
    rule = dict(
        alert_name="Flapping", job="ha", text="lost", window_minutes=3, threshold=1
    )
    (tmp_path / "rules.json").write_text(json.dumps([rule]))

    def ingest(texts):
        data_dir = add_rows(tmp_path, "log_lines", lines(texts, "ha"))
        alerts_df = log_rule_alerts_stream(
            spark,
            data_dir,
            str(tmp_path / "out"),
            rules_path=str(tmp_path / "rules.json"),
        )
        return alerts_df.drop("alert_name", "instance")

    assert_rows_equal(
        ingest(
            {
                1: "lost",
                2: f"{at(0)},999 lost",
                3: f"[{at(1, seconds=1)}] calm",
                4: "calm",
            }
        ),
        [],
    )
    assert_rows_equal(
        ingest({6: "2025-02-30 10:00:00 lost", 7: f"{at(3)} lost"}),
        [(at(2), at(5), 2, 3)],
    )
    assert_rows_equal(
        ingest({5: f"{at(5)} calm", 7: f"{at(3)} lost"}), [(at(5), at(6), 2, 2)]
    )
    end_markers_df = (
        stored(spark, tmp_path / "out" / "lines").read().filter("kind = 'end'")
    )
    assert_rows_equal(end_markers_df.select("line_no"), [(7,)])


def test_in_order_lines_skip_earlier_partitions_and_do_not_restore_stale_hits(
    spark, tmp_path, monkeypatch
):
    def ingest(texts):
        data_dir = add_rows(tmp_path, "log_lines", lines(texts, "backup"))
        return log_rule_alerts_stream(spark, data_dir, str(tmp_path / "out"))

    def spy_scan(table, folders, schema):
        scanned_days.update(
            folder.partition("/day=")[2] for folder in folders if "/day=2" in folder
        )
        return original_scan(table, folders, schema)

    ingest(
        {
            1: "2025-03-01 10:00:00 FAIL",
            2: "FAIL",
            3: "2025-03-09 10:00:00 calm",
            5: "FAIL",
        }
    )
    ingest({4: "2025-03-05 10:00:00 the clock was set back"})
    scanned_days = set()
    original_scan = StoredTable._scan
    monkeypatch.setattr(StoredTable, "_scan", spy_scan)
    alerts_df = ingest({6: "2025-03-09 10:30:00 FAIL"})
    assert scanned_days == {"2025-03-09"}
    assert_matches_sql(alerts_df, "log_rule_alerts_stream", str(tmp_path))


def test_log_alerts_are_independent_of_arrival_order(spark, tmp_path):
    rng, log_lines = random.Random(5), []
    for instance, job, text, step in (
        ("a", "server", "deadlock detected", 50),
        ("b", "backup", "FAIL", 900),
    ):
        timestamps = [
            f"{at(seconds=i * step)} " * (rng.random() < 0.5) for i in range(150)
        ]
        log_lines += lines(
            [ts + text * (rng.random() < 0.25) for ts in timestamps],
            job,
            instance=instance,
        )
    batches = [[], [], [], []]
    for line in log_lines + rng.sample(log_lines, 40):
        batches[rng.choice([line["line_no"] // 40, rng.randrange(4)])].append(line)

    out_dir = tmp_path / "out"
    log_rule_alerts_stream(
        spark, add_rows(tmp_path, "log_lines", batches[0]), str(out_dir)
    )
    remove_last_commit(out_dir)
    for batch in batches[1:]:
        add_rows(tmp_path, "log_lines", batch)
    alerts_df = log_rule_alerts_stream(
        spark, str(tmp_path), str(out_dir), StreamOptions(files_per_batch=1)
    )
    assert alerts_df.count() > 8
    assert_matches_sql(alerts_df, "log_rule_alerts_stream", str(tmp_path))
