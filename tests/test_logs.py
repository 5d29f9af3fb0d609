"""Test log ingestion, retention, export, search and approximate statistics."""

import math
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from fleetlake.plans.logs.app_corrections import app_log_corrections
from fleetlake.plans.logs.app_reports import (
    app_log_column_profile,
    app_log_order_correlation,
    app_log_search,
    endpoint_latency_approx,
)
from fleetlake.plans.logs.app_store import (
    app_log_csv_export,
    app_log_load,
    app_log_retention,
    read_current_export,
)
from fleetlake.plans.logs.operations import failover_event_log, operations_log_ingest
from fleetlake.plans.logs.parsing import (
    LINES_PER_CHUNK,
    read_log_lines,
    mark_successors,
)
from fleetlake.plans.logs.server import (
    server_log_records,
    server_log_search,
    slow_statement_report,
)
from tests.awkward import START
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    control_values,
    physical_plan,
    read_rows,
    collect_shuffle_metrics,
    stored,
)


def write_server_log(tmp_path, lines: dict[int, str]) -> str:
    """Write the lines of one synthetic server log file and return the data directory."""
    rows = [
        dict(
            instance="db", job="server", file_path="f", line_no=line_no, line_text=text
        )
        for line_no, text in lines.items()
    ]
    return add_rows(tmp_path, "log_lines", rows)


@pytest.fixture(scope="module")
def busy_log(tmp_path_factory) -> str:
    """Return a data directory with enough records that sketch results are approximate."""
    rng = random.Random(0)
    records = [
        dict(
            log_id=log_id,
            logged_at=START,
            endpoint=rng.choice(["/hot"] * 200 + ["/rare", None]),
            response_ms=int(rng.paretovariate(1) * 100) % 10**9,
            user_name=rng.choice([None, "", f"u{rng.randrange(30_000)}"]),
            message=rng.choice([None, None, "", f"m{log_id}"]),
        )
        for log_id in range(40_000)
    ]
    return add_rows(tmp_path_factory.mktemp("busy"), "app_logs", records)


@pytest.mark.parametrize(
    "load", [app_log_load, operations_log_ingest, failover_event_log]
)
def test_load_is_idempotent(spark, awkward, tmp_path, load):
    load(spark, awkward, str(tmp_path))
    assert_matches_sql(load(spark, awkward, str(tmp_path)), load.__name__, awkward)


def test_rejected_records_are_quarantined_unchanged(spark, tmp_path):
    valid_record = dict(
        logged_at=START,
        log_level=" info",
        application="web",
        environment="Testing ",
        message="",
    )
    app_log_load(
        spark,
        add_rows(
            tmp_path,
            "app_logs",
            [dict(valid_record, log_id=1), dict(valid_record, log_id=2, message=None)],
        ),
        str(tmp_path / "out"),
    )
    records, quarantine = (
        stored(spark, tmp_path / "out" / name) for name in ("records", "quarantine")
    )
    assert records.partitions == {"log_date=2025-03-29"}
    assert_rows_equal(
        records.read().select("log_id", "log_level", "environment"),
        [(1, "INFO", "testing")],
    )
    assert_rows_equal(
        quarantine.read().select("log_id", "log_level", "environment", "reject_reason"),
        [(2, " info", "Testing ", "message")],
    )


def test_retention_supports_dry_run_and_is_idempotent(spark, awkward, tmp_path):
    assert_matches_sql(
        app_log_retention(spark, awkward, str(tmp_path), dry_run=True),
        "app_log_retention",
        awkward,
    )
    assert not list(tmp_path.iterdir())

    app_log_retention(spark, awkward, str(tmp_path))
    folders = stored(spark, tmp_path / "records").folders
    # Only the partition containing the cutoff was rewritten, and the next run writes nothing.
    assert sorted(Counter(folder.partition("/")[0] for folder in folders).values()) == [
        1,
        len(folders) - 1,
    ]
    assert (
        app_log_retention(spark, awkward, str(tmp_path))
        .filter("rows_deleted > 0")
        .isEmpty()
    )
    assert stored(spark, tmp_path / "records").folders == folders
    records = read_rows(awkward, "app_logs")
    cutoff = max(row["logged_at"] for row in records if row["logged_at"]) - timedelta(
        days=2
    )
    assert_rows_equal(
        stored(spark, tmp_path / "records").read().drop("log_date"),
        [row.values() for row in records if (row["logged_at"] or cutoff) >= cutoff],
    )


def test_second_export_replaces_first(spark, awkward, tmp_path):
    folders = []
    for _ in range(2):
        exported_df = app_log_csv_export(
            spark, awkward, str(tmp_path), export_date=date(2025, 4, 2)
        )
        folders.append(control_values(spark, tmp_path / "exports")["2025-04-02 INFO"])
    assert folders[0] != folders[1] and all(
        folders[1] in file for file in exported_df.inputFiles()
    )
    assert_matches_sql(
        read_current_export(spark, str(tmp_path), date(2025, 4, 2)),
        "app_log_csv_export",
        awkward,
    )


def test_corrections_are_normalised_or_rejected_and_never_overwrite_newer_values(
    spark, tmp_path
):
    def apply_corrections(name, records, requests):
        columns = ("request_id", "log_id", "field_name", "new_value")
        rows = [
            dict(zip(columns, request, strict=True), requested_at=datetime(2025, 4, 3))
            for request in requests
        ]
        add_rows(tmp_path / name, "app_logs", records)
        return app_log_corrections(
            spark, add_rows(tmp_path / name, "log_corrections", rows), str(tmp_path)
        )

    record = dict(log_id=1, log_level="INFO", message="kept", endpoint="/a")
    apply_corrections(
        "first",
        [record],
        [
            (5, 1, "log_level", " critical"),
            (6, 1, "http_status", "0404"),
            (7, 1, "log_id", "5"),
        ],
    )
    next_batch = [
        (4, 1, "log_level", "debug"),
        (8, 1, "log_level", "loud"),
        (9, 1, "message", " "),
        (10, 2, "message", "x"),
    ]
    outcomes_df = apply_corrections(
        "second",
        [],
        [*next_batch, (6, 1, "http_status", "0404"), (11, 1, "application", "x" * 101)],
    )
    assert_rows_equal(
        outcomes_df.select("request_id", "outcome", "stored_value"),
        [
            (4, "applied", "CRITICAL"),
            (5, "applied", "CRITICAL"),
            (6, "applied", "404"),
            (7, "bad_field", None),
            (8, "bad_value", "CRITICAL"),
            (9, "empty", "kept"),
            (10, "no_record", None),
            (11, "bad_value", None),
        ],
    )
    assert_rows_equal(
        stored(spark, tmp_path / "records").read()[[*record, "http_status"]],
        [(1, "CRITICAL", "kept", "/a", 404)],
    )


def test_search_treats_quotes_and_wildcards_as_literals(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        "app_logs",
        [
            dict(log_id=1, application="O'Brien 100%"),
            dict(log_id=2, application="other"),
        ],
    )
    searches = [
        ({"application": "o'brien"}, [1]),
        ({"application": "%"}, [1]),
        ({"level": "' OR true --"}, []),
        ({"log_id": 2}, [2]),
    ]
    for filters, log_ids in searches:
        assert [
            row.log_id for row in app_log_search(spark, data_dir, **filters).collect()
        ] == log_ids


def test_server_log_search_combines_level_text_and_time_filters(spark, tmp_path):
    entries = [
        (0, "ERROR", "a b"),
        (1, "ERROR", "b a"),
        (1, "ERROR", "a"),
        (1, "LOG", "a b"),
        (3, "ERROR", "a b"),
    ]
    lines = {
        i: f"{START + timedelta(hours=hours)} UTC [1] {level}: {text}"
        for i, (hours, level, text) in enumerate(entries)
    }
    since = START + timedelta(hours=1)
    until = START + timedelta(hours=2)
    assert_rows_equal(
        server_log_search(
            spark,
            write_server_log(tmp_path, lines),
            ["ERROR"],
            ["a", "b"],
            since,
            until,
        ).select("line_no"),
        [(1,)],
    )


def test_long_statements_are_fully_normalised_and_report_is_sorted(spark, tmp_path):
    prefix = f"{START} UTC [1] LOG:  duration: %s ms  statement: "
    lines = {
        9_999: prefix % 1 + "SELECT '" + "x''" * 50_000 + "'",
        10_000: "\tFROM t1",
        10_002: "\tnot directly following",
        10_003: prefix % 2.5 + "COMMIT",
    }
    slow_statement_report(
        spark, write_server_log(tmp_path, lines), str(tmp_path / "out")
    )
    (report_path,) = (tmp_path / "out").iterdir()
    assert pq.read_table(report_path)["statement_shape"].to_pylist() == [
        "commit",
        "select ? from t?",
    ]


@pytest.mark.parametrize("tables", ["awkward", "busy_log"])
def test_approximate_latencies_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = {}
    for row in read_rows(data_dir, "app_logs"):
        if None not in (row["endpoint"], row["response_ms"], row["logged_at"]):
            groups.setdefault((row["endpoint"], row["logged_at"].date()), []).append(
                row
            )
    estimates = endpoint_latency_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for estimate in estimates:
        times = sorted(row["response_ms"] for row in groups[estimate[:2]])
        user_count = len({row["user_name"] for row in groups[estimate[:2]]} - {None})
        assert (
            estimate.requests == len(times)
            and abs(estimate.users - user_count) <= 0.05 * user_count
        )
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:6], strict=True):
            min_rank = math.floor((quantile - 0.01) * len(times))
            max_rank = math.ceil((quantile + 0.01) * len(times))
            assert (
                times[max(min_rank, 1) - 1]
                <= value
                <= times[min(max_rank, len(times)) - 1]
            )


@pytest.mark.parametrize("tables", ["awkward", "busy_log"])
def test_column_profile_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = read_rows(data_dir, "app_logs")
    profiles = app_log_column_profile(spark, data_dir).collect()
    assert len(profiles) == 11
    for profile in profiles:
        counts = Counter(
            str(row[profile.column_name])
            for row in records
            if row[profile.column_name] is not None
        )
        assert profile.row_count == len(records)
        assert profile.null_fraction == pytest.approx(1 - counts.total() / len(records))
        assert abs(profile.distinct_estimate - len(counts)) <= 0.05 * len(counts)
        if counts:
            assert counts[profile.common_value] >= max(
                1, max(counts.values()) - 0.01 * len(records)
            )
            assert abs(
                profile.common_count - counts[profile.common_value]
            ) <= 0.01 * len(records)
        else:
            assert (profile.common_value, profile.common_count) == (None, None)


def test_order_correlation_is_measured_within_each_file(spark, tmp_path):
    response_times = [5, 1, None, 9, 2, 7]
    for first_id in (100, 0):
        records = [
            dict(
                log_id=first_id + i,
                logged_at=START - timedelta(hours=i),
                http_status=200,
                response_ms=ms,
            )
            for i, ms in enumerate(response_times)
        ]
        data_dir = add_rows(tmp_path, "app_logs", records)
    expected_corr = statistics.correlation(
        *zip(*[(i, ms) for i, ms in enumerate(response_times) if ms], strict=True)
    )
    assert_rows_equal(
        app_log_order_correlation(spark, data_dir).drop("files"),
        [
            ("log_id", 12, 1.0),
            ("logged_at", 12, -1.0),
            ("http_status", 12, None),
            ("response_ms", 10, expected_corr),
        ],
    )


def test_mark_successors_handles_duplicates_and_chunk_boundaries_without_join(
    spark, tmp_path
):
    boundary = LINES_PER_CHUNK
    expected = {
        1: False,
        2: True,
        4: False,
        boundary - 1: False,
        boundary: True,
        2 * boundary: False,
        3 * boundary - 1: False,
    }
    expected |= {3 * boundary + 1: False, 3 * boundary + 2: True}
    for _ in range(2):
        data_dir = write_server_log(tmp_path, dict.fromkeys(expected, "text"))
    marked_df = mark_successors(read_log_lines(spark, data_dir, "server")).select(
        "line_no", "follows"
    )
    assert (
        "Join" not in physical_plan(marked_df)
        and physical_plan(marked_df).count("hashpartitioning") == 1
    )
    assert_rows_equal(marked_df, expected.items())


def test_records_within_one_chunk_are_shuffled_once(spark, tmp_path, last_written):
    lines = {
        n: "\tmore" if n % 3 else "2025-03-29 entry"
        for n in range(0, 3 * LINES_PER_CHUNK, 10)
    }
    data_dir = write_server_log(tmp_path, lines)
    assert_matches_sql(
        server_log_records(spark, data_dir), "server_log_records", data_dir
    )
    assert (
        len(lines)
        <= sum(
            shuffle.rows for shuffle in collect_shuffle_metrics(last_written["records"])
        )
        < 1.1 * len(lines)
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 7, 1000])
def test_records_are_independent_of_chunk_size(
    spark, tmp_path, monkeypatch, lines_per_chunk
):
    monkeypatch.setattr("fleetlake.plans.logs.parsing.LINES_PER_CHUNK", lines_per_chunk)
    rng = random.Random(0)
    # Synthetic files with line number gaps, in which none, some or all of the lines start a record.
    lines = [
        dict(
            instance="db",
            job="server",
            file_path=f"f{start_prob}",
            line_no=n,
            line_text=f"{prefix}{n}",
        )
        for start_prob in (0, 0.05, 0.5, 1)
        for n in rng.sample(range(-20, 200), 150)
        for prefix in rng.choices(["2025-03-29 ", "\t"], [start_prob, 1 - start_prob])
    ]
    data_dir = add_rows(tmp_path, "log_lines", lines + rng.choices(lines, k=200))
    assert_matches_sql(
        server_log_records(spark, data_dir), "server_log_records", data_dir
    )


def test_records_count_distinct_lines_with_non_null_keys(spark, tmp_path):
    # Synthetic lines covering null text, empty text and duplicate line numbers with different text.
    texts = [(1, None), (2, "2025-03-29 a"), (3, None), (4, ""), (5, "\ty"), (5, "\tx")]
    texts += [(6, "2025-03-29 c"), (6, "2025-03-29 b"), (7, "2025-03-29 d"), (8, None)]
    lines = [
        dict(instance="db", job="server", file_path="f", line_no=n, line_text=text)
        for n, text in texts
    ]
    null_key_lines = [
        line | {column: None}
        for line in lines
        for column in ("instance", "file_path", "line_no")
    ]
    records_df = server_log_records(
        spark, add_rows(tmp_path, "log_lines", 2 * lines + null_key_lines)
    )
    assert_rows_equal(
        records_df.drop("instance", "file_path"),
        [
            (1, 1, 1, ""),
            (2, 5, 5, "2025-03-29 a\n\n\tx\n\ty"),
            (6, 6, 2, "2025-03-29 b\n2025-03-29 c"),
            (7, 8, 2, "2025-03-29 d"),
        ],
    )
