"""Streaming jobs produce the same result regardless of row order, batch boundaries, duplicates or restarts."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetlake.catalog import all_jobs
from fleetlake.sources.timed import ALL_TIME, Span, TimePartitionedTable
from fleetlake.streaming.alerts import (
    alert_notifications_stream,
    rate_alerts_stream,
    threshold_alerts_stream,
)
from fleetlake.streaming.changes import change_apply_stream, multi_writer_merge_stream
from fleetlake.streaming.events import (
    event_ingest_rate_stream,
    live_error_rate_stream,
    user_sessions_stream,
)
from fleetlake.streaming.logs import server_log_ingest_stream
from fleetlake.streaming.metrics import counter_rates_stream
from fleetlake.streaming.runner import StreamOptions
from fleetlake.streaming.vehicles import vehicle_geofence_stream
from tests.awkward import START, generate_edge_case_rows
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    collect_shuffle_metrics,
    stored,
)

# Maps each stream to its source table and the column that defines the normal arrival order.
STREAMS = {
    "alert_notifications_stream": ("metric_samples", "ts"),
    "threshold_alerts_stream": ("metric_samples", "ts"),
    "rate_alerts_stream": ("host_samples", "ts"),
    "session_monitor_stream": ("session_samples", "captured_at"),
    "change_apply_stream": ("order_changes", "commit_ts"),
    "counter_rates_stream": ("metric_samples", "ts"),
    "event_ingest_rate_stream": ("app_events", "created_at"),
    "log_rate_alerts_stream": ("log_lines", "line_text"),
    "metrics_export_stream": ("session_samples", "captured_at"),
    "server_log_ingest_stream": ("log_lines", "line_text"),
    "user_sessions_stream": ("app_events", "created_at"),
    "vehicle_geofence_stream": ("gps_traces", "ts"),
}


def make_input_batches(table: str, arrival_column: str) -> list[list[dict]]:
    """Return three batches in arrival order, plus a fourth with late and duplicate rows from the second."""
    rows = sorted(generate_edge_case_rows(table), key=lambda row: row[arrival_column])
    rng = random.Random(1)
    batches = [[], [], [], []]
    for row_index, row in enumerate(rows):
        batch_index = 3 * row_index // len(rows)
        batches[3 if batch_index == 1 and rng.random() < 0.2 else batch_index].append(
            row
        )
    if table not in ("session_samples", "gps_traces"):
        batches[3] += batches[1][-20:]
    return batches


def remove_last_commit(out_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between processing a batch and committing it."""
    commits_dir = out_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def make_gauge_samples(
    metric: str, value: float, minutes: Iterable[int], labels: str = ""
) -> list[dict]:
    timestamps = (START + timedelta(minutes=minute) for minute in minutes)
    return [
        dict(instance="db", metric=metric, labels=labels, ts=ts, sample_value=value)
        for ts in timestamps
    ]


def event(event_id: int, minute: int) -> dict:
    created_at = START + timedelta(minutes=minute)
    return dict(
        event_id=event_id,
        user_id=1,
        origin="api",
        severity="error",
        created_at=created_at,
        received_at=created_at,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_result_matches_sql_after_late_rows_restart_and_batch_replay(
    spark, tmp_path_factory, side_by_side, request, name
):
    def check(name):
        table, arrival_column = STREAMS[name]
        data_dir = tmp_path_factory.mktemp(f"{name}-in")
        out_dir = tmp_path_factory.mktemp(f"{name}-out")
        for other_table in {"shop_orders", "metric_samples"} - {table}:
            add_rows(data_dir, other_table, generate_edge_case_rows(other_table))
        first_batch, *remaining_batches = make_input_batches(table, arrival_column)

        def run_stream():
            return all_jobs()[name](
                spark, str(data_dir), str(out_dir), StreamOptions(files_per_batch=1)
            )

        add_rows(data_dir, table, first_batch)
        run_stream()
        remove_last_commit(out_dir)
        for rows in remaining_batches:
            add_rows(data_dir, table, rows)
        assert_matches_sql(run_stream(), name, str(data_dir))

    side_by_side(request, check)


def test_late_row_does_not_rewrite_intermediate_day_partitions(spark, tmp_path):
    def make_commit_samples(minutes):
        return make_gauge_samples("pg_stat_database_xact_commit", 5, minutes)

    day_minutes = 24 * 60
    out_dir = str(tmp_path / "out")
    history = [
        row
        for start in (0, day_minutes, 2 * day_minutes)
        for row in make_commit_samples(range(start, start + 4, 2))
    ]
    counter_rates_stream(spark, add_rows(tmp_path, "metric_samples", history), out_dir)
    (middle_day_dir,) = (
        folder
        for folder in stored(spark, tmp_path / "out" / "rates").folders
        if "03-30" in folder
    )

    data_dir = add_rows(
        tmp_path, "metric_samples", make_commit_samples([1, 2 * day_minutes + 4])
    )
    assert_matches_sql(
        counter_rates_stream(spark, data_dir, out_dir), "counter_rates_stream", data_dir
    )
    assert middle_day_dir in stored(spark, tmp_path / "out" / "rates").folders


def down(instance: str, minute: int) -> dict:
    return make_gauge_samples("pg_up", 0, [minute])[0] | {"instance": instance}


def commit_count(instance: str, minute: int) -> dict:
    return make_gauge_samples("pg_stat_database_xact_commit", 10 * minute, [minute])[
        0
    ] | {"instance": instance}


def session(instance: str, minute: int) -> dict:
    return dict(
        instance=instance,
        captured_at=START + timedelta(minutes=minute),
        pid=1,
        state="active",
        wait_event="x",
    )


def visit(user: str, minute: int) -> dict:
    return event(1000 * ord(user) + minute, minute) | {"user_id": ord(user)}


@pytest.mark.parametrize(
    ("name", "result", "row"),
    [
        ("threshold_alerts_stream", "alerts", down),
        ("alert_notifications_stream", "outbox_critical", down),
        ("counter_rates_stream", "rates", commit_count),
        ("session_monitor_stream", "monitor", session),
        ("user_sessions_stream", "sessions", visit),
    ],
)
def test_late_row_rewrites_only_its_own_key_bucket(
    spark, tmp_path_factory, side_by_side, request, name, result, row
):
    def check(name, result, row):
        data_dir = tmp_path_factory.mktemp(name)
        versions = []
        for rows in (
            [
                row(key, minute)
                for key in "abcdefghijkl"
                for minute in (2, 4, 6, 200, 202)
            ],
            [row("a", 0)],
        ):
            actual_df = all_jobs()[name](
                spark, add_rows(data_dir, STREAMS[name][0], rows), str(data_dir / "out")
            )
            versions.append(set(stored(spark, data_dir / "out" / result).folders))
        assert_matches_sql(actual_df, name, str(data_dir))
        before, after = versions
        rewritten, unchanged = (
            {path.rpartition("/")[2] for path in paths}
            for paths in (before ^ after, before & after)
        )
        assert len(rewritten) == 1 and len(unchanged - rewritten) > 3

    side_by_side(request, check)


@pytest.mark.parametrize(
    ("name", "row"),
    [
        ("threshold_alerts_stream", down),
        ("alert_notifications_stream", down),
        ("session_monitor_stream", session),
        ("user_sessions_stream", visit),
    ],
)
def test_late_row_in_multi_key_batch_rereads_history_only_for_its_key(
    spark, tmp_path, monkeypatch, name, row
):
    def run_stream(rows):
        return all_jobs()[name](
            spark, add_rows(tmp_path, STREAMS[name][0], rows), str(tmp_path / "out")
        )

    def spy_during(table, span=ALL_TIME, original_during=TimePartitionedTable.during):
        if span.keys:
            history_df = original_during(table, span).filter(
                Span(last=START + timedelta(minutes=300)).holds(table.time)
            )
            reread_keys.update(
                key for (key,) in history_df.select(span.keys.name).collect()
            )
        return original_during(table, span)

    keys, reread_keys = "abcdefghijkl", set()
    run_stream(
        [row(key, minute) for key in keys for minute in (2, 4, 6, 200, 202, 398)]
    )
    monkeypatch.setattr(TimePartitionedTable, "during", spy_during)
    assert_matches_sql(
        run_stream([row("a", 0), *[row(key, 400) for key in keys]]), name, str(tmp_path)
    )
    assert reread_keys in ({"a"}, {ord("a")})


def test_deadlock_burst_is_detected_across_counter_reset(spark, tmp_path):
    counts = {0: 10, 1: 15, 2: 1, 5: 1, 6: 7, 7: 7, 11: 7, 20: 99}
    samples = [
        make_gauge_samples("pg_stat_database_deadlocks", count, [minute])[0]
        for minute, count in counts.items()
    ]
    add_rows(tmp_path, "host_samples", [])
    alerts = rate_alerts_stream(spark, add_rows(tmp_path, "metric_samples", samples))
    minute_2, minute_6, minute_7 = (
        START + timedelta(minutes=minute) for minute in (2, 6, 7)
    )
    assert_rows_equal(
        alerts.drop("instance", "labels"),
        [
            ("DeadlockBurst", minute_2, minute_2, minute_2, 6.0),
            ("DeadlockBurst", minute_6, minute_6, minute_7, 6.0),
        ],
    )


def test_long_running_alert_preserves_start_time_across_batches(spark, tmp_path):
    rule = dict(
        alert_name="Hot",
        severity="warning",
        metric="heat",
        comparison=">=",
        threshold=9,
        hold_minutes=20,
    )
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    for minutes in (range(0, 10), range(10, 200), range(200, 400)):
        data_dir = add_rows(
            tmp_path, "metric_samples", make_gauge_samples("heat", 9, minutes)
        )
        alerts = threshold_alerts_stream(
            spark,
            data_dir,
            str(tmp_path / "out"),
            rules_path=str(tmp_path / "rules.json"),
        )
    assert_rows_equal(
        alerts,
        [
            (
                "Hot",
                "db",
                "",
                START,
                START + timedelta(minutes=20),
                START + timedelta(minutes=399),
                "warning",
            )
        ],
    )


def test_journal_write_shuffles_samples_once(spark, tmp_path, last_written):
    samples = make_gauge_samples("pg_up", 0, range(10))
    threshold_alerts_stream(spark, add_rows(tmp_path, "metric_samples", samples))
    assert [
        shuffle.rows for shuffle in collect_shuffle_metrics(last_written["journal"])
    ] == [len(samples)]


@pytest.mark.parametrize("max_files", [8, 1], ids=["hashed", "in ranges"])
def test_journal_deduplicates_samples(spark, tmp_path, monkeypatch, max_files):
    monkeypatch.setattr("fleetlake.streaming.runner.BYTES_PER_LANE", 1)
    monkeypatch.setattr(
        "fleetlake.streaming.runner.MAX_WRITES_PER_PARTITION", max_files
    )
    on_time, late = (
        [down(key, minute) for key in "ab" for minute in range(start, 200, 2)]
        for start in (0, 1)
    )
    edge_cases = [
        on_time[0] | override
        for override in ({"instance": None}, {"labels": None}, {"sample_value": 1})
    ]
    for files in (
        [on_time + edge_cases, edge_cases + on_time[::3] * 2],
        [late + on_time[::5], late],
    ):
        for rows in files:
            add_rows(tmp_path, "metric_samples", rows)
        threshold_alerts_stream(spark, str(tmp_path), str(tmp_path / "out"))
    journal = stored(spark, tmp_path / "out" / "journal").read().drop("period")
    assert_rows_equal(journal, [row.values() for row in on_time + edge_cases + late])


@pytest.mark.parametrize(
    "samples",
    [
        [down(f"db{i}", 0) for i in range(400)],
        [down("db", 180 * i) for i in range(400)],
    ],
    ids=["one instant", "one series for weeks"],
)
def test_parallel_journal_write_avoids_skew_and_limits_file_count(
    spark, tmp_path, monkeypatch, samples
):
    monkeypatch.setattr("fleetlake.streaming.runner.BYTES_PER_LANE", 1)
    monkeypatch.setattr("fleetlake.streaming.runner.MAX_WRITES_PER_PARTITION", 1)
    threshold_alerts_stream(
        spark, add_rows(tmp_path, "metric_samples", samples), str(tmp_path / "out")
    )
    journal = stored(spark, tmp_path / "out" / "journal")
    rows_per_file = [
        count
        for _, count in journal.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_file) == 400
        and max(rows_per_file) < 100
        and len(rows_per_file) < len(journal.partitions) + 8
    )


def test_journal_is_sorted_by_hour_series_and_timestamp(spark, tmp_path):
    samples = [
        down(key, minute) for minute in reversed(range(0, 180, 5)) for key in "cab"
    ]
    alert_notifications_stream(
        spark, add_rows(tmp_path, "metric_samples", samples), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "journal").rglob("*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert written_rows == sorted(
        samples,
        key=lambda row: (row["ts"].replace(minute=0), row["instance"], row["ts"]),
    )


def test_notifications_deduplicate_samples_and_count_series_with_null_keys(
    spark, tmp_path
):
    slot_samples = [
        row
        for labels in ("", None)
        for row in make_gauge_samples(
            "pg_replication_slots_active", 0, range(7), labels
        )
    ]
    null_instance_samples = [row | {"instance": None} for row in slot_samples]
    invalid_samples = [
        slot_samples[3] | {"sample_value": value} for value in (None, float("nan"))
    ] + [slot_samples[3] | {"ts": None}]
    notifications = alert_notifications_stream(
        spark,
        add_rows(
            tmp_path,
            "metric_samples",
            2 * (slot_samples + null_instance_samples) + invalid_samples,
        ),
    )
    sent_at = START + timedelta(minutes=5, seconds=30)
    assert_rows_equal(
        notifications,
        [
            (instance, "SlotInactive", "warning", sent_at, "new", 2)
            for instance in ("db", None)
        ],
    )


def test_notifications_repeat_on_schedule_across_batches_and_suppress_warnings(
    spark, tmp_path
):
    for minutes in (range(0, 100), range(100, 250)):
        slot_samples = [
            row
            for slot in "ab"
            for row in make_gauge_samples(
                "pg_replication_slots_active", 0, minutes, f'slot_name="{slot}"'
            )
        ]
        data_dir = add_rows(
            tmp_path,
            "metric_samples",
            make_gauge_samples("pg_replication_lag", 1000, minutes) + slot_samples,
        )
        alert_notifications_stream(spark, data_dir, str(tmp_path / "out"))

    def make_notifications(alert_name, severity, alert_count, minutes):
        reasons = ["new"] + ["repeat"] * (len(minutes) - 1)
        timestamps = [
            START + timedelta(minutes=minute, seconds=30) for minute in minutes
        ]
        return [
            ("db", alert_name, severity, ts, reason, alert_count)
            for ts, reason in zip(timestamps, reasons, strict=True)
        ]

    critical_df, warning_df = (
        stored(spark, tmp_path / "out" / f"outbox_{s}").read().drop("period", "bucket")
        for s in ("critical", "warning")
    )
    assert_rows_equal(
        critical_df,
        make_notifications("ReplicationLag", "critical", 1, [2, 62, 122, 182, 242]),
    )
    assert_rows_equal(
        warning_df, make_notifications("SlotInactive", "warning", 2, [5, 245])
    )


def test_crash_between_writes_does_not_double_count_session_events(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(table, rows, span):
        raise OSError("simulated stop")

    data_dir = add_rows(tmp_path, "app_events", [event(1, 0), event(2, 60)])
    out_dir = str(tmp_path / "out")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="simulated stop"
    ):
        patched.setattr(TimePartitionedTable, "add", simulate_crash)
        user_sessions_stream(spark, data_dir, out_dir)
    add_rows(tmp_path, "app_events", [event(3, 30), event(1, 0)])
    assert_rows_equal(
        user_sessions_stream(spark, data_dir, out_dir),
        [(1, START, START + timedelta(hours=1), 3, 3, True)],
    )


def test_late_change_does_not_restore_deleted_or_truncated_row(spark, tmp_path):
    def make_change(change_id, table, op, order_id):
        commit_ts = START + timedelta(seconds=change_id)
        return dict(
            change_id=change_id,
            node="n1",
            target_table=table,
            op=op,
            order_id=order_id,
            commit_ts=commit_ts,
        )

    add_rows(tmp_path, "shop_orders", [dict(order_id=1), dict(order_id=2)])
    newer = [
        make_change(5, "shop_orders", "D", 1),
        make_change(6, "draft_orders", "T", None),
    ]
    older = [
        make_change(1, "shop_orders", "U", 1),
        make_change(2, "draft_orders", "I", 9),
    ]
    for changes in (newer, older):
        replica = change_apply_stream(
            spark, add_rows(tmp_path, "order_changes", changes), str(tmp_path / "out")
        )
    assert_rows_equal(replica, [("shop_orders", 2, None, None, None, None)])


def test_global_ids_are_unique_and_stable_until_prefix_is_exhausted(spark, tmp_path):
    def make_changes(change_ids, node="n2", commit_ts=START):
        return [
            dict(
                change_id=i,
                node=node,
                commit_ts=commit_ts + timedelta(microseconds=i // 5),
            )
            for i in change_ids
        ]

    def run_merge():
        merged_df = multi_writer_merge_stream(
            spark,
            str(tmp_path / "a"),
            str(tmp_path / "out"),
            other_writer_dirs=[str(tmp_path / "b")],
        )
        return sorted(merged_df.collect())

    add_rows(tmp_path / "a", "order_changes", make_changes(range(3000)))
    add_rows(
        tmp_path / "b",
        "order_changes",
        make_changes([9001], "n7") + make_changes([9002], "n1", datetime(2039, 1, 1)),
    )
    before = run_merge()
    add_rows(tmp_path / "b", "order_changes", make_changes(range(2900, 4200)))
    after = run_merge()

    prefix = (START - datetime(1970, 1, 1)) // timedelta(milliseconds=1) * 1024 + 2
    assert [row.change_id for row in after] == [*range(4200), 9001, 9002]
    assert after[:3000] == before[:3000]
    assert {(row.region, row.id_prefix) for row in after[:4200]} == {
        ("us-east-1", prefix)
    }
    assert sorted(row.global_id for row in after if row.global_id) == list(
        range(prefix * 4096, prefix * 4096 + 4096)
    )
    assert [(row.region, row.id_prefix) for row in after[4200:]] == [
        (None, None),
        ("eu-west-1", None),
    ]


def test_late_events_are_quarantined_without_duplicates(spark, awkward, tmp_path):
    event_ingest_rate_stream(spark, awkward, str(tmp_path))
    expected = run_sql(
        "SELECT DISTINCT * FROM app_events WHERE received_at > created_at + INTERVAL 10 MINUTE",
        awkward,
    )
    assert_rows_equal(
        stored(spark, tmp_path / "late_events").read()[expected.column_names],
        [row.values() for row in expected.to_pylist()],
    )


def test_live_error_rate_deduplicates_and_quarantines_events_behind_watermark(
    spark, tmp_path
):
    for events in (
        [event(1, 0), event(2, 120)],
        [event(2, 120), event(3, 121), event(4, 1)],
    ):
        data_dir = add_rows(tmp_path, "app_events", events)
        rates = live_error_rate_stream(
            spark, data_dir, str(tmp_path / "out"), max_delay_minutes=30
        )
    assert_rows_equal(
        rates["bucket_start", "events", "late_events"],
        [(START, 1, 1), (START + timedelta(hours=2), 2, 0)],
    )
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "late_events")
        .read()
        .select("event_id", "severity"),
        [(4, "error")],
    )


def test_geofence_purges_expired_traces_and_accepts_custom_polygon(spark, tmp_path):
    def make_gps_fix(trace_id, hours, lon):
        return dict(
            trace_id=trace_id,
            vehicle_id=trace_id,
            ts=START + timedelta(hours=hours),
            lon=lon,
            lat=1,
        )

    next_week_batch = [
        make_gps_fix(4, 7 * 24, 2.9),
        make_gps_fix(5, 7 * 24, 9),
        make_gps_fix(3, 0, 3.5),
    ]
    for gps_fixes in (
        [make_gps_fix(1, -48, 1), make_gps_fix(2, -1, 3), make_gps_fix(3, 0, 3.5)],
        next_week_batch,
    ):
        data_dir = add_rows(tmp_path, "gps_traces", gps_fixes)
        positions = vehicle_geofence_stream(
            spark,
            data_dir,
            str(tmp_path / "out"),
            fence="POLYGON((0 0, 4 0, 0 4, 0 0))",
        )
    assert_rows_equal(
        positions.select("vehicle_id", "in_fence"),
        [(1, True), (2, False), (3, False), (4, True), (5, False)],
    )
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "history").read().select("trace_id"),
        [(3,), (4,), (5,)],
    )


def test_far_future_gps_timestamp_does_not_purge_history(spark, tmp_path):
    timestamps = {
        1: START,
        2: START,
        3: datetime(2035, 1, 1),
        4: START + timedelta(hours=1),
    }
    for trace_ids in ([1, 2], [3], [4]):
        gps_fixes = [
            dict(trace_id=key, vehicle_id=key % 2, ts=timestamps[key], lon=1, lat=1)
            for key in trace_ids
        ]
        vehicle_geofence_stream(
            spark, add_rows(tmp_path, "gps_traces", gps_fixes), str(tmp_path / "out")
        )
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "history").read().select("trace_id", "ts"),
        timestamps.items(),
    )


def test_log_retention_drops_expired_partitions_but_keeps_unparsed_lines(
    spark, tmp_path
):
    # Synthetic log lines.
    texts = [
        "2025-01-01 10:00:00 UTC [1] LOG: old",
        "2025-03-02 10:00:00 UTC [1] LOG: new",
        "stray",
    ]
    texts.append("2035-01-01 10:00:00 UTC [1] LOG: from a wrong clock")
    lines = [
        dict(instance="db", job="server", file_path="f", line_no=i, line_text=text)
        for i, text in enumerate(texts)
    ]
    server_log_ingest_stream(
        spark,
        add_rows(tmp_path, "log_lines", lines),
        str(tmp_path / "out"),
        retention_days=30,
    )
    assert stored(spark, tmp_path / "out" / "lines").partitions == {
        "day=2025-03-02",
        "day=2035-01-01",
        "day=unparsed",
    }


def test_log_retention_does_not_scan_partitions_unaffected_by_batch(spark, tmp_path):
    def ingest_logs(*days):
        # Synthetic log lines.
        texts = {day: f"2025-03-{day:02} 10:00:00 UTC [1] LOG: tick" for day in days}
        lines = [
            dict(
                instance="db",
                job="server",
                file_path="f",
                line_no=day,
                line_text=texts[day],
            )
            for day in texts
        ]
        server_log_ingest_stream(
            spark,
            add_rows(tmp_path, "log_lines", lines),
            str(tmp_path / "out"),
            retention_days=9,
        )

    ingest_logs(1, 5, 6)
    for file in (tmp_path / "out" / "lines").rglob("*.parquet"):
        file.write_text("made unreadable for the test")
    ingest_logs(14, 15)
    assert stored(spark, tmp_path / "out" / "lines").partitions == {
        f"day=2025-03-{day:02}" for day in (5, 6, 14, 15)
    }
