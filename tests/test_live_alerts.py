"""Tests that live alerts match a reference state machine across batches and restarts, and quarantine late samples."""

import itertools
import json
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.catalog import all_jobs
from fleetlake.plans.metrics.rules import ThresholdRule
from fleetlake.streaming.alert_machines import (
    AlertStateMachine,
    CounterAlertStateMachine,
    AlertGroupStateMachine,
)
from fleetlake.streaming.live_alerts import (
    alert_group_updates_stream,
    alert_transitions_stream,
)
from fleetlake.streaming.runner import StreamOptions
from tests.examples import at
from tests.support import add_rows, assert_matches_sql, assert_rows_equal, stored
from tests.test_streams import remove_last_commit, make_gauge_samples

MINUTE_MICROS = 60_000_000
SLOTS = "pg_replication_slots_active"


def reference_transitions(
    samples: dict[int, bool], hold_minutes: int, now: int
) -> list[tuple]:
    """Compute one series' expected transitions by simulating every minute up to and including `now`."""
    transitions = []
    active_at = None
    last_breach_at = None
    is_firing = False
    for minute in range(now + 1):
        is_stale = active_at is not None and minute > last_breach_at + 5
        if is_stale or (active_at is not None and samples.get(minute) is False):
            resolution = (
                (last_breach_at + 5, active_at, "silent")
                if is_stale
                else (minute, active_at, "recovered")
            )
            transitions.append(("resolved" if is_firing else "cancelled", *resolution))
            active_at, is_firing = None, False
        if samples.get(minute):
            if active_at is None:
                active_at = minute
                transitions += [("pending", minute, minute, None)] * (hold_minutes > 0)
            if not is_firing and minute >= active_at + hold_minutes:
                transitions.append(("firing", minute, active_at, None))
                is_firing = True
            last_breach_at = minute
    return transitions


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.booleans()),
    st.integers(0, 7),
    st.integers(0, 8),
    st.randoms(),
)
def test_alert_transitions_are_independent_of_batching_and_reordering_within_delay(
    samples, hold, delay, rng
):
    machine = AlertStateMachine([timedelta(minutes=hold)], timedelta(minutes=delay))
    remaining = sorted(
        [*samples, *samples], key=lambda minute: minute + rng.randint(0, delay)
    )
    state = None
    timeout_at = None
    watermark = 0
    actual = []
    while remaining or watermark < 63 * MINUTE_MICROS:
        batch_size = rng.randint(1, 9)
        batch, remaining = remaining[:batch_size], remaining[batch_size:]
        watermark = watermark if batch else 63 * MINUTE_MICROS
        frames = [
            pd.DataFrame(
                {
                    "at": [minute * MINUTE_MICROS],
                    "meets": samples[minute],
                    "sample_value": 0.0,
                }
            )
            for minute in batch
        ]
        if batch or (timeout_at is not None and timeout_at <= watermark):
            rows, state, timeout_at = machine.advance(
                (0, "db", ""), state, frames, watermark
            )
            actual += [
                (name, ts // MINUTE_MICROS, since // MINUTE_MICROS, reason)
                for name, ts, since, reason, _ in rows
            ]
        watermark = max(
            [watermark, *[(minute - delay) * MINUTE_MICROS for minute in batch]]
        )
    assert actual == reference_transitions(samples, hold, 63)


def reference_counter_breaches(
    counts: dict[int, int], rule: ThresholdRule
) -> dict[int, bool]:
    """Return whether the counter breaches the rule at each minute with at least two samples in its window."""
    breaches = {}
    for now in counts:
        window = sorted(
            minute for minute in counts if now - rule.window_minutes < minute <= now
        )
        deltas = [
            curr if curr < prev else curr - prev
            for prev, curr in itertools.pairwise(map(counts.get, window))
        ]
        if deltas:
            breaches[now] = (
                sum(deltas) / (60 * (now - window[0]) if rule.measure == "rate" else 1)
                > rule.threshold
            )
    return breaches


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 9)),
    st.sampled_from([("increase", 4), ("rate", 0.02)]),
    st.tuples(st.integers(0, 7), st.integers(1, 9), st.integers(0, 8)),
    st.randoms(),
)
def test_counter_alert_is_independent_of_batching_and_clears_state(
    counts, condition, timing, rng
):
    (measure, threshold), (hold, window, delay) = condition, timing
    rule = ThresholdRule(
        "Burst",
        "warning",
        "errors",
        ">",
        threshold,
        hold,
        measure=measure,
        window_minutes=window,
    )
    machine = CounterAlertStateMachine([rule], timedelta(minutes=delay))
    remaining = sorted(
        [*counts, *counts], key=lambda minute: minute + rng.randint(0, delay)
    )
    state = None
    timeout_at = None
    watermark = 0
    actual = []
    while remaining or state:
        batch_size = rng.randint(1, 9)
        batch, remaining = remaining[:batch_size], remaining[batch_size:]
        watermark = watermark if batch else max(watermark, timeout_at)
        frames = [
            pd.DataFrame(
                {"at": [minute * MINUTE_MICROS], "sample_value": counts[minute]}
            )
            for minute in batch
        ]
        rows, state, timeout_at = machine.advance(
            (0, "db", ""), state, frames, watermark
        )
        assert state is None or watermark < timeout_at < 60 * MINUTE_MICROS
        actual += [
            (name, ts // MINUTE_MICROS, since // MINUTE_MICROS, reason)
            for name, ts, since, reason, _ in rows
        ]
        watermark = max(
            [watermark, *[(minute - delay) * MINUTE_MICROS for minute in batch]]
        )
    assert actual == reference_transitions(
        reference_counter_breaches(counts, rule), hold, 60
    )


def reference_group_updates(
    toggles: dict[str, set[int]],
    group_wait: int,
    every: int,
    repeat_interval: int,
    now: int,
) -> list[tuple]:
    """Simulate a group's updates minute by minute; `toggles` holds the minutes each alert starts or stops firing."""
    updates = []
    firing = set()
    notified = set()
    next_check = None
    for minute in range(now):
        firing ^= {alert for alert, minutes in toggles.items() if minute in minutes}
        if next_check is None and firing:
            next_check = minute + group_wait
        if minute == next_check:
            reason = (
                "repeat"
                if firing == notified
                else "new" if not notified else "changed" if firing else "resolved"
            )
            if firing != notified or (
                firing and minute >= updates[-1][1] + repeat_interval
            ):
                updates.append(
                    (
                        reason,
                        minute,
                        len(firing),
                        len(firing - notified),
                        len(notified - firing),
                    )
                )
            notified = set(firing)
            next_check = minute + every if firing else None
    return updates


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.sampled_from("abc"), st.sets(st.integers(0, 50))),
    st.tuples(st.integers(0, 3), st.integers(1, 6), st.integers(1, 99)),
    st.sets(st.integers(1, 69)),
)
def test_group_updates_match_reference_for_any_batch_boundaries(
    toggles, timing, batch_ends
):
    group_wait, group_interval, repeat_interval = (
        timedelta(minutes=minutes) for minutes in timing
    )
    machine = AlertGroupStateMachine(
        group_wait, group_interval, {"Hot": repeat_interval}
    )
    state = None
    timeout_at = None
    actual = []
    changes = [
        dict(
            at=minute * MINUTE_MICROS,
            labels=alert,
            state=["firing", "resolved"][i % 2],
            rule_no=0,
        )
        for alert, minutes in toggles.items()
        for i, minute in enumerate(sorted(minutes))
    ]
    for watermark, end in itertools.pairwise(
        minute * MINUTE_MICROS for minute in [0, *sorted(batch_ends), 70, 70]
    ):
        batch = [change for change in changes if watermark <= change["at"] < end]
        if batch or (timeout_at is not None and timeout_at <= watermark):
            rows, state, timeout_at = machine.advance(
                ("db", "Hot"), state, [pd.DataFrame(batch)], watermark
            )
            actual += [
                (reason, ts // MINUTE_MICROS, *rest[:3]) for reason, ts, *rest in rows
            ]
    assert actual == reference_group_updates(toggles, *timing, 70)


@pytest.mark.parametrize(
    "name", ["alert_transitions_stream", "alert_group_updates_stream"]
)
def test_active_alerts_survive_restart_and_batch_replay(
    checksummed, tmp_path_factory, side_by_side, request, name
):
    def check_recovery(name):
        data_dir = tmp_path_factory.mktemp(name)
        rng = random.Random(3)
        samples = [
            make_gauge_samples(
                SLOTS, float(rng.random() < 0.08), [minute], f'slot_name="{slot}"'
            )[0]
            for minute in range(240)
            for slot in "abc"
            if rng.random() < 0.45
        ]

        def run_stream(*batches):
            for batch in batches:
                add_rows(data_dir, "metric_samples", batch)
            return all_jobs()[name](
                checksummed,
                str(data_dir),
                str(data_dir / "out"),
                StreamOptions(files_per_batch=1),
            )

        first_run_rows = set(run_stream(samples[:100]).collect())
        remove_last_commit(data_dir / "out")
        result_df = run_stream(samples[99:200], samples[200:])
        assert_matches_sql(result_df, name, str(data_dir))
        assert first_run_rows and first_run_rows < set(result_df.collect())

    side_by_side(request, check_recovery)


def test_stale_alert_resolves_with_microsecond_precision_and_late_sample_is_quarantined(
    checksummed, tmp_path
):
    def run_stream(samples):
        data_dir = add_rows(tmp_path, "metric_samples", samples)
        return alert_transitions_stream(checksummed, data_dir, str(tmp_path / "out"))[
            "state", "changed_at", "reason"
        ]

    fired = [("pending", at(0), None), ("firing", at(1), None)]
    assert_rows_equal(
        run_stream(
            make_gauge_samples("pg_up", 0, [0, 1])
            + make_gauge_samples("unruled", 1, [6])
            + make_gauge_samples("up", None, [9])
        ),
        fired,
    )
    after_timeout = make_gauge_samples("unruled", 1, [0])[0] | {
        "ts": at(6, microseconds=1)
    }
    assert_rows_equal(
        run_stream([after_timeout, *make_gauge_samples("pg_up", 1, [2, 2])]),
        [*fired, ("resolved", at(6), "silent")],
    )
    late_samples_df = stored(checksummed, tmp_path / "out" / "late_samples").read()
    assert_rows_equal(late_samples_df.drop("day"), [("db", "pg_up", "", at(2), 1.0)])
    assert "RocksDB" not in checksummed.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_group_reports_membership_changes_only_at_scheduled_checks(
    checksummed, tmp_path
):
    rule = dict(
        alert_name="Hot",
        severity="warning",
        metric="heat",
        comparison=">",
        threshold=0,
        hold_minutes=0,
    )
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    firing = {
        "a": range(0, 14),
        "b": range(3, 21),
        "brief": range(4, 6),
        "c": range(13, 24),
        "again": range(40, 42),
    }
    samples = [
        row
        for name, span in firing.items()
        for row in make_gauge_samples("heat", 1, span, name)
    ]
    samples += [
        row
        for name, span in firing.items()
        for row in make_gauge_samples("heat", 0, [span.stop, 60], name)
    ]
    for batch in (
        [row for row in samples if row["ts"] <= at(15) and row["labels"] != "c"],
        samples,
    ):
        data_dir = add_rows(tmp_path, "metric_samples", batch)
    options = dict(
        max_delay_seconds=120, group_wait_seconds=60, group_interval_seconds=600
    )
    updates_df = alert_group_updates_stream(
        checksummed,
        data_dir,
        pace=StreamOptions(files_per_batch=1),
        rules_path=str(tmp_path / "rules.json"),
        **options,
    )
    assert_rows_equal(
        updates_df.drop("instance", "alert_name"),
        [
            (at(1), "new", 1, 1, 0),
            (at(11), "changed", 2, 1, 0),
            (at(21), "changed", 1, 1, 2),
            (at(31), "resolved", 0, 0, 1),
            (at(41), "new", 1, 1, 0),
            (at(51), "resolved", 0, 0, 1),
        ],
    )


def write_mixed_rules(rules_dir) -> str:
    """Write a rules file with one gauge rule and one counter-increase rule, and return its path."""
    gauge_rule = dict(
        alert_name="Hot",
        severity="warning",
        metric="heat",
        comparison=">",
        threshold=5,
        hold_minutes=0,
    )
    counter_rule = gauge_rule | dict(
        alert_name="Burst",
        metric="errors",
        measure="increase",
        window_minutes=3,
        hold_minutes=1,
    )
    (rules_dir / "rules.json").write_text(json.dumps([gauge_rule, counter_rule]))
    return str(rules_dir / "rules.json")


def test_counter_window_survives_restart_and_clock_skew(checksummed, tmp_path):
    def run_stream(counts, extra_samples):
        samples = [
            row
            for minute, count in counts.items()
            for row in make_gauge_samples("errors", count, [minute])
        ]
        data_dir = add_rows(tmp_path, "metric_samples", samples + extra_samples)
        options = dict(rules_path=write_mixed_rules(tmp_path), max_ahead_seconds=3600)
        return alert_transitions_stream(
            checksummed, data_dir, str(tmp_path / "out"), **options
        )

    future_sample = make_gauge_samples("heat", 9, [0])[0] | {"ts": datetime(2200, 1, 1)}
    run_stream({0: 100, 1: 104}, [*make_gauge_samples("heat", 9, [1]), future_sample])
    remove_last_commit(tmp_path / "out")
    # The counter resets at minute 2, when its window still includes the four errors from the first batch.
    transitions_df = run_stream(
        {1: 104, 2: 3, 3: 7, 4: 7}, make_gauge_samples("heat", 0, [3])
    )
    assert_rows_equal(
        transitions_df["alert_name", "state", "changed_at"],
        [
            ("Hot", "firing", at(1)),
            ("Hot", "resolved", at(3)),
            ("Burst", "pending", at(2)),
            ("Burst", "firing", at(3)),
            ("Burst", "resolved", at(4)),
        ],
    )
    assert_rows_equal(
        stored(checksummed, tmp_path / "out" / "late_samples").read().select("ts"),
        [(future_sample["ts"],)],
    )


def test_group_updates_include_gauge_and_counter_alerts(checksummed, tmp_path):
    samples = [
        row
        for minute, count in enumerate([0, 9, 9])
        for row in make_gauge_samples("errors", count, [minute])
    ]
    samples += [
        *make_gauge_samples("heat", 9, [1, 30]),
        make_gauge_samples("errors", 9, [0])[0] | {"ts": datetime(2200, 1, 1)},
    ]
    options = dict(
        rules_path=write_mixed_rules(tmp_path),
        max_ahead_seconds=3600,
        group_wait_seconds=0,
    )
    updates_df = alert_group_updates_stream(
        checksummed, add_rows(tmp_path, "metric_samples", samples), **options
    )
    assert_rows_equal(
        updates_df["alert_name", "sent_at", "reason"],
        [
            ("Hot", at(1), "new"),
            ("Hot", at(6), "resolved"),
            ("Burst", at(2), "new"),
            ("Burst", at(7), "resolved"),
        ],
    )
