"""Keyed state machines for the lifecycle of alerts and alert groups. Times are epoch microseconds."""

import math
from collections import Counter, deque
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd

from fleetlake.functions.times import MICROSECOND, MINUTE
from fleetlake.operators.alerting import MAX_GAP
from fleetlake.plans.metrics.rules import COMPARISONS, ThresholdRule
from fleetlake.streaming.keyed_state import KeyedStateMachine, StepResult

# Emitted as the state or reason for a sample that arrives behind the watermark.
LATE_STATE = "late"

_MAX_GAP_MICROS = MAX_GAP // MICROSECOND


class _AlertRun(NamedTuple):
    """Consecutive samples that breach a rule's threshold, from `active_at` to `last_at`."""

    active_at: int
    last_at: int
    has_fired: bool


class AlertStateMachine(KeyedStateMachine):
    """Tracks one rule on one series from 'pending' through 'firing' to 'resolved', or to 'cancelled' if it never fires.

    Input rows have the event time `at`, the `sample_value`, and a `meets` flag for the rule's condition. Samples are
    buffered for `max_delay` to handle out-of-order arrival. The state is the open run and the buffered samples, so
    with no delay a healthy series keeps no state.
    """

    keys = ["rule_no", "instance", "labels"]
    state_schema = "active_at bigint, last_at bigint, has_fired boolean, met array<bigint>, unmet array<bigint>"
    output_schema = (
        "state string, at bigint, active_at bigint, reason string, sample_value double"
    )

    def __init__(
        self, hold_durations: Sequence[timedelta], max_delay: timedelta
    ) -> None:
        self.holds = [hold // MICROSECOND for hold in hold_durations]
        self.max_delay = max_delay // MICROSECOND

    def advance(
        self,
        key: tuple,
        state: tuple | None,
        batches: Iterable[pd.DataFrame],
        watermark: int,
    ) -> StepResult:
        *open_run, met, unmet = state or (None, None, None, [], [])
        run = None if open_run[0] is None else _AlertRun(*open_run)
        # Prepend the open run's last sample so the first new sample can be compared with its predecessor.
        met = [run.last_at, *met] if run else list(met)
        times = [np.array([*met, *unmet], np.int64)]
        meets = [np.arange(len(met) + len(unmet)) < len(met)]
        rows = []
        for samples in batches:
            event_times = samples["at"].to_numpy()
            values = samples["sample_value"].to_numpy()
            is_late = event_times < watermark
            rows += _late_rows(event_times[is_late], values[is_late])
            times.append(event_times[~is_late])
            meets.append(samples["meets"].to_numpy()[~is_late])
        times, unique_indices = np.unique(np.concatenate(times), return_index=True)
        meets = np.concatenate(meets)[unique_indices]
        if not len(times):
            return StepResult(rows)

        # These samples will advance the watermark at least this far, so there is no need to wait for it.
        cutoff = max(watermark, int(times[-1]) - self.max_delay)
        is_ready = times <= cutoff
        transitions, run = _compute_transitions(
            times[is_ready], meets[is_ready], run, self.holds[key[0]], cutoff
        )
        deadlines = times[~is_ready][:1].tolist() + (
            [run.last_at + _MAX_GAP_MICROS + 1] if run else []
        )
        if not deadlines:
            return StepResult(rows + transitions)
        buffered = times[~is_ready & meets].tolist(), times[~is_ready & ~meets].tolist()
        return StepResult(
            rows + transitions,
            (*(run or (None, None, None)), *buffered),
            min(deadlines),
        )


class CounterAlertStateMachine(KeyedStateMachine):
    """Like `AlertStateMachine`, but computes a counter's increase or rate and evaluates the rule against it.

    Input rows have the event time `at` and the `sample_value`. The state is the open run, the samples in the rule's
    latest window, and the buffered samples. A timer clears it once the series has been idle for a full window.
    """

    keys = AlertStateMachine.keys
    state_schema = """
        active_at bigint, last_at bigint, has_fired boolean,
        judged_to bigint, times array<bigint>, counts array<double>"""
    output_schema = AlertStateMachine.output_schema

    def __init__(self, rules: Sequence[ThresholdRule], max_delay: timedelta) -> None:
        self.rules = rules
        self.max_delay = max_delay // MICROSECOND

    def advance(
        self,
        key: tuple,
        state: tuple | None,
        batches: Iterable[pd.DataFrame],
        watermark: int,
    ) -> StepResult:
        *open_run, evaluated_to, times, counts = state or (
            None,
            None,
            None,
            watermark - 1,
            [],
            [],
        )
        rule = self.rules[key[0]]
        run = None if open_run[0] is None else _AlertRun(*open_run)
        times = [np.array(times, np.int64)]
        counts = [np.array(counts, np.float64)]
        rows = []
        for samples in batches:
            event_times = samples["at"].to_numpy()
            values = samples["sample_value"].to_numpy()
            is_late = event_times < watermark
            rows += _late_rows(event_times[is_late], values[is_late])
            times.append(event_times[~is_late])
            counts.append(values[~is_late])
        times, unique_indices = np.unique(np.concatenate(times), return_index=True)
        counts = np.concatenate(counts)[unique_indices]

        window = rule.window // MICROSECOND
        hold_micros = rule.hold_minutes * MINUTE // MICROSECOND
        cutoff = max([watermark, *(times[-1:] - self.max_delay).tolist()])
        ready = np.flatnonzero((times > evaluated_to) & (times <= cutoff))
        measured_at, meets = _evaluate_counter_rule(rule, times, counts, ready)
        if run:
            measured_at = np.r_[run.last_at, measured_at]
            meets = np.r_[True, meets]
        transitions, run = _compute_transitions(
            measured_at, meets, run, hold_micros, cutoff
        )

        retain = times > cutoff - window
        deadlines = (
            times[times > cutoff][:1].tolist() + (times[retain][-1:] + window).tolist()
        )
        deadlines += [run.last_at + _MAX_GAP_MICROS + 1] if run else []
        if not deadlines:
            return StepResult(rows + transitions)
        window_state = (
            max([evaluated_to, *times[ready[-1:]].tolist()]),
            times[retain].tolist(),
            counts[retain].tolist(),
        )
        return StepResult(
            rows + transitions,
            (*(run or (None, None, None)), *window_state),
            min(deadlines),
        )


def _late_rows(times: np.ndarray, values: np.ndarray) -> list[tuple]:
    return [
        (LATE_STATE, int(time), None, None, value)
        for time, value in zip(times, values, strict=True)
    ]


def _evaluate_counter_rule(
    rule: ThresholdRule, times: np.ndarray, counts: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the times of the sorted samples at `indices` and whether each meets the rule's condition.

    Single-sample windows are skipped. A decrease is treated as a counter reset, so its delta is the new value.
    """
    starts = times.searchsorted(
        times[indices] - rule.window // MICROSECOND, side="right"
    )
    starts, ends = starts[starts < indices], indices[starts < indices]
    deltas = np.r_[np.where(np.diff(counts) < 0, counts[1:], np.diff(counts)), 0.0]
    # Sum each window separately. Differencing a cumulative sum would make rounding depend on batch boundaries.
    increase = np.add.reduceat(deltas, np.column_stack([starts, ends]).ravel())[::2]
    measure = (
        increase / ((times[ends] - times[starts]) / 1e6)
        if rule.measure == "rate"
        else increase
    )
    return times[ends], COMPARISONS[rule.comparison](measure, rule.threshold)


def _compute_transitions(
    times: np.ndarray,
    meets: np.ndarray,
    run: _AlertRun | None,
    hold_micros: int,
    cutoff: int,
) -> tuple[list[tuple], _AlertRun | None]:
    """Return the state transitions for sorted samples up to `cutoff`, and the run still open at that time, if any.

    If `run` is given, the input must start with its last sample.
    """
    continued = meets[1:] & meets[:-1] & (np.diff(times) <= _MAX_GAP_MICROS)
    starts = np.flatnonzero(meets & np.r_[True, ~continued])
    ends = np.flatnonzero(meets & np.r_[~continued, True])
    transitions = []
    for start, end in zip(starts, ends, strict=True):
        is_new = run is None or start > 0
        active_at, has_fired = (
            (int(times[start]), False) if is_new else (run.active_at, run.has_fired)
        )
        last_at = int(times[end])
        if is_new and hold_micros:
            transitions.append(("pending", active_at, active_at, None, None))
        if not has_fired and last_at >= active_at + hold_micros:
            transitions.append(
                (
                    "firing",
                    int(times[times.searchsorted(active_at + hold_micros)]),
                    active_at,
                    None,
                    None,
                )
            )
            has_fired = True
        if end + 1 < len(times) and times[end + 1] <= last_at + _MAX_GAP_MICROS:
            ended_at = int(times[end + 1])
            reason = "recovered"
        elif last_at + _MAX_GAP_MICROS < cutoff:
            ended_at = last_at + _MAX_GAP_MICROS
            reason = "silent"
        else:
            return transitions, _AlertRun(active_at, last_at, has_fired)
        transitions.append(
            (
                "resolved" if has_fired else "cancelled",
                ended_at,
                active_at,
                reason,
                None,
            )
        )
    return transitions, None


class AlertGroupStateMachine(KeyedStateMachine):
    """Checks each (instance, alert name) group `first_wait` after its first alert fires, then at intervals of `every`.

    Consumes the output of `AlertStateMachine` and passes late samples through. A check emits a notification if the set
    of firing alerts has changed, or if the alert name's `repeat_after` interval has elapsed since the last one.
    The state holds only the time and firing count of the last notification, and the changes since.
    """

    keys = ["instance", "alert_name"]
    state_schema = "told_at bigint, firing bigint, times array<bigint>, alerts array<string>, signs array<int>"
    output_schema = """
        reason string, at bigint, firing bigint, added bigint, removed bigint,
        rule_no int, labels string, sample_value double"""

    def __init__(
        self,
        first_wait: timedelta,
        every: timedelta,
        repeat_after: Mapping[str, timedelta],
    ) -> None:
        if (
            first_wait < timedelta()
            or min([every, *repeat_after.values()]) <= timedelta()
        ):
            raise ValueError(
                "the first wait must not be negative, and the intervals must be positive"
            )
        self.first_wait = first_wait // MICROSECOND
        self.every = every // MICROSECOND
        self.repeat_after = {
            name: duration // MICROSECOND for name, duration in repeat_after.items()
        }

    def advance(
        self,
        key: tuple,
        state: tuple | None,
        batches: Iterable[pd.DataFrame],
        watermark: int,
    ) -> StepResult:
        notified_at, num_firing, *buffered = state or (None, 0, [], [], [])
        changes, rows = list(zip(*buffered, strict=True)), []
        for row in (row for transitions in batches for row in transitions.itertuples()):
            if row.state == LATE_STATE:
                rows.append(
                    (
                        LATE_STATE,
                        row.at,
                        None,
                        None,
                        None,
                        row.rule_no,
                        row.labels,
                        row.sample_value,
                    )
                )
            else:
                changes.append(
                    (
                        row.at,
                        f"{row.rule_no} {row.labels}",
                        1 if row.state == "firing" else -1,
                    )
                )

        changes, repeat_interval = deque(sorted(changes)), self.repeat_after.get(
            key[1], math.inf
        )
        while changes or (num_firing and repeat_interval < math.inf):
            # Most checks emit nothing, so skip ahead to the next one that could send a notification.
            due_at = min(
                changes[0][0] if changes else math.inf,
                notified_at + repeat_interval if num_firing else math.inf,
            )
            check_at = due_at + (
                (notified_at - due_at) % self.every if num_firing else self.first_wait
            )
            if check_at >= watermark:
                buffered = ([change[field] for change in changes] for field in range(3))
                return StepResult(
                    rows, (notified_at, num_firing, *buffered), check_at + 1
                )
            net_changes = Counter()
            while changes and changes[0][0] <= check_at:
                _, alert, sign = changes.popleft()
                net_changes[alert] += sign
            added = len(+net_changes)
            removed = len(-net_changes)
            if added or removed:
                reason = (
                    "new"
                    if not num_firing
                    else "changed" if num_firing + added - removed else "resolved"
                )
            elif num_firing and check_at >= notified_at + repeat_interval:
                reason = "repeat"
            else:
                continue
            notified_at = check_at
            num_firing = num_firing + added - removed
            rows.append(
                (reason, check_at, num_firing, added, removed, None, None, None)
            )
        return StepResult(
            rows, (notified_at, num_firing, [], [], []) if num_firing else None
        )
