"""Real-time, append-only alerts: every transition and notification is written once and never updated.

Unlike the streams in `alerts`, these keep no journal of samples. Their state holds the open alerts, and event-time
timers end an alert whose series has stopped reporting. The trade-off is that a sample can arrive too late to count.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import is_finite
from fleetlake.functions.times import MINUTE, epoch_micros, from_epoch_micros
from fleetlake.plans.metrics.rules import ALERT_RULES, RATE_RULES, RuleSet
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import materialize, output_folder
from fleetlake.streaming.alert_machines import (
    LATE_STATE,
    AlertStateMachine,
    CounterAlertStateMachine,
    AlertGroupStateMachine,
)
from fleetlake.streaming.alerts import REPEAT_INTERVALS
from fleetlake.streaming.keyed_state import stateful_session, with_watermark
from fleetlake.streaming.runner import (
    SINGLE_PASS,
    StreamOptions,
    run_stream,
    empty_batch,
)


def _to_state_machine_input(
    matched_samples: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    return matched_samples.select(
        *AlertStateMachine.keys,
        epoch_micros("ts").alias("at"),
        "sample_value",
        *extra_cols
    )


def _stream_alert_transitions(
    spark: SparkSession,
    data_dir: str,
    rules: RuleSet,
    pace: StreamOptions,
    max_delay_seconds: float,
    max_ahead_seconds: float | None,
) -> DataFrame:
    """Stream the state machine output per rule and series. Samples without a rule also advance the watermark."""
    session = stateful_session(spark)
    max_delay = timedelta(seconds=max_delay_seconds)
    output_streams = []
    # Null out the metric name unless a rule targets that metric in this table.
    source_streams = [
        pace.follow(session, data_dir, table).withColumn(
            "metric", F.when(F.col("metric").isin(rule_metrics), F.col("metric"))
        )
        for table, rule_metrics in rules.metrics_by_table.items()
    ]
    samples = reduce(DataFrame.union, source_streams).filter(is_finite("sample_value"))
    if max_ahead_seconds is not None:
        # Spark checkpoints the batch timestamp, so a replayed batch rejects the same samples.
        is_future_dated = epoch_micros("ts") > F.unix_micros(
            F.current_timestamp()
        ) + round(max_ahead_seconds * 1e6)
        output_streams.append(
            _to_state_machine_input(
                rules.assign(samples.filter(is_future_dated)),
                F.lit(LATE_STATE).alias("state"),
            )
        )
        samples = samples.filter(~is_future_dated)
    samples = with_watermark(samples, "ts", max_delay)

    counter_rule_nos = [
        rule_no for rule_no, rule in enumerate(rules.rules) if rule.window
    ]
    if len(counter_rule_nos) < len(rules.rules):
        machine = AlertStateMachine(
            [rule.hold_minutes * MINUTE for rule in rules.rules], max_delay
        )
        output_streams.append(
            machine.run(
                _to_state_machine_input(
                    rules.evaluate_window(samples, timedelta()), "meets"
                )
            )
        )
    if counter_rule_nos:
        counter_samples = rules.assign(samples).filter(
            F.col("rule_no").isin(counter_rule_nos)
        )
        output_streams.append(
            CounterAlertStateMachine(rules.rules, max_delay).run(
                _to_state_machine_input(counter_samples)
            )
        )
    return rules.named(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), output_streams)
    )


def _append_exactly_once(
    stream: DataFrame,
    is_late: Column,
    format_output: Callable[[DataFrame], DataFrame],
    rules: RuleSet,
    table_path: SharedPath,
    pace: StreamOptions,
) -> DataFrame:
    """Run the stream, appending formatted rows to `table_path` and late samples to the sibling `late_samples` table."""
    metric = F.get(F.lit([rule.metric for rule in rules.rules]), "rule_no").alias(
        "metric"
    )

    def select_late_samples(df: DataFrame) -> DataFrame:
        sample_cols = (
            "instance",
            metric,
            "labels",
            F.col("at").alias("ts"),
            "sample_value",
            "day",
        )
        return df.filter(is_late).select(*sample_cols).distinct()

    results, late_samples = (
        StoredTable(root, partition_by=["day"])
        for root in (table_path, table_path.parent / "late_samples")
    )
    sinks = {
        results: lambda df: format_output(df.filter(~is_late)),
        late_samples: select_late_samples,
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Computing the batch commits the state, so it must be computed exactly once per call, even on a replay.
        batch = materialize(batch)
        counts = batch.agg(F.count_if(~is_late), F.count_if(is_late)).first()
        for (sink, transform), count in zip(sinks.items(), counts, strict=True):
            if count and sink.batch_id != batch_id:
                sink.append(transform(batch), batch_id)

    timestamped = stream.withColumn("at", from_epoch_micros("at")).withColumn(
        "day", F.col("at").cast("date")
    )
    for sink, transform in sinks.items():
        sink.create(transform(empty_batch(timestamped)))
    run_stream(timestamped, process_batch, table_path.parent, pace, list(sinks))
    return results.read().drop("day")


def _persist_transitions(
    transitions: DataFrame, rules: RuleSet, folder: SharedPath, pace: StreamOptions
) -> DataFrame:
    def format_output(df: DataFrame) -> DataFrame:
        return df.withColumn("active_at", from_epoch_micros("active_at")).selectExpr(
            "alert_name",
            "instance",
            "labels",
            "active_at",
            "state",
            "at AS changed_at",
            "reason",
            "severity",
            "day",
        )

    return _append_exactly_once(
        transitions,
        F.col("state") == LATE_STATE,
        format_output,
        rules,
        folder / "transitions",
        pace,
    )


@job
def alert_transitions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    rules_path: str | None = None,
    max_delay_seconds: float = 0,
    max_ahead_seconds: float | None = None,
) -> DataFrame:
    """Append a row to `transitions` whenever an alert becomes pending, fires, resolves or is cancelled.

    An alert ends as 'recovered' at the first sample that no longer meets its rule, or as 'silent' five minutes after
    its last sample, once any series has reported a later time. Transitions lag the latest sample by
    `max_delay_seconds`; samples that arrive behind this watermark go to the `late_samples` table.

    One host whose clock runs far ahead would make every other host's samples late. With `max_ahead_seconds`, samples
    timestamped more than that far ahead of processing time are diverted to `late_samples` instead.

    `rules_path` is a JSON file of value or counter rules that replace the built-in ones. Between runs with the same
    `out_dir`, rules of the same kinds on the same tables may be appended to the file.
    """
    rules = RuleSet.load(spark, rules_path) if rules_path else ALERT_RULES
    transitions = _stream_alert_transitions(
        spark, data_dir, rules, pace, max_delay_seconds, max_ahead_seconds
    )
    return _persist_transitions(
        transitions, rules, output_folder(spark, out_dir, "alert-transitions"), pace
    )


@job
def rate_transitions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    max_delay_seconds: float = 0,
    max_ahead_seconds: float | None = None,
) -> DataFrame:
    """Stream alert transitions for counters that rise too fast: deadlocks, forced checkpoints and buffer pressure.

    This works like `alert_transitions_stream` with the rules of `rate_alerts_stream`, and keeps only the last five
    minutes of each counter. Both sample tables share one watermark, so `max_delay_seconds` must cover their lag.
    """
    transitions = _stream_alert_transitions(
        spark, data_dir, RATE_RULES, pace, max_delay_seconds, max_ahead_seconds
    )
    return _persist_transitions(
        transitions, RATE_RULES, output_folder(spark, out_dir, "rate-transitions"), pace
    )


@job
def alert_group_updates_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    rules_path: str | None = None,
    max_delay_seconds: float = 0,
    group_wait_seconds: float = 30,
    group_interval_seconds: float = 300,
    repeat: bool = False,
    max_ahead_seconds: float | None = None,
) -> DataFrame:
    """Append a notification to `outbox` whenever alerts have joined or left a group, or the group has resolved.

    Alerts are grouped by name and instance. A group is checked `group_wait_seconds` after its first alert fires and
    then every `group_interval_seconds`, until a check finds nothing firing. An alert that fires and resolves between
    two checks is never reported. With `repeat`, an unchanged group's notification is resent after one hour if it can
    be critical, and after four hours otherwise. See `alert_transitions_stream` for the other options.
    """
    rules = RuleSet.load(spark, rules_path) if rules_path else ALERT_RULES
    intervals_desc = sorted(
        ((REPEAT_INTERVALS[rule.severity], rule.alert_name) for rule in rules.rules),
        reverse=True,
    )
    repeat_intervals = {name: interval for interval, name in intervals_desc if repeat}
    group_machine = AlertGroupStateMachine(
        timedelta(seconds=group_wait_seconds),
        timedelta(seconds=group_interval_seconds),
        repeat_intervals,
    )
    transitions = _stream_alert_transitions(
        spark, data_dir, rules, pace, max_delay_seconds, max_ahead_seconds
    )
    updates = group_machine.run(
        transitions.filter(F.col("state").isin("firing", "resolved", LATE_STATE)).drop(
            "active_at", "reason"
        )
    )

    def format_output(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "instance",
            "alert_name",
            "at AS sent_at",
            "reason",
            "firing",
            "added",
            "removed",
            "day",
        )

    table_path = output_folder(spark, out_dir, "alert-groups") / "outbox"
    return _append_exactly_once(
        updates, F.col("reason") == LATE_STATE, format_output, rules, table_path, pace
    )
