"""Configurable threshold alert rules for individual series."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from operator import eq, ge, gt, le, lt, ne

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    all_matching_labels,
    make_struct,
    explode_records,
)
from fleetlake.functions.times import MINUTE, epoch_seconds
from fleetlake.operators.alerting import trailing_increase
from fleetlake.plans.metrics.samples import DEADLOCKS, SERIES_KEYS, has_label
from fleetlake.sources.files import SharedPath

COMPARISONS = {"=": eq, "!=": ne, "<": lt, "<=": le, ">": gt, ">=": ge}
SEVERITIES = ("critical", "warning")
SAMPLE_TABLES = ("metric_samples", "host_samples")
COUNTER_MEASURES = ("increase", "rate")
MEASURES = ("value", "age", *COUNTER_MEASURES)


@dataclass(frozen=True)
class ThresholdRule:
    """A rule that fires once the `measure` of a matching series has met the threshold for `hold_minutes`.

    A series matches if it belongs to `metric` and has all of `labels`. The measure is a sample's 'value'; its 'age',
    if the value is a timestamp in epoch seconds; or the 'increase' or per-second 'rate' of a counter over the last
    `window_minutes`. `table` is the metric's source table.
    """

    alert_name: str
    severity: str
    metric: str
    comparison: str
    threshold: float
    hold_minutes: float
    labels: Mapping[str, str] = field(default_factory=dict)
    measure: str = "value"
    window_minutes: float = 5
    table: str = "metric_samples"

    def __post_init__(self) -> None:
        choices = {
            "comparison": COMPARISONS,
            "severity": SEVERITIES,
            "measure": MEASURES,
            "table": SAMPLE_TABLES,
        }
        for name, allowed in choices.items():
            if (value := getattr(self, name)) not in allowed:
                raise ValueError(
                    f"{self.alert_name}: unknown {name} {value!r}, which must be one of {list(allowed)}"
                )
        if self.hold_minutes < 0 or self.window_minutes <= 0:
            raise ValueError(
                f"{self.alert_name} has a negative hold or an empty window"
            )

    @property
    def window(self) -> timedelta:
        """The lookback window, which is zero for non-counter measures."""
        return (
            self.window_minutes * MINUTE
            if self.measure in COUNTER_MEASURES
            else timedelta()
        )

    def applies(self) -> Column:
        """Return a predicate matching samples with this rule's metric and labels."""
        predicate = F.col("metric") == self.metric
        for name, value in self.labels.items():
            predicate &= has_label(name, value)
        return predicate

    def measured(self) -> Column:
        """Return the measure for each sample, or null if the rule does not apply to its series."""
        measure_exprs = {
            "value": F.col("sample_value"),
            "age": epoch_seconds("ts") - F.col("sample_value"),
        }
        return F.when(
            self.applies(), measure_exprs.get(self.measure, F.col(self.measure))
        )


@dataclass(frozen=True)
class RuleSet:
    rules: Sequence[ThresholdRule]

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RuleSet":
        """Load rules from a JSON array of objects with the fields of `ThresholdRule`."""
        return RuleSet(
            [
                ThresholdRule(**fields)
                for fields in json.loads(SharedPath(spark, path).read_text())
            ]
        )

    @property
    def metrics_by_table(self) -> dict[str, list[str]]:
        tables = sorted({rule.table for rule in self.rules})
        return {
            table: sorted({rule.metric for rule in self.rules if rule.table == table})
            for table in tables
        }

    @property
    def max_hold(self) -> timedelta:
        return max(rule.hold_minutes for rule in self.rules) * MINUTE

    @property
    def max_window(self) -> timedelta:
        return max(rule.window for rule in self.rules)

    def assign(self, samples: DataFrame) -> DataFrame:
        """Return one row per sample and matching rule, identified by `rule_no`."""
        rule_numbers = all_matching_labels(
            {rule_no: rule.applies() for rule_no, rule in enumerate(self.rules)}
        )
        return samples.withColumn("rule_no", F.explode(rule_numbers))

    def evaluate(self, samples: DataFrame) -> DataFrame:
        """Evaluate the rules, returning one row per sample and matching rule with a non-null measure.

        `fired_value` holds the measure and `meets` holds the result of the threshold comparison.
        """
        windows = sorted({rule.window for rule in self.rules})
        return reduce(
            DataFrame.union,
            [self.evaluate_window(samples, window) for window in windows],
        )

    def evaluate_window(self, samples: DataFrame, window: timedelta) -> DataFrame:
        """Evaluate only the rules with the given lookback window. A zero-length window supports streaming input."""
        rules = {
            rule_no: rule
            for rule_no, rule in enumerate(self.rules)
            if rule.window == window
        }
        samples = samples.filter(
            F.col("metric").isin([rule.metric for rule in rules.values()])
        )
        result_structs = [
            make_struct(
                rule_no=rule_no,
                hold_minutes=float(rule.hold_minutes),
                fired_value=rule.measured(),
                meets=COMPARISONS[rule.comparison](rule.measured(), rule.threshold),
            )
            for rule_no, rule in rules.items()
        ]
        points = trailing_increase(samples, SERIES_KEYS, window) if window else samples
        return points.select(
            "instance", "labels", "ts", "sample_value", explode_records(*result_structs)
        ).filter("meets IS NOT NULL")

    def named(self, df: DataFrame) -> DataFrame:
        """Add `alert_name` and `severity` from `rule_no`, so large upstream shuffles only need the rule number."""
        names, severities = zip(
            *[(rule.alert_name, rule.severity) for rule in self.rules], strict=True
        )
        return df.withColumns(
            {
                "alert_name": F.get(F.lit(list(names)), "rule_no"),
                "severity": F.get(F.lit(list(severities)), "rule_no"),
            }
        )


# Built-in rules. Positional arguments: name, severity, metric, comparison, threshold and hold duration in minutes.
ALERT_RULES = RuleSet(
    [
        ThresholdRule("Down", "critical", "pg_up", "=", 0, 1),
        ThresholdRule("ExporterDown", "critical", "up", "=", 0, 2),
        ThresholdRule(
            "ReplicationLagCritical", "critical", "pg_replication_lag", ">", 900, 2
        ),
        ThresholdRule(
            "ReplicationLagHigh", "warning", "pg_replication_lag", ">", 300, 5
        ),
        ThresholdRule(
            "SlotInactive", "warning", "pg_replication_slots_active", "=", 0, 5
        ),
        ThresholdRule(
            "Restarted",
            "warning",
            "pg_postmaster_start_time_seconds",
            "<",
            60,
            0,
            measure="age",
        ),
        ThresholdRule(
            "LongRunningQuery",
            "warning",
            "pg_stat_activity_max_tx_duration",
            ">",
            300,
            2,
            {"state": "active"},
        ),
        ThresholdRule(
            "LocksWaiting",
            "warning",
            "pg_locks_count",
            ">",
            5,
            5,
            {"granted": "false", "mode": "ExclusiveLock"},
        ),
    ]
)
NOTIFICATION_RULES = RuleSet(
    [
        ThresholdRule("Down", "critical", "pg_up", "=", 0, 1),
        ThresholdRule("ReplicationLag", "critical", "pg_replication_lag", ">", 900, 2),
        ThresholdRule("ReplicationLag", "warning", "pg_replication_lag", ">", 300, 5),
        ThresholdRule(
            "SlotInactive", "warning", "pg_replication_slots_active", "=", 0, 5
        ),
    ]
)
_HOST_RATE = {"measure": "rate", "table": "host_samples"}
RATE_RULES = RuleSet(
    [
        ThresholdRule(
            "DeadlockBurst", "critical", DEADLOCKS, ">", 5, 0, measure="increase"
        ),
        ThresholdRule(
            "HighCheckpointWarning",
            "warning",
            "pg_stat_bgwriter_checkpoints_req_total",
            ">",
            0.1,
            10,
            **_HOST_RATE,
        ),
        ThresholdRule(
            "WALBuffersFull",
            "warning",
            "pg_stat_bgwriter_buffers_alloc_total",
            ">",
            0.9,
            5,
            **_HOST_RATE,
        ),
    ]
)
