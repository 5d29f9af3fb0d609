"""Configurable alert rules for the lines of any log job."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    all_matching_labels,
    map_value,
    make_struct,
    explode_records,
)
from fleetlake.functions.times import MINUTE, ceil_time, interval
from fleetlake.sources.files import SharedPath

ALERT_KEYS = ["alert_name", "instance"]


@dataclass(frozen=True)
class LogRule:
    """Fires while an instance's `job` has logged over `threshold` lines with `text` in the last `window_minutes`."""

    alert_name: str
    job: str
    text: str
    window_minutes: int
    threshold: float = 0

    def __post_init__(self) -> None:
        if self.window_minutes < 1 or self.window_minutes % 1 or self.threshold < 0:
            raise ValueError(
                f"{self.alert_name} needs a window of whole minutes and a threshold of at least 0"
            )


@dataclass(frozen=True)
class LogRules:
    rules: Sequence[LogRule]

    def __post_init__(self) -> None:
        if not 0 < len(self.rules) == len({rule.alert_name for rule in self.rules}):
            raise ValueError("there must be rules, each with a name of its own")

    @staticmethod
    def load(spark: SparkSession, path: str | None = None) -> "LogRules":
        """Load rules from a JSON array of `LogRule` objects at `path`, by default `alert_rules.json`."""
        file = (
            SharedPath(spark, path) if path else files(__package__) / "alert_rules.json"
        )
        return LogRules([LogRule(**fields) for fields in json.loads(file.read_text())])

    @property
    def jobs(self) -> list[str]:
        return sorted({rule.job for rule in self.rules})

    @property
    def max_window(self) -> timedelta:
        return max(rule.window_minutes for rule in self.rules) * MINUTE

    def matched_by_line(self) -> Column:
        """Return an array column with the names of all rules that match each line."""
        job, text = F.col("job"), F.col("line_text")
        return all_matching_labels(
            {
                rule.alert_name: (job == rule.job) & text.contains(rule.text)
                for rule in self.rules
            }
        )

    def alerts(self, matches: DataFrame) -> DataFrame:
        """Compute firing intervals at minute granularity from rows of `alert_name`, `instance` and `logged_at`.

        The sliding count changes only when lines enter or leave the window, so lines are pre-aggregated per minute.
        This leaves at most one row per alert, instance and minute, regardless of log volume or window length.
        """
        window = map_value(
            "alert_name",
            {
                rule.alert_name: interval(rule.window_minutes * MINUTE)
                for rule in self.rules
            },
        )
        threshold = map_value(
            "alert_name",
            {rule.alert_name: float(rule.threshold) for rule in self.rules},
        )
        minute = F.col("minute")
        lines = F.col("lines")
        count = F.col("count")
        enter_event = make_struct(minute=minute, change=lines, entered=lines)
        exit_event = make_struct(
            minute=minute + window, change=-lines, entered=lines * 0
        )
        deltas = (
            matches.groupBy(*ALERT_KEYS, ceil_time("logged_at", MINUTE).alias("minute"))
            .agg(F.count("*").alias("lines"))
            .select(*ALERT_KEYS, explode_records(enter_event, exit_event))
            .repartition(*ALERT_KEYS)
            .groupBy(*ALERT_KEYS, "minute")
            .agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))
        )
        by_minute = Window.partitionBy(*ALERT_KEYS).orderBy("minute")
        starts_firing = count - F.col("change") <= threshold
        return (
            deltas.withColumns(
                {
                    "count": F.sum("change").over(by_minute),
                    "until": F.lead("minute").over(by_minute),
                }
            )
            .filter(count > threshold)
            .withColumn(
                "fired_at", F.max(F.when(starts_firing, minute)).over(by_minute)
            )
            .groupBy(*ALERT_KEYS, "fired_at")
            .agg(
                F.max("until").alias("resolved_at"),
                F.max("count").alias("peak_count"),
                F.sum(F.when(starts_firing, count).otherwise(F.col("entered"))).alias(
                    "line_count"
                ),
            )
        )
