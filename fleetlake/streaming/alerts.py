"""Threshold alerts on metric streams and the notifications they trigger."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import map_value
from fleetlake.functions.times import HOUR, MICROSECOND, interval
from fleetlake.operators.alerting import MAX_GAP, firing_points, firing_runs
from fleetlake.operators.paths import follow_links
from fleetlake.operators.sequences import as_of_join, with_lookback, chunk_window
from fleetlake.plans.metrics.rules import (
    ALERT_RULES,
    NOTIFICATION_RULES,
    RATE_RULES,
    RuleSet,
)
from fleetlake.plans.metrics.samples import SAMPLE_KEYS, measured
from fleetlake.sources.files import SharedPath
from fleetlake.sources.timed import Span, TimePartitionedTable
from fleetlake.sources.workspace import materialize, output_folder
from fleetlake.streaming.runner import SINGLE_PASS, Journal, StreamOptions

RULE_SERIES_KEY = ["rule_no", "instance", "labels"]
ALERT_RUN_COLUMNS = [
    "alert_name",
    "instance",
    "labels",
    "active_at",
    "fired_at",
    "last_at",
]
ALERT_GROUP_KEY = ["instance", "alert_name", "severity"]

# How long a notification waits for more alerts in its group, and the repeat interval for each severity.
GROUP_WAIT = timedelta(seconds=30)
REPEAT_INTERVALS = {"critical": HOUR, "warning": 4 * HOUR}


def _create_sample_journal(
    rules: RuleSet, data_dir: str, folder: SharedPath, pace: StreamOptions
) -> Journal:
    tables = rules.metrics_by_table.items()
    streams = [
        measured(pace.follow(folder.spark, data_dir, table), metrics)
        for table, metrics in tables
    ]
    return Journal(reduce(DataFrame.union, streams), "ts", SAMPLE_KEYS, folder, pace)


def _persist_alerts(
    rules: RuleSet, data_dir: str, folder: SharedPath, pace: StreamOptions
) -> DataFrame:
    """Stream the samples and write each run that lasted long enough to fire to the `alerts` table."""
    journal = _create_sample_journal(rules, data_dir, folder, pace).written_by_series()
    alerts = TimePartitionedTable(folder / "alerts", "last_at", bucket_by="instance")
    start_cols = ("active_at", "fired_at", "fired_value")

    def refresh(span: Span) -> None:
        # Only runs that extend into `affected` can change, and any that have not fired yet start within `recent`.
        affected = span.widened(before=MAX_GAP).onwards()
        recent = affected.widened(before=rules.max_hold + MAX_GAP)
        points = recent.inside(
            rules.evaluate(journal.during(recent.widened(before=rules.max_window))),
            "ts",
        )
        runs = firing_runs(
            points, RULE_SERIES_KEY, rules.max_hold, at_firing=["fired_value"]
        )
        if alerts.exists():
            # A run that started before `recent` is truncated. It has already fired, so restore its stored start.
            older_runs = affected.with_start(
                recent.outside(alerts.during(affected), "active_at")
            )
            stored_starts = older_runs.select(
                *RULE_SERIES_KEY, "span_start", F.struct(*start_cols).alias("stored")
            )
            is_truncated = F.col("active_at") < F.col("span_start")
            restored = {
                name: F.when(is_truncated, F.col("stored")[name]).otherwise(F.col(name))
                for name in start_cols
            }
            runs = (
                runs.join(stored_starts, RULE_SERIES_KEY, "left")
                .withColumns(restored)
                .drop("span_start", "stored")
            )
        alerts.replace_span(rules.named(runs), affected)

    journal.feed([alerts], refresh, per="instance")
    return alerts.during()


@job
def threshold_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    rules_path: str | None = None,
) -> DataFrame:
    """Evaluate threshold rules on every series and write each run that lasted long enough to fire to `alerts`.

    `rules_path` is a JSON file that replaces the built-in rules. Rules on the same tables may be appended to it
    between job runs that share an `out_dir`. Late samples may create, extend, split or retract an alert.
    """
    rules = RuleSet.load(spark, rules_path) if rules_path else ALERT_RULES
    folder = output_folder(spark, out_dir, "threshold-alerts")
    return _persist_alerts(rules, data_dir, folder, pace).select(
        *ALERT_RUN_COLUMNS, "severity"
    )


@job
def rate_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    rules_path: str | None = None,
) -> DataFrame:
    """Alert on counters that increase too fast: deadlock bursts, forced checkpoints and buffer pressure.

    Works like `threshold_alerts_stream` with different built-in rules, and reports the value at which each run fired.
    """
    rules = RuleSet.load(spark, rules_path) if rules_path else RATE_RULES
    folder = output_folder(spark, out_dir, "rate-alerts")
    return _persist_alerts(rules, data_dir, folder, pace).select(
        *ALERT_RUN_COLUMNS, "fired_value"
    )


def notification_candidates(samples: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each group's candidate `sent_at` times, with the firing `alerts` count and the `previous` candidate time.

    `previous` is null after a gap longer than `MAX_GAP`. A warning is suppressed while a critical alert with the same
    name is firing on the same instance.
    """
    firing_df = (
        rules.named(
            firing_points(rules.evaluate(samples), RULE_SERIES_KEY, rules.max_hold)
        )
        .groupBy(
            "instance",
            "alert_name",
            (F.col("ts") + interval(GROUP_WAIT)).alias("sent_at"),
        )
        .agg(
            F.expr("count_if(severity = 'critical') AS critical"),
            F.expr("count_if(severity = 'warning') AS warning"),
        )
        .selectExpr(
            "instance",
            "alert_name",
            "if(critical > 0, 'critical', 'warning') AS severity",
            "sent_at",
            "if(critical > 0, critical, warning) AS alerts",
        )
    )
    prev_sent_at = F.lag("sent_at").over(chunk_window(ALERT_GROUP_KEY, "sent_at"))
    return (
        with_lookback(firing_df, "sent_at", MAX_GAP)
        .withColumn(
            "previous",
            F.when(F.col("sent_at") <= prev_sent_at + interval(MAX_GAP), prev_sent_at),
        )
        .filter("NOT is_copy")
        .select(*firing_df.columns, "previous")
    )


def _next_repeat_edges(candidates: DataFrame) -> DataFrame:
    """Return edges from each candidate (`node`) to the one at which its notification would repeat (`next`)."""
    repeat_after = map_value(
        "severity",
        {
            severity: interval(duration)
            for severity, duration in REPEAT_INTERVALS.items()
        },
    )
    # The first candidate at or after the due time is the one whose `previous` is the latest before that time.
    just_before_due = F.col("sent_at") + repeat_after - interval(MICROSECOND)
    probes = candidates.select(*ALERT_GROUP_KEY, "node", just_before_due.alias("time"))
    successors = candidates.filter("previous IS NOT NULL").selectExpr(
        *ALERT_GROUP_KEY, "previous AS time", "node AS next"
    )
    matched = as_of_join(probes, successors, ALERT_GROUP_KEY, "time", MAX_GAP)
    return matched.filter("match.next.sent_at > time").select(
        *ALERT_GROUP_KEY, "node", "match.next"
    )


def throttle_notifications(candidates: DataFrame) -> DataFrame:
    """Keep the first candidate of each firing session, then each one at least a repeat interval after the last kept.

    Each selection depends on the previous one, but only through edges that can all be computed in parallel.
    """
    candidates = materialize(
        candidates.withColumn("node", F.struct("sent_at", "alerts"))
    )
    # Sessions are more than `MAX_GAP` apart, so a group has few session starts regardless of scrape frequency.
    next_start = F.lead("sent_at").over(
        Window.partitionBy(*ALERT_GROUP_KEY).orderBy("sent_at")
    )
    session_starts = candidates.filter("previous IS NULL").select(
        *ALERT_GROUP_KEY, "node", next_start.alias("next_opening")
    )
    in_session = F.expr("next_opening IS NULL OR node.sent_at < next_opening")
    return follow_links(
        session_starts,
        materialize(_next_repeat_edges(candidates)),
        ALERT_GROUP_KEY,
        in_session,
    ).selectExpr(
        *ALERT_GROUP_KEY,
        "node.sent_at",
        "if(steps = 0, 'new', 'repeat') AS reason",
        "node.alerts",
    )


@job
def alert_notifications_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    rules_path: str | None = None,
) -> DataFrame:
    """Group firing alerts by instance, suppress warnings during critical alerts, and throttle repeat notifications.

    Notifications are written to the `outbox_critical` and `outbox_warning` tables. They depend only on the samples,
    so replaying a batch is idempotent. If a late sample changes when an alert fired, its rows are corrected.
    """
    folder = output_folder(spark, out_dir, "notifications")
    rules = RuleSet.load(spark, rules_path) if rules_path else NOTIFICATION_RULES
    journal = _create_sample_journal(rules, data_dir, folder, pace).written_by_series()
    outboxes = {
        name: TimePartitionedTable(
            folder / f"outbox_{name}", "sent_at", bucket_by="instance"
        )
        for name in REPEAT_INTERVALS
    }

    def refresh(span: Span) -> None:
        affected = span.onwards()
        recent = affected.widened(before=GROUP_WAIT + rules.max_hold + 2 * MAX_GAP)
        candidates = affected.inside(
            notification_candidates(journal.during(recent), rules), "sent_at"
        )
        for severity, outbox in outboxes.items():
            if outbox.exists():
                # Earlier notifications are unchanged. They act as session starts only to restart the repeat interval.
                sent_df = outbox.before(
                    affected, REPEAT_INTERVALS[severity] + MAX_GAP
                ).drop("reason")
                candidates = candidates.unionByName(sent_df, allowMissingColumns=True)
        notifications = throttle_notifications(candidates)
        for severity, outbox in outboxes.items():
            outbox.replace_span(
                notifications.filter(F.col("severity") == severity), affected
            )

    journal.feed(list(outboxes.values()), refresh, per="instance")
    return outboxes["critical"].during().unionByName(outboxes["warning"].during())
