"""Alerts whose condition combines several series. Alerts on single series are in `fleetlake.streaming.alerts`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import make_struct, explode_records
from fleetlake.functions.times import MINUTE, epoch_seconds
from fleetlake.operators.alerting import counter_deltas, firing_runs, trailing_increase
from fleetlake.operators.sequences import cumulative_window, chunk_window
from fleetlake.plans.metrics import samples


@dataclass(frozen=True)
class AlertCondition:
    """An alert that fires once `holds_if`, a SQL predicate on each data point, has been true for `hold_minutes`.

    Points with a null `measure` are ignored: they neither trigger nor reset the alert.
    """

    alert_name: str
    measure: str
    holds_if: str
    hold_minutes: int
    severity: str = "warning"


INSTANCE_CONDITIONS = (
    AlertCondition("TooManyConnections", "usage", "usage > 80", 5),
    AlertCondition("ConnectionsExhausted", "usage", "usage > 95", 2, "critical"),
    AlertCondition("LowCacheHitRatio", "hit_ratio", "hit_ratio < 90", 10),
)
TABLE_CONDITIONS = (
    AlertCondition(
        "TableBloatHigh", "live + dead", "100 * dead > 20 * (live + dead + 1)", 30
    ),
    AlertCondition(
        "AutovacuumNotRunning",
        "dead + vacuum_age_s",
        "dead > 10000 AND vacuum_age_s > 86400",
        60,
    ),
)
DEADLOCK_CONDITION = AlertCondition(
    "Deadlocks",
    "sample_value",
    "coalesce(rose_from > ts - INTERVAL 5 MINUTES, false)",
    1,
)
HOST_CONDITIONS = (
    AlertCondition("HostHighCPU", "busy_pct", "round(busy_pct, 6) > 85", 5),
    AlertCondition("HostLowDiskSpace", "free_pct", "round(free_pct, 6) < 15", 5),
)


def evaluate(
    points: DataFrame, keys: Sequence[str], conditions: Sequence[AlertCondition]
) -> DataFrame:
    """Return the firing intervals of each condition, with its measure at firing time as `fired_value`."""
    result_structs = [
        make_struct(
            alert_name=condition.alert_name,
            severity=condition.severity,
            hold_minutes=condition.hold_minutes,
            fired_value=F.expr(condition.measure),
            meets=F.expr(condition.holds_if),
        )
        for condition in conditions
    ]
    evaluations = points.select(*keys, "ts", explode_records(*result_structs)).filter(
        "fired_value IS NOT NULL"
    )
    max_hold = max(condition.hold_minutes for condition in conditions) * MINUTE
    return firing_runs(
        evaluations,
        ["alert_name", "severity", *keys],
        max_hold,
        at_firing=["fired_value"],
    )


@job
def instance_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on an instance's connection usage and cache hit ratio, aggregated over its databases per scrape."""
    metrics = {
        "connections": samples.CONNECTIONS,
        "max_connections": samples.MAX_CONNECTIONS,
        "hits": samples.BLOCKS_HIT,
        "misses": samples.BLOCKS_READ,
    }
    sums = [
        F.sum(samples.value_for_metric(metric)).alias(name)
        for name, metric in metrics.items()
    ]
    ratios = (
        samples.read_samples(spark, data_dir, *metrics.values())
        .groupBy("instance", "ts")
        .agg(*sums)
        .selectExpr(
            "instance",
            "ts",
            "try_divide(100 * connections, max_connections) AS usage",
            "try_divide(100 * hits, hits + misses) AS hit_ratio",
        )
    )
    alerts = evaluate(ratios, ["instance"], INSTANCE_CONDITIONS)
    return alerts.select(
        "alert_name",
        "instance",
        "active_at",
        "fired_at",
        "last_at",
        "fired_value",
        "severity",
    )


@job
def table_and_deadlock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on sustained table bloat, stalled autovacuum and increasing deadlock counters."""
    keys = ["instance", "labels"]
    metrics = {
        "dead": samples.DEAD_ROWS,
        "live": samples.LIVE_ROWS,
        "vacuumed": samples.LAST_AUTOVACUUM,
    }
    tables = samples.read_points(spark, data_dir, metrics).withColumn(
        "vacuum_age_s", epoch_seconds("ts") - F.col("vacuumed")
    )
    last_increase_start = F.max(F.when(F.col("step") > 0, F.col("previous_ts"))).over(
        cumulative_window(chunk_window(keys, "ts"))
    )
    counters = (
        counter_deltas(
            samples.read_samples(spark, data_dir, samples.DEADLOCKS), keys, 5 * MINUTE
        )
        .withColumn("rose_from", last_increase_start)
        .filter("NOT is_copy")
    )
    alerts = evaluate(tables, keys, TABLE_CONDITIONS).unionByName(
        evaluate(counters, keys, [DEADLOCK_CONDITION])
    )
    return alerts.select("alert_name", *keys, "active_at", "fired_at", "last_at")


@job
def host_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on hosts whose CPU usage stays above 85% or whose root file system stays below 15% free.

    CPU usage is the percentage of non-idle time over the last five minutes, averaged across the host's CPUs.
    """
    keys = ["instance", "labels"]
    cpu_times = samples.read_samples(
        spark, data_dir, samples.CPU_SECONDS, table="host_samples"
    )
    cpu_usage = (
        trailing_increase(
            cpu_times.filter(samples.has_label("mode", "idle")), keys, 5 * MINUTE
        )
        .groupBy("instance", "ts")
        .agg(F.lit("").alias("labels"), (100 - 100 * F.avg("rate")).alias("busy_pct"))
    )
    disk_space = (
        samples.read_points(
            spark,
            data_dir,
            {"free": samples.DISK_FREE, "size": samples.DISK_SIZE},
            "host_samples",
        )
        .filter(samples.has_label("mountpoint", "/"))
        .selectExpr(*keys, "ts", "try_divide(100 * free, size) AS free_pct")
    )
    alerts = evaluate(
        cpu_usage.unionByName(disk_space, allowMissingColumns=True),
        keys,
        HOST_CONDITIONS,
    )
    return alerts.select(
        "alert_name", *keys, "active_at", "fired_at", "last_at", "fired_value"
    )
