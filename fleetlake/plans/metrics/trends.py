"""Dashboard panels for cache efficiency, table bloat and database growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.times import HOUR, MINUTE, evaluation_times, interval
from fleetlake.operators.alerting import MAX_GAP, counter_rates
from fleetlake.operators.ranking import top_per_group
from fleetlake.operators.sequences import as_of_join
from fleetlake.plans.metrics.samples import (
    BLOCKS_HIT,
    BLOCKS_READ,
    DATABASE_SIZE,
    DEAD_ROWS,
    LIVE_ROWS,
    SERIES_KEYS,
    read_points,
    read_samples,
    value_for_metric,
)


@job
def cache_hit_rate_ratio(
    spark: SparkSession, data_dir: str, window_minutes: int = 5
) -> DataFrame:
    """Compute the cache hit percentage per database and window from the rates of the hit and read counters."""
    window = window_minutes * MINUTE
    rates = counter_rates(
        read_samples(spark, data_dir, BLOCKS_HIT, BLOCKS_READ),
        SERIES_KEYS,
        window,
        every=window,
    )
    return (
        rates.groupBy("instance", "labels", "eval_at")
        .agg(
            F.max(value_for_metric(BLOCKS_HIT, "rate")).alias("hit_rate"),
            F.max(value_for_metric(BLOCKS_READ, "rate")).alias("read_rate"),
        )
        .filter("hit_rate IS NOT NULL AND read_rate IS NOT NULL")
        # Add an epsilon to the denominator so an idle database reports 0 instead of null.
        .withColumn(
            "hit_pct",
            F.expr("try_divide(100 * hit_rate, hit_rate + read_rate + 0.0001D)"),
        )
    )


@job
def top_bloated_series(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the tables with the highest dead row percentage across the fleet for each minute."""
    bloat_per_minute = (
        read_points(spark, data_dir, {"dead": DEAD_ROWS, "live": LIVE_ROWS})
        .filter("dead IS NOT NULL AND live IS NOT NULL")
        .withColumn(
            "dead_pct", F.expr("if(dead + live > 0, 100 * dead / (dead + live), 0)")
        )
        .withColumn("eval_times", evaluation_times("ts", MAX_GAP, MINUTE))
        .withColumn("eval_at", F.explode("eval_times"))
        .groupBy("eval_at", "instance", "labels")
        .agg(F.max_by("dead_pct", "ts").alias("dead_pct"))
    )
    top_tables = top_per_group(
        bloat_per_minute, ["eval_at"], [F.desc("dead_pct"), "instance", "labels"], count
    )
    return top_tables.select("eval_at", "place", "instance", "labels", "dead_pct")


@job
def database_growth_24h(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Compute each database's growth at every sample, relative to its last known size `hours` hours earlier."""
    sizes = read_samples(spark, data_dir, DATABASE_SIZE)
    shifted_sizes = sizes.select(
        "instance",
        "labels",
        (F.col("ts") - interval(hours * HOUR)).alias("ts"),
        F.struct("ts", "sample_value").alias("now"),
    )
    return as_of_join(
        shifted_sizes, sizes, ["instance", "labels"], "ts", MAX_GAP
    ).selectExpr(
        "instance",
        "labels",
        "now.ts",
        "now.sample_value AS size_bytes",
        "match.ts AS earlier_ts",
        "now.sample_value - match.sample_value AS growth_bytes",
    )
