"""Statistics, searches and latency reports over the application log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import all_matching_labels, percent
from fleetlake.functions.text import contains_ignore_case
from fleetlake.functions.times import epoch_seconds
from fleetlake.operators.percentiles import exact_percentiles
from fleetlake.operators.profiling import breakdown, order_correlation, profile_columns
from fleetlake.operators.ranking import top_per_group
from fleetlake.sources.tables import read_table

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
PROFILED_COLUMNS = (
    "log_id",
    "log_level",
    "application",
    "environment",
    "server_name",
    "message",
    "http_status",
    "endpoint",
    "response_ms",
    "user_name",
    "ip_address",
)


@job
def app_log_stats(
    spark: SparkSession, data_dir: str, applications: int = 5
) -> DataFrame:
    """Compute record counts, percentages and response times overall and by level, environment and top application."""
    measures = [
        F.count("*").alias("records"),
        F.avg("response_ms").alias("avg_ms"),
        F.min("response_ms").alias("min_ms"),
        F.max("response_ms").alias("max_ms"),
    ]
    records = read_table(spark, data_dir, "app_logs")
    dimensions = {
        "level": "log_level",
        "environment": "environment",
        "application": "application",
    }
    stats = breakdown(
        records,
        dimensions,
        measures,
        largest_by="records",
        limits={"application": applications},
    )
    pct_of_total = percent("records", records.agg(F.count("*")).scalar())
    return stats.select(
        "dimension",
        "member",
        "records",
        pct_of_total.alias("pct"),
        "avg_ms",
        "min_ms",
        "max_ms",
    )


def record_filter(
    level: str | None = None,
    application: str | None = None,
    environment: str | None = None,
    log_id: int | None = None,
) -> Column:
    """Build a predicate that matches all given filters. Values are passed as literals, never interpolated into SQL."""
    condition = (
        F.lit(True)
        if application is None
        else contains_ignore_case("application", application)
    )
    for column, value in {
        "log_level": level,
        "environment": environment,
        "log_id": log_id,
    }.items():
        if value is not None:
            condition &= F.col(column) == F.lit(value)
    return condition


def latest_matches(
    records: DataFrame, searches: Mapping[str, Column], count: int
) -> DataFrame:
    """Return the latest `count` matching records for each search, in a single scan."""
    matches = records.withColumn(
        "search_name", F.explode(all_matching_labels(searches))
    )
    return top_per_group(
        matches, ["search_name"], [F.desc("logged_at"), F.desc("log_id")], count
    ).select(
        "search_name",
        "place",
        "log_id",
        "logged_at",
        "log_level",
        "application",
        "environment",
        "server_name",
        "message",
    )


@job
def app_log_search(
    spark: SparkSession,
    data_dir: str,
    level: str | None = None,
    application: str | None = None,
    environment: str | None = None,
    log_id: int | None = None,
    count: int = 50,
) -> DataFrame:
    """Return the latest records filtered by level, application name substring, environment or id.

    Runs the saved searches if no filter is given.
    """
    records = read_table(spark, data_dir, "app_logs")
    if any(value is not None for value in (level, application, environment, log_id)):
        matches = records.filter(record_filter(level, application, environment, log_id))
        return latest_matches(matches, {"custom": F.lit(True)}, count)
    saved_searches = {
        "latest": record_filter(),
        "level": record_filter(level="ERROR"),
        "application": record_filter(application="cobros"),
        "environment": record_filter(environment="production"),
    }
    return latest_matches(records, saved_searches, count)


def timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log records that have both an endpoint and a response time."""
    return read_table(spark, data_dir, "app_logs").filter(
        "endpoint IS NOT NULL AND response_ms IS NOT NULL"
    )


@job
def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and the cache hit rate per endpoint.

    Also registers the result as the `endpoint_latency` temp view.
    """
    histogram = (
        timed_requests(spark, data_dir)
        .groupBy("endpoint", "response_ms")
        .agg(
            F.count("*").alias("frequency"), F.count_if("cache_hit").alias("cache_hits")
        )
    )
    measures = [
        F.sum("frequency").alias("requests"),
        F.expr("sum(double(response_ms) * frequency) / sum(frequency) AS avg_ms"),
        F.sum("cache_hits").alias("cache_hits"),
    ]
    latency = exact_percentiles(
        histogram, ["endpoint"], "response_ms", PERCENTILES, measures
    ).select(
        "endpoint",
        "requests",
        "avg_ms",
        *PERCENTILES,
        "cache_hits",
        percent("cache_hits", "requests").alias("cache_hit_pct"),
    )
    latency.createOrReplaceTempView("endpoint_latency")
    return latency


@job
def endpoint_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles and distinct user counts per endpoint using fixed-size sketches.

    Percentiles have a rank error of at most 0.1%, and the user count error is typically below 1%.
    """
    percentiles = F.percentile_approx(
        F.col("response_ms").cast("double"), list(PERCENTILES.values()), 1000
    )
    # The HLL sketch ignores empty strings, so hash the user names first.
    user_hash = F.when(F.isnotnull("user_name"), F.xxhash64("user_name"))
    return (
        timed_requests(spark, data_dir)
        .filter("logged_at IS NOT NULL")
        .groupBy("endpoint", F.col("logged_at").cast("date").alias("log_date"))
        .agg(
            F.count("*").alias("requests"),
            *[percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
            F.hll_sketch_estimate(F.hll_sketch_agg(user_hash, 14)).alias("users"),
        )
    )


@job
def app_log_column_profile(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile the log table's columns: null rate, distinct count and most common value."""
    return profile_columns(read_table(spark, data_dir, "app_logs"), columns)


@job
def app_log_order_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the log table's id, timestamp and numeric columns with its physical row order.

    The result indicates whether the table needs re-sorting.
    """
    columns = {name: F.col(name) for name in ("log_id", "http_status", "response_ms")}
    return order_correlation(
        read_table(spark, data_dir, "app_logs"),
        columns | {"logged_at": epoch_seconds("logged_at")},
    )
