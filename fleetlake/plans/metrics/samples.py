"""Helpers for reading and building metric samples. A *series* is identified by instance, metric and label set."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    ColumnOrName,
    as_column,
    is_finite,
    make_struct,
    explode_records,
)
from fleetlake.sources.tables import read_table

SERIES_KEYS = ["instance", "metric", "labels"]
SAMPLE_KEYS = [*SERIES_KEYS, "ts"]

BLOCKS_HIT = "pg_stat_database_blks_hit"
BLOCKS_READ = "pg_stat_database_blks_read"
COMMITS = "pg_stat_database_xact_commit"
DEADLOCKS = "pg_stat_database_deadlocks"
DEAD_ROWS = "pg_stat_user_tables_n_dead_tup"
LIVE_ROWS = "pg_stat_user_tables_n_live_tup"
LAST_AUTOVACUUM = "pg_stat_user_tables_last_autovacuum"
CONNECTIONS = "pg_stat_activity_count"
MAX_CONNECTIONS = "pg_settings_max_connections"
DATABASE_SIZE = "pg_database_size_bytes"
CPU_SECONDS = "node_cpu_seconds_total"
DISK_FREE = "node_filesystem_avail_bytes"
DISK_SIZE = "node_filesystem_size_bytes"


def format_labels(**values: Column) -> Column:
    """Format labels for storage, sorted by name, e.g. `granted="true",mode="ShareLock"`. Empty if there are none."""
    return F.concat_ws(
        ",", *[F.format_string(f'{name}="%s"', values[name]) for name in sorted(values)]
    )


def has_label(name: str, value: str) -> Column:
    return F.find_in_set(F.lit(f'{name}="{value}"'), "labels") > 0


def as_samples(df: DataFrame, labels: Column, **metrics: ColumnOrName) -> DataFrame:
    """Unpivot each row into one sample per non-null metric. Requires `instance` and `captured_at` columns."""
    sample_structs = [
        make_struct(
            metric=metric, labels=labels, sample_value=as_column(value).cast("double")
        )
        for metric, value in metrics.items()
    ]
    samples = df.select(
        "instance", F.col("captured_at").alias("ts"), explode_records(*sample_structs)
    )
    return samples.filter("sample_value IS NOT NULL")


def value_for_metric(metric: str, column: str = "sample_value") -> Column:
    """Return `column` for rows of `metric` and null otherwise. Aggregate the result to pivot metrics into columns."""
    return F.when(F.col("metric") == metric, F.col(column))


def measured(samples: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Filter to finite samples of the given metrics, without deduplicating."""
    return samples.filter(F.col("metric").isin(*metrics) & is_finite("sample_value"))


def read_samples(
    spark: SparkSession, data_dir: str, *metrics: str, table: str = "metric_samples"
) -> DataFrame:
    """Read the distinct, finite samples of the given metrics."""
    return measured(read_table(spark, data_dir, table), metrics).distinct()


def read_points(
    spark: SparkSession,
    data_dir: str,
    metrics_by_column: Mapping[str, str],
    table: str = "metric_samples",
) -> DataFrame:
    """Read metrics pivoted into columns per instance, labels and timestamp. The same shuffle also deduplicates."""
    aggregations = [
        F.max(value_for_metric(metric)).alias(name)
        for name, metric in metrics_by_column.items()
    ]
    samples = measured(read_table(spark, data_dir, table), metrics_by_column.values())
    return samples.groupBy("instance", "labels", "ts").agg(*aggregations)
