"""Latency percentiles for any date range, computed from compact daily summaries instead of raw requests.

A summary holds an endpoint's exact count and sum for one day, and a KLL sketch of its response times. Merging sketches
preserves their error bound, however skewed the request volume is across days.

Both jobs store summaries in `<out_dir>/summaries`, so they share them when given the same `out_dir`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import make_struct, explode_records
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize, output_folder

# A sketch of this size takes at most about 20 kB. Its rank error is below 0.35% with 99% confidence, and a 1% error is
# about seven standard deviations. It is exact for up to this many values.
SKETCH_SIZE = 800
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
PERIODS = ("week", "month")

_COMPARISON_COLUMNS = ["endpoint", "day", "requests", "total_ms", "checksum"]


def daily_summaries(records: DataFrame) -> DataFrame:
    """Summarise latency per `endpoint` and `day`, skipping records with a null endpoint, response time or timestamp."""
    requests = records.dropna(subset=["endpoint", "response_ms", "logged_at"])
    return requests.groupBy(
        "endpoint", F.col("logged_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("requests"),
        F.sum("response_ms").alias("total_ms"),
        F.sum(F.hash("response_ms")).alias("checksum"),
        F.kll_sketch_agg_bigint("response_ms", SKETCH_SIZE).alias("sketch"),
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by endpoint and `keys` into exact `days`, `requests` and `avg_ms`, plus approximate percentiles."""
    merged = summaries.groupBy("endpoint", *keys).agg(
        F.count("*").alias("days"),
        F.sum("requests").alias("requests"),
        (F.sum("total_ms") / F.sum("requests")).alias("avg_ms"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in PERCENTILES.items()
    }
    return merged.withColumns(
        {name: value.cast("double") for name, value in quantiles.items()}
    ).drop("sketch")


def update_summaries(
    table: StoredTable, records: DataFrame, days: Sequence[date] = ()
) -> None:
    """Recompute summaries for `days` (by default all days in `records`) and overwrite the partitions that changed.

    Other partitions are untouched, so summaries remain after their source records expire. A day that is listed in
    `days` but has no records is deleted.
    """
    if days:
        records = records.filter(F.col("logged_at").cast("date").isin(*days))
    updates = daily_summaries(records)
    if not table.exists():
        table.replace(updates)
        return
    updates = materialize(updates)
    existing = table.read().filter(
        F.col("day").isin(*days or updates.agg(F.collect_set("day")).first()[0])
    )
    unmatched = (
        updates[_COMPARISON_COLUMNS]
        .union(existing[_COMPARISON_COLUMNS])
        .groupBy(*_COMPARISON_COLUMNS)
        .count()
        .filter("count = 1")
    )
    if changed := unmatched.agg(F.collect_set("day")).first()[0]:
        table.replace(
            updates.filter(F.col("day").isin(changed)),
            {f"day={day}" for day in changed}.__contains__,
        )


def _open_summaries(spark: SparkSession, out_dir: str | None) -> StoredTable:
    return StoredTable(
        output_folder(spark, out_dir, "latency") / "summaries", partition_by=["day"]
    )


@job
def latency_range_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Refresh the daily latency summaries and roll them up by week and month for each endpoint.

    Loads only `days` if given, otherwise all days that changed. Weeks start on Monday. Each percentile is an observed
    response time with a rank error within 1%.
    """
    summaries = _open_summaries(spark, out_dir)
    update_summaries(summaries, read_table(spark, data_dir, "app_logs"), days)
    periods = explode_records(
        *[
            make_struct(period=period, period_start=F.trunc("day", period))
            for period in PERIODS
        ]
    )
    return merge_summaries(
        summaries.read().select("*", periods), "period", "period_start"
    )


@job
def latency_between(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Report latency per endpoint from `first` to `last` inclusive, using the stored daily summaries.

    Raw requests are read only if the summaries table does not exist yet.
    """
    summaries = _open_summaries(spark, out_dir)
    if not summaries.exists():
        update_summaries(summaries, read_table(spark, data_dir, "app_logs"))
    return merge_summaries(
        summaries.read(lambda partition: f"day={first}" <= partition <= f"day={last}")
    )
