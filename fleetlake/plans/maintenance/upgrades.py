"""Post-upgrade health checks for database instances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    finite_or_null,
    first_matching_label,
    fill_null,
    make_struct,
)
from fleetlake.functions.times import seconds_between, utc_now
from fleetlake.plans.performance.captures import IS_BUSY, read_latest_sessions
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder, write_and_reread

RESULTS = ("PASS", "WARN", "FAIL")


def _check(name: str, measure: Column, **conditions: Column) -> Column:
    return make_struct(
        check_name=name,
        measure=measure.cast("double"),
        result=first_matching_label(conditions, "PASS"),
    )


def _cache_hit_percent() -> Column:
    """Compute the cache hit percentage to one decimal place, using integer arithmetic for exact half-up rounding."""
    hits, misses = (
        f"aggregate(relation_list.{field}, CAST(0 AS decimal(30)), (sum, n) -> CAST(sum + n AS decimal(30)))"
        for field in ("blks_hit", "blks_read")
    )
    return fill_null(
        F.expr(
            f"(2001 * {hits} + {misses}) div nullif(2 * ({hits} + {misses}), 0) / 10D"
        ),
        100.0,
    )


@job
def post_upgrade_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run five PASS/WARN/FAIL checks on each upgraded instance, marking it FAILED if any check fails.

    The checks cover streaming replicas, replication lag, extensions that differ from the packaged version, cache hit
    ratio and long-running transactions. Writes `checks` and a per-instance `summary` to a timestamped folder.
    """
    outdated_counts = (
        read_table(spark, data_dir, "extension_versions")
        .filter("installed_version != default_version")
        .groupBy("instance")
        .agg(F.count_distinct("extension_name").alias("outdated"))
    )
    long_transaction_counts = (
        read_latest_sessions(spark, data_dir)
        .filter(F.expr(IS_BUSY) & (seconds_between("xact_start", "captured_at") > 300))
        .groupBy("instance")
        .agg(F.count("*").alias("lingering"))
    )
    streaming_count = fill_null(
        F.array_size(
            F.filter("replica_list.state", lambda state: state == "streaming")
        ),
        0,
    )
    max_lag = fill_null(
        F.round(
            F.array_max(
                F.transform(
                    "replica_list.replay_lag_s", lambda lag: finite_or_null(lag)
                )
            )
        ),
        0.0,
    )
    extensions = fill_null("outdated", 0)
    transactions = fill_null("lingering", 0)
    cache_hit = F.col("cache_hit")
    checks = F.array(
        _check("streaming_replicas", streaming_count, FAIL=streaming_count < 2),
        _check("replication_lag", max_lag, FAIL=max_lag > 30, WARN=max_lag > 10),
        _check("extensions", extensions, WARN=extensions > 0),
        _check("cache_hit", cache_hit, WARN=cache_hit < 90),
        _check("long_transactions", transactions, WARN=transactions > 0),
    )
    overall_status = first_matching_label(
        {"FAILED": F.array_contains("checks.result", "FAIL")}, "PASSED"
    )
    check_results = (
        read_table(spark, data_dir, "instance_catalogs")
        .withColumn("cache_hit", _cache_hit_percent())
        .join(outdated_counts, "instance", "left")
        .join(long_transaction_counts, "instance", "left")
        .withColumn("checks", checks)
        .select("instance", F.inline("checks"), overall_status.alias("verdict"))
    )

    folder = (
        output_folder(spark, out_dir, "post-upgrade") / f"{utc_now():%Y%m%d_%H%M%S_%f}"
    )
    report = write_and_reread(check_results, folder / "checks")
    counts = [
        F.count_if(F.col("result") == result).alias(f"{result.lower()}_count")
        for result in RESULTS
    ]
    report.groupBy("instance", "verdict").agg(*counts).write.parquet(
        str(folder / "summary")
    )
    return report
