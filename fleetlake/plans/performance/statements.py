"""Reports on cumulative statement statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    first_matching_label,
    fill_null,
    percent,
    make_struct,
    explode_records,
)
from fleetlake.operators.ranking import (
    latest_rows_per_key,
    first_per_group,
    top_per_group,
)
from fleetlake.plans.performance.captures import (
    CAPTURE_KEY,
    read_latest_statements,
    is_workload,
)
from fleetlake.sources.tables import read_table
from fleetlake.sources.timed import TimePartitionedTable
from fleetlake.sources.workspace import output_folder

STORED_TEXT_LENGTH = 200


@dataclass(frozen=True)
class StatementRanking:
    """A top-N ranking: the `size` statements matching `eligible` with the highest (or lowest) `score`."""

    name: str
    score: str
    eligible: str
    size: int = 10
    lowest_first: bool = False


RANKINGS = (
    StatementRanking(
        "total_time",
        "total_ms",
        "calls > 0 AND NOT contains(lower(query_text), 'pg_wait_sampling')",
    ),
    StatementRanking("mean_time", "mean_ms", "calls >= 10"),
    StatementRanking("disk_reads", "blks_read", "blks_read > 0"),
    StatementRanking("temp_mb", "temp_blks / 128", "temp_blks > 0"),
    StatementRanking("frequency", "calls", "calls > 10"),
    StatementRanking("wal_mb", "wal_bytes / 1048576", "wal_bytes > 0"),
    StatementRanking(
        "cache_hit",
        "100D * blks_hit / (blks_hit + blks_read)",
        "blks_hit + blks_read > 500",
        15,
        True,
    ),
)


@job
def statement_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all `RANKINGS` over each instance's latest statement statistics in a single pass."""
    ranking_structs = [
        make_struct(
            ranking=ranking.name,
            score=F.when(
                F.expr(ranking.eligible), F.expr(ranking.score).cast("double")
            ),
            direction=1 if ranking.lowest_first else -1,
            size=ranking.size,
        )
        for ranking in RANKINGS
    ]
    keys = ["instance", "ranking"]
    scored = (
        read_latest_statements(spark, data_dir)
        .filter(is_workload())
        .select("*", explode_records(*ranking_structs))
    )
    scored = scored.filter("score IS NOT NULL")
    ranked = top_per_group(
        scored,
        keys,
        [F.expr("direction * score"), "snapshot_id"],
        max(r.size for r in RANKINGS),
    )
    mean_ms = F.col("mean_ms")
    return (
        ranked.filter("place <= size")
        .join(scored.groupBy(*keys).agg(F.sum("total_ms").alias("eligible_ms")), keys)
        .select(
            *keys,
            "place",
            "snapshot_id",
            "calls",
            "score",
            percent("total_ms", "eligible_ms").alias("time_pct"),
            first_matching_label(
                {"CRITICO": mean_ms > 1000, "ATENCION": mean_ms > 100}, "OK"
            ).alias("tier"),
            (F.col("stddev_ms") > mean_ms).alias("unstable"),
        )
    )


@job
def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workload statistics per instance and capture."""
    return (
        read_table(spark, data_dir, "statement_stats")
        .filter(is_workload())
        .groupBy(*CAPTURE_KEY)
        .agg(
            F.count("*").alias("statements"),
            *[
                F.sum(column).alias(column)
                for column in ("calls", "rows_out", "temp_blks", "io_ms")
            ],
            F.expr("sum(total_ms) / 60000 AS exec_minutes"),
            F.avg("mean_ms").alias("avg_mean_ms"),
            percent(F.sum("blks_hit"), F.sum("blks_hit") + F.sum("blks_read")).alias(
                "cache_hit_pct"
            ),
            F.expr("coalesce(sum(wal_bytes), 0) / 1048576 AS wal_mb"),
        )
    )


def _aggregate_by_statement(stats: DataFrame) -> DataFrame:
    """Compute total calls and mean execution time per statement and capture, across all users."""
    return (
        stats.filter("queryid IS NOT NULL AND is_compared")
        .groupBy(*CAPTURE_KEY, "queryid")
        .agg(
            F.sum("calls").alias("calls"),
            F.expr("coalesce(try_divide(sum(total_ms), sum(calls)), 0) AS mean_ms"),
        )
    )


def _to_history_rows(stats: DataFrame) -> DataFrame:
    """Convert statistics to the history schema. Monitoring queries are identified before the text is truncated."""
    return stats.withColumns(
        {
            "is_compared": fill_null(is_workload(), True),
            "query_text": F.substring("query_text", 1, STORED_TEXT_LENGTH),
        }
    )


@job
def statement_snapshot_compare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_change_ms: float = 20,
    count: int = 15,
) -> DataFrame:
    """Append new captures to `history` and return statements whose mean time changed since their previous capture."""
    history = TimePartitionedTable(
        output_folder(spark, out_dir, "statements") / "history", "captured_at"
    )
    captures = _to_history_rows(read_table(spark, data_dir, "statement_stats"))
    if time_range := history.span_to_update(captures):
        history.add_unseen(captures, [*CAPTURE_KEY, "snapshot_id"], time_range)

    statement_key = ["instance", "queryid"]
    baseline = F.struct("captured_at", "calls", "mean_ms").alias("base")
    current = _aggregate_by_statement(latest_rows_per_key(captures, *CAPTURE_KEY))
    historical = _aggregate_by_statement(history.during()).select(
        *statement_key, baseline
    )
    baseline_candidates = current.join(historical, statement_key).filter(
        "base.captured_at < captured_at"
    )
    changed = (
        first_per_group(
            baseline_candidates, statement_key, [F.desc("base.captured_at")]
        )
        .selectExpr(
            *statement_key,
            "base.captured_at AS baseline_at",
            "calls - base.calls AS new_calls",
            "mean_ms - base.mean_ms AS delta_ms",
            "try_divide(100 * (mean_ms - base.mean_ms), base.mean_ms) AS change_pct",
        )
        .filter((F.col("new_calls") > 0) & (F.abs("delta_ms") > min_change_ms))
    )
    return top_per_group(
        changed, ["instance"], [F.abs("change_pct").desc(), "queryid"], count
    ).select(
        "instance",
        "place",
        "queryid",
        "baseline_at",
        "new_calls",
        "delta_ms",
        "change_pct",
    )
