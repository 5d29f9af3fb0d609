"""Replication lag and convergence checks for replicas and writer nodes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    MONEY_SUM,
    first_matching_label,
    fill_null,
    make_struct,
    explode_records,
)
from fleetlake.functions.text import log_position
from fleetlake.functions.times import seconds_between, time_literal
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.plans.orders.model import (
    IS_ROW_CHANGE,
    NODE_REGIONS,
    commit_position,
    read_order_changes,
)
from fleetlake.sources.tables import read_table

# Sentinel dates that sort before and after every check date.
_MIN_DATE = "DATE '0001-01-01'"
_MAX_DATE = "DATE '9999-12-31'"
_MEASURE_COLUMNS = ("order_count", "total_sum", "pending")


def _lsn_diff_bytes(end_lsn: str, start_lsn: str) -> Column:
    return log_position(end_lsn) - log_position(start_lsn)


@job
def replication_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each replica's lag in bytes per replication stage, and the WAL retained by each replication slot."""
    catalogs = read_table(spark, data_dir, "instance_catalogs")
    lag_s = F.col("replay_lag_s")
    replicas = catalogs.select("instance", "wal_lsn", F.inline("replica_list")).select(
        "instance",
        F.lit("replica").alias("kind"),
        F.col("replica_name").alias("member"),
        _lsn_diff_bytes("wal_lsn", "sent_lsn").alias("sent_lag"),
        _lsn_diff_bytes("sent_lsn", "write_lsn").alias("write_lag"),
        _lsn_diff_bytes("write_lsn", "flush_lsn").alias("flush_lag"),
        _lsn_diff_bytes("flush_lsn", "replay_lsn").alias("replay_lag"),
        _lsn_diff_bytes("wal_lsn", "replay_lsn").alias("behind_bytes"),
        first_matching_label(
            {"no_data": lag_s.isNull(), "ok": lag_s < 5, "warning": lag_s < 30},
            "critical",
        ).alias("status"),
    )
    slots = catalogs.select("instance", "wal_lsn", F.inline("slot_list")).select(
        "instance",
        F.lit("slot").alias("kind"),
        F.col("slot_name").alias("member"),
        _lsn_diff_bytes("wal_lsn", "restart_lsn").alias("behind_bytes"),
        F.expr("if(is_active, 'active', 'inactive') AS status"),
    )
    return replicas.unionByName(slots, allowMissingColumns=True)


def _explode_by_node(df: DataFrame) -> DataFrame:
    return df.withColumn("viewer", F.explode(F.lit(list(NODE_REGIONS))))


def _with_node_visibility(changes: DataFrame) -> DataFrame:
    """Return one row per change and node, with the commit date and the date it became visible on that node."""
    return _explode_by_node(changes).selectExpr(
        "*",
        "date(commit_ts) AS committed_on",
        f"""CASE WHEN node = viewer THEN date(commit_ts)
                 WHEN replicated_at IS NULL THEN {_MAX_DATE}
                 ELSE date(greatest(commit_ts, replicated_at)) END AS seen_on""",
    )


def _order_intervals(orders: DataFrame, node_changes: DataFrame) -> DataFrame:
    """Aggregate order count and total amount per node and validity interval [`since`, `until`).

    An order version is valid on a node until a later change to that order, or a later truncate, becomes visible there.
    """
    daily_versions = (
        node_changes.filter(IS_ROW_CHANGE)
        .select(
            "viewer",
            "order_id",
            "seen_on",
            commit_position(),
            "op",
            F.col("new_total").alias("total"),
        )
        .unionByName(
            _explode_by_node(
                orders.selectExpr(
                    "order_id", f"{_MIN_DATE} AS seen_on", "'I' AS op", "total"
                )
            ),
            allowMissingColumns=True,
        )
        .groupBy("viewer", "order_id", "seen_on")
        .agg(F.max(F.struct("position", "op", "total")).alias("version"))
    )
    version_window = Window.partitionBy("viewer", "order_id").orderBy("seen_on")
    versions = daily_versions.select(
        "viewer",
        F.col("seen_on").alias("since"),
        F.lead("seen_on").over(version_window).alias("replaced_on"),
        F.max("version").over(version_window).alias("version"),
    )
    truncates = (
        node_changes.filter("op = 'T'")
        .groupBy("viewer", "seen_on")
        .agg(F.max(commit_position()).alias("position"))
        .groupBy("viewer")
        .agg(
            F.collect_list(F.struct("seen_on", "position")).alias(
                "last_truncate_by_day"
            )
        )
    )
    truncated_on = F.expr(
        "array_min(filter(last_truncate_by_day, t -> coalesce(t.position > version.position, true)).seen_on)"
    )
    return (
        versions.filter("version.op != 'D'")
        .join(broadcast_if_small(truncates), "viewer", "left")
        .select(
            "*", F.least("replaced_on", truncated_on, F.expr(_MAX_DATE)).alias("until")
        )
        .groupBy("viewer", "since", "until")
        .agg(
            F.count("*").alias("order_count"), F.sum("version.total").alias("total_sum")
        )
    )


def _pending_intervals(node_changes: DataFrame) -> DataFrame:
    """Count pending changes per node and date interval [`since`, `until`), with their earliest commit time."""
    return (
        node_changes.filter("seen_on > committed_on")
        .groupBy(
            "viewer",
            F.col("committed_on").alias("since"),
            F.col("seen_on").alias("until"),
        )
        .agg(
            F.count_distinct("change_id").alias("pending"),
            F.min("commit_ts").alias("oldest_pending"),
        )
    )


def _to_daily_deltas(intervals: DataFrame) -> DataFrame:
    """Emit a positive delta at each interval's start and a negative delta, carrying `oldest_pending`, at its end."""
    start_delta = make_struct(
        day=F.col("since"),
        oldest_pending=time_literal(None),
        **{name: F.col(name) for name in _MEASURE_COLUMNS},
    )
    end_delta = make_struct(
        day=F.col("until"),
        oldest_pending=F.col("oldest_pending"),
        **{name: -F.col(name) for name in _MEASURE_COLUMNS},
    )
    return intervals.filter("since < until").select(
        "viewer", explode_records(start_delta, end_delta)
    )


@job
def node_convergence_gate(
    spark: SparkSession, data_dir: str, max_lag_seconds: float = 2
) -> DataFrame:
    """Check at each midnight whether order counts and totals match across writer nodes and lag allows a switchover.

    To avoid replaying the log for every day and node, this computes each order version's validity interval per node
    and takes a running sum of the deltas at the interval boundaries.
    """
    changes = read_order_changes(spark, data_dir)
    node_changes = _with_node_visibility(changes)
    intervals = _order_intervals(
        read_table(spark, data_dir, "shop_orders"), node_changes
    ).unionByName(_pending_intervals(node_changes), allowMissingColumns=True)
    check_dates = _explode_by_node(
        changes.selectExpr("date(commit_ts) AS day", "true AS is_checked").distinct()
    )
    status_aggs = F.min("oldest_pending").alias("oldest_pending"), F.bool_or(
        "is_checked"
    ).alias("is_checked")
    daily_deltas = (
        _to_daily_deltas(intervals)
        .unionByName(check_dates, allowMissingColumns=True)
        .groupBy("viewer", "day")
        .agg(*[F.sum(name).alias(name) for name in _MEASURE_COLUMNS], *status_aggs)
    )
    running_window = Window.partitionBy("viewer").orderBy("day")
    running_totals = {
        name: fill_null(F.sum(name).over(running_window), 0)
        for name in _MEASURE_COLUMNS
    }
    # Find the oldest change that reaches the node on a later day. It is pending only if committed by the check time.
    future_window = (
        Window.partitionBy("viewer")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = F.struct("order_count", "total_sum")
    check_window = Window.partitionBy("checked_at")
    return (
        daily_deltas.withColumns(
            {
                **running_totals,
                "oldest_unseen": F.min("oldest_pending").over(future_window),
            }
        )
        .filter("is_checked")
        .withColumn("checked_at", F.expr("cast(day + 1 AS timestamp_ntz)"))
        .select(
            "checked_at",
            F.col("viewer").alias("node"),
            "order_count",
            F.col("total_sum").cast(MONEY_SUM),
            "pending",
            F.greatest(
                seconds_between("oldest_unseen", "checked_at"), F.lit(0.0)
            ).alias("lag_s"),
        )
        .withColumn(
            "converged",
            F.min(totals).over(check_window) == F.max(totals).over(check_window),
        )
        .withColumn("ready", F.col("converged") & (F.col("lag_s") < max_lag_seconds))
    )
