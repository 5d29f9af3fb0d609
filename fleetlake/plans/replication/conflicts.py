"""Detection and resolution of write conflicts between nodes.

Each change is compared with the previous one in commit order. Changes are partitioned by order and ten-minute time
bucket to limit skew, so a hot key is spread across many tasks even if its traffic arrives in a single burst.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import bisect_right, make_struct, explode_records
from fleetlake.functions.json import json_object
from fleetlake.functions.times import MINUTE, time_literal
from fleetlake.operators.joins import fits_broadcast
from fleetlake.operators.sequences import ChunkedSequence
from fleetlake.plans.orders.model import (
    COMMIT_ORDER,
    IS_ROW_CHANGE,
    ROW_KEY,
    ROW_VALUES,
    read_order_changes,
    row_image,
    truncates,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize, output_folder


def _commit_order_sequence(*keys: str) -> ChunkedSequence:
    return ChunkedSequence.over_time(keys, COMMIT_ORDER, 10 * MINUTE)


def _with_truncate_epoch(changes: DataFrame) -> DataFrame:
    """Deduplicate one table's changes and add `era`, the cumulative number of truncates.

    Uses a binary search over the sorted truncate positions, falling back to a running sum in commit order if there
    are too many truncates to broadcast.
    """
    truncate_positions = materialize(truncates(changes).select("position").distinct())
    if not fits_broadcast(truncate_positions):
        return _commit_order_sequence().running_sum(
            changes.distinct(), F.expr("int(op = 'T')"), "era"
        )
    sorted_positions = truncate_positions.agg(
        F.sort_array(F.collect_list("position"))
    ).scalar()
    epoch = bisect_right("emptied", F.struct(*COMMIT_ORDER), truncate_positions.count())
    return (
        changes.distinct()
        .withColumn("emptied", sorted_positions)
        .withColumn("era", epoch)
        .drop("emptied")
    )


def with_local_rows(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a `local` struct to each row change: the order's state before the change, or null if it did not exist."""
    row_changes = _with_truncate_epoch(changes).filter(IS_ROW_CHANGE)
    # Treat rows from the initial extract as writes that precede all changes.
    initial_rows = orders.join(
        changes.select("order_id").distinct(), "order_id", "left_semi"
    ).select(
        "order_id",
        F.lit(0).alias("era"),
        time_literal(datetime.min).alias("commit_ts"),
        F.struct(*ROW_VALUES).alias("written"),
    )
    writes = row_changes.withColumn(
        "written", F.when(F.col("op") != "D", F.struct(*row_image("new")))
    )
    writes = materialize(writes.unionByName(initial_rows, allowMissingColumns=True))
    with_previous = _commit_order_sequence("order_id", "era").previous(
        writes, F.struct("written"), "previous"
    )
    return with_previous.filter("change_id IS NOT NULL").select(
        *changes.columns, F.col("previous.written").alias("local")
    )


@job
def replication_conflict_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect and classify conflicts: changes where the local row does not match the state the writer expected.

    Resolution is last-update-wins, so conflicting changes are still applied. The `resolutions` table stores the
    local and remote rows as JSON.
    """
    changes = with_local_rows(
        read_table(spark, data_dir, "shop_orders"), read_order_changes(spark, data_dir)
    )
    conflict_type = F.expr("""
        CASE WHEN op = 'I' AND local IS NOT NULL THEN 'insert_exists'
             WHEN op = 'U' AND local IS NULL THEN 'update_missing'
             WHEN op = 'U' AND local != expected THEN 'update_differs'
             WHEN op = 'D' AND local IS NULL THEN 'delete_missing' END""")
    conflicts = changes.withColumn("expected", F.struct(*row_image("old"))).select(
        "change_id",
        "order_id",
        "node",
        "commit_ts",
        conflict_type.alias("conflict_type"),
        F.col("local.status").alias("local_status"),
        F.col("local.total").alias("local_total"),
        F.col("new_status").alias("remote_status"),
        F.col("new_total").alias("remote_total"),
        F.when(F.isnotnull("local"), json_object("order_id", "local.*")).alias(
            "local_json"
        ),
        json_object("order_id", *row_image("new")).alias("remote_json"),
    )
    resolutions = StoredTable(
        output_folder(spark, out_dir, "conflicts") / "resolutions"
    )
    resolutions.replace(conflicts.filter("conflict_type IS NOT NULL"))
    return resolutions.read().drop("local_json", "remote_json")


@job
def conflict_policy_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner of each pair of concurrent writes, per node and conflict resolution policy.

    Consecutive changes to an order are concurrent if they come from different nodes and the first had not yet been
    replicated when the second was committed.
    """
    changes = read_table(spark, data_dir, "order_changes").filter(IS_ROW_CHANGE)
    write_struct = F.struct(
        "change_id", "node", "op", "new_status", "new_total", "replicated_at"
    ).alias("later")
    writes = materialize(
        changes.select(*ROW_KEY, *COMMIT_ORDER, write_struct).distinct()
    )
    conflicts = _commit_order_sequence(*ROW_KEY).previous(
        writes, F.col("later"), "earlier"
    )
    conflicts = conflicts.filter(
        "earlier.node != node AND (earlier.replicated_at IS NULL OR earlier.replicated_at > commit_ts)"
    )

    earlier, later = F.col("earlier"), F.col("later")
    winners = {
        "last_update_wins": later,
        "first_update_wins": earlier,
        "apply_remote": F.col("remote"),
        "keep_local": F.col("local"),
    }
    return (
        conflicts.select(
            "*",
            explode_records(
                make_struct(local=earlier, remote=later),
                make_struct(local=later, remote=earlier),
            ),
        )
        .select(
            "*",
            explode_records(
                *[
                    make_struct(policy=policy, winner=winner)
                    for policy, winner in winners.items()
                ]
            ),
        )
        .selectExpr(
            "local.change_id AS local_change_id",
            "remote.change_id AS remote_change_id",
            "policy",
            *ROW_KEY,
            "local.node AS node",
            "winner.change_id AS winner_change_id",
            "winner.op AS winner_op",
            "winner.new_status AS winner_status",
            "winner.new_total AS winner_total",
        )
    )
