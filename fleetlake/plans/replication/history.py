"""Audit trail and point-in-time recovery based on the change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.json import json_object
from fleetlake.functions.times import naive_utc, time_literal
from fleetlake.plans.orders.model import (
    versions_to_rows,
    initial_versions,
    replay,
    row_image,
)
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.timed import TimePartitionedTable
from fleetlake.sources.workspace import output_folder


@job
def order_audit_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one `audit` table for all order tables, storing each change's new row (old row for deletes) as JSON."""
    changes = read_table(spark, data_dir, "order_changes")
    entries = (
        changes.filter("op IN ('I', 'U', 'D')")
        .select(
            "change_id",
            "target_table",
            "op",
            "actor_id",
            "commit_ts",
            F.when(
                F.col("op") == "D", json_object("order_id", *row_image("old"))
            ).alias("old_json"),
            F.when(
                F.col("op") != "D", json_object("order_id", *row_image("new"))
            ).alias("new_json"),
        )
        .distinct()
    )
    audit = TimePartitionedTable(
        output_folder(spark, out_dir, "order-audit") / "audit", "commit_ts"
    )
    if time_range := audit.span_to_update(changes):
        audit.add_unseen(entries, ["change_id"], time_range)
    return audit.during()


class Snapshots:
    """Snapshots of the order tables, named by timestamp. Each reflects exactly the changes committed before it."""

    def __init__(self, root: SharedPath) -> None:
        self.root = root

    def _table(self, timestamp: datetime) -> StoredTable:
        return StoredTable(
            self.root
            / timestamp.isoformat(timespec="microseconds")
            .replace("-", "")
            .replace(":", "")
        )

    def times(self) -> list[datetime]:
        return [
            ts
            for ts in map(datetime.fromisoformat, self.root.children())
            if self._table(ts).exists()
        ]

    def start_from(self, orders: DataFrame) -> None:
        """Write the initial extract as the base snapshot preceding all changes, unless it already exists."""
        base_snapshot = self._table(datetime.min)
        if not base_snapshot.exists():
            base_snapshot.replace(initial_versions(orders))

    def take(self, changes: DataFrame, timestamp: datetime) -> None:
        """Create a snapshot to speed up later recoveries. `changes` must be complete up to `timestamp`."""
        if timestamp not in self.times():
            self._table(timestamp).replace(self.state_before(changes, timestamp))

    def state_before(self, changes: DataFrame, timestamp: datetime) -> DataFrame:
        """Return the row versions just before `timestamp`, replayed from the latest snapshot at or before it."""
        start = max(ts for ts in self.times() if ts <= timestamp)
        in_replay_range = (F.col("commit_ts") >= time_literal(start)) & (
            F.col("commit_ts") < time_literal(timestamp)
        )
        return replay(self._table(start).read(), changes.filter(in_replay_range))


@job
def point_in_time_restore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recovery_time: datetime | None = None,
    snapshot_at: datetime | None = None,
) -> DataFrame:
    """Restore the order tables to their state just before `recovery_time`, which defaults to the last truncate.

    Replays from the latest preceding snapshot in `snapshots` without modifying it, and writes a new version of the
    `recovered` table. If `snapshot_at` is set, a snapshot for that time is created first.
    """
    output_path = output_folder(spark, out_dir, "restore")
    changes = read_table(spark, data_dir, "order_changes")
    snapshots = Snapshots(output_path / "snapshots")
    snapshots.start_from(read_table(spark, data_dir, "shop_orders"))
    if snapshot_at:
        snapshots.take(changes, naive_utc(snapshot_at))

    recovery_time = (
        recovery_time
        or changes.filter("op = 'T'").agg(F.max("commit_ts")).first()[0]
        or datetime.max
    )
    recovered = StoredTable(output_path / "recovered")
    recovered.replace(
        versions_to_rows(snapshots.state_before(changes, naive_utc(recovery_time)))
    )
    return recovered.read()
