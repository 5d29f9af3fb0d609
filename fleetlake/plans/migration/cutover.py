"""Live order table migration: bulk copy, catch-up, validation, then cutover or rollback."""

import json
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import MONEY_SUM, fill_null
from fleetlake.functions.json import json_object
from fleetlake.functions.times import MINUTE, interval, time_literal
from fleetlake.plans.orders.model import initial_versions, read_order_changes, replay
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import ControlTable, StoredTable
from fleetlake.sources.tables import literal_table, read_table
from fleetlake.sources.workspace import output_folder

REPORT_SCHEMA = """
    stage string, changes_read bigint, order_count bigint, customer_count bigint, total_sum decimal(20,2),
    total_avg double, total_min decimal(10,2), total_max decimal(10,2), next_id bigint, matches_source boolean"""


def measure(orders: DataFrame) -> str:
    """Compute reconciliation statistics for the order table as JSON, with decimal amounts encoded as strings."""
    stats = orders.agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        fill_null(F.sum("total"), 0).cast(MONEY_SUM).cast("string").alias("total_sum"),
        F.expr("try_divide(double(sum(total)), count(total)) AS total_avg"),
        F.min("total").cast("string").alias("total_min"),
        F.max("total").cast("string").alias("total_max"),
        F.expr("coalesce(max(order_id) + 1, 1) AS next_id"),
    )
    return stats.select(json_object("*")).first()[0]


def agree(left: str, right: str) -> bool:
    """Return whether two `measure` results have the same order count and total amount."""
    return all(
        json.loads(left)[name] == json.loads(right)[name]
        for name in ("order_count", "total_sum")
    )


class Cutover:
    """A three-stage migration: load the initial extract, apply changes up to the cutoff, then apply the rest."""

    def __init__(
        self, orders: DataFrame, changes: DataFrame, catch_up_window: timedelta
    ) -> None:
        self.extract = initial_versions(orders)
        self.changes = changes
        copy_cutoff = time_literal(
            changes.agg(F.max("commit_ts")).first()[0]
        ) - interval(catch_up_window)
        self.stages: dict[str, Column | None] = {
            "extract": None,
            "copied": F.col("commit_ts") <= copy_cutoff,
            "synced": F.col("commit_ts") > copy_cutoff,
        }

    def advance(self, target: DataFrame | None, stage: str) -> DataFrame:
        """Apply `stage` to the previous stage's target and return the result."""
        change_filter = self.stages[stage]
        return (
            self.extract
            if change_filter is None
            else replay(target, self.changes.filter(change_filter))
        )

    def measure_source(self) -> str:
        return measure(replay(self.extract, self.changes))

    def rehearse(self) -> DataFrame:
        """Perform a dry run, returning the same report as `run` without writing any tables."""
        stats = {"source": self.measure_source()}
        target = None
        for stage in self.stages:
            target = self.advance(target, stage)
            stats[stage] = measure(target)
        return self._report(stats)

    def run(self, folder: SharedPath) -> DataFrame:
        """Run the stages not yet recorded in the control table, then cut over or roll back.

        A stage that was written but not recorded is rerun, which is safe because replaying changes is idempotent.
        """
        target = StoredTable(folder / "orders")
        control = ControlTable(folder / "control")
        for stage in self.stages:
            if stage not in control.values:
                target.replace(
                    self.advance(target.read() if target.exists() else None, stage)
                )
                control.upsert(state=stage, **{stage: measure(target.read())})
        if "source" not in control.values:
            source_stats = self.measure_source()
            matches = agree(control.values["synced"], source_stats)
            control.upsert(
                source=source_stats,
                state="switched" if matches else "rolled_back",
                serving="target" if matches else "source",
            )
        return self._report(control.values)

    def _report(self, stats: Mapping[str, str]) -> DataFrame:
        distinct_changes = self.changes.select("change_id", "commit_ts").distinct()
        change_counts = distinct_changes.agg(
            F.lit(0), F.count_if(self.stages["copied"]), F.count("*")
        ).first()
        rows = [
            (
                stage,
                change_count,
                *json.loads(stats[stage]).values(),
                agree(stats[stage], stats["source"]),
            )
            for stage, change_count in zip(self.stages, change_counts, strict=True)
        ]
        return literal_table(self.changes.sparkSession, rows, REPORT_SCHEMA)


@job
def migration_cutover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catch_up_minutes: int = 10,
    dry_run: bool = False,
) -> DataFrame:
    """Migrate the live order table: copy it, apply recent changes, and cut over if the count and sum match.

    Writes the target `orders` table and a `control` table holding source and target statistics and a final `state` of
    'switched' or 'rolled_back'. If interrupted, a rerun resumes at the unfinished stage. Returns one row per stage.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    changes = read_order_changes(spark, data_dir)
    cutover = Cutover(orders, changes, catch_up_minutes * MINUTE)
    return (
        cutover.rehearse()
        if dry_run
        else cutover.run(output_folder(spark, out_dir, "cutover"))
    )
