"""Streaming jobs over the change data capture (CDC) log of the order tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import map_value, fill_null
from fleetlake.functions.times import MICROSECOND, epoch_micros
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.operators.replay import live_rows
from fleetlake.operators.sequences import ChunkedSequence
from fleetlake.plans.orders.model import (
    NODE_REGIONS,
    ROW_KEY,
    versions_to_rows,
    change_versions,
    initial_versions,
    truncates,
)
from fleetlake.sources.latest import UpsertTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.timed import TimePartitionedTable
from fleetlake.sources.workspace import materialize, output_folder
from fleetlake.streaming.runner import SINGLE_PASS, StreamOptions, run_stream

# Global ids are Snowflake-style: a 41-bit millisecond timestamp, a 10-bit node number and a 12-bit sequence number.
MAX_NODES = 1024
MAX_IDS_PER_PREFIX = 4096
ID_YEAR_RANGE = (1970, 2038)
MILLISECOND = 1000 * MICROSECOND


@job
def change_apply_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
) -> DataFrame:
    """Maintain replicas of the order tables from an initial snapshot and the CDC stream.

    The `replica` table holds the latest version of each row, including tombstones, and `truncates` holds the latest
    truncate of each table. This prevents an older, late-arriving change from restoring a deleted row.
    """
    folder = output_folder(spark, out_dir, "replica")
    changes = pace.follow(spark, data_dir, "order_changes")
    replica = UpsertTable(folder / "replica", ROW_KEY, ["position"])
    latest_truncates = UpsertTable(folder / "truncates", ["target_table"], ["position"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_truncates.merge(truncates(batch_df))
        replica.merge(change_versions(batch_df))

    if not replica.exists():
        replica.replace(initial_versions(read_table(spark, data_dir, "shop_orders")))
    latest_truncates.create(truncates(changes))
    run_stream(changes, process_batch, folder, pace, [replica, latest_truncates])
    return versions_to_rows(
        live_rows(replica.read(), latest_truncates.read(), "target_table")
    )


def with_region_and_id_prefix(changes: DataFrame) -> DataFrame:
    """Add the writer's `region` and an `id_prefix` built from the commit millisecond and node number."""
    node_no = map_value(
        "node", {node: number for number, node in enumerate(NODE_REGIONS, start=1)}
    )
    millis = F.call_function("div", epoch_micros("commit_ts"), F.lit(1000))
    id_prefix = F.when(
        F.year("commit_ts").between(*ID_YEAR_RANGE), millis * MAX_NODES + node_no
    )
    return changes.select(
        "change_id",
        "node",
        map_value("node", NODE_REGIONS).alias("region"),
        "commit_ts",
        id_prefix.alias("id_prefix"),
    )


def assign_global_ids(writes: DataFrame, issued_ids: DataFrame) -> DataFrame:
    """Assign each write the next id for its prefix after those in `issued_ids`, or null if the prefix is exhausted."""
    issued_counts = broadcast_if_small(
        issued_ids.groupBy("id_prefix").agg(F.count("global_id").alias("taken"))
    )
    # Order does not matter, so number rows in hash buckets to avoid skew from a high-volume millisecond.
    bucketed_df = writes.filter("id_prefix IS NOT NULL").withColumn(
        "lane", F.pmod(F.xxhash64("change_id"), MAX_IDS_PER_PREFIX)
    )
    bucketed_sequence = ChunkedSequence(
        ["id_prefix"], ["lane", "change_id"], F.col("lane")
    )
    numbered_df = bucketed_sequence.running_sum(bucketed_df, F.lit(1), "nth")
    sequence_no = fill_null("taken", 0) + F.col("nth") - 1
    global_id = F.when(
        sequence_no < MAX_IDS_PER_PREFIX,
        F.col("id_prefix") * MAX_IDS_PER_PREFIX + sequence_no,
    )
    return (
        numbered_df.join(issued_counts, "id_prefix", "left")
        .select(*writes.columns, global_id.alias("global_id"))
        .unionByName(writes.filter("id_prefix IS NULL"), allowMissingColumns=True)
    )


@job
def multi_writer_merge_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    other_writer_dirs: Sequence[str] = (),
) -> DataFrame:
    """Merge changes from all writers into a single `merged` log with unique, stable 64-bit ids.

    `other_writer_dirs` lists the data folders of writers that do not write to `data_dir`.
    """
    folder = output_folder(spark, out_dir, "merged-writers")
    streams = [
        pace.follow(spark, source_dir, "order_changes")
        for source_dir in (data_dir, *other_writer_dirs)
    ]
    writes = with_region_and_id_prefix(reduce(DataFrame.unionByName, streams))
    merged = TimePartitionedTable(folder / "merged", "commit_ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if span := merged.span_to_update(batch_df):
            new_writes = materialize(
                merged.unseen(batch_df.distinct(), ["change_id"], span)
            )
            merged.add(
                assign_global_ids(
                    new_writes, merged.during(span.widened(MILLISECOND, MILLISECOND))
                ),
                span,
            )

    merged.create(writes.withColumn("global_id", F.lit(None).cast("bigint")))
    run_stream(writes, process_batch, folder, pace, [merged])
    return merged.during()
