"""Row-level reconciliation of the order tables across writer nodes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.times import time_literal
from fleetlake.operators.range_checksums import CopyComparison
from fleetlake.plans.orders.model import (
    NODE_REGIONS,
    ROW_VALUES,
    initial_versions,
    read_order_changes,
    replay,
)
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder


def build_node_tables(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild the orders of each `node` as of the last commit, from its local changes and those replicated to it."""
    as_of = time_literal(changes.agg(F.max("commit_ts")).first()[0])
    # Treat each node's copy as a separate target table so that a single replay covers all nodes.
    node_targets = {"target_table": F.explode(F.lit(list(NODE_REGIONS)))}
    visible = changes.withColumns(node_targets).filter(
        F.expr("node = target_table") | (F.col("replicated_at") <= as_of)
    )
    node_orders = replay(initial_versions(orders).withColumns(node_targets), visible)
    return node_orders.select(
        F.col("target_table").alias("node"), "order_id", *ROW_VALUES
    )


def reconcile_copies(
    copies: Mapping[str, DataFrame], key: Sequence[str], output_path: SharedPath
) -> DataFrame:
    """Compare per-node copies of any keyed table, using only their contents.

    Writes each node's row count and checksum to `node_checksums`, with a flag for whether all nodes match. For each
    mismatched key, the rows from all nodes are written to `differences` and returned.
    """
    comparison = CopyComparison(copies, key)
    differences = StoredTable(output_path / "differences")
    StoredTable(output_path / "node_checksums").replace(
        comparison.summary().withColumnRenamed("copy", "node")
    )
    differences.replace(comparison.differences().withColumnRenamed("copy", "node"))
    return differences.read()


@job
def node_row_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copies: Sequence[str] = (),
    key: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Return each node's row for every order that differs across writer nodes, even if counts and sums match.

    The node tables are first rebuilt from the change log into `node_orders`. To compare stored copies of any table
    instead, pass their Parquet paths as `copies` and their key columns as `key`; each copy is identified by its path.
    """
    output_path = output_folder(spark, out_dir, "node-reconciliation")
    if copies:
        return reconcile_copies(
            {path: spark.read.parquet(path) for path in copies}, key, output_path
        )
    node_orders = StoredTable(
        output_path / "node_orders", partition_by=["node"], sort_by=["order_id"]
    )
    node_orders.replace(
        build_node_tables(
            read_table(spark, data_dir, "shop_orders"),
            read_order_changes(spark, data_dir),
        )
    )
    tables = {
        node: node_orders.read(f"node={node}".__eq__).drop("node")
        for node in NODE_REGIONS
    }
    return reconcile_copies(tables, ["order_id"], output_path)
