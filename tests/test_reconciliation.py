"""Check that range checksums find the same differences as a full comparison while comparing few rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fleetlake.operators.range_checksums import CopyComparison
from fleetlake.plans.replication.reconciliation import node_row_reconciliation
from fleetlake.sources.tables import literal_table
from tests.examples import at, rows
from tests.support import add_rows, assert_rows_equal, physical_plan, stored


def test_detects_swapped_values_on_one_node_when_counts_and_sums_match(spark, tmp_path):
    ten, twenty = Decimal("10.00"), Decimal("20.00")
    add_rows(
        tmp_path,
        "shop_orders",
        rows("order_id total", (1, ten), (2, twenty), (3, ten), customer_id=7),
    )
    common_fields = dict(
        node="n2",
        target_table="shop_orders",
        op="U",
        commit_ts=at(0),
        new_customer_id=7,
    )
    changes = [(1, 1, twenty, None), (2, 2, ten, at(1)), (3, 3, twenty, at(0))]
    change_rows = rows(
        "change_id order_id new_total replicated_at", *changes, **common_fields
    )
    data_dir = add_rows(tmp_path, "order_changes", change_rows)

    diff_df = node_row_reconciliation(spark, data_dir, str(tmp_path / "out"))
    totals = {1: (ten, twenty, ten), 2: (twenty, ten, twenty)}
    assert_rows_equal(
        diff_df,
        [
            (key, f"n{i + 1}", True, 7, None, totals[key][i])
            for key in totals
            for i in range(3)
        ],
    )
    node1, node2, node3 = sorted(
        stored(spark, tmp_path / "out" / "node_checksums").read().collect()
    )
    assert node1.checksum == node3.checksum != node2.checksum
    assert {(node.row_count, node.all_agree) for node in (node1, node2, node3)} == {
        (3, False)
    }


def test_comparison_handles_null_keys_duplicate_keys_and_empty_replicas(spark):
    def compare(**replicas):
        tables = {
            name: literal_table(spark, records, "id int, row string")
            for name, records in replicas.items()
        }
        return CopyComparison(tables, ["id"])

    mismatched = compare(
        a=[(None, "x"), (0, "y"), (1, "z"), (1, "z")],
        b=[(None, None), (0, "y"), (1, "z")],
    )
    expected = [
        (None, "a", True, "x"),
        (None, "b", True, None),
        (1, "a", True, "z"),
        (1, "b", True, "z"),
    ]
    assert_rows_equal(mismatched.differences(), expected)
    one_empty = compare(a=[(1, None)], b=[])
    assert_rows_equal(
        one_empty.differences(), [(1, "a", True, None), (1, "b", False, None)]
    )
    assert_rows_equal(
        one_empty.summary().drop("checksum"), [("a", 1, False), ("b", 0, False)]
    )
    assert compare(a=[], b=[]).agree


def test_mismatched_key_ranges_are_pushed_down_to_replica_scans(spark, tmp_path):
    source_df = spark.range(5000).withColumn("total", F.col("id") * 2)
    paths = [str(tmp_path / name) for name in ("a", "b", "c")]
    for path, replica_df in zip(
        paths,
        (source_df, source_df.repartition(3), source_df.filter("id != 4000")),
        strict=True,
    ):
        replica_df.write.parquet(path)
    assert node_row_reconciliation(
        spark, "unused", copies=paths[:2], key=["id"]
    ).isEmpty()
    diff_df = node_row_reconciliation(spark, "unused", copies=paths[1:], key=["id"])
    assert_rows_equal(
        diff_df, [(4000, paths[1], True, 8000), (4000, paths[2], False, None)]
    )
    candidates_df = CopyComparison(
        {path: spark.read.parquet(path) for path in paths}, ["id"]
    ).suspects()
    assert "GreaterThanOrEqual(id,4000)" in physical_plan(candidates_df)
