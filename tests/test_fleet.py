"""Tests for the options and persisted output of the diagnosis, maintenance and security jobs."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlake.operators.paths import walk_paths
from fleetlake.plans.maintenance.storage import vacuum_plan
from fleetlake.plans.metrics.rules import ThresholdRule
from fleetlake.plans.performance import diagnosis
from fleetlake.plans.performance.statements import statement_snapshot_compare
from fleetlake.plans.security.audit import off_hours_access
from fleetlake.plans.security.hardening import hardening_scorecard
from fleetlake.plans.security.roles import role_tree
from fleetlake.plans.security.row_policies import (
    row_policy_reads,
    row_policy_write_check,
    visible_orders,
)
from fleetlake.sources.tables import read_table
from tests.awkward import START
from tests.support import (
    add_rows,
    assert_rows_equal,
    control_values,
    physical_plan,
    read_rows,
    stored,
)


def test_snapshot_compare_uses_deduplicated_history_as_baseline(spark, tmp_path):
    def write_snapshot(name, hours, calls, total_ms):
        row = dict(
            snapshot_id=hours,
            instance="db",
            captured_at=START + timedelta(hours=hours),
            queryid=7,
            query_text="x" * 300,
        )
        return add_rows(
            tmp_path / name,
            "statement_stats",
            [dict(row, calls=calls, total_ms=total_ms)],
        )

    monday_dir = write_snapshot("monday", 0, 10, 1000)
    tuesday_dir = write_snapshot("tuesday", 24, 20, 3000)
    for data_dir in (monday_dir, tuesday_dir, tuesday_dir):
        changes_df = statement_snapshot_compare(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(changes_df, [("db", 1, 7, START, 10, 50.0, 50.0)])
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "history").read().select("query_text"),
        [("x" * 200,)] * 2,
    )


def test_diagnostic_report_picks_up_rows_added_between_runs(
    spark, tmp_path, monkeypatch
):
    def append_event_on_sleep(seconds):
        add_rows(
            tmp_path,
            "app_events",
            [
                dict(
                    event_id=1,
                    origin="api",
                    severity="info",
                    processed=False,
                    created_at=START,
                )
            ],
        )

    add_rows(tmp_path, "app_events", [])
    monkeypatch.setattr(diagnosis, "sleep", append_event_on_sleep)
    report_df = diagnosis.diagnostic_report(
        spark,
        add_rows(tmp_path, "session_samples", []),
        str(tmp_path / "out"),
        60,
        runs=2,
    )
    assert_rows_equal(report_df.filter("findings > 0"), [("backlog", 1, 1, START)])
    assert stored(spark, tmp_path / "out" / "items").partitions == {"section=backlog"}


def test_vacuum_plan_applies_schema_filter_and_dead_tuple_threshold(spark, awkward):
    plan_rows = vacuum_plan(spark, awkward, schema="marts", min_dead_pct=50).collect()
    assert {row.schema_name for row in plan_rows} == {"marts"}
    assert {row.dead_pct for row in plan_rows if row.bloated} == {100.0}


def test_threshold_rule_rejects_unknown_comparison():
    with pytest.raises(ValueError, match="unknown comparison"):
        ThresholdRule("Odd", "warning", "up", "~", 0, 1)


def test_hardening_details_are_sorted_worst_result_first(spark, awkward, tmp_path):
    hardening_scorecard(spark, awkward, str(tmp_path))
    details = [
        row
        for path in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    keys = [
        (
            row["instance"],
            row["category"],
            ["FAIL", "WARN", "PASS"].index(row["result"]),
        )
        for row in details
    ]
    assert len(keys) == 40 * 18 and keys == sorted(keys)


def test_visible_orders_match_summary_counts_per_principal(spark, awkward, tmp_path):
    grants_path = str(tmp_path / "grants.parquet")
    pq.write_table(
        pa.table({"principal": ["auditor"] * 3, "region": ["Sur", "Sur", "norte"]}),
        grants_path,
    )
    order_counts = dict(
        row_policy_reads(spark, awkward, grants_path)
        .groupBy("principal")
        .sum("order_count")
        .collect()
    )
    assert set(order_counts) == {
        "admin",
        "auditor",
        "client:1",
        "client:2",
        "client:3",
        "client:-4",
    }
    for principal in (
        "admin",
        "auditor",
        "client:-4",
        "client:",
        "client:1 OR true",
        "agente_norte",
        "Admin",
    ):
        assert visible_orders(
            spark, awkward, principal, grants_path
        ).count() == order_counts.get(principal, 0)


def test_every_write_is_either_accepted_or_rejected(spark, awkward, tmp_path):
    rejected_df = row_policy_write_check(spark, awkward, str(tmp_path)).select(
        "change_id"
    )
    accepted_df = stored(spark, tmp_path / "accepted").read().select("change_id")
    changes = read_rows(awkward, "order_changes")
    write_ids = {
        (row["change_id"],)
        for row in changes
        if row["target_table"] == "shop_orders" and row["op"] in ("I", "U")
    }
    assert_rows_equal(accepted_df.union(rejected_df), write_ids)


def test_off_hours_access_records_count_and_verdict(spark, awkward, empty, tmp_path):
    for data_dir, verdict in ((awkward, "REVIEW"), (empty, "OK")):
        access_count = off_hours_access(spark, data_dir, str(tmp_path)).count()
        assert control_values(spark, tmp_path / "verdict") == {
            "accesses": str(access_count),
            "verdict": verdict,
        }


def test_role_tree_avoids_hash_join_on_memberships(spark, tmp_path):
    roles = [
        dict(role_name="staff", member_of=[]),
        dict(role_name="clerk", member_of=["staff"]),
    ]
    tree_df = role_tree(
        spark,
        add_rows(tmp_path, "instance_catalogs", [dict(instance="db", role_list=roles)]),
    )
    assert_rows_equal(
        tree_df,
        [("db", "staff", "staff", None, 0), ("db", "staff>clerk", "clerk", "staff", 1)],
    )

    members_df = read_table(spark, str(tmp_path), "instance_catalogs").selectExpr(
        "instance", "inline(role_list)"
    )
    edges_df = members_df.selectExpr(
        "instance", "role_name AS node", "explode(member_of) AS parent"
    )
    paths_df = walk_paths(
        edges_df.selectExpr("instance", "parent AS node"),
        edges_df,
        ["instance"],
        max_depth=3,
    )
    assert "HashJoin" not in physical_plan(paths_df)
