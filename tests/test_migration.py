"""Test the output of migration, backup and recovery jobs, including reruns, interruptions and injected faults."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from fleetlake.functions.times import utc_now
from fleetlake.plans.migration import retail
from fleetlake.plans.migration.backup import BackupSet, snapshot_backup
from fleetlake.plans.migration.cutover import Cutover, migration_cutover
from fleetlake.plans.migration.inventory import rows_as_json
from fleetlake.plans.replication.conflicts import replication_conflict_log
from fleetlake.plans.replication.history import order_audit_trail, point_in_time_restore
from fleetlake.sources.files import SharedPath
from fleetlake.sources.tables import read_table
from tests.awkward import START
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    control_values,
    physical_plan,
    read_rows,
    stored,
)


def replay_sequentially(data_dir, cutoff):
    """Return the rows of the order tables after sequentially applying all changes committed before `cutoff`."""
    tables = {
        "shop_orders": {
            o["order_id"]: (o["customer_id"], o["status"], o["total"], None)
            for o in read_rows(data_dir, "shop_orders")
        }
    }
    for change in sorted(
        read_rows(data_dir, "order_changes"),
        key=lambda c: (c["commit_ts"], c["node"], c["change_id"]),
    ):
        rows, key = tables.setdefault(change["target_table"], {}), change["order_id"]
        if change["commit_ts"] >= cutoff:
            break
        if change["op"] == "T":
            rows.clear()
        elif change["op"] == "D":
            rows.pop(key, None)
        elif change["op"] in ("I", "U") and key is not None:
            rows[key] = (
                change["new_customer_id"],
                change["new_status"],
                change["new_total"],
                change["change_id"],
            )
    return [
        (table, key, *row)
        for table, rows in tables.items()
        for key, row in rows.items()
    ]


def test_rows_as_json_round_trips(spark, awkward):
    exported = [
        json.loads(row.row_json, parse_float=Decimal)
        for row in rows_as_json(spark, awkward, ["shop_orders"]).collect()
    ]
    expected = [
        {**row, "created_at": row["created_at"].isoformat(timespec="microseconds")}
        for row in read_rows(awkward, "shop_orders")
    ]
    assert {row["order_id"]: row for row in exported} == {
        row["order_id"]: row for row in expected
    }


def test_cutover_dry_run_returns_same_report_without_writing(spark, awkward, tmp_path):
    assert_matches_sql(
        migration_cutover(spark, awkward, str(tmp_path), dry_run=True),
        "migration_cutover",
        awkward,
    )
    assert not list(tmp_path.iterdir())


def test_interrupted_cutover_resumes_at_incomplete_stage(
    spark, awkward, tmp_path, monkeypatch
):
    original_advance = Cutover.advance
    started_stages = []

    def interrupt_first_sync(cutover, target, stage):
        started_stages.append(stage)
        if started_stages == ["extract", "copied", "synced"]:
            raise KeyboardInterrupt
        return original_advance(cutover, target, stage)

    monkeypatch.setattr(Cutover, "advance", interrupt_first_sync)
    with pytest.raises(KeyboardInterrupt):
        migration_cutover(spark, awkward, str(tmp_path))
    assert control_values(spark, tmp_path / "control")["state"] == "copied"
    assert_matches_sql(
        migration_cutover(spark, awkward, str(tmp_path)), "migration_cutover", awkward
    )
    assert started_stages[3:] == ["synced"]
    assert control_values(spark, tmp_path / "control")["state"] == "switched"


def test_cutover_rolls_back_on_data_loss(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Cutover, "advance", lambda cutover, target, stage: cutover.extract.limit(3)
    )
    assert not any(
        row.matches_source
        for row in migration_cutover(spark, sample, str(tmp_path)).collect()
    )
    control = control_values(spark, tmp_path / "control")
    assert (control["state"], control["serving"]) == ("rolled_back", "source")
    assert (
        json.loads(control["synced"])["order_count"]
        == 3
        < json.loads(control["source"])["order_count"]
    )


def test_backup_passes_verification_and_deletes_only_complete_expired_backups(
    spark, awkward, tmp_path
):
    backups = BackupSet(SharedPath(spark, str(tmp_path)))
    expired, recent = (
        backups.take({}, utc_now() - timedelta(days=days)) for days in (8, 6)
    )
    (tmp_path / "29990101_000000_000000" / "shop_orders").mkdir(parents=True)

    (dry_run_row,) = snapshot_backup(
        spark, awkward, str(tmp_path), tables=["shop_orders"], dry_run=True
    ).collect()
    assert [folder.name for folder in backups.backups()] == [expired.name, recent.name]

    report = snapshot_backup(spark, awkward, str(tmp_path)).collect()
    assert [(row.restored_rows, row.result) for row in report] == [
        (len(read_rows(awkward, row.table_name)), "PASS") for row in report
    ]
    assert report[0].checksum == report[0].restored_checksum == dry_run_row.checksum
    assert len(backups.backups()) == 2 and backups.backups()[0].name == recent.name


def test_corrupt_and_missing_backup_files_fail_verification(spark, tmp_path):
    backups = BackupSet(SharedPath(spark, str(tmp_path)))
    backup_dir = (
        tmp_path
        / backups.take(
            dict.fromkeys(
                ("sound", "damaged", "short"), spark.range(10, numPartitions=2)
            ),
            utc_now(),
        ).name
    )
    # Deliberately corrupt one file and delete another.
    next((backup_dir / "damaged").glob("*.parquet")).write_bytes(
        b"not parquet any more"
    )
    next((backup_dir / "short").glob("*.parquet")).unlink()
    report = snapshot_backup(
        spark, "no sources needed", str(tmp_path), verify_only=True
    ).collect()
    results = {row.table_name: (row.restored_rows, row.result) for row in report}
    assert results == {
        "sound": (10, "PASS"),
        "damaged": (None, "FAIL"),
        "short": (5, "FAIL"),
    }


def test_point_in_time_restore_is_independent_of_base_snapshot(
    spark, awkward, tmp_path
):
    def restore_and_verify(hours, **options):
        recovery_time = START + timedelta(hours=hours)
        restored_df = point_in_time_restore(
            spark, awkward, str(tmp_path), recovery_time, **options
        )
        assert_rows_equal(restored_df, replay_sequentially(awkward, recovery_time))

    restore_and_verify(12, snapshot_at=START + timedelta(hours=3))
    snapshot_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "snapshots").rglob("*")
    }
    restore_and_verify(1)
    restore_and_verify(26)
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "snapshots").rglob("*")
    } == snapshot_mtimes


def test_audit_trail_is_idempotent(spark, awkward, tmp_path):
    order_audit_trail(spark, awkward, str(tmp_path))
    assert_matches_sql(
        order_audit_trail(spark, awkward, str(tmp_path)), "order_audit_trail", awkward
    )


def test_resolution_log_stores_local_and_remote_rows_as_json(spark, awkward, tmp_path):
    replication_conflict_log(spark, awkward, str(tmp_path))
    resolutions = stored(spark, tmp_path / "resolutions").read().collect()
    assert {row.conflict_type for row in resolutions if row.local_json is None} == {
        "update_missing",
        "delete_missing",
    }
    assert all(
        json.loads(row.remote_json)["status"] == row.remote_status
        for row in resolutions
    )
    assert all(
        json.loads(row.local_json)["status"] == row.local_status
        for row in resolutions
        if row.local_json
    )


def test_foreign_key_validation_avoids_shuffle_when_parent_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetlake.operators.joins.MAX_BROADCAST_BYTES", 1000)
    customers_df = spark.range(100).selectExpr(
        "id AS c_custkey", "if(id = 7, 'bad_value', 'loaded') AS outcome"
    )
    keys = [*range(101), 7, None]
    rows = [
        dict(o_orderkey=i, o_custkey=key, o_orderstatus="O", o_totalprice=1.0)
        for i, key in enumerate(keys)
    ]
    orders_df = read_table(spark, add_rows(tmp_path, "orders", rows), "orders")
    validated_df = retail.with_load_outcome(
        orders_df, retail.SHOP_TABLES[2], {"customer": customers_df}
    )
    assert "hashpartitioning" not in physical_plan(validated_df)
    reject_reasons = {7: "parent_rejected", 100: "no_parent", None: "no_parent"}
    assert_rows_equal(
        validated_df["o_orderkey", "outcome"],
        enumerate(reject_reasons.get(key, "loaded") for key in keys),
    )
