"""Tests for pagination, partitioning, search and maintenance of the orders table."""

from datetime import date, datetime, timedelta

import pytest
from fleetlake.plans.orders import paging
from fleetlake.plans.orders.layout import QuarterlyOrders
from fleetlake.plans.orders.reports import order_search
from fleetlake.plans.orders.upkeep import (
    order_housekeeping,
    order_status_update,
    order_upsert,
)
from fleetlake.sources.files import SharedPath
from fleetlake.sources.files import SharedPath
from fleetlake.sources.tables import literal_table
from tests.awkward import START
from tests.support import add_rows, assert_rows_equal, physical_plan, read_rows, stored


def test_offset_and_cursor_pagination_match_when_tied_timestamps_span_pages(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(paging, "MAX_SKIPPED_ROWS", 50)
    cursor, all_rows = {}, []
    for page in sorted(
        paging.order_page_cursors(spark, awkward, page_size=50).collect()
    ):
        rows = paging.order_page_by_cursor(
            spark, awkward, page_size=50, **cursor
        ).collect()
        assert (
            rows
            == paging.order_page_by_offset(
                spark, awkward, page.page_no, page_size=50
            ).collect()
        )
        assert (len(rows), rows[0].order_id) == (page.order_count, page.first_order_id)
        cursor = {
            "last_created_at": page.last_created_at,
            "last_order_id": page.last_order_id,
        }
        all_rows += rows
    assert sorted(row.order_id for row in all_rows) == list(range(1, 131))
    with pytest.raises(ValueError, match="both"):
        paging.order_page_by_cursor(spark, awkward, last_order_id=5)


def test_materialized_listing_pages_match_source_table_and_push_down_filters(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(paging, "HORIZON_ROWS", 20)
    paging.order_listing(spark, awkward, str(tmp_path))
    sorted_orders = paging.order_page_by_offset(spark, awkward, page_size=200).collect()
    for offset in (1, 19, 20, 21, 75, 120):
        cursor = (
            sorted_orders[offset - 1].created_at,
            sorted_orders[offset - 1].order_id,
        )
        page_df = paging.order_page_by_cursor(
            spark, "unused", *cursor, listing_dir=str(tmp_path)
        )
        assert page_df.collect() == sorted_orders[offset : offset + 20]
        assert "GreaterThanOrEqual(horizon," in physical_plan(page_df)
    page_df = paging.order_page_by_offset(
        spark, "unused", page_no=4, listing_dir=str(tmp_path)
    )
    assert page_df.collect() == sorted_orders[60:80]
    assert "GreaterThanOrEqual(row_no,61), LessThanOrEqual(row_no,80)" in physical_plan(
        page_df
    )


def test_quarter_read_and_overwrite_skip_other_partitions(spark, tmp_path):
    q2_start = datetime(2024, 4, 1)
    epsilon = timedelta(microseconds=1)
    orders_df = literal_table(
        spark,
        [(1, q2_start - epsilon), (2, q2_start), (3, datetime(2024, 7, 1))],
        "order_id int, created_at timestamp_ntz",
    )
    layout = QuarterlyOrders(SharedPath(spark, str(tmp_path)))
    layout.store(orders_df)
    layout.rewrite_quarter(
        orders_df.selectExpr("-order_id AS order_id", "created_at"), 2024, 2
    )
    assert_rows_equal(layout.table.read().select("order_id"), [(1,), (-2,), (3,)])

    # Corrupt the other quarters so the read succeeds only if their partitions are pruned.
    for path in tmp_path.rglob("order_quarter=[13]/*.parquet"):
        path.write_bytes(b"not parquet any more")
    assert_rows_equal(
        layout.between(q2_start, datetime(2024, 7, 1)).select("order_id"), [(-2,)]
    )


def test_search_prevents_sql_injection_and_pushes_down_date_filter(spark, tmp_path):
    orders = [
        dict(
            order_id=1,
            status="a' OR '1'='1",
            created_at=datetime(2025, 3, 1),
            payment='{"n": 5.0, "ok": true}',
        ),
        dict(
            order_id=2,
            status="b",
            created_at=datetime(2025, 3, 1, 23, 59, 59, 999999),
            payment='{"n": "5", "ok": true}',
        ),
        dict(order_id=3, status="b", created_at=datetime(2025, 3, 2), payment=None),
    ]
    data_dir = add_rows(tmp_path, "shop_orders", orders)

    def find_order_ids(status=None, payment_has="{}", **filters):
        return order_search(spark, data_dir, status, payment_has, **filters).select(
            "order_id"
        )

    assert_rows_equal(find_order_ids(status="a' OR '1'='1"), [(1,)])
    assert_rows_equal(find_order_ids(payment_has='{"ok": true, "n": 5}'), [(1,)])
    assert_rows_equal(find_order_ids(day=date(2025, 3, 1)), [(1,), (2,)])
    assert "GreaterThanOrEqual(created_at,2025-03-01" in physical_plan(
        find_order_ids(day=date(2025, 3, 1))
    )


def test_upsert_is_idempotent_for_orders_and_logs(spark, awkward, tmp_path):
    first_run_rows = order_upsert(spark, awkward, str(tmp_path)).collect()
    assert_rows_equal(order_upsert(spark, awkward, str(tmp_path)), first_run_rows)
    updated_ids = [
        (row.order_id,) for row in first_run_rows if row.outcome == "updated"
    ]
    assert_rows_equal(
        stored(spark, tmp_path / "access_log").read().select("order_id"), updated_ids
    )
    quarantined_rows = stored(spark, tmp_path / "quarantine").read().collect()
    assert len({row.change_id for row in quarantined_rows}) == len(quarantined_rows)
    assert {row.reject_reason for row in quarantined_rows} == {
        "status",
        "order_id",
        "customer_id",
        "total",
    }


def test_status_update_changes_only_status_of_applied_orders(spark, awkward, tmp_path):
    applied_statuses = dict(
        order_status_update(spark, awkward, str(tmp_path))
        .filter("outcome = 'applied'")["order_id", "status"]
        .collect()
    )
    expected = [
        (o["order_id"], applied_statuses.get(o["order_id"], o["status"]), o["total"])
        for o in read_rows(awkward, "shop_orders")
    ]
    assert applied_statuses
    assert_rows_equal(
        stored(spark, tmp_path / "orders").read().select("order_id", "status", "total"),
        expected,
    )


def test_housekeeping_processes_oldest_orders_first(spark, tmp_path):
    status_and_age_by_id = {
        1: ("enviado", 0),
        2: ("pendiente", 90),
        3: ("pendiente", 91),
        4: ("pendiente", 200),
        5: ("pendiente", 91),
        6: ("cancelado", 366),
    }
    orders = [
        dict(
            order_id=order_id,
            status=status,
            created_at=START - timedelta(days=age_days),
        )
        for order_id, (status, age_days) in status_and_age_by_id.items()
    ]
    order_housekeeping(
        spark,
        add_rows(tmp_path, "shop_orders", orders),
        str(tmp_path / "out"),
        batch_size=2,
    )
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "orders")
        .read()
        .select("order_id", "status", "batch_no"),
        [
            (1, "enviado", None),
            (2, "pendiente", None),
            (3, "procesado", 1),
            (4, "procesado", 1),
            (5, "procesado", 2),
        ],
    )
    assert_rows_equal(
        stored(spark, tmp_path / "out" / "outcome_counts").read(),
        [("kept", 2), ("processed", 3), ("purged", 1)],
    )
