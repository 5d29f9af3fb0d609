"""Test percentile rollups from stored sketches, SQL functions, and upserts into range-partitioned tables."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geometry import distance_km
from fleetlake.operators import upserts
from fleetlake.operators.upserts import UpsertTable
from fleetlake.plans.logs.app_corrections import app_log_corrections
from fleetlake.plans.logs.latency_rollup import (
    PERCENTILES,
    latency_between,
    latency_range_rollup,
)
from fleetlake.plans.orders.upkeep import order_status_update, order_upsert
from fleetlake.plans.routines.definitions import register_functions
from fleetlake.plans.search.loading import embedding_refresh
from fleetlake.session import clone_session
from fleetlake.sources.files import SharedPath
from fleetlake.sources.tables import literal_table
from tests.examples import at, rows
from tests.support import add_rows, assert_rows_equal, physical_plan, stored


def requests(day: date, latencies: list[int]) -> list[dict]:
    end_of_day = datetime(day.year, day.month, day.day, 23, 59, 59)
    return [
        dict(endpoint="/a", logged_at=end_of_day, response_ms=latency)
        for latency in latencies
    ]


def assert_rank_error_within_one_percent(row, latencies: list[int]) -> None:
    sorted_latencies = sorted(latencies)
    count = len(latencies)
    assert (row.requests, row.avg_ms) == (count, pytest.approx(sum(latencies) / count))
    for name, quantile in PERCENTILES.items():
        min_rank = max(math.floor((quantile - 0.01) * count), 1)
        max_rank = min(math.ceil((quantile + 0.01) * count), count)
        assert (
            sorted_latencies[min_rank - 1]
            <= row[name]
            <= sorted_latencies[max_rank - 1]
        )


def test_weekly_and_monthly_rollups_merge_compact_sketches_of_skewed_daily_volumes(
    spark, tmp_path
):
    rng = random.Random(0)
    counts = [1, 90_000, 3, 700, 20_000, 2, 5_000, 1]
    daily_counts = {
        date(2025, 3, 27) + timedelta(days=offset): count
        for offset, count in enumerate(counts)
    }
    latencies = {
        day: [int(rng.lognormvariate(day.day % 5 + 6, 1)) for _ in range(count)]
        for day, count in daily_counts.items()
    }
    incomplete_rows = rows(
        "endpoint logged_at response_ms",
        (None, at(0), 1),
        ("/a", None, 1),
        ("/a", at(0), None),
    )
    data_dir = add_rows(
        tmp_path,
        "app_logs",
        [row for day in daily_counts for row in requests(day, latencies[day])]
        + incomplete_rows,
    )

    days_by_period = defaultdict(list)
    for day in daily_counts:
        days_by_period["week", day - timedelta(days=day.weekday())].append(day)
        days_by_period["month", day.replace(day=1)].append(day)
    report = latency_range_rollup(spark, data_dir, str(tmp_path / "out")).collect()
    assert {row[1:3]: row.days for row in report} == {
        period: len(days) for period, days in days_by_period.items()
    }
    for row in report:
        assert_rank_error_within_one_percent(
            row,
            [latency for day in days_by_period[row[1:3]] for latency in latencies[day]],
        )
    (range_stats,) = latency_between(
        spark, "unused", str(tmp_path / "out"), date(2025, 3, 30), date(2025, 3, 31)
    ).collect()
    assert_rank_error_within_one_percent(
        range_stats, latencies[date(2025, 3, 30)] + latencies[date(2025, 3, 31)]
    )
    assert (
        stored(spark, tmp_path / "out" / "summaries")
        .read()
        .agg(F.max(F.length("sketch")))
        .first()[0]
        < 21_000
    )


def test_adding_or_reloading_a_day_does_not_rewrite_other_partitions(spark, tmp_path):
    def run_rollup(batch_name, records, *days):
        data_dir = add_rows(tmp_path / batch_name, "app_logs", records)
        report_df = latency_range_rollup(spark, data_dir, str(tmp_path / "out"), days)
        return report_df.filter("period = 'month'").first(), set(
            stored(spark, tmp_path / "out" / "summaries").folders
        )

    day1, day2, day3 = (date(2025, 3, day) for day in (3, 4, 5))
    _, initial_dirs = run_rollup("a", requests(day1, [1, 3]) + requests(day2, [5, 7]))
    monthly_stats, dirs_after_append = run_rollup(
        "b", requests(day2, [7, 5]) + requests(day3, [9])
    )
    assert initial_dirs < dirs_after_append and monthly_stats[3:7] == (3, 5, 5.0, 5.0)
    monthly_stats, dirs_after_reload = run_rollup(
        "c", requests(day1, [99]) + requests(day2, [4, 8]), day2, day3
    )
    assert len(dirs_after_append & dirs_after_reload) == 1 and monthly_stats[3:7] == (
        2,
        4,
        4.0,
        3.0,
    )


def test_sql_functions_enforce_row_level_security_and_prevent_injection(
    spark, tmp_path
):
    north = '{"region": "Norte"}'
    east = '{"region": "Este"}'
    orders = [
        (1, 7, "pendiente", north),
        (2, 7, "cancelado", east),
        (3, 8, "x'y", None),
    ]
    add_rows(
        tmp_path, "shop_orders", rows("order_id customer_id status payment", *orders)
    )
    tables = [
        ("public", 'a"b', 800, 200),
        ("public", "c", 900, 101),
        ("sales", "d", 0, 500),
    ]
    catalog_row = dict(
        instance="db",
        relation_list=rows("schema_name relation_name live_rows dead_rows", *tables),
    )
    session = clone_session(spark)
    register_functions(session, add_rows(tmp_path, "instance_catalogs", [catalog_row]))

    # The last principal simulates a SQL injection attempt.
    principals = [
        "admin",
        "client:7",
        "agente_norte",
        "agente_sur",
        None,
        "x' OR '1'='1",
    ]
    visibility_query = (
        "SELECT who, order_id FROM {asking}, LATERAL orders_visible_to(who)"
    )
    expected = [
        ("admin", 1),
        ("admin", 2),
        ("admin", 3),
        ("client:7", 1),
        ("client:7", 2),
        ("agente_norte", 1),
    ]
    assert_rows_equal(
        session.sql(
            visibility_query,
            asking=literal_table(session, zip(principals), "who string"),
        ),
        expected,
    )
    status_query = "SELECT order_id FROM orders_in_status('admin', :status)"
    assert_rows_equal(session.sql(status_query, args={"status": principals[-1]}), [])
    quoted_status_df = session.sql(status_query, args={"status": "x'y"})
    assert_rows_equal(quoted_status_df, [(3,)])
    assert "EqualTo(status,x'y)" in physical_plan(quoted_status_df)

    assert_rows_equal(
        session.sql("SELECT statement FROM bloated_tables()"),
        [('VACUUM ANALYZE "public"."a""b"',)],
    )
    assert_rows_equal(
        session.sql("SELECT dead_pct FROM bloated_tables(min_dead_pct => 10)"),
        [(20.0,), (10.1,)],
    )
    coords_df = session.sql("SELECT -3.7D AS a, 40.4D AS b, 2.17D AS c, 41.38D AS d")
    sql_distance, python_distance = coords_df.select(
        F.expr("distance_km(a, b, c, d)"), distance_km(*"abcd")
    ).first()
    assert sql_distance == pytest.approx(
        python_distance
    ) and not spark.catalog.functionExists("orders_visible_to")


def make_order_change(order_id: int) -> dict:
    change = dict(
        change_id=1,
        node="n1",
        target_table="shop_orders",
        op="U",
        order_id=order_id,
        commit_ts=at(0),
    )
    return change | dict(new_customer_id=1, new_status="enviado", new_total=Decimal(1))


ORDERS = (
    "shop_orders",
    [dict(order_id=key) for key in range(40)],
    "order_changes",
    make_order_change(17),
)
RECORDS = [dict(log_id=key) for key in range(40)]
CORRECTION = dict(
    request_id=1,
    log_id=17,
    field_name="message",
    new_value="mended",
    requested_at=at(0),
)
DOCUMENTS = [dict(record_id=key, kind="document", code=str(key)) for key in range(41)]


@pytest.mark.parametrize(
    ("job", "result", "table", "first_rows", "later_table", "later_row"),
    [
        (order_upsert, "upsert", *ORDERS),
        (order_status_update, "orders", *ORDERS),
        (
            app_log_corrections,
            "records",
            "app_logs",
            RECORDS,
            "log_corrections",
            CORRECTION,
        ),
        (
            embedding_refresh,
            "documents",
            "vector_records",
            DOCUMENTS[:40],
            "vector_records",
            DOCUMENTS[40],
        ),
    ],
)
def test_single_change_rewrites_one_partition_and_rerun_is_a_noop(
    spark,
    tmp_path_factory,
    side_by_side,
    request,
    job,
    result,
    table,
    first_rows,
    later_table,
    later_row,
):
    def check(job, result, table, first_rows, later_table, later_row):
        base_dir = tmp_path_factory.mktemp(result)
        versions = []
        add_rows(base_dir, table, first_rows)
        for new_rows in ([], [later_row], []):
            job(spark, add_rows(base_dir, later_table, new_rows), str(base_dir / "out"))
            versions.append(set(stored(spark, base_dir / "out" / result).folders))
        before, after, after_rerun = versions
        assert (
            len(before) == 4
            and len(before - after) == len(after - before) == 1
            and after_rerun == after
        )

    side_by_side(request, check)


def test_oversized_range_partition_with_sparse_ids_is_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "ROWS_PER_RANGE", 20)
    table = UpsertTable(SharedPath(spark, str(tmp_path)), "key")
    for count in (100, 200):
        keys_df = spark.range(count).selectExpr("(id - 30) * 40000000000000001 AS key")
        table.save(table.with_unseen(keys_df))
    assert_rows_equal(table.read(), keys_df.collect())
    assert (
        max(
            size for _, size in table.table.read().groupBy("first_id").count().collect()
        )
        <= 25
    )
