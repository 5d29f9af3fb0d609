"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from fleetlake.catalog import all_jobs, has_plain_sql
from tests.support import assert_matches_sql, physical_plan

JOBS = all_jobs()

# Jobs that inspect their input before building a query plan, or must return rows even for empty input.
SENSITIVE_TO_EMPTY_INPUT = (
    "alert_notifications_stream",
    "app_log_csv_export",
    "app_log_retention",
    "app_log_stats",
    "centroid_similarity",
    "diagnostic_report",
    "migration_cutover",
    "migration_validation",
    "nearest_pois",
    "order_page_cursors",
    "point_in_time_restore",
    "pois_in_zones",
    "rag_context",
    "retail_database_load",
    "role_tree",
    "session_monitor_stream",
    "threshold_alerts_stream",
    "user_sessions_stream",
    "vehicle_geofence_stream",
)
STATEFUL_STREAMS = (
    "alert_group_updates_stream",
    "alert_transitions_stream",
    "rate_transitions_stream",
)
EMPTY_INPUT_ROW_COUNTS = {
    "app_log_column_profile": 11,
    "similarity_histogram": 5,
    "similarity_summary": 1,
    "snapshot_backup": 3,
}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", list(filter(has_plain_sql, JOBS)))
def test_job_matches_reference_sql(
    spark, checksummed, sample, awkward, side_by_side, request, name, tables
):
    def check(name, tables):
        data_dir = {"sample": sample, "awkward": awkward}[tables]
        result_df = JOBS[name](
            checksummed if name in STATEFUL_STREAMS else spark, data_dir
        )
        assert_matches_sql(result_df, name, data_dir)
        plan = physical_plan(result_df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

    side_by_side(request, check)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_job_matches_reference_sql_on_empty_tables(
    spark, empty, side_by_side, request, name
):
    side_by_side(
        request, lambda name: assert_matches_sql(JOBS[name](spark, empty), name, empty)
    )


@pytest.mark.parametrize(
    "name",
    [
        "blocking_pairs",
        "endpoint_latency",
        "error_rate_by_origin",
        "event_summary",
        "long_running_queries",
        "recent_order_details",
    ],
)
def test_dashboard_job_publishes_a_view(spark, awkward, name):
    result_df = JOBS[name](spark, awkward)
    assert spark.table(name).sameSemantics(result_df)
