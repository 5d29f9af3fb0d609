"""Check physical plans for column pruning, predicate pushdown and efficient joins."""

import re

import pytest

from fleetlake.catalog import all_jobs
from tests.support import physical_plan


def scan_details(spark, data_dir: str, job_name: str, plan_field: str) -> str:
    """Return all lines for the given field, such as ReadSchema, from a job's physical plan."""
    result_df = all_jobs()[job_name](spark, data_dir)
    return "\n".join(
        re.findall(rf"^{plan_field}: .*", physical_plan(result_df), re.MULTILINE)
    )


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("vacuum_plan", "index_list"),
        ("storage_ranking", "column_list"),
        ("hardening_access_checks", "column_list"),
        ("migration_schema_compare", "index_list"),
        ("error_rate_by_origin", "payload"),
        ("wait_profile", "query_text"),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(spark, sample, name, unneeded):
    read_schemas = scan_details(spark, sample, name, "ReadSchema")
    assert read_schemas and unneeded not in read_schemas


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("cache_hit_rate_ratio", "In(metric"),
        ("audit_access_by_hour", "StringContains(line_text,AUDIT: )"),
        ("pois_within_radius", "EqualTo(layer,poi)"),
    ],
)
def test_filters_are_pushed_down_to_parquet(spark, sample, name, condition):
    assert condition in scan_details(spark, sample, name, "PushedFilters")


@pytest.mark.parametrize("name", ["recent_order_details", "migration_row_diff"])
def test_broadcast_semi_join_filters_large_table_before_shuffle(spark, sample, name):
    assert "BroadcastHashJoin LeftSemi" in physical_plan(
        all_jobs()[name](spark, sample)
    )


def test_convergence_gate_avoids_date_range_join(spark, sample):
    assert "until" not in scan_details(
        spark, sample, "node_convergence_gate", "Join condition"
    )
