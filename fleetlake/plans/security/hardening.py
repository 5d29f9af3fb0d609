"""Security hardening checklist. Each control is a predicate on an instance's inventory row and needs no shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    first_matching_label,
    map_value,
    select_struct_fields,
    percent,
    make_struct,
    explode_records,
)
from fleetlake.plans.maintenance.readiness import with_settings
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder


class Control(NamedTuple):
    """A check that yields PASS if `passes_if` is true, else WARN if `warns_if` is true, else `otherwise`.

    Both are SQL predicates, and null counts as false. They may reference inventory columns, the `settings` map and
    the names in `_CONDITION_ALIASES`.
    """

    name: str
    category: str
    otherwise: str
    passes_if: str
    warns_if: str = "false"


_CONDITION_ALIASES = {
    "roles": "coalesce(role_list, array())",
    "logins": "filter(coalesce(role_list, array()), r -> r.can_login AND r.role_name != 'dbadmin')",
    "orders": "get(filter(tables, t -> t.schema_name = 'raw' AND t.relation_name = 'pedidos'), 0)",
    "definers": "filter(coalesce(routine_list, array()), f -> f.is_definer AND f.schema_name IN ('raw', 'marts'))",
}

SETTING_CONTROLS = (
    Control(
        "password_encryption",
        "authentication",
        "FAIL",
        "settings['password_encryption'] = 'scram-sha-256'",
    ),
    Control(
        "no_md5",
        "authentication",
        "WARN",
        "exists(roles, r -> startswith(r.hash_prefix, 'md5')) IS NOT TRUE",
    ),
    Control("ssl", "authentication", "FAIL", "settings['ssl'] = 'on'"),
    Control(
        "tls_version",
        "authentication",
        "FAIL",
        "settings['ssl_min_protocol_version'] IN ('TLSv1.2', 'TLSv1.3')",
    ),
    Control(
        "idle_timeout",
        "authentication",
        "WARN",
        r"settings['idle_in_transaction_session_timeout'] RLIKE r'^0*[1-9]\d*\z'",
    ),
    Control(
        "audit_installed", "audit", "FAIL", "array_contains(extension_list, 'pgaudit')"
    ),
    Control(
        "audit_scope",
        "audit",
        "WARN",
        "settings['pgaudit.log'] LIKE ALL ('%write%', '%ddl%')",
    ),
    Control(
        "audit_parameters", "audit", "WARN", "settings['pgaudit.log_parameter'] = 'on'"
    ),
    Control("log_connections", "audit", "WARN", "settings['log_connections'] = 'on'"),
)

ACCESS_CONTROLS = (
    Control("no_superusers", "roles", "FAIL", "NOT exists(logins, r -> r.is_super)"),
    Control(
        "public_create",
        "roles",
        "FAIL",
        "array_size(filter(public_acl, entry -> entry RLIKE '^=[^/]*C')) = 0",
        warns_if="public_acl IS NULL",
    ),
    Control(
        "expiry",
        "roles",
        "WARN",
        "forall(logins, r -> r.role_name = 'replicator' OR r.valid_until IS NOT NULL)",
    ),
    Control(
        "search_path",
        "roles",
        "WARN",
        """size(filter(roles, r ->
            NOT startswith(r.role_name, 'pg_') AND exists(r.config, entry -> contains(entry, 'search_path')))) >= 2""",
    ),
    Control(
        "connection_limits",
        "roles",
        "WARN",
        "size(filter(logins, r -> r.conn_limit > 0)) >= 3",
    ),
    Control("rls_enabled", "rls", "FAIL", "orders.rls_on"),
    Control("rls_forced", "rls", "WARN", "orders.rls_forced"),
    Control("rls_policies", "rls", "WARN", "orders.policy_count >= 3"),
    Control(
        "definer_path",
        "rls",
        "WARN",
        "forall(definers, f -> exists(f.config, e -> startswith(e, 'search_path=')))",
    ),
)


def check_controls(catalogs: DataFrame, controls: Sequence[Control]) -> DataFrame:
    """Evaluate the controls, returning one row per instance and control with its `category` and `result`."""
    results = [
        make_struct(
            control=control.name,
            category=control.category,
            result=first_matching_label(
                {"PASS": F.expr(control.passes_if), "WARN": F.expr(control.warns_if)},
                control.otherwise,
            ),
        )
        for control in controls
    ]
    alias_columns = {
        name: F.expr(sql_expr) for name, sql_expr in _CONDITION_ALIASES.items()
    }
    tables = select_struct_fields(
        "relation_list",
        "schema_name",
        "relation_name",
        "rls_on",
        "rls_forced",
        "policy_count",
    )
    inventories = (
        with_settings(catalogs).withColumn("tables", tables).withColumns(alias_columns)
    )
    return inventories.select("instance", explode_records(*results))


@job
def hardening_setting_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every instance against the nine authentication and audit controls."""
    return check_controls(
        read_table(spark, data_dir, "instance_catalogs"), SETTING_CONTROLS
    )


@job
def hardening_access_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every instance against the nine role and row-level security controls."""
    return check_controls(
        read_table(spark, data_dir, "instance_catalogs"), ACCESS_CONTROLS
    )


@job
def hardening_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate all hardening controls and score each instance, per category and overall.

    Per-control results are written to the `results` table, most severe first within each instance and category.
    """
    results = check_controls(
        read_table(spark, data_dir, "instance_catalogs"),
        SETTING_CONTROLS + ACCESS_CONTROLS,
    )
    results_table = StoredTable(
        output_folder(spark, out_dir, "hardening") / "results",
        sort_by=["instance", "category", "urgency", "control"],
    )
    results_table.replace(
        results.withColumn(
            "urgency", map_value("result", {"FAIL": 1, "WARN": 2, "PASS": 3})
        )
    )
    return (
        results_table.read()
        .withColumn("category", F.explode(F.array("category", F.lit("all"))))
        .groupBy("instance", "category")
        .agg(
            F.expr("count_if(result = 'PASS') AS passed"),
            F.expr("count_if(result = 'WARN') AS warned"),
            F.expr("count_if(result = 'FAIL') AS failed"),
            F.count("*").alias("controls"),
        )
        .withColumn("score_pct", percent("passed", "controls"))
        .withColumn(
            "verdict",
            first_matching_label(
                {"REVISAR": F.col("failed") > 0, "MEJORAR": F.col("warned") > 0}, "OK"
            ),
        )
    )
