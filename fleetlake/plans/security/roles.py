"""Reports on login credentials, role membership and table privileges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import first_matching_label
from fleetlake.functions.text import join_distinct_names
from fleetlake.functions.times import DAY, interval
from fleetlake.operators.paths import walk_paths
from fleetlake.sources.tables import read_table

BUILT_IN_SUPERUSER = "dbadmin"


def _read_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instance_catalogs").select(
        "instance", "captured_at", F.inline("role_list")
    )


@job
def role_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the role hierarchy into one row per path from a root role, excluding built-in roles."""
    roles = (
        _read_roles(spark, data_dir)
        .filter("NOT startswith(role_name, 'pg_')")
        .withColumnRenamed("role_name", "node")
    )
    roots = roles.filter("coalesce(array_size(member_of), 0) = 0").select(
        "instance", "node"
    )
    edges = roles.selectExpr(
        "instance", "node", "explode(array_distinct(member_of)) AS parent"
    )
    return walk_paths(roots, edges, ["instance"]).selectExpr(
        "instance",
        "array_join(path, '>') AS chain",
        "node AS role_name",
        "get(path, depth - 1) AS parent_name",
        "depth",
    )


def table_grants(catalogs: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Return table grants in `schemas`, excluding incomplete grants and grants to the built-in superuser.

    `instance_exposed` is true if the instance grants any of them to PUBLIC.
    """
    filtered_grants = F.filter(
        "grant_list",
        lambda grant: grant.schema_name.isin(*schemas)
        & (grant.grantee != BUILT_IN_SUPERUSER)
        & grant.relation_name.isNotNull()
        & grant.privilege.isNotNull(),
    )
    return catalogs.withColumn("grants", filtered_grants).selectExpr(
        "instance",
        "array_contains(grants.grantee, 'PUBLIC') AS instance_exposed",
        "inline(grants)",
    )


@job
def privilege_matrix(
    spark: SparkSession, data_dir: str, schemas: Sequence[str] = ("raw", "marts")
) -> DataFrame:
    """List directly granted privileges per grantee and table in the sensitive schemas, flagging grants to PUBLIC."""
    group_keys = ["instance", "grantee", "schema_name", "relation_name"]
    return (
        table_grants(read_table(spark, data_dir, "instance_catalogs"), schemas)
        .groupBy(*group_keys)
        .agg(
            join_distinct_names("privilege").alias("privilege_list"),
            F.expr("grantee = 'PUBLIC' AS is_public"),
            F.bool_or("instance_exposed").alias("instance_exposed"),
        )
    )


@job
def credential_status(
    spark: SparkSession, data_dir: str, notice_days: int = 30
) -> DataFrame:
    """Report the password hash type, expiry status and session settings of each login role."""
    prefix = F.col("hash_prefix")
    valid_until = F.col("valid_until")
    captured_at = F.col("captured_at")
    hash_types = {
        "none": prefix.isNull(),
        "md5": prefix.startswith("md5"),
        "scram": prefix.startswith("SCRAM-SHA"),
    }
    expiry_statuses = {
        "never": valid_until.isNull(),
        "expired": valid_until < captured_at,
        "soon": valid_until < captured_at + interval(notice_days * DAY),
    }
    search_path = F.get(
        F.filter("config", lambda entry: entry.startswith("search_path=")), 0
    )
    limits = F.filter(
        "config", lambda entry: entry.contains("timeout") | entry.contains("parallel")
    )
    return (
        _read_roles(spark, data_dir)
        .filter("can_login")
        .select(
            "instance",
            "role_name",
            first_matching_label(hash_types, "other").alias("hash_type"),
            first_matching_label(expiry_statuses, "valid").alias("expiry"),
            F.split(search_path, "=", 2)[1].alias("search_path"),
            F.concat_ws(" | ", limits).alias("limits"),
        )
    )
