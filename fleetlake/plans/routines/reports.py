"""Reports that call the SQL UDFs via lateral joins. Each uses a cloned session to avoid modifying the caller's."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.catalog import job
from fleetlake.plans.orders.model import read_order_changes
from fleetlake.plans.routines.definitions import register_functions
from fleetlake.plans.security.row_policies import session_principal
from fleetlake.session import rebind_to_session, clone_session

_PRINCIPAL_ORDERS_SQL = """
    SELECT who AS principal, seen.*
    FROM {principals},
    LATERAL (
        SELECT count(*) AS visible_orders, count_if(status = :status) AS orders_in_status,
               CAST(sum(total) FILTER (WHERE status = :status) AS DECIMAL(20,2)) AS total_in_status
        FROM orders_visible_to(who)
    ) AS seen"""

_VACUUM_STATEMENTS_SQL = """
    SELECT instance, name AS schema_name, relation_name, dead_rows, dead_pct, statement
    FROM (SELECT DISTINCT schema_name AS name FROM fleetlake_relations), LATERAL bloated_tables(name, :min_dead_pct)"""


@job
def principal_order_summary(
    spark: SparkSession,
    data_dir: str,
    status: str = "pendiente",
    grants_path: str | None = None,
) -> DataFrame:
    """For each principal who changed an order, count the orders they can read, and count and sum those in `status`."""
    session = clone_session(spark)
    register_functions(session, data_dir, grants_path)
    principals = (
        read_order_changes(session, data_dir)
        .select(session_principal().alias("who"))
        .distinct()
    )
    return rebind_to_session(
        session.sql(
            _PRINCIPAL_ORDERS_SQL, args={"status": status}, principals=principals
        ),
        spark,
    )


@job
def vacuum_statements(
    spark: SparkSession, data_dir: str, min_dead_pct: float = 20
) -> DataFrame:
    """Generate VACUUM statements, with safely quoted identifiers, for bloated tables in all schemas of the fleet."""
    session = clone_session(spark)
    register_functions(session, data_dir)
    return rebind_to_session(
        session.sql(_VACUUM_STATEMENTS_SQL, args={"min_dead_pct": min_dead_pct}), spark
    )
