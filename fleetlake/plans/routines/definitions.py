"""Table-valued and scalar SQL UDFs over the tables in a data directory.

Spark inlines a function's body into the calling query, so constant arguments are pushed down to the scans as filters
and a per-row lateral call is decorrelated into a single equi-join. Arguments are always treated as values, never as
SQL text, which prevents SQL injection.
"""

from pyspark.sql import SparkSession

from fleetlake.functions.geometry import EARTH_RADIUS_KM
from fleetlake.plans.maintenance.storage import MIN_DEAD_ROWS, read_relations
from fleetlake.plans.security.row_policies import (
    read_agent_grants,
    read_orders_with_region,
    readable_orders,
)

_ORDER_TABLE = "TABLE (order_id BIGINT, customer_id BIGINT, status STRING, total DECIMAL(10,2), region STRING)"
_ORDER_COLUMNS = "order_id, customer_id, status, total, region"

FUNCTIONS = {
    "orders_visible_to": f"""
        (principal STRING) RETURNS {_ORDER_TABLE}
        COMMENT 'The orders that the row-level policies let a principal read; none for an unknown one.'
        RETURN SELECT {_ORDER_COLUMNS} FROM fleetlake_readable_orders WHERE reader = principal""",
    "orders_in_status": f"""
        (principal STRING, wanted_status STRING) RETURNS {_ORDER_TABLE}
        COMMENT 'The orders of one status among those that a principal may read.'
        RETURN SELECT {_ORDER_COLUMNS} FROM fleetlake_readable_orders
               WHERE reader = principal AND status = wanted_status""",
    "dead_share": """
        (live BIGINT, dead BIGINT) RETURNS DOUBLE
        COMMENT 'The dead rows of a table as a percentage of all, to one decimal; null for a table without rows.'
        RETURN round(try_divide(dead * 100D, live + dead), 1)""",
    "bloated_tables": f"""
        (wanted_schema STRING DEFAULT 'public', min_dead_pct DOUBLE DEFAULT 20)
        RETURNS TABLE (instance STRING, relation_name STRING, dead_rows BIGINT, dead_pct DOUBLE, statement STRING)
        COMMENT 'The tables of a schema that need a vacuum, on all instances, with the statement that gives them one.'
        RETURN SELECT instance, relation_name, dead_rows, dead_share(live_rows, dead_rows),
                      format_string('VACUUM ANALYZE "%s"."%s"',
                                    replace(schema_name, '"', '""'), replace(relation_name, '"', '""'))
               FROM fleetlake_relations
               WHERE schema_name = wanted_schema AND dead_rows > {MIN_DEAD_ROWS}
                   AND dead_share(live_rows, dead_rows) >= min_dead_pct""",
    "distance_km": f"""
        (lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE
        COMMENT 'The great-circle distance between two points.'
        RETURN {2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt(
            pow(sin(radians(lat2 - lat1) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))), pi() / 2)""",
}


def register_functions(
    spark: SparkSession, data_dir: str, grants_path: str | None = None
) -> None:
    """Register `FUNCTIONS` as temporary functions, replacing existing ones. Use `DESCRIBE FUNCTION` for their docs.

    The functions read the temp views `fleetlake_readable_orders` and `fleetlake_relations`. `grants_path` points to a
    Parquet table of the regions each agent can access.
    """
    orders = readable_orders(
        read_orders_with_region(spark, data_dir), read_agent_grants(spark, grants_path)
    )
    orders.createOrReplaceTempView("fleetlake_readable_orders")
    read_relations(spark, data_dir, "live_rows", "dead_rows").createOrReplaceTempView(
        "fleetlake_relations"
    )
    for name, definition in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")
