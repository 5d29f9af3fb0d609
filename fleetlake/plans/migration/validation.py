"""Post-migration validation: constraint checks, row diffs and schema comparison."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import (
    select_struct_fields,
    is_null_or_not_in,
    fill_null,
    make_struct,
    explode_records,
)
from fleetlake.operators.joins import broadcast_if_fits
from fleetlake.operators.reconcile import diff_rows
from fleetlake.operators.replay import latest_versions, live_rows
from fleetlake.plans.maintenance.storage import RELATION_KEYS
from fleetlake.plans.orders.model import (
    ROW_KEY,
    ROW_VALUES,
    change_versions,
    read_order_changes,
    truncates,
)
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize


class TableChecks:
    """Constraint checks for one table. Each returns `table_name`, `check_name`, `row_count` and `violations`.

    Key checks pre-aggregate row counts by key, so a skewed key does not inflate the shuffle.
    """

    def __init__(self, name: str, rows: DataFrame) -> None:
        self.name, self.rows = name, rows

    def _tally(
        self,
        rows: DataFrame,
        weight: Column,
        violation_conditions: Mapping[str, Column],
    ) -> DataFrame:
        counts = rows.agg(
            fill_null(F.sum(weight), 0).alias("row_count"),
            *[
                fill_null(F.sum(F.when(condition, weight)), 0).alias(check)
                for check, condition in violation_conditions.items()
            ],
        )
        common_fields = {"table_name": self.name, "row_count": F.col("row_count")}
        return counts.select(
            explode_records(
                *[
                    make_struct(
                        **common_fields, check_name=check, violations=F.col(check)
                    )
                    for check in violation_conditions
                ]
            )
        )

    def values(self, **violation_conditions: Column) -> DataFrame:
        """Count the rows matching each violation condition in a single scan."""
        return self._tally(self.rows, F.lit(1), violation_conditions)

    def unique(self, check_name: str, key_columns: Sequence[str]) -> DataFrame:
        """Count rows with a duplicate key. As in SQL, keys containing a null are never duplicates."""
        is_duplicate = reduce(
            lambda acc, column: acc & F.isnotnull(column),
            key_columns,
            F.col("count") > 1,
        )
        return self._tally(
            self.rows.groupBy(*key_columns).count(),
            F.col("count"),
            {check_name: is_duplicate},
        )

    def has_parent(
        self, check_name: str, foreign_key: str, parent: "TableChecks", parent_key: str
    ) -> DataFrame:
        """Count rows whose `foreign_key` is null or missing from the parent table. `parent_key` must be unique."""
        parent_keys = parent.rows.select(
            F.col(parent_key).alias(foreign_key), F.lit(True).alias("found")
        )
        key_counts = (
            self.rows.groupBy(foreign_key)
            .count()
            .join(parent_keys, foreign_key, "left")
        )
        return self._tally(key_counts, F.col("count"), {check_name: F.isnull("found")})


@job
def migration_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PASS or FAIL for null, invalid value, duplicate key and orphan checks on the migrated retail tables."""
    customer, part, orders, lineitem = (
        TableChecks(name, read_table(spark, data_dir, name))
        for name in ("customer", "part", "orders", "lineitem")
    )
    checks = [
        customer.values(null_name=F.isnull("c_name")),
        customer.unique("repeated_name", ["c_name"]),
        part.values(negative_price=F.expr("p_retailprice < 0")),
        orders.values(
            null_total=F.expr("o_totalprice IS NULL OR isnan(o_totalprice)"),
            bad_status=is_null_or_not_in("o_orderstatus", ("O", "F", "P")),
        ),
        orders.has_parent("orphan_customer", "o_custkey", customer, "c_custkey"),
        lineitem.values(
            bad_quantity=F.expr(
                "l_quantity IS NULL OR isnan(l_quantity) OR l_quantity <= 0"
            )
        ),
        lineitem.unique("repeated_line", ["l_orderkey", "l_linenumber"]),
        lineitem.has_parent("orphan_order", "l_orderkey", orders, "o_orderkey"),
        lineitem.has_parent("orphan_part", "l_partkey", part, "p_partkey"),
    ]
    return reduce(DataFrame.unionByName, checks).selectExpr(
        "table_name",
        "check_name",
        "row_count",
        "violations",
        "if(violations = 0, 'PASS', 'FAIL') AS result",
    )


@job
def migration_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the order extract (the stale target) against the live source with all changes applied.

    Only changed orders are compared. Unchanged orders can differ only if a truncate removed them all.
    """
    extract = read_table(spark, data_dir, "shop_orders").select("order_id", *ROW_VALUES)
    changes = read_order_changes(spark, data_dir)
    latest = materialize(latest_versions(change_versions(changes), ROW_KEY))
    source = live_rows(latest, truncates(changes), "target_table").select(
        *extract.columns
    )
    changed_ids = broadcast_if_fits(latest.select("order_id"))
    differences = diff_rows(
        source, extract.join(changed_ids, "order_id", "left_semi"), ["order_id"]
    )
    if not truncates(changes).isEmpty():
        truncated_rows = diff_rows(
            source.limit(0),
            extract.join(changed_ids, "order_id", "left_anti"),
            ["order_id"],
        )
        differences = differences.union(truncated_rows)
    value_columns = [
        F.col(side)[column].alias(f"{side}_{column}")
        for side in ("source", "target")
        for column in ROW_VALUES
    ]
    return differences.select("order_id", "difference", *value_columns)


def source_and_target_entries(
    catalogs: DataFrame, array_column: Column
) -> tuple[DataFrame, DataFrame]:
    """Explode `array_column` for each migration's source and target, keying both by the target's `instance`."""
    instance_entries = catalogs.select(
        "instance", "copy_of", array_column.alias("entries")
    )
    source_lookup = instance_entries.select(
        F.col("instance").alias("copy_of"), "entries"
    )
    sources = instance_entries.drop("entries").join(source_lookup, "copy_of")
    targets = instance_entries.join(source_lookup, "copy_of", "left_semi")
    return sources.select("instance", F.inline("entries")), targets.select(
        "instance", F.inline("entries")
    )


@job
def migration_schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that were dropped, added or altered in each migrated instance relative to its source."""
    join_keys = [*RELATION_KEYS, "column_name"]
    tables = select_struct_fields(
        "relation_list", "schema_name", "relation_name", "column_list"
    )
    sides = source_and_target_entries(
        read_table(spark, data_dir, "instance_catalogs"), tables
    )
    source, target = (
        side.select(*RELATION_KEYS, F.inline("column_list")) for side in sides
    )
    return diff_rows(source, target, join_keys).selectExpr(
        *join_keys,
        """CASE WHEN difference != 'different' THEN difference
                WHEN source.data_type <=> target.data_type THEN 'nullability'
                ELSE 'type' END AS difference""",
        "source.data_type AS source_type",
        "target.data_type AS target_type",
        "source.is_nullable AS source_nullable",
        "target.is_nullable AS target_nullable",
    )


@job
def migration_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts for every table in each migration, reporting OK or DIFF.

    A table missing from one side has a null count on that side.
    """
    tables = select_struct_fields(
        "relation_list", "schema_name", "relation_name", "live_rows"
    )
    source, target = source_and_target_entries(
        read_table(spark, data_dir, "instance_catalogs"), tables
    )
    joined = source.toDF(*RELATION_KEYS, "source_rows").join(
        target.toDF(*RELATION_KEYS, "target_rows"), list(RELATION_KEYS), "full"
    )
    return joined.withColumn(
        "result", F.expr("if(source_rows = target_rows, 'OK', 'DIFF')")
    )


def _inventory_items() -> Column:
    """Build an array of the items a migration must preserve: one per `kind` and `name`, with a string `value`."""

    def make_item(kind: str, value: Column, *name_parts: Column) -> Column:
        return make_struct(
            kind=kind, name=F.concat_ws(".", *name_parts), value=value.cast("string")
        )

    def make_index_items(table: Column) -> Column:
        table_name_parts = (table.schema_name, table.relation_name)
        return F.transform(
            table.index_list,
            lambda index: make_item(
                "index",
                F.concat_ws(",", index.key_columns),
                *table_name_parts,
                index.index_name,
            ),
        )

    item_arrays = F.array(
        F.transform(
            "relation_list",
            lambda table: make_item(
                "rows", table.live_rows, table.schema_name, table.relation_name
            ),
        ),
        F.flatten(F.array_compact(F.transform("relation_list", make_index_items))),
        F.transform(
            F.array_distinct("extension_list"),
            lambda name: make_item("extension", F.lit("installed"), name),
        ),
        F.transform(
            "setting_list",
            lambda entry: make_item("setting", entry.setting, entry.setting_name),
        ),
    )
    return F.flatten(F.array_compact(item_arrays))


@job
def migration_inventory_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff row counts, indexes, extensions and settings between each migrated instance and its source."""
    source, target = source_and_target_entries(
        read_table(spark, data_dir, "instance_catalogs"), _inventory_items()
    )
    return diff_rows(source, target, ["instance", "kind", "name"]).selectExpr(
        "instance",
        "kind",
        "name",
        "difference",
        "source.value AS source_value",
        "target.value AS target_value",
    )
