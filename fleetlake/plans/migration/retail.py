"""Retail database migration with referential integrity: no loaded row references a missing or rejected row."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import finite_or_null, first_matching_label, fill_null
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.reconcile import ReconciliationError
from fleetlake.sources.stored import ControlTable, StoredTable
from fleetlake.sources.tables import literal_table, read_table
from fleetlake.sources.workspace import Scratch, output_folder

REPORT_SCHEMA = (
    "table_name string, outcome string, row_count bigint, max_id bigint, amount double"
)


@dataclass(frozen=True)
class TargetTable:
    """A target table's SQL CHECK constraint, monetary amount column, and mapping of foreign keys to parent tables."""

    name: str
    check: str
    amount: str
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


def _valid_price_sql(column: str) -> str:
    return f"{column} >= 0 AND {column} < double('inf')"


# Listed in dependency order, parents first. A parent table's first column is its primary key.
SHOP_TABLES = (
    TargetTable("customer", "c_name IS NOT NULL", "c_acctbal"),
    TargetTable(
        "part",
        f"p_name IS NOT NULL AND {_valid_price_sql('p_retailprice')}",
        "p_retailprice",
    ),
    TargetTable(
        "orders",
        f"o_orderstatus IN ('O', 'F', 'P') AND {_valid_price_sql('o_totalprice')}",
        "o_totalprice",
        {"o_custkey": "customer"},
    ),
    TargetTable(
        "lineitem",
        f"l_quantity > 0 AND {_valid_price_sql('l_quantity')} AND {_valid_price_sql('l_extendedprice')}",
        "l_extendedprice",
        {"l_orderkey": "orders", "l_partkey": "part"},
    ),
)


def _invalid_foreign_keys(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return foreign key values whose parent is missing, duplicated or rejected, with each parent row's `outcome`."""
    outcomes = parent_df.selectExpr(f"{parent_df.columns[0]} AS {column}", "outcome")
    referenced_keys = (
        df.select(column)
        .dropna()
        .distinct()
        .join(outcomes.hint("merge"), column, "left")
    )
    return (
        referenced_keys.withColumn(
            "parents", F.count("outcome").over(Window.partitionBy(column))
        )
        .filter("parents != 1 OR outcome != 'loaded'")
        .select(column, fill_null("outcome", "missing").alias("outcome"))
    )


def with_load_outcome(
    df: DataFrame, table: TargetTable, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an `outcome` based on each row's values and parent outcomes: 'loaded' or the first rejection reason.

    Foreign key values are validated separately, so full rows are shuffled only if there are too many invalid keys to
    broadcast.
    """
    # Duplicate rows are allowed, so salt skewed foreign keys by the row's index in its source file.
    joined = df.withColumn("place", F.col("_metadata.row_index"))
    parent_outcomes = [F.lit("loaded")]
    for column, name in table.foreign_keys.items():
        invalid_keys = _invalid_foreign_keys(
            df, column, parents[name]
        ).withColumnRenamed("outcome", f"{name}_outcome")
        joined = join_lookup(joined, invalid_keys, [column], "left", salt_by="place")
        parent_outcomes.append(
            F.when(F.isnull(column), "missing").otherwise(
                fill_null(f"{name}_outcome", "loaded")
            )
        )
    rejection_reasons = {
        "bad_value": ~fill_null(F.expr(table.check), False),
        "no_parent": F.array_contains(F.array(*parent_outcomes), "missing"),
        "parent_rejected": F.size(F.array_remove(F.array(*parent_outcomes), "loaded"))
        > 0,
    }
    return joined.select(
        *df.columns, first_matching_label(rejection_reasons, "loaded").alias("outcome")
    )


@job
def retail_database_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load customers, products, orders and line items with constraint checks, and report totals by outcome.

    Rejections cascade from customers to their orders and line items. Each table overwrites any previous load, its
    rejected rows are written unchanged to `quarantine/<table>`, and `next_ids` stores the next available ID of each
    parent table. Raises `ReconciliationError` if loaded and rejected row counts do not add up to the source count.
    """
    folder = output_folder(spark, out_dir, "shop-database")
    outcomes_by_table = {}
    report = []
    next_ids = {}
    with Scratch(spark, "shop-outcomes") as scratch:
        for table in SHOP_TABLES:
            source = read_table(spark, data_dir, table.name)
            df = outcomes_by_table[table.name] = scratch.store(
                with_load_outcome(source, table, outcomes_by_table)
            )
            target, quarantine = StoredTable(folder / table.name), StoredTable(
                folder / "quarantine" / table.name
            )
            target.replace(df.filter("outcome = 'loaded'").drop("outcome"))
            quarantine.replace(df.filter("outcome != 'loaded'"))

            written_df = (
                target.read()
                .withColumn("outcome", F.lit("loaded"))
                .unionByName(quarantine.read())
            )
            aggregations = (
                F.count("*").alias("rows"),
                F.max(source.columns[0]).alias("max_id"),
                F.sum(finite_or_null(table.amount)),
            )
            totals = written_df.groupBy("outcome").agg(*aggregations).collect()
            if (actual := sum(total.rows for total in totals)) != (
                expected := source.count()
            ):
                raise ReconciliationError(
                    f"{table.name}: {actual} rows were loaded or rejected, of {expected}"
                )
            report += [(table.name, *total) for total in totals]
            # Reserve the IDs of rejected rows so they can be corrected and loaded later.
            next_ids[table.name] = (
                max((total.max_id or 0 for total in totals), default=0) + 1
            )

    parents = {name for table in SHOP_TABLES for name in table.foreign_keys.values()}
    ControlTable(folder / "next_ids").upsert(
        **{name: next_ids[name] for name in parents}
    )
    return literal_table(spark, report, REPORT_SCHEMA)
