"""Readers that return embedding records in the schemas the vector operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName
from fleetlake.functions.vectors import is_usable
from fleetlake.sources.tables import read_table


def read_vector_records(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_records").filter(
        F.col("kind").isin(*kinds)
    )


def to_search_items(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select records with a usable embedding as search candidates, keyed by `item_id`."""
    return records.filter(is_usable("embedding")).select(
        F.col("record_id").alias("item_id"), "embedding", *columns
    )


def read_documents(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    return to_search_items(read_vector_records(spark, data_dir, "document"), *columns)


def read_searches(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read user queries that have a usable embedding, keyed by `query_id`."""
    return to_search_items(
        read_vector_records(spark, data_dir, "search"), *columns
    ).withColumnRenamed("item_id", "query_id")
