"""Batch and streaming readers for input tables. A table is the Parquet file or folder `<data_dir>/<name>.parquet`."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetlake.sources.files import SharedPath
from fleetlake.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if SharedPath(spark, f"{data_dir}/{name}.parquet").is_folder():
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The file source accepts a single file only as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, it is scanned without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
        )
    )
