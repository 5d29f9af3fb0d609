"""Read and write multiline JSON files that each contain a single array of records."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.json import json_object


def write_json_arrays(df: DataFrame, folder: str) -> None:
    """Write one JSON array per task to a new folder, with one record per line."""

    def wrap_in_json_array(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        array_started = False
        for records in (batch.column(0) for batch in batches if batch.num_rows):
            if not array_started:
                yield pa.record_batch({"line": ["[", records[0].as_py()]})
                array_started, records = True, records[1:]
            yield pa.record_batch(
                {"line": pc.binary_join_element_wise(",", records, "")}
            )
        yield pa.record_batch({"line": ["]" if array_started else "[]"]})

    df.select(json_object("*").alias("line")).mapInArrow(
        wrap_in_json_array, "line string"
    ).write.text(folder)


def read_json_arrays(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read each file's JSON array as one row per record; a malformed file fails the read."""
    return (
        spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(folder)
    )
