"""Lossless CSV I/O. Spark's defaults trim whitespace, truncate timestamps and conflate nulls with empty strings."""

import uuid

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so limit their size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder, encoding null as an empty field and an empty string as a pair of quotes."""
    df.write.options(
        **_CSV_OPTIONS, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read files written by `write_csv`; a malformed record fails the read."""
    # Fields equal to `nullValue` are read as null. A sentinel that never occurs preserves quoted empty strings.
    options = {
        "nullValue": uuid.uuid4().hex,
        "emptyValue": "",
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(folder)
