"""Tab-separated bulk text format used to dump and restore database tables: one line per row, no quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from fleetlake.functions.times import format_timestamp

# Format markers and escape sequences.
NULL = "\\N"
TERMINATOR = "\\."
BACKSLASH = "\\"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _serialize_field(field: StructField) -> Column:
    text = (
        format_timestamp(field.name)
        if isinstance(field.dataType, TimestampNTZType)
        else F.col(field.name).cast("string")
    )
    if isinstance(field.dataType, StringType):
        for char, escaped in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
            text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL))


def _unescape_segment(piece: Column) -> Column:
    for char, escaped in ESCAPES.items():
        piece = F.replace(piece, F.lit(escaped), F.lit(char))
    return piece


def _parse_field(text: Column, field: StructField) -> Column:
    value = text
    if isinstance(field.dataType, StringType):
        # Split on escaped backslashes first so that a literal backslash followed by 't' is not parsed as a tab.
        segments = F.transform(F.split(text, r"\\\\"), _unescape_segment)
        value = F.when(
            text.contains(BACKSLASH), F.array_join(segments, BACKSLASH)
        ).otherwise(text)
    return F.when(text != NULL, value.cast(field.dataType)).alias(field.name)


def write_bulk_text(df: DataFrame, folder: str) -> None:
    """Dump a table of scalar columns to a new folder, one file per task."""
    df.select(F.concat_ws("\t", *map(_serialize_field, df.schema))).write.option(
        "lineSep", "\n"
    ).text(folder)


def read_bulk_text(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Parse a dump into typed rows, keeping each raw line in `dump_line`."""
    lines = (
        spark.read.option("lineSep", "\n")
        .text(folder)
        .filter(F.col("value") != TERMINATOR)
    )
    columns = [
        _parse_field(F.col("fields")[i], field)
        for i, field in enumerate(StructType.fromDDL(schema))
    ]
    return lines.withColumn("fields", F.split("value", "\t")).select(
        *columns, F.col("value").alias("dump_line")
    )
