"""Text import and export of embeddings. Each line holds a record id, a tab, and a vector literal or `\\N` for null."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import first_matching_label, is_finite, fill_null
from fleetlake.functions.vector_text import from_literal, to_literal
from fleetlake.functions.vectors import DIMENSIONS
from fleetlake.operators.joins import repartition_small_scan
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize, output_folder

NULL_LITERAL = "\\N"
QUARANTINE_OUTCOMES = ("malformed", "bad_value", "bad_size")


def write_vector_literals(records: DataFrame, path: str) -> None:
    """Write each `record_id` and `embedding` as tab-separated text to a new directory."""
    line = F.concat_ws(
        "\t", "record_id", fill_null(to_literal("embedding"), NULL_LITERAL)
    )
    repartition_small_scan(records.select("record_id", "embedding")).select(
        line
    ).write.text(path)


def validate_vector_literals(
    lines: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Parse and validate each line's `value`, returning `record_id`, `literal`, `outcome`, `dims` and `embedding`.

    `embedding` is null unless the outcome is 'loaded'. The other outcomes, in order of precedence, are 'malformed'
    (no id or no brackets), 'missing', 'bad_value' (an element is not a finite float) and 'bad_size'. If a line has no
    id, `literal` holds the entire line.
    """
    fields = F.split("value", "\t", 2)
    values = F.col("values")
    record_id = F.when(F.size(fields) == 2, fields[0].try_cast("bigint"))
    literal = F.when(record_id.isNull(), F.col("value")).otherwise(
        F.nullif(F.get(fields, 1), F.lit(NULL_LITERAL))
    )
    failure_conditions = {
        "malformed": F.isnotnull("literal") & (F.isnull("record_id") | values.isNull()),
        "missing": F.isnull("literal"),
        "bad_value": ~F.forall(
            values, lambda value: fill_null(is_finite(value), False)
        ),
        "bad_size": F.size(values) != dimensions,
    }
    return (
        lines.select(record_id.alias("record_id"), literal.alias("literal"))
        .withColumn("values", from_literal("literal"))
        .withColumns(
            {
                "outcome": first_matching_label(failure_conditions, "loaded"),
                "dims": F.array_size(values),
            }
        )
        .withColumn("embedding", F.when(F.col("outcome") == "loaded", values))
        .drop("values")
    )


@job
def embedding_text_exchange(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text_dir: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Load embeddings from text literals, validating their values and dimensions.

    If `text_dir` is omitted, all embeddings in `data_dir` are first exported to a new directory under `exports`. Valid
    records overwrite the `vectors` table; invalid records are written to `quarantine` with the rejection reason.
    """
    output_path = output_folder(spark, out_dir, "embedding-exchange")
    if text_dir is None:
        text_dir = str(output_path / "exports" / uuid.uuid4().hex)
        write_vector_literals(read_table(spark, data_dir, "vector_records"), text_dir)
    validated = materialize(
        validate_vector_literals(spark.read.text(text_dir), dimensions)
    )
    StoredTable(output_path / "vectors").replace(
        validated.filter("outcome = 'loaded'").select("record_id", "embedding")
    )
    rejected = validated.filter(F.col("outcome").isin(*QUARANTINE_OUTCOMES))
    StoredTable(output_path / "quarantine").replace(
        rejected.selectExpr("record_id", "literal", "outcome AS reason")
    )
    return validated
