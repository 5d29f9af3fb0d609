"""Corpus table schemas and shared helpers for selecting documents and splitting text into words."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, fill_null
from fleetlake.operators.ranking import first_per_group

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Words are delimited by ASCII whitespace only: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: $TOKENIZER_DIR). Executors do not need the file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing columns in order with nulls lowest.

    Only the id column is shuffled unless duplicates are found.
    """
    valid_df = df.filter(F.col(id_col).isNotNull())
    if not valid_df.groupBy(id_col).count().filter("count > 1").count():
        return valid_df
    return first_per_group(
        valid_df, [id_col], [F.desc_nulls_last(name) for name in df.columns]
    )


def select_document_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and `extra_cols`."""
    selected_df = docs.select(
        F.col("doc_id").cast("bigint"), fill_null("text", "").alias("text"), *extra_cols
    )
    return deduplicate_by_id(selected_df, "doc_id")


def split_words(text: ColumnOrName) -> Column:
    """Split text into an array of words."""
    # Splitting on a literal character is several times faster than on a regex, and most separators are spaces.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def non_blank_lines(text: ColumnOrName) -> Column:
    """Split text into an array of lines, dropping blank ones."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))


def index_range(count: Column, start: int = 0) -> Column:
    """Return `count` consecutive integers from `start`. If `count` <= 0, the array is empty rather than descending."""
    return F.when(count > 0, F.sequence(F.lit(start), count + (start - 1))).otherwise(
        F.array().cast("array<int>")
    )
