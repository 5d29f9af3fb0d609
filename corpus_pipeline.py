"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR

Each stage reads the previous stage's output, and all but the last return rows with the `documents` table schema.
Each stage is written to Parquet before the next starts. As in `fleetlake.llm`, extra columns are ignored, null text is
treated as empty, rows with a null id are dropped, and rows are deduplicated by id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import build_session
from fleetlake.llm.corpus import read_corpus_table, select_document_texts
from fleetlake.llm.intermediates import released_afterwards
from fleetlake.llm.jaccard_join import jaccard_components
from fleetlake.llm.quality_classifier import classify_quality
from fleetlake.llm.quality_rules import apply_quality_rules
from fleetlake.llm.queries import pack_documents
from fleetlake.llm.substring_dedup import remove_repeated_passages
from fleetlake.operators.joins import join_lookup
from fleetlake.sources.stored import ControlTable, StoredTable
from fleetlake.sources.workspace import output_folder

DESCRIPTIVE_COLUMNS = ("lang", "source", "n_chars")


def _exclude_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    return join_lookup(
        select_document_texts(docs, *DESCRIPTIVE_COLUMNS),
        rejected_docs.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )


def drop_rule_failures(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from sources that mostly fail the rules."""
    return _exclude_rejected(
        docs, apply_quality_rules(docs, "source").filter("NOT kept")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop predicted negatives. Drops nothing without labels."""
    return _exclude_rejected(
        docs,
        classify_quality(docs, read_corpus_table(spark, data_dir, "labels")).filter(
            "predicted = 0"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return _exclude_rejected(
        docs, jaccard_components(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document and update `n_chars`. Emptied documents are kept."""
    deduped_docs = remove_repeated_passages(docs, carry=DESCRIPTIVE_COLUMNS)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_docs.withColumn("n_chars", n_chars).select(
        "doc_id", "text", *DESCRIPTIVE_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences, one row per chunk. Empty text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_rule_failures),
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the packed chunks.

    Each stage's output is saved under its name in `out_dir`, which defaults to a new directory in
    `spark.checkpoint.dir`. Rerunning with the same `out_dir` resumes after the last completed stage, or raises
    ValueError if `data_dir` has changed. A stage's intermediate tables are removed once its output is written.
    """
    output_path = output_folder(spark, out_dir, "corpus")
    origin_table = ControlTable(output_path / "origin")
    input_dir = data_dir.rstrip("/")
    if origin_table.values.get("data_dir", input_dir) != input_dir:
        raise ValueError(
            f"{output_path} holds stages of {origin_table.values['data_dir']}, not of {input_dir}"
        )
    origin_table.upsert(data_dir=input_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(output_path / name)
        if not table.exists():
            with released_afterwards(spark):
                table.replace(stage(spark, docs, data_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="folder for the result of every stage")
    run(build_session(), **vars(parser.parse_args()))
