"""Document ingestion, chunking, embedding refresh and embedding quality checks."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.catalog import job
from fleetlake.functions.json import json_object
from fleetlake.functions.vectors import embedding_status, is_usable
from fleetlake.operators.ranking import first_per_group
from fleetlake.operators.upserts import UpsertTable
from fleetlake.operators.vector_search import Ranking, nearest
from fleetlake.plans.search.encoders import (
    DEFAULT_ENCODER,
    document_text,
    embed,
    load_encoder,
)
from fleetlake.plans.search.records import (
    to_search_items,
    read_searches,
    read_vector_records,
)
from fleetlake.sources.json_arrays import read_json_arrays, write_json_arrays
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize, output_folder

DOCUMENT_FILE_SCHEMA = (
    "record_id bigint, code string, title string, body string, category string"
)
REVISED_COLUMNS = ("title", "body", "model_name", "embedding", "revision_id")


@job
def document_embedding_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    json_dir: str | None = None,
    encoder: str = DEFAULT_ENCODER,
) -> DataFrame:
    """Load documents from JSON array files, embed them, and write the text and embeddings to `documents`.

    If `json_dir` is omitted, the documents in `data_dir` are first exported to a new directory under `exports`.
    `encoder` is the 'module:Class' path of an `Encoder`. Each load overwrites the previous one.
    """
    output_path = output_folder(spark, out_dir, "document-load")
    if json_dir is None:
        json_dir = str(output_path / "exports" / uuid.uuid4().hex)
        fields = StructType.fromDDL(DOCUMENT_FILE_SCHEMA).names
        write_json_arrays(
            read_vector_records(spark, data_dir, "document").select(*fields), json_dir
        )
    texts = read_json_arrays(spark, json_dir, DOCUMENT_FILE_SCHEMA).withColumn(
        "input_text", document_text()
    )
    documents_table = StoredTable(output_path / "documents")
    documents_table.replace(
        embed(texts, load_encoder(encoder)).withColumn(
            "n_tokens", F.regexp_count("input_text", F.lit(r"\S+"))
        )
    )
    return documents_table.read().selectExpr(
        "record_id",
        "code",
        "category",
        "input_text",
        "n_tokens",
        "array_size(embedding) AS dims",
        "embedding",
    )


@job
def document_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each document into sentences for retrieval, and store them in `chunks` with word count and metadata."""
    # Trim leading whitespace first; the split pattern then consumes all whitespace after each sentence.
    body = F.btrim("body", F.lit(" \t\n\r"))
    sentences = F.posexplode(F.split(body, r"(?<=[.!?])[ \t\n\r]+")).alias(
        "chunk_index", "chunk_text"
    )
    metadata = json_object(
        F.expr("record_id AS doc"),
        F.expr("chunk_index AS idx"),
        F.expr("n_tokens AS palabras"),
    )
    chunks_table = StoredTable(output_folder(spark, out_dir, "chunks") / "chunks")
    chunks_table.replace(
        read_vector_records(spark, data_dir, "document")
        .filter(body != "")
        .select("record_id", sentences)
        .withColumn("n_tokens", F.regexp_count("chunk_text", F.lit(r"[^ \t\n\r]+")))
        .withColumn("metadata", metadata)
    )
    return chunks_table.read()


def apply_revisions(documents: DataFrame, revisions: DataFrame) -> DataFrame:
    """Update each document's text, embedding and revision id from the latest usable revision with the same code."""
    usable_revisions = revisions.filter(is_usable("embedding")).withColumnRenamed(
        "record_id", "revision_id"
    )
    latest_revisions = first_per_group(
        usable_revisions, ["code"], [F.desc("created_at"), F.desc("revision_id")]
    )
    # Materializing forces a new shuffle for the join, so Spark can split partitions skewed by a frequent code.
    updates = materialize(
        latest_revisions.select("code", F.struct(*REVISED_COLUMNS).alias("offer"))
    )
    return (
        documents.join(updates, "code", "left")
        .withColumn("offer", F.coalesce("offer", F.struct(*REVISED_COLUMNS)))
        .withColumn(
            "is_changed",
            F.expr("is_changed OR revision_id IS DISTINCT FROM offer.revision_id"),
        )
        .withColumns({column: F.col("offer")[column] for column in REVISED_COLUMNS})
        .select(*documents.columns)
    )


@job
def embedding_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 3
) -> DataFrame:
    """Upsert revised text and embeddings into `documents` and return search results from the updated table.

    Subsequent runs also insert new documents, and rewrite only the id ranges that contain changes.
    """
    documents_table = UpsertTable(
        output_folder(spark, out_dir, "embedding-refresh") / "documents", "record_id"
    )
    source_documents = read_vector_records(spark, data_dir, "document").withColumn(
        "revision_id", F.lit(None).cast("bigint")
    )
    revisions = read_vector_records(spark, data_dir, "revision")
    documents_table.save(
        apply_revisions(documents_table.with_unseen(source_documents), revisions)
    )
    documents = to_search_items(documents_table.read(), "revision_id")
    hits = nearest(
        read_searches(spark, data_dir),
        documents,
        [Ranking("cosine", count)],
        carry=["revision_id"],
    )
    return hits.selectExpr(
        "query_id AS search_id",
        "place",
        "item_id AS record_id",
        "similarity",
        "revision_id",
    )


@job
def embedding_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing, wrong-size, degenerate and usable embeddings per kind and model.

    Records with wrong-size or degenerate embeddings are written to the `rejects` table.
    """
    records = read_table(spark, data_dir, "vector_records").withColumn(
        "state", embedding_status("embedding")
    )
    rejects_table = StoredTable(
        output_folder(spark, out_dir, "embedding-coverage") / "rejects"
    )
    rejects_table.replace(records.filter("state IN ('wrong_size', 'degenerate')"))
    state_counts = [
        F.sum(F.when(F.col("state") == state, F.col("count")).otherwise(0)).alias(state)
        for state in ("missing", "wrong_size", "degenerate", "usable")
    ]
    return (
        records.groupBy("kind", "model_name", "state")
        .count()
        .groupBy("kind", "model_name")
        .agg(F.sum("count").alias("records"), *state_counts)
        .withColumn(
            "mixed_models", F.count("model_name").over(Window.partitionBy("kind")) > 1
        )
    )
