"""Exact nearest-neighbour search: multi-metric, filtered and hybrid search, and RAG context retrieval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import fill_null
from fleetlake.functions.text import format_decimal, terms
from fleetlake.operators.vector_search import Ranking, nearest
from fleetlake.plans.search.encoders import (
    DEFAULT_ENCODER,
    document_text,
    embed,
    load_encoder,
)
from fleetlake.plans.search.records import (
    to_search_items,
    read_documents,
    read_searches,
    read_vector_records,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import literal_table
from fleetlake.sources.workspace import materialize, output_folder

# Templates for a retrieved chunk, a retrieved FAQ entry and the full prompt.
CHUNK_BLOCK = "[Fragmento %d — relevancia %s]\n%s"
FAQ_BLOCK = "[FAQ — relevancia %s]\nP: %s\nR: %s"
PROMPT = "Contesta solo con los datos del contexto; si no bastan, dilo.\n\nContexto:\n%s\n\nPregunta: %s"


@job
def semantic_search(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the nearest documents for each query by cosine similarity, Euclidean distance and inner product."""
    rankings = [
        Ranking("cosine", count),
        Ranking("l2", count, score=lambda block: -block.distance),
        Ranking("dot", count, score=lambda block: block.dot),
    ]
    return nearest(
        read_searches(spark, data_dir), read_documents(spark, data_dir), rankings
    ).selectExpr(
        "query_id AS search_id",
        "ranking AS metric",
        "place",
        "item_id AS record_id",
        "similarity",
        "l2_distance",
        "dot_product",
    )


@job
def text_search(
    spark: SparkSession,
    data_dir: str,
    question: str | None = None,
    encoder: str = DEFAULT_ENCODER,
    count: int = 5,
) -> DataFrame:
    """Embed `question` (default: all stored queries) and the documents with one encoder, and find the nearest matches.

    Stored embeddings are ignored, so this can also evaluate a different encoder before the store is reloaded.
    """
    model = load_encoder(encoder)
    if question is None:
        query_texts = read_vector_records(spark, data_dir, "search").selectExpr(
            "record_id", "title AS input_text"
        )
    else:
        query_texts = literal_table(
            spark, [(0, question)], "record_id bigint, input_text string"
        )
    queries = to_search_items(materialize(embed(query_texts, model))).withColumnRenamed(
        "item_id", "query_id"
    )
    doc_texts = read_vector_records(spark, data_dir, "document").select(
        "record_id", "title", document_text().alias("input_text")
    )
    documents = to_search_items(materialize(embed(doc_texts, model)), "title")
    return nearest(
        queries, documents, [Ranking("cosine", count)], carry=["title"]
    ).selectExpr(
        "query_id AS search_id", "place", "item_id AS record_id", "title", "similarity"
    )


@job
def filtered_search(
    spark: SparkSession,
    data_dir: str,
    max_price: float = 400,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Run each query with three separate filters: document category, product price and document similarity."""
    candidates = to_search_items(
        read_vector_records(spark, data_dir, "document", "product"),
        "category",
        (F.col("kind") == "document").alias("is_document"),
        ((F.col("kind") == "product") & (F.col("price") <= max_price)).alias(
            "is_affordable"
        ),
    ).filter("is_document OR is_affordable")
    rankings = [
        Ranking(
            "category",
            4,
            allowed=lambda block: block.flag("is_document")
            & block.same("category", "category"),
        ),
        Ranking("price", 4, allowed=lambda block: block.flag("is_affordable")),
        Ranking(
            "threshold",
            20,
            allowed=lambda block: block.flag("is_document")
            & (block.cosine >= min_similarity),
        ),
    ]
    return nearest(
        read_searches(spark, data_dir, "category"), candidates, rankings
    ).selectExpr(
        "query_id AS search_id",
        "ranking AS filter_name",
        "place",
        "item_id AS record_id",
        "similarity",
    )


@job
def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    vector_weight: float = 0.6,
    text_weight: float = 0.4,
    count: int = 8,
) -> DataFrame:
    """Rank documents by a weighted sum of cosine similarity and the fraction of query terms they contain."""
    queries = read_searches(spark, data_dir, terms("title").alias("terms"))
    documents = read_documents(spark, data_dir, terms("body").alias("terms"))
    hybrid_ranking = Ranking(
        "hybrid",
        count,
        lambda block: vector_weight * block.cosine
        + text_weight * block.shared_terms("terms"),
    )
    return (
        nearest(queries, documents, [hybrid_ranking], carry=["terms"])
        .join(queries.selectExpr("query_id", "terms AS asked"), "query_id")
        .selectExpr(
            "query_id AS search_id",
            "place",
            "item_id AS record_id",
            "similarity AS vector_score",
            "size(array_intersect(asked, terms)) / greatest(size(asked), 1) AS text_score",
            "score",
        )
    )


@job
def rag_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunks: int = 3,
    faqs: int = 2,
) -> DataFrame:
    """Build RAG context from each query's most similar chunks and FAQs, and write the full prompts to `prompts`."""
    queries = read_searches(spark, data_dir, F.col("title").alias("question"))
    candidates = to_search_items(
        read_vector_records(spark, data_dir, "chunk", "faq"),
        "title",
        fill_null("body", "").alias("body"),
        F.expr("kind = 'faq' AS is_faq"),
    )
    rankings = [
        Ranking("chunk", chunks, allowed=lambda block: ~block.flag("is_faq")),
        Ranking("faq", faqs, allowed=lambda block: block.flag("is_faq")),
    ]
    relevance = format_decimal("similarity", 3)
    passage = F.when(
        F.col("is_faq"), F.format_string(FAQ_BLOCK, relevance, "title", "body")
    ).otherwise(F.format_string(CHUNK_BLOCK, "place", relevance, "body"))
    contexts = (
        nearest(
            queries.drop("question"),
            candidates,
            rankings,
            carry=["title", "body", "is_faq"],
        )
        .groupBy("query_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("is_faq", "place", passage.alias("text")))
            ).alias("blocks")
        )
    )
    prompts_table = StoredTable(output_folder(spark, out_dir, "rag") / "prompts")
    prompts_table.replace(
        queries.join(contexts, "query_id", "left")
        .select(
            F.col("query_id").alias("search_id"),
            "question",
            F.concat_ws("\n\n", "blocks.text").alias("context"),
        )
        .withColumn("prompt", F.format_string(PROMPT, "context", "question"))
    )
    return prompts_table.read().drop("prompt")
