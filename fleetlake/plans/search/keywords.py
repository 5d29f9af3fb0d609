"""Keyword search over documents using a persisted full-text index.

The index is stored in `<out_dir>/text_index`, so jobs in this module share it when given the same `out_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.operators.ranking import top_per_group
from fleetlake.operators.text_index import TextIndex
from fleetlake.operators.vector_search import Ranking, nearest
from fleetlake.plans.search.records import (
    read_documents,
    read_searches,
    read_vector_records,
)
from fleetlake.sources.tables import literal_table
from fleetlake.sources.workspace import output_folder

AD_HOC_SEARCH_ID = -1


@job
def ranked_keyword_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text: str | None = None,
    count: int = 8,
    rebuild: bool = False,
) -> DataFrame:
    """Rank documents by BM25 for every stored query, or for the ad hoc query `text`.

    Document bodies are scored without stemming or stop word removal. Queries read only the persisted index, which is
    built first if it is missing or `rebuild` is set. An ad hoc query has id -1.
    """
    index = TextIndex(output_folder(spark, out_dir, "keyword-search") / "text_index")
    if rebuild or not index.table.exists():
        index.build(
            read_vector_records(spark, data_dir, "document").selectExpr(
                "record_id AS item_id", "body AS text"
            )
        )
    if text is None:
        queries = read_vector_records(spark, data_dir, "search").selectExpr(
            "record_id AS query_id", "title AS text"
        )
    else:
        queries = literal_table(
            spark, [(AD_HOC_SEARCH_ID, text)], "query_id bigint, text string"
        )
    hits = index.search(queries, count)
    return hits.selectExpr(
        "query_id AS search_id",
        "place",
        "item_id AS record_id",
        "matched_terms",
        "score",
    )


@job
def fused_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 8,
    depth: int = 50,
    damping: int = 60,
) -> DataFrame:
    """Rank documents for every query by reciprocal rank fusion (RRF) of the cosine and BM25 rankings.

    The two scores are on different scales, so each ranking contributes 1 / (`damping` + rank) for its top `depth`
    documents. Queries and documents without a usable embedding can still match by keyword.
    """
    keyword_hits = ranked_keyword_search(spark, data_dir, out_dir, count=depth)
    vector_hits = nearest(
        read_searches(spark, data_dir),
        read_documents(spark, data_dir),
        [Ranking("cosine", depth)],
    )
    ranks = vector_hits.selectExpr(
        "query_id AS search_id", "item_id AS record_id", "place AS vector_place"
    ).join(
        keyword_hits.selectExpr("search_id", "record_id", "place AS text_place"),
        ["search_id", "record_id"],
        "full",
    )
    rrf_score = sum(
        F.coalesce(1 / (damping + F.col(rank_col)), F.lit(0.0))
        for rank_col in ("vector_place", "text_place")
    )
    fused = top_per_group(
        ranks.withColumn("score", rrf_score),
        ["search_id"],
        [F.desc("score"), "record_id"],
        count,
    )
    return fused.select(
        "search_id", "place", "record_id", "vector_place", "text_place", "score"
    )
