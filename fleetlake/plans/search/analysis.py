"""Document embedding analysis: near-duplicates, similarity distribution, category centroids and clustering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import fill_null, make_struct, explode_records
from fleetlake.operators.clustering import assign_cluster, k_means
from fleetlake.operators.vector_pairs import (
    compare_within_groups,
    count_pairs_by_similarity,
    extreme_pairs,
    mean_similarity,
    similar_pairs,
)
from fleetlake.operators.vector_search import mean_vectors
from fleetlake.plans.search.records import read_documents
from fleetlake.sources.workspace import materialize

# Histogram bands in ascending order, and the lower bound of every band except the first.
SIMILARITY_BANDS = ("distinct", "slightly", "somewhat", "similar", "very_similar")
BAND_THRESHOLDS = (0.3, 0.5, 0.7, 0.9)


@job
def near_duplicate_documents(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.95
) -> DataFrame:
    """Find near-duplicate document pairs. Recall is 100% for identical embeddings and about 99.5% or more otherwise."""
    return similar_pairs(read_documents(spark, data_dir), min_similarity)


@job
def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of document pairs in each cosine similarity band.

    Each document is compared with a deterministic random sample of several hundred others.
    """
    documents = read_documents(spark, data_dir)
    num_docs = documents.count()

    def band_share(band_no: int) -> Column:
        return fill_null(
            F.try_divide(
                F.sum(F.when(F.col("band_no") == band_no, F.col("pairs"))),
                F.sum("pairs"),
            ),
            0.0,
        )

    pair_counts = count_pairs_by_similarity(documents, num_docs, BAND_THRESHOLDS)
    shares = pair_counts.agg(
        *[
            band_share(band_no).alias(band)
            for band_no, band in enumerate(SIMILARITY_BANDS)
        ]
    )
    bands = shares.select(
        explode_records(
            *[
                make_struct(band=band, share=F.col(band))
                for band in reversed(SIMILARITY_BANDS)
            ]
        )
    )
    return bands.withColumn(
        "total_pairs", F.lit(num_docs * (num_docs - 1) // 2).cast("bigint")
    )


@job
def similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean pairwise cosine similarity and the approximate least and most similar document pairs.

    The mean is exact. At most one pair in 10,000 is more extreme than either reported pair. If there are no pairs,
    every column except the count is null.
    """
    documents = read_documents(spark, data_dir)
    num_docs = documents.count()
    pair = F.struct("similarity", "id_a", "id_b")
    extremes = extreme_pairs(documents, num_docs).agg(
        F.min(pair).alias("min"), F.max(pair).alias("max")
    )
    return extremes.select(
        F.lit(num_docs * (num_docs - 1) // 2).cast("bigint").alias("total_pairs"),
        mean_similarity(documents).alias("mean_similarity"),
        *[
            F.col(stat)[field].alias(f"{stat}_{field}")
            for stat in extremes.columns
            for field in ("similarity", "id_a", "id_b")
        ],
    )


@job
def category_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding of each document category."""
    centroids = mean_vectors(read_documents(spark, data_dir, "category"), "category")
    return centroids.toDF("category", "documents", "centroid")


@job
def centroid_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between document category centroids."""
    documents = read_documents(spark, data_dir, "category").filter(
        "category IS NOT NULL"
    )
    centroids = materialize(mean_vectors(documents, "category"))
    return compare_within_groups(centroids, [], "category").toDF(
        "category_a", "category_b", "similarity"
    )


@job
def document_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 5,
    starts: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cluster documents with k-means (best of `starts` runs) and label each cluster with its most frequent category."""
    documents = materialize(read_documents(spark, data_dir, "category"))
    model = k_means(documents, clusters, starts, seed)
    cluster_col = (
        assign_cluster(spark, model)
        if model
        else make_struct(cluster_no=0, distance=0.0)
    )
    assignments = materialize(
        documents.select("item_id", "category", cluster_col.alias("cluster")).select(
            "*", "cluster.*"
        )
    )
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("count"), "category")
    )
    summaries = (
        assignments.groupBy("cluster_no", "category")
        .count()
        .groupBy("cluster_no")
        .agg(
            F.sum("count").alias("cluster_size"),
            F.min_by("category", category_sort_key).alias("dominant_category"),
        )
    )
    # Safe to broadcast: there is one row per cluster, and `k_means` limits the number of clusters.
    return assignments.join(F.broadcast(summaries), "cluster_no").selectExpr(
        "item_id AS record_id",
        "cluster_no",
        "distance",
        "cluster_size",
        "dominant_category",
    )
