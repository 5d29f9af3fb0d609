"""Product recommendations based on item-to-item similarity and user viewing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.operators.vector_index import neighbour_graph
from fleetlake.operators.vector_search import Ranking, mean_vectors, nearest
from fleetlake.plans.search.records import to_search_items, read_vector_records
from fleetlake.sources.stored import ControlTable
from fleetlake.sources.workspace import output_folder


@job
def similar_products(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    reach: float | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Find each product's approximate nearest neighbours with over 95% recall, or exact ones when `reach` is 1.

    By default, the search is widened until a sample meets that recall. The reach and recall are written to `report`.
    """
    graph = neighbour_graph(
        to_search_items(read_vector_records(spark, data_dir, "product")), count, reach
    )
    report_table = ControlTable(
        output_folder(spark, out_dir, "similar-products") / "report"
    )
    report_table.upsert(reach=graph.reach, recall=graph.recall)
    return graph.links.selectExpr(
        "query_id AS product_id", "item_id AS similar_id", "place", "similarity"
    )


@job
def profile_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend the unseen products nearest to the mean embedding of each user's viewed products."""
    products = to_search_items(
        read_vector_records(spark, data_dir, "product"),
        "price",
        "code",
        F.array("code").alias("codes"),
    )
    profiles = read_vector_records(spark, data_dir, "profile").selectExpr(
        "record_id AS query_id", "array_distinct(array_compact(seen_codes)) AS codes"
    )
    viewed_products = profiles.select(
        "query_id", F.explode("codes").alias("code")
    ).join(products, "code")
    user_embeddings = (
        mean_vectors(viewed_products, "query_id")
        .filter("exists(embedding, value -> value != 0)")
        .join(profiles, "query_id")
    )
    unseen_ranking = Ranking(
        "affinity", count, allowed=lambda block: block.shared_terms("codes") == 0
    )
    return nearest(
        user_embeddings, products, [unseen_ranking], carry=["price"]
    ).selectExpr(
        "query_id AS profile_id",
        "place",
        "item_id AS record_id",
        "price",
        "similarity AS affinity",
    )
