"""Zone measurements and spatial relationships with points, routes and other zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions import geometry
from fleetlake.operators.coverage import union_area
from fleetlake.operators.ranking import top_overall
from fleetlake.operators.spatial_join import box_join, box_pairs, point_join
from fleetlake.plans.geo.layers import features, outlines, points
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import output_folder


@job
def shape_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, longest: int = 5
) -> DataFrame:
    """Compute the length of every route and road, and the perimeter, area and centroid of every zone.

    Writes the longest routes, along with the total length of all routes, to the `longest_routes` table.
    """
    is_zone = F.col("layer") == "zone"
    has_area = F.col("ring.area") >= geometry.MIN_AREA
    measures = (
        features(spark, data_dir, "route", "road", "zone")
        .withColumn("edges", geometry.edges_of("shape"))
        .withColumn("ring", F.when(is_zone, geometry.area_and_centre("edges")))
        .select(
            "feature_id",
            "layer",
            geometry.length_km("edges").alias("length_km"),
            F.when(is_zone, geometry.area_km2(F.col("ring"))).alias("area_km2"),
            F.when(has_area, F.col("ring.lon")).alias("centroid_lon"),
            F.when(has_area, F.col("ring.lat")).alias("centroid_lat"),
        )
    )
    routes = measures.filter("layer = 'route'").select("feature_id", "length_km")
    longest_routes = top_overall(routes, [F.desc("length_km"), "feature_id"], longest)
    StoredTable(
        output_folder(spark, out_dir, "shape-measures") / "longest_routes"
    ).replace(
        longest_routes.withColumn(
            "all_routes_km", routes.agg(F.sum("length_km")).scalar()
        )
    )
    return measures


@job
def pois_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every point of interest to each zone that contains it. Points on a zone's boundary count as outside."""
    pois = points(spark, data_dir, "poi").select(
        "feature_id", "category", geometry.box_around("lon", "lat").alias("box")
    )
    return (
        point_join(outlines(features(spark, data_dir, "zone")), pois)
        .filter(
            geometry.strictly_inside(
                "a.edges", F.col("b.box.west"), F.col("b.box.south")
            )
        )
        .selectExpr("a.feature_id AS zone_id", "b.feature_id AS poi_id", "b.category")
    )


@job
def route_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that each route crosses, touches or lies within."""
    return (
        box_join(
            outlines(features(spark, data_dir, "route")),
            outlines(features(spark, data_dir, "zone")),
        )
        .filter(
            geometry.first_vertex_in_ring("a.edges", "b.edges")
            | geometry.boundaries_intersect("a", "b")
        )
        .selectExpr("a.feature_id AS route_id", "b.feature_id AS zone_id")
    )


@job
def zone_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair of intersecting zones as touching, overlapping, equal, or one containing the other."""
    zones = outlines(features(spark, data_dir, "zone"))
    a = F.col("a.edges")
    b = F.col("b.edges")
    # The bounding boxes of most adjacent zones only touch. Such zones cannot overlap, so skip the overlay for them.
    boxes_overlap = F.expr("""
        a.box.west < b.box.east AND b.box.west < a.box.east AND a.box.south < b.box.north AND b.box.south < a.box.north
    """)
    return (
        box_pairs(zones)
        .filter(
            geometry.first_vertex_in_ring(a, b)
            | geometry.first_vertex_in_ring(b, a)
            | geometry.boundaries_intersect("a", "b")
        )
        .withColumn(
            "kinds", F.when(boxes_overlap, geometry.overlay(a, b)).otherwise(F.array())
        )
        .select(
            F.col("a.feature_id").alias("zone_a"),
            F.col("b.feature_id").alias("zone_b"),
            geometry.ring_relation(a, b, F.col("kinds")).alias("relation"),
        )
    )


@job
def zone_union_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union area of each city's zones, counting overlaps once, to within about 1%."""
    return union_area(features(spark, data_dir, "zone"), "city").withColumnRenamed(
        "rings", "zones"
    )
