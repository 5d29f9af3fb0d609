"""Point of interest (POI) jobs: proximity search, aggregation, projection and buffering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.geometry import circle, distance_km, edges_of, length_km
from fleetlake.functions.projections import utm_north, web_mercator
from fleetlake.operators.nearest_points import nearest_points
from fleetlake.operators.profiling import breakdown
from fleetlake.plans.geo.layers import features, in_country, points
from fleetlake.plans.geo.vehicles import latest_fixes, read_fixes
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import output_folder

DRIVING_KMH = 110
METRES_PER_DEGREE = 111_320


@job
def pois_within_radius(
    spark: SparkSession,
    data_dir: str,
    lon: float = -3.7038,
    lat: float = 40.4168,
    radius_km: float = 5,
    category: str | None = None,
    min_rating: float | None = None,
) -> DataFrame:
    """Return the POIs within `radius_km` of a location, with their distance and estimated driving time."""
    pois = points(spark, data_dir, "poi")
    if category is not None:
        pois = pois.filter(F.col("category") == category)
    if min_rating is not None:
        pois = pois.filter(F.col("rating").between(min_rating, 5))
    return (
        pois.select(
            "feature_id",
            "category",
            "rating",
            distance_km(F.lit(lon), F.lit(lat), "lon", "lat").alias("distance_km"),
        )
        .filter(F.col("distance_km") <= radius_km)
        .withColumn("drive_minutes", F.col("distance_km") / DRIVING_KMH * 60)
    )


@job
def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's direct distance between endpoints, its length, and the driving time for that length."""
    return (
        features(spark, data_dir, "route")
        .selectExpr("*", "shape[0] AS start", "element_at(shape, -1) AS end")
        .select(
            "feature_id",
            "feature_name",
            distance_km("start.lon", "start.lat", "end.lon", "end.lat").alias(
                "direct_km"
            ),
            length_km(edges_of("shape")).alias("length_km"),
        )
        .withColumn("drive_minutes", F.col("length_km") / DRIVING_KMH * 60)
    )


@job
def nearest_pois(
    spark: SparkSession, data_dir: str, category: str = "restaurante", count: int = 5
) -> DataFrame:
    """Find the `count` active POIs of a category nearest to each vehicle's latest position, with no distance limit."""
    vehicles = latest_fixes(read_fixes(spark, data_dir)).withColumnRenamed(
        "vehicle_id", "origin_id"
    )
    pois = points(spark, data_dir, "poi").filter(
        (F.col("category") == category) & F.col("is_active")
    )
    nearest = nearest_points(
        vehicles, pois.withColumnRenamed("feature_id", "target_id"), count
    )
    return nearest.withColumnsRenamed(
        {
            "origin_id": "vehicle_id",
            "target_id": "feature_id",
            "distance": "distance_km",
        }
    )


@job
def poi_stats(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Compute the POI count and average rating, overall and for the top categories and cities by POI count."""
    pois = read_table(spark, data_dir, "geo_features").filter("layer = 'poi'")
    measures = [
        F.count("*").alias("pois"),
        F.expr("avg(rating) FILTER (WHERE rating BETWEEN 0 AND 5) AS avg_rating"),
    ]
    dimensions = {"category": "category", "city": "city"}
    return breakdown(
        pois,
        dimensions,
        measures,
        largest_by="pois",
        limits=dict.fromkeys(dimensions, count),
    )


@job
def poi_projection(spark: SparkSession, data_dir: str, utm_zone: int = 30) -> DataFrame:
    """Project the POIs within the country to Web Mercator and the given UTM zone, in metres."""
    lon, lat = F.col("lon"), F.col("lat")
    return (
        points(spark, data_dir, "poi")
        .filter(in_country(lon, lat))
        .select("feature_id", *web_mercator(lon, lat), *utm_north(lon, lat, utm_zone))
        .toDF("feature_id", "mercator_x", "mercator_y", "utm_x", "utm_y")
    )


@job
def poi_influence_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_m: float = 500,
) -> DataFrame:
    """Append a circular buffer zone to the `zones` table for each POI that does not have one yet."""
    buffers = points(spark, data_dir, "poi").select(
        "feature_id",
        "feature_name",
        "city",
        F.lit("zona_influencia").alias("category"),
        circle("lon", "lat", radius_m / METRES_PER_DEGREE).alias("shape"),
    )
    zones_table = StoredTable(
        output_folder(spark, out_dir, "influence-zones") / "zones"
    )
    zones_table.append_new(buffers, ["feature_id"])
    return zones_table.read().selectExpr(
        "feature_id", "category", "shape.lon AS ring_lon", "shape.lat AS ring_lat"
    )
