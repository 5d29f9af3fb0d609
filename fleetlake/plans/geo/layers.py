"""Map layer readers and geometry validation rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import first_matching_label, map_value
from fleetlake.functions.geometry import bounding_box, edges_of, is_valid_coordinate
from fleetlake.sources.tables import read_table

GEOMETRY_TYPES = {
    "poi": "Point",
    "hospital": "Point",
    "sensor": "Point",
    "route": "LineString",
    "road": "LineString",
    "zone": "Polygon",
}

# The country's bounding box in degrees: west, south, east, north.
COUNTRY_BOX = (-10, 35, 5, 44)


def geometry_type() -> Column:
    return map_value("layer", GEOMETRY_TYPES)


def in_country(lon: Column, lat: Column) -> Column:
    west, south, east, north = COUNTRY_BOX
    return (lon > west) & (lon < east) & (lat > south) & (lat < north)


def shape_reject_reason() -> Column:
    """Return the first validation rule that a feature's geometry fails, or null if it is valid."""
    geom_type = geometry_type()
    num_vertices = F.array_size("shape")
    reject_rules = {
        "bad_layer": geom_type.isNull(),
        "no_shape": F.expr("shape IS NULL OR size(shape) = 0"),
        "bad_coordinate": ~F.forall(
            "shape", lambda vertex: is_valid_coordinate(vertex.lon, vertex.lat)
        ),
        "bad_size": F.when(geom_type == "Point", num_vertices != 1)
        .when(geom_type == "LineString", num_vertices < 2)
        .otherwise(num_vertices < 4),
        "open_ring": (geom_type == "Polygon")
        & F.expr("try_element_at(shape, 1) != try_element_at(shape, -1)"),
    }
    return first_matching_label(reject_rules)


def features(spark: SparkSession, data_dir: str, *layers: str) -> DataFrame:
    """Read the features with valid geometry from the given layers."""
    return read_table(spark, data_dir, "geo_features").filter(
        F.col("layer").isin(*layers) & shape_reject_reason().isNull()
    )


def points(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """Read the valid features of a point layer and add `lon` and `lat` columns."""
    return features(spark, data_dir, layer).selectExpr(
        "*", "get(shape, 0).lon AS lon", "get(shape, 0).lat AS lat"
    )


def outlines(shapes: DataFrame) -> DataFrame:
    """Convert lines or rings to the spatial join input schema: `feature_id`, `edges` and `box`."""
    return shapes.select(
        "feature_id",
        edges_of("shape").alias("edges"),
        bounding_box("shape").alias("box"),
    )
