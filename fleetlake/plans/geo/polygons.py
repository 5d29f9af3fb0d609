"""Assemble, export, measure and intersect zones as polygons with holes and as multipolygons."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions import areas, clipping, geometry
from fleetlake.functions.columns import fill_null
from fleetlake.functions.geo_formats import (
    area_to_geojson,
    area_to_wkt,
    as_feature,
    parse_area,
)
from fleetlake.functions.json import json_object
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.reconcile import require_same_rows
from fleetlake.operators.spatial_join import box_join, box_pairs, point_join
from fleetlake.plans.geo.layers import features, outlines, points
from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import materialize, output_folder


def _find_holes(rings: DataFrame) -> DataFrame:
    """Return a (`feature_id`, `hole_id`) row for each hole of each ring. The input rings must be distinct."""
    a, b = F.col("a.edges"), F.col("b.edges")
    box_contains = F.expr("""
        a.box.west < b.box.west AND b.box.east < a.box.east AND a.box.south < b.box.south AND b.box.north < a.box.north
    """)
    nested = box_join(rings, rings).filter(
        box_contains
        & geometry.first_vertex_in_ring(b, a)
        & ~geometry.boundaries_intersect("a", "b")
    )
    outer_ids = nested.groupBy("b.feature_id").agg(
        F.collect_list("a.feature_id").alias("outer")
    )
    inner_rings = materialize(rings.join(outer_ids, "feature_id"))

    # An inner ring cannot be a hole of an outer ring if it intersects a lower-id ring inside that same outer ring.
    intersects = (
        geometry.first_vertex_in_ring(a, b)
        | geometry.first_vertex_in_ring(b, a)
        | geometry.boundaries_intersect("a", "b")
    )
    sibling_pairs = box_pairs(inner_rings).filter("arrays_overlap(a.outer, b.outer)")
    excluded = sibling_pairs.filter(intersects).selectExpr(
        "explode(a.outer) AS feature_id", "b.feature_id AS hole_id"
    )
    candidates = inner_rings.selectExpr("feature_id AS hole_id", "outer").withColumn(
        "feature_id", F.explode("outer")
    )
    return candidates.join(
        excluded.distinct(), ["feature_id", "hole_id"], "left_anti"
    ).drop("outer")


def assemble_polygons(zones: DataFrame) -> DataFrame:
    """Add sorted `hole_ids` and an `area` polygon with those holes to each ring (`feature_id`, `shape`).

    A ring strictly inside another becomes one of its holes, unless its boundary or interior intersects another such
    ring with a lower id. Holes are therefore disjoint. Identical rings are deduplicated before comparison, since only
    the one with the lowest id can be a hole.
    """
    zones = zones.withColumn("twins", F.sha2(F.to_json("shape"), 256))
    deduped = zones.groupBy("twins").agg(
        F.min("feature_id").alias("feature_id"), F.first("shape").alias("shape")
    )
    distinct_rings = materialize(deduped)
    shapes = distinct_rings.selectExpr("feature_id AS hole_id", "shape")
    holes = (
        join_lookup(
            _find_holes(outlines(distinct_rings)),
            shapes,
            ["hole_id"],
            salt_by="feature_id",
        )
        .groupBy("feature_id")
        .agg(F.sort_array(F.collect_list(F.struct("hole_id", "shape"))).alias("holes"))
        .join(distinct_rings.select("feature_id", "twins"), "feature_id")
        .drop("feature_id")
    )
    return (
        join_lookup(zones, holes, ["twins"], "left", salt_by="feature_id")
        .withColumn("holes", F.coalesce("holes", F.array()))
        .withColumns(
            {
                "hole_ids": F.col("holes.hole_id"),
                "area": F.array(F.concat(F.array("shape"), "holes.shape")),
            }
        )
        .drop("twins", "holes")
    )


def multipolygons(polygons: DataFrame, *keys: str) -> DataFrame:
    """Collect polygons into one multipolygon `area` per combination of non-null keys, with parts ordered by id."""
    parts = F.flatten(
        F.sort_array(F.collect_list(F.struct("feature_id", "area")))["area"]
    )
    return polygons.dropna(subset=list(keys)).groupBy(*keys).agg(parts.alias("area"))


def points_in_areas(shapes: DataFrame, pois: DataFrame) -> DataFrame:
    """Return a (`feature_id`, `point_id`) row for each point (`lon`, `lat`) strictly inside a valid `area`.

    Each part is joined on its own bounding box, which avoids searching the gaps between the parts of a multipolygon.
    """
    parts = shapes.select("feature_id", F.explode("area").alias("part")).select(
        "feature_id",
        areas.edges_by_part(F.array("part")).alias("borders"),
        geometry.bounding_box(F.col("part")[0]).alias("box"),
    )
    return (
        point_join(
            parts,
            pois.select("feature_id", geometry.box_around("lon", "lat").alias("box")),
        )
        .filter(areas.holds("a.borders", F.col("b.box.west"), F.col("b.box.south")))
        .selectExpr("a.feature_id", "b.feature_id AS point_id")
        .distinct()
    )


def measure_areas(shapes: DataFrame, pois: DataFrame) -> DataFrame:
    """Add `area_km2` and `poi_count` (POIs strictly inside) for each `area`. Both are null for invalid geometries."""
    is_valid = areas.is_valid_area("area")
    counts = (
        points_in_areas(shapes.filter(is_valid), pois).groupBy("feature_id").count()
    )
    measures = {"area_km2": areas.area_km2("area"), "poi_count": fill_null("count", 0)}
    measure_cols = [
        F.when(is_valid, value).alias(name) for name, value in measures.items()
    ]
    return shapes.join(counts, "feature_id", "left").select(
        *shapes.columns, *measure_cols
    )


def export_areas(shapes: DataFrame, folder: SharedPath, multi: bool) -> None:
    """Export each `area` and its attributes to new `wkt` (Parquet) and `geojson` (one Feature per line) folders.

    Raises unless both formats round-trip with the same parts, rings and vertices.
    """
    spark = shapes.sparkSession
    attributes = shapes.drop("area")
    shapes.select(
        *attributes.columns, area_to_wkt("area", multi).alias("wkt")
    ).write.parquet(str(folder / "wkt"))
    feature_json = as_feature(
        area_to_geojson("area", multi), json_object(*attributes.columns)
    )
    shapes.select(feature_json).write.text(str(folder / "geojson"))

    properties = F.from_json(
        F.get_json_object("value", "$.properties"), attributes.schema
    ).alias("properties")
    from_wkt = spark.read.parquet(str(folder / "wkt")).withColumn(
        "area", parse_area("wkt")
    )
    from_geojson = spark.read.text(str(folder / "geojson")).select(
        properties, parse_area("value").alias("area")
    )
    round_tripped = from_wkt[shapes.columns].union(
        from_geojson.select("properties.*", "area")[shapes.columns]
    )
    require_same_rows(shapes.union(shapes), round_tripped, f"export to {folder}")


@job
def zone_polygons_with_holes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a polygon for each zone, with nested zones as holes, and compute its area and POI count.

    Writes all `polygons`, and the `multipolygons` per city and category, to a new folder under `exports` as both WKT
    and GeoJSON. The job fails unless the exports round-trip unchanged.
    """
    zones = features(spark, data_dir, "zone").select(
        "feature_id", "city", "category", "shape"
    )
    polygons = materialize(assemble_polygons(zones).drop("shape"))
    export_dir = (
        output_folder(spark, out_dir, "polygons") / "exports" / uuid.uuid4().hex
    )
    export_areas(
        polygons.select("feature_id", "area"), export_dir / "polygons", multi=False
    )
    export_areas(
        materialize(multipolygons(polygons, "city", "category")),
        export_dir / "multipolygons",
        multi=True,
    )
    return measure_areas(polygons, points(spark, data_dir, "poi")).select(
        "feature_id",
        "hole_ids",
        area_to_wkt("area", multi=False, decimals=8).alias("wkt"),
        "area_km2",
        "poi_count",
    )


@job
def polygon_measures(
    spark: SparkSession, data_dir: str, shapes_path: str | None = None
) -> DataFrame:
    """Compute the part count, hole count, area, perimeter and POI count of each polygon or multipolygon.

    `shapes_path` is a Parquet table with a unique `name` and a `geometry` in WKT or GeoJSON. By default, each city's
    zones, including their holes, form one multipolygon. Unparseable geometries and those with unclosed rings yield
    nulls. Where parts overlap, the area is counted twice but each POI only once.
    """
    if shapes_path:
        shapes = spark.read.parquet(shapes_path).select(
            "name", parse_area("geometry").alias("area")
        )
    else:
        zones = features(spark, data_dir, "zone").select(
            "feature_id", F.col("city").alias("name"), "shape"
        )
        shapes = multipolygons(assemble_polygons(zones), "name")
    validated = shapes.select(
        "name", F.when(areas.is_valid_area("area"), F.col("area"))
    ).toDF("feature_id", "area")
    return measure_areas(materialize(validated), points(spark, data_dir, "poi")).select(
        F.col("feature_id").alias("name"),
        F.array_size("area").alias("parts"),
        (F.array_size(F.flatten("area")) - F.array_size("area")).alias("holes"),
        "area_km2",
        geometry.length_km(F.flatten(areas.edges_by_part("area"))).alias("border_km"),
        "poi_count",
    )


@job
def zone_intersections(
    spark: SparkSession, data_dir: str, min_km2: float = 1e-9
) -> DataFrame:
    """Return the intersection of each pair of overlapping zones as a WKT multipolygon, along with its area.

    Pairs that only touch, or overlap by less than `min_km2`, are excluded.
    """
    zones = outlines(features(spark, data_dir, "zone")).withColumn(
        "levels", clipping.ring_sweep_levels("edges")
    )
    boxes_overlap = F.expr("""
        a.box.west < b.box.east AND b.box.west < a.box.east AND a.box.south < b.box.north AND b.box.south < a.box.north
    """)
    # Wrap the intersection in a generator so that the filter on its size does not evaluate it a second time.
    intersection = F.explode(F.array(clipping.intersect_rings(F.col("a"), F.col("b"))))
    return (
        box_pairs(zones)
        .filter(boxes_overlap)
        .select(
            F.col("a.feature_id").alias("zone_a"),
            F.col("b.feature_id").alias("zone_b"),
            intersection.alias("area"),
        )
        .withColumn("shared_km2", clipping.sphere_area_km2("area"))
        .filter((F.size("area") > 0) & (F.col("shared_km2") >= min_km2))
        .withColumn("wkt", area_to_wkt("area", multi=True, decimals=clipping.DECIMALS))
        .drop("area")
    )
