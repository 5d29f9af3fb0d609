"""Map feature ingestion and export to WKT, GeoJSON and KML."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import finite_or_null, first_matching_label
from fleetlake.functions.geo_formats import (
    parse_shape,
    to_geojson_feature,
    to_kml,
    to_wkt,
)
from fleetlake.functions.json import json_object
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.operators.reconcile import require_same_rows
from fleetlake.plans.geo.layers import (
    features,
    geometry_type,
    in_country,
    shape_reject_reason,
)
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize, output_folder

# Maps each GeoJSON property name to its source column.
PROPERTIES = {
    "id": "feature_id",
    "nombre": "feature_name",
    "categoria": "category",
    "ciudad": "city",
    "valoracion": "rating",
    "poblacion": "population",
}


def validate_features(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Add an `outcome` column: 'loaded', or the first validation rule that the feature fails.

    For duplicate sensor codes, a previously loaded sensor takes precedence, then the lowest `feature_id`.
    """
    first_vertex = F.get("shape", 0)
    reject_rules = {
        "bad_rating": ~F.col("rating").between(0, 5),
        "outside_box": (F.col("layer") == "poi")
        & ~in_country(first_vertex.lon, first_vertex.lat),
    }
    validated = raw.withColumn(
        "outcome",
        F.coalesce(shape_reject_reason(), first_matching_label(reject_rules, "loaded")),
    )
    needs_code_check = F.expr(
        "layer = 'sensor' AND code IS NOT NULL AND outcome = 'loaded'"
    )
    incoming_sensors = validated.filter(needs_code_check)
    existing_sensors = existing.filter("layer = 'sensor'").selectExpr(
        "code", "false AS is_new", "feature_id"
    )
    candidates = existing_sensors.union(
        incoming_sensors.selectExpr("code", "true", "feature_id")
    )
    code_owners = broadcast_if_small(
        candidates.groupBy("code").agg(
            F.expr("min((is_new, feature_id)).feature_id AS owner")
        )
    )
    outcome = F.expr("if(feature_id = owner, outcome, 'repeated_code')")
    resolved_sensors = incoming_sensors.join(code_owners, "code").withColumn(
        "outcome", outcome
    )
    return validated.filter(~needs_code_check).unionByName(
        resolved_sensors.drop("owner")
    )


@job
def geo_feature_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid map features and quarantine the rest, including POIs outside the country and duplicate sensor codes.

    Writes `features` (partitioned by layer), `quarantine` and `outcome_counts`. Already stored features are skipped.
    """
    folder = output_folder(spark, out_dir, "map")
    raw = read_table(spark, data_dir, "geo_features")
    target = StoredTable(folder / "features", partition_by=["layer"])
    validated = materialize(
        validate_features(raw, target.read() if target.exists() else raw.limit(0))
    )
    target.append_new(
        validated.filter("outcome = 'loaded'").drop("outcome"), ["feature_id"]
    )
    StoredTable(folder / "quarantine").append_new(
        validated.filter("outcome != 'loaded'"), ["feature_id"]
    )
    StoredTable(folder / "outcome_counts").replace(validated.groupBy("outcome").count())
    return validated.select("feature_id", "layer", "outcome")


def read_geojson_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Read `feature_id`, `feature_name` and `shape` from newline-delimited GeoJSON Features."""
    schema = "properties struct<id bigint, nombre string>, geometry struct<coordinates string>"
    return (
        spark.read.schema(schema)
        .json(folder, mode="FAILFAST")
        .select(
            F.col("properties.id").alias("feature_id"),
            F.col("properties.nombre").alias("feature_name"),
            parse_shape("geometry.coordinates").alias("shape"),
        )
    )


@job
def geo_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Export POIs, routes and zones as WKT, GeoJSON and KML, optionally filtered by `city`.

    Also writes newline-delimited GeoJSON, partitioned by layer, to a new directory under `geojson`. The job fails
    unless those files round-trip to the same features and coordinates.
    """
    exported = features(spark, data_dir, "poi", "route", "zone")
    if city is not None:
        exported = exported.filter(F.col("city") == city)
    properties = json_object(
        *[F.col(column).alias(name) for name, column in PROPERTIES.items()]
    )
    encoded = exported.withColumns(
        {"geometry_type": geometry_type(), "rating": finite_or_null("rating")}
    ).select(
        "layer",
        "feature_id",
        "geometry_type",
        to_wkt("geometry_type", "shape").alias("wkt"),
        to_geojson_feature("geometry_type", "shape", properties).alias("geojson"),
        to_kml("geometry_type", "shape").alias("kml"),
    )
    export_path = str(
        output_folder(spark, out_dir, "map-export") / "geojson" / uuid.uuid4().hex
    )
    encoded.select("layer", "geojson").write.partitionBy("layer").text(export_path)
    read_back = read_geojson_shapes(spark, export_path)
    require_same_rows(
        exported.select(*read_back.columns),
        read_back,
        f"GeoJSON export to {export_path}",
    )
    return encoded.drop("layer")
