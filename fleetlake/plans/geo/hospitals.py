"""Hospital coverage, modelled as a disc in planar lon/lat degrees whose radius depends on the care level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import map_value
from fleetlake.functions.geometry import (
    KM2_PER_SQUARE_DEGREE,
    box_around,
    circle,
    circle_intersection_area,
    disc_intersects_ring,
)
from fleetlake.operators.ranking import number_rows
from fleetlake.operators.spatial_join import box_join, box_pairs
from fleetlake.plans.geo.layers import features, outlines, points
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import output_folder

# Coverage radius in degrees, by care level.
COVERAGE_RADII = {1: 0.005, 2: 0.02, 3: 0.05}


def _coverage_discs(spark: SparkSession, data_dir: str) -> DataFrame:
    # Pad the bounding box by an epsilon so that boundary cases are decided by the exact predicate alone.
    return (
        points(spark, data_dir, "hospital")
        .filter(F.col("care_level").isin(*COVERAGE_RADII))
        .select(
            "feature_id",
            "lon",
            "lat",
            map_value("care_level", COVERAGE_RADII).alias("radius"),
        )
        .withColumn("box", box_around("lon", "lat", F.col("radius") + 1e-9))
    )


@job
def hospital_coverage_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank districts with no hospital coverage by descending population. Writes each hospital's area to `coverage`."""
    coverage = StoredTable(
        output_folder(spark, out_dir, "hospital-coverage") / "coverage"
    )
    coverage.replace(
        _coverage_discs(spark, data_dir).withColumn(
            "shape", circle("lon", "lat", F.col("radius"))
        )
    )

    districts = features(spark, data_dir, "zone").filter("category = 'barrio'")
    # Identical discs intersect the same districts, so deduplicate them before the join.
    discs = (
        coverage.read()
        .groupBy("lon", "lat", "radius", "box")
        .agg(F.min("feature_id").alias("feature_id"))
    )
    covered_ids = (
        box_join(outlines(districts), discs)
        .filter(
            disc_intersects_ring(
                "a.edges", F.col("b.lon"), F.col("b.lat"), F.col("b.radius")
            )
        )
        .select("a.feature_id")
        .distinct()
    )
    uncovered = districts.select(
        "feature_id", "feature_name", "city", "population"
    ).join(covered_ids, "feature_id", "left_anti")
    return number_rows(uncovered, [F.desc("population"), "feature_id"], "place")


@job
def hospital_coverage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital pairs with overlapping coverage and their intersection area in square kilometres."""
    discs = _coverage_discs(spark, data_dir)
    overlap_area = circle_intersection_area(
        F.col("gap"), F.col("a.radius"), F.col("b.radius")
    )
    km2_per_square_degree = (
        F.expr("cos(radians((a.lat + b.lat) / 2))") * KM2_PER_SQUARE_DEGREE
    )
    return (
        box_pairs(discs)
        .withColumn("gap", F.expr("hypot(a.lon - b.lon, a.lat - b.lat)"))
        .filter("gap < a.radius + b.radius")
        .select(
            F.col("a.feature_id").alias("hospital_a"),
            F.col("b.feature_id").alias("hospital_b"),
            (overlap_area * km2_per_square_degree).alias("overlap_km2"),
        )
    )
