"""Vehicle GPS traces. A *fix* is a reported position with a non-null vehicle id and valid coordinates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import finite_or_null, fill_null
from fleetlake.functions.geometry import distance_km, is_valid_coordinate
from fleetlake.operators.ranking import first_per_group
from fleetlake.operators.sequences import ChunkedSequence
from fleetlake.operators.simplify import simplify_lines
from fleetlake.sources.tables import read_table

TRACE_ORDER = ["ts", "trace_id"]


def filter_valid_fixes(positions: DataFrame) -> DataFrame:
    return positions.filter(
        F.isnotnull("vehicle_id") & is_valid_coordinate("lon", "lat")
    )


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_fixes(read_table(spark, data_dir, "gps_traces"))


def latest_fixes(fixes: DataFrame) -> DataFrame:
    return first_per_group(
        fixes, ["vehicle_id"], [F.desc(column) for column in TRACE_ORDER]
    )


def _trace_sequence() -> ChunkedSequence:
    return ChunkedSequence.over_time(["vehicle_id"], TRACE_ORDER)


def _merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's segments into one, adding the distance from the end of each segment to the start of the next."""
    previous_end = F.lag("end").over(
        Window.partitionBy(*keys).orderBy("start.ts", "start.trace_id")
    )
    gap_km = fill_null(
        distance_km("previous.lon", "previous.lat", "start.lon", "start.lat"), 0.0
    )
    return (
        segments.withColumn("previous", previous_end)
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum(F.col("distance_km") + gap_km).alias("distance_km"),
            F.max("max_speed").alias("max_speed"),
            *[
                F.sum(column).alias(column)
                for column in ("fixes", "speeds", "speed_sum")
            ],
        )
    )


@job
def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, time span and speeds per vehicle and day. A leg across midnight counts for neither day.

    Fixes are aggregated by hour and then by day, so even the busiest vehicle's day is spread across tasks. Hours with
    a burst of fixes are split further to limit skew.
    """
    fix = F.struct(*TRACE_ORDER, "lon", "lat")
    speed = finite_or_null("speed_kmh")
    fixes = read_fixes(spark, data_dir).select(
        "vehicle_id", *TRACE_ORDER, "lon", "lat", "speed_kmh"
    )
    single_fix_segments = (
        _trace_sequence()
        .with_chunks(fixes, "stretch")
        .select(
            "vehicle_id",
            F.col("ts").cast("date").alias("trip_date"),
            "stretch",
            fix.alias("start"),
            fix.alias("end"),
            F.lit(0.0).alias("distance_km"),
            speed.alias("max_speed"),
            F.lit(1).alias("fixes"),
            speed.isNotNull().cast("int").alias("speeds"),
            speed.alias("speed_sum"),
        )
    )
    daily_keys = ["vehicle_id", "trip_date"]
    return _merge_segments(
        _merge_segments(single_fix_segments, [*daily_keys, "stretch"]), daily_keys
    ).selectExpr(
        *daily_keys,
        "fixes",
        "start.ts AS first_ts",
        "end.ts AS last_ts",
        "try_divide(speed_sum, speeds) AS avg_speed",
        "max_speed",
        "distance_km",
    )


@job
def trace_thinning(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Simplify each vehicle's trace for display, dropping only fixes within `tolerance` degrees of the result."""
    fixes = read_fixes(spark, data_dir).select("vehicle_id", *TRACE_ORDER, "lon", "lat")
    numbered_fixes = _trace_sequence().running_sum(fixes, F.lit(1), "seq")
    vertices = numbered_fixes.select("trace_id", "vehicle_id", "seq", "lon", "lat")
    return simplify_lines(vertices, fixes.count(), "vehicle_id", tolerance)
