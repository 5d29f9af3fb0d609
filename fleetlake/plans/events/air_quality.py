"""PM2.5 reports from air-quality sensors. Readings are aggregated per sensor before joining to sensor locations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.geometry import nearest_grid_index
from fleetlake.functions.json import json_number, parse_document
from fleetlake.functions.times import HOUR
from fleetlake.operators.ranking import first_per_group, newest
from fleetlake.plans.events.services import deduplicate_events
from fleetlake.plans.geo.layers import points
from fleetlake.sources.tables import read_table


def sensor_readings(
    spark: SparkSession, data_dir: str, lookback: timedelta
) -> DataFrame:
    """Aggregate recent readings per sensor and join its location. Duplicate codes use the lowest `feature_id`."""
    readings = read_table(spark, data_dir, "app_events").filter(
        "event_type = 'lectura'"
    )
    recent = readings.filter(
        F.col("created_at") >= newest(readings, "created_at", less=lookback)
    )
    measurements = deduplicate_events(
        recent.withColumn("payload", parse_document("payload", "pm25", "temperatura")),
        F.col("origin").alias("code"),
        json_number("payload", "pm25").alias("pm25"),
        json_number("payload", "temperatura").alias("temperature"),
    )
    sensor_stats = measurements.groupBy("code").agg(
        F.count("*").alias("readings"),
        F.count("pm25").alias("pm25_count"),
        F.sum("pm25").alias("pm25_sum"),
        F.max("pm25").alias("max_pm25"),
        F.avg("temperature").alias("avg_temperature"),
    )
    return sensor_stats.join(
        first_per_group(points(spark, data_dir, "sensor"), ["code"], ["feature_id"]),
        "code",
    )


@job
def air_heat_grid(
    spark: SparkSession, data_dir: str, hours: int = 24, cells_per_degree: int = 100
) -> DataFrame:
    """Build a PM2.5 heat map by averaging recent readings per grid cell."""
    return (
        sensor_readings(spark, data_dir, hours * HOUR)
        .groupBy(
            nearest_grid_index("lon", cells_per_degree).cast("int").alias("cell_x"),
            nearest_grid_index("lat", cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("sensors"),
            F.expr("try_divide(sum(pm25_sum), sum(pm25_count)) AS avg_pm25"),
        )
    )


@job
def polluted_sensors(
    spark: SparkSession, data_dir: str, hours: int = 24, max_pm25: float = 25
) -> DataFrame:
    """Return sensors whose mean PM2.5 over the last `hours` hours exceeds `max_pm25`."""
    return (
        sensor_readings(spark, data_dir, hours * HOUR)
        .withColumn("avg_pm25", F.try_divide("pm25_sum", "pm25_count"))
        .filter(F.col("avg_pm25") > max_pm25)
        .select(
            "code",
            "city",
            "lon",
            "lat",
            "readings",
            "avg_pm25",
            "max_pm25",
            "avg_temperature",
        )
    )
