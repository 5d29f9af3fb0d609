"""Streaming vehicle tracking and geofencing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions import areas
from fleetlake.functions.geo_formats import parse_area
from fleetlake.functions.times import DAY, naive_utc
from fleetlake.operators.ranking import latest_time_with_quorum
from fleetlake.plans.geo.vehicles import TRACE_ORDER, filter_valid_fixes
from fleetlake.sources.latest import UpsertTable
from fleetlake.sources.timed import Span, TimePartitionedTable
from fleetlake.sources.workspace import output_folder
from fleetlake.streaming.runner import SINGLE_PASS, StreamOptions, run_stream

DEFAULT_GEOFENCE = (
    "POLYGON((-3.72 40.41, -3.68 40.41, -3.68 40.43, -3.72 40.43, -3.72 40.41))"
)


@job
def vehicle_geofence_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = SINGLE_PASS,
    fence: str = DEFAULT_GEOFENCE,
    history_days: int = 7,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert each vehicle's latest position into `positions` and flag the vehicles strictly inside a geofence.

    `fence` is a polygon or multipolygon in WKT or GeoJSON, and may have holes.

    A late-arriving GPS fix never overwrites a newer one. The `history` table retains all fixes from the `history_days`
    before `as_of`, which defaults to the latest timestamp reached by at least two vehicles and 1% of the fleet. This
    way neither one faulty clock nor a single-vehicle fleet can trigger a purge.
    """
    geofence_df = (
        spark.range(1)
        .select(parse_area(F.lit(fence)).alias("area"))
        .filter(areas.is_valid_area("area"))
    )
    if geofence_df.isEmpty():
        raise ValueError(
            f"the fence must be a polygon or multipolygon with closed rings, not {fence!r}"
        )
    folder = output_folder(spark, out_dir, "vehicles")
    fixes = filter_valid_fixes(pace.follow(spark, data_dir, "gps_traces"))
    positions = UpsertTable(folder / "positions", ["vehicle_id"], TRACE_ORDER)
    history = TimePartitionedTable(folder / "history", "ts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if span := Span.of(batch, "ts"):
            positions.merge(batch)
            reference_time = (
                naive_utc(as_of)
                if as_of
                else latest_time_with_quorum(positions.read(), "ts")
            )
            retention_span = Span(reference_time or datetime.min).widened(
                before=history_days * DAY
            )
            history.purge_before(retention_span.first)
            history.add_unseen(
                batch.filter(retention_span.holds("ts")), ["trace_id"], span
            )

    positions.create(fixes)
    history.create(fixes)
    run_stream(fixes, process_batch, folder, pace, [positions, history])
    return (
        positions.read()
        .withColumn("fence", geofence_df.select(areas.edges_by_part("area")).scalar())
        .withColumn("in_fence", areas.holds("fence", F.col("lon"), F.col("lat")))
        .select("vehicle_id", "trace_id", "ts", "lon", "lat", "speed_kmh", "in_fence")
    )
