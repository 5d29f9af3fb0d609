"""Union area of a group of polygon rings, computed with a scanline algorithm.

The map is split into horizontal strips at the vertex latitudes. On a strip's midline, each ring covers exact longitude
intervals, and their merged length times the strip height gives the area in that strip. The cost is therefore the same
for narrow and wide rings. No task needs a whole group, even if many rings share a location or a latitude.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.functions.geometry import (
    KM2_PER_SQUARE_DEGREE,
    area_and_centre,
    bounding_box,
    crossing_longitudes,
    edges_of,
)
from fleetlake.operators.joins import broadcast_if_fits, spread
from fleetlake.operators.ranking import number_rows
from fleetlake.sources.workspace import materialize

# Edges may intersect inside a strip. Each ring spans at least this many strips, which limits the error from any one.
STRIPS_PER_RING = 64
STRIPS_PER_BLOCK = 256
RINGS_PER_LANE = 4096
# Roughly the precision of a double at the poles: rounding to this step leaves a latitude unchanged.
FINEST_STEP = 2.0**-46


def _floor_power_of_two(value: Column) -> Column:
    return F.pow(2.0, F.floor(F.log2(F.greatest(value, F.lit(FINEST_STEP)))))


def _with_strip_boundaries(rings: DataFrame, relative_error: float) -> DataFrame:
    """Add `cuts`, the latitudes of the strip boundaries for each ring.

    Latitudes are snapped to the coarsest grid the ring's area allows, so that co-located rings share boundaries.
    """
    horizontal_length = F.expr(
        "aggregate(edges, 0D, (run, edge) -> run + abs(edge.x2 - edge.x1))"
    )
    step_sizes = {
        "fine": _floor_power_of_two(
            F.try_divide(
                relative_error * area_and_centre("edges").area, horizontal_length
            )
        ),
        "coarse": _floor_power_of_two(
            F.expr("box.north - box.south") / STRIPS_PER_RING
        ),
    }
    vertex_boundaries = F.expr(
        "transform(edges, edge -> floor(edge.y1 / fine + 0.5D) * fine)"
    )
    uniform_boundaries = F.expr(
        "transform(sequence(floor(box.south / coarse), ceil(box.north / coarse)), nth -> nth * coarse)"
    )
    return rings.withColumns(step_sizes).select(
        *rings.columns,
        F.array_union(vertex_boundaries, uniform_boundaries).alias("cuts"),
    )


def _strip_intervals(rings: DataFrame) -> DataFrame:
    """Return the longitude intervals (`west` to `east`) that each ring covers in each strip (`south` to `north`)."""
    distinct_boundaries = rings.select(
        "group", F.explode("cuts").alias("cut")
    ).distinct()
    boundaries = number_rows(
        materialize(distinct_boundaries), ["group", "cut"], "cut_no"
    )
    # The first boundary of a block is also the last boundary of the previous block.
    block_ids = F.array_distinct(
        F.array(
            *[
                F.floor((F.col("cut_no") - offset) / STRIPS_PER_BLOCK)
                for offset in (0, 1)
            ]
        )
    )
    strips = (
        boundaries.withColumn("block", F.explode(block_ids))
        .groupBy("group", "block")
        .agg(F.sort_array(F.collect_list("cut")).alias("south"))
        .selectExpr("group", "block", "south", "slice(south, 2, size(south)) AS north")
        .selectExpr("group", "block", "arrays_zip(south, north) AS strips")
    )
    ring_ranges = rings.selectExpr(
        "group", "ring", "edges", "array_min(cuts) AS first", "array_max(cuts) AS last"
    )
    for bound in ("first", "last"):
        block_id = F.floor(F.col("cut_no") / STRIPS_PER_BLOCK).alias(f"{bound}_block")
        ring_ranges = ring_ranges.join(
            boundaries.select("group", F.col("cut").alias(bound), block_id),
            ["group", bound],
        )
    return (
        ring_ranges.withColumn(
            "block", F.explode(F.sequence("first_block", "last_block"))
        )
        .join(strips, ["group", "block"])
        .withColumn(
            "strips",
            F.expr(
                "filter(strips, strip -> strip.south >= first AND strip.north <= last)"
            ),
        )
        .transform(spread, "ring", "block")
        .select("group", "ring", "edges", F.inline("strips"))
        .withColumn(
            "borders", crossing_longitudes("edges", F.expr("(south + north) / 2"))
        )
        .selectExpr(
            "group",
            "ring",
            "south",
            "north",
            "borders",
            "posexplode(borders) AS (nth, west)",
        )
        .filter("nth % 2 = 0")
        .selectExpr(
            "group", "ring", "south", "north", "west", "get(borders, nth + 1) AS east"
        )
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping intervals for each key."""
    window_spec = Window.partitionBy(*keys).orderBy("west", "east")
    previous_max_east = F.max("east").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opening",
            F.when(fill_null(F.col("west") > previous_max_east, True), F.col("west")),
        )
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy(*keys, F.col("opening").alias("west"))
        .agg(F.max("east").alias("east"))
    )


def union_area(shapes: DataFrame, key: str, relative_error: float = 0.01) -> DataFrame:
    """Return the ring count (`rings`) and union area (`union_km2`) of `shape` for each `key` value, including null."""
    # Wrap the key in a struct to make the joins null-safe.
    distinct_shapes = shapes.groupBy(F.struct(key).alias("group"), "shape").count()
    with_geometry = distinct_shapes.withColumns(
        {
            "ring": F.xxhash64("shape"),
            "edges": edges_of("shape"),
            "box": bounding_box("shape"),
        }
    )
    rings = materialize(
        _with_strip_boundaries(with_geometry.drop("shape"), relative_error)
    )
    group_stats = materialize(
        rings.groupBy("group").agg(
            F.sum("count").alias("rings"),
            F.ceil(F.count("*") / RINGS_PER_LANE).alias("lanes"),
            F.expr("max(box.east) - min(box.west) AS extent"),
        )
    )
    tiling = group_stats.select(
        "group",
        "lanes",
        _floor_power_of_two(F.expr("2 * extent / lanes")).alias("width"),
    )

    # Merge in two stages to limit skew. Merging by salt (`lane`) reduces co-located rings to a few intervals;
    # merging by longitude cell then splits up strips that contain many rings side by side.
    strip_keys = ["group", "south", "north", "width"]
    salted_intervals = (
        _strip_intervals(rings)
        .join(broadcast_if_fits(tiling), "group")
        .withColumn("lane", F.pmod("ring", "lanes"))
    )
    cell_intervals = (
        _merge_intervals(salted_intervals, [*strip_keys, "lane"])
        .withColumn(
            "cell",
            F.expr("explode(sequence(floor(west / width), floor(east / width)))"),
        )
        .selectExpr(
            *strip_keys,
            "cell",
            "greatest(west, cell * width) AS west",
            "least(east, (cell + 1) * width) AS east",
        )
    )
    area_km2 = (
        F.expr("(east - west) * (north - south) * cos(radians((south + north) / 2))")
        * KM2_PER_SQUARE_DEGREE
    )
    return (
        _merge_intervals(cell_intervals, [*strip_keys, "cell"])
        .select("group.*", area_km2.alias("km2"))
        .unionByName(group_stats.select("group.*", "rings"), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.sum("rings").alias("rings"),
            fill_null(F.sum("km2"), 0.0).alias("union_km2"),
        )
    )
