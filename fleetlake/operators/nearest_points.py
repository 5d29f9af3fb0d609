"""Exact k-nearest-neighbour (kNN) search on the globe or in a plane, at any distance and for any number of origins.

Targets are indexed in a hierarchical 3D grid, which avoids special cases at the poles and the antimeridian. Each origin
traverses the grid through joins, pruning at each depth the cells that cannot contain one of its k nearest neighbours.
It therefore visits a few dozen cells per depth, whether it is inside a dense cluster or far from every target.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geometry import EARTH_RADIUS_KM, distance_km
from fleetlake.operators.joins import broadcast_if_count_fits, spread
from fleetlake.operators.ranking import top_per_group
from fleetlake.sources.workspace import materialize

ORIGIN_COLUMNS = ["origin_id", "lon", "lat"]
AXES = ("x", "y", "z")
# Each depth splits a cell into 8 along every axis; at the maximum depth, cells are about 6 metres wide.
BITS_PER_DEPTH = 3
MAX_DEPTH = 7
# The search skips ahead through depths with at most this many cells, and stops once no cell has more targets than this.
FEW = 64
# Distances in kilometres that are equal when rounded to this many decimal places are ties.
RANK_DECIMALS = 6


@dataclass(frozen=True)
class Surface:
    """The coordinate space and distance metric for points with a `lon` and a `lat`.

    `place` maps a point into the cube from -1 to 1, preserving distance order to within `tie_margin`.
    `distance` takes the coordinates of two points. Distances with the same `rank` are ties.
    """

    place: Callable[[Column, Column], tuple[Column, Column, Column]]
    distance: Callable[[Column, Column, Column, Column], Column]
    rank: Callable[[Column], Column]
    tie_margin: float

    def in_space(self, points: DataFrame) -> DataFrame:
        return points.withColumns(
            dict(zip(AXES, self.place(F.col("lon"), F.col("lat")), strict=True))
        )


def _to_unit_sphere(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    lon, lat = F.radians(lon), F.radians(lat)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


# Coordinates are in degrees and distances in kilometres.
GLOBE = Surface(
    _to_unit_sphere,
    distance_km,
    lambda km: F.round(km, RANK_DECIMALS),
    2 * 10.0**-RANK_DECIMALS / EARTH_RADIUS_KM,
)


def grid_plane(extent: int) -> Surface:
    """Return a plane with integer coordinates from -`extent` to `extent`. Distances are squared to keep them exact."""
    return Surface(
        lambda x, y: (x / extent, y / extent, F.lit(0.0)),
        lambda x1, y1, x2, y2: (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1),
        lambda squared_distance: squared_distance,
        1e-3 / extent,
    )


def _cell_id(depth: int) -> Column:
    """Return the id of the cell containing a point at `depth`. At depth 0, all points share one cell."""
    bits = BITS_PER_DEPTH * depth
    # Coordinates range from -1 to 1. The scale is reduced slightly so that exactly 1 falls into the last bin.
    scale = (1 << bits) / 2.000001
    axis_exprs = [
        f"shiftleft(floor(({axis} + 1) * {scale}D), {axis_index * bits})"
        for axis_index, axis in enumerate(AXES)
    ]
    return F.expr(" + ".join(axis_exprs))


def _plan_search_depths(targets: DataFrame) -> tuple[dict[int, int], int]:
    """Return the depths to search, mapped to their cell counts, and the total number of targets."""
    cells = F.posexplode(
        F.array(*[_cell_id(depth) for depth in range(MAX_DEPTH + 1)])
    ).alias("depth", "cell")
    depth_stats = (
        targets.select(cells)
        .groupBy("depth", "cell")
        .count()
        .groupBy("depth")
        .agg(
            F.count("*").alias("cells"),
            F.max("count").alias("fullest"),
            F.sum("count").alias("targets"),
        )
        .collect()
    )
    cell_counts: dict[int, int] = {}
    for stats in sorted(depth_stats):
        cell_counts = ({} if stats.cells <= FEW else cell_counts) | {
            stats.depth: stats.cells
        }
        if stats.fullest <= FEW:
            break
    return cell_counts, depth_stats[0].targets if depth_stats else 0


def _summarise_cells(targets: DataFrame, parent_depth: int, depth: int) -> DataFrame:
    """Return each non-empty `child` cell at `depth` with its `cell` at `parent_depth`, target count and bounding box."""
    bounds = [
        F.expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for agg_name in ("min", "max")
        for axis in AXES
    ]
    cells = targets.groupBy(
        _cell_id(parent_depth).alias("cell"), _cell_id(depth).alias("child")
    )
    return cells.agg(F.count("*").alias("targets"), *bounds)


def _prune_cells(candidates: DataFrame, k: int, tie_margin: float) -> DataFrame:
    """Keep the cells whose minimum distance from the origin is within the upper bound on its k-th nearest distance."""
    min_distance = F.sqrt(
        F.expr(
            " + ".join(
                f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in AXES
            )
        )
    )
    max_distance = F.sqrt(
        F.expr(
            " + ".join(f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in AXES)
        )
    )
    distance_window = Window.partitionBy("origin_id").orderBy("farthest")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.withColumn("farthest", max_distance)
        .withColumn("enough", F.sum("targets").over(distance_window) >= k)
        .withColumn(
            "reach",
            F.min(F.when(F.col("enough"), F.col("farthest"))).over(unbounded_window),
        )
        .filter(F.isnull("reach") | (min_distance <= F.col("reach") + tie_margin))
    )


def nearest_points(
    origins: DataFrame, targets: DataFrame, k: int, surface: Surface = GLOBE
) -> DataFrame:
    """Return the k nearest targets for each origin as `origin_id`, `place` (rank), `target_id` and `distance`.

    Both inputs need their id column, `lon` and `lat`. Ties are broken by the smaller target id.
    """
    # Among targets with identical coordinates, only the k with the smallest ids can be selected.
    candidate_targets = top_per_group(
        targets.select("target_id", "lon", "lat"), ["lon", "lat"], ["target_id"], k
    )
    targets = materialize(surface.in_space(candidate_targets))
    cell_counts, target_count = _plan_search_depths(targets)

    origins = spread(materialize(origins.select(*ORIGIN_COLUMNS)), "origin_id")
    frontier = surface.in_space(origins).withColumn("cell", _cell_id(0))
    parent_depth = 0
    for depth, cell_count in cell_counts.items():
        children = frontier.join(
            broadcast_if_count_fits(
                _summarise_cells(targets, parent_depth, depth), cell_count
            ),
            "cell",
        )
        frontier = _prune_cells(children, k, surface.tie_margin).select(
            *ORIGIN_COLUMNS, *AXES, F.col("child").alias("cell")
        )
        parent_depth = depth

    leaf_targets = targets.select(
        _cell_id(parent_depth).alias("cell"),
        "target_id",
        F.struct("lon", "lat").alias("target"),
    )
    distance = surface.distance(
        *map(F.col, ("lon", "lat", "target.lon", "target.lat"))
    ).alias("distance")
    candidate_pairs = frontier.join(
        broadcast_if_count_fits(leaf_targets, target_count), "cell"
    ).select(*ORIGIN_COLUMNS, "target_id", distance)
    order_by = [surface.rank(F.col("distance")), "target_id"]
    return top_per_group(candidate_pairs, ["origin_id"], order_by, k).select(
        "origin_id", "place", "target_id", "distance"
    )
