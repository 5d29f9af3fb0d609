"""Spatial joins implemented as equi-joins on hierarchical grid cells.

Each shape is assigned to the finest grid level whose cells are at least as large as its bounding box, so it covers at
most four cells regardless of size. Two shapes are joined at the larger one's level. Skewed cells are split into tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import TILE_KEYS, fits_broadcast, split_into_tiles
from fleetlake.sources.workspace import materialize

FINEST_CELL_DEGREES = 2.0**-12
CELL_GROWTH = 4
TILE_ROWS = 512

_CELL_KEYS = ["grid", "cell_x", "cell_y"]


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees / (F.pow(F.lit(CELL_GROWTH), "grid") * FINEST_CELL_DEGREES))


def _grid_level() -> Column:
    extent = (
        F.expr("greatest(box.east - box.west, box.north - box.south)")
        / FINEST_CELL_DEGREES
    )
    return F.ceil(F.log(float(CELL_GROWTH), F.greatest(extent, F.lit(1.0))))


def _explode_to_cells(
    shapes: DataFrame, side: str, other_levels: list[int]
) -> DataFrame:
    """Emit each shape, as the struct `side`, once per cell it covers at every level needed to join the other side."""
    box = F.col(side).box
    shape_level = F.col(f"{side}_grid")
    join_levels = F.array_distinct(
        F.array(
            *[F.greatest(shape_level, F.lit(level)) for level in other_levels or [0]]
        )
    )
    return (
        shapes.select(F.struct("*").alias(side), _grid_level().alias(f"{side}_grid"))
        .withColumn("grid", F.explode(join_levels))
        .withColumn(
            "cell_x",
            F.explode(F.sequence(_cell_index(box.west), _cell_index(box.east))),
        )
        .withColumn(
            "cell_y",
            F.explode(F.sequence(_cell_index(box.south), _cell_index(box.north))),
        )
    )


def _join_in_tiles(
    left: DataFrame, right: DataFrame, tile_filter: str = "true"
) -> DataFrame:
    left_tiles, right_tiles = split_into_tiles(
        left, right, _CELL_KEYS, ("a.feature_id", "b.feature_id"), TILE_ROWS
    )
    return left_tiles.filter(tile_filter).join(
        right_tiles.filter(tile_filter).hint("merge"), [*_CELL_KEYS, *TILE_KEYS]
    )


def _filter_intersecting_pairs(candidates: DataFrame) -> DataFrame:
    west = F.greatest("a.box.west", "b.box.west")
    south = F.greatest("a.box.south", "b.box.south")
    intersects = (west <= F.least("a.box.east", "b.box.east")) & (
        south <= F.least("a.box.north", "b.box.north")
    )
    # Deduplicate pairs that share several cells: keep only the cell containing the intersection's south-west corner.
    contains_corner = (_cell_index(west) == F.col("cell_x")) & (
        _cell_index(south) == F.col("cell_y")
    )
    is_reference_cell = F.expr("grid = greatest(a_grid, b_grid)") & contains_corner
    return candidates.filter(intersects & is_reference_cell).select("a", "b")


def box_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each left/right pair whose bounding boxes overlap or touch, exactly once, as the structs `a` and `b`.

    Both inputs need `feature_id` and `box` columns. Callers are responsible for filtering by exact geometry.
    """
    # Each side is read three times: to collect grid levels, to detect skewed cells, and for the join.
    left, right = (
        [materialize(left)] * 2 if right is left else map(materialize, (left, right))
    )
    left_levels_df = left.select(_grid_level().alias("a"))
    right_levels_df = right.select(_grid_level().alias("b"))
    levels_df = left_levels_df.unionByName(right_levels_df, allowMissingColumns=True)
    # Safe to collect: there are only a dozen levels between the finest cell and the whole earth.
    left_levels, right_levels = levels_df.agg(
        F.collect_set("a"), F.collect_set("b")
    ).first()
    return _filter_intersecting_pairs(
        _join_in_tiles(
            _explode_to_cells(left, "a", right_levels),
            _explode_to_cells(right, "b", left_levels),
        )
    )


def box_pairs(shapes: DataFrame) -> DataFrame:
    """Self-join `shapes` like `box_join`, returning each unordered pair once with the smaller `feature_id` as `a`.

    The tiles of a skewed cell are symmetric, so only half of them are shuffled and joined.
    """
    shapes = materialize(shapes)
    levels = shapes.agg(F.collect_set(_grid_level())).first()[0]
    joined = _join_in_tiles(
        _explode_to_cells(shapes, "a", levels),
        _explode_to_cells(shapes, "b", levels),
        "left_block <= right_block",
    )
    is_ordered = "a.feature_id < b.feature_id"
    pairs = _filter_intersecting_pairs(
        joined.filter(
            f"{is_ordered} OR left_block < right_block AND a.feature_id > b.feature_id"
        )
    )
    # Swap inside a generator so that downstream filters don't re-evaluate the swap at every reference to `a` or `b`.
    return pairs.selectExpr(
        f"inline(array(if({is_ordered}, struct(a, b), struct(b AS a, a AS b))))"
    )


def point_join(shapes: DataFrame, points: DataFrame) -> DataFrame:
    """Join like `box_join` when every right-side box is a single point, so grid levels depend only on `shapes`.

    The points are never materialized, and are shuffled only if the shape cells are measured as too large to broadcast.
    """
    shape_cells = materialize(_explode_to_cells(shapes, "a", [0]))
    point_cells = _explode_to_cells(
        points, "b", shape_cells.agg(F.collect_set("grid")).first()[0]
    )
    if fits_broadcast(shape_cells):
        return _filter_intersecting_pairs(
            point_cells.join(F.broadcast(shape_cells), _CELL_KEYS)
        )
    return _filter_intersecting_pairs(_join_in_tiles(shape_cells, point_cells))
