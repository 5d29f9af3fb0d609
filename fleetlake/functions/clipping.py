"""Polygon clipping: intersect two rings to produce a multipolygon. Rings may be concave or self-intersecting.

Sweep *levels* are the latitudes of vertices and edge crossings. Between adjacent levels, edges keep their west-to-east
order, so the intersection within that strip is a row of trapezoids. Sweeping north, the trapezoids are merged into the
previous strip's polygons as long as they connect one-to-one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, as_column, let, make_struct
from fleetlake.functions.geometry import EARTH_RADIUS_KM, crossing_latitudes, edges_of

# Coordinate precision in decimal places of a degree, about 0.01 mm.
DECIMALS = 10

_GRID_SIZE = 10.0**-DECIMALS
_FIRST, _SECOND = 1, 2
# A polygon is stored as *spans* ordered south to north: the longitude range it covers at each level.
_SPAN_TYPE = "struct<lat double, west double, east double>"
_EMPTY_PARTS = f"cast(array() AS array<array<{_SPAN_TYPE}>>)"


def ring_sweep_levels(edges: ColumnOrName) -> Column:
    """Return a single ring's sweep levels, so they can be computed once and reused for all of its intersections."""
    edges = as_column(edges)
    return F.array_distinct(
        F.transform(F.concat(edges.y1, crossing_latitudes(edges, edges)), _snap_to_grid)
    )


def _snap_to_grid(degrees: Column) -> Column:
    return F.rint(degrees * 10**DECIMALS) / 10**DECIMALS


def _trapezoids(edges: Column, south: Column, north: Column) -> Column:
    """Return the intersection within one strip as two-span polygons. Each edge must be tagged with its `ring`."""
    mid_lat = (south + north) / 2

    def clip_to_strip(edge: Column) -> Column:
        def lon_at(lat: Column) -> Column:
            fraction = F.greatest(
                F.lit(0.0), F.least(F.lit(1.0), (lat - edge.y1) / (edge.y2 - edge.y1))
            )
            return edge.x1 + (edge.x2 - edge.x1) * fraction

        return make_struct(
            middle=lon_at(mid_lat),
            ring=edge.ring,
            low=lon_at(south),
            high=lon_at(north),
        )

    def process_edge(acc: Column, edge: Column) -> Column:
        bottom = make_struct(lat=south, west=acc.last.low, east=edge.low)
        top = make_struct(lat=north, west=acc.last.high, east=edge.high)
        in_intersection = (acc.inside == _FIRST + _SECOND) & (
            edge.middle - acc.last.middle > _GRID_SIZE
        )
        trapezoids = F.when(
            in_intersection, F.array_append(acc.found, F.array(bottom, top))
        ).otherwise(acc.found)
        return make_struct(
            inside=acc.inside.bitwiseXOR(edge.ring), last=edge, found=trapezoids
        )

    strip_edges = F.transform(
        F.filter(edges, lambda edge: (edge.y1 > mid_lat) != (edge.y2 > mid_lat)),
        clip_to_strip,
    )
    initial = make_struct(
        inside=0,
        last=make_struct(middle=0.0, ring=0, low=0.0, high=0.0),
        found=F.expr(_EMPTY_PARTS),
    )
    return F.aggregate(F.sort_array(strip_edges), initial, process_edge).found


def _merge_strips(strips: Column) -> Column:
    """Merge the trapezoids of consecutive strips into polygons."""

    def is_adjacent(trapezoid: Column, polygon: Column) -> Column:
        bottom = trapezoid[0]
        top = F.element_at(polygon, -1)
        return (
            F.least(bottom.east, top.east) - F.greatest(bottom.west, top.west)
            > _GRID_SIZE
        )

    def append_trapezoid(polygon: Column, trapezoid: Column) -> Column:
        bottom = trapezoid[0]
        top = F.element_at(polygon, -1)
        spans_match = (
            F.abs(bottom.west - top.west) + F.abs(bottom.east - top.east) <= _GRID_SIZE
        )
        return F.when(spans_match, F.array_append(polygon, trapezoid[1])).otherwise(
            F.concat(polygon, trapezoid)
        )

    def merge_strip(acc: Column, strip: Column) -> Column:
        # Close all open polygons whenever one splits, merges, starts or ends, so no polygon needs a hole.
        all_adjacent = ~F.array_contains(
            F.zip_with(strip, acc.open, is_adjacent), False
        )
        can_extend = (F.size(strip) == F.size(acc.open)) & all_adjacent
        extended = make_struct(
            closed=acc.closed, open=F.zip_with(acc.open, strip, append_trapezoid)
        )
        return F.when(can_extend, extended).otherwise(
            make_struct(closed=F.concat(acc.closed, acc.open), open=strip)
        )

    initial = make_struct(closed=F.expr(_EMPTY_PARTS), open=F.expr(_EMPTY_PARTS))
    return F.aggregate(
        strips, initial, merge_strip, lambda acc: F.concat(acc.closed, acc.open)
    )


def _spans_to_ring(spans: Column) -> Column:
    """Convert a polygon's spans to a closed ring that runs north along the east side and back along the west."""

    def drop_consecutive_duplicates(ring: Column) -> Column:
        return F.filter(
            ring, lambda vertex, index: ~vertex.eqNullSafe(F.get(ring, index - 1))
        )

    east = F.transform(
        spans, lambda span: make_struct(lon=_snap_to_grid(span.east), lat=span.lat)
    )
    west = F.transform(
        F.reverse(spans),
        lambda span: make_struct(lon=_snap_to_grid(span.west), lat=span.lat),
    )
    return let(F.concat(east, west, F.slice(east, 1, 1)), drop_consecutive_duplicates)


def intersect_rings(first: Column, second: Column) -> Column:
    """Return the intersection of two rings, each a struct of `edges`, `box` and `levels`; empty if they only touch.

    The resulting polygons have no holes and do not overlap, but may share a boundary along a line of latitude.
    """
    south = F.greatest(first.box.south, second.box.south)
    north = F.least(first.box.north, second.box.north)

    def select_edges(shape: Column, ring_id: int) -> Column:
        edges = F.filter(
            shape.edges,
            lambda e: (F.greatest(e.y1, e.y2) > south) & (F.least(e.y1, e.y2) < north),
        )
        return F.transform(edges, lambda edge: edge.withField("ring", F.lit(ring_id)))

    def build_strips(candidate_edges: Column) -> Column:
        crossings = F.transform(
            crossing_latitudes(candidate_edges.first, candidate_edges.second),
            _snap_to_grid,
        )
        levels = F.sort_array(
            F.array_distinct(F.concat(first.levels, second.levels, crossings))
        )
        overlap_levels = F.filter(
            levels, lambda level: level.between(south - _GRID_SIZE, north + _GRID_SIZE)
        )
        edges = F.concat(candidate_edges.first, candidate_edges.second)
        return let(
            overlap_levels,
            lambda lats: F.transform(
                lats, lambda lat, i: _trapezoids(edges, lat, F.get(lats, i + 1))
            ),
        )

    polygons = _merge_strips(
        let(
            make_struct(
                first=select_edges(first, _FIRST), second=select_edges(second, _SECOND)
            ),
            build_strips,
        )
    )
    return F.transform(polygons, lambda spans: F.array(_spans_to_ring(spans)))


def sphere_area_km2(multipolygon: ColumnOrName) -> Column:
    """Return the spherical area of a multipolygon without holes. Exact for edges that are linear in lon and lat."""

    def ring_area(polygon: Column) -> Column:
        # Measure from the first vertex's latitude to keep the terms small and limit floating-point error.
        base_sine = F.sin(F.radians(polygon[0][0].lat))

        def add_edge(acc: Column, edge: Column) -> Column:
            half_dlat = F.radians(edge.y2 - edge.y1) / 2
            mean_sine = F.sin(F.radians(edge.y1) + half_dlat) * F.coalesce(
                F.try_divide(F.sin(half_dlat), half_dlat), F.lit(1.0)
            )
            return acc + F.radians(edge.x2 - edge.x1) * (mean_sine - base_sine)

        return F.abs(F.aggregate(edges_of(polygon[0]), F.lit(0.0), add_edge))

    return (
        F.aggregate(
            multipolygon, F.lit(0.0), lambda acc, polygon: acc + ring_area(polygon)
        )
        * EARTH_RADIUS_KM**2
    )
