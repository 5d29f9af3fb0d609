"""Measurements and spatial predicates for shapes, represented as arrays of `struct<lon, lat>` in degrees.

Lengths are great-circle distances on a sphere. Containment and intersection tests treat lon and lat as planar
coordinates and operate on *edges*, precomputed once per shape by `edges_of`. Ring interiors follow the even-odd rule.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    ColumnOrName,
    as_column,
    let,
    fill_null,
    make_struct,
)

EARTH_RADIUS_KM = 6371.0
KM2_PER_SQUARE_DEGREE = math.radians(EARTH_RADIUS_KM) ** 2

# Rings smaller than this, in square degrees, are treated as having zero area.
MIN_AREA = 1e-12
# Tolerance in degrees, about a micrometre. Smaller gaps are treated as floating-point error.
_EPSILON = 1e-11


def is_valid_coordinate(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check whether both coordinates are in range. Returns false for null and NaN."""
    return fill_null((F.abs(lon) <= 180) & (F.abs(lat) <= 90), False)


def nearest_grid_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the index of the nearest grid line."""
    return F.floor(as_column(degrees) * cells_per_degree + 0.5)


def distance_km(
    lon1: ColumnOrName, lat1: ColumnOrName, lon2: ColumnOrName, lat2: ColumnOrName
) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.sin(F.radians(as_column(end) - as_column(start)) / 2) ** 2

    hav_angle = haversine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * haversine(lon1, lon2)
    # For antipodal points, rounding can push the sum just above 1, outside the domain of asin.
    return F.nanvl(F.asin(F.sqrt(hav_angle)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_KM
    )


def edges_of(shape: ColumnOrName) -> Column:
    """Return the edges between consecutive vertices as an array of `struct<x1, y1, x2, y2>`."""
    vertices = as_column(shape)
    n_edges = F.greatest(F.size(vertices) - 1, F.lit(0))
    axes = {"x": vertices["lon"], "y": vertices["lat"]}
    return F.arrays_zip(
        *[
            F.slice(axes[axis], end, n_edges).alias(f"{axis}{end}")
            for end in (1, 2)
            for axis in axes
        ]
    )


def bounding_box(shape: ColumnOrName) -> Column:
    """Return a shape's bounding box as `struct<west, south, east, north>`."""
    lon = as_column(shape)["lon"]
    lat = as_column(shape)["lat"]
    return make_struct(
        west=F.array_min(lon),
        south=F.array_min(lat),
        east=F.array_max(lon),
        north=F.array_max(lat),
    )


def box_around(
    lon: ColumnOrName, lat: ColumnOrName, radius: Column | float = 0.0
) -> Column:
    x, y = as_column(lon), as_column(lat)
    return make_struct(
        west=x - radius, south=y - radius, east=x + radius, north=y + radius
    )


def circle(
    lon: ColumnOrName, lat: ColumnOrName, radius: Column | float, sides: int = 32
) -> Column:
    """Approximate a circle around a point with a closed regular polygon. `radius` is in degrees."""

    def vertex_at(index: Column) -> Column:
        angle = index % sides * (2 * math.pi / sides)
        return make_struct(
            lon=as_column(lon) + F.cos(angle) * radius,
            lat=as_column(lat) + F.sin(angle) * radius,
        )

    return F.transform(F.sequence(F.lit(0), F.lit(sides)), vertex_at)


def length_km(edges: ColumnOrName) -> Column:
    return F.aggregate(
        edges, F.lit(0.0), lambda acc, e: acc + distance_km(e.x1, e.y1, e.x2, e.y2)
    )


def area_and_centre(ring: ColumnOrName) -> Column:
    """Compute a ring's shoelace `area` in square degrees and its centroid `lon` and `lat` from its edges."""
    # Use the first vertex as the origin to keep the products small and limit floating-point error.
    x0, y0 = F.get(ring, 0).x1, F.get(ring, 0).y1

    def add_triangle(acc: Column, edge: Column) -> Column:
        x1 = edge.x1 - x0
        y1 = edge.y1 - y0
        x2 = edge.x2 - x0
        y2 = edge.y2 - y0
        cross = x1 * y2 - x2 * y1
        return make_struct(
            doubled=acc.doubled + cross,
            x=acc.x + (x1 + x2) * cross,
            y=acc.y + (y1 + y2) * cross,
        )

    def finish(acc: Column) -> Column:
        denominator = acc.doubled * 3
        return make_struct(
            area=F.abs(acc.doubled) / 2,
            lon=x0 + F.try_divide(acc.x, denominator),
            lat=y0 + F.try_divide(acc.y, denominator),
        )

    return F.aggregate(
        ring, make_struct(doubled=0.0, x=0.0, y=0.0), add_triangle, finish
    )


def area_km2(ring: Column) -> Column:
    """Convert a ring's `area_and_centre` result to an area in square kilometres."""
    return F.when(
        ring.area >= MIN_AREA,
        ring.area * KM2_PER_SQUARE_DEGREE * F.cos(F.radians(ring.lat)),
    ).otherwise(0.0)


def circle_intersection_area(
    distance: Column, first_radius: Column, second_radius: Column
) -> Column:
    """Return the intersection area of two overlapping circles whose centres are `distance` apart."""

    def segment_area(radius: Column, other_radius: Column) -> Column:
        cosine = (distance**2 + radius**2 - other_radius**2) / (distance * radius * 2)
        angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))) * 2
        return radius**2 * (angle - F.sin(angle)) / 2

    smaller_circle_area = F.least(first_radius, second_radius) ** 2 * math.pi
    return F.when(
        distance <= F.abs(first_radius - second_radius), smaller_circle_area
    ).otherwise(
        segment_area(first_radius, second_radius)
        + segment_area(second_radius, first_radius)
    )


def _orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return 1 if the point is left of the edge, -1 if it is to the right, or 0 if it is collinear."""
    return F.signum(
        (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)
    )


def _spans_latitude(edge: Column, y: Column) -> Column:
    return (edge.y1 > y) != (edge.y2 > y)


def point_in_ring(ring: ColumnOrName, x: Column, y: Column) -> Column:
    """Check whether a point is inside a ring using ray casting. Boundary points may return either result."""
    crossed_edges = F.filter(
        ring,
        lambda edge: _spans_latitude(edge, y)
        & ((_orientation(edge, x, y) > 0) == (edge.y2 > edge.y1)),
    )
    return F.size(crossed_edges) % 2 == 1


def strictly_inside(ring: ColumnOrName, x: Column, y: Column) -> Column:
    """Check whether a point is inside a ring, excluding its boundary."""

    def is_on_edge(edge: Column) -> Column:
        return (
            (_orientation(edge, x, y) == 0)
            & ((edge.x1 - x) * (edge.x2 - x) <= 0)
            & ((edge.y1 - y) * (edge.y2 - y) <= 0)
        )

    return point_in_ring(ring, x, y) & ~F.exists(ring, is_on_edge)


def disc_intersects_ring(
    ring: ColumnOrName, x: Column, y: Column, radius: Column | float
) -> Column:
    """Check whether a closed disc intersects a ring's boundary or interior."""

    def is_within_radius(edge: Column) -> Column:
        dx = edge.x2 - edge.x1
        dy = edge.y2 - edge.y1
        px = x - edge.x1
        py = y - edge.y1
        fraction = F.greatest(
            F.lit(0.0),
            F.least(F.lit(1.0), F.try_divide(px * dx + py * dy, dx * dx + dy * dy)),
        )
        return F.hypot(px - fraction * dx, py - fraction * dy) <= radius

    return point_in_ring(ring, x, y) | F.exists(ring, is_within_radius)


def edges_intersect(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Check whether any edge of one shape crosses or touches an edge of the other."""

    def ranges_overlap(a1: Column, a2: Column, b1: Column, b2: Column) -> Column:
        return (F.least(a1, a2) <= F.greatest(b1, b2)) & (
            F.least(b1, b2) <= F.greatest(a1, a2)
        )

    def straddles(a: Column, b: Column) -> Column:
        return _orientation(a, b.x1, b.y1) * _orientation(a, b.x2, b.y2) <= 0

    def segments_intersect(a: Column, b: Column) -> Column:
        boxes_overlap = ranges_overlap(a.x1, a.x2, b.x1, b.x2) & ranges_overlap(
            a.y1, a.y2, b.y1, b.y2
        )
        return boxes_overlap & straddles(a, b) & straddles(b, a)

    return F.exists(
        first, lambda a: F.exists(second, lambda b: segments_intersect(a, b))
    )


def _filter_edges_by_box(edges: Column, box: Column) -> Column:
    """Return the edges whose bounding box intersects `box`."""

    def overlaps_box(edge: Column) -> Column:
        overlaps_lon = (F.least(edge.x1, edge.x2) <= box.east) & (
            F.greatest(edge.x1, edge.x2) >= box.west
        )
        return (
            overlaps_lon
            & (F.least(edge.y1, edge.y2) <= box.north)
            & (F.greatest(edge.y1, edge.y2) >= box.south)
        )

    return F.filter(edges, overlaps_box)


def boundaries_intersect(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Apply `edges_intersect` to two structs of `edges` and `box`, prefiltering each by the other's bounding box."""
    first = as_column(first)
    second = as_column(second)
    first_edges = _filter_edges_by_box(first.edges, second.box)
    return let(
        _filter_edges_by_box(second.edges, first.box),
        lambda second_edges: edges_intersect(first_edges, second_edges),
    )


def first_vertex_in_ring(edges: ColumnOrName, ring: ColumnOrName) -> Column:
    """Check whether a shape's first vertex is inside a ring. This implies containment if no edges intersect."""
    return point_in_ring(ring, F.get(edges, 0).x1, F.get(edges, 0).y1)


def crossing_longitudes(ring: ColumnOrName, y: Column) -> Column:
    """Return the ascending longitudes where a ring crosses latitude `y`. They alternately enter and exit the ring."""
    crossing_edges = F.filter(ring, lambda edge: _spans_latitude(edge, y))
    return F.sort_array(
        F.transform(
            crossing_edges,
            lambda e: e.x1 + (e.x2 - e.x1) * ((y - e.y1) / (e.y2 - e.y1)),
        )
    )


def crossing_latitudes(first: Column, second: Column) -> Column:
    """Return the latitudes where the edges of two shapes cross or touch, ignoring pairs of parallel edges."""

    def intersection_lat(a: Column, b: Column) -> Column:
        ax = a.x2 - a.x1
        ay = a.y2 - a.y1
        bx = b.x2 - b.x1
        by = b.y2 - b.y1
        ox = b.x1 - a.x1
        oy = b.y1 - a.y1
        cross = ax * by - ay * bx
        fraction_a = F.try_divide(ox * by - oy * bx, cross)
        fraction_b = F.try_divide(ox * ay - oy * ax, cross)
        return F.when(
            fraction_a.between(0, 1) & fraction_b.between(0, 1), a.y1 + fraction_a * ay
        )

    return F.flatten(
        F.transform(
            first,
            lambda a: F.array_compact(
                F.transform(second, lambda b: intersection_lat(a, b))
            ),
        )
    )


def overlay(first: Column, second: Column) -> Column:
    """Overlay two rings and return an array of codes for the regions present: 1 for a region only in the first ring,
    2 for a region only in the second, and 3 for a region in both.

    Vertex and intersection latitudes split the plane into strips in which edges keep their west-to-east order.
    One scanline per strip is therefore enough to find every region type.
    """

    def process_crossing(acc: Column, crossing: Column) -> Column:
        region_codes = F.when(
            crossing.x - acc.x > _EPSILON, F.array_append(acc.kinds, acc.inside)
        ).otherwise(acc.kinds)
        return make_struct(
            x=crossing.x,
            inside=acc.inside.bitwiseXOR(crossing.ring),
            kinds=region_codes,
        )

    def scan_latitude(y: Column) -> Column:
        crossings = F.concat(
            F.transform(
                crossing_longitudes(first, y), lambda x: make_struct(x=x, ring=1)
            ),
            F.transform(
                crossing_longitudes(second, y), lambda x: make_struct(x=x, ring=2)
            ),
        )
        initial = make_struct(x=math.inf, inside=0, kinds=F.array().cast("array<int>"))
        return F.aggregate(F.sort_array(crossings), initial, process_crossing).kinds

    def add_strip(acc: Column, north: Column) -> Column:
        # Offset the scanline from the midpoint, where a self-intersecting ring is most likely to have zero width.
        region_codes = F.array_union(
            acc.kinds,
            scan_latitude(acc.south + (north - acc.south) * (math.sqrt(2) - 1)),
        )
        return make_struct(
            south=north,
            kinds=F.when(north - acc.south > _EPSILON, region_codes).otherwise(
                acc.kinds
            ),
        )

    latitudes = F.sort_array(
        F.concat(first.y1, second.y1, crossing_latitudes(first, second))
    )
    return F.aggregate(
        latitudes,
        make_struct(south=math.inf, kinds=F.array().cast("array<int>")),
        add_strip,
    ).kinds


def ring_relation(first: Column, second: Column, region_codes: Column) -> Column:
    """Classify intersecting rings as 'touches', 'equal', 'contains', 'within' or 'overlaps' from their `overlay`."""

    def is_covered_by(inner: Column, outer: Column, inner_code: int) -> Column:
        # Spikes have zero area, so check the vertices as well.
        return ~F.array_contains(region_codes, inner_code) & F.forall(
            inner, lambda e: disc_intersects_ring(outer, e.x1, e.y1, _EPSILON)
        )

    is_within = is_covered_by(first, second, 1)
    contains = is_covered_by(second, first, 2)
    return (
        F.when(~F.array_contains(region_codes, 3), "touches")
        .when(contains, F.when(is_within, "equal").otherwise("contains"))
        .when(is_within, "within")
        .otherwise("overlaps")
    )
