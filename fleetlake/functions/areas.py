"""Column expressions for polygons with holes and multipolygons.

An *area* is a multipolygon: an array of polygons, each an array of rings. A ring is a closed shape (see `geometry`).
A polygon's first ring is its exterior and the rest are holes. Winding order does not matter.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import geometry
from fleetlake.functions.columns import ColumnOrName, let, fill_null


def is_valid_area(multipolygon: ColumnOrName) -> Column:
    """Check that the area and its polygons are non-empty, and each ring is closed with 4+ vertices, all in range."""

    def is_valid_ring(ring: Column) -> Column:
        has_valid_coords = F.forall(
            ring, lambda vertex: geometry.is_valid_coordinate(vertex.lon, vertex.lat)
        )
        return (
            (F.size(ring) >= 4)
            & has_valid_coords
            & (F.get(ring, 0) == F.try_element_at(ring, F.lit(-1)))
        )

    def is_valid_polygon(polygon: Column) -> Column:
        return (F.size(polygon) > 0) & F.forall(polygon, is_valid_ring)

    return fill_null(
        (F.size(multipolygon) > 0) & F.forall(multipolygon, is_valid_polygon), False
    )


def edges_by_part(multipolygon: ColumnOrName) -> Column:
    """Return one edge array per polygon. Edges are built per ring, so no edge connects two rings."""
    return F.transform(
        multipolygon, lambda polygon: F.flatten(F.transform(polygon, geometry.edges_of))
    )


def holds(polygon_edges: ColumnOrName, x: Column, y: Column) -> Column:
    """Check whether a point is strictly inside any polygon, excluding its holes and all ring boundaries."""
    return F.exists(polygon_edges, lambda edges: geometry.strictly_inside(edges, x, y))


def area_km2(multipolygon: ColumnOrName) -> Column:
    """Return the total area of the exterior rings minus their holes, in square kilometres."""

    def signed_area(ring: Column, index: Column) -> Column:
        ring_area = let(
            let(geometry.edges_of(ring), geometry.area_and_centre), geometry.area_km2
        )
        return ring_area * F.when(index == 0, 1).otherwise(-1)

    ring_areas = F.flatten(
        F.transform(multipolygon, lambda polygon: F.transform(polygon, signed_area))
    )
    return F.aggregate(ring_areas, F.lit(0.0), lambda acc, ring_area: acc + ring_area)
