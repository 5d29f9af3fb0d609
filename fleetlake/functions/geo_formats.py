"""Convert geometries to and from WKT, GeoJSON and KML.

A basic shape is a 'Point', 'LineString' or single-ring 'Polygon'. Polygons with holes and multipolygons use the
*area* representation from `fleetlake.functions.areas` and have separate functions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    ColumnOrName,
    as_column,
    let,
    map_value,
    make_struct,
)
from fleetlake.functions.text import format_decimal

# Output templates for each format, keyed by geometry type. %s is the coordinate list.
_WKT_TEMPLATES = {
    "Point": "POINT(%s)",
    "LineString": "LINESTRING(%s)",
    "Polygon": "POLYGON((%s))",
}
_GEOJSON_TEMPLATES = {
    "Point": '{"type":"Point","coordinates":[%s]}',
    "LineString": '{"type":"LineString","coordinates":[[%s]]}',
    "Polygon": '{"type":"Polygon","coordinates":[[[%s]]]}',
}
_KML_TEMPLATES = {
    "Point": "<Point><coordinates>%s</coordinates></Point>",
    "LineString": "<LineString><coordinates>%s</coordinates></LineString>",
    "Polygon": (
        "<Polygon><outerBoundaryIs><LinearRing><coordinates>%s</coordinates></LinearRing></outerBoundaryIs></Polygon>"
    ),
}
_NUMBER_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?"


def _format_vertices(
    shape: ColumnOrName, coord_sep: str, vertex_sep: str, decimals: int | None = None
) -> Column:
    def format_coord(value: Column) -> Column:
        return (
            value.cast("string")
            if decimals is None
            else format_decimal(value, decimals)
        )

    vertices = F.transform(
        shape,
        lambda vertex: F.concat_ws(
            coord_sep, format_coord(vertex.lon), format_coord(vertex.lat)
        ),
    )
    return F.array_join(vertices, vertex_sep)


def _render(
    templates: Mapping[str, str], geometry_type: ColumnOrName, vertex_list: Column
) -> Column:
    return F.replace(map_value(geometry_type, templates), F.lit("%s"), vertex_list)


def to_wkt(geometry_type: ColumnOrName, shape: ColumnOrName) -> Column:
    """Format a shape as well-known text (WKT) with six decimal places."""
    return _render(
        _WKT_TEMPLATES, geometry_type, _format_vertices(shape, " ", ",", decimals=6)
    )


def to_kml(geometry_type: ColumnOrName, shape: ColumnOrName) -> Column:
    return _render(
        _KML_TEMPLATES, geometry_type, _format_vertices(shape, ",", " ", decimals=8)
    )


def to_geojson_feature(
    geometry_type: ColumnOrName, shape: ColumnOrName, properties: Column
) -> Column:
    """Format a shape as a single-line GeoJSON Feature at full precision. `properties` is a JSON string."""
    return as_feature(
        _render(_GEOJSON_TEMPLATES, geometry_type, _format_vertices(shape, ",", "],[")),
        properties,
    )


def as_feature(geometry: Column, properties: Column) -> Column:
    """Build a GeoJSON Feature from geometry and properties JSON strings."""
    return F.concat(
        F.lit('{"type":"Feature","geometry":'),
        geometry,
        F.lit(',"properties":'),
        properties,
        F.lit("}"),
    )


def parse_shape(text: ColumnOrName) -> Column:
    """Parse a basic shape's vertices from 2D WKT, KML or the coordinates of a GeoJSON geometry."""

    def parse_vertex(pair: Column) -> Column:
        coords = F.split(pair, r"[\s,]+").cast("array<double>")
        return make_struct(lon=coords[0], lat=coords[1])

    return F.transform(
        F.regexp_extract_all(
            text, F.lit(rf"{_NUMBER_PATTERN}[\s,]+{_NUMBER_PATTERN}"), 0
        ),
        parse_vertex,
    )


def _format_area(
    multipolygon: ColumnOrName,
    format_ring: Callable[[Column], Column],
    brackets: str,
    multi: bool,
) -> Column:
    def format_list(items: Column) -> Column:
        return F.concat(
            F.lit(brackets[0]), F.array_join(items, ","), F.lit(brackets[1])
        )

    polygons = F.transform(
        multipolygon, lambda polygon: format_list(F.transform(polygon, format_ring))
    )
    return format_list(polygons) if multi else F.get(polygons, 0)


def area_to_wkt(
    multipolygon: ColumnOrName, multi: bool, decimals: int | None = None
) -> Column:
    """Format an area as a WKT MULTIPOLYGON, or its only part as a POLYGON. Full precision unless `decimals` is set."""
    body = _format_area(
        multipolygon,
        lambda ring: F.format_string(
            "(%s)", _format_vertices(ring, " ", ",", decimals)
        ),
        "()",
        multi,
    )
    return F.concat(
        F.lit("MULTIPOLYGON" if multi else "POLYGON"),
        F.when(F.size(multipolygon) == 0, " EMPTY").otherwise(body),
    )


def area_to_geojson(multipolygon: ColumnOrName, multi: bool) -> Column:
    """Format an area as a GeoJSON MultiPolygon, or its only part as a Polygon. Winding order is preserved."""
    body = _format_area(
        multipolygon,
        lambda ring: F.format_string("[[%s]]", _format_vertices(ring, ",", "],[")),
        "[]",
        multi,
    )
    geometry_type = "MultiPolygon" if multi else "Polygon"
    return F.concat(
        F.lit(f'{{"type":"{geometry_type}","coordinates":'), body, F.lit("}")
    )


def _parse_wkt_area(text: Column) -> Column:
    def list_pattern(item: str) -> str:
        return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"

    polygon_pattern = list_pattern(
        list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
    )
    wkt_pattern = rf"(?i)\A\s*(?:SRID=\d+;)?(?:POLYGON\s*{polygon_pattern}|MULTIPOLYGON\s*{list_pattern(polygon_pattern)})\s*\z"
    polygons = F.transform(
        F.split(text, r"\)\s*\)\s*,"),
        lambda polygon: F.transform(F.split(polygon, r"\)\s*,"), parse_shape),
    )
    return F.when(text.rlike(wkt_pattern), polygons).when(
        text.rlike(r"(?i)\A\s*(?:MULTI)?POLYGON\s+EMPTY\s*\z"), F.array()
    )


def _parse_geojson_area(text: Column) -> Column:
    def parse_ring(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda position: make_struct(
                lon=F.get(position, 0), lat=F.get(position, 1)
            ),
        )

    def parse_polygons(geometry: Column) -> Column:
        coords_by_type = {
            "Polygon": F.format_string("[%s]", geometry.coordinates),
            "MultiPolygon": geometry.coordinates,
        }
        return F.from_json(
            map_value(geometry.type, coords_by_type),
            "array<array<array<array<double>>>>",
        )

    geometry = F.from_json(
        F.coalesce(F.get_json_object(text, "$.geometry"), text),
        "type string, coordinates string",
    )
    return F.transform(
        let(geometry, parse_polygons), lambda polygon: F.transform(polygon, parse_ring)
    )


def parse_area(text: ColumnOrName) -> Column:
    """Parse a polygon or multipolygon from WKT or a GeoJSON geometry or Feature. Returns null for other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\s*\{"), _parse_geojson_area(text)).otherwise(
        _parse_wkt_area(text)
    )
