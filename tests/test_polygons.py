"""Test polygons with holes and polygon intersections against an even-odd rule reference implementation."""

import itertools
import json
import math
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlake.functions.geometry import KM2_PER_SQUARE_DEGREE
from fleetlake.plans.geo.polygons import (
    polygon_measures,
    zone_intersections,
    zone_polygons_with_holes,
)
from fleetlake.streaming.vehicles import vehicle_geofence_stream
from tests.examples import at
from tests.support import add_rows, assert_rows_equal
from tests.test_geo import inside, usable, zone

POLYGON_WITH_HOLE = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0),(4 4, 6 4, 6 6, 4 6, 4 4))"


def make_square_feature(
    feature_id: int, west: float, south: float, side: float
) -> dict:
    corners = [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]
    return zone(feature_id, corners) | {"category": "park"}


def pois(*coords: tuple) -> list[dict]:
    return [
        dict(feature_id=100 + i, layer="poi", shape=[dict(lon=x, lat=y)])
        for i, (x, y) in enumerate(coords)
    ]


def parse_wkt_rings(wkt: str) -> list[np.ndarray]:
    ring_texts = re.findall(r"\(([^()]+)\)", wkt)
    return [
        np.array([vertex.split() for vertex in text.split(",")], float)
        for text in ring_texts
    ]


def flat_km2(ring: np.ndarray) -> float:
    (x1, y1), (x2, y2) = (ring - ring[0])[:-1].T, (ring - ring[0])[1:].T
    cross_products = x1 * y2 - x2 * y1
    if abs(cross_products.sum()) / 2 < 1e-12:
        return 0.0
    centroid_lat = ring[0, 1] + ((y1 + y2) * cross_products).sum() / (
        3 * cross_products.sum()
    )
    return (
        abs(cross_products.sum())
        / 2
        * KM2_PER_SQUARE_DEGREE
        * math.cos(math.radians(centroid_lat))
    )


def edges_intersect(ring_a: np.ndarray, ring_b: np.ndarray) -> bool:
    def orient(start, end, point):
        edge, offset = end - start, point - start
        return np.sign(edge[..., 0] * offset[..., 1] - edge[..., 1] * offset[..., 0])

    a = ring_a[:-1, None]
    b = ring_a[1:, None]
    c = ring_b[None, :-1]
    d = ring_b[None, 1:]
    bbox_overlap = (
        (np.minimum(a, b) <= np.maximum(c, d)) & (np.minimum(c, d) <= np.maximum(a, b))
    ).all(axis=2)
    return (
        bbox_overlap
        & (orient(a, b, c) * orient(a, b, d) <= 0)
        & (orient(c, d, a) * orient(c, d, b) <= 0)
    ).any()


def test_nested_zones_become_holes_unless_they_intersect_a_lower_id_nested_zone(
    spark, tmp_path
):
    nested_zones = [
        make_square_feature(1, 0, 0, 10),
        make_square_feature(2, 1, 1, 4),
        make_square_feature(3, 2, 2, 1),
        make_square_feature(4, 5, 5, 1),
        make_square_feature(5, 6, 6, 1),
    ]
    other_zones = [
        make_square_feature(6, 8, 0, 1),
        make_square_feature(7, 8, 8, 1),
        make_square_feature(8, 8, 8, 1),
        make_square_feature(9, 1, 1, 4) | {"city": None},
    ]
    poi_rows = pois(
        (0.5, 9), (0.5, 9), (1, 3), (1.5, 1.5), (2.5, 2.5), (5.5, 5.5), (0, 5), (-1, 2)
    )
    result_df = zone_polygons_with_holes(
        spark,
        add_rows(tmp_path, "geo_features", nested_zones + other_zones + poi_rows),
        str(tmp_path),
    )
    expected = {1: ([2, 7], 3), 2: ([3], 1), 3: ([], 1), 4: ([], 1), 9: ([3], 1)}
    assert_rows_equal(
        result_df["feature_id", "hole_ids", "poi_count"],
        [(zone_id, *expected.get(zone_id, ([], 0))) for zone_id in range(1, 10)],
    )
    (line,) = (
        line
        for file in tmp_path.glob("exports/*/multipolygons/geojson/part-*")
        for line in file.open()
    )
    feature = json.loads(line)
    assert (feature["properties"], feature["geometry"]["type"]) == (
        dict(city="A", category="park"),
        "MultiPolygon",
    )
    assert list(map(len, feature["geometry"]["coordinates"])) == [
        3,
        2,
        1,
        1,
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_holes_areas_and_poi_counts_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rings = {row["feature_id"]: row["points"] for row in usable(data_dir, "zone")}
    poi_coords = np.array([row["points"][0] for row in usable(data_dir, "poi")])
    first_vertices = np.array([ring[0] for ring in rings.values()])

    def zones_intersect(a, b):
        return (
            edges_intersect(rings[a], rings[b])
            or inside(rings[a], *rings[b][0])
            or inside(rings[b], *rings[a][0])
        )

    actual = zone_polygons_with_holes(spark, data_dir).collect()
    assert sorted(row.feature_id for row in actual) == sorted(rings)
    for row in actual:
        exterior = rings[row.feature_id]
        candidate_ids = itertools.compress(rings, inside(exterior, *first_vertices.T))
        nested_ids = [
            zone_id
            for zone_id in candidate_ids
            if not edges_intersect(exterior, rings[zone_id])
        ]
        hole_ids = sorted(
            zone_id
            for zone_id in nested_ids
            if not any(
                other_id < zone_id and zones_intersect(zone_id, other_id)
                for other_id in nested_ids
            )
        )
        polygon_rings = [exterior, *(rings[zone_id] for zone_id in hole_ids)]
        candidate_pois = poi_coords[
            sum(inside(ring, *poi_coords.T).astype(int) for ring in polygon_rings) == 1
        ]
        poi_count = sum(
            not any(
                edges_intersect(ring, np.array([poi, poi])) for ring in polygon_rings
            )
            for poi in candidate_pois
        )
        area = flat_km2(exterior) - sum(map(flat_km2, polygon_rings[1:]))
        assert (row.hole_ids, row.poi_count, row.area_km2) == (
            hole_ids,
            poi_count,
            pytest.approx(area),
        )
        assert all(
            np.abs(parsed - ring).max() < 1e-7
            for parsed, ring in zip(
                parse_wkt_rings(row.wkt), polygon_rings, strict=True
            )
        )


def test_polygon_measures_accepts_wkt_and_geojson_variants(spark, tmp_path):
    rings = [
        [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]],
        [[4, 4], [4, 6], [6, 6], [6, 4], [4, 4]],
    ]
    geometries = {
        "wkt": POLYGON_WITH_HOLE,
        "geojson": json.dumps(
            dict(type="Feature", geometry=dict(coordinates=rings, type="Polygon"))
        ),
        "island": f"SRID=4326;multi{POLYGON_WITH_HOLE.lower().replace('((', ' ( ((')} , ((4.5 4.5,5.5 4.5,.5e1 5.5,+4.5 4.5)) )",
        "open": "POLYGON((0 0, 10 0, 10 10, 0 10))",
        "line": "LINESTRING(0 0, 1 1)",
        "none": None,
    }
    pq.write_table(
        pa.table({"name": list(geometries), "geometry": list(geometries.values())}),
        tmp_path / "shapes",
    )
    data_dir = add_rows(
        tmp_path, "geo_features", pois((1, 2), (-1, 2), (5, 5), (4, 5), (4.1, 5.9))
    )
    polygon_area = 96 * KM2_PER_SQUARE_DEGREE * math.cos(math.radians(5))
    island_area = 0.5 * KM2_PER_SQUARE_DEGREE * math.cos(math.radians(14.5 / 3))
    assert_rows_equal(
        polygon_measures(spark, data_dir, str(tmp_path / "shapes")).drop("border_km"),
        [
            ("wkt", 1, 1, polygon_area, 1),
            ("geojson", 1, 1, polygon_area, 1),
            ("island", 2, 1, polygon_area + island_area, 2),
        ]
        + [(name, None, None, None, None) for name in ("open", "line", "none")],
    )


def test_geofence_supports_holes(spark, tmp_path):
    in_fence_by_point = {
        (1, 2): True,
        (-1, 2): False,
        (5, 5): False,
        (4, 5): False,
        (2, 2): True,
        (9, 5): True,
    }
    gps_fixes = [
        dict(trace_id=i, vehicle_id=i, ts=at(0), lon=x, lat=y)
        for i, (x, y) in enumerate(in_fence_by_point)
    ]
    data_dir = add_rows(tmp_path, "gps_traces", gps_fixes)
    result_df = vehicle_geofence_stream(spark, data_dir, fence=POLYGON_WITH_HOLE)
    assert_rows_equal(
        result_df["vehicle_id", "in_fence"], enumerate(in_fence_by_point.values())
    )
    with pytest.raises(ValueError, match="closed rings"):
        vehicle_geofence_stream(spark, data_dir, fence="POLYGON((0 0, 1 0, 1 1))")


def intersection_area_km2(
    ring_a: np.ndarray, ring_b: np.ndarray, num_scanlines: int = 20_000
) -> float:
    """Approximate the intersection area of two rings by integrating its exact width over horizontal scanlines."""
    south = max(ring_a[:, 1].min(), ring_b[:, 1].min())
    north = min(ring_a[:, 1].max(), ring_b[:, 1].max())
    if (
        south >= north
        or ring_a[:, 0].min() >= ring_b[:, 0].max()
        or ring_b[:, 0].min() >= ring_a[:, 0].max()
    ):
        return 0.0
    y = south + (np.arange(num_scanlines)[:, None] + 0.5) / num_scanlines * (
        north - south
    )
    (x1, y1), (x2, y2) = (
        np.vstack([ring_a[:-1], ring_b[:-1]]).T,
        np.vstack([ring_a[1:], ring_b[1:]]).T,
    )
    x = np.where(
        (y1 > y) != (y2 > y),
        x1 + (y - y1) * (x2 - x1) / np.where(y1 == y2, 1, y2 - y1),
        999,
    )
    ring_bits = np.repeat([1, 2], [len(ring_a) - 1, len(ring_b) - 1])[
        np.argsort(x, axis=1)
    ]
    widths = np.diff(np.sort(x, axis=1)) * (
        np.bitwise_xor.accumulate(ring_bits, axis=1)[:, :-1] == 3
    )
    return (
        (widths * np.cos(np.radians(y))).sum()
        * (north - south)
        / num_scanlines
        * KM2_PER_SQUARE_DEGREE
    )


def assert_overlay(spark, data_dir: str) -> dict:
    rings = {row["feature_id"]: row["points"] for row in usable(data_dir, "zone")}
    rng = np.random.default_rng(0)
    intersections = {
        row[:2]: row for row in zone_intersections(spark, data_dir).collect()
    }
    for a, b in itertools.combinations(sorted(rings), 2):
        area = intersections[a, b].shared_km2 if (a, b) in intersections else 0
        assert area == pytest.approx(
            intersection_area_km2(rings[a], rings[b]), rel=1e-3, abs=1e-6
        )
        if area:
            parts, (x, y) = (
                parse_wkt_rings(intersections[a, b].wkt),
                rng.uniform(rings[a].min(0), rings[a].max(0), (2000, 2)).T,
            )
            assert all((part[0] == part[-1]).all() and len(part) >= 4 for part in parts)
            coverage_counts = sum(inside(part, x, y).astype(int) for part in parts)
            assert (
                coverage_counts == inside(rings[a], x, y) & inside(rings[b], x, y)
            ).all()
    return intersections


def test_sample_zone_intersections_match_reference(spark, sample):
    assert len(assert_overlay(spark, sample)) > 20


def test_zone_intersections_handle_self_intersecting_identical_nested_and_touching_rings(
    spark, tmp_path
):
    rng = random.Random(2)
    random_zones = [
        zone(
            zone_id, [(rng.randint(0, 5) / 9, rng.randint(0, 5) / 7) for _ in range(7)]
        )
        for zone_id in range(8)
    ]
    concave_zone = zone(
        20,
        [
            (10, 50),
            (13, 50),
            (13, 53),
            (12, 53),
            (12, 51),
            (11, 51),
            (11, 53),
            (10, 53),
        ],
    )
    simple_zones = [
        concave_zone,
        make_square_feature(21, 10, 52, 3),
        make_square_feature(22, 10, 52, 3),
        make_square_feature(23, 13, 50, 1),
        make_square_feature(24, 11, 53.5, 1),
    ]
    intersections = assert_overlay(
        spark, add_rows(tmp_path, "geo_features", random_zones + simple_zones)
    )
    part_counts = {
        pair: len(parse_wkt_rings(row.wkt))
        for pair, row in intersections.items()
        if pair[0] >= 20
    }
    assert part_counts == {
        (20, 21): 2,
        (20, 22): 2,
        (21, 22): 1,
        (21, 24): 1,
        (22, 24): 1,
    }
