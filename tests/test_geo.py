"""Tests for geospatial jobs not expressible in SQL, using brute-force references, known values and round trips."""

import itertools
import json
import math
import random
import re
from xml.etree import ElementTree

import numpy as np
import pytest

from fleetlake.catalog import load_reference_sql
from fleetlake.operators import joins, nearest_points, spatial_join
from fleetlake.operators.network_tiles import Tile
from fleetlake.operators.shortest_paths import shortest_paths
from fleetlake.operators.simplify import simplify_lines
from fleetlake.plans.geo import exchange, places, roads, vehicles, zones
from fleetlake.sources.tables import literal_table
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    run_sql,
    stored,
)


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def usable(data_dir: str, *layers: str) -> list[dict]:
    """Return the usable features in the given layers, adding each shape's coordinates as a `points` array."""
    features = [
        row
        for row in run_sql(load_reference_sql("usable_features"), data_dir).to_pylist()
        if row["layer"] in layers
    ]
    return [
        dict(row, points=np.array([(v["lon"], v["lat"]) for v in row["shape"]]))
        for row in features
    ]


def zone(feature_id: int, vertices: list[tuple], city: str = "A") -> dict:
    return dict(
        feature_id=feature_id,
        layer="zone",
        city=city,
        shape=[dict(lon=x, lat=y) for x, y in [*vertices, vertices[0]]],
    )


def inside(ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Run a vectorized point-in-polygon test using the even-odd rule."""
    is_inside = np.zeros(np.broadcast(x, y).shape, dtype=bool)
    for (x1, y1), (x2, y2) in itertools.pairwise(ring):
        if y1 != y2:
            is_inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            )
    return is_inside


def test_zone_relations_match_rasterized_staircase_polygons(spark, tmp_path):
    rng, rings = random.Random(0), []
    for _ in range(45):
        x, y, heights = (
            rng.randint(0, 6),
            rng.randint(0, 6),
            rng.choices(range(1, 5), k=rng.randint(1, 4)),
        )
        top_vertices = [
            (x + column + side, y + height)
            for column, height in enumerate(heights)
            for side in (0, 1)
        ]
        rings.append([(x, y), *top_vertices, (x + len(heights), y)])
    rings += [ring[2::-1] + ring[:2:-1] for ring in rings[:3]]
    cell_centres = np.mgrid[0.5:11, 0.5:11]
    cells = [
        set(map(tuple, np.argwhere(inside(np.array([*ring, ring[0]]), *cell_centres))))
        for ring in rings
    ]
    corners = [
        {(x + dx, y + dy) for x, y in zone_cells for dx in (0, 1) for dy in (0, 1)}
        for zone_cells in cells
    ]

    def classify_relation(a, b):
        predicates = {
            "touches": not a & b,
            "equal": a == b,
            "contains": a > b,
            "within": a < b,
            "overlaps": True,
        }
        return next(relation for relation, matches in predicates.items() if matches)

    expected = [
        (a, b, classify_relation(cells[a], cells[b]))
        for a, b in itertools.combinations(range(len(rings)), 2)
        if corners[a] & corners[b]
    ]
    # A shear transform preserves every spatial relation and leaves no edge axis-aligned.
    sheared = [
        zone(i, [((3 * x + y) / 256, 40 + (x + 2 * y) / 256) for x, y in ring])
        for i, ring in enumerate(rings)
    ]
    assert len({row[2] for row in expected}) == 5
    assert_rows_equal(
        zones.zone_relations(spark, add_rows(tmp_path, "geo_features", sheared)),
        expected,
    )


def test_zone_relations_handle_self_intersecting_and_degenerate_rings(spark, tmp_path):
    cases = {
        "contains": [(0, 0), (4, 4), (4, 0), (0, 4)],
        "touches": [(1, 1), (2, 2), (3, 3)],
        "overlaps": [(1, 1), (3, 1), (3, 2), (6, 2), (3, 2), (1, 2)],
    }
    features = []
    for pair_idx, vertices in enumerate(cases.values()):
        for ring_idx, ring in enumerate(([(0, 0), (4, 0), (4, 4), (0, 4)], vertices)):
            features.append(
                zone(2 * pair_idx + ring_idx, [(x + 10 * pair_idx, y) for x, y in ring])
            )
    relations_df = zones.zone_relations(
        spark, add_rows(tmp_path, "geo_features", features)
    )
    assert_rows_equal(
        relations_df, [(2 * i, 2 * i + 1, relation) for i, relation in enumerate(cases)]
    )


def test_union_area_matches_monte_carlo_estimate(spark, data_dir):
    rng, rings_by_city = np.random.default_rng(0), {}
    for feature in usable(data_dir, "zone"):
        rings_by_city.setdefault(feature["city"], []).append(feature["points"])
    actual = {row.city: row for row in zones.zone_union_area(spark, data_dir).collect()}
    assert set(actual) == set(rings_by_city)
    for city, rings in rings_by_city.items():
        km2 = 0.0
        for i, ring in enumerate(rings):
            jittered_grid = (
                np.mgrid[:150, :150].reshape(2, -1).T + rng.random((150 * 150, 2))
            ) / 150
            x, y = (ring.min(axis=0) + jittered_grid * np.ptp(ring, axis=0)).T
            is_new_area = inside(ring, x, y) & ~np.any(
                [inside(prev_ring, x, y) for prev_ring in rings[:i]], axis=0
            )
            km2 += (
                (is_new_area * np.cos(np.radians(y))).mean()
                * np.ptp(ring, axis=0).prod()
                * math.radians(6371) ** 2
            )
        assert (actual[city].zones, actual[city].union_km2) == (
            len(rings),
            pytest.approx(km2, rel=0.015, abs=0.01),
        )


def test_union_area_handles_slivers_dense_clusters_and_overlap_chains(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetlake.operators.coverage.RINGS_PER_LANE", 20)

    def make_box(west, south, width, height):
        return [
            (west, south),
            (west + width, south),
            (west + width, south + height),
            (west, south + height),
        ]

    eps = 0.00002
    strip = make_box(0.2, 0.00002, 2, 0.0004)
    cases = {
        "copies": ([make_box(0, 0, 0.1, 0.1)] * 2000 + [strip], 0.01 + 0.0008),
        "near copies": (
            [make_box(n * 1e-9, n * 1e-9, 0.1, 0.1) for n in range(200)] + [strip],
            0.01 + 0.0008,
        ),
        "corner": ([[(0, 0), (4, 0), (4, eps), (eps, eps), (eps, 4), (0, 4)]], 8 * eps),
        "cross": (
            [
                [(0, 0), (eps, 0), (3 + eps, 3), (3, 3)],
                [(3, 0), (3 + eps, 0), (eps, 3), (0, 3)],
            ],
            6 * eps,
        ),
        "bow tie": ([[(0, 0), (1, 1), (1, 0), (0, 1)]], 0.5),
        "row": ([make_box(n / 100 - 1, 0, 0.02, 0.01) for n in range(199)], 0.02),
        "flat": ([[(0, 0), (1, 0), (2, 0)], [(0, 0), (1, 1), (2, 2)]], 0),
        "north": ([make_box(-170, 0, 340, 90)], 340 * math.degrees(1)),
    }
    rings = [
        (city, [*ring, ring[0]])
        for city, (shapes, _) in cases.items()
        for ring in shapes
    ]
    rows = [
        dict(
            feature_id=key,
            layer="zone",
            city=city,
            shape=[dict(lon=x, lat=y) for x, y in ring],
        )
        for key, (city, ring) in enumerate(rings)
    ]
    actual = zones.zone_union_area(
        spark, add_rows(tmp_path, "geo_features", rows)
    ).collect()
    assert {
        city: (count, km2 / math.radians(6371) ** 2) for city, count, km2 in actual
    } == {
        city: (len(shapes), pytest.approx(area, rel=0.01))
        for city, (shapes, area) in cases.items()
    }


def test_nearest_pois_are_exact_at_max_search_depth(spark, awkward, monkeypatch):
    monkeypatch.setattr(nearest_points, "FEW", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    assert_matches_sql(places.nearest_pois(spark, awkward), "nearest_pois", awkward)


def test_pois_in_zones_broadcasts_small_zone_table_without_shuffle(spark, sample):
    plan = physical_plan(zones.pois_in_zones(spark, sample))
    assert (
        "BroadcastHashJoin" in plan
        and "EqualTo(layer,poi)" in plan
        and "hashpartitioning" not in plan
    )


def test_pois_in_zones_uses_tiled_join_above_broadcast_threshold(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(spatial_join, "TILE_ROWS", 8)
    result_df = zones.pois_in_zones(spark, awkward)
    assert "SortMergeJoin" in physical_plan(result_df)
    assert_matches_sql(result_df, "pois_in_zones", awkward)


def test_box_pairs_emits_each_pair_once_across_dense_tiles(spark, monkeypatch):
    monkeypatch.setattr(spatial_join, "TILE_ROWS", 8)
    rng, boxes = random.Random(0), []
    for feature_id in range(150):
        west = rng.uniform(-0.05, 0.05)
        south = rng.uniform(-0.05, 0.05)
        size = rng.choice([0, 0.01, 0.05, 2])
        boxes.append((feature_id, west, south, west + size, south + size))
    boxes_df = literal_table(
        spark,
        boxes,
        "feature_id bigint, west double, south double, east double, north double",
    )
    pairs_df = spatial_join.box_pairs(
        boxes_df.selectExpr("feature_id", "struct(west, south, east, north) AS box")
    )
    expected = [
        (a[0], a[1], b[0], b[1])
        for a, b in itertools.combinations(boxes, 2)
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    ]
    assert_rows_equal(
        pairs_df.selectExpr(
            "a.feature_id", "a.box.west", "b.feature_id AS b", "b.box.west AS b_west"
        ),
        expected,
    )


def test_projections_match_exact_transverse_mercator(spark, tmp_path):
    radius = 6378137
    squared_eccentricity = 0.00669438002290
    eccentricity = math.sqrt(squared_eccentricity)

    def to_isometric_lat(lat):
        return np.arctanh(np.sin(lat)) - eccentricity * np.arctanh(
            eccentricity * np.sin(lat)
        )

    def to_exact_utm(lon, lat):
        # The projection is the meridian arc length to the complex latitude whose isometric latitude equals `target`.
        target = to_isometric_lat(math.radians(lat)) + 1j * math.radians(lon + 3)
        complex_lat = math.radians(lat) + 0j
        for _ in range(30):
            complex_lat -= (to_isometric_lat(complex_lat) - target) * np.cos(
                complex_lat
            )
        midpoints = complex_lat * (np.arange(20_000) + 0.5) / 20_000
        arc = (
            radius
            * (1 - squared_eccentricity)
            * complex_lat
            * ((1 - squared_eccentricity * np.sin(midpoints) ** 2) ** -1.5).mean()
        )
        return 500_000 + 0.9996 * arc.imag, 0.9996 * arc.real

    points = [(-3, 40), (-3.7038, 40.4168), (-9.99, 35.01), (4.99, 43.99)]
    pois = [
        dict(feature_id=i, layer="poi", shape=[dict(lon=lon, lat=lat)])
        for i, (lon, lat) in enumerate([*points, (5, 40)])
    ]
    projected = sorted(
        places.poi_projection(spark, add_rows(tmp_path, "geo_features", pois)).collect()
    )
    for row, (lon, lat) in zip(projected, points, strict=True):
        mercator = radius * math.radians(lon), radius * math.log(
            math.tan(math.radians(45 + lat / 2))
        )
        assert row[1:] == pytest.approx((*mercator, *to_exact_utm(lon, lat)), abs=0.005)


def test_geo_export_round_trips_geometry_in_every_format(spark, data_dir, tmp_path):
    features = {
        row["feature_id"]: row for row in usable(data_dir, "poi", "route", "zone")
    }
    exported = exchange.geo_export(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.feature_id for row in exported) == sorted(features)
    assert {path.name for path in tmp_path.glob("geojson/*/layer=*")} == {
        "layer=poi",
        "layer=route",
        "layer=zone",
    }
    for row in exported:
        feature, geojson, kml = (
            features[row.feature_id],
            json.loads(row.geojson),
            ElementTree.fromstring(row.kml),
        )
        points = feature["points"].tolist()
        expected_coords = {
            "Point": points[0],
            "LineString": points,
            "Polygon": [points],
        }[row.geometry_type]
        assert geojson["geometry"] == {"type": kml.tag, "coordinates": expected_coords}
        assert list(geojson["properties"]) == list(exchange.PROPERTIES)
        assert geojson["properties"]["nombre"] == feature["feature_name"]
        kml_coords = [
            pair.split(",") for pair in kml.findtext(".//coordinates").split()
        ]
        wkt_coords = re.findall(r"[(,](-?\d+\.\d{6}) (-?\d+\.\d{6})(?=[,)])", row.wkt)
        for coords in (kml_coords, wkt_coords):
            assert np.array(coords, dtype=float) == pytest.approx(
                feature["points"], abs=1e-6
            )


def test_geo_export_filters_by_city(spark, awkward):
    expected = [
        (row["feature_id"],)
        for row in usable(awkward, "poi", "route", "zone")
        if row["city"] == "ñ"
    ]
    assert_rows_equal(
        exchange.geo_export(spark, awkward, city="ñ").select("feature_id"), expected
    )


def test_feature_load_and_influence_zones_are_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        outcomes = exchange.geo_feature_load(spark, awkward, str(tmp_path)).collect()
        influence_zones_df = places.poi_influence_zones(spark, awkward, str(tmp_path))
    for table, is_loaded in (("features", True), ("quarantine", False)):
        expected = [
            row[:2] for row in outcomes if (row.outcome == "loaded") == is_loaded
        ]
        assert_rows_equal(
            stored(spark, tmp_path / table).read().select("feature_id", "layer"),
            expected,
        )
    assert_matches_sql(influence_zones_df, "poi_influence_zones", awkward)


def test_incremental_load_rejects_code_used_by_existing_sensor(spark, tmp_path):
    for batch_id, codes in enumerate([{5: "S"}, {1: "S", 2: "T", 5: "S"}]):
        sensors = [
            dict(feature_id=key, layer="sensor", code=code, shape=[dict(lon=0, lat=0)])
            for key, code in codes.items()
        ]
        data_dir = add_rows(tmp_path / str(batch_id), "geo_features", sensors)
        outcomes_df = exchange.geo_feature_load(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        outcomes_df.drop("layer"), [(1, "repeated_code"), (2, "loaded"), (5, "loaded")]
    )


def assert_cheapest_routes(actual: dict, edges: list[tuple], origin) -> None:
    """Assert that `actual` holds the shortest paths from `origin`.

    `actual` maps each node to its cost and predecessor edge; `edges` are (id, source, target, weight) tuples.
    """
    costs = {origin: 0.0}
    while relaxed := {
        t: costs[s] + w
        for _, s, t, w in edges
        if s in costs and costs[s] + w < costs.get(t, math.inf)
    }:
        costs |= relaxed
    assert {node: cost for node, (cost, _) in actual.items()} == pytest.approx(costs)
    assert actual[origin][1] is None
    incoming_edges = {
        (edge_id, target): (source, weight) for edge_id, source, target, weight in edges
    }
    for destination in actual:
        node, path_cost = destination, 0.0
        for _ in actual:
            if node != origin:
                node, weight = incoming_edges[actual[node][1], node]
                path_cost += weight
        assert (node, path_cost) == (origin, pytest.approx(costs[destination]))


def test_road_shortest_paths_have_minimum_cost_and_trace_back_to_origin(
    spark, data_dir
):
    edges, nodes = [], set()
    for road in usable(data_dir, "road"):
        start, end = (
            tuple(map(int, np.floor(road["points"][i] * 10000 + 0.5))) for i in (0, -1)
        )
        nodes |= {start, end}
        arcs = [(start, end, road["cost_min"]), (end, start, road["reverse_cost_min"])]
        edges += [
            (road["feature_id"], *arc)
            for arc in arcs
            if arc[2] is not None and 0 <= arc[2] < math.inf
        ]
    origin = min(
        nodes, key=lambda node: ((node[0] + 37000) ** 2 + (node[1] - 404200) ** 2, node)
    )
    routes = roads.road_shortest_paths(spark, data_dir).collect()
    assert_cheapest_routes({row[:2]: row[2:] for row in routes}, edges, origin)


def test_shortest_paths_span_tiles_with_hub_node_and_zero_weight_cycles(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetlake.operators.shortest_paths.MAX_TILE_EDGES", 20)
    monkeypatch.setattr("fleetlake.operators.shortest_paths.PASSES_PER_COMPACTION", 2)
    rng = random.Random(3)
    edges = [
        (
            i,
            rng.choice([0, rng.randrange(30), rng.randrange(30)]),
            rng.randrange(32),
            rng.choice([0, 0, 1, 9.5]),
        )
        for i in range(90)
    ]
    edges.append((90, 7, 0, 1))
    edges_df = literal_table(
        spark, edges, "edge_id bigint, source bigint, target bigint, weight double"
    )
    paths = shortest_paths(
        edges_df, literal_table(spark, [(7,)], "node bigint"), []
    ).collect()
    assert len(paths) > 20
    assert_cheapest_routes({row.node: (row.cost, row.via) for row in paths}, edges, 7)


def test_shortest_paths_partitions_even_small_graphs(spark, monkeypatch):
    def make_size_checked_tile(*args):
        tile = Tile(*args)
        assert len(tile.edge_id) <= 3
        return tile

    monkeypatch.setattr(
        "fleetlake.operators.shortest_paths.Tile", make_size_checked_tile
    )
    edges_df = spark.range(8).selectExpr(
        "id AS edge_id", "id AS source", "id + 1 AS target", "0.5D AS weight"
    )
    paths_df = shortest_paths(edges_df, spark.range(1).toDF("node"), [])
    assert sorted(paths_df.select("node", "cost").collect()) == [
        (node, node / 2) for node in range(9)
    ]


def test_road_route_lists_segments_in_order(spark, tmp_path):
    def make_road(feature_id, start, end, minutes):
        return dict(
            feature_id=feature_id,
            layer="road",
            cost_min=minutes,
            shape=[dict(lon=start, lat=0), dict(lon=end, lat=0)],
        )

    network = [
        *[make_road(i, i - 1, i, 2) for i in range(1, 7)],
        make_road(8, 0, 5, 11),
        make_road(9, 2, -1, 1),
    ]
    route_df = roads.road_route(
        spark,
        add_rows(tmp_path, "geo_features", network),
        50_000,
        0,
        origin_x=0,
        origin_y=0,
    )
    assert [tuple(row) for row in route_df.collect()] == [
        (step, step, step * 10_000, 0, 2.0 * step) for step in range(1, 6)
    ]


def offsets(points: np.ndarray) -> np.ndarray:
    """Return each point's distance to the segment joining the first and last points."""
    chord = points[-1] - points[0]
    relative = points - points[0]
    projection = (
        np.clip(relative @ chord / (chord @ chord), 0, 1)
        if chord.any()
        else np.zeros(len(points))
    )
    return np.linalg.norm(relative - np.outer(projection, chord), axis=1)


def reference_simplified_count(points: np.ndarray, tolerance: float) -> int:
    farthest = offsets(points).argmax()
    if offsets(points)[farthest] <= tolerance:
        return min(len(points), 2)
    return (
        reference_simplified_count(points[: farthest + 1], tolerance)
        + reference_simplified_count(points[farthest:], tolerance)
        - 1
    )


def assert_simplified(simplified: list, points: np.ndarray, tolerance: float) -> None:
    indices = sorted(row.seq - 1 for row in simplified)
    assert len(set(indices)) == len(simplified) and (indices[0], indices[-1]) == (
        0,
        len(points) - 1,
    )
    assert all(
        (row.lon, row.lat, row.is_last)
        == (*points[row.seq - 1], row.seq == len(points))
        for row in simplified
    )
    assert all(
        offsets(points[start : end + 1]).max() <= tolerance
        for start, end in itertools.pairwise(indices)
    )


def test_trace_thinning_stays_within_tolerance_and_near_reference_point_count(
    spark, data_dir
):
    gps_fixes = run_sql(
        f"{load_reference_sql('vehicle_fixes')} ORDER BY vehicle_id, ts, trace_id",
        data_dir,
    ).to_pandas()
    simplified = vehicles.trace_thinning(spark, data_dir).collect()
    reference_count = 0
    for vehicle_id, trace in gps_fixes.groupby("vehicle_id"):
        points = trace[["lon", "lat"]].to_numpy()
        assert_simplified(
            [row for row in simplified if row.vehicle_id == vehicle_id], points, 0.001
        )
        reference_count += reference_simplified_count(points, 0.001)
    assert len(simplified) <= 1.05 * reference_count


def test_simplify_lines_handles_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr("fleetlake.operators.simplify.VERTICES_PER_PIECE", 50)
    random_walk = np.random.default_rng(0).normal(size=(102, 2)).cumsum(axis=0)
    lengths = (1, 2, 50, 51, 100, 102)
    vertices = [
        (length, seq, *random_walk[seq - 1])
        for length in lengths
        for seq in range(1, length + 1)
    ]
    vertices_df = literal_table(
        spark, vertices, "line bigint, seq bigint, lon double, lat double"
    )
    simplified = simplify_lines(
        vertices_df, len(vertices), "line", tolerance=2
    ).collect()
    for length in lengths:
        assert_simplified(
            [row for row in simplified if row.line == length], random_walk[:length], 2
        )
