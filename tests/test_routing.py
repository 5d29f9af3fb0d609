"""Tests that point-to-point routes match Dijkstra and that each search visits only a small part of the network."""

import heapq
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import network_core, pair_routes, shortest_paths
from fleetlake.operators.network_core import CoreNetwork, _remove_cycles
from fleetlake.operators.shortest_paths import Network
from fleetlake.plans.geo import roads
from fleetlake.sources.files import SharedPath
from fleetlake.sources.tables import literal_table
from tests.support import add_rows, assert_rows_equal, stored
from tests.test_geo import usable

EDGE_SCHEMA = "edge_id bigint, source bigint, target bigint, weight double"
REQUEST_SCHEMA = ", ".join(
    f"{end}_id bigint, {end}_lon double, {end}_lat double"
    for end in ("origin", "destination")
)


def dijkstra(edges: list[tuple], origin) -> dict:
    adjacency = defaultdict(list)
    costs = {}
    heap = [(0.0, origin)]
    for _, source, target, weight in edges:
        adjacency[source].append((target, weight))
    while heap:
        cost, node = heapq.heappop(heap)
        if node not in costs:
            costs[node] = cost
            for target, weight in adjacency[node]:
                heapq.heappush(heap, (cost + weight, target))
    return costs


def assert_shortest_path(
    edges: list[tuple], source, target, cost: float | None, edge_ids: list[int] | None
) -> None:
    """Assert that the cost is minimal and the edges form a cycle-free path from source to target with that cost."""
    assert cost == pytest.approx(dijkstra(edges, source).get(target))
    if cost is None:
        assert edge_ids is None
        return
    edge_lookup = {edge[:2]: edge[2:] for edge in edges}
    visited = [source]
    total_cost = 0.0
    for edge_id in edge_ids:
        node, weight = edge_lookup[edge_id, visited[-1]]
        visited.append(node)
        total_cost += weight
    assert (visited[-1], total_cost, len(set(visited))) == (
        target,
        pytest.approx(cost),
        len(visited),
    )


def assert_hospital_routes(routes: list, data_dir: str) -> None:
    def snap_to_grid(point):
        return tuple(map(int, np.floor(point * 10000 + 0.5)))

    edges, nodes = [], set()
    for road in usable(data_dir, "road"):
        start = snap_to_grid(road["points"][0])
        end = snap_to_grid(road["points"][-1])
        nodes |= {start, end}
        arcs = [(start, end, road["cost_min"]), (end, start, road["reverse_cost_min"])]
        edges += [
            (road["feature_id"], *arc)
            for arc in arcs
            if arc[2] is not None and 0 <= arc[2] < math.inf
        ]
    nearest_nodes = {}
    for hospital in usable(data_dir, "hospital"):
        x, y = snap_to_grid(hospital["points"][0])
        nearest_nodes[hospital["feature_id"]] = min(
            ((node[0] - x) ** 2 + (node[1] - y) ** 2, node) for node in nodes
        )[1]
    assert routes
    for origin, destination, minutes, road_ids in routes:
        assert_shortest_path(
            edges, nearest_nodes[origin], nearest_nodes[destination], minutes, road_ids
        )


def grid(size: int, weights: list[float], share: float = 1.0) -> list[tuple]:
    rng, arcs = random.Random(size), []
    for x, y in itertools.product(range(size), repeat=2):
        for neighbour in [(x + 1) * size + y] * (x + 1 < size) + [x * size + y + 1] * (
            y + 1 < size
        ):
            arcs += [
                arc
                for arc in ((x * size + y, neighbour), (neighbour, x * size + y))
                if rng.random() < share
            ]
    return [(edge_id, *arc, rng.choice(weights)) for edge_id, arc in enumerate(arcs)]


def test_pairs_equal_dijkstra_through_one_way_streets_free_cycles_and_all_widenings(
    spark, monkeypatch
):
    monkeypatch.setattr(pair_routes, "LANDMARKS", 2)
    monkeypatch.setattr(pair_routes, "WIDENINGS", ((1.0, 0),))
    monkeypatch.setattr(shortest_paths, "SEARCHES_PER_LOT", 64)
    monkeypatch.setattr("fleetlake.operators.network_tiles.MAX_CELLS", 400)
    edges = [*grid(8, [0, 0, 0.1, 1, 7.3], share=0.7), (900, 70, 71, 2.0)]
    rng = random.Random(1)
    pairs = [(rng.randrange(64), rng.randrange(64)) for _ in range(150)]
    pairs += [
        (70, 71),
        (70, 71),
        (71, 70),
        (3, 70),
        (5, 5),
        (99, 99),
        (99, 1),
        (None, 1),
    ]
    pairs_df = literal_table(spark, pairs, "source bigint, target bigint")
    routes = pair_routes.cheapest_routes(
        literal_table(spark, edges, EDGE_SCHEMA), pairs_df, []
    ).collect()
    routes_by_pair = {route[:2]: route[2:4] for route in routes}
    assert 100 < len(routes_by_pair) == len(routes) < len(set(pairs)) - 4
    for pair in pairs:
        assert_shortest_path(edges, *pair, *routes_by_pair.get(pair, (None, None)))


def test_routes_match_dijkstra_when_core_exceeds_task_size_limit(spark, monkeypatch):
    monkeypatch.setattr(pair_routes, "MAX_CORE_LINKS", 0)
    monkeypatch.setattr(
        CoreNetwork,
        "routes",
        lambda _: pytest.fail("tasks read a core that is too large"),
    )
    test_pairs_equal_dijkstra_through_one_way_streets_free_cycles_and_all_widenings(
        spark, monkeypatch
    )


def make_connected_grids(num_grids: int) -> list[tuple]:
    """Build 25-node grids, each numbered from a multiple of 100, with centres randomly linked by high-cost edges."""
    rng = random.Random(num_grids)
    grid_edges = grid(5, [0, 0.1, 0.7, 2.3], share=0.9)
    arcs = [
        (100 * i + start, 100 * i + end, cost)
        for i in range(num_grids)
        for _, start, end, cost in grid_edges
    ]
    for i in [*range(1, num_grids), *range(1, num_grids, 3)]:
        endpoints = 100 * i + 12, 100 * rng.randrange(i) + 12
        arcs += [(*arc, rng.uniform(50, 900)) for arc in (endpoints, endpoints[::-1])]
    return [(edge_id, *arc) for edge_id, arc in enumerate(arcs)]


def test_routes_across_connected_grids_use_small_core_without_shuffling_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Network,
        "explore",
        lambda *_: pytest.fail("labels were passed from tile to tile"),
    )
    edges = make_connected_grids(30)
    rng = random.Random(2)
    nodes = sorted({edge[1] for edge in edges})
    pairs = {
        tuple(rng.sample(candidates, 2))
        for candidates in (nodes, nodes[:50])
        for _ in range(150)
    }
    edges_df = literal_table(spark, edges, EDGE_SCHEMA)
    pairs_df = literal_table(spark, pairs, "source bigint, target bigint")
    routes_by_pair = {
        route[:2]: route[2:4]
        for route in pair_routes.cheapest_routes(edges_df, pairs_df, []).collect()
    }
    for pair in pairs:
        assert_shortest_path(edges, *pair, *routes_by_pair.get(pair, (None, None)))
    network = Network(edges_df, [], SharedPath(spark, str(tmp_path)))
    core_nodes = {
        node
        for link in CoreNetwork(network, pairs_df)
        .links.filter("part = 'core'")
        .collect()
        for node in link[1:3]
    }
    assert core_nodes and core_nodes <= {
        row.node for row in network.nodes.filter("size(tiles) > 1").collect()
    }


def test_pairs_with_same_target_reuse_backward_search(spark, monkeypatch):
    expansion_count = spark.sparkContext.accumulator(0)
    original_neighbours = network_core._neighbours

    def neighbours_spy(*args):
        get_neighbours = original_neighbours(*args)
        return lambda node: expansion_count.add(1) or get_neighbours(node)

    monkeypatch.setattr(network_core, "MAX_BYPASSES", 0)
    monkeypatch.setattr(network_core, "_neighbours", neighbours_spy)
    edges = grid(12, [1.0, 1.1, 1.3])
    pairs = [(source, 143) for source in range(100)]
    pairs_df = literal_table(spark, pairs, "source bigint, target bigint")
    routes = pair_routes.cheapest_routes(
        literal_table(spark, edges, EDGE_SCHEMA), pairs_df, []
    ).collect()
    assert len(routes) == len(pairs)
    for route in routes:
        assert_shortest_path(edges, *route[:4])
    assert 0 < expansion_count.value < 3 * 144


def test_routes_to_skewed_targets_match_dijkstra_in_every_batch(spark, monkeypatch):
    monkeypatch.setattr(network_core, "PAIRS_PER_LOT", 16)
    edges = grid(9, [0, 0, 0.1, 1, 7.3], share=0.7)
    pairs = list(itertools.product(range(81), (0, 40, 77)))
    pairs_df = literal_table(spark, pairs, "source bigint, target bigint")
    routes = pair_routes.cheapest_routes(
        literal_table(spark, edges, EDGE_SCHEMA), pairs_df, []
    ).collect()
    routes_by_pair = {route[:2]: route[2:4] for route in routes}
    assert 100 < len(routes_by_pair) == len(routes) < len(pairs)
    for pair in pairs:
        assert_shortest_path(edges, *pair, *routes_by_pair.get(pair, (None, None)))


def test_removes_cycles_from_route(spark):
    walks = [
        (1, [{"node": node} for node in nodes])
        for nodes in ([2, 3], [2, 1, 3], [2, 4, 5, 2, 3])
    ]
    df = literal_table(spark, walks, "source bigint, steps array<struct<node bigint>>")
    assert_rows_equal(
        df.select(_remove_cycles(df.source, df.steps)["node"]),
        [([2, 3],), ([3],), ([2, 3],)],
    )


def test_goal_directed_search_labels_few_nodes_and_prunes_tiles(spark, tmp_path):
    edges = grid(24, [1.0, 1.1, 1.3])
    network = Network(
        literal_table(spark, edges, EDGE_SCHEMA), [], SharedPath(spark, str(tmp_path))
    )
    tile_sizes = (
        spark.read.parquet(str(tmp_path / "edges")).groupBy("tile").count().collect()
    )
    assert (
        max(size for _, size in tile_sizes)
        <= len(edges) // shortest_paths.MIN_TILES + 1
    )

    goal = 8 * 24 + 2
    pair_df = literal_table(spark, [(2, goal)], "source bigint, target bigint")
    (search,) = pair_routes.build_bounded_searches(
        pair_df, pair_routes.compute_landmark_costs(network)
    ).collect()
    expected_cost = dijkstra(edges, 2)[goal]
    assert (
        0.8 * expected_cost < search.lower <= expected_cost + 1e-9 < search.upper + 2e-9
    )
    boundary_node_count = (
        network.nodes.filter("size(tiles) > 1").select("node").distinct().count()
    )
    for path in tmp_path.glob(f"edges/tile={len(tile_sizes)}/*.parquet"):
        path.write_text("made unreadable for the test")

    goal_rows = [(1, goal, search.goal_marks, 1.5 * search.lower)]
    goals_df = literal_table(
        spark,
        goal_rows,
        "search bigint, goal bigint, goal_marks array<double>, limit double",
    )
    labels_df = network.explore(goals_df.selectExpr("search", "2L AS node"), goals_df)
    costs = dict(labels_df.groupBy("node").agg(F.min("cost")).collect())
    assert costs[goal] == pytest.approx(expected_cost)
    assert len(costs) < boundary_node_count / 5


def test_requests_are_snapped_routed_and_written_as_route_steps(spark, tmp_path):
    def make_road(feature_id, start_lon, end_lon, minutes, reverse_minutes=None):
        shape = [dict(lon=start_lon, lat=0), dict(lon=end_lon, lat=0)]
        costs = dict(cost_min=minutes, reverse_cost_min=reverse_minutes)
        return dict(
            feature_id=feature_id,
            layer="road",
            feature_name=f"R{feature_id}",
            shape=shape,
            **costs,
        )

    features = [
        make_road(1, 0, 2, 3, reverse_minutes=4),
        make_road(2, 4, 2, -1, reverse_minutes=5),
        make_road(3, 0, 4, 9),
        make_road(4, 50, 52, math.nan),
    ]
    valid_requests = [
        (1, 1.0, 80.0, 9, 4.2, 0.0),
        (2, 4.0, 0.0, 9, 0.0, 0.0),
        (3, 170.0, 0.0, 9, 52.0, 1.0),
    ]
    requests_df = literal_table(
        spark, [*valid_requests, (4, None, 0.0, 9, 0.0, 0.0)], REQUEST_SCHEMA
    )
    routes_df = roads.route_requests(
        spark,
        add_rows(tmp_path, "geo_features", features),
        requests_df,
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        routes_df,
        [(1, 9, 8.0, [1, 2]), (2, 9, None, None), (3, 9, 0.0, []), (4, 9, None, None)],
    )
    steps_df = stored(spark, tmp_path / "out" / "route_steps").read()
    assert_rows_equal(
        steps_df,
        [(1, 9, 1, 1, "R1", None, 3.0, 3.0), (1, 9, 2, 2, "R2", None, 5.0, 8.0)],
    )


def test_transfer_routes_minimize_travel_time(spark, sample):
    assert_hospital_routes(roads.transfer_routes(spark, sample).collect(), sample)


def test_transfer_routes_spanning_all_tiles_avoid_per_tile_iterations(
    spark, tmp_path, monkeypatch
):
    def make_feature(feature_id, layer, *lons, **attributes):
        return dict(
            feature_id=feature_id,
            layer=layer,
            shape=[dict(lon=lon, lat=0) for lon in lons],
            **attributes,
        )

    monkeypatch.setattr(
        Network, "improve", lambda *_: pytest.fail("searches moved from tile to tile")
    )
    road_segments = [
        make_feature(lon, "road", lon, lon + 1, cost_min=1, reverse_cost_min=2)
        for lon in range(40)
    ]
    hospitals = [
        make_feature(100 + lon, "hospital", lon, care_level=level)
        for lon, level in ((0, 3), (10, 1), (40, 3))
    ]
    routes_df = roads.transfer_routes(
        spark, add_rows(tmp_path, "geo_features", road_segments + hospitals)
    )
    assert_rows_equal(
        routes_df,
        [
            (110, 100, 20.0, list(range(9, -1, -1))),
            (110, 140, 30.0, list(range(10, 40))),
        ],
    )
