"""Shortest paths for many (source, target) pairs, searching only a small part of the network for each.

Searches run on the core network; see `fleetlake.operators.network_core`. If even the core is too large for one task,
they run tile by tile instead, which shuffles their labels at every tile boundary.

This fallback precomputes the costs between a few *landmarks* and all nodes. By the triangle inequality, these give a
lower bound on the remaining cost to the target, so a search can prune paths that would exceed its cost limit. The first
limit is slightly above the lower bound for the whole route, which keeps the search space narrow. The few searches that
fail are retried with higher limits, and finally with no limit. Any route found within its limit is optimal.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_lookup, spread
from fleetlake.operators.network_core import CoreNetwork
from fleetlake.operators.network_tiles import Tile
from fleetlake.operators.ranking import first_per_group, number_rows
from fleetlake.operators.shortest_paths import SEARCHES_PER_LOT, Network
from fleetlake.sources.workspace import Scratch, materialize

# At 24 bytes per link, the largest core that tasks load stays below the broadcast size limit.
MAX_CORE_LINKS = 2_500_000
LANDMARKS = 12
# (factor, edge count) per attempt: cost limit = lower bound * factor + edge count * median edge weight.
WIDENINGS = ((1.5, 32), (4, 2048))

_PAIR_KEYS = ["source", "target"]
_LEG_KEYS = ["tile", "entry", "exit"]
_LEG_PATH_SCHEMA = "tile bigint, entry bigint, exit bigint, edge_ids array<bigint>, weights array<double>"


def compute_landmark_costs(network: Network) -> DataFrame:
    """Compute and store each node's `marks`: the costs from all landmarks, followed by the negated costs to them.

    The increase in any of these values along a route is a lower bound on its cost. Landmarks are distributed evenly
    across the tiles.
    """
    edge_numbers = [
        1 + (network.edge_count - 1) * landmark_id // (LANDMARKS - 1)
        for landmark_id in range(LANDMARKS)
    ]
    landmark_id = F.array_position(F.lit(edge_numbers), F.col("edge_no")) - 1
    landmarks = network.edges.filter(F.col("edge_no").isin(edge_numbers))
    starts = landmarks.select(
        F.explode(F.array(landmark_id, landmark_id - LANDMARKS)), "source"
    ).toDF("search", "node")
    uri = network.uri

    def compute_tile_costs(labels: pa.Table) -> pa.Table:
        tiles = {
            sign: Tile(uri, labels["tile"][0].as_py(), backwards=sign < 0)
            for sign in (1, -1)
        }
        nodes = tiles[1].nodes
        marks = np.tile(np.repeat([np.inf, -np.inf], LANDMARKS), (len(nodes), 1))
        for sign, tile in tiles.items():
            for searches, _, state in tile.floods(
                labels.filter((labels["search"].to_numpy() < 0) == (sign < 0))
            ):
                marks[:, searches["search"].to_numpy()] = sign * state.cost.T
        cost_lists = pa.FixedSizeListArray.from_arrays(
            marks.ravel(), 2 * LANDMARKS
        ).cast(pa.list_(pa.float64()))
        return pa.table(
            {
                "tile": np.full(len(nodes), tiles[1].number),
                "node": nodes,
                "marks": cost_lists,
            }
        )

    by_tile = spread(
        network.explore(starts).withColumn("is_news", F.lit(True)), "tile"
    ).groupBy("tile")
    marks = network.store(
        "marks",
        by_tile.applyInArrow(
            compute_tile_costs, "tile bigint, node bigint, marks array<double>"
        ),
    )
    return first_per_group(marks, ["node"], ["tile"]).drop("tile")


def build_bounded_searches(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """Return a `search` ID and `lower` and `upper` cost bounds for each pair that may have a route."""
    searches = number_rows(pairs, _PAIR_KEYS, "search")
    for endpoint, name in (("source", "marks"), ("target", "goal_marks")):
        searches = searches.join(
            marks.select(F.col("node").alias(endpoint), F.col("marks").alias(name)),
            endpoint,
        )
    deltas = F.zip_with(
        "goal_marks",
        "marks",
        lambda at_target, at_source: F.nanvl(at_target - at_source, F.lit(0.0)),
    )
    landmark_costs = F.slice("goal_marks", 1, LANDMARKS), F.slice(
        "marks", LANDMARKS + 1, LANDMARKS
    )
    detour_costs = F.zip_with(
        *landmark_costs,
        lambda from_landmark, neg_to_landmark: from_landmark - neg_to_landmark,
    )
    bounds = {
        "lower": F.greatest(F.array_max(deltas), F.lit(0.0)),
        "upper": F.array_min(detour_costs) * (1 + 1e-9),
    }
    return searches.withColumns(bounds).filter(F.col("lower") < math.inf).drop("marks")


def _run_searches(network: Network, searches: DataFrame) -> DataFrame:
    """Return the `cost` and `trail` of each pair that has a route, retrying with increasing cost limits."""
    median_weight = (
        network.edges.agg(F.percentile_approx("weight", 0.5)).first()[0] or 0.0
    )
    limits = [
        F.least(F.col("lower") * factor + n_edges * median_weight, "upper")
        for factor, n_edges in WIDENINGS
    ]
    pending, results = materialize(searches), []
    for limit in (*limits, F.lit(math.inf)):
        targets = pending.select(
            "search", F.col("target").alias("goal"), "goal_marks", limit.alias("limit")
        )
        labels = network.explore(
            pending.selectExpr("search", "source AS node"), targets
        )
        at_goal = labels.join(
            pending.withColumn("node", F.col("target")), ["search", "node"]
        )
        results.append(
            materialize(
                first_per_group(at_goal, ["search"], ["cost", "hops"])[
                    *_PAIR_KEYS, "cost", "trail"
                ]
            )
        )
        pending = materialize(pending.join(results[-1], _PAIR_KEYS, "left_anti"))
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, results)


def _expand_to_edges(network: Network, search_results: DataFrame) -> DataFrame:
    """Expand each `trail` into edges. Each distinct *leg* (a path through one tile) is computed only once."""
    uri = network.uri

    def find_leg_paths(legs: pa.Table) -> pa.Table:
        tile = Tile(uri, legs["tile"][0].as_py(), with_marks=True)
        paths = list(tile.ways(legs["entry"].to_numpy(), legs["exit"].to_numpy()))
        edge_ids = pa.array(
            [tile.edge_id[path] for path in paths], pa.list_(pa.int64())
        )
        weights = pa.array(
            [tile.weight[path] for path in paths], pa.list_(pa.float64())
        )
        return (
            legs.select(_LEG_KEYS)
            .append_column("edge_ids", edge_ids)
            .append_column("weights", weights)
        )

    tile_position = F.expr("explode(sequence(1, size(trail) - 2, 2))")
    exploded = search_results.withColumns(
        {"route": F.xxhash64(*_PAIR_KEYS), "at": tile_position}
    )
    legs = exploded.selectExpr(
        "*", "trail[at] AS tile", "trail[at - 1] AS entry", "trail[at + 1] AS exit"
    ).drop("trail")
    numbered = number_rows(legs[_LEG_KEYS].distinct(), _LEG_KEYS, "leg_no")
    batches = spread(
        numbered.selectExpr(*_LEG_KEYS, f"leg_no DIV {SEARCHES_PER_LOT} AS lot"),
        "tile",
        "lot",
    )
    paths = batches.groupBy("tile", "lot").applyInArrow(
        find_leg_paths, _LEG_PATH_SCHEMA
    )
    sorted_legs = F.sort_array(
        F.collect_list(F.struct("at", "edge_ids", "weights"))
    ).alias("legs")
    routes = (
        join_lookup(legs, paths, _LEG_KEYS, salt_by="route")
        .groupBy(*_PAIR_KEYS, "cost")
        .agg(sorted_legs)
    )
    return routes.selectExpr(
        *_PAIR_KEYS,
        "cost",
        "flatten(legs.edge_ids) AS edge_ids",
        "flatten(legs.weights) AS weights",
    )


def cheapest_routes(
    edges: DataFrame, pairs: DataFrame, locality: Sequence[Column]
) -> DataFrame:
    """Return the minimum `cost` from each `source` to its `target`, with the route's ordered `edge_ids` and `weights`.

    Pairs are deduplicated, and unreachable pairs are omitted. A route never revisits a node, so the route from a node
    to itself is empty. See `Network` for `edges` and `locality`.
    """
    pairs = materialize(pairs[_PAIR_KEYS].dropna().distinct())
    with Scratch(edges.sparkSession, "network") as scratch:
        network = Network(edges, locality, scratch.new_folder())
        search_pairs = pairs.filter("source != target")
        core = CoreNetwork(network, search_pairs)
        if core.link_count <= MAX_CORE_LINKS:
            routes = core.routes()
        else:
            routes = _expand_to_edges(
                network,
                _run_searches(
                    network,
                    build_bounded_searches(
                        search_pairs, compute_landmark_costs(network)
                    ),
                ),
            )
        self_routes = pairs.filter("source = target").selectExpr(
            *_PAIR_KEYS, "0D", "array()", "array()"
        )
        return materialize(routes.union(self_routes))
