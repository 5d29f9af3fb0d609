"""Shortest paths via a network's *core*: the graph that remains after node contraction in every tile.

As in contraction hierarchies, each tile contracts its interior nodes one at a time and connects their neighbours with
shortcuts that preserve path cost. A *link* is an original edge or a shortcut. A shortest path goes up the contraction
order from its source, crosses the core if necessary, and goes down to its target. The upward search (`climb`) runs once
per endpoint, however many pairs share it. Each pair is solved with bidirectional Dijkstra, and only its path is
shuffled, never the visited nodes. Pairs with the same target share the backward search.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.functions.columns import fill_null
from fleetlake.operators.joins import join_dimension, spread
from fleetlake.operators.network_tiles import Tile
from fleetlake.operators.ranking import first_per_group
from fleetlake.operators.shortest_paths import Network
from fleetlake.sources import task_files
from fleetlake.sources.workspace import write_and_reread

# A node stays in the core if contracting it could add more than this many shortcuts.
MAX_BYPASSES = 144
NODE_CACHE_SIZE = 1 << 16
# The pairs of a hot target are split across tasks in batches of about this size.
PAIRS_PER_LOT = 1024

_PAIR_KEYS = ["source", "target"]
_BATCH_KEYS = ["target", "lot"]
_PART_SCHEMA = """
    part string, source bigint, target bigint, weight double,
    steps array<struct<edge_id bigint, weight double, node bigint>>,
    climb array<struct<node bigint, cost double, parent bigint>>"""
_PATH_SCHEMA = "source bigint, target bigint, cost double, trail array<bigint>"

Neighbours = Callable[[int], list[tuple[int, float]]]


class _ContractedTile:
    """A tile after node contraction. Each node in `bypassed` keeps the links it had when it was contracted."""

    def __init__(self, tile: Tile) -> None:
        self.tile, self.ids = tile, tile.nodes.tolist()
        self.leaving, self.entering = [{} for _ in self.ids], [{} for _ in self.ids]
        self.edge = {}
        self.middle = {}
        self.bypassed = set()
        edges = zip(
            tile.source.tolist(),
            tile.target.tolist(),
            tile.weight.tolist(),
            strict=True,
        )
        for edge_index, (start, end, weight) in enumerate(edges):
            if start != end and weight < self.leaving[start].get(end, math.inf):
                self.leaving[start][end] = self.entering[end][start] = weight
                self.edge[start, end] = edge_index

        interior_nodes = set(
            np.flatnonzero(tile.tiles.value_lengths().to_numpy() == 1).tolist()
        )
        queue = sorted(map(self._turn, interior_nodes))
        while queue and queue[0][0] <= MAX_BYPASSES:
            priority = heapq.heappop(queue)
            if (node := priority[-1]) in interior_nodes and priority == self._turn(
                node
            ):
                interior_nodes.remove(node)
                self._bypass(node)
                for neighbour in interior_nodes.intersection(
                    [*self.leaving[node], *self.entering[node]]
                ):
                    heapq.heappush(queue, self._turn(neighbour))

    def _turn(self, node: int) -> tuple[int, int, int]:
        """Return the node's contraction priority, with low-degree nodes first.

        Ties are broken by hash, since contracting a long road in sequence would produce a deep upward search.
        """
        return (
            len(self.entering[node]) * len(self.leaving[node]),
            node * 0x9E3779B1 & 0xFFFFFFFF,
            node,
        )

    def _bypass(self, node: int) -> None:
        """Contract a node, adding shortcuts between neighbours unless a one- or two-link witness path costs no more."""
        self.bypassed.add(node)
        for end in self.leaving[node]:
            del self.entering[end][node]
        for start, in_weight in self.entering[node].items():
            outgoing = self.leaving[start]
            del outgoing[node]
            for end, out_weight in self.leaving[node].items():
                weight, incoming = in_weight + out_weight, self.entering[end]
                is_cheaper = start != end and weight < outgoing.get(end, math.inf)
                if is_cheaper and all(
                    weight < outgoing[via] + incoming[via]
                    for via in outgoing.keys() & incoming.keys()
                ):
                    outgoing[end] = incoming[start] = weight
                    self.middle[start, end] = node

    def _climb(
        self, end: int, links: list[dict[int, float]]
    ) -> dict[int, tuple[float, int]]:
        labels, queue = {}, [(0.0, end, end)]
        while queue:
            cost, node, parent = heapq.heappop(queue)
            if node not in labels:
                labels[node] = cost, parent
                for neighbour, weight in (
                    links[node].items() if node in self.bypassed else ()
                ):
                    heapq.heappush(queue, (cost + weight, neighbour, node))
        return labels

    def _link(self, part: str, start: int, end: int) -> dict:
        steps, stack = [], [(start, end)]
        while stack:
            link = stack.pop()
            if (middle := self.middle.get(link)) is None:
                steps.append(
                    (
                        self.tile.edge_id[self.edge[link]],
                        self.tile.weight[self.edge[link]],
                        self.ids[link[1]],
                    )
                )
            else:
                stack += (middle, link[1]), (link[0], middle)
        weight = self.leaving[start].get(end, self.entering[end].get(start))
        return {
            "part": part,
            "source": self.ids[start],
            "target": self.ids[end],
            "weight": weight,
            "steps": steps,
        }

    def parts(self, endpoints: pa.Table) -> Iterator[dict]:
        """Yield the upward search tree for each `node` and `role` (source or target), its links, and the core links."""
        upward_links = set()
        node_indices = self.tile.nodes.searchsorted(
            endpoints["node"].to_numpy()
        ).tolist()
        for role, end in zip(endpoints["role"].to_pylist(), node_indices, strict=True):
            labels = self._climb(
                end, self.leaving if role == "source" else self.entering
            )
            del labels[end]
            upward_links.update(
                (parent, node) if role == "source" else (node, parent)
                for node, (_, parent) in labels.items()
            )
            if search_tree := [
                (self.ids[node], cost, self.ids[parent])
                for node, (cost, parent) in labels.items()
            ]:
                yield {"part": role, role: self.ids[end], "climb": search_tree}
        yield from (self._link("minor", *link) for link in upward_links)
        for start in set(range(len(self.ids))) - self.bypassed:
            yield from (self._link("core", start, end) for end in self.leaving[start])


def _neighbours(links: pa.Table, start: str, end: str) -> Neighbours:
    starts, ends, weights = (
        column.to_numpy()
        for column in links.sort_by(start).select([start, end, "weight"])
    )

    @lru_cache(NODE_CACHE_SIZE)
    def get_neighbours(node: int) -> list[tuple[int, float]]:
        link_slice = slice(
            starts.searchsorted(node), starts.searchsorted(node, "right")
        )
        return list(
            zip(ends[link_slice].tolist(), weights[link_slice].tolist(), strict=True)
        )

    return get_neighbours


class _DijkstraSearch:
    """Resumable state of a Dijkstra search from one `end` of a pair, seeded with that endpoint's upward search tree."""

    def __init__(self, pair: dict, end: str, neighbours: Neighbours) -> None:
        search_tree = [
            {"node": pair[end], "cost": 0.0, "parent": None},
            *(pair[f"{end}_climb"] or ()),
        ]
        self.costs, self.parents = (
            {row["node"]: row[name] for row in search_tree}
            for name in ("cost", "parent")
        )
        self.queue = sorted((cost, node) for node, cost in self.costs.items())
        self.neighbours = neighbours


def _bidirectional_search(
    forwards: _DijkstraSearch, backwards: _DijkstraSearch, lead: int
) -> tuple[float, int]:
    """Return the shortest path's cost and meeting node, stopping once no unexplored path can be cheaper.

    Each iteration expands the search with the shorter queue, with a bias of `lead` entries in favour of `backwards`.
    """
    forward_queue = forwards.queue
    backward_queue = backwards.queue
    best_cost, meeting_node = min(
        (cost + backwards.costs.get(node, math.inf), node)
        for cost, node in forward_queue
    )
    while (
        forward_queue
        and backward_queue
        and forward_queue[0][0] + backward_queue[0][0] < best_cost
    ):
        search, opposite_costs = (
            (backwards, forwards.costs)
            if len(backward_queue) < len(forward_queue) + lead
            else (forwards, backwards.costs)
        )
        costs = search.costs
        parents = search.parents
        queue = search.queue
        node_cost, node = heapq.heappop(queue)
        for neighbour, weight in (
            search.neighbours(node) if node_cost == costs[node] else ()
        ):
            if (cost := node_cost + weight) < costs.get(neighbour, math.inf):
                costs[neighbour], parents[neighbour] = cost, node
                heapq.heappush(queue, (cost, neighbour))
                if (
                    neighbour in opposite_costs
                    and cost + opposite_costs[neighbour] < best_cost
                ):
                    best_cost = cost + opposite_costs[neighbour]
                    meeting_node = neighbour
    return best_cost, meeting_node


def _find_paths_to_target(
    pairs: Iterator[dict], successors: Neighbours, predecessors: Neighbours
) -> Iterator[dict]:
    """Yield shortest paths for pairs with the same target, reusing a single backward search.

    The bias towards the backward search grows with the work done by the forward searches.
    """
    backwards, lead = None, 0
    for pair in pairs:
        forwards = _DijkstraSearch(pair, "source", successors)
        backwards = backwards or _DijkstraSearch(pair, "target", predecessors)
        cost, meeting_node = _bidirectional_search(forwards, backwards, lead)
        lead += len(forwards.queue)
        if cost < math.inf:
            path = [meeting_node]
            for search in (forwards, backwards):
                path.reverse()
                while (node := search.parents[path[-1]]) is not None:
                    path.append(node)
            yield {
                "source": pair["source"],
                "target": pair["target"],
                "cost": cost,
                "trail": path,
            }


def _remove_cycles(source: Column, steps: Column) -> Column:
    """Remove cycles from a path. With zero-weight edges, two links can pass through the same node."""

    def append_or_truncate(acc: Column, step: Column) -> Column:
        visited_position = F.array_position(
            F.array_prepend(acc["node"], source), step["node"]
        ).cast("int")
        return F.when(
            visited_position > 0, F.slice(acc, 1, visited_position - 1)
        ).otherwise(F.array_append(acc, step))

    is_simple_path = F.size(
        F.array_distinct(F.array_prepend(steps["node"], source))
    ) > F.size(steps)
    return F.when(is_simple_path, steps).otherwise(
        F.aggregate(steps, F.slice(steps, 1, 0), append_or_truncate)
    )


class CoreNetwork:
    """A network's core and the upward search trees for the endpoints of distinct `pairs`, stored in its folder."""

    def __init__(self, network: Network, pairs: DataFrame) -> None:
        self.folder, self.pairs = network.folder, pairs
        uri = network.uri
        schema = to_arrow_schema(StructType.fromDDL(_PART_SCHEMA))

        def contract_tile(tile_endpoints: pa.Table) -> pa.Table:
            tile = _ContractedTile(Tile(uri, tile_endpoints["tile"][0].as_py()))
            return pa.Table.from_pylist(
                list(tile.parts(tile_endpoints.drop_null())), schema
            )

        endpoints = (
            pairs.unpivot([], _PAIR_KEYS, "role", "node")
            .distinct()
            .join(network.nodes["node", "tile"], "node")
        )
        tiles = endpoints.unionByName(
            network.nodes.select("tile").distinct(), allowMissingColumns=True
        )
        parts = (
            spread(tiles, "tile")
            .groupBy("tile")
            .applyInArrow(contract_tile, _PART_SCHEMA)
        )
        self.parts = write_and_reread(parts, self.folder / "parts")
        links = first_per_group(
            self.parts.where("steps IS NOT NULL").drop("climb"),
            _PAIR_KEYS,
            ["weight", "steps"],
        )
        self.links = write_and_reread(links, self.folder / "links")
        core_links = self.links.where("part = 'core'").select(*_PAIR_KEYS, "weight")
        self.link_count = write_and_reread(core_links, self.folder / "core").count()

    def _trails(self) -> DataFrame:
        """Return each reachable pair's `cost` and `trail`, the nodes on its path before shortcuts are unpacked."""
        uri = task_files.to_qualified_uri(self.folder / "core")
        schema = to_arrow_schema(StructType.fromDDL(_PATH_SCHEMA))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, core_path = task_files.resolve_filesystem(uri)
            links = pq.read_table(
                core_path, filesystem=file_system, partitioning=None, use_threads=False
            )
            neighbours = _neighbours(links, "source", "target"), _neighbours(
                links, "target", "source"
            )
            pair_groups = groupby(
                (pair.as_py() for batch in batches for pair in batch.to_struct_array()),
                itemgetter(*_BATCH_KEYS),
            )
            paths = chain.from_iterable(
                _find_paths_to_target(pairs, *neighbours) for _, pairs in pair_groups
            )
            while path_batch := list(islice(paths, PAIRS_PER_LOT)):
                yield pa.RecordBatch.from_pylist(path_batch, schema)

        batch_counts = self.pairs.groupBy("target").agg(
            F.ceil(F.count("*") / PAIRS_PER_LOT).alias("lots")
        )
        queries = self.pairs.join(
            F.broadcast(batch_counts.where("lots > 1")), "target", "left"
        ).select(
            *_PAIR_KEYS,
            F.xxhash64(*_PAIR_KEYS).alias("route"),
            F.pmod(F.xxhash64("source"), fill_null("lots", 1)).alias("lot"),
        )
        for role in _PAIR_KEYS:
            search_trees = self.parts.where(F.col("part") == role).select(
                role, F.col("climb").alias(f"{role}_climb")
            )
            queries = join_dimension(queries, search_trees, [role], "route", "left")
        batched_queries = spread(queries, *_BATCH_KEYS).sortWithinPartitions(
            *_BATCH_KEYS, "source"
        )
        return write_and_reread(
            batched_queries.mapInArrow(search_partition, _PATH_SCHEMA),
            self.folder / "trails",
        )

    def routes(self) -> DataFrame:
        """Return the `cost`, `edge_ids` and `weights` of the shortest path for each reachable pair.

        Each task holds all `link_count` core links in memory (endpoints and weights only).
        """
        path_positions = self._trails().select(
            "*", F.expr("explode(sequence(1, size(trail) - 1)) AS at")
        )
        hops = path_positions.selectExpr(
            *_PAIR_KEYS, "cost", "at", "trail[at - 1] AS entry", "trail[at] AS exit"
        )
        links = self.links.selectExpr("source AS entry", "target AS exit", "steps")
        return (
            join_dimension(
                hops.withColumn("route", F.xxhash64(*_PAIR_KEYS)),
                links,
                ["entry", "exit"],
                "route",
            )
            .groupBy(*_PAIR_KEYS, "cost")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("at", "steps")))["steps"]
                ).alias("steps")
            )
            .withColumn("steps", _remove_cycles(F.col("source"), F.col("steps")))
            .selectExpr(
                *_PAIR_KEYS,
                "cost",
                "steps.edge_id AS edge_ids",
                "steps.weight AS weights",
            )
        )
