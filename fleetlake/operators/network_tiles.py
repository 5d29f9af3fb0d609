"""Task-local shortest-path search: relax the edges of one network tile for many searches at once.

A *label* is the `cost` and `hops` of a search's best known path to a node. Cost ties are broken by fewest hops, so a
best path never contains a cycle. Searches with negative IDs traverse the edges in reverse.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fleetlake.sources import task_files

# Maximum number of (search, node) pairs that a task holds in memory at once.
MAX_CELLS = 1 << 21


def _argmin_per_cell(cells: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the index of the first entry for each distinct cell, ordered by `sort_keys`."""
    indices = np.lexsort([*reversed(sort_keys), cells])
    return indices[np.diff(cells[indices], prepend=-1) > 0]


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


class SearchTargets(NamedTuple):
    """Per-search target node (`goal`), its landmark costs (`marks`), and the maximum total route cost (`limit`)."""

    goal: np.ndarray
    marks: np.ndarray
    limit: np.ndarray


class TileSearchState(NamedTuple):
    """Search-by-node arrays of each label, its `last_edge` if found in this tile, and its originating `seed` label."""

    cost: np.ndarray
    hops: np.ndarray
    last_edge: np.ndarray
    seed: np.ndarray


class Tile:
    """A single network tile, loaded from the tables in `folder`."""

    def __init__(
        self,
        folder: str,
        number: int,
        backwards: bool = False,
        with_marks: bool = False,
    ) -> None:
        def read_sorted(name: str, *sort_cols: str) -> pa.Table:
            file_system, path = task_files.resolve_filesystem(
                f"{folder}/{name}/tile={number}"
            )
            table = pq.read_table(
                path, filesystem=file_system, partitioning=None, use_threads=False
            )
            return table.sort_by([(column, "ascending") for column in sort_cols])

        src_col, dst_col = ("target", "source") if backwards else ("source", "target")
        edges = read_sorted("edges", src_col, "edge_id")
        nodes = read_sorted("nodes", "node")
        self.number = number
        self.nodes = nodes["node"].to_numpy()
        self.tiles = nodes["tiles"].combine_chunks()
        self.source, self.target = (
            self.nodes.searchsorted(edges[name].to_numpy())
            for name in (src_col, dst_col)
        )
        self.edge_id = edges["edge_id"].to_numpy()
        self.weight = edges["weight"].to_numpy()
        self.first_edge = self.source.searchsorted(np.arange(len(self.nodes) + 1))
        self.marks = (
            _to_matrix(read_sorted("marks", "node")["marks"]) if with_marks else None
        )
        self.searches_at_once = max(MAX_CELLS // len(self.nodes), 1)

    def flood(
        self,
        search_idx: np.ndarray,
        labels: pa.Table,
        targets: SearchTargets | None = None,
    ) -> TileSearchState:
        """Propagate updated labels one frontier at a time. `search_idx` is each label's zero-based search index."""
        n_nodes = len(self.nodes)
        size = (search_idx.max() + 1) * len(self.nodes)
        cost = np.full(size, np.inf)
        hops = np.full(size, 2**62)
        last_edge = np.full(size, -1)
        seed = np.full(size, -1)
        cells = search_idx * n_nodes + self.nodes.searchsorted(
            labels["node"].to_numpy()
        )
        label_cost, label_hops, is_updated = (
            labels[name].to_numpy() for name in ("cost", "hops", "is_news")
        )
        best = _argmin_per_cell(cells, label_cost, label_hops, is_updated)
        cost[cells[best]], hops[cells[best]], seed[cells[best]] = (
            label_cost[best],
            label_hops[best],
            best,
        )

        frontier = cells[best[is_updated[best]]]
        while len(frontier):
            start = self.first_edge[frontier % n_nodes]
            end = self.first_edge[frontier % n_nodes + 1]
            src = np.repeat(frontier, end - start)
            edge = np.repeat(end - (end - start).cumsum(), end - start) + np.arange(
                len(src)
            )
            dst = src - self.source[edge] + self.target[edge]
            new_cost = cost[src] + self.weight[edge]
            new_hops = hops[src] + 1
            best = np.flatnonzero(
                (new_cost < cost[dst])
                | (new_cost == cost[dst]) & (new_hops < hops[dst])
            )
            best = best[_argmin_per_cell(dst[best], new_cost[best], new_hops[best])]
            if targets:
                best = best[
                    self._can_arrive(
                        targets, *np.divmod(dst[best], n_nodes), new_cost[best], cost
                    )
                ]
            frontier = dst[best]
            cost[frontier], hops[frontier] = new_cost[best], new_hops[best]
            last_edge[frontier], seed[frontier] = edge[best], seed[src[best]]
        return TileSearchState(
            *(values.reshape(-1, n_nodes) for values in (cost, hops, last_edge, seed))
        )

    def _can_arrive(
        self,
        targets: SearchTargets,
        search: np.ndarray,
        node: np.ndarray,
        path_cost: np.ndarray,
        cost: np.ndarray,
    ) -> np.ndarray:
        """Check whether landmark bounds allow each path to reach its target within the limit and best known cost."""
        with np.errstate(invalid="ignore"):
            lower_bound = np.fmax.reduce(
                targets.marks[search] - self.marks[node], axis=1, initial=0
            )
        goal = np.minimum(
            self.nodes.searchsorted(targets.goal[search]), len(self.nodes) - 1
        )
        best_cost = np.where(
            self.nodes[goal] == targets.goal[search],
            cost[search * len(self.nodes) + goal],
            np.inf,
        )
        return (
            path_cost + lower_bound <= np.minimum(targets.limit[search], best_cost)
        ) & (lower_bound < np.inf)

    def floods(
        self, labels: pa.Table
    ) -> Iterator[tuple[pa.Table, pa.Table, TileSearchState]]:
        """Run searches with updated labels in batches. Yield (one row per search, input labels, state) per batch."""
        active = labels.filter(labels["is_news"])
        active = active.take(
            np.unique(active["search"].to_numpy(), return_index=True)[1]
        )
        for offset in range(0, len(active), self.searches_at_once):
            batch = active.slice(offset, self.searches_at_once)
            search_ids = batch["search"].to_numpy()
            seeds = labels.filter(np.isin(labels["search"].to_numpy(), search_ids))
            targets = None
            if self.marks is not None:
                targets = SearchTargets(
                    batch["goal"].to_numpy(),
                    _to_matrix(batch["goal_marks"]),
                    batch["limit"].to_numpy(),
                )
            yield batch, seeds, self.flood(
                search_ids.searchsorted(seeds["search"].to_numpy()), seeds, targets
            )

    def improvements(
        self, labels: pa.Table, all_nodes: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the labels this tile improves at target and boundary nodes, or at every node if `all_nodes` is set."""
        is_boundary = self.tiles.value_lengths().to_numpy() > 1
        for searches, inputs, state in self.floods(labels):
            is_goal = (
                self.marks is not None
                and self.nodes == searches["goal"].to_numpy()[:, None]
            )
            search, node = np.nonzero(
                (state.last_edge >= 0) & (is_boundary | is_goal | all_nodes)
            )
            edge = state.last_edge[search, node]
            seeds = inputs.select(["search", "trail"]).take(state.seed[search, node])
            improved = {
                "search": seeds["search"],
                "node": self.nodes[node],
                "cost": state.cost[search, node],
                "hops": state.hops[search, node],
                "via": self.edge_id[edge],
                "parent": self.nodes[self.source[edge]],
                "trail": seeds["trail"].cast(pa.list_(pa.int64())),
                "found_in": np.full(len(node), self.number),
                "tiles": self.tiles.take(node).cast(pa.list_(pa.int64())),
            }
            yield from pa.table(improved).to_batches()

    def ways(self, entries: np.ndarray, exits: np.ndarray) -> Iterator[list[int]]:
        """Yield the edge indices of a shortest path within the tile for each (entry, exit) pair."""
        for offset in range(0, len(entries), self.searches_at_once):
            starts, goals = (
                nodes[offset : offset + self.searches_at_once]
                for nodes in (entries, exits)
            )
            indices = np.arange(len(starts))
            goal_idx = self.nodes.searchsorted(goals)
            seeds = pa.table(
                {
                    "node": starts,
                    "cost": 0.0 * indices,
                    "hops": 0 * indices,
                    "is_news": indices >= 0,
                }
            )
            state = self.flood(
                indices,
                seeds,
                SearchTargets(goals, self.marks[goal_idx], np.full(len(goals), np.inf)),
            )
            for last_edge, node in zip(state.last_edge, goal_idx, strict=True):
                path = []
                while (edge := last_edge[node]) >= 0:
                    path.append(edge)
                    node = self.source[edge]
                yield path[::-1]
