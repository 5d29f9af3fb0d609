"""A trie of sorted sets that runs a set similarity search for many probes in one traversal."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from fleetlake.llm import ragged

# Longer unbranched paths are split into several nodes so the search can prune at each one.
MAX_EDGE_TOKENS = 512


@dataclass
class _Node:
    edge: np.ndarray
    """Ranks of the tokens on the edge from the parent to this node."""
    longest_rest: int
    """Maximum suffix length of any set in this subtree, counted from the start of the edge."""
    smallest_size: int
    members: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


class PrefixTree:
    """A trie in which sets with a common prefix share a path, so a probe's overlap with that prefix is computed once.

    Each set is given as its non-negative tokens in ascending order, plus its size. The size may exceed the number of
    tokens, since elements that occur in no other set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._sizes = sizes
        self._tokens = np.unique(np.concatenate(sets))
        self._root = _Node(np.empty(0, np.int64), 0, 0)

        order = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        )
        paths = [np.searchsorted(self._tokens, sets[i]) for i in order]
        lengths = np.array([len(path) for path in paths])
        prefix_lengths = np.array(
            [0, *itertools.starmap(_common_prefix_length, itertools.pairwise(paths))]
        )
        # Each entry holds a node, the range of sorted paths that pass through it, and its depth.
        stack = [(self._root, 0, len(paths), 0)]
        while stack:
            node, low, high, depth = stack.pop()
            num_terminal = np.count_nonzero(lengths[low:high] == depth)
            node.members, low = (
                order[low : low + num_terminal].tolist(),
                low + num_terminal,
            )
            if low == high:
                continue
            branch_starts = (
                low + 1 + np.flatnonzero(prefix_lengths[low + 1 : high] == depth)
            )
            for start, end in itertools.pairwise([low, *branch_starts, high]):
                child_depth = prefix_lengths[start + 1 : end].min(
                    initial=min(lengths[start], depth + MAX_EDGE_TOKENS)
                )
                max_length = lengths[start:end].max()
                min_size = sizes[order[start:end]].min()
                child = _Node(
                    paths[start][depth:child_depth], max_length - depth, min_size
                )
                node.children.append(child)
                stack.append((child, start, end, child_depth))

    def _holders(self, probes: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Index the probes' tokens, returning a bitmap of probes per token and sorted (probe, token) composite keys."""
        tokens = np.concatenate(probes)
        probe_ids = ragged.offsets_to_segment_ids(
            ragged.lengths_to_offsets([len(probe) for probe in probes])
        )
        ranks = np.minimum(np.searchsorted(self._tokens, tokens), len(self._tokens) - 1)
        is_known = self._tokens[ranks] == tokens
        bitmaps = np.zeros((len(self._tokens), (len(probes) + 7) // 8), np.uint8)
        np.add.at(
            bitmaps,
            (ranks[is_known], probe_ids[is_known] >> 3),
            (128 >> (probe_ids[is_known] & 7)).astype(np.uint8),
        )
        return (
            bitmaps,
            probe_ids[is_known].astype(np.int64) * len(self._tokens) + ranks[is_known],
        )

    def search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each visited set's index and the probes whose Jaccard similarity is at least `threshold_pct` percent.

        A probe is pruned from a subtree if its similarity upper bound is below the threshold. The bound uses the
        subtree's smallest set size and assumes the shorter of the probe's suffix and the longest set's suffix matches.
        """
        bitmaps, probe_keys = self._holders(probes)
        base_keys = np.arange(len(probes)) * len(self._tokens)
        probe_ends = np.searchsorted(probe_keys, base_keys + len(self._tokens))

        def meets_threshold(
            overlaps: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return 100 * overlaps >= threshold_pct * (sizes[active] + size - overlaps)

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            overlaps = (
                overlaps
                + np.unpackbits(bitmaps[node.edge], axis=1).sum(
                    axis=0, dtype=np.uint16
                )[active]
            )
            for member in node.members:
                yield member, active[
                    meets_threshold(overlaps, active, self._sizes[member])
                ]
            remaining = probe_ends[active] - np.searchsorted(
                probe_keys, base_keys[active] + node.edge.max(initial=-1), side="right"
            )
            for child in node.children:
                is_candidate = meets_threshold(
                    overlaps + np.minimum(remaining, child.longest_rest),
                    active,
                    child.smallest_size,
                )
                if is_candidate.any():
                    stack.append((child, active[is_candidate], overlaps[is_candidate]))
