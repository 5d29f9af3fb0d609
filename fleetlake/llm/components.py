"""Connected components of an edge list, computed in a number of iterations logarithmic in its size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_lookup
from fleetlake.sources.workspace import materialize


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to star graphs, with one edge from each non-root id to its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = ids[roots] != ids
    return ids[is_leaf], ids[roots[is_leaf]]


def _merge_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = np.repeat(
            batch["node"].to_numpy(), pc.list_value_length(batch["roots"]).to_numpy()
        )
        yield pa.record_batch(
            list(to_star_edges(nodes, batch["roots"].flatten().to_numpy())),
            ["node", "root"],
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum id in its component. Roots get no row of their own.

    `edges` has the same two columns, with `root` < `node`, as produced per task by `to_star_edges`. A node therefore has
    at most one root per task, while a root may have any number of nodes. Each iteration merges the roots of every node,
    then redirects each edge to the root of its root (pointer jumping). No step collects all the nodes of one root.
    """
    while True:
        roots_by_node = edges.groupBy("node").agg(F.collect_set("root").alias("roots"))
        edges = materialize(
            roots_by_node.mapInArrow(_merge_stars, "node bigint, root bigint")
        )
        endpoints = edges.union(edges.select("root", F.lit(None)))
        unconverged = materialize(
            endpoints.groupBy("node")
            .agg(
                F.min("root").alias("next"),
                F.expr("max(root) > min(root) OR bool_or(root IS NULL)").alias(
                    "is_junction"
                ),
            )
            .filter("next IS NOT NULL AND is_junction")
        )
        if not unconverged.count():
            return edges.distinct()
        with_next_root = join_lookup(
            edges,
            unconverged.selectExpr("node AS root", "next"),
            ["root"],
            "left",
            salt_by="node",
        )
        edges = with_next_root.selectExpr("node", "coalesce(next, root) AS root")
