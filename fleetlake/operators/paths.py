"""Traversal of graphs stored as edge tables, such as lock chains and role memberships."""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.workspace import materialize

STEPS_PER_CHECKPOINT = 6


def _extend_paths(
    paths: DataFrame, transitions: DataFrame, graph: Sequence[str], length: int
) -> DataFrame:
    """Return all `paths`, plus every acyclic one-edge extension of those with the given length."""
    extend_flag = F.expr(
        f"explode(if(size(path) = {length}, array(false, true), array(false))) AS grows"
    )
    return (
        paths.select("*", F.col("last.node").alias("parent"), extend_flag)
        .join(transitions.hint("merge"), [*graph, "parent", "grows"])
        .filter("NOT grows OR NOT array_contains(path, child.node)")
        .selectExpr(
            *graph,
            "if(grows, child, last) AS last",
            "if(grows, array_append(path, child.node), path) AS path",
        )
    )


def walk_paths(
    roots: DataFrame,
    edges: DataFrame,
    graph: Sequence[str],
    max_depth: int | None = None,
) -> DataFrame:
    """Enumerate all simple paths (no repeated nodes) from each root, across many graphs at once.

    `roots` has the `graph` key columns, `node` and any node attributes; `edges` has the same columns plus `parent`.
    The result has the attributes of each path's last node, plus `path` (the array of its nodes) and `depth`.

    Each depth level takes one join with the edges. A recursive CTE would do the same, but fails beyond a million rows.
    Sort-merge joins are forced because Spark estimates the size of edges exploded from arrays by their file size, and
    would otherwise broadcast all of them at every level.
    """
    node_struct = F.struct(*[column for column in roots.columns if column not in graph])
    # Add a no-op transition for every node. This allows inner joins, where Spark can split skew on either side.
    nodes = roots.select(*graph, "node").union(edges.select(*graph, "node")).distinct()
    transitions = edges.select(
        *graph, "parent", F.lit(True).alias("grows"), node_struct.alias("child")
    ).unionByName(
        nodes.selectExpr(*graph, "node AS parent", "false AS grows"),
        allowMissingColumns=True,
    )
    paths = roots.select(
        *graph, node_struct.alias("last"), F.array("node").alias("path")
    )
    finished = []
    for depth in itertools.islice(itertools.count(), max_depth):
        if depth and depth % STEPS_PER_CHECKPOINT == 0:
            paths = materialize(paths)
            finished.append(paths.filter(F.size("path") <= depth))
            paths = paths.filter(F.size("path") > depth)
            if paths.isEmpty():
                break
        paths = _extend_paths(paths, transitions, graph, depth + 1)
    return reduce(DataFrame.union, finished, paths).selectExpr(
        *graph, "last.*", "path", "size(path) - 1 AS depth"
    )


def follow_links(
    starts: DataFrame,
    links: DataFrame,
    graph: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return each row of `starts` once per reachable `node`, including its own, with the number of `steps` taken.

    `links` must be acyclic, with at most one `next` per `node` in a graph. A chain ends before the first node that
    fails `condition`; all later nodes must then fail it too.

    Uses pointer doubling, so n steps take log n joins and a long chain is distributed across all tasks.
    """
    join_keys, stride = [*graph, "node"], 1
    reached = materialize(starts.withColumn("steps", F.lit(0)))
    while True:
        advanced = reached.join(links, join_keys).withColumns(
            {"node": F.col("next"), "steps": F.col("steps") + stride}
        )
        frontier = materialize(
            (advanced if condition is None else advanced.filter(condition)).select(
                *reached.columns
            )
        )
        if frontier.isEmpty():
            return reached
        next_links = links.select(
            *graph, F.col("node").alias("next"), F.col("next").alias("next_but_one")
        )
        links = materialize(
            links.join(next_links, [*graph, "next"]).select(
                *join_keys, F.col("next_but_one").alias("next")
            )
        )
        reached = reached.union(frontier)
        stride = 2 * stride
