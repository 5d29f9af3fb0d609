"""Distributed shortest paths over a weighted, directed graph of any size.

Relaxing one edge per Spark job would take as many jobs as the longest path has edges. Instead, edges are partitioned
by locality into tiles, which are written once and never reshuffled. Each pass reads only the frontier: tiles that just
received a lower cost. These relax their own edges and send improved boundary node labels to adjacent tiles. The number
of passes depends on the tiles crossed rather than the edges, and each pass advances all searches at once.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_count_fits, broadcast_if_fits, spread
from fleetlake.operators.network_tiles import Tile
from fleetlake.operators.paths import follow_links
from fleetlake.operators.ranking import first_per_group, number_rows
from fleetlake.sources import task_files
from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import Scratch, materialize, shuffle_partitions

# Target one tile per core, with at least MIN_TILES tiles and at most MAX_TILE_EDGES edges per tile.
MIN_TILES = 4
MAX_TILE_EDGES = 250_000
# Searches are grouped into batches of this size so that a hot tile is distributed across tasks.
SEARCHES_PER_LOT = 1024
PASSES_PER_COMPACTION = 8

_LABEL_COLUMNS = ["node", "cost", "hops", "via", "parent"]
_SEARCH_RESULT_SCHEMA = """
    search bigint, node bigint, cost double, hops bigint, via bigint, parent bigint, trail array<bigint>,
    found_in bigint, tiles array<bigint>"""


def _batch_id() -> Column:
    return F.floor(F.col("search") / SEARCHES_PER_LOT).alias("lot")


class Network:
    """A graph partitioned by tile and stored in a new `folder`, which `fleetlake.sources.task_files` must support.

    `edges` has integer `edge_id`, `source` and `target` columns and a non-negative `weight`. Sorting by `locality`, a
    function of the source node, should co-locate neighbours. Tiles are equal in size, so a high-degree node may span
    several.
    """

    def __init__(
        self, edges: DataFrame, locality: Sequence[Column], folder: SharedPath
    ) -> None:
        self.folder = folder
        self.uri = task_files.to_qualified_uri(folder)
        self.edges = number_rows(
            edges, [*locality, "source", "target", "edge_id", "weight"], "edge_no"
        )
        self.edge_count = self.edges.count()
        tile_count = max(edges.sparkSession.sparkContext.defaultParallelism, MIN_TILES)
        edges_per_tile = min(self.edge_count // tile_count + 1, MAX_TILE_EDGES)
        tiled_edges = self.edges.select(
            *edges.columns, F.ceil(F.col("edge_no") / edges_per_tile).alias("tile")
        )
        endpoints = tiled_edges.select(
            F.explode(F.array("source", "target")).alias("node"), "tile"
        )
        nodes = endpoints.groupBy("node").agg(F.collect_set("tile").alias("tiles"))
        self.store("edges", tiled_edges)
        self.nodes = self.store("nodes", nodes.withColumn("tile", F.explode("tiles")))

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` partitioned by `tile`, so that tasks can load their own tiles, and return the stored table."""
        spread(rows, "tile").write.partitionBy("tile").parquet(str(self.folder / name))
        return rows.sparkSession.read.schema(rows.schema).parquet(
            str(self.folder / name)
        )

    def improve(
        self, labels: DataFrame, num_partitions: int, everywhere: bool = False
    ) -> DataFrame:
        """Run one relaxation pass (see `Tile.improvements`), shuffling only the labels and reading only their tiles."""
        uri, has_goal = self.uri, "goal" in labels.columns

        def relax_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            tile_id, batch_id = (value.as_py() for value in key)
            yield from Tile(uri, tile_id, batch_id < 0, has_goal).improvements(
                pa.Table.from_batches(batches), everywhere
            )

        groups = (
            labels.withColumn("lot", _batch_id())
            .repartition(num_partitions, "tile", "lot")
            .groupBy("tile", "lot")
        )
        return groups.applyInArrow(relax_tile, _SEARCH_RESULT_SCHEMA)

    def explore(self, starts: DataFrame, goals: DataFrame | None = None) -> DataFrame:
        """Run each `search` from its start `node` to convergence and return all boundary node labels per `tile`.

        If given, `goals` has a `goal`, its `goal_marks` and a `limit` per search, and `marks` must already be stored.
        Goal nodes are then labelled too, and each label has a `trail`: the origin, then each tile and its exit node.
        """
        goals = goals and broadcast_if_fits(goals)
        trail = F.concat("trail", F.array("found_in", "node"))
        null_predecessor = "bigint(NULL) AS via", "bigint(NULL) AS parent"
        seed_label = (
            "0D AS cost",
            "0L AS hops",
            *null_predecessor,
            "array(node) AS trail",
        )
        messages = starts.join(self.nodes, "node").selectExpr(
            "search", "node", *seed_label, "tile", "true AS is_news"
        )
        history: list[DataFrame] = []
        while True:
            messages = materialize(messages)
            updates = messages.filter("is_news").select("tile", "search")
            count, num_groups = updates.agg(
                F.count("*"), F.approx_count_distinct(F.xxhash64("tile", _batch_id()))
            ).first()
            if not count:
                return reduce(DataFrame.union, history, messages)
            labels = messages.join(goals, "search") if goals else messages
            if history:
                labels = labels.unionByName(
                    reduce(DataFrame.union, history), allowMissingColumns=True
                )
            frontier = labels.join(
                broadcast_if_count_fits(updates, count), updates.columns, "left_semi"
            )
            improved = self.improve(
                frontier, min(num_groups, shuffle_partitions(self.folder.spark))
            )

            history.append(messages.withColumn("is_news", F.lit(False)))
            if len(history) == PASSES_PER_COMPACTION:
                all_labels = reduce(DataFrame.union, history)
                history = [
                    materialize(
                        first_per_group(
                            all_labels, ["tile", "search", "node"], ["cost", "hops"]
                        )
                    )
                ]
            # Labels also go back to the tile that produced them, so it never emits a worse one later.
            outgoing = improved.withColumns(
                {
                    "tile": F.explode("tiles"),
                    "trail": trail if goals else F.col("trail"),
                }
            )
            messages = outgoing.selectExpr(
                "search",
                *_LABEL_COLUMNS,
                "trail",
                "tile",
                "tile != found_in AS is_news",
            )


def shortest_paths(
    edges: DataFrame, origin: DataFrame, locality: Sequence[Column]
) -> DataFrame:
    """Return each reachable `node` with the `cost`, `hops`, last edge (`via`) and `parent` of a shortest path to it.

    `origin` contains a single `node`; see `Network` for the other arguments. Once boundary node costs converge, a
    final pass labels the interior nodes of every tile.
    """
    spark = edges.sparkSession
    start = materialize(
        origin.selectExpr("0L AS search", "node", "0D AS cost", "0L AS hops")
    )
    with Scratch(spark, "network") as scratch:
        network = Network(edges, locality, scratch.new_folder())
        boundary = network.explore(start.select("search", "node"))
        interior = network.improve(
            boundary.withColumn("is_news", F.lit(True)),
            shuffle_partitions(spark),
            everywhere=True,
        )
        labels = (
            boundary[_LABEL_COLUMNS]
            .union(interior[_LABEL_COLUMNS])
            .unionByName(start.drop("search"), allowMissingColumns=True)
        )
        return materialize(first_per_group(labels, ["node"], ["cost", "hops", "via"]))


def route_to(labels: DataFrame, is_destination: Column) -> DataFrame:
    """Return the `shortest_paths` rows on the path to the node matching `is_destination`, with a zero-based `step`.

    The result is empty if the destination is unreachable.
    """
    parents = labels.filter("parent IS NOT NULL").selectExpr("node", "parent AS next")
    reverse_path = follow_links(
        labels.filter(is_destination).select("node"), parents, graph=[]
    )
    return (
        labels.join(reverse_path, "node")
        .withColumn("step", reverse_path.count() - 1 - F.col("steps"))
        .drop("steps")
    )
