"""Near-duplicate grouping with an exact Jaccard self-join on word shingles, using prefix trees.

1. Sort each document's shingles in one global order, rarest first. Prune sets with too many unique shingles to match
   any other set, and deduplicate identical sets.
2. Partition the remaining sets into *shards* of bounded size, co-locating similar sets. Build a trie for each shard.
3. Apply prefix filtering: two matching sets must share one of their first few tokens, their *prefix*. A set probes its
   own shard's trie, and otherwise only the shards where one of its prefix tokens also occurs in a prefix.

In a near-duplicate group spanning many shards, every member would still probe every shard. However, a link between
sets that are already connected is redundant. Each set therefore starts by probing just the first shard of each of its
prefix tokens, and only the sets outside a token's largest component then probe its other shards.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components, to_star_edges
from fleetlake.llm.corpus import select_document_texts
from fleetlake.llm.ordering import with_running_offset
from fleetlake.llm.prefix_tree import PrefixTree
from fleetlake.llm.ragged import as_objects
from fleetlake.llm.shingle_sets import ordered_shingle_sets
from fleetlake.operators.joins import join_lookup, spread
from fleetlake.sources.workspace import Scratch, materialize

# A set's weight is its token count plus SET_WEIGHT, which limits a shard to 1024 sets.
SHARD_WEIGHT = 1 << 18
SET_WEIGHT = 256


def _assign_shards(sets: DataFrame) -> DataFrame:
    """Assign shards in MinHash order. Similar sets usually share a minimum hash, so they land in one or a few shards."""
    weighted = sets.withColumns(
        {
            "weight": F.size("tokens") + SET_WEIGHT,
            "least": F.array_min(F.transform("tokens", lambda t: F.xxhash64(t))),
        }
    )
    with_offsets = with_running_offset(
        weighted, ["least", "doc_id"], "weight", "position"
    )
    return with_offsets.select(
        *sets.columns,
        "weight",
        F.floor(F.col("position") / SHARD_WEIGHT).alias("shard"),
    )


def _cross_shard_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return `token`, `doc_id`, `shard` and the token's `first_shard` for prefix tokens found in multiple shards."""
    min_overlap = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
    prefixes = sets.select(F.explode(prefix).alias("token"), "doc_id", "shard")
    shard_ranges = prefixes.groupBy("token").agg(
        F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard")
    )
    return join_lookup(
        prefixes,
        shard_ranges.filter("first_shard < last_shard").drop("last_shard"),
        ["token"],
        salt_by="doc_id",
    )


def _routes_to_other_shards(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Route each row of `probes` to every other shard (`target`) that contains its token."""
    targets = prefixes.selectExpr("token", "shard AS target").distinct()
    return join_lookup(probes, targets, ["token"], salt_by="doc_id").filter(
        "target != shard"
    )


def _outside_largest_component(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(
        prefixes, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    labelled = labelled.withColumn("root", F.coalesce("root", "doc_id"))
    sizes = labelled.groupBy("token", "root").count()
    largest = sizes.groupBy("token").agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("roots")
    )
    return join_lookup(
        labelled, largest.filter("roots > 1"), ["token"], salt_by="doc_id"
    ).filter("root != largest")


def _make_shard_searcher(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(members: pa.Table, probes: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            [members.select(["doc_id", "copies"]), probes.select(["doc_id", "copies"])]
        )
        ids = combined["doc_id"].to_numpy()
        copies = combined["copies"].to_numpy()
        pairs = [np.empty((2, 0), np.int64)]
        if len(probes):
            tree = PrefixTree(
                as_objects(members["tokens"]), members["n_shingles"].to_numpy()
            )
            is_cross_shard = probes["shard"].to_numpy() != members["shard"][0].as_py()
            for member, hits in tree.search(
                as_objects(probes["tokens"]), probes["n_shingles"].to_numpy(), percent
            ):
                # Within a shard, drop self-matches and keep only one direction of each pair.
                hits = (
                    len(members)
                    + hits[
                        is_cross_shard[hits] | (ids[len(members) + hits] > ids[member])
                    ]
                )
                pairs.append(np.stack([np.full(len(hits), member), hits]))
        pairs = np.hstack(pairs)
        n_links = np.bincount(
            pairs.ravel(), copies[pairs[::-1]].ravel(), len(ids)
        ).astype(np.int64)
        root_by_node = dict(zip(*to_star_edges(*ids[pairs]), strict=True))
        linked_ids = ids[n_links > 0]
        roots = np.array(
            [root_by_node.get(node, node) for node in linked_ids], np.int64
        )
        return pa.table(
            {"node": linked_ids, "n_links": n_links[n_links > 0], "root": roots}
        )

    return search


def _probe_shards(sets: DataFrame, routes: DataFrame, percent: int) -> DataFrame:
    """Probe the `target` shards of each `doc_id` in `routes`.

    Returns each linked `node` with `n_links` and its minimum reachable id (`root`), once per task that found links for
    it. Probes of a hot shard are salted by `lane`, and each lane builds its own copy of the trie.
    """
    routes = materialize(
        routes.select("doc_id", "target")
        .distinct()
        .join(sets.select("doc_id", "weight"), "doc_id")
    )
    salt_counts = routes.groupBy("target").agg(
        F.ceil(F.sum("weight") / (2 * SHARD_WEIGHT)).alias("lanes")
    )
    probes = join_lookup(
        routes.drop("weight"), salt_counts, ["target"], salt_by="doc_id"
    ).join(sets, "doc_id")
    members = join_lookup(
        sets.withColumn("target", F.col("shard")), salt_counts, ["target"]
    )
    # Alias the columns to avoid ambiguous references between the two sides of the cogroup.
    columns = [
        f"{name} AS {name}"
        for name in ("target", "doc_id", "n_shingles", "copies", "tokens", "shard")
    ]
    sides = (
        members.selectExpr(*columns, "explode(sequence(0L, lanes - 1)) AS lane"),
        probes.selectExpr(*columns, "pmod(xxhash64(doc_id), lanes) AS lane"),
    )
    members, probes = (
        spread(side, "target", "lane").groupBy("target", "lane") for side in sides
    )
    schema = "node bigint, n_links bigint, root bigint"
    return materialize(
        members.cogroup(probes).applyInArrow(_make_shard_searcher(percent), schema)
    )


def _select_links(found: DataFrame) -> DataFrame:
    return found.filter("root < node").select("node", "root")


def _find_components(sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the sets' connected components as `node` and `root`, skipping redundant probes within a component."""
    routes = sets.selectExpr("doc_id", "shard AS target").union(
        prefixes.select("doc_id", "first_shard")
    )
    components = materialize(
        connected_components(_select_links(_probe_shards(sets, routes, percent)))
    )
    unprobed = prefixes.filter("shard > first_shard")
    routes = _routes_to_other_shards(
        _outside_largest_component(unprobed, components), unprobed
    )
    new_links = _select_links(_probe_shards(sets, routes, percent))
    return (
        connected_components(components.union(new_links))
        if new_links.count()
        else components
    )


def _find_components_with_link_counts(
    sets: DataFrame, prefixes: DataFrame, percent: int
) -> DataFrame:
    """Like `_find_components`, but also compute `n_links` by finding every matching pair exactly once."""
    routes = (
        _routes_to_other_shards(prefixes, prefixes)
        .filter("target < shard")
        .select("doc_id", "target")
    )
    matches = _probe_shards(sets, routes.union(sets.select("doc_id", "shard")), percent)
    counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return counts.join(connected_components(_select_links(matches)), "node", "left")


def jaccard_components(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Return each `doc_id` with its set size (`n_shingles`) and the minimum id in its component (`component_id`).

    A document's set is the distinct `shingle_words`-word shingles of its `text`, with ASCII letters lowercased. A
    shorter text is a single shingle. A null text, or one without words, has an empty set and is never linked. Two
    documents are linked if their Jaccard similarity is at least `min_percent`. Shingles are compared by 57-bit hashes.

    With `count_links`, also return `n_links`, the number of directly linked documents. This takes time, but not space,
    proportional to the number of linked pairs of distinct sets.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        ordered = scratch.store(
            ordered_shingle_sets(
                select_document_texts(docs),
                shingle_words,
                min_percent,
                scratch.new_folder(),
            )
        )
        candidates = ordered.filter("digest IS NOT NULL")
        digest_groups = materialize(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        distinct = join_lookup(
            candidates.drop("digest"),
            digest_groups.selectExpr("node AS doc_id", "copies"),
            ["doc_id"],
        )
        sets = scratch.store(_assign_shards(scratch.store(distinct)))
        prefixes = scratch.store(_cross_shard_prefixes(sets, min_percent))
        components = (
            _find_components_with_link_counts if count_links else _find_components
        )(sets, prefixes, min_percent)
        digest_components = digest_groups.join(components, "node", "left")
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(root, node, doc_id) AS component_id",
        ]
        if count_links:
            columns.append("coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links")
        return materialize(
            join_lookup(
                ordered, digest_components, ["digest"], "left", salt_by="doc_id"
            ).selectExpr(*columns)
        )
