"""Build a Merkle manifest of a corpus and verify its documents with inclusion proofs.

Each source has a tree over its documents, and a top-level tree combines their roots, the *subroots*. The manifest is a
table of all nodes, each linked to its `parent`. A recursive query verifies documents: one row per leaf follows those
links, records the siblings on its path, and recomputes the root from the document's current hash.

Two optimizations keep the traversal cheap. All paths reach the root, so to avoid join skew the inner nodes are
replicated to each *slab* (block of adjacent leaves) below them, and no join key has more rows than a slab. Spark also
shuffles the rows at every step, so they store sibling groups by reference; the hashes are resolved once, at the root.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, fill_null, make_struct
from fleetlake.operators.joins import join_salted, join_lookup, spread
from fleetlake.operators.ranking import number_rows
from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import materialize, write_and_reread

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
HASH_BYTES = 32
SLAB_LEAVES = 256
SLABS_PER_TASK = 4096

# Maximum height of a tree over 64-bit positions. Level numbers in the top-level tree start here.
_MAX_HEIGHT = 16
_NODE_COLUMNS = [
    "node",
    "parent",
    "slot",
    "hash",
    "children",
    "first_leaf",
    "last_leaf",
    "is_subroot",
    "source",
    "doc_id",
]

# LIMIT ALL disables Spark's row limit for recursive CTEs.
_PROOF_PATH_SQL = f"""
    WITH RECURSIVE climb AS (
        SELECT doc_id, slab, hash AS leaf, if(is_subroot, hash, NULL) AS subroot, parent, slot, presented AS folded,
               CAST(array() AS ARRAY<STRUCT<run BIGINT, slot INT>>) AS siblings
        FROM {{leaves}}
        UNION ALL
        SELECT doc_id, climb.slab, leaf, coalesce(climb.subroot, above.subroot), above.parent, above.slot,
               unhex(sha2(lower(hex(overlay(children PLACING folded FROM climb.slot * {HASH_BYTES} + 1))), 256)),
               array_append(siblings, named_struct('run', above.node, 'slot', climb.slot))
        FROM climb JOIN {{inner_nodes}} AS above ON above.slab = climb.slab AND above.node = climb.parent
    )
    SELECT * FROM climb LIMIT ALL"""


def _as_hex(digests: ColumnOrName) -> Column:
    return F.lower(F.hex(digests))


def _leaf_hash() -> Column:
    def encode_field(field: str) -> Column:
        value = F.col(field).cast("string")
        return fill_null(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), "-"
        )

    return F.unhex(F.sha2(F.concat(*map(encode_field, FIELDS)), 256))


def _node_id(position: Column, height: int) -> Column:
    """Compute a node id, unique because `tree` is the index of the first leaf and the leaf level is the widest."""
    return (F.col("tree") + position) * (2 * _MAX_HEIGHT) + height


def _union_all(*tables: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _build_tree_levels(level: DataFrame, height: int, max_width: int) -> DataFrame:
    """Return the nodes of `level` and all levels above it, with `parent` and `slot` columns that are null for roots.

    Each node in `level` must have a `position` among the `width` nodes of its `tree`.
    """
    parent_position = F.expr(f"position DIV {FANOUT}")
    has_parent = F.col("width") > 1
    levels = []
    while True:
        height += 1
        link_cols = {
            "parent": _node_id(parent_position, height),
            "slot": (F.col("position") % FANOUT).cast("int"),
        }
        levels.append(
            level.withColumns(
                {name: F.when(has_parent, value) for name, value in link_cols.items()}
            )
        )
        if max_width <= 1:
            return _union_all(*levels)
        parent_keys = (
            F.col("parent").alias("node"),
            parent_position.alias("position"),
            F.ceil(F.col("width") / FANOUT).alias("width"),
        )
        sibling_groups = levels[-1].filter(has_parent).groupBy("tree", *parent_keys)
        parents_df = sibling_groups.agg(
            F.expr("listagg(hash) WITHIN GROUP (ORDER BY slot) AS children"),
            F.min("first_leaf").alias("first_leaf"),
            F.max("last_leaf").alias("last_leaf"),
            F.when(F.lit(height <= _MAX_HEIGHT), F.min("source")).alias("source"),
        )
        level = materialize(
            parents_df.withColumn("hash", F.unhex(F.sha2(_as_hex("children"), 256)))
        )
        max_width = -(-max_width // FANOUT)


def build_manifest(docs_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the documents' manifest to the new Parquet directory `out_dir` and return its nodes.

    Every row becomes a leaf: the SHA-256 of its `FIELDS`, each encoded as `<bytes>:<value>`, or `-` if null. Unlike
    other operators, this keeps duplicate rows and rows with a null id, since a manifest describes the table as is.
    Leaves within a source are sorted by `doc_id`, nulls first, then by hash. Each group of sixteen nodes is combined
    into the SHA-256 of their hex-encoded hashes until one node remains. The subroots, sorted by source with null first,
    are combined into the root in the same way.

    Each node has its `hash`, its `slot` under its `parent`, and its leaf range from `first_leaf` to `last_leaf`.
    Inner nodes also store the hashes of their `children`. Texts are read once and never shuffled, and a source of any
    size is distributed across all tasks. An empty table produces no nodes.
    """
    hashed_df = materialize(
        docs_df.select(
            "source", F.col("doc_id").cast("bigint"), _leaf_hash().alias("hash")
        )
    )
    # Wrap the source in a struct to make the join key null-safe.
    numbered_df = number_rows(hashed_df, hashed_df.columns, "leaf_no").selectExpr(
        *hashed_df.columns,
        "struct(source) AS origin",
        "leaf_no - 1 AS first_leaf",
        "leaf_no - 1 AS last_leaf",
    )
    trees_df = materialize(
        numbered_df.groupBy("origin").agg(
            F.min("first_leaf").alias("tree"), F.count("*").alias("width")
        )
    )
    num_sources, max_width = trees_df.agg(
        F.count("*"), fill_null(F.max("width"), 0)
    ).first()
    position = F.col("first_leaf") - F.col("tree")
    leaves_df = join_lookup(
        numbered_df, trees_df, ["origin"], salt_by="first_leaf"
    ).drop("origin")
    node_cols = {
        "position": position,
        "node": _node_id(position, 0),
        "children": F.lit(None).cast("binary"),
    }
    source_trees_df = _build_tree_levels(leaves_df.withColumns(node_cols), 0, max_width)

    subroots_df = number_rows(
        source_trees_df.filter("parent IS NULL"), ["first_leaf"], "source_no"
    )
    top_tree_cols = {
        "tree": F.lit(0),
        "position": F.col("source_no") - 1,
        "width": F.lit(num_sources),
    }
    top_tree_df = _build_tree_levels(
        subroots_df.withColumns({**top_tree_cols, "is_subroot": F.lit(True)}),
        _MAX_HEIGHT,
        num_sources,
    )
    nodes_df = (
        _union_all(source_trees_df.filter("parent IS NOT NULL"), top_tree_df)
        .fillna(False, "is_subroot")
        .select(*_NODE_COLUMNS)
    )
    return write_and_reread(nodes_df, SharedPath(docs_df.sparkSession, out_dir))


def _replicate_per_slab(inner_nodes: DataFrame) -> DataFrame:
    """Replicate each node for every `slab` below it, exploding in two stages to avoid skew on nodes near the root."""
    first_slab = f"first_leaf DIV {SLAB_LEAVES}"
    last_slab = f"last_leaf DIV {SLAB_LEAVES}"
    chunk_starts = F.expr(
        f"explode(sequence({first_slab}, {last_slab}, {SLABS_PER_TASK}))"
    )
    return spread(
        inner_nodes.withColumn("share", chunk_starts), "node", "share"
    ).selectExpr(
        f"explode(sequence(share, least(share + {SLABS_PER_TASK - 1}, {last_slab}))) AS slab",
        "if(is_subroot, hash, NULL) AS subroot",
        *["node", "parent", "slot", "children"],
    )


def _with_observed_hash(leaves: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Add each leaf's observed hash: the leaf hash if a document matches it, else the minimum hash for its `doc_id`."""
    hashed_df = materialize(
        docs_df.select(F.col("doc_id").cast("bigint"), _leaf_hash().alias("hash"))
    )
    distinct_hashes_df = hashed_df.selectExpr("hash", "hash AS intact").distinct()
    hash_by_id_df = hashed_df.groupBy("doc_id").agg(F.min("hash").alias("altered"))
    # Salt both joins: duplicate rows skew `hash`, and duplicate or null ids skew `doc_id`.
    joined_df = join_salted(leaves, distinct_hashes_df, ["hash"], "node", "left")
    joined_df = join_salted(joined_df, hash_by_id_df, ["doc_id"], "node", "left")
    return joined_df.withColumn("presented", F.coalesce("intact", "altered"))


def verify_documents(
    manifest_df: DataFrame, docs_df: DataFrame, trusted_root: str | None = None
) -> DataFrame:
    """Return one row per manifest leaf with its inclusion proof and whether the document is unchanged in `docs_df`.

    `doc_id`, `leaf`, `subroot`, `root` and `proof` come from the manifest, with hex-encoded hashes. For each level from
    the leaf upwards, the proof lists the node's `slot` and the hashes of its `siblings`. `folded_root` is the root
    recomputed from the proof and the document's current hash, and `verified` is whether it equals `root`.

    For a missing document, `folded_root` is null and `verified` is false. Rows of `docs_df` with other ids are ignored;
    use `unlisted_documents` to find them. Anyone who can modify the documents may also have rebuilt the manifest. Pass
    a separately stored `trusted_root` to override the manifest's root, so that all proofs from a tampered manifest fail.
    """
    root = (
        trusted_root
        or manifest_df.filter("parent IS NULL").agg(F.max(_as_hex("hash"))).first()[0]
    )
    leaves_df = manifest_df.filter("children IS NULL").withColumn(
        "slab", F.expr(f"first_leaf DIV {SLAB_LEAVES}")
    )
    inner_nodes_df = materialize(
        _replicate_per_slab(manifest_df.filter("children IS NOT NULL"))
    )
    paths_df = docs_df.sparkSession.sql(
        _PROOF_PATH_SQL,
        leaves=_with_observed_hash(leaves_df, docs_df),
        inner_nodes=inner_nodes_df,
    )

    def resolve_siblings(step: Column) -> Column:
        sibling_hashes = F.overlay(
            F.col("runs")[step.run], F.lit(b""), step.slot * HASH_BYTES + 1, HASH_BYTES
        )
        return make_struct(slot=step.slot, siblings=_as_hex(sibling_hashes))

    children_by_node = F.map_from_entries(F.collect_list(F.struct("node", "children")))
    sibling_groups_df = inner_nodes_df.groupBy("slab").agg(
        children_by_node.alias("runs")
    )
    complete_paths_df = paths_df.filter("parent IS NULL").join(
        sibling_groups_df, "slab", "left"
    )
    return complete_paths_df.select(
        "doc_id",
        _as_hex("leaf").alias("leaf"),
        _as_hex("subroot").alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        F.transform("siblings", resolve_siblings).alias("proof"),
        _as_hex("folded").alias("folded_root"),
        _as_hex("folded").eqNullSafe(root).alias("verified"),
    )


def unlisted_documents(manifest_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Return documents the manifest does not cover: added or modified rows, and extra duplicates of listed rows.

    Each result has its `doc_id`, its hash as `leaf`, and the row counts `present` and `listed`. Only per-hash counts
    are shuffled. If the result is empty and all leaves are verified, the table matches the manifest.
    """
    present_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        _leaf_hash().alias("hash"),
        F.lit(False).alias("is_leaf"),
    )
    listed_df = manifest_df.filter("children IS NULL").select(
        "doc_id", "hash", F.lit(True)
    )
    counts = F.expr("count_if(NOT is_leaf) AS present"), F.expr(
        "count_if(is_leaf) AS listed"
    )
    unlisted_df = (
        present_df.union(listed_df)
        .groupBy("doc_id", "hash")
        .agg(*counts)
        .filter("present > listed")
    )
    return unlisted_df.select(
        "doc_id", _as_hex("hash").alias("leaf"), "present", "listed"
    )
