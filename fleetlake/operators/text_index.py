"""A persistent inverted index with BM25 search, using only Spark SQL expressions.

The index is a single table so that its three row types are updated atomically: a *posting* per term and item, the
document frequency of each *term*, and the corpus *totals*. Terms are hash-partitioned into buckets, and a search reads
only the buckets of its query terms.

Common terms match most items but contribute little to the score, so searches use MaxScore-style pruning. The top
postings of each query term give a lower bound on the k-th best score. Terms whose combined maximum scores fall below
that bound generate no candidates and only contribute to the scores of candidates from other terms. Results are
identical to exhaustive scoring.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import let, fill_null, make_struct
from fleetlake.functions.text import tokenize_terms, terms
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.ranking import top_per_group
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import estimated_bytes, materialize

# BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Scores that are equal when rounded to this many decimals are ranked as ties.
RANK_DECIMALS = 6
MIN_BUCKETS = 4
MAX_BUCKETS = 4096
BYTES_PER_BUCKET = 1 << 30
# Maximum number of terms to push down as a scan filter, which enables data skipping within the sorted files.
MAX_PUSHED_TERMS = 1000


def _term_frequencies(sorted_terms: Column) -> Column:
    """Return each distinct `term` of a sorted array with its `frequency`."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            return make_struct(
                term=sorted_terms[end],
                frequency=end - fill_null(F.get(run_ends, i - 1), -1),
            )

        return F.transform(run_ends, encode_run)

    end_indices = F.transform(
        sorted_terms,
        lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
    )
    return let(F.array_compact(end_indices), encode_runs)


def _term_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("term"), num_buckets)


def _plan_queries(
    query_terms: DataFrame, term_idfs: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Return each candidate-generating `term` with its `query_id` and all query `terms`, by descending max score."""
    top_postings = top_per_group(
        postings.select("term", "weight"), ["term"], [F.desc("weight")], k
    ).groupBy("term")
    bounds = top_postings.agg(
        F.max("weight").alias("first"),
        F.expr(f"max(weight) FILTER (WHERE place = {k}) AS kth"),
    )
    by_query = Window.partitionBy("query_id")
    by_max_score = by_query.orderBy("most", "term")
    return (
        join_lookup(
            query_terms, bounds.join(term_idfs, "term"), ["term"], salt_by="query_id"
        )
        .withColumn("most", F.col("rarity") * F.col("first"))
        .withColumn(
            "assured",
            fill_null(F.max(F.col("rarity") * F.col("kth")).over(by_query), 0.0),
        )
        .withColumn("with_weaker", F.sum("most").over(by_max_score))
        .withColumn(
            "terms",
            F.sort_array(
                F.collect_list(F.struct("most", "term", "rarity")).over(by_query), False
            ),
        )
        .filter(F.col("with_weaker") >= F.col("assured") - 2 * 10.0**-RANK_DECIMALS)
        .select("term", "query_id", "terms")
    )


class TextIndex:
    """An inverted index stored at `root`, which need not exist yet. Text is tokenized by `fleetlake.functions.text`."""

    def __init__(self, root: SharedPath) -> None:
        # Including `item_id` in the sort key distributes the postings of a single term across writer tasks.
        self.table = StoredTable(
            root, partition_by=["kind", "bucket"], sort_by=["term", "item_id"]
        )

    def build(self, items: DataFrame) -> None:
        """Index rows with a unique `item_id` and a `text`, overwriting any existing index. Null text has no terms."""
        num_buckets = min(
            max(estimated_bytes(items) // BYTES_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS
        )

        def count_terms(sorted_terms: Column) -> Column:
            return make_struct(
                length=F.size(sorted_terms).cast("bigint"),
                postings=_term_frequencies(sorted_terms),
            )

        parsed = materialize(
            items.select(
                "item_id",
                let(F.sort_array(tokenize_terms("text")), count_terms).alias("text"),
            )
        )
        postings = parsed.select("item_id", "text.length", F.inline("text.postings"))
        doc_freqs = postings.groupBy("term").agg(F.count("*").alias("items"))
        totals = parsed.selectExpr(
            "count(*) AS items",
            "sum(text.length) AS length",
            f"{num_buckets} AS buckets",
        )
        self.table.replace(
            postings.withColumn("kind", F.lit("posting"))
            .unionByName(
                doc_freqs.withColumn("kind", F.lit("term")), allowMissingColumns=True
            )
            .unionByName(
                totals.withColumn("kind", F.lit("totals")), allowMissingColumns=True
            )
            .withColumn("bucket", _term_bucket(num_buckets))
        )

    def _about(self, query_terms: DataFrame, totals: Row) -> DataFrame:
        """Read the index rows for the terms in `query_terms`."""
        distinct_terms = (
            query_terms.select("term")
            .distinct()
            .withColumn("bucket", _term_bucket(totals.buckets))
        )
        term_buckets = dict(distinct_terms.take(MAX_PUSHED_TERMS + 1))
        can_push_down = len(term_buckets) <= MAX_PUSHED_TERMS
        bucket_ids = (
            term_buckets.values()
            if can_push_down
            else distinct_terms.agg(F.collect_set("bucket")).first()[0]
        )
        bucket_partitions = {f"bucket={bucket_id}" for bucket_id in bucket_ids}
        index_df = self.table.read(
            lambda partition: partition.partition("/")[2] in bucket_partitions
        )
        if can_push_down:
            return index_df.filter(F.col("term").isin(*term_buckets))
        return join_lookup(
            index_df,
            distinct_terms.select("term"),
            ["term"],
            "left_semi",
            salt_by="item_id",
        )

    def contenders(self, queries: DataFrame, k: int) -> DataFrame:
        """Return `matched_terms` and `score` for every candidate item that could rank in a query's top `k`."""
        totals = self.table.read(
            lambda partition: partition.startswith("kind=totals")
        ).first()
        query_terms = queries.select("query_id", F.explode(terms("text")).alias("term"))
        index_df = self._about(query_terms, totals)
        doc_freq = F.col("items")
        term_freq = F.col("frequency")
        idf = F.log(1 + (totals["items"] - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = F.try_divide(
            F.col("length") * float(totals["items"]), F.lit(totals["length"] or 0)
        )
        length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
        weight = (SATURATION + 1) * term_freq / (term_freq + length_norm)

        postings = index_df.filter("kind = 'posting'").select(
            "term", "item_id", weight.alias("weight")
        )
        term_idfs = index_df.filter("kind = 'term'").select("term", idf.alias("rarity"))
        plans = _plan_queries(query_terms, term_idfs, postings, k)

        # Shuffle postings once, by item, so even a term that occurs in every item is distributed across all tasks.
        weights = F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias(
            "weights"
        )
        by_item = (
            postings.groupBy("item_id")
            .agg(weights)
            .withColumn("term", F.explode(F.map_keys("weights")))
        )
        return (
            join_lookup(by_item, plans, ["term"], salt_by="item_id")
            .withColumn(
                "matched",
                F.filter(
                    "terms", lambda entry: F.map_contains_key("weights", entry.term)
                ),
            )
            .filter("term = get(matched, 0).term")
            .selectExpr(
                "query_id",
                "item_id",
                "size(matched) AS matched_terms",
                "aggregate(matched, 0D, (score, entry) -> score + entry.rarity * weights[entry.term]) AS score",
            )
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` items per query (`query_id`, `text`), with their rank in `place`.

        Ties go to the smaller `item_id`. Repeated query terms count once, and items matching no term are excluded.
        """
        rank_order = [F.round("score", RANK_DECIMALS).desc(), "item_id"]
        return top_per_group(self.contenders(queries, k), ["query_id"], rank_order, k)
