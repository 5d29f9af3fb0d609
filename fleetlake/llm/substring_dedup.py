"""Remove passages duplicated from an earlier document, using seed-and-extend matching.

*Seeding.* Winnowing selects one anchor in every window of the threshold length: the minimum-hash n-gram spanning
`ANCHOR_SHARE` of its words. Identical windows select identical anchors, so every duplicate gets a seed, and about one
word in sixteen starts an anchor. A seed's *passage* is the span covered by all windows that selected its anchor.

*Extension.* Each seed is matched against its anchor's *leader*, a seed in the earliest document containing that
anchor, and the match is extended word by word in both directions. Comparing only against the leader keeps the cost
linear however many documents share an anchor, and passages with the leader's fingerprint need no word comparison.

*Residual windows.* Two later documents may still match after both diverge from the leader. Windows not covered by an
extension are therefore compared by fingerprint across the seeds of their anchor, which makes the result exact.

Texts are stored in blocks and never shuffled: each seed carries its block id, and rows that need the text are routed
to that block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import let, fill_null, make_struct
from fleetlake.llm import ragged
from fleetlake.llm.blocks import attach_to_blocks, store_in_blocks
from fleetlake.llm.corpus import (
    NON_SPACE,
    SPACE,
    index_range,
    select_document_texts,
    split_words,
)
from fleetlake.llm.hashing import combine, sliding_reduce, window_starts, word_hashes
from fleetlake.llm.intermediates import intermediate_folder
from fleetlake.operators.joins import join_salted
from fleetlake.sources.workspace import Scratch, materialize

ANCHOR_SHARE = 0.4
BLOCK_BYTES = 8 << 20

# A passage has `length` words, `lead` of which precede its anchor. `starts` lists its word offsets in the document.
_SEED_SCHEMA = "anchor bigint, fingerprint bigint, block bigint, doc_id bigint, lead int, length int, starts array<int>"
_DOCUMENT_KEYS = ["block", "doc_id"]


def winnow(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Compute the seeds for a batch of documents. A passage repeated within a document yields a single seed."""
    hashes, offsets = word_hashes(docs["text"])
    anchor_length = max(int(window * ANCHOR_SHARE), 1)
    anchor_hashes = sliding_reduce(combine, hashes, anchor_length)
    window_hashes = sliding_reduce(combine, hashes, window)
    # Pack the position into the low 32 bits, so the minimum is the leftmost anchor with the smallest high 32 bits.
    packed = anchor_hashes >> 32 << 32 | np.arange(len(anchor_hashes), dtype=np.uint64)
    starts, doc_indices = window_starts(offsets, window)
    anchor_pos = (
        sliding_reduce(np.minimum, packed, window - anchor_length + 1)[starts]
        & 0xFFFFFFFF
    ).astype(np.int64)

    runs = ragged.run_offsets(anchor_pos)
    first, last, anchor_pos, doc_indices = (
        starts[runs[:-1]],
        starts[runs[1:] - 1],
        anchor_pos[runs[:-1]],
        doc_indices[runs[:-1]],
    )
    fingerprints = combine(
        combine(window_hashes[first], window_hashes[last]),
        (last - first).astype(np.uint64),
    )
    order = np.lexsort([fingerprints, doc_indices])
    group_offsets = ragged.run_offsets(doc_indices[order], fingerprints[order])
    seed_indices = order[group_offsets[:-1]]
    return pa.record_batch(
        {
            "anchor": anchor_hashes[anchor_pos[seed_indices]].view(np.int64),
            "fingerprint": fingerprints[seed_indices].view(np.int64),
            **{
                name: docs[name].take(doc_indices[seed_indices])
                for name in _DOCUMENT_KEYS
            },
            "lead": (anchor_pos - first)[seed_indices].astype(np.int32),
            "length": (last - first + window)[seed_indices].astype(np.int32),
            "starts": ragged.list_array(
                (first - offsets[doc_indices])[order].astype(np.int32), group_offsets
            ),
        }
    )


def _with_first_document(
    rows: DataFrame, keys: Sequence[str], scratch: Scratch, *more: Column
) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the key's `first_doc` (lowest id) and `n_rows`."""
    aggs = (
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.count("*").alias("n_rows"),
    )
    shared_keys = scratch.store(
        rows.groupBy(*keys)
        .agg(*aggs, *more)
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )
    return join_salted(rows, shared_keys, keys, "doc_id", counted_in="n_rows")


def _with_passage_text(seeds: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a `passage` column holding each seed's words, joined by spaces."""
    seeds_by_doc = seeds.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct(*seeds.columns)).alias("seeds")
    )

    def add_passage(words: Column, seed: Column) -> Column:
        return seed.withField(
            "passage",
            F.array_join(F.slice(words, seed.starts[0] + 1, seed["length"]), " "),
        )

    with_passages = let(
        split_words("text"),
        lambda words: F.transform("seeds", lambda seed: add_passage(words, seed)),
    )
    return attach_to_blocks(blocks, seeds_by_doc, "seeds", keep_all=False).select(
        F.inline(with_passages)
    )


def _extend_matches(followers: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add each passage's `words` and the range [`match_start`, `match_end`) that matches the leader's passage."""
    lookup = leaders.selectExpr(
        "anchor", "lead AS leader_lead", "passage AS leader_passage", "n_rows AS crowd"
    )
    words = F.col("words")
    leader_words = F.split("leader_passage", " ")

    def common_prefix_length(first: Column, second: Column) -> Column:
        is_equal = F.zip_with(first, second, lambda a, b: fill_null(a == b, False))
        return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1

    left = common_prefix_length(
        F.reverse(F.slice(words, 1, "lead")),
        F.reverse(F.slice(leader_words, 1, "leader_lead")),
    )
    right = common_prefix_length(
        F.slice(words, F.col("lead") + 1, "length"),
        F.slice(leader_words, F.col("leader_lead") + 1, "length"),
    )
    return (
        join_salted(followers, lookup, ["anchor"], "doc_id", counted_in="crowd")
        .withColumn("words", F.split("passage", " "))
        .withColumns(
            {"match_start": F.col("lead") - left, "match_end": F.col("lead") + right}
        )
        .select(
            "anchor",
            *_DOCUMENT_KEYS,
            "first_doc",
            "n_rows",
            "starts",
            "words",
            "match_start",
            "match_end",
        )
    )


def _unmatched_windows(extended: DataFrame, window: int) -> DataFrame:
    """Return the windows that differ from the leader but may match another follower, with passage offset `shift`."""
    matched_range = F.col("match_start"), F.col("match_end") - window
    unmatched_shifts = F.filter(
        index_range(F.size("words") - window + 1),
        lambda shift: ~shift.between(*matched_range),
    )
    return (
        extended.filter("n_rows > 2")
        .withColumn("shift", F.explode(unmatched_shifts))
        .withColumn(
            "fingerprint", F.xxhash64(F.slice("words", F.col("shift") + 1, window))
        )
        .select("anchor", "fingerprint", *_DOCUMENT_KEYS, "starts", "shift")
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted, non-empty array."""

    def merge_span(acc: Column, span: Column) -> Column:
        extended = make_struct(
            done=acc.done,
            last=make_struct(
                start=acc.last.start, end=F.greatest(acc.last.end, span.end)
            ),
        )
        appended = make_struct(done=F.array_append(acc.done, acc.last), last=span)
        return F.when(span.start <= acc.last.end, extended).otherwise(appended)

    def merge_all(sorted_spans: Column) -> Column:
        initial = make_struct(
            done=F.array().cast("array<struct<start int, end int>>"),
            last=sorted_spans[0],
        )
        return F.aggregate(
            sorted_spans,
            initial,
            merge_span,
            lambda acc: F.array_append(acc.done, acc.last),
        )

    return let(spans, merge_all)


def _to_document_spans(matches: DataFrame, start: Column, end: Column) -> DataFrame:
    """Convert a passage-relative range duplicated from an earlier document into document-relative `spans`.

    A passage yields one row however often its document repeats it, and overlapping occurrences merge into one span.
    """
    spans = F.transform(
        "starts", lambda offset: make_struct(start=offset + start, end=offset + end)
    )
    return matches.filter("doc_id > first_doc").select(
        *_DOCUMENT_KEYS, _merge_overlapping_spans(spans).alias("spans")
    )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into a sorted array of maximal `repeats`."""
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        _merge_overlapping_spans(
            F.sort_array(F.flatten(F.collect_list("spans")))
        ).alias("repeats")
    )


def _find_maximal_repeats(
    blocks: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            winnow(batch, window) for batch in ragged.split_batches(batches, "text")
        )

    seeds = scratch.store(blocks.mapInArrow(generate_seeds, _SEED_SCHEMA))
    anchor_aggs = (
        F.min_by("fingerprint", "doc_id").alias("leader"),
        (F.min("fingerprint") < F.max("fingerprint")).alias("is_disputed"),
    )
    shared_seeds = scratch.store(
        _with_first_document(seeds, ["anchor"], scratch, *anchor_aggs)
    )
    seeds_to_compare = shared_seeds.filter(
        "is_disputed AND (fingerprint != leader OR doc_id = first_doc)"
    )
    passages = scratch.store(_with_passage_text(seeds_to_compare, blocks))
    extended = scratch.store(
        _extend_matches(
            passages.filter("fingerprint != leader"),
            passages.filter("fingerprint = leader"),
        )
    )
    residual_matches = _with_first_document(
        _unmatched_windows(extended, window), ["anchor", "fingerprint"], scratch
    )

    match_start = F.col("match_start")
    match_end = F.col("match_end")
    shift = F.col("shift")
    return _merge(
        _to_document_spans(
            shared_seeds.filter("fingerprint = leader"), F.lit(0), F.col("length")
        )
        .union(
            _to_document_spans(
                extended.filter(match_end - match_start >= window),
                match_start,
                match_end,
            )
        )
        .union(_to_document_spans(residual_matches, shift, shift + window))
    )


def _remove_spans(text: Column, repeats: Column) -> Column:
    """Remove the words covered by `repeats` from the text, along with their trailing whitespace."""

    def retained_segments(words: Column) -> Column:
        starts = F.array_prepend(repeats["end"], 0)
        ends = F.array_append(repeats["start"], F.size(words))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(F.slice(words, start + 1, end - start), ""),
        )

    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(f"{NON_SPACE}+{SPACE}*"), 0
    )
    return F.concat_ws(
        "",
        F.regexp_extract(text, f"^{SPACE}*", 0),
        let(words_with_whitespace, retained_segments),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that also occurs in a document with a lower `doc_id`.

    Duplicates are detected on the original input, not on the remaining text, and words are not normalized. Returns
    one row per document: `doc_id`, the remaining `text`, the `carry` columns, the original `n_words`, `n_removed`, and
    the maximal `repeats` as word ranges [`start`, `end`). Whitespace in the remaining text is preserved.

    Repeats within a single document and texts shorter than `min_words` are kept; null text becomes empty. Among
    identical texts, the one with the lowest id is kept intact and the others become empty. Equality relies on two
    64-bit fingerprints.
    """
    spark = docs.sparkSession
    carry_aliases = {f"carried_{i}": name for i, name in enumerate(carry)}
    texts = select_document_texts(docs, *carry).toDF("doc_id", "text", *carry_aliases)
    blocks = store_in_blocks(
        texts, intermediate_folder(spark, "text-blocks"), BLOCK_BYTES
    ).drop("size")
    with Scratch(spark, "substring-dedup") as scratch:
        repeats_by_doc = materialize(
            _find_maximal_repeats(blocks.drop(*carry_aliases), min_words, scratch)
        )
    text = F.col("text")
    repeats = F.coalesce("repeats", F.array())
    return attach_to_blocks(blocks, repeats_by_doc, "repeats", keep_all=True).select(
        "doc_id",
        F.when(F.size(repeats) > 0, _remove_spans(text, repeats))
        .otherwise(text)
        .alias("text"),
        *[F.col(alias).alias(name) for alias, name in carry_aliases.items()],
        F.size(split_words(text)).cast("bigint").alias("n_words"),
        F.aggregate(
            repeats,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed"),
        repeats.alias("repeats"),
    )
