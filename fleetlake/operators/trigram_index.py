"""Regex search over stored text and labels, backed by a trigram index.

Rows are stored in *segments* of a few thousand, each divided into 64 *slots*. A posting is a 64-bit mask of the slots
in a segment that contain a term, which keeps the index a fraction of the size of the text. A term is either a trigram
of the text or a label value.

A search reads only the postings for its terms and combines their bitmasks. It then reads only the *shards* (groups of
segments) with candidate slots and evaluates its patterns only on rows in those slots. The rows are never shuffled.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import all_matching_labels, fill_null
from fleetlake.operators.joins import fits_broadcast
from fleetlake.operators.pattern_trigrams import (
    GRAM_LENGTH,
    TrigramQuery,
    build_trigram_query,
)
from fleetlake.sources.files import SharedPath
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import materialize

SEGMENT_ROWS = 4096
SHARD_SEGMENTS = 256
SLOTS = 64

_ADDRESS_COLUMNS = ("shard", "segment", "slot")


@dataclass(frozen=True)
class RegexQuery:
    """Java regexes that must all match: `line` anywhere in the text, and `labels` against entire non-null values.

    Patterns use DOTALL mode, so a dot also matches line separators.
    """

    line: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)


def _partial_match_pattern(pattern: str) -> str:
    return f"(?s){pattern}"


def _full_match_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"


def _validate_pattern(spark: SparkSession, pattern: str, what: str) -> None:
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
    except IllegalArgumentException as error:
        raise ValueError(f"{what} is not a valid regular expression: {error}") from None


def _trigram_to_terms(trigram: str) -> list[str]:
    """Convert a character trigram to its index terms: the hex-encoded trigrams of its UTF-8 bytes."""
    data = trigram.encode()
    return [
        data[start : start + GRAM_LENGTH].hex().upper()
        for start in range(len(data) - GRAM_LENGTH + 1)
    ]


def _intersect_slots(slots: Column, other_slots: Column) -> Column:
    return slots.bitwiseAND(other_slots)


def _union_slots(slots: Column, other_slots: Column) -> Column:
    return slots.bitwiseOR(other_slots)


class TrigramIndex:
    """An index over the `text` and `labels` columns, stored as the `rows` and `postings` tables under `root`."""

    def __init__(self, root: SharedPath, text: str, labels: Sequence[str]) -> None:
        self.rows = StoredTable(
            root / "rows", partition_by=["shard"], sort_by=["segment"]
        )
        self.postings = StoredTable(
            root / "postings", partition_by=["field"], sort_by=["term"]
        )
        self.text, self.labels = text, list(labels)

    def exists(self) -> bool:
        return self.postings.exists()

    @property
    def _stored_shards(self) -> int:
        return max(
            (
                int(partition.removeprefix("shard=")) + 1
                for partition in self.rows.partitions
            ),
            default=0,
        )

    @property
    def _indexed_shards(self) -> int:
        return self.postings.batch_id or 0

    def add(self, rows: DataFrame, source: Sequence[str], position: str) -> None:
        """Append and index rows that are not yet stored, keyed by `source` and their `position` within it.

        Adjacent rows tend to share terms, so they are co-located in one slot. Existing data is never rewritten. If an
        earlier run stopped after writing its rows, the missing postings are backfilled.
        """
        key = [*source, position]
        new_rows = (
            rows.join(self.rows.read(), key, "left_anti")[rows.columns]
            if self.rows.folders
            else rows
        )
        num_segments = 1 + new_rows.count() // SEGMENT_ROWS

        def hash_block(block_size: int) -> Column:
            return F.xxhash64(
                *source, F.lit(block_size), F.floor(F.col(position) / block_size)
            )

        segment = self._stored_shards * SHARD_SEGMENTS + F.pmod(
            hash_block(SEGMENT_ROWS // 4), num_segments
        )
        slot = F.pmod(hash_block(1 + SEGMENT_ROWS // SLOTS // 4), SLOTS).cast("int")
        address = {
            "segment": segment,
            "slot": slot,
            "shard": F.floor(segment / SHARD_SEGMENTS),
        }
        self.rows.append(new_rows.distinct().withColumns(address))
        if self._stored_shards > self._indexed_shards or not self.exists():
            unindexed = self.rows.read().filter(F.col("shard") >= self._indexed_shards)
            self.postings.append(
                self._postings_of(unindexed), batch_id=self._stored_shards
            )

    def _postings_of(self, rows: DataFrame) -> DataFrame:
        # Case-fold ASCII only: lowercasing other letters can depend on the surrounding characters.
        lowercased = F.translate(
            self.text, string.ascii_uppercase, string.ascii_lowercase
        )
        # Cast to binary: unlike characters, bytes can be accessed by offset in constant time.
        values = F.array(
            lowercased, *[F.col(label).cast("string") for label in self.labels]
        ).cast("array<binary>")
        return (
            rows.select(
                "segment", "slot", F.posexplode(values).alias("field_no", "bytes")
            )
            .selectExpr("*", f"if(field_no = 0, {GRAM_LENGTH}, length(bytes)) AS width")
            .filter("length(bytes) >= width")
            .selectExpr("*", "explode(sequence(1, length(bytes) - width + 1)) AS start")
            .groupBy(
                "field_no",
                F.substring("bytes", "start", "width").alias("term"),
                "segment",
            )
            .agg(F.expr("bit_or(shiftleft(1L, slot)) AS slots"))
            .withColumn("field", F.get(F.lit([self.text, *self.labels]), "field_no"))
            .selectExpr(
                "field",
                "if(field_no = 0, hex(term), string(term)) AS term",
                "segment",
                "slots",
            )
        )

    def candidates(self, searches: Sequence[RegexQuery]) -> DataFrame:
        """Return each `segment` that may contain a match, with a `slots` array of one candidate bitmask per search.

        Every search must have a label filter or require at least one trigram.
        """
        queries = [build_trigram_query(search.line or "") for search in searches]
        terms = sorted(
            {
                term
                for query in queries
                for trigram in query.trigrams
                for term in _trigram_to_terms(trigram)
            }
        )
        is_trigram = (F.col("field") == self.text) & F.col("term").isin(terms)
        label_patterns = sorted(
            {entry for search in searches for entry in search.labels.items()}
        )
        label_filters = [
            (F.col("field") == name) & F.col("term").rlike(_full_match_pattern(pattern))
            for name, pattern in label_patterns
        ]

        def get_trigram_mask(trigram: str) -> Column:
            return reduce(
                _intersect_slots,
                [
                    fill_null(F.col("by_trigram")[term], 0)
                    for term in _trigram_to_terms(trigram)
                ],
            )

        def get_candidate_mask(search: RegexQuery, query: TrigramQuery) -> Column:
            masks = [
                fill_null(f"by_label_{label_patterns.index(entry)}", 0)
                for entry in search.labels.items()
            ]
            if query:
                masks.append(
                    query.evaluate(get_trigram_mask, _intersect_slots, _union_slots)
                )
            return reduce(_intersect_slots, masks)

        matched_postings = self.postings.read().filter(
            reduce(or_, label_filters, is_trigram)
        )
        by_segment = matched_postings.groupBy("segment").agg(
            F.map_from_entries(
                F.collect_list(F.when(is_trigram, F.struct("term", "slots")))
            ).alias("by_trigram"),
            *[
                F.bit_or(F.when(cond, F.col("slots"))).alias(f"by_label_{i}")
                for i, cond in enumerate(label_filters)
            ],
        )
        slots = F.array(*map(get_candidate_mask, searches, queries))
        return by_segment.select("segment", slots.alias("slots")).filter(
            "exists(slots, mask -> mask != 0)"
        )

    def _validate(self, name: str, search: RegexQuery) -> None:
        spark = self.rows.root.spark
        _validate_pattern(
            spark, search.line or "", f"the line pattern of the search {name!r}"
        )
        for label, pattern in search.labels.items():
            if label not in self.labels:
                raise ValueError(
                    f"the search {name!r} has the label {label!r}, which is none of {self.labels}"
                )
            for variant in (pattern, _full_match_pattern(pattern)):
                _validate_pattern(
                    spark, variant, f"the pattern for {label} in the search {name!r}"
                )

    def _matches(self, search: RegexQuery) -> Column:
        predicates = [
            F.col(label).cast("string").rlike(_full_match_pattern(pattern))
            for label, pattern in search.labels.items()
        ]
        if search.line is not None:
            predicates.append(
                F.col(self.text).rlike(_partial_match_pattern(search.line))
            )
        return reduce(and_, predicates, F.lit(True))

    def search(self, searches: Mapping[str, RegexQuery]) -> DataFrame:
        """Return each stored row once per `search_name` it matches. Results are identical to a full scan.

        Searches that cannot use the index fall back to a full scan. Raises ValueError for an invalid pattern or
        unknown label.
        """
        for name, search in searches.items():
            self._validate(name, search)
        matches = {name: self._matches(search) for name, search in searches.items()}
        indexable = [
            name
            for name, search in searches.items()
            if search.labels or build_trigram_query(search.line or "")
        ]
        rows = self.rows.read()
        columns = [name for name in rows.columns if name not in _ADDRESS_COLUMNS]
        if indexable:
            candidates = materialize(
                self.candidates([searches[name] for name in indexable])
            )
            is_unindexed = F.col("shard") >= self._indexed_shards
            if len(indexable) == len(searches):
                shards = candidates.agg(
                    F.collect_set(F.floor(F.col("segment") / SHARD_SEGMENTS))
                ).first()[0]
                rows = rows.filter(F.col("shard").isin(shards) | is_unindexed)
            # If the candidates are too large to broadcast, scanning their shards in full is cheaper than a shuffle.
            if fits_broadcast(candidates):
                rows = rows.join(F.broadcast(candidates), "segment", "left")
                for i, name in enumerate(indexable):
                    is_candidate = F.bit_get(F.col("slots")[i], "slot").eqNullSafe(1)
                    matches[name] = (is_candidate | is_unindexed) & matches[name]
        return rows.select(
            F.explode(all_matching_labels(matches).cast("array<string>")).alias(
                "search_name"
            ),
            *columns,
        )
