"""Detect license notices in documents using only Spark SQL expressions.

Documents and templates are split into overlapping windows of word shingles. MinHash LSH over the windows retrieves
candidate templates for each document, and each candidate is verified by the exact containment of its shingles.

Related licenses share most of their words, so one passage may match several templates. The best-scoring match is kept.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, bisect_right, let, make_struct
from fleetlake.llm.corpus import index_range, select_document_texts
from fleetlake.llm.license_notices import NOTICES
from fleetlake.operators.joins import join_lookup
from fleetlake.sources.tables import literal_table

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
STRIDE = WINDOW_SHINGLES // 2
# Maximum length of a match relative to its template, to allow for inserted words.
MAX_SPAN_RATIO = 1.25
# A match for a template with this many shingles covers whole windows, so its bands can have several rows.
LONG_TEMPLATE_SHINGLES = 3 * WINDOW_SHINGLES


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two windows collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def guaranteeing(
        cls, probability: float, similarity: float = 1 / WINDOW_SHINGLES, rows: int = 1
    ) -> Self:
        """Return the banding with the fewest bands that reaches the collision `probability` at a Jaccard `similarity`.

        The default similarity is the worst case for a match: a single-shingle template in a window of unrelated text.
        """
        return cls(
            math.ceil(math.log1p(-probability) / math.log1p(-(similarity**rows))), rows
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


# Short: names and other brief notices. Long: headers and full texts, whose best window has at most two extra shingles.
SHORT_BANDING = Banding.guaranteeing(0.9999)
LONG_BANDING = Banding.guaranteeing(
    0.9999, (WINDOW_SHINGLES - 2) / (WINDOW_SHINGLES + 2), rows=3
)


def _tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_at(terms: Column, start: Column) -> Column:
    return F.array_join(F.slice(terms, start + 1, SHINGLE_WORDS), " ")


def _shingle_starts(terms: Column) -> Column:
    return index_range(F.size(terms) - (SHINGLE_WORDS - 1))


def _shingles(terms: Column) -> Column:
    return F.transform(_shingle_starts(terms), lambda start: _shingle_at(terms, start))


def _candidate_starts(terms: Column, vocabulary: Sequence[str]) -> Column:
    """Return the start positions of shingles whose words are all in `vocabulary`. Only these can match a template."""
    positions = F.array_compact(
        F.transform(terms, lambda term, i: F.when(term.isin(*vocabulary), i))
    )
    offset = SHINGLE_WORDS - 1
    return let(
        positions,
        lambda hits: F.filter(
            hits, lambda start, i: F.get(hits, i + offset) == start + offset
        ),
    )


def _hash_windows(terms: Column, window_starts: Column) -> Column:
    """Return the shingle hashes of the window at each of `window_starts`."""

    def hash_window(start: Column) -> Column:
        words = F.slice(terms, start + 1, WINDOW_SHINGLES + SHINGLE_WORDS - 1)
        return F.transform(let(words, _shingles), lambda shingle: F.xxhash64(shingle))

    return F.transform(window_starts, hash_window)


def _candidate_windows(terms: Column, vocabulary: Sequence[str]) -> Column:
    """Return the hashed document windows, one every `STRIDE` shingles, that could share a shingle with a template."""

    def get_window_starts(start: Column) -> Column:
        return F.array(
            start - start % STRIDE,
            F.greatest(start - start % STRIDE - STRIDE, F.lit(0)),
        )

    return _hash_windows(
        terms,
        F.array_distinct(
            F.flatten(
                F.transform(_candidate_starts(terms, vocabulary), get_window_starts)
            )
        ),
    )


def _band_keys(
    windows_df: DataFrame, short_banding: Banding, long_banding: Banding
) -> DataFrame:
    """Explode each `window` into one row per band of both bandings, with its `band_key` and an `is_long` flag."""

    def hash_band(rows: int) -> Column:
        # A window at the end of a text is short; padding it with its first shingle leaves the MinHash unchanged.
        shingles = [
            F.coalesce(F.get("window", i), F.get("window", 0))
            for i in range(WINDOW_SHINGLES)
        ]
        seeds = (F.col("band") * rows + row for row in range(rows))
        return F.xxhash64(
            *[
                F.least(*[F.xxhash64(seed, shingle) for shingle in shingles])
                for seed in seeds
            ]
        )

    is_long = F.col("band") >= short_banding.bands
    banded_df = windows_df.withColumn(
        "band",
        F.explode(
            F.sequence(F.lit(0), F.lit(short_banding.bands + long_banding.bands - 1))
        ),
    )
    key_cols = {
        "is_long": is_long,
        "band_key": F.when(is_long, hash_band(long_banding.rows)).otherwise(
            hash_band(short_banding.rows)
        ),
    }
    return banded_df.withColumns(key_cols).drop("window", "band")


def _find_template_matches(
    candidate_shingles: Column, template: Column, min_containment: float
) -> Column:
    """Find the spans of a document's `candidate_shingles` that contain at least `min_containment` of a template."""
    max_span = F.ceil(template.n_shingles * MAX_SPAN_RATIO).cast("int")
    num_expected = F.size(template.shingles)

    def find_spans(hits: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            def measure_span(count: Column) -> Column:
                num_found = F.size(
                    F.array_distinct(F.slice(hits.numbers, i + 1, count))
                )
                last_start = hits.starts[i + count - 1]
                return make_struct(
                    found=num_found,
                    foreign=last_start + 1 - start - count,
                    start=start,
                    end=last_start + SHINGLE_WORDS,
                )

            return let(
                bisect_right(hits.starts, start + max_span - 1, 1 << 29) - i,
                measure_span,
            )

        return F.filter(
            F.transform(hits.starts, build_span),
            lambda span: span.found / num_expected >= min_containment,
        )

    def build_match(span: Column) -> Column:
        sort_keys = {"containment": span.found / num_expected, "earliness": -span.start}
        score = span.found - (num_expected - span.found) - span.foreign
        return make_struct(
            **sort_keys,
            start=span.start,
            end=span.end,
            merit=score,
            license=template.license,
        )

    def index_shingle(shingle: Column) -> Column:
        return make_struct(
            start=shingle.start,
            number=F.array_position(template.shingles, shingle.words),
        )

    matched_shingles = F.filter(
        F.transform(candidate_shingles, index_shingle),
        lambda shingle: shingle.number > 0,
    )
    return F.transform(
        let(
            let(
                matched_shingles,
                lambda hits: make_struct(starts=hits.start, numbers=hits.number),
            ),
            find_spans,
        ),
        build_match,
    )


def _select_best_matches(quotations: Column) -> Column:
    """Select the match with the highest containment for each license, breaking ties by earliest start.

    A match is dropped if a higher-scoring match for another license overlaps at least half of it.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(other.end, match.end) - F.greatest(other.start, match.start)
        return (
            (other.merit > match.merit)
            & (2 * overlap >= match.end - match.start)
            & (other.license != match.license)
        )

    def add_match(acc: Column, match: Column) -> Column:
        is_excluded = F.array_contains(acc.license, match.license) | F.exists(
            quotations, lambda other: suppresses(other, match)
        )
        return F.when(is_excluded, acc).otherwise(F.array_append(acc, match))

    return F.aggregate(
        F.sort_array(quotations, asc=False), F.slice(quotations, 1, 0), add_match
    )


def scan_licenses(
    docs_df: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    banding: Banding = SHORT_BANDING,
    long_banding: Banding = LONG_BANDING,
) -> DataFrame:
    """Return one row per `doc_id` and `license` where the document's `text` matches one of the `notices`.

    `containment` is the largest fraction of a notice's three-word shingles found in one span of text at most 25%
    longer than the notice. It is at least `min_containment`, and `start_word` is the zero-based position of the first
    such span. Words are case-insensitive alphanumeric tokens.

    A span is dropped if a higher-scoring span for another license overlaps at least half of it. The score is the
    number of matched shingles minus the missing and extra ones. A document can still match several licenses at
    different positions, and tied spans are both kept. Documents without a notice, including null or empty texts,
    produce no rows. Raises ValueError if there are no notices or a notice has fewer than three words.
    """
    license_texts = [(name, text) for name, texts in notices.items() for text in texts]
    template_rows = [
        (template_id, *license_text)
        for template_id, license_text in enumerate(license_texts)
    ]
    templates_df = literal_table(
        docs_df.sparkSession, template_rows, "template int, license string, text string"
    )
    templates_df = templates_df.withColumn("terms", _tokenize("text")).withColumn(
        "shingles", _shingles(F.col("terms"))
    )
    template_terms = [terms for (terms,) in templates_df.select("terms").collect()]
    if min(map(len, template_terms), default=0) < SHINGLE_WORDS:
        raise ValueError(
            f"there must be notices, each of at least {SHINGLE_WORDS} words"
        )
    vocabulary = sorted({term for terms in template_terms for term in terms})

    # Templates use a stride of 1, so any document window inside a match aligns with a template window.
    template_windows = _hash_windows(
        F.col("terms"),
        index_range(F.greatest(F.size("shingles") - WINDOW_SHINGLES + 1, F.lit(1))),
    )
    is_applicable_band = F.col("is_long") == (
        F.size("shingles") >= LONG_TEMPLATE_SHINGLES
    )
    template_bands_df = _band_keys(
        templates_df.withColumn("window", F.explode(template_windows)),
        banding,
        long_banding,
    )
    index_df = (
        template_bands_df.filter(is_applicable_band)
        .select("template", "band_key")
        .distinct()
    )
    texts_df = select_document_texts(docs_df)
    candidate_windows = F.explode(
        let(_tokenize("text"), lambda terms: _candidate_windows(terms, vocabulary))
    )
    probes_df = _band_keys(
        texts_df.select("doc_id", candidate_windows.alias("window")),
        banding,
        long_banding,
    )
    notice = make_struct(
        license=F.col("license"),
        shingles=F.array_distinct("shingles"),
        n_shingles=F.size("shingles"),
    )
    candidates_df = (
        join_lookup(probes_df, index_df, ["band_key"], salt_by="doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("template").alias("retrieved"))
    )
    catalogue_df = templates_df.agg(
        F.sort_array(
            F.collect_list(make_struct(number=F.col("template"), notice=notice))
        ).notice
    )

    def find_matches(terms: Column) -> Column:
        def match_templates(shingles: Column) -> Column:
            catalogue = F.col("catalogue")
            return F.flatten(
                F.transform(
                    "retrieved",
                    lambda template_id: _find_template_matches(
                        shingles, catalogue[template_id], min_containment
                    ),
                )
            )

        starts = _candidate_starts(terms, vocabulary)
        return let(
            F.transform(
                starts,
                lambda start: make_struct(start=start, words=_shingle_at(terms, start)),
            ),
            match_templates,
        )

    return (
        join_lookup(texts_df, candidates_df, ["doc_id"])
        .withColumn("catalogue", catalogue_df.scalar())
        .select(
            "doc_id",
            F.inline(let(let(_tokenize("text"), find_matches), _select_best_matches)),
        )
        .selectExpr("doc_id", "license", "containment", "bigint(start) AS start_word")
    )
