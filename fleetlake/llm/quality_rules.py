"""Rule-based quality filtering in which a host's failure rate affects all of its documents.

Raw rates are unreliable for small hosts: 3 failures in 3 documents is not clearly worse than 900 in 1000. Each host's
rate is therefore shrunk towards the corpus mean, using a beta prior fitted to all hosts, before applying the threshold.
Everything is a Spark SQL expression; texts are read once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    ColumnOrName,
    as_column,
    all_matching_labels,
    let,
    fill_null,
)
from fleetlake.llm.corpus import (
    index_range,
    non_blank_lines,
    select_document_texts,
    split_words,
)
from fleetlake.operators.joins import join_lookup
from fleetlake.sources.workspace import materialize

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Bounds on the prior's effective sample size, in documents, so that a large host's own data always dominates.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. The first two reject a document directly; the next three only affect its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * F.col("n_words"),
        }

    def further_failures(self) -> dict[str, Column]:
        min_chars, max_chars = (
            length * F.col("n_words") for length in self.mean_word_length
        )
        return {
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * F.col("n_words"),
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(min_chars, max_chars),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Pseudo-counts of failures (`alpha`) and passes (`beta`) added to each host's observed counts."""

    alpha: float
    beta: float

    def shrunk_rate(self, n_failures: Column, n_docs: Column) -> Column:
        return (n_failures + self.alpha) / (n_docs + self.alpha + self.beta)


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _count_words_in_repeated_windows(words: Column) -> Column:
    starts = index_range(F.size(words) - (WINDOW_WORDS - 1))

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def has_equal_neighbour(entry: Column, i: Column) -> Column:
            return (entry.words == F.get(sorted_windows, i - 1).words) | (
                entry.words == F.get(sorted_windows, i + 1).words
            )

        return F.sort_array(F.filter(sorted_windows, has_equal_neighbour).start)

    def count_covered_words(repeats: Column) -> Column:
        increments = F.transform(
            repeats,
            lambda start, i: F.least(
                F.lit(WINDOW_WORDS), start - F.get(repeats, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_window(i)).alias("words"), i.alias("start")
        ),
    )
    # Most texts have no repeated windows, so skip the sort when all window hashes are distinct.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
    may_repeat = F.size(F.array_distinct(hashes)) < F.size(words) - (WINDOW_WORDS - 1)
    return F.when(
        may_repeat,
        let(let(F.sort_array(windows), find_repeat_starts), count_covered_words),
    ).otherwise(0)


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of the counts used by the quality rules; see `apply_quality_rules`."""

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return let(
        split_words(text),
        lambda words: let(
            non_blank_lines(text), lambda lines: build_metrics(words, lines)
        ),
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior for the true failure rates to `host_docs` and `host_failures` by the method of moments.

    The greater the overdispersion across hosts, the weaker the prior (Kleinman, 1973).
    """
    size = F.col("host_docs").cast("double")
    failures = F.col("host_failures").cast("double")
    aggs = (
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    )
    n_hosts, total_docs, total_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        host_stats.agg(*aggs).first()
    )
    if not n_hosts:
        return BetaPrior(1.0, 1.0)
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    excess = weighted_sum_sq_rates - total_failures * mean - variance * (n_hosts - 1)
    max_excess = variance * (total_docs - sum_sq_sizes / total_docs - (n_hosts - 1))
    strength = (
        max_excess / excess - 1 if min(excess, max_excess) > 0 else MAX_PRIOR_STRENGTH
    )
    strength = min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def apply_quality_rules(
    docs: DataFrame, host: ColumnOrName, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its metrics, failed rules, `host` statistics and filtering decision.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and characters matching `SYMBOLS`.
    - `n_lines`, `n_dup_lines`: counts of non-blank lines and of those that duplicate an earlier line.
    - `n_repeat_words`: number of words in five-word windows that repeat in the text, including the first occurrence.
    - `failed_rules`: names of the failed rules. `base_failed` is true if any of them rejects the document directly.
    - `host_docs`, `host_failure_rate`: the host's document count and the smoothed fraction that fail any rule.
    - `host_rejected`: true if that rate exceeds the threshold.
    - `kept`: true if neither `base_failed` nor `host_rejected` is set.

    Null or empty text has 0 for every metric and fails as too short. Documents without a host skip the host-level
    check. A value exactly at a threshold passes.
    """
    texts = select_document_texts(docs, as_column(host).alias("host"))
    base_failures = rules.base_failures()
    doc_metrics = materialize(
        texts.select("doc_id", "host", F.inline(F.array(compute_text_metrics("text"))))
        .withColumn(
            "failed_rules",
            all_matching_labels(base_failures | rules.further_failures()),
        )
        .withColumn("base_failed", F.size(all_matching_labels(base_failures)) > 0)
    )
    host_stats = materialize(
        doc_metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
        )
    )
    smoothed_rate = fit_beta_prior(host_stats).shrunk_rate(
        F.col("host_failures"), F.col("host_docs")
    )
    host_rates = host_stats.select(
        "host", "host_docs", smoothed_rate.alias("host_failure_rate")
    )
    return (
        join_lookup(doc_metrics, host_rates, ["host"], "left", salt_by="doc_id")
        .select(*doc_metrics.columns, "host_docs", "host_failure_rate")
        .withColumn(
            "host_rejected",
            fill_null(F.col("host_failure_rate") > rules.max_host_failure_rate, False),
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )
