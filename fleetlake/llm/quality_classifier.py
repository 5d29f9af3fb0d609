"""An interpretable quality classifier: a small set of weighted rules over simple text features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, as_column, let, fill_null
from fleetlake.llm.corpus import non_blank_lines, select_document_texts, split_words
from fleetlake.llm.quality_rules import SYMBOLS
from fleetlake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from fleetlake.operators.ranking import sample_at_most
from fleetlake.sources.workspace import materialize

MAX_TRAINING_ROWS = 20_000
FOLDS = 5

CHARACTER_CLASSES = {
    "symbol_share": SYMBOLS,
    "capital_share": r"\p{Lu}",
    "digit_share": "[0-9]",
    "exclamation_share": "[!?]",
    "stop_share": "[.,;:]",
}


def _build_feature_struct(text: Column, words: Column, lines: Column) -> Column:
    def ratio(numerator: Column, denominator: Column) -> Column:
        return fill_null(F.try_divide(numerator, denominator), 0.0)

    n_words, n_lines = F.size(words), F.size(lines)
    consecutive_repeats = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    features = {
        "n_words": n_words.cast("double"),
        "chars_per_word": ratio(F.length(text), n_words),
        "words_per_line": ratio(n_words, n_lines),
        "short_word_share": ratio(
            F.size(F.filter(words, lambda word: F.length(word) <= 3)), n_words
        ),
        "distinct_word_share": ratio(F.size(F.array_distinct(words)), n_words),
        "echoed_word_share": ratio(F.size(consecutive_repeats), n_words),
        "distinct_line_share": ratio(F.size(F.array_distinct(lines)), n_lines),
    }
    for name, pattern in CHARACTER_CLASSES.items():
        features[name] = ratio(
            F.regexp_count(text, F.lit(pattern)), F.octet_length(text)
        )
    return F.struct(*[value.alias(name) for name, value in features.items()])


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and features computed only from each document's full `text`. All are 0 for empty text."""
    text = F.col("text")
    features = let(
        split_words(text),
        lambda words: let(
            non_blank_lines(text),
            lambda lines: _build_feature_struct(text, words, lines),
        ),
    )
    return select_document_texts(docs).select("doc_id", F.inline(F.array(features)))


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Return true for documents in the deterministic 20% holdout set, whose labels are never used for training."""
    return F.crc32(as_column(doc_id).cast("string")) % FOLDS == 0


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> RuleEnsemble:
    """Fit a `quality` model on a deterministic sample of at most `max_training_rows` labelled, non-holdout rows.

    Labels other than 0 and 1 are ignored. If a document has multiple labels, the minimum is used.
    """
    train_labels = labels.filter(F.col("quality").isin(0, 1) & ~is_held_out("doc_id"))
    train_df = materialize(
        features_df.join(
            train_labels.groupBy("doc_id").agg(F.min("quality").alias("quality")),
            "doc_id",
        )
    )
    sample = (
        sample_at_most(train_df, "doc_id", max_training_rows, train_df.count())
        .toArrow()
        .sort_by("doc_id")
    )
    features = {
        name: sample[name].to_numpy()
        for name in features_df.columns
        if name != "doc_id"
    }
    return fit_rule_ensemble(features, sample["quality"].to_numpy().astype(float))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a model with `fit_quality_model` and return each document's `score`, the probability that its quality is 1.

    `predicted` is 1 if the score is at least `threshold`, otherwise 0. `held_out` flags the rows to use for evaluation.
    Null and empty texts are scored like any other. Without valid training labels, every score is 0.5.
    """
    features_df = materialize(extract_text_features(docs))
    model = fit_quality_model(features_df, labels, max_training_rows)
    scored = features_df.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        model.probability().alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
