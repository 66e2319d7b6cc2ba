"""Document quality classification using a rule ensemble over full-text statistics. Text is never shuffled.

Scores depend only on the text. Null text is treated as an empty string, whose statistics are all 0. Every row is
scored, including duplicates and rows with a null ID. Other columns are ignored, and empty input gives empty output.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    log1p,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from railcast.llm.columns import let, text_or_empty, split_words
from railcast.llm.documents import wrap_rows, select_id_and_text, unwrap_rows
from railcast.llm.rule_ensemble import EnsembleSettings, RuleEnsemble

MAX_TRAINING_ROWS = 10_000

# Maps each feature name to the regex character class whose fraction of the text it measures.
CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": r"[0-9]",
    "punctuation_share": r"[.,;:]",
    "symbol_share": r"[^\x20a-z\p{L}\p{N}\s.,;:]",
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Train a classifier on ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    Uses up to ``max_training_rows`` labelled documents, sampled by a hash of their ID. Labels that are null, invalid,
    conflicting or have no matching document are ignored. If no labels remain, the model scores every document 0.5.
    """
    texts_df = select_id_and_text(docs)
    sample_key = xxhash64(lit(settings.seed), "doc_id")
    valid_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = broadcast(
        valid_labels_df.orderBy(sample_key, "doc_id").limit(max_training_rows)
    )
    features_df = texts_df.join(sampled_labels_df, "doc_id").select(
        "doc_id", "label", text_statistics(col("text"))
    )
    # Limit again because duplicate IDs can fan out the join. Sorting also makes randomized tree training reproducible.
    training_df = (
        features_df.orderBy(sample_key, *features_df.columns)
        .limit(max_training_rows)
        .drop("doc_id")
    )
    training_data = np.array(training_df.collect(), float).reshape(
        -1, len(training_df.columns)
    )
    return RuleEnsemble.fit(
        training_df.columns[1:], training_data[:, 1:], training_data[:, 0], settings
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability that the text is high quality."""
    return docs.select("doc_id", text_statistics(text_or_empty())).select(
        "doc_id", model.probability().alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all input columns regardless of their names."""
    return unwrap_rows(
        wrap_rows(docs, text_statistics(text_or_empty())).filter(
            model.probability() >= min_score
        )
    )


def text_statistics(text: Column) -> Column:
    """Return one column per statistic, using a generator expression so filters do not recompute them for each rule."""

    def compute_statistics(words: Column) -> Column:
        n_words, n_chars = size(words), length(text)
        n_consecutive_repeats = size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        )
        lines = array_remove(split(text, "\n"), "")
        statistics = {
            "words": n_words.cast("double"),
            "word_length": _safe_divide(n_chars, n_words),
            # Unlike the plain type-token ratio, the log ratio barely decreases as good text gets longer.
            "word_variety": _safe_divide(
                log1p(size(array_distinct(words))), log1p(n_words)
            ),
            "stutter_share": _safe_divide(n_consecutive_repeats, n_words),
            "line_variety": let(
                lines, lambda arr: _safe_divide(size(array_distinct(arr)), size(arr))
            ),
            **{
                name: _safe_divide(regexp_count(text, lit(pattern)), n_chars)
                for name, pattern in CHARACTER_CLASSES.items()
            },
        }
        return struct(*[value.alias(name) for name, value in statistics.items()])

    return inline(transform(array(split_words(text)), compute_statistics))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
