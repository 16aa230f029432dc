"""An interpretable quality classifier: an additive model over named text features.

Features are computed on the executors. The model is fitted on a bounded sample of labelled
documents, and then scores every document in one pass without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from linemill.llm.arrays import to_list_array, segment_sums
from linemill.llm.repetition import SYMBOL_PATTERN, mark_repeated_words, line_counts
from linemill.llm.suffix_array import compute_repeat_lengths
from linemill.llm.tables import sample_distinct_rows
from linemill.llm.words import WordBatch, make_text_udf

# Each of these features is the fraction of a text's words that match the pattern.
_WORD_SHAPES = {
    "with_letter": r"\p{L}",
    "with_digit": r"\p{N}",
    "with_symbol": SYMBOL_PATTERN,
    "capitalised": r"^\p{Lu}",
    "shouted": r"^\p{Lu}\p{Lu}",
    "exclaimed": r"[!?]$",
    "ends_sentence": r"\.$",
    "ends_clause": r"[,;:]$",
    "short": r"^.{1,3}$",
    "long": r"^.{16}",
}
FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_phrases",
    "lines_per_word",
    "repeated_lines",
    *_WORD_SHAPES,
)

_PHRASE_WORDS = 3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit on at most ``max_examples`` rows of ``labels`` (``doc_id`` and a 0/1 ``label``).

    Null labels and labels for unknown documents are ignored, and a duplicate id counts once per
    distinct label. The model's features follow the order of ``FEATURES``. Other columns are
    ignored, and if no examples remain every text scores 0.5.
    """
    sampled_labels = sample_distinct_rows(
        labels.select("doc_id", "label").dropna(), max_examples
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_features = texts.withColumn(
        "features", make_text_udf(_extract_feature_lists, "array<double>")("text")
    )
    deduplicated = with_features.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    examples = deduplicated.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), config)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability of label 1. Null or empty texts are scored on all-zero features."""
    return make_text_udf(partial(_score_texts, model), "double")(text)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the full text."""
    words = WordBatch.of(texts)
    n_lines, n_repeated_lines = line_counts(texts)
    in_repeated_phrase = mark_repeated_words(
        compute_repeat_lengths(words), _PHRASE_WORDS
    )
    counts = {
        "word_length": words.total(pc.utf8_length(words.vocabulary)),
        "distinct_words": words.distinct().lengths,
        "repeated_phrases": segment_sums(in_repeated_phrase, words.offsets),
        "lines_per_word": n_lines,
    }
    for name, pattern in _WORD_SHAPES.items():
        counts[name] = words.total(pc.match_substring_regex(words.vocabulary, pattern))
    features = {
        name: count / np.maximum(words.lengths, 1) for name, count in counts.items()
    }
    features["log_words"] = np.log1p(words.lengths)
    features["repeated_lines"] = n_repeated_lines / np.maximum(n_lines, 1)
    return np.column_stack([features[name] for name in FEATURES])


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _score_texts(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(text_features(texts)))
