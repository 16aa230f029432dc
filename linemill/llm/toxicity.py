"""A toxicity classifier trained on confirmed toxic documents, with no negative labels.

The features of a text are its distinct terms and their stems, which let rare forms of a word share
statistics. Spark selects the features that are far more frequent in the confirmed documents than in
the corpus. A linear model over them is fitted by non-negative positive-unlabelled learning, on
bounded samples of both, and then scores every document in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import sigmoid
from linemill.llm.positive_unlabelled import (
    OptimizerConfig,
    SparseExamples,
    fit_positive_unlabelled,
)
from linemill.llm.tables import sample_distinct_rows, save
from linemill.llm.words import WordBatch, make_text_udf

# A stem is a term's prefix of this length followed by "*". Truncation is language-independent.
STEM_LENGTH = 5


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the positive and unlabelled sample sizes and on the number of features.

    ``min_evidence`` is the feature selection threshold: the minimum log-likelihood ratio that a
    feature is more frequent among positives.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 20_000
    max_clues: int = 500
    min_evidence: float = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear log-odds model over the features in ``clues``. The last of ``weights`` is the bias.

    A stem counts once for each of its forms in the text.
    """

    clues: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1, where above 0.5 means more likely toxic than not."""
        terms = WordBatch.of(texts).terms()
        weights = np.append(self._term_weights(terms.vocabulary), self.weights[-1])
        has_weight = weights[terms.ids] > 0
        coordinates = np.unique([terms.rows[has_weight], terms.ids[has_weight]], axis=1)
        return pa.array(
            sigmoid(SparseExamples(*coordinates, len(texts)).margins(weights))
        )

    def _term_weights(self, terms: pa.Array) -> np.ndarray:
        features = _extract_term_features(terms)
        columns = pc.index_in(features.vocabulary, pa.array(self.clues, terms.type))
        weights = pa.array(self.weights).take(columns).fill_null(0).to_numpy()
        return np.bincount(features.rows, weights[features.ids], len(terms))


def fit_toxicity_model(
    documents: DataFrame,
    positives: DataFrame,
    prior: float,
    sampling: SamplingConfig = SamplingConfig(),
    optimizer: OptimizerConfig = OptimizerConfig(),
) -> ToxicityModel:
    """Fit a model from the toxic ``doc_id`` values in ``positives`` and unlabelled ``documents``.

    ``prior`` is the fraction of toxic documents in the corpus. Null and unknown ids are ignored,
    and duplicates count once. Ties in feature selection are broken by byte order. Other columns are
    ignored. With no documents or no positives, every text scores ``prior``.
    """
    examples = _sample_examples(documents, positives, sampling)
    sizes = examples.agg(F.count_if("positive"), F.count_if("unlabelled")).first()
    features = _select_features(examples, *sizes, sampling) if all(sizes) else []
    matches = examples.withColumn("clue", F.explode("clues")).filter(
        F.col("clue").isin(features)
    )
    counts = (
        matches.groupBy("doc_id", "positive", "unlabelled", "clue").count().toArrow()
    )
    counts = counts.sort_by([("doc_id", "ascending"), ("clue", "ascending")])

    def build_matrix(label: str, n_examples: int) -> SparseExamples:
        subset = counts.filter(counts[label])
        rows = np.unique(subset["doc_id"].to_numpy(), return_inverse=True)[1]
        columns = pc.index_in(subset["clue"], pa.array(features, subset["clue"].type))
        return SparseExamples(
            rows, columns.to_numpy(), n_examples, subset["count"].to_numpy()
        )

    matrices = map(build_matrix, ("positive", "unlabelled"), sizes)
    return ToxicityModel(
        features, fit_positive_unlabelled(*matrices, len(features), prior, optimizer)
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score a text from 0 to 1. Null or empty text gets the model's minimum score."""
    return make_text_udf(model.scores, "double")(text)


def _sample_examples(
    documents: DataFrame, positives: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Sample documents as ``positive``, ``unlabelled`` or both, and extract their features."""

    def sample_ids(df: DataFrame, limit: int, is_positive: bool) -> DataFrame:
        return sample_distinct_rows(df.select("doc_id").dropna(), limit).withColumn(
            "kind", F.lit(is_positive)
        )

    sampled_ids = sample_ids(positives, sampling.max_positives, True).union(
        sample_ids(documents, sampling.max_unlabelled, False)
    )
    labels = sampled_ids.groupBy("doc_id").agg(
        F.max("kind").alias("positive"), (~F.min("kind")).alias("unlabelled")
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    deduplicated = texts.groupBy(*labels.columns).agg(F.min("text").alias("text"))
    features = make_text_udf(_extract_text_features, "array<string>")("text").alias(
        "clues"
    )
    return save(deduplicated.select(*labels.columns, features), "examples")


def _extract_text_features(texts: pa.Array) -> pa.ListArray:
    terms = WordBatch.of(texts).terms().distinct()
    features = _extract_term_features(terms.vocabulary)
    return WordBatch(
        *terms.expand(features.ids, features.offsets), features.vocabulary
    ).as_arrow()


def _extract_term_features(terms: pa.Array) -> WordBatch:
    """Return each term with its stem, or alone if it is too short to have one."""
    empty, space = (pa.scalar(text, terms.type) for text in ("", " "))
    has_stem = pc.greater_equal(pc.utf8_length(terms), STEM_LENGTH)
    stems = pc.if_else(
        has_stem, pc.utf8_replace_slice(terms, STEM_LENGTH, 2**31, "*"), empty
    )
    return WordBatch.of(pc.binary_join_element_wise(terms, stems, space))


def _select_features(
    examples: DataFrame, n_positives: int, n_unlabelled: int, sampling: SamplingConfig
) -> list[str]:
    """Select the features most overrepresented in positives relative to unlabelled documents."""
    doc_features = examples.withColumn("clue", F.explode(F.array_distinct("clues")))
    counts = doc_features.groupBy("clue").agg(
        F.count_if("positive").alias("seen"),
        ((F.count_if("unlabelled") + 1) * (n_positives / n_unlabelled)).alias(
            "expected"
        ),
    )
    log_likelihood_ratio = F.expr("seen * ln(seen / expected) - (seen - expected)")
    significant = counts.filter("seen > expected").filter(
        log_likelihood_ratio >= sampling.min_evidence
    )
    top_features = significant.orderBy(log_likelihood_ratio.desc(), "clue").limit(
        sampling.max_clues
    )
    return [row.clue for row in top_features.collect()]
