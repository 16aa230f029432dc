"""Test the quality and toxicity classifiers on held-out examples."""

from __future__ import annotations

import numpy as np
import pytest

from linemill.llm.additive_model import BoostingConfig, fit_additive_model
from linemill.llm.positive_unlabelled import (
    SparseExamples,
    fit_positive_unlabelled,
    non_negative_risk,
)
from linemill.llm.quality import fit_quality_model, quality_score
from linemill.llm.toxicity import SamplingConfig, fit_toxicity_model, toxicity_score
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df


def examples(features: np.ndarray) -> SparseExamples:
    return SparseExamples(*np.nonzero(features), len(features))


def scores(spark, texts: list, score_col) -> list[float]:
    scores_by_id = dict(
        documents(spark, enumerate(texts)).select("doc_id", score_col).collect()
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)

    def held_out_accuracy(model) -> float:
        return np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:])

    main_effects_model, pairwise_model = (
        fit_additive_model(features[:2_000], labels[:2_000], BoostingConfig(pairs=n))
        for n in (0, 1)
    )
    assert (
        held_out_accuracy(main_effects_model) < 0.6
        and held_out_accuracy(pairwise_model) > 0.97
    )
    assert (1, 3) in pairwise_model.tables


def test_additive_model_approximates_true_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((10_000, 3))
    true_probs = 1 / (
        1 + np.exp(-2 * np.sin(6 * features[:, 0]) - (features[:, 1] > 0.7))
    )
    labels = (rng.random(10_000) < true_probs).astype(int)
    model = fit_additive_model(features[:8_000], labels[:8_000])
    assert np.abs(model.probabilities(features) - true_probs)[8_000:].mean() < 0.03


def test_quality_model_learns_from_bounded_sample(spark):
    def make_text(n: int) -> str:
        clean_text = generate_text(n, 60 + n % 50)
        return (
            clean_text.upper(),
            clean_text.replace(" ", "### "),
            "buy now " * 40,
            *[clean_text] * 3,
        )[n % 6]

    df = documents(
        spark,
        [*((n, make_text(n)) for n in range(300)), (0, make_text(0)), (None, None)],
    )
    rows = [*((n, int(n % 6 > 2)) for n in range(310)), (1, None), (None, 1), (3, 1)]
    labels_df = make_df(spark, rows, "doc_id bigint, label int")
    model = fit_quality_model(df, labels_df, max_examples=200)
    held_out = [
        *map(make_text, range(600, 660)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 300_000),
    ]
    actual = scores(spark, held_out, quality_score("text", model))
    assert [score >= 0.7 for score in actual[:60]] == [n % 6 > 2 for n in range(60)]
    assert all(0 <= score <= 1 for score in actual) and actual[60] == actual[61]


def test_pu_risk_matches_supervised_risk_for_exact_mixture():
    rng = np.random.default_rng(2)
    features = rng.random((100, 6)) < 0.4
    weights = rng.normal(size=7)

    def supervised_risk(params: np.ndarray) -> float:
        probs = 1 / (1 + np.exp(-features.dot(params[:-1]) - params[-1]))
        return np.abs(probs - (np.arange(100) < 30)).mean()

    risk, gradient = non_negative_risk(
        weights, examples(features[:30]), examples(features), 0.3
    )
    numerical_gradient = [
        (supervised_risk(weights + delta) - risk) / 1e-7 for delta in 1e-7 * np.eye(7)
    ]
    assert risk == pytest.approx(supervised_risk(weights))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_pu_risk_stays_non_negative_when_overfitting_positives():
    positives = examples(np.eye(5))
    unlabelled = examples(np.zeros((50, 5)))
    risk, gradient = non_negative_risk(
        np.append(np.full(5, 30.0), -5), positives, unlabelled, 0.2
    )
    assert risk >= 0 and (gradient[:-1] > 0).all()
    with pytest.raises(ValueError, match="prior"):
        fit_positive_unlabelled(positives, unlabelled, 5, prior=1)


def test_toxicity_model_learns_when_most_positives_are_unlabelled(spark):
    # Made-up insults.
    insults = ("Grumkin!", "snark,", "BLORP")

    def make_text(n: int) -> str:
        return f"{generate_text(n, 80)} {insults[n % 3] if n % 5 == 0 else ''}"

    df = documents(
        spark,
        [*((n, make_text(n)) for n in range(1_000)), (0, make_text(0)), (None, None)],
    )
    positives_df = make_df(
        spark, [(n,) for n in (*range(0, 300, 5), 0, None, -1)], "doc_id bigint"
    )
    model = fit_toxicity_model(
        df, positives_df, 0.2, SamplingConfig(max_unlabelled=800)
    )
    held_out = [
        *map(make_text, range(2_000, 2_100)),
        f"{generate_text(0, 300_000)} snark",
        *EDGE_CASE_TEXTS,
    ]
    actual = scores(spark, held_out, toxicity_score("text", model))
    flagged = [n for n, score in enumerate(actual) if score >= 0.5]
    assert flagged == list(range(0, 101, 5))


def test_toxicity_model_detects_unseen_word_forms_by_stem(spark):
    # A made-up insult with a different suffix in each toxic document.
    def make_text(n: int) -> str:
        return f"{generate_text(n, 40)} {f'grümk{n}' if n % 5 == 0 else 'grüm'}"

    df = documents(spark, ((n, make_text(n)) for n in range(500)))
    positives_df = make_df(spark, [(n,) for n in range(0, 200, 5)], "doc_id bigint")
    model = fit_toxicity_model(df, positives_df, 0.2)
    held_out = ["you Grümkling", "grümk", "grüm", "ungrümkly", generate_text(900, 40)]
    actual = scores(spark, held_out, toxicity_score("text", model))
    assert [score >= 0.5 for score in actual] == [True, True, False, False, False]


def test_models_predict_prior_with_empty_training_set(spark):
    empty_df = documents(spark, [])
    empty_labels_df = make_df(spark, [], "doc_id bigint, label int")
    quality = quality_score("text", fit_quality_model(empty_df, empty_labels_df))
    toxicity = toxicity_score(
        "text", fit_toxicity_model(empty_df, empty_labels_df, prior=0.1)
    )
    assert scores(spark, ["any", None], quality) == [0.5, 0.5]
    assert scores(spark, ["any", None], toxicity) == pytest.approx([0.1, 0.1])
    assert empty_df.select(quality, toxicity).collect() == []
