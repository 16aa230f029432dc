"""Positive-unlabelled (PU) learning of a linear classifier (Kiryo et al., 2017).

Unlabelled examples are a mixture of positives (a fraction ``prior``) and negatives. The risk on
negatives can therefore be estimated without observing any: take the loss of labelling all
unlabelled examples negative, and subtract ``prior`` times the same loss on the positives. A
flexible model drives this below zero by overfitting, which the *non-negative* estimator prevents.

Training uses the sigmoid loss, a smooth approximation of the 0-1 loss. Because it is bounded, a few
examples with very large margins cannot dominate the difference between the two means.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linemill.llm.arrays import sigmoid


@dataclass(frozen=True)
class OptimizerConfig:
    """Optimiser settings. ``sparsity`` is the L1 penalty, in units of one positive's gradient."""

    steps: int = 1_000
    learning_rate: float = 0.2
    sparsity: float = 0.03


@dataclass(frozen=True)
class SparseExamples:
    """A sparse COO matrix of ``count`` examples, with ``values`` at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    count: int
    values: np.ndarray | int = 1

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each example. The last weight is the bias."""
        products = weights[self.columns] * self.values
        return np.bincount(self.rows, products, self.count) + weights[-1]

    def mean_loss(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, assuming all examples have ``label``."""
        probabilities = sigmoid(self.margins(weights))
        margin_gradients = (
            (1 - 2 * label) * probabilities * (1 - probabilities) / self.count
        )
        gradient = np.bincount(
            self.columns, margin_gradients[self.rows] * self.values, len(weights) - 1
        )
        return np.abs(probabilities - label).mean(), np.append(
            gradient, margin_gradients.sum()
        )


def non_negative_risk(
    weights: np.ndarray,
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate and the gradient for the next descent step.

    If the estimated risk on negatives is below zero, the step increases that estimate instead.
    """
    positive_risk, positive_gradient = positives.mean_loss(weights, 1)
    (unlabelled_risk, unlabelled_gradient), (correction, correction_gradient) = (
        examples.mean_loss(weights, 0) for examples in (unlabelled, positives)
    )
    negative_risk = unlabelled_risk - prior * correction
    negative_gradient = unlabelled_gradient - prior * correction_gradient
    if negative_risk < 0:
        return prior * positive_risk, -negative_gradient
    return (
        prior * positive_risk + negative_risk,
        prior * positive_gradient + negative_gradient,
    )


def fit_positive_unlabelled(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    n_features: int,
    prior: float,
    config: OptimizerConfig = OptimizerConfig(),
) -> np.ndarray:
    """Fit with projected Adam and return the non-negative feature weights followed by the bias.

    If either set of examples is empty, the model predicts ``prior`` for every input.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the class prior must lie between 0 and 1, not at {prior}")
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    if not positives.count or not unlabelled.count:
        return weights
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    # Scale so that a positive scored 0.5 adds a gradient of magnitude 1 to each of its features.
    scale = 4 * positives.count / prior
    for step in range(1, config.steps + 1):
        gradient = scale * non_negative_risk(weights, positives, unlabelled, prior)[1]
        gradient[:-1] += config.sparsity
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(1 / step, 0.01) * (gradient**2 - second_moment)
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1)
        weights[:-1] = weights[:-1].clip(0)
    return weights
