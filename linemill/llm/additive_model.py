"""A generalised additive classifier with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of lookup tables: one per binned feature, and one for each of a few selected
feature pairs. The tables are learned by boosting trees of at most four leaves. Features are boosted
round-robin so that no single feature absorbs a signal shared by correlated features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from linemill.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. A split's chi-squared gain must exceed ``min_gain``."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 4
    learning_rate: float = 0.1
    ridge: float = 1.0
    min_gain: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature, and log-odds tables keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Map an (n_samples, n_features) matrix to bin indices of shape (n_features, n_samples)."""
        return np.array(list(map(np.searchsorted, self.edges, features.T)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        bin_indices = self.binned(features)
        contributions = (
            table[tuple(bin_indices[list(term)])] for term, table in self.tables.items()
        )
        return sigmoid(self.intercept + sum(contributions))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training examples, the model always predicts 0.5.
    """
    edges = [_compute_bin_edges(column, config.bins) for column in features.T]
    model = AdditiveModel(
        edges, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), {}
    )
    bin_indices = model.binned(features)
    log_odds = np.full(len(labels), model.intercept)

    def build_histograms(term: tuple[int, ...]) -> np.ndarray:
        """Sum the negative gradients and the Hessians of the log loss in each table cell."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index(bin_indices[list(term)], shape)
        probs = sigmoid(log_odds)
        stats = (labels - probs, probs * (1 - probs))
        return np.array(
            [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in stats]
        )

    def boost(terms: list[tuple[int, ...]]) -> None:
        for _ in range(config.cycles):
            for term in terms:
                update = (
                    config.learning_rate * _fit_tree(build_histograms(term), config)[1]
                )
                model.tables[term] = model.tables.get(term, 0) + update
                log_odds[:] += update[tuple(bin_indices[list(term)])]

    boost([(feature,) for feature in range(len(edges))])
    pairs = combinations(range(len(edges)), 2)
    boost(
        sorted(pairs, key=lambda pair: -_fit_tree(build_histograms(pair), config)[0])[
            : config.pairs
        ]
    )
    return model


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges at the quantiles and in the widest gaps, midway between adjacent values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.linspace(0, len(values), max_bins - max_bins // 8)
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 8]
    split_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _fit_tree(
    histograms: np.ndarray, config: BoostingConfig
) -> tuple[float, np.ndarray]:
    """Fit a tree of depth at most 2 to ``histograms`` and return its gain and per-cell values."""
    if histograms.ndim == 2:
        return _fit_single_feature_tree(histograms, 2, config)
    (gain, values), (transposed_gain, transposed_values) = (
        _fit_interaction_tree(hist, config)
        for hist in (histograms, histograms.swapaxes(1, 2))
    )
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _fit_single_feature_tree(
    histograms: np.ndarray, max_depth: int, config: BoostingConfig
) -> tuple[float, np.ndarray]:
    """Recursively fit a tree on one feature and return its gain and per-bin values."""
    gains = _compute_split_gains(histograms, config.ridge)
    if not max_depth or gains.max() <= config.min_gain:
        return 0.0, _compute_leaf_values(histograms, config.ridge)
    subtrees = (
        _fit_single_feature_tree(child, max_depth - 1, config)
        for child in np.split(histograms, [gains.argmax() + 1], 1)
    )
    child_gains, values = zip(*subtrees)
    return gains.max() + sum(child_gains), np.concatenate(values)


def _fit_interaction_tree(
    histograms: np.ndarray, config: BoostingConfig
) -> tuple[float, np.ndarray]:
    """Fit a tree that splits on the first feature and then on the second.

    The root split maximises the gain of the whole tree, since a pure interaction shows no gain
    until the second level. Because there are so many candidate trees, the total gain must exceed
    the combined threshold for all three splits.
    """
    left = histograms.cumsum(axis=1)
    right = left[:, -1:] - left
    child_gains = (
        _compute_split_gains(child, config.ridge).max(axis=-1)
        for child in (left, right)
    )
    gains = (
        _compute_split_gains(histograms.sum(axis=2), config.ridge) + sum(child_gains)
    )[:-1]
    if gains.max(initial=0) <= 3 * config.min_gain:
        return gains.max(initial=0), _compute_leaf_values(histograms, config.ridge)
    children = np.split(histograms, [gains.argmax() + 1], 1)
    child_values = [
        np.tile(
            _fit_single_feature_tree(child.sum(axis=1), 1, config)[1],
            (child.shape[1], 1),
        )
        for child in children
    ]
    return gains.max(), np.concatenate(child_values)


def _compute_split_gains(histograms: np.ndarray, ridge: float) -> np.ndarray:
    """Return the gain of splitting after each bin on the last axis; 0 for the final bin."""
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    scores = [node[0] ** 2 / (node[1] + ridge) for node in (left, total - left, total)]
    return scores[0] + scores[1] - scores[2]


def _compute_leaf_values(histograms: np.ndarray, ridge: float) -> np.ndarray:
    return np.full(
        histograms.shape[1:], histograms[0].sum() / (histograms[1].sum() + ridge)
    )
