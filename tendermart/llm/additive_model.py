"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. Cyclic
boosting adds one shallow tree to each table in turn, so correlated features share the attribution
and each table can be interpreted as that feature's effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 128
_PAIR_BINS = 16
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: ``cycles`` trees per feature, then ``pair_cycles`` trees per pair."""

    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """Lookup table for one feature or a feature pair, indexed by the bins defined by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges: half are quantiles, and half are evenly spaced to isolate outliers."""
    levels = np.linspace(0, 1, num_bins // 2, endpoint=False)
    uniform_edges = values.min() + levels * np.ptp(values)
    return np.unique(np.concatenate([np.quantile(values, levels), uniform_edges]))


def _compute_gradient_stats(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood's gradient and negative Hessian for each cell of the term's table."""
    probs = _sigmoid(log_odds)
    sample_stats = (labels - probs, probs * (1 - probs))
    sums = [np.bincount(cells, weights, term.table.size) for weights in sample_stats]
    return np.reshape(sums, (2, *term.table.shape))


def _compute_leaf_value(grad_stats: np.ndarray) -> np.ndarray:
    return grad_stats[0] / (grad_stats[1] + _L2_REGULARIZATION)


def _compute_gain(grad_stats: np.ndarray) -> np.ndarray:
    return grad_stats[0] * _compute_leaf_value(grad_stats)


def _fit_stump(grad_stats: np.ndarray) -> np.ndarray:
    """Fit the best single-split tree and return its leaf value for each bin."""
    left = grad_stats.cumsum(axis=1)
    right = left[:, -1:] - left
    split = _select_best_split(_compute_gain(left) + _compute_gain(right))
    return np.where(
        np.arange(grad_stats.shape[1]) <= split,
        _compute_leaf_value(left[:, split]),
        _compute_leaf_value(right[:, split]),
    )


def _select_best_split(gains: np.ndarray) -> int:
    """Pick the highest-gain split; for ties across empty bins, the middle one maximizes the margin."""
    best = np.flatnonzero(gains == gains.max())
    return best[len(best) // 2]


def _fit_pair_tree(grad_stats: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree splitting on the first feature, then the second."""
    low_low = grad_stats.cumsum(axis=1).cumsum(axis=2)
    high_low = low_low[:, -1:] - low_low
    gains = sum(
        (_compute_gain(quadrant) + _compute_gain(quadrant[:, :, -1:] - quadrant)).max(
            axis=1
        )
        for quadrant in (low_low, high_low)
    )
    split = _select_best_split(gains) + 1
    values = np.empty(grad_stats.shape[1:])
    values[:split], values[split:] = _fit_stump(
        grad_stats[:, :split].sum(1)
    ), _fit_stump(grad_stats[:, split:].sum(1))
    return gains.max(), values


def _fit_tree(grad_stats: np.ndarray) -> np.ndarray:
    if grad_stats.ndim == 2:
        return _fit_stump(grad_stats)
    (gain, values), (transposed_gain, transposed_values) = _fit_pair_tree(
        grad_stats
    ), _fit_pair_tree(grad_stats.swapaxes(1, 2))
    return values if gain >= transposed_gain else transposed_values.T


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a classifier to 0/1 labels. If either class is absent, it predicts the smoothed base rate."""
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term], cycles: int) -> list[Term]:
        for term, cells in [(term, term.cells(samples)) for term in terms] * cycles:
            step = config.learning_rate * _fit_tree(
                _compute_gradient_stats(term, cells, labels, log_odds)
            )
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]
        return terms

    def score_interaction(pair: Term) -> float:
        grad_stats = _compute_gradient_stats(
            pair, pair.cells(samples), labels, log_odds
        )
        return (grad_stats[0] * _fit_tree(grad_stats)).sum()

    features = range(samples.shape[1])
    feature_edges, pair_edges = (
        [_compute_bin_edges(column, num_bins) for column in samples.T]
        for num_bins in (_FEATURE_BINS, _PAIR_BINS)
    )
    main_effects = boost(
        [Term.blank((feature,), feature_edges) for feature in features], config.cycles
    )
    pairs = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    top_pairs = sorted(pairs, key=score_interaction, reverse=True)[: config.pairs]
    return AdditiveModel(
        intercept, (*main_effects, *boost(top_pairs, config.pair_cycles))
    )
