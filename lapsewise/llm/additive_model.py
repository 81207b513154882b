"""A generalised additive model (GAM) with pairwise interactions for binary classification.

The log odds are a sum of lookup tables: one per feature and one per selected feature pair.
Training uses cyclic gradient boosting: each step fits a shallow tree on a single term's features
and adds a small update to that term's table. Interaction terms are selected and fitted on the
residuals of the main effects.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters. ``shrinkage`` is an L2 term added to leaf Hessians to damp small leaves."""

    n_bins: int = 32
    n_cycles: int = 60
    n_pairs: int = 8
    n_pair_cycles: int = 30
    learning_rate: float = 0.05
    shrinkage: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted GAM. ``tables`` maps one or two feature indices to per-bin log-odds contributions."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: Boosting = Boosting()
) -> AdditiveModel:
    """Fit a GAM to labels in [0, 1]. Empty or constant labels give an intercept-only model."""
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [], {})
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(column, config.n_bins) for column in features.T],
        {},
    )
    booster = _Booster(model, features, labels, config)
    feature_indices = range(features.shape[1])
    booster.cycle(list(combinations(feature_indices, 1)), config.n_cycles)
    booster.cycle(
        booster.strongest(list(combinations(feature_indices, 2))), config.n_pair_cycles
    )
    return model


class _Booster:
    def __init__(
        self,
        model: AdditiveModel,
        features: np.ndarray,
        labels: np.ndarray,
        config: Boosting,
    ):
        self._model = model
        self._outcomes = labels
        self._settings = config
        self._bins = model.bins(features)
        self._log_odds = np.full(len(labels), model.intercept)

    def cycle(self, terms: list[tuple[int, ...]], n_cycles: int) -> None:
        bins_by_term = {term: self._cells(term) for term in terms}
        for _ in range(n_cycles):
            for term, (bin_ids, shape) in bins_by_term.items():
                _, leaves = self._tree(
                    self._histogram(bin_ids, shape, self._residuals()), depth=2
                )
                update = self._settings.learning_rate * leaves
                self._model.tables[term] = self._model.tables.get(term, 0) + update
                self._log_odds += update.take(bin_ids)

    def strongest(self, pairs: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        residuals = self._residuals()
        histograms = (self._histogram(*self._cells(pair), residuals) for pair in pairs)
        gains = [self._tree(histogram, depth=1)[0] for histogram in histograms]
        ranking = np.argsort(np.negative(gains), kind="stable")
        return [pairs[i] for i in ranking[: self._settings.n_pairs]]

    def _cells(self, term: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(self._model.edges[feature]) + 1 for feature in term)
        return (
            np.ravel_multi_index([self._bins[feature] for feature in term], shape),
            shape,
        )

    def _residuals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row gradient and negated Hessian of the log likelihood."""
        probs = _logistic(self._log_odds)
        return self._outcomes - probs, probs * (1 - probs)

    @staticmethod
    def _histogram(
        bin_ids: np.ndarray, shape: tuple[int, ...], residuals: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        sums = [np.bincount(bin_ids, values, np.prod(shape)) for values in residuals]
        return np.reshape(sums, (2, *shape))

    def _tree(self, histogram: np.ndarray, depth: int) -> tuple[float, np.ndarray]:
        """Fit a greedy tree on the histogram and return its gain and each bin's leaf value.

        Pairs are split on both features at once, since either split alone may have zero gain.
        """
        gradient, hessian = histogram.reshape(2, -1).sum(axis=1)
        leaf_value = gradient / (hessian + self._settings.shrinkage)
        child_sums = [histogram] if depth else []
        for axis in range(1, histogram.ndim):
            child_sums = [
                side for sums in child_sums for side in _compute_split_sums(sums, axis)
            ]
        gains = sum(
            grad**2 / (hess + self._settings.shrinkage) for grad, hess in child_sums
        )
        if np.max(gains, initial=0) <= gradient * leaf_value:
            return gradient * leaf_value, np.full(histogram.shape[1:], leaf_value)

        best_split = np.unravel_index(gains.argmax(), gains.shape)
        total_gain = 0.0
        leaves = np.empty(histogram.shape[1:])
        for child_slices in product(
            *((slice(i + 1), slice(i + 1, None)) for i in best_split)
        ):
            gain, leaves[child_slices] = self._tree(
                histogram[:, *child_slices], depth - 1
            )
            total_gain += gain
        return total_gain, leaves


def _compute_split_sums(
    histogram: np.ndarray, axis: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right sums for every candidate split along ``axis``."""
    left_sums, total = np.split(histogram.cumsum(axis), [-1], axis)
    return left_sums, total - left_sums


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place edges after each quantile and in the widest gaps, midway between adjacent values.

    Quantiles alone could put both sides of a wide gap, such as clean text and spam, in one bin.
    """
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    widest_gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    edge_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gap_indices)
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
