"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup table entries: one table per feature, indexed by bin, and one per selected feature
pair. The tables are trained with cyclic gradient boosting, which fits one shallow tree per term to the current
residuals in round-robin order. Interactions are selected and fitted last, on the residuals of the main effects.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from fxledger.llm.support.arrays import assign_bins, quantile_edges, sigmoid

# Indices of the features that a lookup table is keyed by.
Term = tuple[int, ...]

# Shrinks the values of leaves with few rows towards 0.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Boosting:
    bins: int = 32
    cycles: int = 40
    pairs: int = 8
    pair_cycles: int = 20
    learning_rate: float = 0.08


@dataclass(frozen=True)
class AdditiveModel:
    features: Sequence[str]
    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def contributions(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Return each term's contribution to the log-odds of each row."""
        bins = assign_bins(values, self.edges)
        return {
            " & ".join(self.features[feature] for feature in term): table[
                tuple(bins[list(term)])
            ]
            for term, table in self.tables.items()
        }

    def predict(self, values: np.ndarray) -> np.ndarray:
        return sigmoid(
            sum(
                self.contributions(values).values(),
                np.full(len(values), self.intercept),
            )
        )


def fit_additive_model(
    features: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    boosting: Boosting = Boosting(),
) -> AdditiveModel:
    """Fit the model to binary (0/1) labels. With no training rows, it always predicts 0.5."""
    edges = quantile_edges(values, boosting.bins)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    state = _TrainingState(
        assign_bins(values, edges),
        [len(feature_edges) + 1 for feature_edges in edges],
        labels,
        intercept,
    )
    feature_indices = range(len(features))
    main_effects = state.boost(
        [(feature,) for feature in feature_indices],
        boosting.cycles,
        boosting.learning_rate,
        depth=2,
    )
    pairs = state.strongest(list(combinations(feature_indices, 2)), boosting.pairs)
    interactions = state.boost(
        pairs, boosting.pair_cycles, boosting.learning_rate, depth=1
    )
    return AdditiveModel(features, edges, intercept, main_effects | interactions)


class _TrainingState:
    """The binned training data and the current logit of each row."""

    def __init__(
        self,
        bins: np.ndarray,
        bin_counts: list[int],
        labels: np.ndarray,
        intercept: float,
    ):
        self._bins = bins
        self._sizes = bin_counts
        self._labels = labels
        self._logits = np.full(len(labels), intercept)

    def _cells(self, term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(self._sizes[feature] for feature in term)
        return np.ravel_multi_index(self._bins[list(term)], shape), shape

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        probabilities = sigmoid(self._logits)
        return self._labels - probabilities, probabilities * (1 - probabilities)

    def boost(
        self, terms: list[Term], cycles: int, learning_rate: float, depth: int
    ) -> dict[Term, np.ndarray]:
        layouts = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(shape) for term, (_, shape) in layouts.items()}
        for term in terms * cycles:
            cells, shape = layouts[term]
            step = learning_rate * _tree(
                *_build_histograms(cells, shape, self._derivatives()), depth
            )
            tables[term] += step
            self._logits += step.ravel()[cells]
        return tables

    def strongest(self, terms: list[Term], top_k: int) -> list[Term]:
        """Return the ``top_k`` terms with the highest gain from a single split on each of their features."""
        derivatives = self._derivatives()
        gains = {
            term: _compute_split_gains(
                *_build_histograms(*self._cells(term), derivatives)
            ).max()
            for term in terms
        }
        return sorted(terms, key=gains.get, reverse=True)[:top_k]


def _build_histograms(
    cells: np.ndarray, shape: tuple[int, ...], derivatives: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, values, np.prod(shape)).reshape(shape)
        for values in derivatives
    ]


def _compute_split_gains(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """For each cell, compute the gain of the 2 or 4 leaves formed by splitting just after it on every axis."""
    leaves = [np.stack([residuals, hessians])]
    for axis in range(1, residuals.ndim + 1):
        left_sums = [sums.cumsum(axis) for sums in leaves]
        leaves = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    return sum(residual**2 / (hessian + _L2_PENALTY) for residual, hessian in leaves)


def _tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of the given depth to the histograms and return its Newton step for each cell."""
    steps = np.full(residuals.shape, residuals.sum() / (hessians.sum() + _L2_PENALTY))
    if depth and residuals.size > 1:
        splits = np.unravel_index(
            _compute_split_gains(residuals, hessians).argmax(), residuals.shape
        )
        for leaf in product(
            *[(slice(split + 1), slice(split + 1, None)) for split in splits]
        ):
            steps[leaf] = _tree(residuals[leaf], hessians[leaf], depth - 1)
    return steps
