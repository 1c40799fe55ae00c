"""Histogram-based gradient-boosted trees and probability calibration."""

from dataclasses import dataclass

import numpy as np

from fxledger.llm.support.arrays import assign_bins, quantile_edges, sigmoid

_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node n (1-based) branches to 2n + 1 if the bin exceeds its cut, else to 2n."""

    edges: list[np.ndarray]
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        bins, (num_trees, num_leaves) = (
            assign_bins(feature_matrix, self.edges),
            self.leaves.shape,
        )
        trees = np.arange(num_trees)[:, None]
        rows = np.arange(len(feature_matrix))
        nodes = np.ones((num_trees, len(feature_matrix)), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                bins[self.features[trees, nodes], rows] > self.cuts[trees, nodes]
            )
        return self.leaves[trees, nodes - num_leaves].sum(axis=0)


def fit_forest(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit a classifier to 0/1 labels using Newton boosting on the logistic loss, growing each tree level by level."""
    edges = quantile_edges(feature_matrix, _NUM_BINS)
    bins = assign_bins(feature_matrix, edges)
    rows = np.arange(len(feature_matrix))
    num_leaves = 1 << depth
    forest = Forest(
        edges,
        *np.zeros((2, num_trees, num_leaves), np.int64),
        np.zeros((num_trees, num_leaves))
    )
    logits = np.zeros(len(feature_matrix))
    for features, cuts, leaves in zip(forest.features, forest.cuts, forest.leaves):
        predicted = sigmoid(logits)
        derivatives = labels - predicted, predicted * (1 - predicted)
        nodes = np.ones(len(feature_matrix), np.int64)
        for level_start in 1 << np.arange(depth):
            level = slice(level_start, 2 * level_start)
            features[level], cuts[level] = _find_best_splits(
                bins, nodes - level_start, level_start, derivatives
            )
            nodes = 2 * nodes + (bins[features[nodes], rows] > cuts[nodes])
        residuals, hessians = (
            np.bincount(nodes - num_leaves, derivative, num_leaves)
            for derivative in derivatives
        )
        leaves[:] = learning_rate * residuals / (hessians + _L2_PENALTY)
        logits += leaves[nodes - num_leaves]
    return forest


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin threshold with the highest gain for each node in a level."""
    flat_indices = nodes * _NUM_BINS + bins
    histograms = np.array(
        [
            [
                np.bincount(row, derivative, num_nodes * _NUM_BINS)
                for row in flat_indices
            ]
            for derivative in derivatives
        ]
    )
    left_sums = histograms.reshape(2, len(bins), num_nodes, _NUM_BINS).cumsum(axis=3)
    gains = sum(
        residuals**2 / (hessians + _L2_PENALTY)
        for residuals, hessians in (left_sums, left_sums[..., -1:] - left_sums)
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) to held-out logits and return the slope and intercept."""
    num_positives = labels.sum()
    targets = np.where(
        labels > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(25):
        predicted = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (predicted * (1 - predicted))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - predicted)
        )
    return float(coefficients[0]), float(coefficients[1])


def find_threshold_for_precision(
    probabilities: np.ndarray,
    labels: np.ndarray,
    precision: float,
    min_threshold: float,
) -> float:
    """Return the lowest threshold of at least ``min_threshold`` that achieves ``precision``, or infinity if none does."""
    order = np.argsort(probabilities)
    sorted_probabilities = probabilities[order]
    true_positives = labels[order][::-1].cumsum()[::-1]
    thresholds = np.unique(
        np.append(
            sorted_probabilities[sorted_probabilities > min_threshold], min_threshold
        )
    )
    start_indices = np.searchsorted(sorted_probabilities, thresholds)
    thresholds = thresholds[start_indices < len(order)]
    start_indices = start_indices[start_indices < len(order)]
    return float(
        thresholds[
            true_positives[start_indices] >= precision * (len(order) - start_indices)
        ].min(initial=np.inf)
    )
