"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

``P(grade > k) = sigmoid(weights . x - thresholds[k])``. All grades share the weights and the thresholds are
increasing, so the probabilities never cross. Weights are constrained to be non-negative, so padding a text with
benign words cannot lower its grade.
"""

from dataclasses import dataclass

import numpy as np

from fxledger.llm.support.arrays import parent_indices, reduce_lists, sigmoid

_NUM_STEPS = 600
_LEARNING_RATE = 0.2
_MIN_THRESHOLD_GAP = 1e-3

# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(
        self, feature_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold ``k``. Rows are given as lists of feature indices."""
        return sigmoid(
            reduce_lists(self.weights[feature_indices], offsets, np.float64)[:, None]
            - self.thresholds
        )


def fit_ordinal_model(
    feature_indices: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    feature_count: int,
    l2_penalty: float = 0.05,
) -> OrdinalModel:
    """Fit zero-based grades by maximizing the log-likelihood minus ``l2_penalty`` times the sum of squared weights.

    The parameters are the weights, the first threshold and the gaps between consecutive thresholds. This makes the
    constraints simple lower bounds, enforced by clipping after each Adam step. With no training rows, the model
    gives grades above 0 a low probability.
    """
    threshold_count = max(int(grades.max(initial=0)), 1)
    row_indices = parent_indices(offsets)
    clean_odds = (np.count_nonzero(grades == 0) + 10) / (np.count_nonzero(grades) + 1)
    parameters = np.concatenate(
        [np.zeros(feature_count), [np.log(clean_odds)], np.ones(threshold_count - 1)]
    )
    lower_bounds = np.concatenate(
        [
            np.zeros(feature_count),
            [-np.inf],
            np.full(threshold_count - 1, _MIN_THRESHOLD_GAP),
        ]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_STEPS + 1):
        model = OrdinalModel(
            parameters[:feature_count], parameters[feature_count:].cumsum()
        )
        row_grad, threshold_grad = _compute_gradients(
            model.exceedance(feature_indices, offsets), grades
        )
        weight_grad = (
            np.bincount(feature_indices, row_grad[row_indices], feature_count)
            - 2 * l2_penalty * model.weights
        )
        gradient = np.concatenate([weight_grad, threshold_grad[::-1].cumsum()[::-1]])
        first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _ADAM_BETAS[0] ** step)
            / (np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters + _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction,
            lower_bounds,
        )
    return model


def _compute_gradients(
    exceedance: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the log-likelihood with respect to each row's sum of weights and each threshold."""
    padded = np.pad(exceedance, [(0, 0), (1, 1)], constant_values=(1, 0))
    row_indices = np.arange(len(grades))
    p_at_least = padded[row_indices, grades]
    p_above = padded[row_indices, grades + 1]
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    lower = p_at_least * (1 - p_at_least) / likelihood
    upper = p_above * (1 - p_above) / likelihood
    threshold_grad = np.bincount(grades + 1, upper, padded.shape[1]) - np.bincount(
        grades, lower, padded.shape[1]
    )
    return 1 - p_at_least - p_above, threshold_grad[1:-1]
