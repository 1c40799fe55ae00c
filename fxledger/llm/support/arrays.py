"""Vectorized operations on ragged arrays, stored as flat values with ``offsets`` marking the list boundaries."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (sum by default). Empty lists reduce to 0."""
    results = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    results[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return results


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each list, their offsets, and their occurrence counts."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    runs = run_offsets(sorted_values, parent_indices(offsets))
    return sorted_values[runs[:-1]], np.searchsorted(runs, offsets), np.diff(runs)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: ArrayLike | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def quantile_edges(features: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Compute each column's edges for at most ``max_bins`` quantile bins, placed midway between adjacent values."""
    edges = []
    for column in np.sort(features, axis=0).T:
        quantiles = (
            np.unique(column[np.arange(1, max_bins) * len(column) // max_bins])
            if len(column)
            else column
        )
        next_indices = np.searchsorted(column, quantiles, side="right")
        in_bounds = next_indices < len(column)
        edges.append((quantiles[in_bounds] + column[next_indices[in_bounds]]) / 2)
    return edges


def assign_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return the bin index of every value, with shape ``(n_features, n_rows)``."""
    return np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
