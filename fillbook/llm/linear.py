"""Logistic regression on sparse columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SparseColumn(NamedTuple):
    """A sparse feature column, stored as the unique row indices and values of its nonzero entries."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def dense(cls, values: np.ndarray) -> "SparseColumn":
        """Create a column with a value in every row."""
        return cls(np.arange(len(values)), values)

    def within(self, row_mask: np.ndarray) -> "SparseColumn":
        """Return the column filtered to the rows selected by ``row_mask``."""
        is_selected = row_mask[self.rows]
        return SparseColumn(self.rows[is_selected], self.values[is_selected])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def compute_margins(
    columns: Sequence[SparseColumn], weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute the log odds for each row."""
    margins = np.zeros(n_rows)
    for (rows, values), weight in zip(columns, weights):
        margins[rows] += weight * values
    return margins


def fit_logistic(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    l1: float = 0.3,
    l2: float = 0.1,
    max_iter: int = 25,
) -> np.ndarray:
    """Fit elastic-net weights by coordinate descent with clipped Newton steps. Rows absent from all columns are ignored."""
    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    for _ in range(max_iter):
        previous_weights = weights.copy()
        for feature_index, (rows, values) in enumerate(columns):
            predicted = sigmoid(margins[rows])
            weight = weights[feature_index]
            gradient = (predicted - labels[rows]) @ values + l2 * weight
            hessian = (predicted * (1 - predicted)) @ (values * values) + l2
            scaled_target = weight * hessian - gradient
            target = (scaled_target - min(max(scaled_target, -l1), l1)) / hessian
            step = min(max(target - weight, -1.0), 1.0)
            weights[feature_index] += step
            margins[rows] += step * values
        if np.abs(weights - previous_weights).max(initial=0) < 1e-2:
            break
    return weights
