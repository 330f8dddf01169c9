"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fillbook.llm.linear import sigmoid


class Forest(NamedTuple):
    """Ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child when its value for the node's ``feature`` exceeds the ``threshold``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorised over rows and trees, level by level."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return sigmoid(self.base + self.leaf[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBooster:
    """Newton boosting with log loss. A split must exceed ``min_gain``, with a Hessian of ``min_weight`` per child."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 2.0
    min_weight: float = 0.5
    min_gain: float = 4.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Forest:
        """Train a forest. It predicts 0.5 given no rows, and at least the class's smoothed prior given one class."""
        base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        shape = (self.trees, 2**self.depth - 1)
        forest = Forest(
            base,
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros((self.trees, 2**self.depth)),
        )
        if not len(labels):
            return forest

        edges = np.stack([self._bin_edges(column) for column in features.T])
        binned = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, features.T)
            ]
        )
        margins = np.full(len(labels), base)
        rows = np.arange(len(labels))
        for tree in range(self.trees):
            predicted = sigmoid(margins)
            gradient, hessian = predicted - labels, predicted * (1 - predicted)
            nodes = np.zeros(len(labels), np.int64)
            for n_nodes in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    binned, nodes, n_nodes, gradient, hessian
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                forest.feature[tree, level], forest.threshold[tree, level] = (
                    feature,
                    edges[feature, split_bin],
                )
                nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
            gradient_sums, hessian_sums = (
                np.bincount(nodes, values, 2**self.depth)
                for values in (gradient, hessian)
            )
            forest.leaf[tree] = (
                -self.learning_rate * gradient_sums / (hessian_sums + self.l2)
            )
            margins += forest.leaf[tree, nodes]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, each midway to the next distinct value. The last is infinite."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the split feature and last left bin for each node in a level. Low-gain nodes send all rows left."""
        bin_ids = nodes * self.bins + binned

        def cumulative_histogram(values: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(ids, values, n_nodes * self.bins).reshape(
                    n_nodes, self.bins
                )
                for ids in bin_ids
            ]
            return np.stack(histograms, axis=1).cumsum(axis=2)

        def leaf_gain(
            gradient_sums: np.ndarray, hessian_sums: np.ndarray
        ) -> np.ndarray:
            return gradient_sums**2 / (hessian_sums + self.l2)

        left = np.stack([cumulative_histogram(gradient), cumulative_histogram(hessian)])
        parent = left[..., -1:]
        right = parent - left
        gains = leaf_gain(*left) + leaf_gain(*right) - leaf_gain(*parent)
        gains = np.where(
            np.minimum(left[1], right[1]) >= self.min_weight, gains, 0
        ).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(
            gains.max(axis=1) > self.min_gain, split_bin, self.bins - 1
        )
