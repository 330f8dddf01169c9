"""Batched exact maximum inner-product search using a ball tree (Ram and Gray, KDD 2012)."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max
# Relative tolerance added to the upper bounds to guard against floating-point rounding errors.
_BOUND_TOLERANCE = 1e-9


class _Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["_Ball", ...]


class BallTree:
    """Ball tree over integer vectors with unique ids. All inner products must fit in 64 bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 128):
        self._ids = ids
        self._vectors = vectors
        self._floats = vectors.astype(float)
        self._leaf_rows = leaf_rows
        self._longest = np.linalg.norm(self._floats, axis=1).max()
        self._root = self._enclose(np.arange(len(ids)))
        self.pairs_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` scores and ids for each query, ordered by descending score, then ascending id.

        Each query ignores scores below its minimum and the vector with its excluded id. Results are padded with
        ``NO_SCORE``. Nodes are visited best-first by upper bound, and are pruned for any query whose current
        k-th score exceeds that bound.
        """
        top_k = _TopK(k, min_scores)
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        # Matrix multiplication is much faster with doubles than with integers, and is exact below 2^53.
        fits_float64 = norms.max(initial=0) * self._longest < 2**52
        left, right = (
            (float_queries, self._floats) if fits_float64 else (queries, self._vectors)
        )

        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            *_, node, active_queries, bounds = heapq.heappop(heap)
            active_queries = active_queries[bounds >= top_k.bar[active_queries]]
            if not len(active_queries):
                continue
            for child in node.children:
                bounds = (
                    float_queries[active_queries] @ child.centre
                    + norms[active_queries] * child.radius
                )
                heapq.heappush(
                    heap,
                    (-bounds.max(), next(tiebreaker), child, active_queries, bounds),
                )
            if not node.children:
                scores = (left[active_queries] @ right[node.rows].T).astype(np.int64)
                if excluded_ids is not None:
                    scores[
                        excluded_ids[active_queries, None] == self._ids[node.rows]
                    ] = NO_SCORE
                top_k.offer(active_queries, scores, self._ids[node.rows])
                self.pairs_scored += scores.size
        return top_k.scores, top_k.ids

    def _enclose(self, rows: np.ndarray) -> _Ball:
        """Build the subtree for ``rows`` by recursive median splits along the axis between two distant points."""
        points = self._floats[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * self._longest
        if len(rows) <= self._leaf_rows:
            return _Ball(centre, radius, rows[np.argsort(self._ids[rows])], ())
        pivot = points[distances.argmax()]
        axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
        halves = np.array_split(rows[np.argsort(points @ axis, kind="stable")], 2)
        return _Ball(centre, radius, rows[:0], tuple(map(self._enclose, halves)))


class _TopK:
    """Running top-k results for each query. ``bar`` holds the minimum score a new candidate must reach."""

    def __init__(self, k: int, min_scores: np.ndarray):
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.bar = min_scores.copy()

    def offer(
        self, queries: np.ndarray, scores: np.ndarray, sorted_ids: np.ndarray
    ) -> None:
        has_candidate = scores.max(axis=1) >= self.bar[queries]
        queries = queries[has_candidate]
        scores = scores[has_candidate]
        k = self.scores.shape[1]
        scores[scores < self.bar[queries, None]] = NO_SCORE
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.hstack([self.scores[queries], np.take_along_axis(scores, top, 1)])
        ids = np.hstack([self.ids[queries], sorted_ids[top]])
        top = np.lexsort((ids, -scores))[:, :k]
        self.scores[queries], self.ids[queries] = np.take_along_axis(
            scores, top, 1
        ), np.take_along_axis(ids, top, 1)
        self.bar[queries] = np.maximum(self.bar[queries], self.scores[queries, -1])
