"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def union_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the sorted integers covered by any range [start, stop). Requires at least one range."""
    size = stops.max() + 1
    return np.flatnonzero(
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )
    )


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    return np.append(run_starts(*columns), len(columns[0]))


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the first index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split into consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    return (
        slice(*pair)
        for pair in pairwise(
            run_bounds(counts_to_bounds(weights)[:-1] // limit).tolist()
        )
    )


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class KeyIndex:
    """Sorted index of uniformly hashed keys with a bitmap prefilter, for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = min(24, max(16, (32 * len(self.keys)).bit_length()))
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(1 << bits, bool)
        self._taken[self.keys >> self._shift] = True

    def hits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``queries`` that match a key, and the indices of the matching keys."""
        candidates = np.flatnonzero(
            self._taken[(queries >> self._shift).view(np.int64)]
        )
        indices = find(self.keys, queries[candidates])
        return candidates[indices >= 0], indices[indices >= 0]
