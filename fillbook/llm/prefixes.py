"""Prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008): prune dissimilar shingle sets with no false negatives.

When all sets are sorted from rarest to most common shingle, two similar sets share a shingle in their prefixes.
The later that shingle appears in one set, the smaller the other set must be.
"""

from math import floor

import numpy as np

from fillbook.llm.arrays import union_ranges

ROUNDING_TOLERANCE = 1e-9
_RUN_BATCH_SIZE = 4096
_RANK_SENTINEL = np.iinfo(np.int32).max


def rank_shingles_by_rarity(
    shingles: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Rank the distinct shingles in the given runs, rarest first, and return the rank at each position."""
    positions = union_ranges(starts, starts + widths)
    _, codes, counts = np.unique(
        shingles[positions], return_inverse=True, return_counts=True
    )
    rank_by_code = np.empty(len(counts), np.int32)
    ranks = np.zeros(len(shingles), np.int32)
    rank_by_code[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ranks[positions] = rank_by_code[codes]
    return ranks


class Prefixes:
    """The rarest shingles of each run, as ranked by :func:`rank_shingles_by_rarity`.

    ``sizes`` holds each run's distinct shingle count. Each prefix entry has a shingle rank (``shingles``), a run
    index (``runs``), and the maximum size of a similar set that shares no rarer shingle with that run (``largest``).
    """

    def __init__(
        self,
        ranks: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        similarity: float,
    ):
        self._similarity = similarity
        prefix_length = floor(widths.max() * (1 - similarity) + ROUNDING_TOLERANCE) + 1
        batches = (
            slice(offset, offset + _RUN_BATCH_SIZE)
            for offset in range(0, len(starts), _RUN_BATCH_SIZE)
        )
        summaries = (
            _summarize_runs(
                ranks, starts[batch], widths[batch], widths.max(), prefix_length
            )
            for batch in batches
        )
        self.sizes, self._parities, prefixes = map(np.concatenate, zip(*summaries))
        self.runs, positions = np.nonzero(
            np.arange(prefix_length)
            <= self.sizes[:, None] * (1 - similarity) + ROUNDING_TOLERANCE
        )
        self.shingles = prefixes[self.runs, positions]
        self.largest = max_similar_set_size(
            self.sizes[self.runs], positions, similarity
        )

    def may_resemble(
        self, run_idx: np.ndarray, other: "Prefixes", other_idx: np.ndarray
    ) -> np.ndarray:
        """Return False for pairs that cannot be similar. Each differing parity bit implies an unshared shingle."""
        max_distance = (
            (self.sizes[run_idx] + other.sizes[other_idx])
            * (1 - self._similarity)
            / (1 + self._similarity)
        )
        return (
            np.bitwise_count(self._parities[run_idx] ^ other._parities[other_idx])
            <= max_distance + ROUNDING_TOLERANCE
        )


def max_similar_set_size(
    size: np.ndarray | int, num_missing: np.ndarray, similarity: float
) -> np.ndarray:
    """Return the maximum size of a set similar to one of ``size`` shingles while lacking ``num_missing`` of them."""
    return np.floor(
        (size - num_missing) / similarity - num_missing + ROUNDING_TOLERANCE
    ).astype(np.int64)


def _summarize_runs(
    ranks: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
    max_width: int,
    prefix_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's distinct shingle count, 64-bit parity bitmap and ``prefix_length`` rarest shingles."""
    rows = ranks[
        starts[:, None] + np.minimum(np.arange(max_width), widths[:, None] - 1)
    ]
    rows.sort(axis=1)
    is_distinct = np.diff(rows, prepend=np.int32(-1)) != 0
    parities = np.bitwise_xor.reduce(
        is_distinct.astype(np.uint64) << (rows & 63).astype(np.uint8), axis=1
    )
    rows[~is_distinct] = _RANK_SENTINEL
    rows.sort(axis=1)
    return is_distinct.sum(axis=1), parities, rows[:, :prefix_length].copy()
