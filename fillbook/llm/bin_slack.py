"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of item lengths."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

from fillbook.llm.arrays import counts_to_bounds


class PackedParts(NamedTuple):
    """Each part is the slice ``[skipped, skipped + length)`` of ``item``, placed in ``bin`` at ``offset``."""

    item: np.ndarray
    skipped: np.ndarray
    length: np.ndarray
    bin: np.ndarray
    offset: np.ndarray


def pack_and_split(lengths: np.ndarray, capacity: int, max_slack: float) -> PackedParts:
    """Pack with ``pack_lengths``, leaving at most the fraction ``max_slack`` unused, excluding one bin.

    If packing whole items takes too many bins, the least loaded bins are dropped. Their items are
    concatenated and split to fill the largest gaps in the remaining bins.
    """
    bins, offsets = pack_lengths(lengths, capacity)
    loads = np.bincount(bins, lengths).astype(np.int64)
    n_excess_bins = max(
        0, len(loads) - ceil(loads.sum() / (capacity * (1 - max_slack)))
    )
    dropped_bins, kept_bins = np.split(
        np.argsort(loads, kind="stable"), [n_excess_bins]
    )
    is_moved = np.isin(bins, dropped_bins)
    unmoved = np.flatnonzero(~is_moved)
    moved = np.flatnonzero(is_moved)

    item_bounds = counts_to_bounds(lengths[moved])
    gap_bounds = counts_to_bounds(capacity - loads[kept_bins])
    cuts = np.union1d(item_bounds, gap_bounds[gap_bounds < item_bounds[-1]])
    starts = cuts[:-1]
    items, gaps = (
        np.searchsorted(bounds, starts, "right") - 1
        for bounds in (item_bounds, gap_bounds)
    )
    item_pos = starts - item_bounds[items]
    gap_pos = starts - gap_bounds[gaps]
    moved_parts = PackedParts(
        moved[items],
        item_pos,
        np.diff(cuts),
        kept_bins[gaps],
        loads[kept_bins[gaps]] + gap_pos,
    )
    unmoved_parts = PackedParts(
        unmoved,
        np.zeros_like(unmoved),
        lengths[unmoved],
        bins[unmoved],
        offsets[unmoved],
    )
    return PackedParts(*map(np.concatenate, zip(unmoved_parts, moved_parts)))


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset within that bin. Lengths must be from 1 to ``capacity``."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    counts = np.bincount(lengths, minlength=capacity + 1)
    by_length = np.argsort(lengths, kind="stable")
    cursors = np.cumsum(counts) - counts
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    next_bin = 0
    for pattern, n_bins in iter_packing_patterns(counts.tolist(), capacity):
        offset = 0
        for length, count in pattern.items():
            rows = by_length[
                cursors[length] : cursors[length] + count * n_bins
            ].reshape(n_bins, count)
            bins[rows] = next_bin + np.arange(n_bins)[:, None]
            offsets[rows] = offset + length * np.arange(count)
            cursors[length] += count * n_bins
            offset += length * count
        next_bin += n_bins
    return bins, offsets


def iter_packing_patterns(
    counts: list[int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (item counts by length) and its number of bins, consuming ``counts`` in place.

    Each bin gets the longest remaining item plus the items that minimize its slack. A pattern stays
    optimal until its items run out, so the running time depends more on the capacity than on the item count.
    """
    lengths = [length for length, count in enumerate(counts) if count]
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        pattern = Counter([longest]) + best_subset_sum(
            counts, lengths, capacity - longest
        )
        counts[longest] += 1
        n_bins = min(counts[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            counts[length] -= count * n_bins
            if not counts[length]:
                lengths.remove(length)
        yield pattern, n_bins


def best_subset_sum(counts: list[int], lengths: list[int], capacity: int) -> Counter:
    """Return the subset with the largest sum within ``capacity``, as counts by length.

    ``lengths`` must be sorted ascending. Bit n of ``reachable`` is set if the items considered so far can leave
    a slack of n. Long items are considered first, which saves the short ones to fill gaps in later bins.
    """
    reachable, history = 1 << capacity, []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        history.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= reachable >> length
        if reachable & 1:
            break

    slack = (reachable & -reachable).bit_length() - 1
    subset = Counter()
    for length, prev_reachable in reversed(history):
        if slack == capacity:
            break
        while not prev_reachable >> slack & 1:
            slack += length
            subset[length] += 1
    return subset
