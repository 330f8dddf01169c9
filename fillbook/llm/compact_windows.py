"""Compact windows (Peng, Wang and Deng, SIGMOD 2023): a compressed index of the min-hashes of a text's passages.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree. Every passage
that lies within the subtree and contains the node therefore has that token as its min-hash. Only subtrees
wide enough for a passage are needed, and a text of n tokens has about 2n / width of them.
"""

from typing import NamedTuple

import numpy as np

from fillbook.llm.arrays import run_bounds

# Ties between hashes are broken by position times this odd constant, so repetitive text yields balanced trees.
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_32_MASK = (1 << 32) - 1


class CompactWindows(NamedTuple):
    """All passages starting at token positions ``first`` through ``last`` share the min-hash ``key``."""

    key: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> CompactWindows:
    """Group the passages of ``width`` tokens by min-hash. ``bounds`` holds the token offsets of the texts.

    Every passage belongs to exactly one window. Hashes are compared by their upper 32 bits.
    """
    low, node, high = _cartesian_nodes(hashes, bounds, width)
    first = np.maximum(low, node - width + 1)
    last = np.minimum(node, high - width)
    runs = run_bounds(hashes[node], np.searchsorted(bounds, node, "right"))
    return CompactWindows(hashes[node[runs[:-1]]], first[runs[:-1]], last[runs[1:] - 1])


def _cartesian_nodes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return rows low, node and high for nodes whose subtree [low, high) has at least ``width`` tokens, in text order.

    The trees of all texts are built together top-down, one level per iteration.
    """
    tiebreakers = np.arange(len(hashes), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    ranks = np.append(hashes & ~np.uint64(_LOW_32_MASK) | tiebreakers, np.uint64(0))
    low, high = bounds[:-1], bounds[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (fits_passage := high - low >= width).any():
        low, high = low[fits_passage], high[fits_passage]
        min_ranks = np.minimum.reduceat(
            ranks[: high[-1] + 1], np.column_stack([low, high]).ravel()
        )[::2]
        node = (
            min_ranks.astype(np.uint32) * np.uint32(pow(_HASH_MULTIPLIER, -1, 1 << 32))
        ).astype(np.int64)
        levels.append(np.stack([low, node, high]))
        low = np.column_stack([low, node + 1]).ravel()
        high = np.column_stack([node, high]).ravel()
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]
