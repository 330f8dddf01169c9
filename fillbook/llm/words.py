"""Vectorized tokenization of texts into hashed words, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillbook.llm.arrays import (
    counts_to_bounds,
    list_sums,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from fillbook.llm.batches import to_utf8_buffer

# An alphabet is a translation table that lowercases bytes and maps delimiters to 0. Non-ASCII bytes count as letters.
_LOWER_CASE = bytes(range(256)).lower()
NON_BLANK = bytes(byte if byte > 0x20 else 0 for byte in _LOWER_CASE)
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in _LOWER_CASE
)
WITHIN_LINE = bytes(0 if byte in b"\r\n" else byte for byte in _LOWER_CASE)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_SET_BITS = 48


class Multisets(NamedTuple):
    """The sorted distinct values of each text, concatenated, with their per-text occurrence counts."""

    values: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray


class Words:
    """The words in a batch of texts, indexed from 0 across the whole batch. A null text has no words.

    Equal words have equal 64-bit ``hashes``, ignoring ASCII case.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_BLANK):
        null_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\0"
        )
        data, self._text_bounds = to_utf8_buffer(null_terminated)
        normalized = np.frombuffer(data.translate(alphabet) + bytes(8), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(normalized != 0, prepend=False))
        self._eight_bytes = np.ndarray(len(data) + 1, "<u8", normalized, strides=(1,))
        self._starts = word_boundaries[::2]
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)
        self.texts = parent_indices(self.counts)
        self.hashes = self._hash_words()

    def starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the start byte offset of each given word within its text."""
        return self._starts[word_indices] - self._text_bounds[self.texts[word_indices]]

    def ends(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive end byte offset of each given word within its text."""
        return self.starts(word_indices) + self.lengths[word_indices]

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``size`` bytes (at most 8), and their prefixes hashed as whole words."""
        word_indices = np.flatnonzero(self.lengths > size)
        return word_indices, splitmix64(
            self._eight_bytes[self._starts[word_indices]] & _LOW_BYTE_MASKS[size]
        )

    def last_bytes(self) -> np.ndarray:
        """Return the last byte of each word."""
        return self._eight_bytes[self._starts + self.lengths - 1].astype(np.uint8)

    def runs(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def run_hashes(
        self, start_indices: np.ndarray, size: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each word n-gram, computed from prefix sums."""
        powers = np.cumprod(np.full(len(self.hashes), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return splitmix64(
            (prefix_sums[start_indices + size] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def shingle_sets(self, size: int) -> Multisets:
        """Return each text's ``size``-word shingles as 48-bit hashes. A shorter text with any words yields one shingle."""
        counts = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        hashes = self.run_hashes(
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(np.minimum(self.counts, size), counts),
        )
        key_prefixes = np.arange(len(counts) + 1, dtype=np.uint64) << _SET_BITS
        packed_keys = np.sort(
            np.repeat(key_prefixes[:-1], counts) | hashes >> (64 - _SET_BITS)
        )
        key_bounds = run_bounds(packed_keys)
        unique_keys = packed_keys[key_bounds[:-1]]
        return Multisets(
            unique_keys & ((1 << _SET_BITS) - 1),
            np.diff(key_bounds),
            np.searchsorted(unique_keys, key_prefixes),
        )

    def _hash_words(self) -> np.ndarray:
        hashes = splitmix64(
            self._eight_bytes[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = (
            self._eight_bytes[self._starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += list_sums(
            splitmix64(splitmix64(chunks) + offsets.astype(np.uint64)),
            counts_to_bounds(chunk_counts),
        )
        return hashes
