"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa

from fillbook.llm.arrays import list_sums, parent_indices
from fillbook.llm.batches import to_utf8_buffer
from fillbook.llm.words import WITHIN_LINE, Multisets, Words

# Byte classes whose share of each text is measured. All other bytes count as ASCII symbols.
_BYTE_CLASSES = {
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t",
    "line_break": b"\r\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_NAMES = [*_BYTE_CLASSES, "symbol"]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return a mapping of statistic name to per-text values. All statistics are 0 for a null or empty text."""
    data, bounds = to_utf8_buffer(texts)
    sizes = np.diff(bounds)
    bin_idx = np.repeat(np.arange(len(texts)) * len(_CLASS_NAMES), sizes)
    bin_idx += np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        bin_idx, minlength=len(texts) * len(_CLASS_NAMES)
    ).reshape(len(texts), len(_CLASS_NAMES))
    words = Words(texts)
    lines = Words(texts, WITHIN_LINE)
    vocabulary = words.shingle_sets(1)

    def mean_per_text(segments: Words, values: np.ndarray) -> np.ndarray:
        return _safe_ratio(list_sums(values, segments.bounds), segments.counts)

    return {
        "bytes": sizes,
        "words": words.counts,
        "lines": lines.counts,
        **{
            f"{name}_share": _safe_ratio(counts, sizes)
            for name, counts in zip(_CLASS_NAMES, class_counts.T)
        },
        "word_length": mean_per_text(words, words.lengths),
        "short_words": mean_per_text(words, words.lengths <= 3),
        "long_words": mean_per_text(words, words.lengths > 15),
        "line_length": mean_per_text(lines, lines.lengths),
        "short_lines": mean_per_text(lines, lines.lengths < 30),
        "finished_lines": mean_per_text(
            lines, np.isin(lines.last_bytes(), list(b'.!?"'))
        ),
        "top_word": _safe_ratio(_max_repeat_count(vocabulary), words.counts),
        "repeated_words": _duplicate_ratio(vocabulary),
        "repeated_trigrams": _duplicate_ratio(words.shingle_sets(3)),
        "repeated_lines": _duplicate_ratio(lines.shingle_sets(1)),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(multisets: Multisets) -> np.ndarray:
    total = list_sums(multisets.repeats, multisets.bounds)
    return _safe_ratio(total - np.diff(multisets.bounds), total)


def _max_repeat_count(multisets: Multisets) -> np.ndarray:
    max_counts = np.zeros(len(multisets.bounds) - 1, np.int64)
    np.maximum.at(
        max_counts, parent_indices(np.diff(multisets.bounds)), multisets.repeats
    )
    return max_counts
