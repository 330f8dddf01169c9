"""Utilities for merging and removing text spans, represented as half-open UTF-8 byte ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.arrays import counts_to_bounds, list_array

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def to_global_positions(groups: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each group id and position into one int64, so that different groups occupy disjoint ranges."""
    return (groups.astype(np.int64) << 32) + positions


class RangeClusters:
    """Clusters of ranges in the same group that overlap or are adjacent, directly or transitively.

    Clusters are numbered by group, then by position. ``firsts`` holds the index of each cluster's first range.
    """

    def __init__(self, groups: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        starts = to_global_positions(groups, starts)
        ends = to_global_positions(groups, ends)
        self._order = np.argsort(starts, kind="stable")
        is_cluster_start = np.ones(len(starts), bool)
        is_cluster_start[1:] = (
            starts[self._order][1:] > np.maximum.accumulate(ends[self._order])[:-1]
        )
        self._openings = np.flatnonzero(is_cluster_start)
        self.firsts = self._order[self._openings]
        self.labels = np.empty(len(starts), np.int64)
        self.labels[self._order] = np.cumsum(is_cluster_start) - 1

    def least(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum per cluster, given one value per range."""
        return np.minimum.reduceat(values[self._order], self._openings)

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum per cluster, given one value per range."""
        return np.maximum.reduceat(values[self._order], self._openings)


def merge_ranges(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each group, returning sorted (groups, starts, ends)."""
    clusters = RangeClusters(groups, starts, ends)
    return groups[clusters.firsts], starts[clusters.firsts], clusters.greatest(ends)


def build_span_lists(
    n_texts: int, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert sorted spans to a ``SPANS_TYPE`` column with one row per text."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(counts_to_bounds(np.bincount(texts, minlength=n_texts)), spans)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from ``text``. The text is unchanged if ``spans`` is null or empty."""
    segment_starts = F.concat(F.array(F.lit(0)), spans["end"])
    segment_ends = F.concat(spans["start"], F.array(F.octet_length(text)))

    def concat_segments(data: Column) -> Column:
        segments = F.zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    # Wrap the text in a one-element array so it is cast to binary once rather than once per span.
    return F.when(
        F.size(spans) > 0, F.transform(F.array(text.cast("binary")), concat_segments)[0]
    ).otherwise(text)


def remove_document_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Remove spans from ``text``, update ``n_chars`` if present, and drop documents left blank by the removal."""
    has_spans = F.coalesce(F.size(spans) > 0, F.lit(False))
    docs = docs.withColumn("text", remove_spans(F.col("text"), spans)).filter(
        ~has_spans | F.col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
    )
