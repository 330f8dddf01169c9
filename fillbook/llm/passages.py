"""Per-task steps of repeated passage detection: computing signatures, merging intervals and verifying candidates.

Positions are byte offsets into a document's UTF-8 text. A ``SIGNATURE_SCHEMA`` row assigns one key to all
passages that start in [start, stop); the last of those passages ends at ``end``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fillbook.llm.arrays import (
    find,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_bounds,
    run_starts,
)
from fillbook.llm.batches import Columns, to_numpy_columns
from fillbook.llm.compact_windows import build_compact_windows
from fillbook.llm.resemblance import PassageMatcher
from fillbook.llm.spans import RangeClusters, to_global_positions, merge_ranges
from fillbook.llm.words import Words

SIGNATURE_SCHEMA = "key BIGINT, doc_id BIGINT, start INT, stop INT, end INT"
REQUEST_SCHEMA = "doc_id BIGINT, start INT, end INT, masked BOOLEAN, key BIGINT, holder BIGINT, held_start INT, held_end INT"
VERIFICATION_SCHEMA = (
    "doc_id BIGINT, checksum BIGINT, start INT, end INT, key BIGINT, text BINARY"
)
REPEATED_SPAN_SCHEMA = "doc_id BIGINT, start INT, end INT"
EXCERPT_ORDER = ("holder", "checksum", "start", "held_start", "masked", "key")
TILE_KEYS = ("key", "low", "high")


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match criteria and MinHash settings for repeated passage detection.

    A passage is a run of ``words`` words. Two passages match if they are identical, or if they have the same
    first and last words and reach the Jaccard ``similarity`` over shingles of ``shingle_words`` words. Requiring
    equal boundary words keeps a removed span from extending into the unrelated text around a duplicate. Two
    passages are compared if at least ``votes`` of their min-hashes agree across ``hashes`` hash functions.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words < self.words
            and 0 < self.similarity <= 1
            and 0 < self.votes <= self.hashes
        ):
            raise ValueError(
                "need shingles shorter than passages, a similarity in (0, 1], and 1 to `hashes` votes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    def sign_windows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each document's compact windows for every hash function, as ``SIGNATURE_SCHEMA`` columns."""
        words, (doc_ids,) = Words(batch["text"]), to_numpy_columns(batch, "doc_id")
        shingle_starts = words.runs(self.shingle_words)
        shingles = words.run_hashes(shingle_starts, self.shingle_words)
        bounds = np.searchsorted(shingle_starts, words.bounds)
        windows = [
            build_compact_windows(
                splitmix64(shingles + np.uint64(seed)), bounds, self.width
            )
            for seed in range(self.hashes)
        ]
        keys, first, last = map(np.concatenate, zip(*windows))
        return self._signed(
            words, doc_ids, keys, shingle_starts[first], shingle_starts[last]
        )

    def join_intervals(self, batch: pa.RecordBatch) -> Columns:
        """Merge windows that have a source into ``REQUEST_SCHEMA`` verification requests for each [start, end).

        A request fetches bytes [held_start, held_end) of document ``holder``: either the document's own
        text or the corresponding text of an earlier document. A ``masked`` request fetches no text. It flags
        a window with enough min-hashes first seen elsewhere to match a later document with the same ``key``.
        """
        doc_ids, start, stop, end, keys = to_numpy_columns(
            batch, "doc_id", "start", "stop", "end", "key"
        )
        source_ids, source_start, source_end = to_numpy_columns(
            batch, "source_id", "source_start", "source_end"
        )
        doc_idx = parent_indices(np.diff(run_bounds(doc_ids)))
        pair_idx = parent_indices(np.diff(run_bounds(doc_ids, source_ids)))

        # Count votes across all sources, since a source may share min-hashes attributed to other documents.
        candidates = np.flatnonzero(
            _IntervalSweep(doc_idx, start, stop, self.votes).overlapping()
        )
        rows = candidates[source_ids[candidates] != doc_ids[candidates]]
        matches = RangeClusters(
            RangeClusters(pair_idx[rows], start[rows], end[rows]).labels,
            source_start[rows],
            source_end[rows],
        )
        match_ranges = [
            rows[matches.firsts],
            matches.least(start[rows]),
            matches.greatest(end[rows]),
        ]
        source_ranges = [
            source_ids[match_ranges[0]],
            matches.least(source_start[rows]),
            matches.greatest(source_end[rows]),
        ]

        masked_ranges = [candidates, start[candidates], end[candidates]]
        rows, starts, ends = np.hstack([match_ranges, masked_ranges])
        regions = RangeClusters(doc_idx[rows], starts, ends)
        doc_ranges = [
            rows[regions.firsts],
            regions.least(starts),
            regions.greatest(ends),
        ]

        request_specs = (
            (match_ranges, False, source_ranges),
            (
                masked_ranges,
                True,
                [doc_ids[masked_ranges[0]], masked_ranges[1], masked_ranges[1]],
            ),
            (doc_ranges, False, [doc_ids[doc_ranges[0]], *doc_ranges[1:]]),
        )
        requests = [
            [
                doc_ids[rows],
                *span,
                np.full(len(rows), is_masked),
                keys[rows] * is_masked,
                *fetch_range,
            ]
            for (rows, *span), is_masked, fetch_range in request_specs
        ]
        return [np.concatenate(column) for column in zip(*requests)]

    def verify(self, batch: pa.RecordBatch) -> Columns:
        """Compare fetched excerpts, which must be sorted by doc_id and then by ``EXCERPT_ORDER``.

        Returns ``VERIFICATION_SCHEMA`` columns with two kinds of rows: repeated spans, without text, and
        masked windows that still contain a passage with no exact match, with their key and text.
        """
        batch = _deduplicate_excerpts(batch)
        doc_ids, checksums, offsets, masked, keys = to_numpy_columns(
            batch, "doc_id", "checksum", "held_start", "masked", "key"
        )
        words = Words(batch["text"])
        passages, requests = self._passages_of_requests(batch, words)
        queries = passages[~masked[requests]]
        sources = requests[~masked[requests]]

        is_exact = np.zeros(len(words.hashes), bool)
        is_exact[
            queries[_NGramIndex(words, self.words).first_in(sources, queries) >= 0]
        ] = True
        queries, sources = queries[~is_exact[queries]], sources[~is_exact[queries]]
        is_repeated = is_exact.copy()
        is_repeated[self._resemblance(words).in_sources(queries, sources)] = True
        spans = self._cover(words, np.flatnonzero(is_repeated))

        windows = np.unique(requests[masked[requests] & ~is_exact[passages]])
        first = passages[np.searchsorted(requests, windows)]
        last = passages[np.searchsorted(requests, windows, "right") - 1]
        unresolved = (
            words.texts[first],
            words.starts(first),
            words.ends(last + self.words - 1),
        )
        texts = batch["text"].to_pylist()
        excerpts = [None] * len(spans[0]) + [
            texts[row][start:end] for row, start, end in zip(*unresolved)
        ]
        rows, starts, ends = map(np.concatenate, zip(spans, unresolved))
        keys = np.append(np.zeros_like(spans[0]), keys[windows])
        return (
            doc_ids[rows],
            checksums[rows],
            offsets[rows] + starts,
            offsets[rows] + ends,
            keys,
            excerpts,
        )

    def compare_holders(self, batch: pa.RecordBatch) -> Columns:
        """Return spans that repeat an earlier document in the same tile, as ``REPEATED_SPAN_SCHEMA`` columns.

        Input windows must be sorted by ``TILE_KEYS`` and doc_id.
        """
        words, (doc_ids, offsets) = Words(batch["text"]), to_numpy_columns(
            batch, "doc_id", "start"
        )
        tiles = parent_indices(
            np.diff(run_bounds(*to_numpy_columns(batch, *TILE_KEYS)))
        )
        queries = words.runs(self.words)
        rows, starts, ends = self._cover(
            words, self._resemblance(words).in_earlier(queries, tiles, doc_ids)
        )
        return doc_ids[rows], offsets[rows] + starts, offsets[rows] + ends

    def _signed(
        self,
        words: Words,
        doc_ids: np.ndarray,
        keys: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        offsets = (
            words.starts(first),
            words.starts(last + 1),
            words.ends(last + self.words - 1),
        )
        return np.stack([keys.view(np.int64), doc_ids[words.texts[first]], *offsets])

    def _passages_of_requests(
        self, batch: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each passage's first word index with the row of every source or masked request that covers it."""
        doc_ids, holder_ids, masked = to_numpy_columns(
            batch, "doc_id", "holder", "masked"
        )
        start, end, offsets = to_numpy_columns(batch, "start", "end", "held_start")
        doc_idx = parent_indices(np.diff(run_bounds(doc_ids)))
        is_own_text = (holder_ids == doc_ids) & ~masked
        requests = np.flatnonzero(~is_own_text)
        passage_starts = words.runs(self.words)
        doc_passages = passage_starts[is_own_text[words.texts[passage_starts]]]
        base = to_global_positions(doc_idx, offsets)[words.texts[doc_passages]]
        low = np.searchsorted(
            base + words.starts(doc_passages),
            to_global_positions(doc_idx, start)[requests],
        )
        high = np.searchsorted(
            base + words.ends(doc_passages + self.words - 1),
            to_global_positions(doc_idx, end)[requests],
            "right",
        )
        counts = np.maximum(high - low, 0)
        return doc_passages[concat_ranges(low, counts)], np.repeat(requests, counts)

    def _resemblance(self, words: Words) -> PassageMatcher:
        return PassageMatcher(words, self.words, self.shingle_words, self.similarity)

    def _cover(
        self, words: Words, passage_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows and merged byte ranges covered by the given passages."""
        rows, first, stop = merge_ranges(
            words.texts[passage_starts], passage_starts, passage_starts + self.words
        )
        return rows, words.starts(first), words.ends(stop - 1)


class _NGramIndex:
    """Hashes of all ``size``-word n-grams by start position, with an index of their first occurrence in each text."""

    def __init__(self, words: Words, size: int):
        starts = words.runs(size)
        self.hashes = np.zeros(len(words.hashes), np.uint64)
        self.hashes[starts] = words.run_hashes(starts, size)
        self._keys, first_idx = np.unique(
            self.hashes[starts] + words.texts[starts].astype(np.uint64),
            return_index=True,
        )
        self._firsts = np.append(starts[first_idx], -1)

    def first_in(self, texts: np.ndarray, ngram_starts: np.ndarray) -> np.ndarray:
        """Return the word index of each n-gram's first occurrence in the corresponding text, or -1 if absent."""
        return self._firsts[
            find(self._keys, self.hashes[ngram_starts] + texts.astype(np.uint64))
        ]


class _IntervalSweep:
    """Sweep-line search for regions covered by at least ``min_depth`` intervals of the same group.

    Each region is identified by its ``opening`` and ``closing`` interval.
    """

    def __init__(
        self, groups: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_depth: int
    ):
        self._starts = to_global_positions(groups, starts)
        self._stops = to_global_positions(groups, stops)
        events = np.argsort(np.append(self._stops, self._starts), kind="stable")
        is_start = events >= len(starts)
        depth = np.cumsum(np.where(is_start, 1, -1))
        self.opening = events[is_start & (depth == min_depth)] - len(starts)
        self.closing = events[~is_start & (depth == min_depth - 1)]

    def overlapping(self) -> np.ndarray:
        """Return a mask of the intervals that overlap at least one region."""
        num_started = np.searchsorted(self._starts[self.opening], self._stops)
        return num_started > np.searchsorted(
            self._stops[self.closing], self._starts, "right"
        )


def _deduplicate_excerpts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one excerpt per request, choosing the lowest text checksum when duplicate ids produce several."""
    doc_ids, holder_ids, checksums, *request_keys = to_numpy_columns(
        batch, "doc_id", *EXCERPT_ORDER
    )
    pair_bounds = run_bounds(doc_ids, holder_ids)
    distinct_rows = run_starts(doc_ids, holder_ids, checksums, *request_keys)
    return batch.take(
        distinct_rows[
            (checksums == np.repeat(checksums[pair_bounds[:-1]], np.diff(pair_bounds)))[
                distinct_rows
            ]
        ]
    )
