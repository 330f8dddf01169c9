"""Exact Jaccard similarity search between passages and runs of words in other texts of the same group."""

from collections.abc import Callable
from math import ceil, floor
from typing import NamedTuple

import numpy as np

from fillbook.llm.arrays import (
    KeyIndex,
    counts_to_bounds,
    chunks,
    find,
    splitmix64,
    concat_ranges,
    run_bounds,
    run_starts,
    union_ranges,
)
from fillbook.llm.prefixes import (
    ROUNDING_TOLERANCE,
    Prefixes,
    max_similar_set_size,
    rank_shingles_by_rarity,
)
from fillbook.llm.spans import to_global_positions
from fillbook.llm.words import Words

_PAIR_BATCH_SIZE = 8192
_INDEX_BATCH_SIZE = 8192
# Most passages match one of their first candidates, so blocks up to this size are scanned without an index.
_PLAIN_STRETCH = 2

# Filters (passage index, run index) pairs to those that meet the similarity threshold.
_PairVerifier = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class _CandidateRuns(NamedTuple):
    """Candidate runs sorted by ``places``, a composite key of boundary-word code and minimum shingle set size."""

    places: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    ranks: np.ndarray


class _QueryPassages(NamedTuple):
    """Query passages, each with its boundary-word code and the range [low, high) of candidate runs left to check."""

    firsts: np.ndarray
    ranks: np.ndarray
    codes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class PassageMatcher:
    """Matches passages of ``size`` words against runs of any length that can reach the ``similarity`` threshold.

    Only pairs with the same first and last words are compared. Each match is then extended in both directions
    while the two texts agree. Passages and runs are identified by the index of their first word.
    """

    def __init__(self, words: Words, size: int, shingle_words: int, similarity: float):
        self._words = words
        self._similarity = similarity
        self._tail = shingle_words - 1
        self._width = size - self._tail
        self._shortest = ceil(self._width * similarity - ROUNDING_TOLERANCE)
        self._longest = floor(self._width / similarity + ROUNDING_TOLERANCE)
        self._tokens = words.runs(shingle_words)
        self._shingles = np.zeros(len(words.hashes), np.uint64)
        self._shingles[self._tokens] = words.run_hashes(self._tokens, shingle_words)

    def in_sources(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Match each query passage against its text in ``sources`` and return the passages covered by matches."""
        texts = self._words.texts
        shingle_starts = self._tokens[np.isin(texts[self._tokens], sources)]
        source_keys, source_idx = np.unique(
            self._shingles[shingle_starts] + texts[shingle_starts].astype(np.uint64),
            return_index=True,
        )
        num_missing = np.zeros(len(queries), np.int64)
        for start in range(0, len(queries), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            query_positions = to_global_positions(sources[batch], queries[batch])
            positions = _covered_positions(np.unique(query_positions), self._width)
            keys = self._shingles[positions & 0xFFFFFFFF] + (positions >> 32).astype(
                np.uint64
            )
            keys, first_idx = np.unique(keys, return_index=True)
            cum_missing = _cumulative_count(
                first_idx[find(source_keys, keys) < 0], len(positions)
            )
            offsets = np.searchsorted(positions, query_positions)
            num_missing[batch] = (
                cum_missing[offsets + self._width] - cum_missing[offsets]
            )
        rows = np.arange(len(self._words.counts))
        return self._search(
            queries,
            sources,
            num_missing,
            shingle_starts[source_idx],
            rows,
            ~np.isin(rows, sources),
        )

    def in_earlier(
        self, queries: np.ndarray, groups: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return the passages covered by matches with lower-ranked texts in the same group.

        Texts must be sorted by group and rank.
        """
        texts = self._words.texts
        keys = self._shingles[self._tokens] + groups[texts[self._tokens]].astype(
            np.uint64
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        shingle_starts = self._tokens[order]
        text_idx = texts[shingle_starts]
        starts = run_starts(keys)
        is_earliest = ranks[text_idx] == np.repeat(
            ranks[text_idx[starts]], np.diff(starts, append=len(keys))
        )
        first_idx = run_starts(keys, text_idx)
        cum_missing = _cumulative_count(
            shingle_starts[first_idx[is_earliest[first_idx]]], len(texts)
        )
        num_missing = cum_missing[queries + self._width] - cum_missing[queries]
        return self._search(
            queries,
            groups[texts[queries]],
            num_missing,
            shingle_starts[first_idx],
            groups,
            ranks,
        )

    def _search(
        self,
        queries: np.ndarray,
        query_groups: np.ndarray,
        num_missing: np.ndarray,
        first_occurrences: np.ndarray,
        groups: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Compare each passage with lower-ranked runs in its ``query_groups`` entry until one matches or none remain.

        ``num_missing`` is a lower bound on how many of the passage's distinct shingles those runs lack.
        ``first_occurrences`` holds the position where each shingle first appears in its text.
        """
        texts = self._words.texts
        eligible = np.flatnonzero(self._width - num_missing >= self._shortest)
        if not len(eligible):
            return queries[eligible]
        queries = queries[eligible]
        query_groups = query_groups[eligible]
        num_missing = num_missing[eligible]
        start_keys = self._heads(queries, query_groups)
        boundary_keys, codes = np.unique(
            self._ends(start_keys, queries, self._width), return_inverse=True
        )
        run_codes, starts, widths = self._distinct_runs(
            KeyIndex(start_keys), KeyIndex(boundary_keys), groups
        )

        # Length filter: the union contains a run's shingles plus the missing ones, which caps the size of a similar run.
        cum_distinct = _cumulative_count(first_occurrences, len(texts))
        sort_keys = to_global_positions(
            run_codes, cum_distinct[starts + widths] - cum_distinct[starts]
        )
        order = np.lexsort((starts, sort_keys))
        sort_keys = sort_keys[order]
        starts = starts[order]
        widths = widths[order]
        low = np.searchsorted(sort_keys, to_global_positions(codes, 0))
        high = np.searchsorted(
            sort_keys,
            to_global_positions(
                codes, max_similar_set_size(self._width, num_missing, self._similarity)
            ),
            "right",
        )

        runs = _CandidateRuns(sort_keys, starts, widths, ranks[texts[starts]])
        match = self._matches(
            _QueryPassages(queries, ranks[texts[queries]], codes, low, high), runs
        )
        queries = queries[match >= 0]
        match = match[match >= 0]
        return self._extended(
            queries, starts[match], starts[match] + widths[match] + self._tail - 1
        )

    def _matches(self, queries: _QueryPassages, runs: _CandidateRuns) -> np.ndarray:
        """Return the index of the matching run for each passage, or -1 if there is none.

        Candidates are scanned in blocks that double in size. The result is the last similar run in the first
        block that contains one.
        """

        def verify_pairs(
            query_idx: np.ndarray, run_idx: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            is_earlier = runs.ranks[run_idx] < queries.ranks[query_idx]
            return self._alike(
                queries, query_idx[is_earlier], runs, run_idx[is_earlier]
            )

        match = np.full(len(queries.firsts), -1)
        low = queries.low.copy()
        step = 1
        while (
            len(pending := np.flatnonzero((match < 0) & (low < queries.high)))
            and step <= _PLAIN_STRETCH
        ):
            stops = np.minimum(queries.high[pending], low[pending] + step)
            _update_last_match(
                match,
                pending,
                np.arange(len(runs.firsts)),
                low[pending],
                stops,
                verify_pairs,
            )
            low[pending], step = stops, 2 * step
        if not len(pending):
            return match

        queries, pending = (
            queries._replace(low=low),
            pending[np.argsort(queries.codes[pending])],
        )
        candidates = union_ranges(low[pending], queries.high[pending])
        starts = np.append(queries.firsts[pending], runs.firsts[candidates])
        shingle_ranks = rank_shingles_by_rarity(
            self._shingles,
            starts,
            np.append(np.full(len(pending), self._width), runs.widths[candidates]),
        )
        bounds = run_bounds(queries.codes[pending])
        for batch in chunks(np.diff(bounds), _INDEX_BATCH_SIZE):
            batch_idx = pending[bounds[batch.start] : bounds[batch.stop]]
            match[batch_idx] = self._matches_by_prefix(
                _QueryPassages(*(column[batch_idx] for column in queries)),
                runs,
                shingle_ranks,
                step,
            )
        return match

    def _matches_by_prefix(
        self,
        queries: _QueryPassages,
        runs: _CandidateRuns,
        shingle_ranks: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Resume the scan at block size ``step``, checking only runs that share a prefix shingle with the passage.

        Boundary words are not selective for near-duplicates or table rows, which would need an all-pairs comparison.
        """
        candidates = union_ranges(queries.low, queries.high)
        query_prefixes = Prefixes(
            shingle_ranks,
            queries.firsts,
            np.full(len(queries.firsts), self._width),
            self._similarity,
        )
        run_prefixes = Prefixes(
            shingle_ranks,
            runs.firsts[candidates],
            runs.widths[candidates],
            self._similarity,
        )
        run_to_candidate = _cumulative_count(candidates - candidates[0], 0)

        def verify_pairs(
            query_idx: np.ndarray, run_idx: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            is_earlier = runs.ranks[run_idx] < queries.ranks[query_idx]
            query_idx = query_idx[is_earlier]
            run_idx = run_idx[is_earlier]
            may_match = query_prefixes.may_resemble(
                query_idx, run_prefixes, run_to_candidate[run_idx - candidates[0]]
            )
            pairs = np.sort(
                to_global_positions(query_idx[may_match], run_idx[may_match])
            )
            pairs = pairs[run_starts(pairs)]
            return self._alike(queries, pairs >> 32, runs, pairs & 0xFFFFFFFF)

        min_query_sizes = np.full(queries.codes.max() + 1, self._width)
        np.minimum.at(min_query_sizes, queries.codes, query_prefixes.sizes)
        is_eligible = (
            run_prefixes.largest
            >= min_query_sizes[runs.places[candidates] >> 32][run_prefixes.runs]
        )
        inverted_index = np.sort(
            to_global_positions(
                run_prefixes.shingles[is_eligible],
                candidates[run_prefixes.runs[is_eligible]],
            )
        )

        query_idx, postings = query_prefixes.runs, inverted_index & 0xFFFFFFFF
        high = np.searchsorted(
            runs.places,
            to_global_positions(queries.codes[query_idx], query_prefixes.largest),
            "right",
        )
        cursors = to_global_positions(query_prefixes.shingles, queries.low[query_idx])
        starts = np.searchsorted(inverted_index, cursors)
        ends = np.searchsorted(
            inverted_index,
            to_global_positions(
                query_prefixes.shingles, np.minimum(high, queries.high[query_idx])
            ),
        )
        match = np.full(len(queries.firsts), -1)
        while (pending := (starts < ends) & (match[query_idx] < 0)).any():
            query_idx, cursors, starts, ends = (
                query_idx[pending],
                cursors[pending] + step,
                starts[pending],
                ends[pending],
            )
            stops = np.minimum(np.searchsorted(inverted_index, cursors), ends)
            _update_last_match(match, query_idx, postings, starts, stops, verify_pairs)
            starts, step = stops, 2 * step
        return match

    def _alike(
        self,
        queries: _QueryPassages,
        query_idx: np.ndarray,
        runs: _CandidateRuns,
        run_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_similar = self._similar(
            queries.firsts[query_idx], runs.firsts[run_idx], runs.widths[run_idx]
        )
        return query_idx[is_similar], run_idx[is_similar]

    def _extended(
        self, matched: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
    ) -> np.ndarray:
        """Extend matches with the runs [first_word, last_word] over equal words and return all covered passages."""
        hashes = self._words.hashes
        texts = np.append(self._words.texts, -1)
        is_covered = np.zeros(len(hashes), bool)
        is_covered[matched] = True
        size = self._width + self._tail
        for step, edge_offset, run_pos in (
            (-1, 0, first_words),
            (1, size - 1, last_words),
        ):
            query_pos = matched + edge_offset
            # Stop after one passage length; a longer run of equal words is an exact duplicate on its own.
            for _ in range(size):
                in_bounds = (texts[query_pos + step] == texts[query_pos]) & (
                    texts[run_pos + step] == texts[run_pos]
                )
                query_pos = query_pos[in_bounds] + step
                run_pos = run_pos[in_bounds] + step
                is_equal = hashes[query_pos] == hashes[run_pos]
                query_pos = query_pos[is_equal]
                run_pos = run_pos[is_equal]
                is_covered[query_pos - edge_offset] = True
        return np.flatnonzero(is_covered)

    def _distinct_runs(
        self, start_keys: KeyIndex, boundary_keys: KeyIndex, groups: np.ndarray
    ) -> np.ndarray:
        """Return stacked codes, starts and widths of runs with matching boundary words.

        Runs are deduplicated within each group, keeping the first occurrence.
        """
        keys = self._heads(self._tokens, groups[self._words.texts[self._tokens]])
        start_hits, _ = start_keys.hits(keys)
        shingle_starts = self._tokens[start_hits]
        keys = keys[start_hits]
        max_widths = (
            self._words.bounds[self._words.texts[shingle_starts] + 1]
            - shingle_starts
            - self._tail
        )
        prefix_sums = np.cumulative_sum(self._shingles, include_initial=True)
        runs = []
        for width in range(self._shortest, self._longest + 1):
            starts = shingle_starts[max_widths >= width]
            hits, codes = boundary_keys.hits(
                self._ends(keys[max_widths >= width], starts, width)
            )
            starts = starts[hits]
            _, unique_idx = np.unique(
                prefix_sums[starts + width]
                - prefix_sums[starts]
                + codes.astype(np.uint64),
                return_index=True,
            )
            runs.append(
                np.stack(
                    [
                        codes[unique_idx],
                        starts[unique_idx],
                        np.full(len(unique_idx), width),
                    ]
                )
            )
        return np.hstack(runs)

    def _heads(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return splitmix64(self._words.hashes[starts] + groups.astype(np.uint64))

    def _ends(
        self, start_keys: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        return start_keys + self._words.hashes[starts + width - 1 + self._tail]

    def _similar(
        self, queries: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        query_shingles = self._shingles[queries[:, None] + np.arange(self._width)]
        run_shingles = self._shingles[
            starts[:, None] + np.minimum(np.arange(self._longest), widths[:, None] - 1)
        ]
        union_size = _count_distinct_per_row(np.hstack([query_shingles, run_shingles]))
        return (
            _count_distinct_per_row(query_shingles)
            + _count_distinct_per_row(run_shingles)
            - union_size
        ) / union_size >= self._similarity


def _update_last_match(
    match: np.ndarray,
    query_idx: np.ndarray,
    candidates: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    verify_pairs: _PairVerifier,
) -> None:
    """Advance each passage's ``match`` in place to the last similar run in ``candidates[start:stop]``.

    Each slice must be sorted in ascending order.
    """
    step = 1
    while (
        pending := (starts < stops) & (candidates[stops - 1] > match[query_idx])
    ).any():
        query_idx = query_idx[pending]
        starts = starts[pending]
        stops = stops[pending]
        counts = np.minimum(stops - starts, step)
        stops = stops - counts
        step = min(2 * step, _PAIR_BATCH_SIZE)
        for batch in chunks(counts, _PAIR_BATCH_SIZE):
            run_idx = candidates[concat_ranges(stops[batch], counts[batch])]
            np.maximum.at(
                match,
                *verify_pairs(np.repeat(query_idx[batch], counts[batch]), run_idx),
            )


def _covered_positions(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions in the ranges [start, start + width). ``starts`` must be sorted."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=starts[-1] + width), width)
    )


def _cumulative_count(positions: np.ndarray, size: int) -> np.ndarray:
    """Return the number of ``positions`` that precede each index up to ``size``."""
    return counts_to_bounds(np.bincount(positions, minlength=size))


def _count_distinct_per_row(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=1)
    return 1 + np.count_nonzero(sorted_values[:, 1:] != sorted_values[:, :-1], axis=1)
