"""A generalised suffix automaton over the words of test items, flattened into arrays."""

from itertools import pairwise

import numpy as np

from fillbook.llm.arrays import (
    KeyIndex,
    counts_to_bounds,
    find,
    splitmix64,
    concat_ranges,
    run_bounds,
)
from fillbook.llm.words import Words

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram of the given items and finds their windows in other texts.

    A window is ``window`` consecutive words of an item; a shorter, non-empty item counts as a single window.
    """

    def __init__(self, items: Words, window: int):
        self._vocabulary, symbols = np.unique(items.hashes, return_inverse=True)
        builder = _AutomatonBuilder()
        prefix_states = [
            state
            for start, stop in pairwise(items.bounds)
            for state in builder.add(symbols[start:stop].tolist())
        ]
        self._length = np.array(builder.length)
        self._link = np.array(builder.link)
        self._edges, self._targets = builder.flat_edges(len(self._vocabulary))
        self._mark_windows(items, np.array(prefix_states, np.int64), window)
        self._shortest = int(items.counts[items.counts > 0].min(initial=window))
        self._neighbours = KeyIndex(_hash_bigrams(items)[items.runs(2)])
        self._lone_words = KeyIndex(
            items.hashes[np.minimum(items.counts, window)[items.texts] == 1]
        )

    def occurrences(self, words: Words) -> np.ndarray:
        """Find all window occurrences in ``words``. Returns three rows: start index, stop index and window state."""
        last_word, state, match_length = self._longest_matches(words)
        matches = [np.empty((3, 0), np.int64)]
        while len(last_word):
            state = self._nearest_window[state]
            last_word, match_length, state = (
                column[state != _ROOT] for column in (last_word, match_length, state)
            )
            size = self._window_size[state]
            matches.append(
                np.stack([last_word + 1 - size, last_word + 1, state])[
                    :, size <= match_length
                ]
            )
            state = self._link[state]
        return np.hstack(matches)

    def items_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of items containing each state's window, and the concatenated indices of those items."""
        counts = self._item_bounds[states + 1] - self._item_bounds[states]
        return counts, self._items[concat_ranges(self._item_bounds[states], counts)]

    def _mark_windows(
        self, items: Words, prefix_states: np.ndarray, window: int
    ) -> None:
        """Record the window states, their items, and the nearest window state along each state's suffix links."""
        states = np.arange(len(self._link))
        window_state = _resolve_pointers(
            np.where(self._length[self._link] >= window, self._link, states)
        )
        sizes = np.minimum(items.counts, window)[items.texts]
        ends = np.flatnonzero(concat_ranges(1, items.counts) >= sizes)
        self._window_size = np.zeros(len(states), np.int64)
        self._window_size[window_state[prefix_states[ends]]] = sizes[ends]
        self._nearest_window = _resolve_pointers(
            np.where(self._window_size > 0, states, self._link)
        )
        marked_states, self._items = np.divmod(
            np.unique(window_state[prefix_states[ends]] << 32 | items.texts[ends]),
            1 << 32,
        )
        self._item_bounds = counts_to_bounds(
            np.bincount(marked_states, minlength=len(states))
        )

    def _stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate word ranges that could contain a window. A match cannot span a bigram found in no item."""
        bigram_hits, _ = self._neighbours.hits(_hash_bigrams(words))
        bigram_hits = bigram_hits[
            words.texts[bigram_hits] == words.texts[bigram_hits + 1]
        ]
        runs = run_bounds(bigram_hits - np.arange(len(bigram_hits)))
        start = bigram_hits[runs[:-1]]
        stop = bigram_hits[runs[1:] - 1] + 2
        is_long_enough = stop - start >= self._shortest
        unigram_hits, _ = self._lone_words.hits(words.hashes)
        return np.append(start[is_long_enough], unigram_hits), np.append(
            stop[is_long_enough], unigram_hits + 1
        )

    def _longest_matches(self, words: Words) -> np.ndarray:
        """Find the longest match ending at each candidate word. Returns three rows: word index, state and length.

        The scan is vectorised over all candidate ranges. At each step, a range consumes a word or follows a suffix link.
        """
        position, stop = self._stretches(words)
        state = np.zeros_like(position)
        match_length = np.zeros_like(position)
        matches = [np.empty((3, 0), np.int64)]
        while len(position):
            symbol = find(self._vocabulary, words.hashes[position])
            edge = find(self._edges, state * len(self._vocabulary) + symbol)
            has_transition = (symbol >= 0) & (edge >= 0)
            should_advance = has_transition | (state == _ROOT)
            state = np.where(has_transition, self._targets[edge], self._link[state])
            match_length = np.where(
                has_transition, match_length + 1, self._length[state]
            )
            matches.append(np.stack([position, state, match_length])[:, has_transition])
            position = position + should_advance
            position, stop, state, match_length = np.stack(
                [position, stop, state, match_length]
            )[:, position < stop]
        return np.hstack(matches)


class _AutomatonBuilder:
    """The online construction of Blumer et al. (1985), restarted at the root for each item."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.length = [0]
        self.link = [_ROOT]

    def add(self, symbols: list[int]) -> list[int]:
        """Add an item, and return the state of each of its prefixes."""
        state = _ROOT
        return [state := self._extend(state, symbol) for symbol in symbols]

    def flat_edges(self, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted edge keys, encoded as ``state * n_symbols + symbol``, and their target states."""
        keys = np.fromiter(
            (
                state * n_symbols + symbol
                for state, edges in enumerate(self.edges)
                for symbol in edges
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for edges in self.edges for target in edges.values()), np.int64
        )
        order = np.argsort(keys)
        return keys[order], targets[order]

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.edges[last_state]:
            return self._solid_target(last_state, symbol)
        new_state = self._new_state({}, self.length[last_state] + 1, _ROOT)
        state = last_state
        while symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            if state == _ROOT:
                return new_state
            state = self.link[state]
        self.link[new_state] = self._solid_target(state, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.edges[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]), self.length[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while self.edges[state][symbol] == target:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _new_state(self, edges: dict[int, int], length: int, link: int) -> int:
        self.edges.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1


def _hash_bigrams(words: Words) -> np.ndarray:
    return splitmix64(words.hashes[:-1]) + words.hashes[1:]


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its root by pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
