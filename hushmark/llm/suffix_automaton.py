"""A generalised suffix automaton over the words of benchmark items (Blumer et al., JACM 1987), stored in flat arrays.

States, words and items are encoded as integers. A built automaton uses about 60 bytes per word, plus its vocabulary.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

ROOT = 0
_NO_WORD, _NO_WINDOW = -1, 2**31 - 1


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item, and maps matching windows to their items.

    The transitions of state ``s`` are stored from ``first_moves[s]`` to ``first_moves[s + 1]``, sorted by word id. A
    state's windows and a window's items use the same offset layout. Along a state's suffix link chain, ``shortest`` is
    the minimum window size and ``nearest`` is the first state that has a window.
    """

    vocabulary: dict[bytes, int]
    item_ids: list[Hashable]
    links: array
    depths: array
    shortest: array
    nearest: array
    first_moves: array
    move_words: array
    move_targets: array
    first_windows: array
    window_sizes: array
    first_items: array
    window_items: array

    def scan(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set, int]:
        """Return the word ranges of matching windows, their item ids, and the longest match length with any item."""
        transition_offsets = self.first_moves
        transition_words = self.move_words
        transition_targets = self.move_targets
        links = self.links
        depths = self.depths
        min_window_sizes = self.shortest
        ranges = []
        matched_windows = set()
        state = ROOT
        length = 0
        max_length = 0
        for end, word in enumerate(map(self.vocabulary.get, words), 1):
            if word is None:
                state = length = 0
                continue
            while state:
                stop = transition_offsets[state + 1]
                transition = bisect_left(
                    transition_words, word, transition_offsets[state], stop
                )
                if transition < stop and transition_words[transition] == word:
                    break
                state = links[state]
                length = depths[state]
            else:
                # The root is stored first and has a transition for every word, so the word id is the index.
                transition = word
            state = transition_targets[transition]
            length = length + 1
            if length > max_length:
                max_length = length
            if length >= min_window_sizes[state]:
                current_windows = list(self._windows_ending(state, length))
                ranges.append(
                    (
                        end - max(map(self.window_sizes.__getitem__, current_windows)),
                        end,
                    )
                )
                matched_windows.update(current_windows)
        items = (
            self.window_items[self.first_items[window] : self.first_items[window + 1]]
            for window in matched_windows
        )
        return (
            ranges,
            set(map(self.item_ids.__getitem__, chain.from_iterable(items))),
            max_length,
        )

    def _windows_ending(self, state: int, length: int) -> Iterator[int]:
        while state := self.nearest[state]:
            windows = range(self.first_windows[state], self.first_windows[state + 1])
            yield from (
                window for window in windows if self.window_sizes[window] <= length
            )
            state = self.links[state]


class AutomatonBuilder:
    """Builds an automaton incrementally. Most states have one transition, so only extra transitions use a dict."""

    def __init__(self) -> None:
        self._vocabulary: dict[bytes, int] = {}
        self._items: list[tuple[Hashable, array, int]] = []
        self._links, self._depths, self._words, self._targets = (
            array("i") for _ in range(4)
        )
        self._further: dict[int, dict[int, int]] = {}
        self._add_state(ROOT, 0)
        self.n_words = 0

    def add(self, item_id: Hashable, words: Sequence[bytes], window_size: int) -> None:
        """Add an item, indexing each sequence of ``window_size`` consecutive words as a window."""
        word_ids = array(
            "i",
            [
                self._vocabulary.setdefault(word, len(self._vocabulary))
                for word in words
            ],
        )
        self._items.append((item_id, word_ids, window_size))
        self.n_words += len(word_ids)
        state = ROOT
        for word in word_ids:
            state = self._extend(state, word)

    def build(self) -> SuffixAutomaton:
        """Build the automaton from the items added so far."""
        links = np.array(self._links)
        states = np.arange(len(self._links) + 1, dtype=np.int32)
        extra_transitions = (
            (state, *transition)
            for state, transitions in self._further.items()
            for transition in transitions.items()
        )
        transitions = np.vstack(
            [
                np.column_stack([states[:-1], self._words, self._targets]),
                _to_triple_array(extra_transitions),
            ]
        )
        sources, words, targets = _to_sorted_columns(
            transitions[transitions[:, 1] != _NO_WORD]
        )

        window_states, sizes, items = _to_sorted_columns(
            _to_triple_array(self._windows())
        )
        item_offsets = np.flatnonzero(
            np.diff(window_states, prepend=-1) | np.diff(sizes, prepend=-1)
        )
        min_window_sizes = np.full(len(links), _NO_WINDOW)
        np.minimum.at(min_window_sizes, window_states, sizes)
        output_links = np.where(min_window_sizes < _NO_WINDOW, states[:-1], links)
        ancestors = links
        while ancestors.any():
            min_window_sizes = np.minimum(min_window_sizes, min_window_sizes[ancestors])
            output_links = output_links[output_links]
            ancestors = ancestors[ancestors]

        tables = (
            links,
            self._depths,
            min_window_sizes,
            output_links,
            np.searchsorted(sources, states),
            words,
            targets,
        )
        tables += (
            np.searchsorted(window_states[item_offsets], states),
            sizes[item_offsets],
        )
        tables += np.append(item_offsets, len(items)), items
        flat_tables = (
            array("i", np.asarray(table, np.int32).tobytes()) for table in tables
        )
        return SuffixAutomaton(
            self._vocabulary, [item_id for item_id, _, _ in self._items], *flat_tables
        )

    def _windows(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(state, size, item)`` for each window."""
        for item, (_, words, size) in enumerate(self._items):
            state = ROOT
            for n_read, word in enumerate(words, 1):
                state = self._move(state, word)
                if n_read >= size:
                    while self._depths[self._links[state]] >= size:
                        state = self._links[state]
                    yield state, size, item

    def _extend(self, state: int, word: int) -> int:
        if self._move(state, word):
            return self._exact_target(state, word)
        new_state = self._add_state(ROOT, self._depths[state] + 1)
        while not self._move(state, word):
            self._set_move(state, word, new_state)
            if state == ROOT:
                return new_state
            state = self._links[state]
        self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a deeper one if needed."""
        target = self._move(state, word)
        if self._depths[target] == self._depths[state] + 1:
            return target
        clone = self._add_state(self._links[target], self._depths[state] + 1)
        self._links[target] = clone
        self._words[clone], self._targets[clone] = (
            self._words[target],
            self._targets[target],
        )
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        while self._move(state, word) == target:
            self._set_move(state, word, clone)
            state = self._links[state]
        return clone

    def _move(self, state: int, word: int) -> int:
        """Return the target of the transition on ``word``, or the root if there is no such transition."""
        if self._words[state] == word:
            return self._targets[state]
        return self._further[state].get(word, ROOT) if state in self._further else ROOT

    def _set_move(self, state: int, word: int, target: int) -> None:
        if self._words[state] in (word, _NO_WORD):
            self._words[state], self._targets[state] = word, target
        else:
            self._further.setdefault(state, {})[word] = target

    def _add_state(self, link: int, depth: int) -> int:
        self._links.append(link)
        self._depths.append(depth)
        self._words.append(_NO_WORD)
        self._targets.append(ROOT)
        return len(self._links) - 1


def _to_triple_array(rows: Iterable[tuple[int, int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.int32).reshape(-1, 3)


def _to_sorted_columns(triples: np.ndarray) -> np.ndarray:
    return triples[np.lexsort(triples.T[::-1])].T
