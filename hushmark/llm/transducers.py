"""Token counting with a byte-level BPE tokenizer compiled into two deterministic transducers.

The first marks the word boundaries of the tokenizer's split pattern. The second consumes a word's bytes. Its state is
the pending bytes whose tokenization depends on later input, and each transition emits the number of tokens it
finalizes. The state space is too large to enumerate, so transitions are compiled lazily and cached.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from hushmark.errors import ArtifactError
from hushmark.llm.lattice import Lattice
from hushmark.llm.merges import FixedSizeCache, MergeRules
from hushmark.llm.texts import PackedTexts, sizes_to_offsets, offsets_to_parent_indices

START_STATE = 0
# A prime, so that the chunks of a long periodic run start in every phase of its period.
CHUNK_BYTES = 31
MAX_CACHED_STATES = 2**18

# Contraction suffixes that the split pattern treats as separate words, including the apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


@lru_cache(maxsize=4)
def load_token_counter(path: str) -> TokenCounter:
    """Compile a byte-level BPE tokenizer from its ``tokenizers`` JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ArtifactError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The file encodes each printable Latin-1 byte as itself and the remaining bytes, in order, from U+0100 upwards.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    ids = {token: id_ for id_, token in enumerate(model["vocab"])}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        (ids[left], ids[right]): (rank, ids[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    rules = MergeRules(
        [[ids[character] for character in token] for token in ids], merges
    )
    lattice = Lattice(
        [token.translate(code_point_to_byte).encode("latin-1") for token in ids],
        [-1.0] * len(ids),
        rules,
    )
    return TokenCounter(
        PreTokenizerTransducer([token["content"] for token in added_tokens]),
        CountingTransducer(lattice),
    )


class PreTokenizerTransducer:
    """Implements the split pattern as a transducer whose state is the classes of the last few characters."""

    def __init__(self, special_strings: list[str]) -> None:
        self.special_strings = special_strings
        longest_first = sorted(special_strings, key=len, reverse=True)
        self.special = re.compile(
            b"|".join(re.escape(string.encode()) for string in longest_first) or b"(?!)"
        )
        self.classes = np.full(0x110000, _UNSEEN, np.uint8)

    def mark(self, texts: PackedTexts) -> tuple[PackedTexts, np.ndarray]:
        """Return the texts and a per-byte word-start mask. Special tokens are truncated to one byte to count as one token."""
        data = texts.data.tobytes()
        special_spans = [
            match.span()
            for bounds in pairwise(texts.offsets)
            for match in self.special.finditer(data, *bounds)
        ]
        boundaries = np.concatenate(
            [texts.offsets, np.array(special_spans, np.int64).ravel()]
        )
        code_points, byte_offsets = texts.code_points()
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, boundaries)] = True
        starts_word = np.zeros(len(data), bool)
        starts_word[byte_offsets] = self._word_starts(code_points, is_boundary)[:-1]
        if not special_spans:
            return texts, starts_word
        drop_indices = np.concatenate(
            [np.arange(start + 1, stop) for start, stop in special_spans]
        )
        offsets = texts.offsets - np.searchsorted(drop_indices, texts.offsets)
        return PackedTexts(np.delete(texts.data, drop_indices), offsets), np.delete(
            starts_word, drop_indices
        )

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classes(code_points)
        starts = is_boundary.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        # The last whitespace character before a word is split off, unless it is a plain space, which prefixes the word.
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        starts[last_spaces] = True
        starts[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        """Return character classes. Unseen characters are classified by ``tokenizers`` to match its Unicode version."""
        classes = self.classes.take(code_points)
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]):
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
            self.classes[code_point] = next(
                (
                    char_class
                    for char_class, probe in probes
                    if len(split(probe + chr(code_point))) == 1
                ),
                _SPACE,
            )
        return self.classes.take(code_points)


class CountingTransducer:
    """Consumes bytes and emits token counts. ``final_counts`` holds the count each state emits at the end of a word."""

    def __init__(self, lattice: Lattice) -> None:
        self.lattice = lattice
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions."""
        self.pending, self.states = [b""], {b"": START_STATE}
        self.final_counts = np.zeros(1, np.int32)
        self._transitions = FixedSizeCache(21)

    def run(
        self,
        data: np.ndarray,
        starts_word: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process ranges of ``data`` in lockstep, each from its own state, and return the exit states and token counts."""
        order = np.argsort((starts - stops).astype(np.int16), kind="stable")
        starts, sizes, states = starts[order], (stops - starts)[order], states[order]
        counts = np.zeros(len(order), np.int64)
        for step in range(sizes.max(initial=0)):
            n_active = np.count_nonzero(sizes > step)
            positions = starts[:n_active] + step
            state = states[:n_active]
            word_ended = starts_word[positions]
            counts[:n_active] += self.final_counts[state] * word_ended
            transitions = self._transitions.get(
                (state * ~word_ended << 8) | data[positions], self._compile
            )
            states[:n_active] = transitions >> 32
            counts[:n_active] += transitions & 0xFFFFFFFF
        states[order], counts[order] = states.copy(), counts.copy()
        return states, counts

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        """Compile a transition per (state, byte) key: next state in the high 32 bits, finalized token count in the low 32."""
        texts = [b"%b%c" % (self.pending[key >> 8], key & 255) for key in keys.tolist()]
        paths = self.lattice.best_paths(PackedTexts.of(texts))
        # For any continuation, the encoding has a token boundary at the end or at the start of an unfinished token.
        # It is final up to the last boundary shared by the paths to all of those positions.
        positions = np.concatenate([paths.ends, paths.unfinished])
        text_indices = np.searchsorted(paths.ends, positions)
        finalized_ends = paths.ends.copy()
        while True:
            np.minimum.at(finalized_ends, text_indices, positions)
            to_backtrack = np.flatnonzero(positions > finalized_ends[text_indices])
            if not len(to_backtrack):
                break
            positions[to_backtrack] -= self.lattice.lengths[
                paths.last_pieces[positions[to_backtrack]]
            ]

        next_states = np.array(
            [
                self._state(text[prefix_len:])
                for text, prefix_len in zip(
                    texts, (finalized_ends - paths.origins).tolist()
                )
            ]
        )
        if len(self.pending) > len(self.final_counts):
            self.final_counts = np.resize(self.final_counts, 2 * len(self.pending))
        self.final_counts[next_states] = (
            paths.scores[finalized_ends] - paths.scores[paths.ends]
        )
        return (next_states << 32) - paths.scores[finalized_ends].astype(np.int64)

    def _state(self, pending: bytes) -> int:
        state = self.states.setdefault(pending, len(self.pending))
        if state == len(self.pending):
            self.pending.append(pending)
        return state


class TokenCounter:
    """Counts tokens by splitting texts into short chunks, processing them as one batch and composing their state maps."""

    def __init__(
        self, pre_tokenizer: PreTokenizerTransducer, transducer: CountingTransducer
    ) -> None:
        self.marker = pre_tokenizer
        self.transducer = transducer

    def count(self, texts: PackedTexts) -> np.ndarray:
        """Return the token count of each text."""
        if len(self.transducer.pending) > MAX_CACHED_STATES:
            self.transducer.forget()
        texts, starts_word = self.marker.mark(texts)
        chunk_offsets = sizes_to_offsets(np.diff(texts.offsets) // CHUNK_BYTES + 1)
        text_indices = offsets_to_parent_indices(chunk_offsets)
        starts = texts.offsets[text_indices] + CHUNK_BYTES * (
            np.arange(len(text_indices)) - chunk_offsets[text_indices]
        )
        stops = np.minimum(starts + CHUNK_BYTES, texts.offsets[text_indices + 1])
        counts, successors = self._state_maps(texts.data, starts_word, starts, stops)
        return compose_state_maps(counts, successors)[chunk_offsets[:-1]]

    def _state_maps(
        self,
        data: np.ndarray,
        starts_word: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build each chunk's map over its possible input states. An entry holds the emitted token count and the index
        of the next chunk's entry for its exit state. Entry ``i`` is the first entry of chunk ``i``.
        """
        n_chunks = len(starts)
        is_last = stops - starts < CHUNK_BYTES
        # The state at a chunk boundary depends on the current word. It is speculative if that word began over a chunk ago.
        word_starts = np.concatenate([np.flatnonzero(starts_word), [len(data)]])
        lookback_starts = np.maximum(
            word_starts[np.searchsorted(word_starts, starts) - 1], starts - CHUNK_BYTES
        )
        lookback_starts = np.where(np.roll(is_last, 1), starts, lookback_starts)
        states, _ = self.transducer.run(
            data, starts_word, lookback_starts, starts, np.full(n_chunks, START_STATE)
        )

        # Add an entry for each exit state missing from the next chunk's map, and repeat until none are missing.
        chunks = np.arange(n_chunks)
        counts = []
        successors = []
        entry_batches = []
        n_entries = 0
        while len(chunks):
            entry_batches.append((n_entries, (chunks << 32) | states))
            n_entries += len(chunks)
            exit_states, emitted = self.transducer.run(
                data, starts_word, starts[chunks], stops[chunks], states
            )
            counts.append(
                emitted + self.transducer.final_counts[exit_states] * is_last[chunks]
            )
            next_keys = ((chunks + 1) << 32) | exit_states
            next_entries = np.full(len(chunks), -1)
            missing = np.flatnonzero(~is_last[chunks])
            for first_entry, keys in entry_batches:
                indices = np.minimum(
                    np.searchsorted(keys, next_keys[missing]), len(keys) - 1
                )
                found = keys[indices] == next_keys[missing]
                next_entries[missing[found]], missing = (
                    first_entry + indices[found],
                    missing[~found],
                )
            new_keys, inverse = np.unique(next_keys[missing], return_inverse=True)
            next_entries[missing] = n_entries + inverse
            successors.append(next_entries)
            chunks = new_keys >> 32
            states = new_keys & 0xFFFFFFFF
        return np.concatenate(counts), np.concatenate(successors)


def compose_state_maps(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Sum the token counts from each entry to the end of its text (successor -1) with a parallel scan.

    Uses pointer jumping: each step composes every map with its successor, doubling the number of chunks it covers.
    """
    counts = np.append(counts, 0)
    successors = np.append(successors, -1)
    while (successors >= 0).any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts[:-1]
