"""Sentence splitting and normalization that keeps only letters and reverses simple obfuscation."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hushmark.llm.texts import PackedTexts, sizes_to_offsets, offsets_to_parent_indices

# Long sentences are split into chunks of STRETCH code points. Consecutive chunks overlap by more than a word.
STRETCH, OVERLAP = 128, 32

_OTHER, _LETTER, _INVISIBLE, _STOP, _SPACE, _LINE_BREAK = range(6)


@dataclass(frozen=True)
class PackedStrings:
    """Strings stored as a contiguous array of 32-bit code points with offsets."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> PackedStrings:
        """Pack strings into an array of code points."""
        symbols = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        return cls(symbols, sizes_to_offsets(list(map(len, strings))))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, part: slice) -> PackedStrings:
        offsets = self.offsets[part.start : part.stop + 1]
        return PackedStrings(
            self.symbols[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def to_list(self) -> list[str]:
        """Unpack into a list of strings."""
        joined = self.symbols.tobytes().decode("utf-32-le")
        return [joined[start:stop] for start, stop in pairwise(self.offsets.tolist())]


def split_sentences(texts: Sequence[str]) -> tuple[PackedStrings, np.ndarray]:
    """Split texts into normalized sentences, returned in order with the index of each sentence's source text.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. It is NFKC-normalized,
    case-folded and padded with a space at each end, and separators between letters become one space. Repeated letters
    are collapsed and isolated letters are joined: ``You 𝐳 a.b, ZAAAB!`` becomes ``" you zab zab "``.
    """
    normalized = PackedStrings.of(
        [f"\n{unicodedata.normalize('NFKC', text).casefold()}\n" for text in texts]
    )
    classes = _classify_code_points(normalized.symbols)
    is_visible = classes != _INVISIBLE
    code_points = normalized.symbols[is_visible]
    classes = classes[is_visible]
    letter_positions = np.flatnonzero(classes == _LETTER)
    if not len(letter_positions):
        return PackedStrings.of([]), letter_positions
    letters = code_points[letter_positions]
    starts_word = np.diff(letter_positions, prepend=-2, append=2 * len(code_points)) > 1
    text_starts = np.searchsorted(
        letter_positions,
        normalized.offsets
        - np.searchsorted(np.flatnonzero(~is_visible), normalized.offsets),
    )

    is_isolated = starts_word[:-1] & starts_word[1:]
    starts_word[1:-1] &= ~(is_isolated[:-1] & is_isolated[1:])
    starts_word[text_starts] = True
    is_break = (classes[:-1] == _LINE_BREAK) | (
        (classes[:-1] == _STOP) & (classes[1:] >= _SPACE)
    )
    sentence_starts = np.unique(
        np.searchsorted(
            letter_positions, np.append(np.flatnonzero(is_break), len(code_points))
        )
    )
    sentence_starts = sentence_starts[starts_word[sentence_starts]]

    # Output width per letter, including preceding spaces: 0 if repeated, 1 mid-word, 2 at a new word, 3 at a new sentence.
    widths = np.where(
        starts_word,
        np.int32(2),
        np.concatenate([[True], letters[1:] != letters[:-1], [True]]),
    )
    widths[sentence_starts[1:]] += 1
    ends = np.cumsum(widths)
    symbols = np.full(ends[-1] - 2, ord(" "), np.uint32)
    symbols[ends[:-1] - 1] = letters
    chunks, sentence_indices = _chunk_sentences(
        PackedStrings(symbols, ends[sentence_starts] - 2)
    )
    return (
        chunks,
        np.searchsorted(text_starts, sentence_starts[sentence_indices], "right") - 1,
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    table = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    for code_point in {
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])).tolist(),
    }:
        table[code_point] = _classify_char(chr(code_point))
    return table.take(code_points)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if category[0] in "LM":
        return _LETTER
    return _STOP if character in ".!?" else _INVISIBLE if category == "Cf" else _OTHER


def _chunk_sentences(sentences: PackedStrings) -> tuple[PackedStrings, np.ndarray]:
    """Split sentences into overlapping chunks, returned with the index of each chunk's source sentence."""
    stride = STRETCH - OVERLAP
    chunk_offsets = sizes_to_offsets(
        np.maximum(-((OVERLAP - np.diff(sentences.offsets)) // stride), 1)
    )
    sentence_indices = offsets_to_parent_indices(chunk_offsets)
    starts = sentences.offsets[sentence_indices] + stride * (
        np.arange(len(sentence_indices)) - chunk_offsets[sentence_indices]
    )
    sizes = np.minimum(sentences.offsets[sentence_indices + 1] - starts, STRETCH)
    chunks = PackedTexts(sentences.symbols, sentences.offsets).excerpts(starts, sizes)
    return PackedStrings(chunks.data, chunks.offsets), sentence_indices
