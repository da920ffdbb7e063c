"""Texts packed into a single NumPy array, with vectorised word splitting and n-gram hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())
# Table for bytes.translate that lowercases A-Z and replaces non-word bytes with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte in WORD_BYTES else 32 for byte in range(256)
).lower()

# 2^64 divided by the golden ratio, the usual multiplier for hashing integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one 64-bit hash."""
    mixed = (first * GOLDEN_RATIO_64 + second) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class PackedTexts:
    """Byte strings in a contiguous buffer, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[bytes]) -> PackedTexts:
        """Create a view of an Arrow array, which must not contain nulls, or a copy of a list."""
        array = (
            texts.cast(pa.large_binary())
            if isinstance(texts, pa.Array)
            else pa.array(texts, pa.large_binary())
        )
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the texts as UTF-8 and return the code points and their byte offsets."""
        points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return points, np.flatnonzero((self.data & 0xC0) != 0x80)

    def cut(self, split_mask: np.ndarray) -> PackedTexts:
        """Split the texts between bytes ``i`` and ``i + 1`` wherever ``split_mask[i]`` is set, dropping empty texts."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        return PackedTexts(self.data, np.flatnonzero(is_boundary))

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> PackedTexts:
        """Copy the ranges of ``data`` given by ``starts`` and ``sizes``. Ranges may overlap."""
        views = pa.LargeListViewArray.from_arrays(starts, sizes, self.data)
        return PackedTexts(views.flatten().to_numpy(), sizes_to_offsets(sizes))

    def words(self, byte_class_table: np.ndarray) -> EncodedWords:
        """Split the texts into words, defined as maximal runs of one byte class. Class zero marks delimiters."""
        byte_classes = byte_class_table.take(self.data)
        runs = self.cut(byte_classes[1:] != byte_classes[:-1])
        word_indices = np.flatnonzero(byte_classes[runs.offsets[:-1]])
        encoded = runs.to_arrow().take(word_indices).dictionary_encode()
        offsets = np.searchsorted(runs.offsets[word_indices], self.offsets)
        return EncodedWords(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
        )


@dataclass(frozen=True)
class EncodedWords:
    """Words encoded as indices into ``vocabulary``, where text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )

    def ngram_hashes(self, order: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each word, for n from 1 to ``order``. Invalid where ``positions < n - 1``."""
        hashes = [self.vocabulary_hashes()[self.ids]]
        while len(hashes) < order:
            hashes.append(combine_hashes(np.roll(hashes[-1], 1), hashes[0]))
        return hashes
