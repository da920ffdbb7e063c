"""Bit-sliced Bloom signatures of documents (Goodwin et al., "BitFunnel", SIGIR 2017), with term frequencies.

A document's signature is a Bloom filter of its keys. A term that occurs ``tf`` times produces one key for each *level*
with ``2**level <= tf``. The signatures of a block of documents are stored transposed: slice ``i`` is a bitmap with bit
``i`` of every document. Intersecting a few slices finds the documents that may contain a key, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hushmark.llm.texts import (
    combine_hashes,
    sizes_to_offsets,
    offsets_to_parent_indices,
)

N_HASHES = 4


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary term."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_pylist()), np.uint64, len(terms)
    )


def frequency_level_keys(
    hashes: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one key per term and frequency level, and the offsets of each term's keys."""
    offsets = sizes_to_offsets(np.frexp(frequencies)[1])
    term_indices = offsets_to_parent_indices(offsets)
    return (
        combine_hashes(
            hashes[term_indices],
            (np.arange(len(term_indices)) - offsets[term_indices]).astype(np.uint64),
        ),
        offsets,
    )


@dataclass(frozen=True)
class SignatureBlock:
    """Bit-sliced signatures for a block of documents. ``slices`` has one packed bitmap row per signature bit."""

    slices: np.ndarray

    @classmethod
    def build(cls, keys: pa.ListArray, bits_per_key: int) -> SignatureBlock:
        """Build a block from each document's keys, sizing the signatures for the document with the most keys."""
        n_keys = keys.value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(len(keys)), n_keys)
        slices = np.zeros(
            (max(int(n_keys.max()), 1) * bits_per_key, (len(keys) + 7) // 8), np.uint8
        )
        byte_offsets = doc_indices >> 3
        bit_masks = (128 >> (doc_indices & 7)).astype(np.uint8)
        for positions in _iter_bit_positions(keys.flatten().to_numpy(), len(slices)):
            np.bitwise_or.at(
                slices.reshape(-1),
                positions * slices.shape[1] + byte_offsets,
                bit_masks,
            )
        return cls(slices)

    @classmethod
    def read(cls, buffer: pa.Buffer | bytes, n_documents: int) -> SignatureBlock:
        """Deserialize a block from the output of ``slices.tobytes()``."""
        return cls(np.frombuffer(buffer, np.uint8).reshape(-1, (n_documents + 7) // 8))

    def holders(
        self, hashes: np.ndarray, n_levels: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each frequency level, yield the indices of possibly matching terms and their candidate document bitmaps."""
        term_indices = np.arange(len(hashes))
        bitmaps = np.full((len(hashes), self.slices.shape[1]), 255, np.uint8)
        for level in range(n_levels):
            for positions in _iter_bit_positions(
                combine_hashes(hashes[term_indices], np.uint64(level)), len(self.slices)
            ):
                bitmaps = bitmaps & self.slices[positions]
            has_match = bitmaps.any(axis=1)
            term_indices = term_indices[has_match]
            bitmaps = bitmaps[has_match]
            if not len(term_indices):
                return
            yield term_indices, bitmaps


def _iter_bit_positions(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    for seed in range(N_HASHES):
        yield (combine_hashes(keys, np.uint64(seed)) % np.uint64(width)).view(np.int64)
