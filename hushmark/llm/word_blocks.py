"""Tokenize a corpus once and store it in blocks, for jobs that make multiple passes over its n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from hushmark.llm.batches import slices, sanitize_text
from hushmark.llm.texts import (
    WORD_NORMALIZATION_TABLE,
    WORD_BYTES,
    PackedTexts,
    byte_lookup_table,
    combine_hashes,
    sizes_to_offsets,
)
from hushmark.operators.frames import column, prefetch_batches

# Columns required by ``WordBlock.read``.
BLOCK_COLUMNS = ["block", "sizes", "vocabulary", "words"]
_IS_WORD_BYTE = byte_lookup_table(WORD_BYTES)


def build_word_blocks(
    docs: DataFrame, id_col: str | None, text_col: str, block_bytes: int
) -> DataFrame:
    """Pack whole texts into blocks of up to ``block_bytes``, one row each with ``ids``, ``n_words`` and ``BLOCK_COLUMNS``.

    Each text has a unique row number, consecutive within its block and starting at ``block``. The numbers depend on
    input row order, so materialize the blocks before reusing them.
    """

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in prefetch_batches(batches)
            for row_slice in slices(batch["text"], block_bytes)
        ):
            texts = PackedTexts.of(rows["text"])
            normalized = np.frombuffer(
                texts.data.tobytes().translate(WORD_NORMALIZATION_TABLE), np.uint8
            )
            words = PackedTexts(normalized, texts.offsets).words(_IS_WORD_BYTE)
            yield pa.record_batch(
                {
                    "block": rows["row"][:1],
                    "ids": pa.ListArray.from_arrays([0, len(rows)], rows["id"]),
                    "n_words": [len(words.ids)],
                    "sizes": [_compress_ints(np.diff(words.offsets))],
                    "vocabulary": [words.vocabulary_hashes().astype("<u8").tobytes()],
                    "words": [_compress_ints(words.ids)],
                }
            )

    ids = lit(0) if id_col is None else column(id_col)
    texts = docs.select(
        monotonically_increasing_id(), ids, sanitize_text(text_col)
    ).toDF("row", "id", "text")
    metadata_schema = f"block BIGINT, ids ARRAY<{texts.schema['id'].dataType.simpleString()}>, n_words BIGINT"
    return texts.mapInArrow(
        encode_blocks,
        f"{metadata_schema}, sizes BINARY, vocabulary BINARY, words BINARY",
    )


@dataclass(frozen=True)
class WordBlock:
    """The concatenated word ``hashes`` of a block of texts, with each text's word count in ``sizes``."""

    first_row: int
    sizes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def read(cls, blocks: pa.RecordBatch | pa.Table, row_index: int) -> WordBlock:
        """Decode one row of ``build_word_blocks`` output."""
        first_row, sizes, vocabulary, words = (
            blocks[name][row_index].as_py() for name in BLOCK_COLUMNS
        )
        return cls(
            first_row,
            _decompress_ints(sizes),
            np.frombuffer(vocabulary, "<u8")[_decompress_ints(words)],
        )

    @property
    def n_words(self) -> int:
        """The total word count across all texts."""
        return len(self.hashes)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text within the block."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(self.n_words) - np.repeat(
            sizes_to_offsets(self.sizes)[:-1], self.sizes
        )

    def ngrams(self, max_order: int) -> list[np.ndarray]:
        """Return signed n-gram hashes in text order, for n from 1 to ``max_order``. N-grams never cross text boundaries."""
        rolling_hashes = self.hashes
        hashes_by_order = [self.hashes]
        for n in range(2, max_order + 1):
            rolling_hashes = combine_hashes(np.roll(rolling_hashes, 1), self.hashes)
            hashes_by_order.append(rolling_hashes[self.positions >= n - 1])
        return [hashes.view(np.int64) for hashes in hashes_by_order]


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance lets unused high bytes compress away."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view("<i4").astype(np.int64)
