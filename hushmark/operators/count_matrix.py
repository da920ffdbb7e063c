"""Distributed n-gram count matrix of labelled texts, partitioned once for iterative training.

The matrix is split into blocks of texts, and the vocabulary is hash-partitioned into shards. A precomputed routing
table records which n-grams of a shard each block uses. In each iteration, a block receives one weight array from each
shard and returns one gradient array. Counts and n-grams are never reshuffled, and no process holds the full vocabulary.
An n-gram's weight is sent once per block regardless of its frequency, which avoids hot keys.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    udf,
)

from hushmark.functions.features import Features, Scaling
from hushmark.operators.naive_bayes import class_sizes
from hushmark.runtime import (
    PARTITIONS_SETTING,
    changed_settings,
    materialize,
    parallelism,
)

# N-grams are never empty, so this key is safe for the intercept. It comes first in every block, and in shard 0.
INTERCEPT = ""

# Maps signed margins (margin times label sign) to element-wise losses and their derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# Sparse block layout: hash per n-gram, label and number of non-zero entries per text, column index and count per entry.
_PACKED_COLUMNS = ("hashes", "labels", "sizes", "columns", "counts")
_COUNT_BLOCK_SCHEMA = (
    f"ngrams ARRAY<STRING>, {', '.join(f'{name} BINARY' for name in _PACKED_COLUMNS)}"
)
_WORD_BLOCK_SCHEMA = "words ARRAY<STRING>, labels BINARY, rows BINARY, uses BINARY"
_ROUTES_SCHEMA = "ARRAY<STRUCT<block BIGINT, places BINARY>>"
# Target number of columns per shard, summed over all blocks.
_COLUMNS_PER_SHARD = 2**18
_CELLS_AT_ONCE = 2**17


class _SparseChunk(NamedTuple):
    labels: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int


def apply_per_row(function: Callable, return_type: str, *columns: str) -> Column:
    """Apply ``function`` as an Arrow-optimised UDF to each block or shard row, whose ``columns`` hold whole arrays."""
    return udf(function, return_type, useArrow=True)(*columns)


def decode_matrix(buffer: bytes, n_rows: int) -> np.ndarray:
    """Decode a buffer of doubles into a matrix with one row per quantity and one column per n-gram."""
    return np.frombuffer(buffer).reshape(n_rows, -1)


class CountMatrix:
    """N-gram counts of rows with ``text`` and a binary ``label``, in blocks of about ``block_size`` occurrences.

    Per-n-gram inputs and outputs have one DataFrame row per ``shard``, in the format read by ``decode_matrix``.
    """

    def __init__(
        self, train: DataFrame, features: Features = Features(), block_size: int = 2**22
    ) -> None:
        self.spark, (self.n_clean, self.n_toxic) = train.sparkSession, class_sizes(
            train
        )
        # The first checkpoint keeps the block ids stable, and the second preserves their partitioning.
        blocks = materialize(
            _blocks(train, features, block_size).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        n_blocks, n_columns = blocks.agg(count("*"), F.sum(size("ngrams"))).first()
        min_shards = min(n_blocks, self.spark.sparkContext.defaultParallelism)
        self._n_shards = n_shards = max(
            math.ceil(n_columns / _COLUMNS_PER_SHARD), min_shards
        )
        self._n_partitions = min(parallelism(self.spark), max(n_blocks, n_shards))

        def split_by_shard(hashes: bytes, ngrams: list[str]) -> list[tuple]:
            return [
                (shard, ngrams[shard_slice])
                for shard, shard_slice in _slice_by_shard(hashes, n_shards)
            ]

        ngram_parts = apply_per_row(
            split_by_shard,
            "ARRAY<STRUCT<shard INT, part ARRAY<STRING>>>",
            "hashes",
            "ngrams",
        )
        ngram_index = apply_per_row(
            _index_ngrams,
            f"STRUCT<ngrams ARRAY<STRING>, routes {_ROUTES_SCHEMA}>",
            "parts",
        ).alias("numbered")
        with self.fixed_partitions():
            self._blocks = materialize(
                blocks.drop("ngrams").repartition("block").sortWithinPartitions("block")
            )
            shards = (
                _shuffle_parts(blocks, "block", ngram_parts, "shard")
                .select("shard", ngram_index)
                .select("shard", "numbered.*")
            )
            self._shards = materialize(
                shards.repartition("shard").sortWithinPartitions("shard")
            )

    @property
    def vocabulary(self) -> DataFrame:
        """The ``ngrams`` of each ``shard``, in index order."""
        return self._shards.select("shard", "ngrams")

    def fixed_partitions(self) -> AbstractContextManager:
        """Return a context manager that disables adaptive query execution (AQE) and fixes the partition count.

        Run all iterations inside it, because checkpoints lose their partitioning metadata under AQE.
        """
        settings = {
            "spark.sql.adaptive.enabled": "false",
            PARTITIONS_SETTING: str(self._n_partitions),
        }
        return changed_settings(self.spark, settings)

    def moments(self, scaling: Scaling = Scaling()) -> DataFrame:
        """Compute the document frequency, mean and mean square of each n-gram and the ``INTERCEPT``.

        They are returned as the three rows of each shard's ``sums`` matrix.
        """
        n_texts = self.n_clean + self.n_toxic

        def compute_moments(chunk: _SparseChunk) -> np.ndarray:
            sums = np.array(
                [
                    np.bincount(chunk.columns, chunk.values**power, chunk.n_columns)
                    for power in range(3)
                ]
            )
            sums[:, 0] = len(chunk.labels)
            return sums / [[1], [n_texts], [n_texts]]

        return self._summed(self._blocks, scaling, compute_moments)

    def slopes(
        self, weights: DataFrame, loss: Loss, scaling: Scaling = Scaling()
    ) -> DataFrame:
        """Compute the mean loss and its gradient, given one ``weights`` vector per shard.

        Each shard's ``sums`` matrix has two rows: the gradient, and partial losses that sum to the mean loss.
        """
        n_texts = self.n_clean + self.n_toxic

        def compute_gradient(chunk: _SparseChunk, parts: list[Row]) -> np.ndarray:
            labels, rows, columns, values, n_columns = chunk
            block_weights = np.frombuffer(b"".join(part for _, part in sorted(parts)))
            signs = 2 * labels - 1
            losses, derivatives = loss(
                signs
                * (
                    block_weights[0]
                    + np.bincount(rows, block_weights[columns] * values, len(labels))
                )
            )
            derivatives = derivatives * signs / n_texts
            sums = np.zeros((2, n_columns))
            sums[0] = np.bincount(columns, derivatives[rows] * values, n_columns)
            sums[:, 0] = derivatives.sum(), losses.sum() / n_texts
            return sums

        weight_parts = apply_per_row(
            _gather_block_weights,
            "ARRAY<STRUCT<block BIGINT, part BINARY>>",
            "routes",
            "weights",
        )
        weights_by_block = _shuffle_parts(
            self._shards.join(weights.hint("merge"), "shard"),
            "shard",
            weight_parts,
            "block",
        )
        return self._summed(
            self._blocks.join(weights_by_block.hint("merge"), "block"),
            scaling,
            compute_gradient,
            "parts",
        )

    def _summed(
        self,
        blocks: DataFrame,
        scaling: Scaling,
        aggregate_chunk: Callable,
        *columns: str,
    ) -> DataFrame:
        """Apply ``aggregate_chunk`` to each block's chunks and extra ``columns``; return the ``sums`` per ``shard``."""
        n_shards = self._n_shards

        def aggregate_block(packed_block: Row, *extra_args: list[Row]) -> list[tuple]:
            block_sums = sum(
                aggregate_chunk(chunk, *extra_args)
                for chunk in _iter_sparse_chunks(packed_block, scaling)
            )
            return [
                (shard, block_sums[:, shard_slice].tobytes())
                for shard, shard_slice in _slice_by_shard(packed_block[0], n_shards)
            ]

        partial_sums = apply_per_row(
            aggregate_block,
            "ARRAY<STRUCT<shard INT, part BINARY>>",
            "numbers",
            *columns,
        )
        parts_by_shard = _shuffle_parts(
            blocks.withColumn("numbers", struct(*_PACKED_COLUMNS)),
            "block",
            partial_sums,
            "shard",
        )
        sums = apply_per_row(_sum_parts, "BINARY", "routes", "parts").alias("sums")
        return self._shards.join(parts_by_shard.hint("merge"), "shard").select(
            "shard", sums
        )


def _iter_sparse_chunks(packed_block: Row, scaling: Scaling) -> Iterator[_SparseChunk]:
    """Yield a block's non-zero entries in chunks of whole texts, sized to fit the CPU cache."""
    hashes, labels, sizes = map(_unpack_ints, packed_block[:3])
    (columns, counts), offsets = map(_view_packed_ints, packed_block[3:]), np.append(
        0, np.cumsum(sizes)
    )
    starts = np.flatnonzero(np.diff(offsets[:-1] // _CELLS_AT_ONCE, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        rows = np.repeat(np.arange(stop - start), sizes[start:stop])
        chunk_slice = slice(offsets[start], offsets[stop])
        values = scaling.apply(counts[chunk_slice], rows)
        yield _SparseChunk(
            labels[start:stop],
            rows,
            columns[chunk_slice].astype(np.int64),
            values,
            len(hashes),
        )


def _shuffle_parts(
    df: DataFrame, source_key: str, keyed_parts: Column, target_key: str
) -> DataFrame:
    """Explode ``keyed_parts``, group by ``target_key`` and collect (``source_key``, ``part``) pairs as ``parts``."""
    parts = df.select(source_key, inline(keyed_parts)).repartition(target_key)
    return parts.groupBy(target_key).agg(
        collect_list(struct(source_key, "part")).alias("parts")
    )


def _slice_by_shard(hashes: bytes, n_shards: int) -> Iterable[tuple[int, slice]]:
    """Return a block's (shard, column slice) pairs. Columns are sorted by hash, so each shard's are contiguous."""
    shards = _unpack_ints(hashes) * n_shards >> 32
    starts = np.flatnonzero(np.diff(shards, prepend=-1)).tolist()
    return zip(shards[starts].tolist(), map(slice, starts, [*starts[1:], None]))


def _index_ngrams(parts: list[Row]) -> tuple[list[str], list[tuple]]:
    """Return a shard's distinct n-grams and a routing table of each block's indices into that list."""
    ngram_index: dict[str, int] = {}
    routes = [
        (
            block,
            _pack_ints(
                [ngram_index.setdefault(ngram, len(ngram_index)) for ngram in ngrams]
            ),
        )
        for block, ngrams in sorted(parts)
    ]
    return list(ngram_index), routes


def _gather_block_weights(routes: list[Row], weights: bytes) -> list[tuple]:
    return [
        (block, np.frombuffer(weights)[_unpack_ints(indices)].tobytes())
        for block, indices in routes
    ]


def _sum_parts(routes: list[Row], parts: list[Row]) -> bytes:
    indices_by_block = [_unpack_ints(indices) for _, indices in routes]
    partial_sums = np.hstack(
        [
            np.frombuffer(part).reshape(-1, len(block_indices))
            for block_indices, (_, part) in zip(indices_by_block, sorted(parts))
        ]
    )
    indices = np.concatenate(indices_by_block)
    return np.array([np.bincount(indices, row) for row in partial_sums]).tobytes()


def _blocks(train: DataFrame, features: Features, block_size: int) -> DataFrame:
    """Build ``_COUNT_BLOCK_SCHEMA`` rows, extracting n-grams only once per distinct word in each block."""
    ngrams_per_character = features.ngram_max - features.ngram_min + 1

    def build_word_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, estimated_size = [], 0
        for rows in (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            buffer.append(rows)
            n_characters = pc.subtract(
                pc.utf8_length(rows["cleaned"]),
                pc.count_substring(rows["cleaned"], " "),
            )
            estimated_size += (
                len(rows) + ngrams_per_character * pc.sum(n_characters).as_py()
            )
            if estimated_size >= block_size:
                yield _build_word_block(pa.concat_batches(buffer))
                buffer, estimated_size = [], 0
        if buffer:
            yield _build_word_block(pa.concat_batches(buffer))

    def build_count_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_count_block(block)
            for batch in batches
            for block in batch.to_struct_array()
        )

    word_blocks = train.select(
        "label", features.cleaning.clean("text").alias("cleaned")
    ).mapInArrow(build_word_blocks, _WORD_BLOCK_SCHEMA)
    ngram_blocks = word_blocks.withColumn(
        "words", transform("words", lambda word: features.extract(word))
    )
    return ngram_blocks.mapInArrow(build_count_blocks, _COUNT_BLOCK_SCHEMA)


def _build_word_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Build one ``_WORD_BLOCK_SCHEMA`` row: distinct words, labels, and the text and word index of each occurrence."""
    words = pc.split_pattern(texts["cleaned"], " ")
    encoded = words.flatten().dictionary_encode()
    distinct_words = pa.ListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary
    )
    packed_columns = (
        [_pack_ints(values)]
        for values in (texts["label"], words.value_parent_indices(), encoded.indices)
    )
    return pa.record_batch(
        [distinct_words, *packed_columns], ["words", "labels", "rows", "uses"]
    )


def _build_count_block(block: pa.StructScalar) -> pa.RecordBatch:
    """Build one ``_COUNT_BLOCK_SCHEMA`` row from a word block that holds each word's n-grams.

    The intercept column has no stored entries.
    """
    labels, rows, word_indices = (
        _unpack_ints(block[name].as_py()) for name in ("labels", "rows", "uses")
    )
    word_ngrams = block["words"].values
    encoded = word_ngrams.flatten().dictionary_encode()
    offsets = word_ngrams.offsets.to_numpy()
    ngrams = [INTERCEPT, *encoded.dictionary.to_pylist()]
    hashes = np.array([zlib.crc32(ngram.encode()) for ngram in ngrams])
    order = np.argsort(hashes, kind="stable")

    columns = np.argsort(order)[encoded.indices.to_numpy() + 1]
    token_columns = pa.ListArray.from_arrays(offsets - offsets[0], columns).take(
        word_indices
    )
    occurrences = (
        np.repeat(rows << 32, token_columns.value_lengths().to_numpy())
        + token_columns.flatten().to_numpy()
    )
    entry_keys, counts = np.unique(occurrences, return_counts=True)
    arrays = (
        hashes[order],
        labels,
        np.bincount(entry_keys >> 32, minlength=len(labels)),
        entry_keys & (2**32 - 1),
        counts,
    )
    sorted_ngrams = [ngrams[index] for index in order]
    return pa.record_batch(
        [[sorted_ngrams], *([_pack_ints(values)] for values in arrays)],
        ["ngrams", *_PACKED_COLUMNS],
    )


def _pack_ints(numbers: Iterable[int]) -> bytes:
    """Serialise non-negative integers using the smallest dtype that fits, with the item size as a trailing byte."""
    values = np.asarray(numbers, np.int64)
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return downcast.tobytes() + bytes([downcast.itemsize])


def _view_packed_ints(packed: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(packed)[:-1], f"u{packed[-1]}")


def _unpack_ints(packed: bytes) -> np.ndarray:
    return _view_packed_ints(packed).astype(np.int64)
