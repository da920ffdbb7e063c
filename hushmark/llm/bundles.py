"""Varint-encode per-slot totals for the shuffle back to their blocks, using two or three bytes each instead of a row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hushmark.llm.texts import PackedTexts, sizes_to_offsets, offsets_to_parent_indices


def bundle(df: DataFrame) -> DataFrame:
    """Pack rows of non-negative ``block``, ``slot`` and ``total`` values into rows of ``block`` and ``bundle``.

    Consecutive rows of the same block with ascending slots share a bundle, in which the slots are delta-encoded.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, slots, totals = (values.to_numpy() for values in batch.columns)
            deltas = np.diff(slots, prepend=0)
            starts = np.flatnonzero((np.diff(blocks, prepend=-1) != 0) | (deltas < 0))
            deltas[starts] = slots[starts]
            encoded = _encode_varints(np.column_stack([deltas, totals]).ravel())
            bundles = PackedTexts(
                encoded.data, encoded.offsets[2 * np.append(starts, len(slots))]
            )
            yield pa.record_batch(
                {
                    "block": blocks[starts],
                    "bundle": bundles.to_arrow().cast(pa.binary()),
                }
            )

    return df.select("block", "slot", "total").mapInArrow(
        encode_batches, "block BIGINT, bundle BINARY"
    )


def decode_bundles(
    bundles: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bundle index, slot and total of every entry in ``bundles``."""
    encoded = PackedTexts.of(bundles.combine_chunks())
    varint_offsets = np.append(0, np.flatnonzero(encoded.data < 128) + 1)
    shifts = 7 * (
        np.arange(len(encoded.data))
        - np.repeat(varint_offsets[:-1], np.diff(varint_offsets))
    )
    values = np.add.reduceat(
        (encoded.data & 127).astype(np.int64) << shifts, varint_offsets[:-1]
    )
    entry_offsets = np.searchsorted(varint_offsets, encoded.offsets) // 2
    cumulative_deltas = sizes_to_offsets(values[::2])
    bundle_indices = offsets_to_parent_indices(entry_offsets)
    return (
        bundle_indices,
        cumulative_deltas[1:] - cumulative_deltas[entry_offsets][bundle_indices],
        values[1::2],
    )


def _encode_varints(values: np.ndarray) -> PackedTexts:
    """Encode each value as a varint: seven bits per byte, least significant first, with a high continuation bit."""
    sizes = 1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more * 128
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return PackedTexts(data, offsets)
