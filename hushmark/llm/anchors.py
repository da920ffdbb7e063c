"""Losslessly prefilter a corpus to the passages whose suffixes must be sorted to find duplicate windows.

A window's anchor is the minimum hash of its shorter substrings (winnowing; Schleimer et al., SIGMOD 2003). Equal windows
have equal anchors, and adjacent windows usually share one. A *run* is a range of windows, packed into one integer
by ``encode_run``. Hashes are only used to exclude windows, so a collision adds work but never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftleft
from pyspark.sql.types import StructType

from hushmark.llm.batches import SLICE_BYTES, slices
from hushmark.llm.packed_rows import RangeSort, SortedRange, min_per_group
from hushmark.llm.texts import GOLDEN_RATIO_64, PackedTexts, dense_ids

RUN_BITS = 8
# A run that spans two points of this grid is split at the second, so its size fits in RUN_BITS.
_GRID = 2 ** (RUN_BITS - 1) - 1
# Windows hashed at a time; small enough for the hashes to fit in the CPU cache.
_CHUNK = 2**15
# Trimming stores several numbers per window, so a task processes its segments in slices of this size.
_TRIM_BYTES = 2**18


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor, each with its text index, start offset in that text and window count."""

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def encode_run(start: Column, n_windows: Column) -> Column:
    """Pack a run's start offset and window count into one integer."""
    return shiftleft(start.cast("long"), RUN_BITS) + n_windows


def find_candidate_runs(
    texts: DataFrame, keys: Sequence[str], length: int, task_rows: int
) -> DataFrame:
    """Return ``keys`` and ``run`` for windows of binary ``content`` whose anchor may occur under another first key.

    No other window occurs under another first key. Sorts about one row per fifteen input bytes.
    """
    schema = _schema_with_keys("anchor BIGINT, run BIGINT", texts, keys)

    def explode_runs(
        batch: pa.RecordBatch, downsample_factor: int
    ) -> Iterator[pa.RecordBatch]:
        for runs in _iter_anchor_runs(
            PackedTexts.of(batch["content"]),
            length,
            min(length // 16, 3),
            downsample_factor,
        ):
            columns = runs.anchors, (runs.starts << RUN_BITS) + runs.sizes
            yield pa.record_batch(
                [*columns, *batch.select(keys).take(runs.owners).columns], schema.names
            )

    def filter_candidates(sorted_runs: SortedRange) -> pa.RecordBatch:
        return sorted_runs.rows.drop_columns("anchor").filter(
            sorted_runs.is_split
            | _varies_within_group(sorted_runs.rows[keys[0]], sorted_runs.classes)
        )

    return RangeSort(texts, explode_runs, schema, ["anchor"], task_rows).per_range(
        filter_candidates, schema[1:]
    )


def fold_copies(
    passages: DataFrame, keys: Sequence[str], length: int, task_rows: int
) -> DataFrame:
    """Split passages (``keys``, ``start``, ``content``) at anchor changes and deduplicate them for suffix sorting.

    Returns segments with their ``n_windows``. An exact duplicate of a segment with a smaller first key gets null
    ``content``, since its suffixes would only tie with that segment's. The rest are trimmed of leading and trailing
    windows that cannot occur under another first key, and are dropped if no windows remain.
    """
    schema = _schema_with_keys(
        "anchor BIGINT, content BINARY, start INT", passages, keys
    )

    def split_passages(
        batch: pa.RecordBatch, downsample_factor: int
    ) -> Iterator[pa.RecordBatch]:
        contents = PackedTexts.of(batch["content"])
        for runs in _iter_anchor_runs(
            contents, length, min(length // 12, 4), downsample_factor
        ):
            segments = contents.excerpts(
                contents.offsets[runs.owners] + runs.starts, runs.sizes + length - 1
            )
            starts = batch["start"].to_numpy()[runs.owners] + runs.starts
            columns = (
                runs.anchors,
                segments.to_arrow().cast(pa.binary()),
                starts.astype(np.int32),
            )
            yield pa.record_batch(
                [*columns, *batch.select(keys).take(runs.owners).columns], schema.names
            )

    def deduplicate_segments(segments: SortedRange) -> pa.RecordBatch:
        contents = segments.rows["content"]
        key_values = segments.rows[keys[0]]
        is_duplicate = pc.not_equal(
            key_values, min_per_group(key_values, dense_ids(contents))
        ).to_numpy(zero_copy_only=False)
        is_candidate = ~is_duplicate & segments.is_split
        is_candidate[~is_duplicate] |= _varies_within_group(
            key_values.filter(~is_duplicate), segments.classes[~is_duplicate]
        )
        n_windows = pc.binary_length(contents).to_numpy() - np.int32(length - 1)
        columns = {"content": contents, "n_windows": n_windows}
        rows = pa.record_batch(
            columns | {name: segments.rows[name] for name in ("start", *keys)}
        )
        duplicates = rows.set_column(
            0, "content", pa.nulls(len(rows), contents.type)
        ).filter(is_duplicate)
        trimmed = _trim_to_shared_windows(
            rows.filter(is_candidate),
            segments.classes[is_candidate],
            segments.is_split[is_candidate],
            keys[0],
            length,
        )
        return pa.concat_batches([duplicates, *trimmed])

    range_sort = RangeSort(
        passages, split_passages, schema, ["anchor"], max(task_rows * 16 // length, 1)
    )
    return range_sort.per_range(
        deduplicate_segments,
        _schema_with_keys("content BINARY, n_windows INT, start INT", passages, keys),
    )


def _trim_to_shared_windows(
    segments: pa.RecordBatch,
    group_ids: np.ndarray,
    is_split: np.ndarray,
    key_col: str,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Trim segments, sorted by anchor group, to the windows that may also occur under another ``key_col`` value.

    Equal windows belong to the same group, so each slice can be processed independently. Groups that span multiple
    slices or tasks are left untrimmed.
    """
    group_sizes = np.bincount(group_ids)
    for row_slice in slices(segments["content"], _TRIM_BYTES):
        rows = segments[row_slice]
        contents = PackedTexts.of(segments["content"][row_slice])
        slice_group_ids = group_ids[row_slice]
        starts, ends = _find_shared_window_ranges(contents, rows[key_col], length)
        is_partial_group = is_split[row_slice] | (
            np.bincount(slice_group_ids)[slice_group_ids] < group_sizes[slice_group_ids]
        )
        starts[is_partial_group], ends[is_partial_group] = (
            0,
            rows["n_windows"].to_numpy()[is_partial_group],
        )

        nonempty_indices = np.flatnonzero(starts < ends)
        rows, starts, n_windows = (
            rows.take(nonempty_indices),
            starts[nonempty_indices],
            ends[nonempty_indices] - starts[nonempty_indices],
        )
        trimmed_columns = {
            "content": contents.excerpts(
                contents.offsets[nonempty_indices] + starts, n_windows + length - 1
            ).to_arrow(),
            "n_windows": n_windows,
            "start": rows["start"].to_numpy() + starts,
        }
        yield pa.record_batch(
            dict(zip(rows.schema.names, rows.columns)) | trimmed_columns
        ).cast(rows.schema)


def _find_shared_window_ranges(
    texts: PackedTexts, key_values: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a range per text, possibly empty, that covers all of its windows that also occur under another key.

    The anchors used here are nearly as long as the windows: too numerous to shuffle, but with few false positives.
    """
    runs = _AnchorRuns(
        *map(np.concatenate, zip(*_iter_anchor_runs(texts, length, length // 8)))
    )
    sort_indices = np.argsort(runs.anchors)
    shared_indices = sort_indices[
        _varies_within_group(
            key_values.take(runs.owners[sort_indices]),
            dense_ids(runs.anchors[sort_indices]),
        )
    ]
    starts = np.diff(texts.offsets)
    ends = np.zeros(len(texts), np.int64)
    np.minimum.at(starts, runs.owners[shared_indices], runs.starts[shared_indices])
    np.maximum.at(
        ends,
        runs.owners[shared_indices],
        runs.starts[shared_indices] + runs.sizes[shared_indices],
    )
    return starts, ends


def _schema_with_keys(ddl: str, rows: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType([*StructType.fromDDL(ddl), *rows.select(*keys).schema])


def _varies_within_group(values: pa.Array, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group has more than one distinct value. Rows must be sorted by group."""
    differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False) & (
        group_ids[1:] == group_ids[:-1]
    )
    return (
        np.bincount(group_ids[1:][differs], minlength=group_ids[-1] + 1)[group_ids] > 0
    )


def _iter_anchor_runs(
    texts: PackedTexts, length: int, anchor_words: int, downsample_factor: int = 1
) -> Iterator[_AnchorRuns]:
    """Yield the runs of all windows contained in a single text, one byte slice at a time regardless of text length.

    Only the first ``1 / downsample_factor`` of each slice is read.
    """
    n_windows = len(texts.data) - length + 1
    for low in range(0, n_windows, SLICE_BYTES):
        high = low + math.ceil(min(SLICE_BYTES, n_windows - low) / downsample_factor)
        chunks = (
            texts.data[start : min(start + _CHUNK, high) + length - 1]
            for start in range(low, high, _CHUNK)
        )
        anchors = np.concatenate(
            [_compute_anchor_hashes(chunk, length, anchor_words) for chunk in chunks]
        )
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[_GRID::_GRID] |= np.diff(anchors[::_GRID]) == 0
        is_start[
            texts.offsets[(low <= texts.offsets) & (texts.offsets < high)] - low
        ] = True

        starts = low + np.flatnonzero(is_start)
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        sizes = (
            np.minimum(
                np.append(starts[1:], high),
                texts.offsets[text_indices + 1] - length + 1,
            )
            - starts
        )
        starts, text_indices, sizes = (
            values[sizes > 0] for values in (starts, text_indices, sizes)
        )
        if len(starts):
            yield _AnchorRuns(
                anchors[starts - low].view(np.int64),
                text_indices,
                starts - texts.offsets[text_indices],
                sizes,
            )


def _compute_anchor_hashes(
    data: np.ndarray, length: int, anchor_words: int
) -> np.ndarray:
    """Return the minimum hash over the substrings of ``8 * anchor_words`` bytes in each window of ``data``."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    words ^= words >> np.uint64(32)
    n_hashes = len(data) - 8 * anchor_words + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in range(0, 8 * anchor_words, 8):
        hashes += words[offset : offset + n_hashes]
        hashes *= GOLDEN_RATIO_64
    n_covered = 1
    hashes_per_window = length - 8 * anchor_words + 1
    while step := min(n_covered, hashes_per_window - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes
