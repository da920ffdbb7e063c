"""Suffix ranking by distributed prefix doubling (Manber and Myers, 1993), with discarding (Dementiev et al., 2008).

A suffix is identified by its text's ``keys`` and its byte offset ``at``. Its initial rank is its first eight bytes
read as an integer. Each round takes two shuffles. The first pairs each suffix's rank with the rank at an offset that
grows between rounds. The second sorts the pairs globally and re-ranks the suffixes. Unique suffixes are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lead, least, lit
from pyspark.sql.types import StructField, StructType

from hushmark.llm.packed_rows import (
    RangeSort,
    SortedRange,
    hash_rows,
    factorize_rows,
    pack_rows,
    packed_schema,
    map_buckets,
    min_per_group,
    to_buckets,
    unpack,
)
from hushmark.llm.texts import PackedTexts, combine_hashes, sizes_to_offsets
from hushmark.sources.scratch import ScratchStore

SEED_BYTES = 8
MIN_PREFIX_BYTES = 2 * SEED_BYTES

# Long texts are partitioned into sections of this size to distribute rank pairing across tasks.
_SECTION_BYTES = 2**16
_SEED_BATCH_SIZE = 2**18


def rank_suffixes(
    passages: DataFrame,
    keys: Sequence[str],
    length: int,
    scratch: ScratchStore,
    task_rows: int,
) -> DataFrame:
    """Return ``keys``, ``at`` and ``rank`` for every suffix that shares its first ``length`` bytes with another.

    ``passages`` holds the possibly overlapping text spans to index, as ``keys``, ``start`` and binary ``content``.
    Ranks follow the byte order of the prefixes, and equal prefixes share a rank. ``first_holder`` is the minimum of
    the first key column per rank. The result may include a few unique suffixes. Each task processes about
    ``task_rows`` suffixes.
    """
    if length < MIN_PREFIX_BYTES:
        raise ValueError(
            f"Suffixes are ranked by at least {MIN_PREFIX_BYTES} bytes, not by {length}."
        )
    position_fields = [*StructType.fromDDL("at INT"), *passages.select(*keys).schema]
    rank_schema = StructType([*StructType.fromDDL("rank BIGINT"), *position_fields])
    pair_schema = StructType(
        [*StructType.fromDDL("left BIGINT, right BIGINT"), *position_fields]
    )

    bytes_to_next = lead("start").over(
        Window.partitionBy(*keys).orderBy("start")
    ) - col("start")
    n_suffixes = greatest(
        least(F.length("content") - MIN_PREFIX_BYTES + 1, bytes_to_next), lit(0)
    )
    source = scratch.write(passages.withColumn("n_suffixes", n_suffixes))
    prefix_length = MIN_PREFIX_BYTES
    sort = RangeSort(
        source,
        partial(_iter_seed_pairs, keys=keys),
        pair_schema,
        ["left", "right"],
        task_rows,
    )
    while prefix_length < length and not source.isEmpty():
        offset = min(prefix_length, length - prefix_length)
        assign_buckets = partial(
            _bucket_tied_by_section, keys=keys, offset=offset, n_buckets=sort.n_ranges
        )
        tied = scratch.write(sort.per_range(assign_buckets, packed_schema(rank_schema)))
        scratch.release(source)
        build_pairs = partial(
            _build_rank_pairs, keys=keys, offset=offset, n_buckets=sort.n_ranges
        )
        source = scratch.write(
            map_buckets(
                tied,
                rank_schema,
                sort.n_ranges,
                build_pairs,
                packed_schema(pair_schema),
            )
        )
        scratch.release(tied)
        sort = RangeSort(
            source,
            partial(_iter_stored_pairs, schema=pair_schema),
            pair_schema,
            ["left", "right"],
            task_rows,
        )
        prefix_length += offset

    extra_fields = [
        StructField("first_holder", position_fields[1].dataType),
        *StructType.fromDDL("is_split BOOLEAN"),
    ]
    tied = scratch.write(
        sort.per_range(
            partial(_rank_tied_with_first_doc, keys=keys),
            StructType([*rank_schema, *extra_fields]),
        )
    )
    scratch.release(source)
    # At most two ranks per task span a partition boundary, which bounds the broadcast size.
    split_ranks = (
        tied.filter("is_split")
        .groupBy("rank")
        .agg(F.min("first_holder").alias("first_of_all"))
    )
    first_doc = coalesce("first_of_all", "first_holder").alias("first_holder")
    return tied.join(broadcast(split_ranks), "rank", "left").select(
        *keys, "at", "rank", first_doc
    )


def _iter_seed_pairs(
    passages: pa.RecordBatch, thinning: int, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's first ``n_suffixes`` suffixes, with their first 16 bytes as a pair of integers."""
    contents = PackedTexts.of(passages["content"])
    suffix_offsets = sizes_to_offsets(passages["n_suffixes"].to_numpy())
    for batch_start in range(0, suffix_offsets[-1], _SEED_BATCH_SIZE):
        batch_offsets = np.clip(
            suffix_offsets, batch_start, batch_start + _SEED_BATCH_SIZE
        )
        row_indices = np.repeat(np.arange(len(passages)), np.diff(batch_offsets))[
            ::thinning
        ]
        local_offsets = (
            np.arange(batch_start, batch_offsets[-1], thinning)
            - suffix_offsets[row_indices]
        )
        pair = (
            _to_sortable_int64(
                contents.data, contents.offsets[row_indices] + local_offsets + skip
            )
            for skip in (0, SEED_BYTES)
        )
        positions = (passages["start"].to_numpy()[row_indices] + local_offsets).astype(
            np.int32
        )
        yield pa.record_batch(
            [*pair, positions, *passages.select(keys).take(row_indices).columns],
            ["left", "right", "at", *keys],
        )


def _iter_stored_pairs(
    packed: pa.RecordBatch, thinning: int, schema: StructType
) -> Iterator[pa.RecordBatch]:
    pairs = unpack(packed, schema)
    yield pairs.take(np.arange(0, len(pairs), thinning))


def _to_sortable_int64(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a signed integer that preserves their lexicographic order."""
    windows = np.ndarray(len(data) - SEED_BYTES + 1, ">u8", data, strides=(1,))
    return (windows[positions].astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)


def _rank_tied_suffixes(
    suffixes: SortedRange, keys: Sequence[str], **extra_cols: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return the new rank and the position of each suffix that may be tied with another."""
    columns = {
        "rank": suffixes.ranks,
        **{name: suffixes.rows[name] for name in ("at", *keys)},
        **extra_cols,
    }
    return pa.record_batch(columns).filter(
        suffixes.is_split | (np.bincount(suffixes.classes) > 1)[suffixes.classes]
    )


def _rank_tied_with_first_doc(
    suffixes: SortedRange, keys: Sequence[str]
) -> pa.RecordBatch:
    first_docs = min_per_group(suffixes.rows[keys[0]], suffixes.classes)
    return _rank_tied_suffixes(
        suffixes, keys, first_holder=first_docs, is_split=suffixes.is_split
    )


def _bucket_tied_by_section(
    suffixes: SortedRange, keys: Sequence[str], offset: int, n_buckets: int
) -> pa.RecordBatch:
    """Bucket tied suffixes by section, replicating each to the bucket of the suffix ``offset`` bytes earlier."""
    tied = _rank_tied_suffixes(suffixes, keys)
    buckets, prev_buckets = _section_buckets(tied, keys, n_buckets, 0, offset)
    replica_indices = np.flatnonzero(buckets != prev_buckets)
    return pack_rows(
        pa.concat_batches([tied, tied.take(replica_indices)]),
        np.concatenate([buckets, prev_buckets[replica_indices]]),
    )


def _section_buckets(
    suffixes: pa.RecordBatch, keys: Sequence[str], n_buckets: int, *lags: int
) -> list[np.ndarray]:
    """For each lag, return the bucket of the position that many bytes before each suffix."""
    key_hashes = hash_rows(suffixes.select(keys))
    positions = suffixes["at"].to_numpy()
    sections = (
        (np.maximum(positions - lag, 0) // _SECTION_BYTES).astype(np.uint64)
        for lag in lags
    )
    return [
        to_buckets(combine_hashes(key_hashes, section), n_buckets)
        for section in sections
    ]


def _build_rank_pairs(
    bucket: int,
    ranked: pa.RecordBatch,
    keys: Sequence[str],
    offset: int,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pair each rank in this bucket's sections with the rank ``offset`` bytes later, unless that suffix was unique."""
    join_keys = (factorize_rows(ranked.select(keys)) << 32) + ranked["at"].to_numpy()
    order = np.argsort(join_keys)
    join_keys = join_keys[order]
    right_indices = np.minimum(
        np.searchsorted(join_keys, join_keys + offset), len(join_keys) - 1
    )
    (primary_buckets,) = _section_buckets(ranked, keys, n_buckets, 0)
    keep_mask = (join_keys[right_indices] == join_keys + offset) & (
        primary_buckets[order] == bucket
    )
    pairs = ranked.take(order[keep_mask]).add_column(
        1, "right", ranked["rank"].take(order[right_indices[keep_mask]])
    )
    return pack_rows(
        pairs.rename_columns({"rank": "left"}), np.arange(len(pairs)) // _SECTION_BYTES
    )
