"""Shuffle and sort narrow numeric rows that far outnumber the documents.

Spark adds a microsecond or two of overhead to every row it shuffles, sorts and stores. To amortize this, the rows that
one task sends to another are combined into a single *packed* row: a ``bucket`` id plus an array of values per column,
or raw bytes for integer columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    StructField,
    StructType,
)

from hushmark.llm.batches import share
from hushmark.llm.texts import PackedTexts, combine_hashes, dense_ids
from hushmark.operators.frames import prefetch_batches
from hushmark.runtime import materialize

# Explodes a batch into rows. With a downsampling factor n > 1, emits about 1 in n rows, drawn from the whole batch.
ExplodeFn = Callable[[pa.RecordBatch, int], Iterable[pa.RecordBatch]]

_SAMPLES_PER_RANGE, _THINNING = 128, 16


def packed_schema(schema: StructType) -> StructType:
    """Return the packed-row schema for ``schema``."""
    dtypes = (field.dataType for field in schema)
    dtypes = (
        BinaryType() if isinstance(dtype, IntegralType) else ArrayType(dtype)
        for dtype in dtypes
    )
    return StructType(
        [*StructType.fromDDL("bucket INT"), *map(StructField, schema.names, dtypes)]
    )


def pack_rows(rows: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack ``rows`` into one row per bucket, preserving order within each bucket. The input must not contain nulls."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    offsets = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(rows))

    def pack_column(values: pa.Array) -> pa.Array:
        if not pa.types.is_integer(values.type):
            return pa.ListArray.from_arrays(offsets, values)
        return (
            PackedTexts(
                values.to_numpy().view(np.uint8), offsets * values.type.byte_width
            )
            .to_arrow()
            .cast(pa.binary())
        )

    return pa.record_batch(
        [buckets[offsets[:-1]], *map(pack_column, rows.take(order))],
        ["bucket", *rows.schema.names],
    )


def unpack(packed: pa.RecordBatch, schema: StructType) -> pa.RecordBatch:
    """Expand a batch of packed rows back into rows of ``schema``."""

    def unpack_column(field: pa.Field) -> pa.Array | np.ndarray:
        if not pa.types.is_integer(field.type):
            return packed[field.name].flatten()
        return PackedTexts.of(packed[field.name]).data.view(
            field.type.to_pandas_dtype()
        )

    return pa.record_batch(
        list(map(unpack_column, to_arrow_schema(schema))), schema.names
    )


def hash_rows(rows: pa.RecordBatch) -> np.ndarray:
    """Return a 64-bit hash of each row that is deterministic across tasks."""
    columns = (values.to_numpy(zero_copy_only=False) for values in rows.columns)
    return reduce(combine_hashes, map(pd.util.hash_array, columns))


def factorize_rows(rows: pa.RecordBatch) -> np.ndarray:
    """Assign each distinct row a dense, zero-based id in order of first appearance."""
    return reduce(
        lambda first, second: dense_ids((first << 32) + second),
        map(dense_ids, rows.columns),
    )


def to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``n_buckets`` buckets."""
    return (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32


def map_buckets(
    packed_df: DataFrame,
    schema: StructType,
    n_buckets: int,
    bucket_fn: Callable[[int, pa.RecordBatch], pa.RecordBatch],
    result_schema: StructType,
) -> DataFrame:
    """Shuffle each bucket to its own partition and call ``bucket_fn`` with the bucket id and all its unpacked rows."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            bucket_id = buffered[0]["bucket"][0].as_py()
            rows = unpack(pa.concat_batches(buffered), schema)
            buffered.clear()
            yield bucket_fn(bucket_id, rows)

    return packed_df.repartitionById(n_buckets, "bucket").mapInArrow(
        process_partition, result_schema
    )


@dataclass(frozen=True)
class SortedRange:
    """One range partition's ``rows``, sorted by key. ``classes`` holds a dense, zero-based id for each row's key.

    ``ranks`` preserve key order and equality across all ranges. A key flagged by ``is_split`` may also have rows in
    other ranges; every other key is fully contained in this one.
    """

    rows: pa.RecordBatch
    classes: np.ndarray
    ranks: np.ndarray
    is_split: np.ndarray


class RangeSort:
    """A sample sort, by BIGINT ``key`` columns, of the ``schema`` rows that ``explode_fn`` generates from ``source``.

    A first pass samples the keys and picks evenly spaced samples as boundaries of ranges of about ``range_rows`` rows.
    A hot key with more rows than that is the boundary of several ranges and is spread across them to avoid skew.
    One boundary key per task is collected to the driver and broadcast.
    """

    def __init__(
        self,
        source: DataFrame,
        explode_fn: ExplodeFn,
        schema: StructType,
        key: Sequence[str],
        range_rows: int,
    ) -> None:
        sample_interval = max(range_rows // _SAMPLES_PER_RANGE, 1)
        downsample_factor = min(sample_interval, _THINNING)

        def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng()
            for rows in (
                rows
                for batch in batches
                for rows in explode_fn(batch, downsample_factor)
            ):
                yield rows.select(key).filter(
                    rng.random(len(rows)) < downsample_factor / sample_interval
                )

        sampled_df = materialize(
            source.mapInArrow(sample_keys, StructType([schema[name] for name in key]))
        )
        sorted_df = sampled_df.orderBy(*key).coalesce(
            1 + sampled_df.count() // range_rows
        )
        boundary_keys = sorted_df.where(
            (monotonically_increasing_id() + 1) % (range_rows // sample_interval) == 0
        ).toArrow()
        boundaries = share(source.sparkSession, np.sort(_as_records(boundary_keys)))

        def partition_by_range(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                rows
                for batch in prefetch_batches(batches)
                for rows in explode_fn(batch, 1)
            ):
                # Presorting by the first key column speeds up the boundary search and improves compression.
                rows = rows.take(np.argsort(rows[key[0]].to_numpy()))
                range_ids, n_matches = _search_boundaries(
                    boundaries.value, rows.select(key)
                )
                split_idx = np.flatnonzero(n_matches)
                range_ids[split_idx] += hash_rows(rows.take(split_idx)).view(
                    np.int64
                ) % (n_matches[split_idx] + 1)
                yield pack_rows(rows, range_ids)

        self.n_ranges = len(boundary_keys) + 1
        self._packed = source.mapInArrow(partition_by_range, packed_schema(schema))
        self._schema = schema
        self._key = key
        self._borders = boundaries

    def per_range(
        self, range_fn: Callable[[SortedRange], pa.RecordBatch], schema: StructType
    ) -> DataFrame:
        """Apply ``range_fn`` to each sorted range and return the results as a DataFrame with ``schema``."""
        key, boundaries = self._key, self._borders

        def process_range(range_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
            sort_keys = reduce(
                _lexicographic_keys, (rows[name].to_numpy() for name in key)
            )
            order = np.argsort(sort_keys)
            rows, group_ids = rows.take(order), np.append(
                0, np.cumsum(np.diff(sort_keys[order]) != 0)
            )
            first_range_ids, n_matches = _search_boundaries(
                boundaries.value, rows.select(key)
            )
            ranks = np.where(
                n_matches > 0,
                (2 * first_range_ids + 1) << 32,
                (2 * range_id << 32) + group_ids,
            )
            return range_fn(SortedRange(rows, group_ids, ranks, n_matches > 0))

        return map_buckets(
            self._packed, self._schema, self.n_ranges, process_range, schema
        )


def _lexicographic_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each ``(first, second)`` pair as an integer sort key that preserves lexicographic order."""
    return (np.unique_inverse(first).inverse_indices << 32) + np.unique_inverse(
        second
    ).inverse_indices


def _as_records(keys: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.rec.fromarrays(
        [values.to_numpy() for values in keys.columns], names=keys.schema.names
    )


def _search_boundaries(
    boundaries: np.ndarray, keys: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Count the boundaries less than each key, and those equal to it. The first key column usually suffices."""
    leading_col = boundaries[keys.schema.names[0]]
    lower, upper = (
        np.searchsorted(leading_col, keys[0].to_numpy(), side)
        for side in ("left", "right")
    )
    tied_idx = np.flatnonzero(lower < upper)
    full_keys = _as_records(keys.take(tied_idx))
    lower[tied_idx], upper[tied_idx] = (
        np.searchsorted(boundaries, full_keys, side) for side in ("left", "right")
    )
    return lower, upper - lower


def min_per_group(values: pa.Array, group_ids: np.ndarray) -> pa.Array:
    """Return the minimum value in each row's group. ``group_ids`` must be dense and zero-based."""
    grouped = pa.table({"class": group_ids, "value": values}).group_by(
        "class", use_threads=False
    )
    return (
        grouped.aggregate([("value", "min")])
        .sort_by("class")["value_min"]
        .combine_chunks()
        .take(group_ids)
    )
