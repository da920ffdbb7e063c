"""Filter a table by an ID list of any size while minimizing the amount of data shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    count,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from hushmark.functions.numeric import total
from hushmark.operators.frames import column, temp_column_name
from hushmark.runtime import get_max_broadcast_bytes

# Estimated size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 96
# Size of a single Spark bitmap.
BITMAP_BITS = 2**15
# Bits per ID in a single-hash Bloom filter. The false positive rate is 39% at the minimum and 3% at the maximum.
_MIN_BITS_PER_ID, _MAX_BITS_PER_ID = 2, 32


def estimate_broadcast_bytes(id_: Column) -> Column:
    """Estimate the size in bytes of an ID in a broadcast hash table."""
    return coalesce(octet_length(id_.cast("string")), lit(0)) + ROW_BYTES


def filter_by_ids(
    df: DataFrame,
    id_col: str,
    ids: DataFrame,
    keep: bool = True,
    size: tuple[int, int] | None = None,
) -> DataFrame:
    """Keep or drop the rows whose ID is in the single-column DataFrame ``ids``, using null-safe equality.

    If the IDs exceed the broadcast limit, a Bloom filter that fits is broadcast instead. Only rows that pass it are
    shuffled for the exact join, which avoids shuffling the text of the other rows. The default limit fits a filter
    for 500 million IDs; beyond that, all rows are shuffled. Every strategy returns the same result.

    If known, pass the ID count and the sum of their ``estimate_broadcast_bytes`` as ``size`` to save a Spark job.
    """
    join_key = temp_column_name()
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    ids = ids.toDF(join_key)
    n_ids, n_bytes = (
        size
        or ids.agg(count("*"), total(estimate_broadcast_bytes(col(join_key)))).first()
    )
    join_condition = column(id_col).eqNullSafe(col(join_key))
    how = "left_semi" if keep else "left_anti"
    if n_bytes <= max_bytes:
        return df.join(broadcast(ids), join_condition, how)

    distinct_ids = ids.distinct().hint("merge")
    n_bitmaps = min(
        math.ceil(n_ids * _MAX_BITS_PER_ID / BITMAP_BITS),
        max_bytes // (BITMAP_BITS // 8 + ROW_BYTES),
    )
    if n_bitmaps * BITMAP_BITS < n_ids * _MIN_BITS_PER_ID:
        return df.join(distinct_ids, join_condition, how)
    candidates, unmatched = _split_by_bloom_filter(df, id_col, ids, n_bitmaps)
    joined = candidates.join(distinct_ids, join_condition, how)
    return joined if keep else joined.union(unmatched)


def _split_by_bloom_filter(
    df: DataFrame, id_col: str, ids: DataFrame, n_bitmaps: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ID might be in ``ids`` and rows whose ID definitely is not."""
    # Cast to a common type, since equal IDs of different types hash differently.
    id_type = df.select(column(id_col)).union(ids).schema[0].dataType

    def hash_to_position(id_: Column) -> tuple[Column, Column]:
        slot = pmod(xxhash64(id_.cast(id_type)), lit(n_bitmaps * BITMAP_BITS)) + 1
        return bitmap_bucket_number(slot), bitmap_bit_position(slot)

    bucket_col = temp_column_name()
    bitmap_col = temp_column_name()
    bucket, bit = hash_to_position(col(ids.columns[0]))
    bitmaps = ids.groupBy(bucket.alias(bucket_col)).agg(
        bitmap_construct_agg(bit).alias(bitmap_col)
    )

    bucket, bit = hash_to_position(column(id_col))
    byte = conv(
        F.hex(substring(col(bitmap_col), shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    with_bitmaps = df.join(broadcast(bitmaps), bucket == col(bucket_col), "left")
    return with_bitmaps.filter(is_set).drop(
        bucket_col, bitmap_col
    ), with_bitmaps.filter(~is_set).drop(bucket_col, bitmap_col)
