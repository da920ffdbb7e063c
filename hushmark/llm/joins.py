"""Joins against narrow tables that grow with the corpus: a broadcast join if small enough, otherwise a shuffle join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from hushmark.operators.frames import temp_column_name
from hushmark.operators.id_filters import ROW_BYTES
from hushmark.runtime import get_max_broadcast_bytes, parallelism


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], salt_by: str, max_rows: int
) -> DataFrame:
    """Left-join ``lookup_df``, which must have unique join keys and at most ``max_rows`` rows of a few numeric columns.

    Above the broadcast threshold, the join keys are salted with a hash of the ``salt_by`` column, and each lookup row
    is replicated only to the salt values that occur for its key. This spreads hot keys across tasks to avoid skew.
    """
    spark = df.sparkSession
    if max_rows * ROW_BYTES <= get_max_broadcast_bytes(spark):
        return df.join(broadcast(lookup_df), keys, "left")
    salt_col = temp_column_name()
    salted_df = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(parallelism(spark)))
    )
    salted_lookup_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df.hint("merge"), keys)
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*keys, salt_col], "left"
    ).drop(salt_col)
