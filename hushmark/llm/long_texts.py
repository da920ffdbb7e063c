"""Helpers for distributing chunks of long texts across the cluster and aggregating their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    first,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)

from hushmark.llm.batches import sanitize_text
from hushmark.operators.frames import column


def split_by_size(
    docs_df: DataFrame, keys: Sequence[str], text_col: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into texts of at most ``max_bytes`` and longer ones, each with a ``key`` struct and ``text``.

    Long documents also get ``row``, a digest of both columns. It distinguishes rows even when keys are null or
    duplicated, and is deterministic across task retries.
    """
    keyed_df = docs_df.select(
        struct(*map(column, keys)).alias("key"),
        column(text_col).cast("string").alias("text"),
    )
    is_long = coalesce(octet_length("text") > max_bytes, lit(False))
    short_df, long_df = (
        keyed_df.filter(condition).withColumn("text", sanitize_text("text"))
        for condition in (~is_long, is_long)
    )
    return short_df, long_df.withColumn("row", row_digest())


def row_digest() -> Column:
    """Return the SHA-256 digest of the ``key`` and ``text`` columns."""
    return unhex(sha2(concat(to_json("key"), col("text").cast("string")), 256))


def aggregate_per_original_row(chunks_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group chunks by ``row`` and return ``row``, ``key`` and the aggregates, repeated ``n_copies`` times."""
    agg_df = chunks_df.groupBy("row").agg(
        first("key").alias("key"), F.max("n_copies").alias("n_copies"), *aggregates
    )
    return agg_df.withColumn("copy", explode(sequence(lit(1), "n_copies"))).drop(
        "n_copies", "copy"
    )
