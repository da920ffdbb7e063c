"""Exact token counts of whole texts, without producing the tokens."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
)

from hushmark.llm.batches import share, with_computed_columns
from hushmark.llm.long_texts import aggregate_per_original_row, split_by_size
from hushmark.llm.texts import PackedTexts
from hushmark.llm.transducers import load_token_counter

# Letters and digits in every version of Unicode: ASCII, hiragana, katakana, common ideographs and Hangul.
_KNOWN_WORD_CHAR = "[0-9A-Za-zぁ-んァ-ン一-龥가-힣]"
# ASCII punctuation, plus CJK commas and sentence terminators.
_PUNCTUATION = r"[\p{Punct}、。，！？]"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    part_chars: int = 2**16,
) -> DataFrame:
    """Return the ``keys``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each input row. Other columns are ignored.

    Counts match the ``tokenizers`` library for a byte-level BPE file, without added special tokens, truncation or
    padding. A special token string inside a text counts as one token, and a null or empty text has zero tokens.

    Long texts are distributed across the cluster in parts of about ``part_chars`` characters. A part ends where
    whitespace begins or punctuation follows a letter, so unspaced scripts and minified code are split too. The
    transducers return to their start state at these boundaries, so the partial counts can be summed. Only long texts
    are shuffled.
    """
    counter = load_token_counter(tokenizer_path)
    broadcast_counter = share(docs.sparkSession, counter)

    def count_batch(texts: pa.Array) -> list:
        return [broadcast_counter.value.count(PackedTexts.of(texts))]

    def with_counts(df: DataFrame) -> DataFrame:
        sized_df = df.withColumn("n_bytes", octet_length("text").cast("long"))
        return with_computed_columns(
            sized_df, "n_tokens BIGINT", count_batch, col("text"), slice_bytes=2**21
        ).drop("text")

    short_df, long_df = split_by_size(docs, keys, text_col, part_chars)
    part_pattern = lit(
        rf"(?s).{{1,{part_chars}}}+.*?(?:{_word_boundary_pattern(counter.marker.special_strings)}|\z)"
    )
    parts_df = long_df.select(
        "row",
        "key",
        posexplode(regexp_extract_all("text", part_pattern, 0)).alias("number", "text"),
    )
    # Duplicate rows produce identical parts, which are deduplicated map-side before the shuffle distributes them.
    payload_aggs = [F.first(name).alias(name) for name in ("key", "text")]
    parts_df = parts_df.groupBy("row", "number").agg(
        count("*").alias("n_copies"), *payload_aggs
    )
    totals_df = aggregate_per_original_row(
        with_counts(parts_df),
        *(F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")),
    )
    columns = {key: col("key")[key] for key in keys} | {
        name: col(name) for name in ("n_bytes", "n_tokens")
    }
    return (
        with_counts(short_df)
        .unionByName(totals_df.drop("row"))
        .select(*columns.values())
        .toDF(*columns)
    )


def _word_boundary_pattern(special_strings: Sequence[str]) -> str:
    """Build a Java regex for guaranteed word boundaries that cannot fall inside a special token string."""
    pairs = sorted(
        {
            (ord(first), ord(second))
            for string in special_strings
            for first, second in pairwise(string)
        }
    )
    exclusions = "".join(
        rf"(?!(?<=\x{{{first:X}}})\x{{{second:X}}})" for first, second in pairs
    )
    return rf"(?:(?<!\p{{IsWhite_Space}})(?=[ \n])|(?<={_KNOWN_WORD_CHAR})(?={_PUNCTUATION})){exclusions}"
