"""DataFrame transformations for text cleaning and tokenization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    size,
    stack,
)

from hushmark.functions.cleaning import STAGES, Cleaning, words
from hushmark.functions.numeric import total
from hushmark.functions.tokens import (
    TOKEN,
    count_tokens,
    or_empty,
    tokenize_with_offsets,
    tokens,
)
from hushmark.operators.frames import stacked_aggregates


def normalize(
    df: DataFrame, text_col: str = "text", cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Add the ``cleaned`` text and its word count, ``n_words``."""
    cleaned = df.withColumn("cleaned", cleaning.clean(text_col))
    return cleaned.withColumn("n_words", size(words("cleaned")).cast("long"))


def cleaning_stage_counts(df: DataFrame) -> DataFrame:
    """Count changed texts, blank texts and remaining characters after each cleaning stage."""
    stages_df = df.select(or_empty("text").alias("raw"))
    prev_col = "raw"
    stage_metrics = []
    for stage_no, (stage, transform) in enumerate(STAGES.items(), start=1):
        stages_df = stages_df.withColumn(stage, transform(col(prev_col)))
        metrics = {
            "stage_no": lit(stage_no),
            "stage": lit(stage),
            "n_changed": count_if(col(stage) != col(prev_col)),
            "n_blank": count_if(~col(stage).rlike(TOKEN)),
            "chars_after": total(length(stage)),
        }
        stage_metrics.append(metrics)
        prev_col = stage
    return stacked_aggregates(stages_df, stage_metrics)


def token_spans(df: DataFrame, keys: Sequence[str], **per_token: Column) -> DataFrame:
    """Return one row per token of ``text`` with a 1-based ``token_no``, ``word`` and end-exclusive code point offsets.

    Each ``per_token`` array has one entry per token and becomes a column. No sort or shuffle is needed.
    """
    exploded = df.select(
        *keys,
        posexplode(tokenize_with_offsets("text", **per_token)).alias("_at", "_token"),
    )
    return exploded.select(*keys, (col("_at") + 1).alias("token_no"), "_token.*")


def distinct_tokens(df: DataFrame) -> DataFrame:
    """Return each distinct raw token as ``word``, with its number of ``occurrences``."""
    return (
        df.select(explode(tokens("text")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def text_lengths(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each text's ``length`` in two rows, one per ``measure``: ``chars`` (code points) and ``tokens``."""
    lengths = stack(
        lit(2),
        lit("chars"),
        length(or_empty("text")).cast("long"),
        lit("tokens"),
        count_tokens("text"),
    )
    return df.select(*group_cols, lengths.alias("measure", "length"))
