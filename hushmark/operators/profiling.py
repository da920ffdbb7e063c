"""Corpus profiling before model training: class balance, text lengths and frequent n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile,
    size,
    stddev_samp,
    try_divide,
)

from hushmark.functions.cleaning import OPTIONAL_STAGES, Cleaning
from hushmark.functions.features import Features
from hushmark.operators.corpus import class_counts, fill_missing_splits
from hushmark.operators.ordering import top_k_per_group
from hushmark.operators.text import text_lengths
from hushmark.operators.vocabulary import ngram_frequencies

# Expected toxic ratio per split, bounds inclusive. A value outside this range suggests an incorrect label mapping.
BALANCE_BAND = (0.13, 0.22)

_LOWER_CASE_ONLY = Features(
    Cleaning(skip=tuple(stage for stage in OPTIONAL_STAGES if stage != "lower"))
)


def class_balance(
    corpus: DataFrame, bounds: tuple[float, float] = BALANCE_BAND
) -> DataFrame:
    """Return the row count, class ratios and ``balanced`` flag for each official split, including empty ones."""
    counts = corpus.groupBy("split").agg(count("*").alias("n_rows"), *class_counts())
    return _with_balance_metrics(fill_missing_splits(counts), bounds)


def file_balance(
    accepted: DataFrame, bounds: tuple[float, float] = BALANCE_BAND
) -> DataFrame:
    """Return the class ratios and ``balanced`` flag for each accepted delivery file."""
    n_clean = size(F.filter("records.label_id", lambda label_id: label_id == 0)).cast(
        "long"
    )
    counts = accepted.withColumns(
        {"n_clean": n_clean, "n_toxic": size("records") - n_clean}
    )
    return _with_balance_metrics(counts.drop("records"), bounds)


def _with_balance_metrics(counts: DataFrame, bounds: tuple[float, float]) -> DataFrame:
    n_total = col("n_clean") + col("n_toxic")
    toxic_ratio = try_divide("n_toxic", n_total)
    return counts.withColumns(
        {
            "toxic_ratio": toxic_ratio,
            "clean_ratio": try_divide("n_clean", n_total),
            "balanced": coalesce(toxic_ratio.between(*bounds), lit(False)),
        }
    )


def preview_splits(corpus: DataFrame, k: int = 3) -> DataFrame:
    """Return the first ``k`` comments of each split with both raw and derived columns."""
    preview = top_k_per_group(corpus, ["split"], ["comment_id"], k)
    return preview.select(
        "split", "place", "comment_id", "free_text", "label_id", "text", "label"
    )


def length_stats(corpus: DataFrame) -> DataFrame:
    """Compute the mean, sample stddev, min, max and exact quartiles of raw text length per label and measure.

    ``percentile`` keeps one counter per distinct length, and N characters allow at most about sqrt(2N) distinct
    lengths, so exact quartiles need little memory at any scale.
    """
    stats = (
        text_lengths(corpus, ["label"])
        .groupBy("label", "measure")
        .agg(
            count("*").alias("n"),
            avg("length").alias("mean_len"),
            stddev_samp("length").alias("std_len"),
            F.min("length").alias("min_len"),
            percentile("length", [0.25, 0.5, 0.75]).alias("quartiles"),
            F.max("length").alias("max_len"),
        )
    )
    quartiles = (
        col("quartiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))
    )
    return stats.select(
        "label", "measure", "n", "mean_len", "std_len", "min_len", *quartiles, "max_len"
    )


def top_ngrams_by_class(corpus: DataFrame, k: int = 20, min_docs: int = 5) -> DataFrame:
    """Return each label's ``k`` most frequent n-grams that appear in at least ``min_docs`` of its comments.

    The text is only lowercased, so the raw data can be inspected before deciding how to clean it.
    """
    frequent = ngram_frequencies(corpus, ["label"], _LOWER_CASE_ONLY).filter(
        col("doc_count") >= min_docs
    )
    ranked = top_k_per_group(frequent, ["label"], [desc("term_count"), "ngram"], k)
    return ranked.select("label", "place", "ngram", "term_count", "doc_count")
