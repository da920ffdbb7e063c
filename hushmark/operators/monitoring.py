"""Daily monitoring of live traffic: drift from the training data, and sketches for sizing and spot checks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    split,
    when,
)

from hushmark.functions.features import Features
from hushmark.functions.numeric import safe_divide, utc_day
from hushmark.operators.frames import stacked_aggregates
from hushmark.operators.model import Model, Threshold
from hushmark.operators.pieces import (
    PIECE_COLUMNS,
    cleaned_piece,
    explode_features,
    explode_pieces,
)
from hushmark.operators.text import text_lengths
from hushmark.runtime import repartition_for_fan_out

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_BITS = 14


def vocabulary_drift(
    messages: DataFrame, model: Model, threshold: Threshold
) -> DataFrame:
    """Compute daily out-of-vocabulary statistics. A rising ``unknown_share`` means the model needs retraining."""
    per_message = model.weights.sum_texts(
        _with_utc_day(messages), ["message_id", "utc_day"]
    )
    n_unknown = F.sum(col("n_ngrams") - col("n_known"))
    return per_message.groupBy("utc_day").agg(
        count("*").alias("n_messages"),
        F.sum("n_ngrams").alias("n_ngrams"),
        n_unknown.alias("n_unknown"),
        safe_divide(n_unknown, F.sum("n_ngrams")).alias("unknown_share"),
        count_if(col("n_known") == 0).alias("n_no_signal"),
        count_if(threshold.blocks(col("weight") + model.bias)).alias("n_blocked"),
    )


def blocked_by_threshold(
    messages: DataFrame, model: Model, thresholds: Mapping[str, Threshold]
) -> DataFrame:
    """Count the messages each named threshold would block per day, to compare the resulting moderation workloads."""
    margins = model.margins(_with_utc_day(messages), ["message_id", "utc_day"])
    aggregates = [
        {
            "rule": lit(name),
            "threshold": lit(threshold.margin),
            "n_messages": count("*"),
            "n_blocked": count_if(threshold.blocks(col("margin"))),
        }
        for name, threshold in thresholds.items()
    ]
    return stacked_aggregates(margins, aggregates, ["utc_day"]).withColumn(
        "block_rate", safe_divide("n_blocked", "n_messages")
    )


def length_quantiles(
    messages: DataFrame,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate text length quantiles per day and measure.

    Each estimate is an observed length within ``rank_error * n`` ranks of the exact quantile.
    """
    estimates = percentile_approx("length", list(quantiles), math.ceil(1 / rank_error))
    daily = text_lengths(_with_utc_day(messages), ["utc_day"]).groupBy(
        "utc_day", "measure"
    )
    daily = daily.agg(count("*").alias("n"), estimates.alias("estimate"))
    pairs = inline(arrays_zip(lit(list(quantiles)).alias("quantile"), "estimate"))
    return daily.select("utc_day", "measure", "n", pairs).select(
        "utc_day", "measure", "quantile", "n", "estimate"
    )


def vocabulary_growth(
    messages: DataFrame, features: Features = Features()
) -> DataFrame:
    """Compute cumulative counts by day: exact for messages, approximate for distinct words and n-grams.

    A token matters only on the day it first appears, so it is cleaned and split into n-grams once, and redelivered
    messages need no prior deduplication. Daily sketches are then merged by a window over one row per calendar day.
    """
    dated_messages = _with_utc_day(messages)
    pieces = explode_pieces(dated_messages, ["utc_day"], features.cleaning)
    first_seen = repartition_for_fan_out(
        pieces.groupBy(*PIECE_COLUMNS).agg(F.min("utc_day").alias("utc_day"))
    )
    cleaned = first_seen.select(
        "utc_day", cleaned_piece(features.cleaning).alias("cleaned")
    )
    words = cleaned.select(
        "utc_day", explode(split("cleaned", " ")).alias("word")
    ).filter(col("word") != "")
    ngrams = words.select(
        "*", posexplode_outer(features.extract(col("word"))).alias("_at", "ngram")
    )
    sketches = ngrams.groupBy("utc_day").agg(
        hll_sketch_agg(
            when(coalesce("_at", lit(0)) == 0, col("word")), _HLL_BITS
        ).alias("est_words"),
        hll_sketch_agg("ngram", _HLL_BITS).alias("est_ngrams"),
    )
    counts = dated_messages.groupBy("utc_day").agg(
        count_distinct("message_id").alias("n_messages")
    )
    daily = counts.join(sketches, "utc_day", "left")
    window = Window.orderBy("utc_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name).over(window)).alias(name)
        for name in sketches.columns[1:]
    )
    return daily.select(
        "utc_day", F.sum("n_messages").over(window).alias("n_messages"), *estimates
    )


def frequent_ngrams(
    rows: DataFrame,
    group_cols: Sequence[str],
    features: Features = Features(),
    min_share: float = 0.002,
) -> DataFrame:
    """Return, per group, every n-gram with at least ``min_share`` of all occurrences, and none below half of that.

    Each task keeps a fixed-size frequent-items sketch, so the n-gram rows are not shuffled. With ``16 / min_share``
    counters, the error in ``est_count`` is at most ``min_share / 4`` times the exact ``total``.
    """
    ngrams = explode_features(
        rows.select(*group_cols, features.cleaning.clean("text").alias("cleaned")),
        features,
    )
    k = math.ceil(2 / min_share)
    n_counters = math.ceil(16 / min_share)
    top_k = call_function("approx_top_k", col("ngram"), lit(k), lit(n_counters))
    grouped = ngrams.filter(col("ngram").isNotNull()).groupBy(*group_cols)
    items = grouped.agg(count("*").alias("total"), top_k.alias("_items")).select(
        "*", inline("_items")
    )
    frequent = items.filter(col("count") >= 0.75 * min_share * col("total"))
    return frequent.select(
        *group_cols,
        col("item").alias("ngram"),
        col("count").alias("est_count"),
        "total",
    )


def _with_utc_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("utc_day", utc_day(col("received_at")))
