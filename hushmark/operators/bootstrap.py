"""Bootstrap confidence interval for average precision, computed without replicating the data.

Resampling changes the weight of each case, not the sort order. The curve is therefore sorted once and split
into segments, and each segment samples its own portion of every resample.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, percentile

from hushmark.errors import DataError
from hushmark.functions.numeric import exact_sum
from hushmark.operators.curves import pr_curve, summarize_curve
from hushmark.runtime import repartition_for_fan_out

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def average_precision_interval(
    cases: DataFrame,
    score: str = "score",
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 42,
    stretch_size: int = 4096,
) -> DataFrame:
    """Return one row with ``n_cases``, the exact ``pr_auc`` and its percentile interval (``ci_low``, ``ci_high``).

    Every resample draws exactly ``n_cases`` cases with replacement. The result is deterministic for a given
    dataset and seed, regardless of partitioning or task retries.
    """
    curve = pr_curve(cases, score=score)
    summary = summarize_curve(curve).first()
    if not summary.n_cases:
        raise DataError("An interval needs at least one scored case.")

    def resample_segment(points: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "resample": np.arange(n_resamples),
                "part": _partial_average_precision(points, n_resamples, seed),
            }
        )

    segment_id = floor((col("tp") + col("fp") - 1) / stretch_size).alias("stretch")
    points = curve.select(
        segment_id, "n_toxic", "n_clean", "tp", "fp", "all_tp", "all_fp"
    )
    partial_sums = (
        repartition_for_fan_out(points, "stretch")
        .groupBy("stretch")
        .applyInPandas(resample_segment, "resample BIGINT, part DOUBLE")
    )
    resampled = partial_sums.groupBy("resample").agg(
        exact_sum(col("part")).alias("pr_auc")
    )
    tail_probability = (1 - confidence) / 2
    return resampled.agg(
        lit(summary.n_cases).cast("long").alias("n_cases"),
        lit(summary.pr_auc).alias("pr_auc"),
        percentile("pr_auc", tail_probability).alias("ci_low"),
        percentile("pr_auc", 1 - tail_probability).alias("ci_high"),
    )


def _partial_average_precision(
    points: pd.DataFrame, n_resamples: int, seed: int
) -> np.ndarray:
    """Return one curve segment's contribution to the average precision of each resample."""
    points = points.sort_values(["tp", "fp"])
    first, last = points.iloc[0], points.iloc[-1]
    n_cases = first.all_tp + first.all_fp
    toxic_draws = np.random.default_rng(seed).binomial(
        n_cases, first.all_tp / n_cases, n_resamples
    )

    # Precision is only evaluated at points with a toxic case.
    toxic_points = points[points.n_toxic > 0]
    tp = count_draws_above(
        [first.tp - first.n_toxic, *toxic_points.tp, last.tp],
        first.all_tp,
        toxic_draws,
        (seed, 1),
    )
    fp = count_draws_above(
        [first.fp - first.n_clean, *toxic_points.fp, last.fp],
        first.all_fp,
        n_cases - toxic_draws,
        (seed, 2),
    )
    precision = tp / np.maximum(tp + fp, 1)
    return (np.diff(tp) * precision[:, 1:]).sum(axis=1) / np.maximum(toxic_draws, 1)


def count_draws_above(
    ranks: list[int], class_size: int, draws: np.ndarray, seed: tuple[int, int]
) -> np.ndarray:
    """Count, per resample and rank, the uniform ``draws`` from one class that fall in its top ``rank`` cases."""
    count_at_boundary = partial(
        _count_draws_above_boundary, class_size=class_size, draws=draws, seed=seed
    )
    start_counts = count_at_boundary(ranks[0])
    end_counts = count_at_boundary(ranks[-1])
    probabilities = np.diff(ranks, prepend=ranks[0]) / max(ranks[-1] - ranks[0], 1)
    segment_draws = np.random.default_rng([*seed, 1, ranks[0]]).multinomial(
        end_counts - start_counts, probabilities
    )
    return start_counts[:, None] + segment_draws.cumsum(axis=1)


def _count_draws_above_boundary(
    rank: int, class_size: int, draws: np.ndarray, seed: tuple[int, int]
) -> np.ndarray:
    """Count the draws above a segment boundary. Adjacent segments must get the same count without coordination.

    The draws are split binomially by repeatedly bisecting the class. Each split is seeded by its rank range,
    so every task that evaluates it gets the same result.
    """
    low = 0
    high = class_size
    draws_above = np.zeros_like(draws)
    while low < rank < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([*seed, 2, low, high]).binomial(
            draws, (middle - low) / (high - low)
        )
        if rank < middle:
            high, draws = middle, left_draws
        else:
            low = middle
            draws = draws - left_draws
            draws_above = draws_above + left_draws
    return draws_above + draws if rank >= high else draws_above
