"""Paired bootstrap confidence intervals for the difference in average precision between two scorers.

Both scorers must use the same resamples, but they rank the cases differently. Cases are therefore shuffled to their
segment of each scorer's curve with only a case number, from which ``Resamples`` derives the draw count in every
resample. The shuffle size per case is independent of the number of resamples.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    percentile,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
)

from hushmark.functions.numeric import exact_sum
from hushmark.operators.curves import pr_curve, summarize_curve
from hushmark.operators.frames import join_derived, sum_by
from hushmark.operators.ordering import running_totals
from hushmark.operators.resamples import SHORTFALL, Resamples
from hushmark.runtime import repartition_for_fan_out, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CURVE_KEYS = ["scorer", "sign"]
_SEGMENT_KEYS = [*_CURVE_KEYS, "stretch"]
_SUBSEGMENT_KEYS = [*_SEGMENT_KEYS, "piece"]
_ROUNDING_TOLERANCE = 1e-6


def paired_gap_intervals(
    cases: DataFrame,
    preferred: str,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 42,
    stretch_size: int = 16384,
) -> DataFrame:
    """Compare every other ``scorer`` with the ``preferred`` one on the ``n_cases`` comments that both have scored.

    ``gap`` is the scorer's exact average precision minus the preferred scorer's, and ``ci_low`` and ``ci_high`` bound
    its percentile interval. ``verdict`` is ``better``, ``worse`` or, if the interval contains zero, ``tie``. Every
    resample draws ``n_cases`` cases. The result depends on the data and the seed, not on partitioning.

    Each task processes about ``max(stretch_size, 6 * sqrt(n_cases))`` cases at a time, even when far more cases
    share the same score.
    """
    baseline = cases.where(col("scorer") == preferred).select(
        "comment_id", col("score").alias("preferred_score")
    )
    others = cases.where(col("scorer") != preferred).select(
        "scorer", "comment_id", "label", "score"
    )
    numbered = running_totals(
        others.join(baseline, "comment_id"),
        ["scorer"],
        ["comment_id"],
        {"case_no": lit(1)},
    )
    stacked_scores = stack(lit(2), lit(1), "score", lit(-1), "preferred_score").alias(
        "sign", "score"
    )
    paired = numbered.select(
        "scorer",
        "case_no",
        col("all_case_no").alias("n_cases"),
        "label",
        stacked_scores,
    )
    curves = materialize(pr_curve(paired, _CURVE_KEYS))
    gaps = _resampled_gaps(
        materialize(_assign_case_segments(paired, curves, stretch_size)),
        _Resampler(n_resamples, seed),
    )

    tail = (1 - confidence) / 2
    low = percentile("gap", tail)
    high = percentile("gap", 1 - tail)
    verdict = (
        when(low > _ROUNDING_TOLERANCE, "better")
        .when(high < -_ROUNDING_TOLERANCE, "worse")
        .otherwise("tie")
    )
    intervals = gaps.groupBy("scorer").agg(
        low.alias("ci_low"), high.alias("ci_high"), verdict.alias("verdict")
    )
    observed = summarize_curve(curves, _CURVE_KEYS).groupBy("scorer")
    observed = observed.agg(
        F.max("n_cases").alias("n_cases"),
        F.sum(col("sign") * col("pr_auc")).alias("gap"),
    )
    return observed.join(intervals, "scorer")


def _assign_case_segments(
    paired: DataFrame, curves: DataFrame, segment_size: int
) -> DataFrame:
    """Assign each case a ``block`` by case number, a curve segment (``stretch``) and a subsegment (``piece``).

    Tied scores that span a segment boundary get their own odd-numbered segment, which is split by block if large.
    """

    def bucket_of(rank: Column, n_cases: Column) -> Column:
        return floor(
            rank / greatest(lit(segment_size), ceil(SHORTFALL * sqrt(n_cases)))
        )

    end_rank = col("tp") + col("fp")
    n_cases = col("all_tp") + col("all_fp")
    first = bucket_of(end_rank - col("n_toxic") - col("n_clean"), n_cases)
    last = bucket_of(end_rank - 1, n_cases)
    segment = (2 * last - (first < last).cast("long")).alias("stretch")
    segments = curves.select(
        *_CURVE_KEYS,
        col("threshold").alias("score"),
        segment,
        (last - first > 1).alias("is_large"),
    )

    # Look up each score's segment once per block, so a large tie does not skew the join onto one task.
    blocks = paired.withColumn("block", bucket_of(col("case_no") - 1, col("n_cases")))
    join_keys = [*_CURVE_KEYS, "score", "block"]
    segmented = join_derived(
        blocks,
        join_derived(
            blocks.select(*join_keys).distinct(), segments, [*_CURVE_KEYS, "score"]
        ),
        join_keys,
    )
    return segmented.withColumn(
        "piece", when(col("is_large"), col("block")).otherwise(0)
    ).drop("is_large")


def _resampled_gaps(segmented: DataFrame, resampler: _Resampler) -> DataFrame:
    """Compute each resample's average precision gap from per-segment draw totals and their cumulative offsets."""
    key_schema = "scorer STRING, sign INT, stretch BIGINT, resample BIGINT"
    missing = (
        segmented.select(*_SUBSEGMENT_KEYS)
        .distinct()
        .join(_count_missing_draws(segmented, resampler), "scorer")
    )
    subsegments = (
        repartition_for_fan_out(segmented, *_SUBSEGMENT_KEYS)
        .groupBy(*_SUBSEGMENT_KEYS)
        .cogroup(missing.toDF(*missing.columns).groupBy(*_SUBSEGMENT_KEYS))
    )
    subtotals = subsegments.applyInPandas(
        lambda cases, shortfalls: resampler.totals(cases, shortfalls),
        f"{key_schema}, missing BIGINT, toxic BIGINT, cases BIGINT",
    )
    totals = sum_by(subtotals, *_SEGMENT_KEYS, "resample", "missing")
    window = Window.partitionBy(*_CURVE_KEYS, "resample")
    preceding_sums = {
        f"{name}_above": F.sum(name).over(window.orderBy("stretch")) - col(name)
        for name in ("toxic", "cases")
    }
    offsets = materialize(
        totals.withColumns({**preceding_sums, "all_toxic": F.sum("toxic").over(window)})
    )

    is_tie_segment = col("stretch") % 2 == 1
    tie_contribution = expr(
        "toxic / greatest(all_toxic, 1) * (toxic_above + toxic) / greatest(cases_above + cases, 1)"
    )
    ties = offsets.where(is_tie_segment).select(
        *_SEGMENT_KEYS, "resample", tie_contribution.alias("part")
    )
    grouped_cases, grouped_offsets = (
        repartition_for_fan_out(df.where(~is_tie_segment), *_SEGMENT_KEYS).groupBy(
            *_SEGMENT_KEYS
        )
        for df in (segmented, offsets)
    )
    contributions = grouped_cases.cogroup(grouped_offsets).applyInPandas(
        lambda cases, segment_offsets: resampler.parts(cases, segment_offsets),
        f"{key_schema}, part DOUBLE",
    )
    signed_sum = exact_sum(col("sign") * col("part"))
    return (
        contributions.unionByName(ties)
        .groupBy("scorer", "resample")
        .agg(signed_sum.alias("gap"))
    )


def _count_missing_draws(segmented: DataFrame, resampler: _Resampler) -> DataFrame:
    """Return a ``missing`` array per scorer with the number of uniform draws needed to complete each resample."""
    blocks = repartition_for_fan_out(
        segmented.where(col("sign") == 1), "scorer", "block"
    ).groupBy("scorer", "block")
    shortfalls = blocks.applyInPandas(
        lambda cases: resampler.shortfall(cases),
        "scorer STRING, resample BIGINT, n BIGINT",
    )
    entries = sort_array(
        collect_list(struct("resample", greatest("n", lit(0)).alias("n")))
    )
    return (
        sum_by(shortfalls, "scorer", "resample")
        .groupBy("scorer")
        .agg(entries["n"].alias("missing"))
    )


@dataclass(frozen=True)
class _Resampler:
    """Per-group computations for ``applyInPandas``. Each public method returns one row per resample."""

    n_resamples: int
    seed: int

    def shortfall(self, cases: pd.DataFrame) -> pd.DataFrame:
        """Return the block's case count minus its initial Poisson draw count."""
        n_missing = len(cases) - self._resamples(cases).first_draws(
            cases.case_no.to_numpy()
        )
        return pd.DataFrame(
            {
                "scorer": cases.scorer.iloc[0],
                "resample": np.arange(self.n_resamples),
                "n": n_missing,
            }
        )

    def totals(self, cases: pd.DataFrame, shortfalls: pd.DataFrame) -> pd.DataFrame:
        """Count the total and toxic draws in a subsegment."""
        missing = shortfalls.missing.iloc[0]
        weights = np.column_stack([cases.label, np.ones(len(cases), np.int64)])
        batches = self._resamples(cases).draws(cases.case_no.to_numpy(), missing)
        n_toxic, n_drawn = np.concatenate([counts @ weights for _, counts in batches]).T
        totals = {"missing": missing, "toxic": n_toxic, "cases": n_drawn}
        return pd.DataFrame(
            {
                **cases[_SEGMENT_KEYS].iloc[0],
                "resample": np.arange(self.n_resamples),
                **totals,
            }
        )

    def parts(self, cases: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
        """Compute a segment's contribution to average precision."""
        cases = cases.sort_values("score", ascending=False)
        offsets = offsets.sort_values("resample")
        is_last_in_tie = ~cases.score.duplicated(keep="last").to_numpy()
        sums = []
        toxic_above = offsets[["toxic_above"]].to_numpy()
        cases_above = offsets[["cases_above"]].to_numpy()
        for resample_ids, counts in self._resamples(cases).draws(
            cases.case_no.to_numpy(), offsets.missing.to_numpy()
        ):
            segment_tp = (counts * cases.label.to_numpy()).cumsum(axis=1)[
                :, is_last_in_tie
            ]
            predicted_positives = (
                counts.cumsum(axis=1)[:, is_last_in_tie] + cases_above[resample_ids]
            )
            precision = (segment_tp + toxic_above[resample_ids]) / np.maximum(
                predicted_positives, 1
            )
            sums.append((np.diff(segment_tp, prepend=0) * precision).sum(axis=1))
        contribution = np.concatenate(sums) / np.maximum(
            offsets.all_toxic.to_numpy(), 1
        )
        return offsets[[*_SEGMENT_KEYS, "resample"]].assign(part=contribution)

    def _resamples(self, cases: pd.DataFrame) -> Resamples:
        return Resamples(int(cases.n_cases.iloc[0]), self.n_resamples, self.seed)
