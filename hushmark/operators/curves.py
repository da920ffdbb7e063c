"""Exact precision-recall curves for any scorer, and the metrics and thresholds derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from hushmark.functions.numeric import safe_divide, total
from hushmark.operators.corpus import class_counts
from hushmark.operators.lookup import LookupTable
from hushmark.operators.metrics import COMPARISON_PROBABILITY
from hushmark.operators.ordering import running_totals

PRECISION_FLOOR = 0.80

# Avoids division by zero in F1 when precision and recall are both 0.
_F1_EPSILON = 1e-9


def pr_curve(
    cases: DataFrame, group_columns: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return one curve point per group and distinct score, classifying cases at or above that ``threshold`` as toxic.

    Besides ``tp``, ``fp``, ``precision``, ``recall`` and ``f1``, each point has the class counts at exactly its score
    (``n_toxic``, ``n_clean``) and for the whole group (``all_tp``, ``all_fp``). Tied scores are aggregated before the
    shuffle, and no group is sorted in a single task.
    """
    points = cases.groupBy(*group_columns, col(score).alias("threshold")).agg(
        *class_counts()
    )
    curve = running_totals(
        points,
        group_columns,
        [-col("threshold")],
        {"tp": col("n_toxic"), "fp": col("n_clean")},
    )
    precision = safe_divide("tp", col("tp") + col("fp"))
    recall = safe_divide("tp", "all_tp")
    f1 = 2 * precision * recall / (precision + recall + _F1_EPSILON)
    return curve.withColumns({"precision": precision, "recall": recall, "f1": f1})


def summarize_curve(
    curve: DataFrame,
    group_columns: Sequence[str] = (),
    floor: float = PRECISION_FLOOR,
    cut: float = COMPARISON_PROBABILITY,
) -> DataFrame:
    """Compute each group's curve metrics in a single aggregation.

    - ``n_cases`` and ``n_toxic``.
    - ``pr_auc``: step-wise average precision. MLlib's ``areaUnderPR`` interpolates and gives a different value.
    - ``best``: the point with the highest F1.
    - ``at_floor``: the point with the highest recall at a precision of at least ``floor``; null if there is none.
    - ``f1_at_cut``: F1 at the fixed threshold ``cut``, a baseline that needs no tuning.

    Ties between points are broken by the lowest threshold.
    """
    point = struct("threshold", "precision", "recall", "f1", "tp", "fp")
    tie_breaker = -col("threshold")
    n_cases = col("n_toxic") + col("n_clean")
    predicted_toxic = col("threshold") >= cut
    return curve.groupBy(*group_columns).agg(
        total(n_cases).alias("n_cases"),
        total("n_toxic").alias("n_toxic"),
        safe_divide(F.sum(col("n_toxic") * col("precision")), F.sum("n_toxic")).alias(
            "pr_auc"
        ),
        max_by(point, struct("f1", tie_breaker)).alias("best"),
        max_by(
            point, when(col("precision") >= floor, struct("recall", tie_breaker))
        ).alias("at_floor"),
        safe_divide(
            2 * F.sum(when(predicted_toxic, col("n_toxic"))),
            F.sum(when(predicted_toxic, n_cases)) + F.sum("n_toxic"),
        ).alias("f1_at_cut"),
    )


def ranking_summary(
    cases: DataFrame,
    group_columns: Sequence[str] = (),
    score: str = "score",
    floor: float = PRECISION_FLOOR,
    cut: float = COMPARISON_PROBABILITY,
) -> DataFrame:
    """Compute the ``summarize_curve`` metrics directly from cases with a score and a ``label``."""
    return summarize_curve(
        pr_curve(cases, group_columns, score), group_columns, floor, cut
    )


def average_precision(
    cases: DataFrame, group_columns: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return ``n_cases``, ``n_toxic`` and ``pr_auc`` per group."""
    return ranking_summary(cases, group_columns, score).select(
        *group_columns, "n_cases", "n_toxic", "pr_auc"
    )


def best_f1_threshold(
    cases: DataFrame, group_columns: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return each group's operating point: the ``threshold`` with the highest F1, and its metrics."""
    return (
        ranking_summary(cases, group_columns, score)
        .select(*group_columns, "best.*")
        .drop("tp", "fp")
    )


def precision_floor_threshold(
    cases: DataFrame,
    group_columns: Sequence[str] = (),
    score: str = "score",
    floor: float = PRECISION_FLOOR,
) -> DataFrame:
    """Return the threshold that maximises recall at a precision of at least ``floor``, if that is ``reachable``.

    This is the conservative alternative to ``best_f1_threshold``.
    """
    summary = ranking_summary(cases, group_columns, score, floor)
    reachable = col("at_floor").isNotNull().alias("reachable")
    return summary.select(
        *group_columns,
        reachable,
        "at_floor.threshold",
        "at_floor.precision",
        "at_floor.recall",
    )


def tune_thresholds(dev_cases: DataFrame, group_column: str) -> LookupTable:
    """Build a lookup table of each group's best-F1 ``threshold`` for ``apply_thresholds``."""
    return LookupTable.measure(
        best_f1_threshold(dev_cases, [group_column]).select(group_column, "threshold"),
        group_column,
    )


def apply_thresholds(cases: DataFrame, thresholds: LookupTable) -> DataFrame:
    """Add each group's ``threshold`` and the ``blocked`` flag, dropping cases whose group has no threshold."""
    with_threshold = thresholds.attach(cases).filter(col("threshold").isNotNull())
    return with_threshold.withColumn("blocked", col("score") >= col("threshold"))
