"""Classification metrics at a fixed threshold.

Toxic is the positive class. Most comments are clean, so accuracy alone overstates any model's performance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, isnan, lit, struct, when

from hushmark.functions.numeric import safe_divide, total
from hushmark.operators.corpus import class_counts, fill_missing_splits
from hushmark.operators.frames import drop_exact_duplicates, alias_columns

# Maps each confusion matrix cell to its (label, prediction) pair.
CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRICS = ("precision", "recall", "f1")

COMPARISON_PROBABILITY = 0.5


def scored_cases(scores: DataFrame, corpus: DataFrame) -> DataFrame:
    """Join other classifiers' scores to the ``split`` and ``label`` of their comments. Supports streaming input.

    Null and NaN scores are dropped, and identical score rows are deduplicated.
    """
    valid_scores = drop_exact_duplicates(
        scores.filter(col("score").isNotNull() & ~isnan("score")),
        "comment_id",
        "scorer",
    )
    return valid_scores.join(
        corpus.select("comment_id", "split", "label"), "comment_id"
    )


def confusion_counts(
    examples: DataFrame,
    group_cols: Sequence[str],
    predicted: Column,
    pooled: bool = False,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, where ``predicted`` is true for rows classified as toxic.

    Each row is one example with a ``label`` or, if ``pooled``, holds pre-aggregated ``n_clean`` and ``n_toxic`` counts.
    """
    label_counts = (
        (col("n_clean"), col("n_toxic")) if pooled else (1 - col("label"), col("label"))
    )
    cells = {
        name: total(when(predicted == bool(pred), label_counts[label]))
        for name, (label, pred) in CELLS.items()
    }
    return examples.groupBy(*group_cols).agg(*alias_columns(cells))


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts. A metric is 0 when its denominator is 0."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts.withColumns(
        {
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def class_metrics(
    examples: DataFrame,
    group_cols: Sequence[str],
    threshold: float = COMPARISON_PROBABILITY,
) -> DataFrame:
    """Compute confusion counts and metrics per group, classifying ``score >= threshold`` as toxic."""
    return with_class_metrics(
        confusion_counts(examples, group_cols, col("score") >= threshold)
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group with ``label``, ``predicted`` and ``n``. Nulls become 0."""
    cells = (
        struct(
            lit(label).alias("label"),
            lit(pred).alias("predicted"),
            coalesce(name, lit(0)).alias("n"),
        )
        for name, (label, pred) in CELLS.items()
    )
    return counts.select(*group_cols, inline(array(*cells)))


def majority_baseline(corpus: DataFrame) -> DataFrame:
    """Compute dev and test metrics for a baseline that always predicts the majority train label (clean on a tie)."""
    split_counts = corpus.groupBy("split").agg(*class_counts())
    train_counts = split_counts.filter(col("split") == "train").first()
    majority_label = int(
        train_counts is not None and train_counts.n_toxic > train_counts.n_clean
    )
    cells = {
        name: (
            col("n_toxic" if label else "n_clean")
            if pred == majority_label
            else lit(0).cast("long")
        )
        for name, (label, pred) in CELLS.items()
    }
    held_out = fill_missing_splits(split_counts).filter(col("split") != "train")
    counts = held_out.select(
        "split", lit(majority_label).alias("majority_label"), *alias_columns(cells)
    )
    n_correct = col("tp") + col("tn")
    n_incorrect = col("fp") + col("fn")
    return with_class_metrics(counts).withColumn(
        "accuracy", safe_divide(n_correct, n_correct + n_incorrect)
    )
