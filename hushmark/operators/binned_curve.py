"""A precision-recall curve on a fixed number of bins, for dev sets too large to sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    desc,
    expr,
    get,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from hushmark.functions.numeric import safe_divide
from hushmark.operators.corpus import class_counts
from hushmark.operators.lookup import LookupTable
from hushmark.runtime import materialize


def approx_operating_point(
    cases: DataFrame, group_col: str, n_cuts: int = 1024
) -> DataFrame:
    """Compute ``n_cases``, a near-optimal ``threshold`` with its exact ``f1``, and ``est_pr_auc`` for each group.

    Cut points are quantiles of the toxic scores, so they adapt to scores concentrated near 0 or 1. Scores equal to a
    cut point get their own bin, so ties are exact, and a bin between two cut points holds about ``1 / n_cuts`` of the
    toxic cases. This keeps F1 within about ``2 / n_cuts`` of the optimum, and the average precision error within about
    ``ln(n_cuts) / n_cuts``.
    """
    cases = materialize(cases.select(group_col, "score", "label"))
    probabilities = expr(
        f"array({', '.join(f'{i / n_cuts!r}D' for i in range(n_cuts + 1))})"
    )
    quantiles = array_distinct(percentile_approx("score", probabilities, 16 * n_cuts))
    cut_points = (
        cases.filter(col("label") == 1).groupBy(group_col).agg(quantiles.alias("cuts"))
    )
    binned = LookupTable.measure(cut_points, group_col, array_bytes=9 * n_cuts).attach(
        cases
    )
    binned = binned.withColumn(
        "_cut", _count_at_most(col("cuts"), col("score"), n_cuts + 1)
    )
    is_on_cut = get("cuts", col("_cut") - 1).eqNullSafe(col("score"))
    bins = binned.groupBy(group_col, "_cut", is_on_cut.alias("_on_cut")).agg(
        F.min("score").alias("threshold"), *class_counts()
    )

    cumulative_window = Window.partitionBy(group_col).orderBy(desc("threshold"))
    n_toxic = col("n_toxic")
    bin_size = col("n_toxic") + col("n_clean")
    tp = F.sum(n_toxic).over(cumulative_window)
    predicted_positives = F.sum(bin_size).over(cumulative_window)
    # Tied cases share a rank. Between cut points, assume half of the bin's other cases score below each toxic case.
    fraction_below = when(col("_on_cut"), 0.0).otherwise(0.5)
    curve_points = bins.withColumns(
        {
            "precision": (tp - fraction_below * (n_toxic - 1))
            / (predicted_positives - fraction_below * (bin_size - 1)),
            "f1": 2
            * tp
            / (
                predicted_positives + F.sum(n_toxic).over(Window.partitionBy(group_col))
            ),
        }
    )
    return curve_points.groupBy(group_col).agg(
        F.sum(bin_size).alias("n_cases"),
        max_by("threshold", struct("f1", -col("threshold"))).alias("threshold"),
        F.max("f1").alias("f1"),
        safe_divide(F.sum(n_toxic * col("precision")), F.sum(n_toxic)).alias(
            "est_pr_auc"
        ),
    )


def _count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the entries of an ascending array that are at most ``value`` by binary search. Return 0 for a null array."""
    strides = lit([2**power for power in reversed(range(max_size.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
