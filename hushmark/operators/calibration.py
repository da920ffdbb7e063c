"""Platt scaling: fit a sigmoid on the dev split to map overconfident margins to calibrated probabilities."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, try_divide

from hushmark.errors import DataError
from hushmark.functions.numeric import sigmoid, softplus, total
from hushmark.operators.corpus import class_counts
from hushmark.runtime import materialize

_MAX_ITERATIONS = 100
_INITIAL_SLOPES = (0.0, *(3.0**-power for power in range(7)))
_STEP_LENGTHS = (2.0, 1.0, 0.5, 0.1, 0.01)
# Once the predicted relative loss reduction is below this tolerance, take a final Newton step without a line search.
_CONVERGENCE_TOLERANCE = 1e-11


class Calibration(NamedTuple):
    """Platt scaling parameters that map a margin to the probability ``sigmoid(slope * margin + intercept)``."""

    slope: float
    intercept: float

    def probability(self, margin: Column) -> Column:
        """Return the calibrated probability of each margin."""
        return sigmoid(self.slope * margin + self.intercept)


def fit_calibration(dev_margins: DataFrame) -> Calibration:
    """Minimise cross-entropy against Platt's smoothed labels, which keep the fit finite on separable data.

    Each Newton step is a single aggregation over the distinct margins that evaluates several step lengths at once.
    """
    points = materialize(dev_margins.groupBy("margin").agg(*class_counts()))
    n_cases = col("n_clean") + col("n_toxic")
    n_points, n_clean, n_toxic, mean_margin = points.agg(
        count("*"),
        total("n_clean"),
        total("n_toxic"),
        try_divide(F.sum(n_cases * col("margin")), F.sum(n_cases)),
    ).first()
    if not n_points:
        raise DataError("Calibration needs dev comments, and there are none.")
    clean_target = 1 / (n_clean + 2)
    toxic_target = (n_toxic + 1) / (n_toxic + 2)
    mean_target = (n_clean * clean_target + n_toxic * toxic_target) / (
        n_clean + n_toxic
    )
    prior_logit = math.log(mean_target / (1 - mean_target))
    if n_points == 1:
        return Calibration(0.0, prior_logit)

    target = col("n_clean") * clean_target + col("n_toxic") * toxic_target
    points = points.select(
        (col("margin") - mean_margin).alias("x"),
        n_cases.alias("size"),
        target.alias("target"),
    )
    best, step_scale = (
        _select_best_trial(points, [(slope, prior_logit) for slope in _INITIAL_SLOPES]),
        1.0,
    )
    for _ in range(_MAX_ITERATIONS):
        step = -np.linalg.solve(best.hessian, best.gradient)
        if -step @ best.gradient <= _CONVERGENCE_TOLERANCE * best.loss:
            slope, centred_intercept = best.trial + step
            return Calibration(
                float(slope), float(centred_intercept - slope * mean_margin)
            )
        candidate = _select_best_trial(
            points,
            [best.trial + step_scale * length * step for length in _STEP_LENGTHS],
        )
        best, step_scale = (
            (candidate, 1.0)
            if candidate.loss < best.loss
            else (best, step_scale * _STEP_LENGTHS[-1] / 4)
        )
    raise DataError(f"Calibration did not settle in {_MAX_ITERATIONS} passes.")


def _select_best_trial(points: DataFrame, trials: Sequence[Sequence[float]]) -> Row:
    """Return the (slope, intercept) ``trial`` with the lowest ``loss``, along with its ``gradient`` and ``hessian``."""
    trials_array = lit([[float(value) for value in trial] for trial in trials])
    trial_points = points.select("*", posexplode(trials_array).alias("at", "trial"))
    x = col("x")
    n_cases = col("size")
    target = col("target")
    z = col("trial")[0] * x + col("trial")[1]
    residual = n_cases * sigmoid(z) - target
    curvature = n_cases * sigmoid(z) * sigmoid(-z)
    off_diagonal = F.sum(curvature * x)
    trial_stats = trial_points.groupBy("at").agg(
        F.sum(n_cases * softplus(z) - target * z).alias("loss"),
        array(F.sum(residual * x), F.sum(residual)).alias("gradient"),
        array(
            array(F.sum(curvature * x * x), off_diagonal),
            array(off_diagonal, F.sum(curvature)),
        ).alias("hessian"),
    )
    return (
        trial_stats.withColumn("trial", get(trials_array, "at"))
        .orderBy("loss", "at")
        .first()
    )
