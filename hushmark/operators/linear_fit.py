"""L2-regularised linear classifiers with distributed weights, using vector-free L-BFGS (Chen et al., NIPS 2014).

Each row of the state table holds one shard of the n-gram weights and their recent gradients and steps. The next step
is a linear combination of those vectors and depends only on their dot products, so the vectors are never collected.

Steps are preconditioned as if the counts were centred and each weight were scaled by its curvature. This does not
change the minimum, and converges in about a quarter of the passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, first, inline, posexplode

from hushmark.errors import DataError
from hushmark.functions.features import Scaling
from hushmark.operators.count_matrix import (
    INTERCEPT,
    CountMatrix,
    Loss,
    apply_per_row,
    decode_matrix,
)
from hushmark.operators.lookup import SUPPORT
from hushmark.runtime import materialize

_REMEMBERED_STEPS = 10
# Basis vector layout: two fixed vectors that centre the counts, then alternating gradients and steps, newest first.
_CENTRING, _INTERCEPT, _GRADIENT = range(3)


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative at each margin."""
    return np.logaddexp(0, -margins), -np.exp(-np.logaddexp(0, margins))


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge loss of a linear SVM and its derivative at each margin."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack


@dataclass(frozen=True)
class _OptimizerState:
    """The state of one L-BFGS iterate.

    Each shard's ``state`` in ``table`` is a matrix with rows for support, scale, weight and the basis vectors.
    ``products`` is the Gram matrix of the basis vectors. ``steepness`` is the squared norm of the gradient with
    respect to the weights, with the intercept adjusted for centring.
    """

    table: DataFrame
    objective: float = math.inf
    steepness: float = math.inf
    products: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def fit_linear(
    matrix: CountMatrix, loss: Loss, penalty: float, scaling: Scaling, tolerance: float
) -> tuple[DataFrame, float]:
    """Minimise a mean convex ``loss`` plus ``penalty`` times the squared weights, to a relative ``tolerance``.

    Returns a DataFrame of ``ngram``, ``support`` and ``weight``, and the unpenalised intercept. The penalty makes the
    objective strongly convex, so the gradient norm bounds the optimality gap.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError(
            f"The penalty and the tolerance must be positive, got {penalty} and {tolerance}."
        )

    def take_step(iterate: _OptimizerState, step_coeffs: np.ndarray) -> _OptimizerState:
        weights = apply_per_row(
            lambda state: _apply_step(state, step_coeffs)[2].tobytes(),
            "BINARY",
            "state",
        )
        gradients = matrix.slopes(
            iterate.table.select("shard", weights.alias("weights")), loss, scaling
        )
        return _evaluate_step(iterate, step_coeffs, gradients, penalty)

    intercept = math.log(matrix.n_toxic / matrix.n_clean)
    grad_below, grad_above = (
        loss(np.array([-intercept, intercept]) + shift)[1] for shift in (-0.5, 0.5)
    )
    curvature = max(
        np.average(grad_above - grad_below, weights=[matrix.n_clean, matrix.n_toxic])
        / (2 * penalty),
        1.0,
    )

    def init_shard_state(shard: int, moments: bytes) -> bytes:
        support, mean, mean_square = decode_matrix(moments, 3)
        is_intercept = _intercept_mask(shard, len(support))
        scale = (~is_intercept + curvature * mean_square) ** -0.5
        centring = np.where(is_intercept, 0.0, -mean * scale * math.sqrt(curvature))
        return np.array(
            [
                support,
                scale,
                np.where(is_intercept, intercept, 0.0),
                centring,
                is_intercept,
            ]
        ).tobytes()

    with matrix.fixed_partitions():
        initial = matrix.moments(scaling).select(
            "shard",
            apply_per_row(init_shard_state, "BINARY", "shard", "sums").alias("state"),
        )
        current = take_step(_OptimizerState(materialize(initial)), np.zeros(2))
        while current.steepness / (4 * penalty) > tolerance * current.objective:
            step_coeffs = _lbfgs_direction(current)
            while (
                not (candidate := take_step(current, step_coeffs)).objective
                < current.objective
            ):
                # Backtracking line search: shrink the step to the minimum of the interpolating quadratic.
                expected_decrease = -current.products[_GRADIENT] @ step_coeffs
                if not expected_decrease > 1e-12 * current.objective:
                    raise DataError(
                        f"The linear fit makes no more progress at an objective of {current.objective}."
                    )
                step_coeffs *= max(
                    0.01,
                    expected_decrease
                    / (expected_decrease + candidate.objective - current.objective)
                    / 2,
                )
            current = candidate
    is_intercept = col("ngram") == INTERCEPT
    n_state_rows = 3 + len(current.products)
    shards = matrix.vocabulary.join(current.table.hint("merge"), "shard")
    bias = (
        _explode_weights(shards.filter("shard = 0"), n_state_rows)
        .filter(is_intercept)
        .collect()[0]
        .weight
    )
    return _explode_weights(shards, n_state_rows).filter(~is_intercept), bias


def _explode_weights(shards: DataFrame, n_state_rows: int) -> DataFrame:
    def decode_weights(state: bytes) -> tuple[list[int], list[float]]:
        support, _, weight, *_ = decode_matrix(state, n_state_rows)
        return support.astype(np.int64).tolist(), weight.tolist()

    decoded = apply_per_row(
        decode_weights,
        f"STRUCT<{SUPPORT} ARRAY<BIGINT>, weight ARRAY<DOUBLE>>",
        "state",
    ).alias("lists")
    arrays = shards.select(col("ngrams").alias("ngram"), decoded).select(
        "ngram", "lists.*"
    )
    return arrays.select(inline(arrays_zip(*arrays.columns)))


def _intercept_mask(shard: int, n_ngrams: int) -> np.ndarray:
    return (np.arange(n_ngrams) == 0) & (shard == 0)


def _apply_step(state: bytes, step_coeffs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Apply a step to one shard and return its support, scale, updated weights, step and basis vectors."""
    state_rows = decode_matrix(state, 3 + len(step_coeffs))
    (support, scale, weight), basis = state_rows[:3], state_rows[3:]
    step = step_coeffs @ basis
    return support, scale, weight + scale * step, step, basis


def _evaluate_step(
    iterate: _OptimizerState,
    step_coeffs: np.ndarray,
    gradients: DataFrame,
    penalty: float,
) -> _OptimizerState:
    def update_shard(
        shard: int, state: bytes, sums: bytes
    ) -> tuple[bytes, list[float]]:
        (support, scale, weight, step, basis), (loss_grad, losses) = _apply_step(
            state, step_coeffs
        ), decode_matrix(sums, 2)
        is_intercept = _intercept_mask(shard, len(weight))
        penalised = np.where(is_intercept, 0.0, weight)
        gradient = scale * (loss_grad + 2 * penalty * penalised)
        basis = np.vstack(
            [basis[:2], gradient, step, basis[2 : 2 * _REMEMBERED_STEPS + 1]]
        )
        unscaled = basis[[_CENTRING, _GRADIENT]] * np.where(
            is_intercept, 1.0, scale**-2
        )
        objective = losses.sum() + penalty * (penalised @ penalised)
        partial_sums = np.append(basis @ np.vstack([basis[:4], unscaled]).T, objective)
        return (
            np.vstack([support, scale, weight, basis]).tobytes(),
            partial_sums.tolist(),
        )

    # Union and aggregate instead of joining: a join would square Spark's size estimate on every iteration.
    combined = iterate.table.select("shard", "state").unionByName(
        gradients, allowMissingColumns=True
    )
    shards = combined.groupBy("shard").agg(
        *(first(name, True).alias(name) for name in combined.columns[1:])
    )
    updated = apply_per_row(
        update_shard, "STRUCT<state BINARY, figures ARRAY<DOUBLE>>", *shards.columns
    ).alias("advanced")
    table = materialize(shards.select("shard", updated).select("shard", "advanced.*"))

    totals = np.array(
        sorted(table.select(posexplode("figures")).groupBy("pos").sum("col").collect())
    )[:, 1]
    dot_products = totals[:-1].reshape(-1, 6)
    gram = np.pad(iterate.products, (2, 0))[: len(dot_products), : len(dot_products)]
    gram[:, :4], gram[:4] = dot_products[:, :4], dot_products[:, :4].T
    centred = np.array([gram[_INTERCEPT, _GRADIENT], 1])
    return _OptimizerState(
        table,
        totals[-1],
        centred @ dot_products[[_CENTRING, _GRADIENT], 4:6] @ centred,
        gram,
    )


def _lbfgs_direction(iterate: _OptimizerState) -> np.ndarray:
    """Compute the next step as coefficients of the basis vectors, using the L-BFGS two-loop recursion."""
    gram = iterate.products
    basis = np.eye(len(iterate.products))

    def precondition(vector: np.ndarray) -> np.ndarray:
        vector = vector + basis[_CENTRING] * (gram[_INTERCEPT] @ vector)
        return vector + basis[_INTERCEPT] * (gram[_CENTRING] @ vector)

    history = (
        (basis[i + 1], basis[i] - basis[i + 2])
        for i in range(_GRADIENT, len(basis) - 2, 2)
    )
    history = [
        (step, grad_diff, curvature)
        for step, grad_diff in history
        if (curvature := step @ gram @ grad_diff) > 0
    ]
    direction, alphas = -basis[_GRADIENT], []
    for step, grad_diff, curvature in history:
        alphas.append(step @ gram @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    direction = precondition(direction)
    if not history:
        return direction * iterate.objective / (-4 * gram[_GRADIENT] @ direction)
    _, grad_diff, curvature = history[0]
    direction *= curvature / (grad_diff @ gram @ precondition(grad_diff))
    for (step, grad_diff, curvature), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - grad_diff @ gram @ direction / curvature) * step
    return direction
