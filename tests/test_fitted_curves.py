"""Test that iterative fits converge to the same optimum as a dense, single-machine solver."""

import numpy as np
import pytest

from hushmark import DataError
from hushmark.operators.calibration import fit_calibration
from hushmark.operators.frames import create_small_df
from hushmark.operators.logistic import L2_PENALTY, fit_logistic
from hushmark.queries import evaluation, models
from tests import brute_force
from tests.support import cluster_like, make_labelled_df


def sigmoid(margins):
    return np.exp(margins - np.logaddexp(0, margins))


def bisect_root(func, low, high):
    for _ in range(70):
        mid = (low + high) / 2
        low, high = (low, mid) if func(mid) > 0 else (mid, high)
    return low


def fit_platt_by_bisection(cases):
    margins, labels = map(np.array, zip(*cases))
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )

    def solve_intercept(slope):
        return bisect_root(
            lambda intercept: (sigmoid(slope * margins + intercept) - targets).sum(),
            -1e8,
            1e8,
        )

    slope = bisect_root(
        lambda slope: (sigmoid(slope * margins + solve_intercept(slope)) - targets)
        @ margins,
        -1e4,
        1e4,
    )
    return slope, solve_intercept(slope)


def test_calibrated_probabilities(spark, folder):
    slope, intercept = fit_platt_by_bisection(brute_force.score_dev_cases(folder))
    weights = brute_force.model(folder)
    test_comments = brute_force.comments(folder, "test")
    rows = evaluation.calibrate_probabilities(spark, folder).collect()
    assert sorted(row.comment_id for row in rows) == sorted(test_comments)
    for row in rows:
        margin = brute_force.score(
            brute_force.words(test_comments[row.comment_id][0]), weights
        )
        assert row[1:] == pytest.approx(
            (margin, slope, intercept, sigmoid(slope * margin + intercept)), abs=1e-6
        )


@pytest.mark.parametrize(
    "cases",
    [
        [(-2.0, 0), (-1.0, 0), (1.0, 1), (3.0, 1)],
        [
            (-1e5, 1),
            (4e4, 1),
            (-3e3, 0),
            *((float(i), int(i % 7 < i / 8)) for i in range(60)),
        ],
        [(-9e4, 0), *((i / 10, int(i > 200)) for i in range(400))],
        [(1000.001, 1), (1000.002, 0), (1000.003, 0)],
        [(1.0, 0), (5.0, 0)],
    ],
    ids=["separable", "extreme-errors", "extreme-outlier", "narrow", "one-class"],
)
def test_calibration_converges_on_edge_cases(spark, cases):
    fit = fit_calibration(create_small_df(spark, cases, "margin DOUBLE, label INT"))
    assert fit == pytest.approx(fit_platt_by_bisection(cases), rel=1e-4, abs=1e-6)


def test_calibration_handles_constant_margins_and_rejects_empty_input(spark):
    constant_df = create_small_df(
        spark, [(3.0, 0), (3.0, 1)], "margin DOUBLE, label INT"
    )
    assert fit_calibration(constant_df) == (0, pytest.approx(0))
    with pytest.raises(DataError, match="dev"):
        fit_calibration(constant_df.limit(0))


class LogisticProblem:
    """Reference L2-regularized logistic regression objective for the train split in ``folder``."""

    def __init__(self, folder):
        comments = list(brute_force.comments(folder, "train").values())
        counts = [brute_force.ngrams(brute_force.words(text)) for text, _ in comments]
        self.index = {ngram: i for i, ngram in enumerate(sorted(set().union(*counts)))}
        self.labels = np.array([label for _, label in comments])
        entries = [
            (row, self.index[ngram], n)
            for row, doc_counts in enumerate(counts)
            for ngram, n in doc_counts.items()
        ]
        self.rows, self.columns, values = map(np.array, zip(*entries))
        self.values = values / np.sqrt(np.bincount(self.rows, values**2))[self.rows]

    def margins(self, params):
        return (
            np.bincount(self.rows, params[self.columns] * self.values, len(self.labels))
            + params[-1]
        )

    def objective(self, params):
        margins = self.margins(params)
        return (
            np.logaddexp(0, margins) - self.labels * margins
        ).mean() + L2_PENALTY * params[:-1] @ params[:-1]

    def minimum(self):
        params = velocity = np.zeros(len(self.index) + 1)
        for _ in range(1500):
            errors = (sigmoid(self.margins(params)) - self.labels) / len(self.labels)
            gradient = (
                np.bincount(self.columns, errors[self.rows] * self.values)
                + 2 * L2_PENALTY * params[:-1]
            )
            velocity = 0.97 * velocity - 3 * np.append(gradient, errors.sum())
            params = params + velocity
        return self.objective(params)

    def point(self, weights, intercept):
        assert sorted(weights) == list(self.index)
        return np.array([*(weights[ngram] for ngram in self.index), intercept])


def test_logistic_fit_is_within_one_percent_of_minimum_loss(spark, folder):
    rows = models.fit_logistic_classifier(spark, folder).collect()
    problem = LogisticProblem(folder)
    (intercept,) = {row.intercept for row in rows}
    loss = problem.objective(
        problem.point({row.ngram: row.weight for row in rows}, intercept)
    )
    assert len(rows) == len(problem.index)
    assert 1 - 1e-9 <= loss / problem.minimum() <= 1.01


def test_logistic_fit_converges_when_vocabulary_is_too_large_to_broadcast(
    spark, sample_folder
):
    train_df = make_labelled_df(
        cluster_like(spark), brute_force.comments(sample_folder, "train").values()
    )
    problem = LogisticProblem(sample_folder)
    model = fit_logistic(train_df)
    params = problem.point(
        dict(model.weights.table.rows.select("ngram", "weight").collect()), model.bias
    )
    assert problem.objective(params) <= 1.01 * problem.minimum()
    actual_margins = [
        margin
        for _, margin in sorted(model.margins(train_df, ["comment_id"]).collect())
    ]
    assert actual_margins == pytest.approx(problem.margins(params), abs=1e-8)


def test_logistic_fit_requires_both_classes(spark):
    with pytest.raises(DataError, match="both classes"):
        fit_logistic(make_labelled_df(spark, [("a", 0)]))


def test_custom_classifier_beats_baseline_on_test_split_and_explains_with_seed_weights(
    spark, sample_folder
):
    rows = models.train_custom_classifier(spark, sample_folder).collect()
    assert sorted(row.comment_id for row in rows) == sorted(
        brute_force.comments(sample_folder, "test")
    )
    cases = [(float(row.blocked), row.label) for row in rows]
    assert brute_force.f1(cases, 1.0) > 1.4 * brute_force.f1(cases, 0.0)

    def deobfuscate(token):
        return (
            " ".join(brute_force.words(token))
            .translate(str.maketrans("01345", "oieas", ".*_-"))
            .split()
        )

    seed_words = [
        word
        for term in brute_force.terms(sample_folder, "fallback")
        for word in deobfuscate(term)
    ]
    seed_weights = dict.fromkeys(brute_force.ngrams(seed_words), 1.0)
    assert all(
        span.score == brute_force.score(deobfuscate(span.word), seed_weights)
        for row in rows
        for span in row.spans
    )
