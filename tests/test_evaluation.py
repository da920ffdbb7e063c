"""Test precision-recall curves, thresholds, model selection and the majority baseline."""

import random

import pytest
from pyspark.sql.functions import col, when

from hushmark import NaiveBayes, evaluate_model
from hushmark.operators import curves
from hushmark.operators.frames import create_small_df
from hushmark.operators.metrics import class_metrics, majority_baseline
from hushmark.operators.selection import CandidateMetrics, ModelSelection
from tests import brute_force
from tests.support import assert_same_rows


def make_cases_df(spark, cases):
    return create_small_df(spark, cases, "score DOUBLE, label INT")


def summary(spark, cases, **kwargs):
    return curves.ranking_summary(make_cases_df(spark, cases), **kwargs).first()


def test_ranking_summary_matches_hand_computed_values(any_spark):
    actual = summary(any_spark, [(0.8, 1), (0.4, 0), (0.35, 1), (0.1, 0)])
    assert actual.pr_auc == pytest.approx(5 / 6)
    assert (actual.best.threshold, actual.best.f1) == (0.35, pytest.approx(0.8))
    assert (actual.at_floor.threshold, actual.at_floor.recall) == (0.8, 0.5)


def test_precision_floor_selects_lowest_threshold_with_max_recall(spark):
    assert (
        summary(spark, [(0.9, 1), (0.5, 0), (0.1, 0)], floor=0.5).at_floor.threshold
        == 0.5
    )


def test_precision_floor_handles_non_monotonic_precision(spark):
    assert (
        summary(
            spark, [(0.9, 0), (0.8, 1), (0.7, 1), (0.6, 1), (0.5, 1), (0.4, 0)]
        ).at_floor.threshold
        == 0.5
    )


def test_tied_scores_share_one_curve_point(spark):
    actual = summary(spark, [(0.0, 1), (-0.0, 0)])
    assert (actual.pr_auc, actual.at_floor) == (0.5, None)


def test_no_positives_yields_zero_metrics_and_lowest_threshold(spark):
    actual = summary(spark, [(0.9, 0), (0.2, 0)])
    assert (actual.pr_auc, actual.best.f1, actual.best.threshold) == (0, 0, 0.2)
    assert class_metrics(make_cases_df(spark, [(0.1, 0)]), []).first() == (
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    )


def test_metrics_match_brute_force(any_spark):
    rng = random.Random(2)
    cases = [
        (round(rng.random() + 0.3 * label, 2), label)
        for label in rng.choices([0, 0, 1], k=600)
    ]
    actual = summary(any_spark, cases)
    assert actual.pr_auc == pytest.approx(brute_force.average_precision(cases))
    assert actual.best.f1 == pytest.approx(
        max(brute_force.f1(cases, score) for score, _ in cases)
    )
    assert actual.f1_at_cut == pytest.approx(brute_force.f1(cases, 0.5))


@pytest.mark.parametrize(
    "areas, leader, winner, tie_broken",
    [
        ({"kept": 0.6097, "new": 0.6111}, "new", "kept", True),
        ({"kept": 0.60, "new": 0.62}, "new", "new", False),
        ({"kept": 0.6, "a": 0.6 + 1e-13}, "kept", "kept", False),
        ({"b": 0.6, "a": 0.6}, "a", "a", False),
        ({}, None, None, False),
    ],
)
def test_model_selection(spark, areas, leader, winner, tie_broken):
    selection = ModelSelection(
        {name: CandidateMetrics(pr_auc, 0.0) for name, pr_auc in areas.items()},
        preferred="kept",
        cut=0.5,
    )
    assert (selection.leader, selection.winner, selection.tie_broken) == (
        leader,
        winner,
        tie_broken,
    )
    assert selection.to_frame(spark, "model").filter("is_primary").count() == min(
        len(areas), 1
    )


@pytest.mark.parametrize(
    "train_labels, majority", [([], 0), ([0, 1], 0), ([1, 1, 0], 1)]
)
def test_majority_baseline(spark, train_labels, majority):
    rows = [
        *(("train", label) for label in train_labels),
        ("dev", 1),
        ("dev", 0),
        ("dev", 0),
        ("dev", 0),
    ]
    dev_metrics = (
        (1, 3, 0, 0, 0.25, 1.0, 0.4, 0.25)
        if majority
        else (0, 0, 1, 3, 0.0, 0.0, 0.0, 0.75)
    )
    expected = [
        ("dev", majority, *dev_metrics),
        ("test", majority, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        majority_baseline(create_small_df(spark, rows, "split STRING, label INT")),
        expected,
    )


def test_held_out_rows_do_not_leak_into_weights_or_threshold(awkward):
    def flip_labels(*splits):
        label = col("label")
        return awkward.corpus().withColumn(
            "label", when(col("split").isin(*splits), 1 - label).otherwise(label)
        )

    assert (
        NaiveBayes(flip_labels("dev", "test").filter("split = 'train'"))
        .model()
        .model_id
        == awkward.model.model_id
    )
    original = evaluate_model(awkward.model, awkward.corpus())
    flipped = evaluate_model(awkward.model, flip_labels("test"))
    assert original.threshold == flipped.threshold
    assert [
        row.split
        for row, flipped_row in zip(original.lines, flipped.lines)
        if row != flipped_row
    ] == ["test", "test"]
