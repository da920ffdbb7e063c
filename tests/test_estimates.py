"""Test that sketches and bootstrap estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hushmark import DataError, Threshold
from hushmark.operators import binned_curve
from hushmark.operators.bootstrap import average_precision_interval
from hushmark.operators.frames import create_small_df
from hushmark.operators.paired_bootstrap import paired_gap_intervals
from hushmark.operators.resamples import Resamples
from hushmark.queries import evaluation, monitoring
from tests import brute_force
from tests.support import cluster_like, read_stored_rows


def group_texts_by_day(folder):
    texts_by_day = defaultdict(list)
    for row in brute_force.messages(folder):
        texts_by_day[row["received_at"].date()].append(row["text"] or "")
    return dict(sorted(texts_by_day.items()))


def compute_weighted_metrics(scores, labels, weights):
    """Return the average precision and best F1, using ``weights`` as sample weights."""
    _, threshold_idx = np.unique(-scores, return_inverse=True)
    positives = np.bincount(threshold_idx, weights * labels)
    predicted_positives = np.bincount(threshold_idx, weights).cumsum()
    average_precision = (
        positives * positives.cumsum() / np.maximum(predicted_positives, 1)
    ).sum() / max(positives.sum(), 1)
    return (
        average_precision,
        (
            2
            * positives.cumsum()
            / np.maximum(predicted_positives + positives.sum(), 1)
        ).max(),
    )


def test_length_quantiles(spark, folder):
    texts_by_day = group_texts_by_day(folder)
    rows = monitoring.approx_length_quantiles(spark, folder).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 8 * len(texts_by_day)
    for row in rows:
        lengths = [
            len(text if row.measure == "chars" else text.split())
            for text in texts_by_day[row.utc_day]
        ]
        assert row.n == len(lengths) and row.estimate in lengths
        assert (
            sum(length < row.estimate for length in lengths)
            <= (row.quantile + 0.005) * row.n + 1
        )
        assert (
            sum(length <= row.estimate for length in lengths)
            >= (row.quantile - 0.005) * row.n - 1
        )


def test_vocabulary_growth(spark, folder):
    rows = sorted(monitoring.approx_vocabulary_growth(spark, folder).collect())
    words, ngrams, n_messages = set(), set(), 0
    for row, (day, texts) in zip(rows, group_texts_by_day(folder).items(), strict=True):
        new_words = {word for text in texts for word in brute_force.words(text)} - words
        words |= new_words
        ngrams |= set(brute_force.ngrams(new_words))
        n_messages += len(texts)
        assert (row.utc_day, row.n_messages) == (day, n_messages)
        assert (row.est_words, row.est_ngrams) == pytest.approx(
            (len(words), len(ngrams)), rel=0.05, abs=2
        )


def test_frequent_ngrams(spark, folder):
    weights = brute_force.model(folder)
    counts = {True: Counter(), False: Counter()}
    for message in brute_force.messages(folder):
        words = brute_force.words(message["text"])
        counts[brute_force.score(words, weights) >= Threshold.shipped().margin].update(
            brute_force.ngrams(words)
        )
    rows = monitoring.approx_frequent_ngrams(spark, folder).collect()
    for blocked, exact_counts in counts.items():
        total, reported = exact_counts.total(), {
            row.ngram: row for row in rows if row.blocked == blocked
        }
        assert {
            ngram for ngram, n in exact_counts.items() if n >= 0.002 * total
        } <= set(reported)
        for ngram, row in reported.items():
            assert row.total == total and exact_counts[ngram] >= 0.001 * total
            assert abs(row.est_count - exact_counts[ngram]) <= 0.0005 * total


def check_operating_point(row, cases):
    scores, labels = map(np.array, zip(*cases))
    average_precision, best_f1 = compute_weighted_metrics(
        scores, labels, np.ones(len(cases))
    )
    assert row.n_cases == len(cases)
    assert row.f1 == pytest.approx(brute_force.f1(cases, row.threshold))
    assert row.f1 >= best_f1 - 0.005
    assert row.est_pr_auc == pytest.approx(average_precision, abs=0.01)


def test_operating_point(spark, folder):
    dev = brute_force.comments(folder, "dev")
    cases = defaultdict(dict)
    for comment_id, scorer, score in (
        row.values() for row in read_stored_rows(folder, "outside_scores")
    ):
        if comment_id in dev and score is not None and not np.isnan(score):
            cases[scorer][comment_id] = score, dev[comment_id][1]
    rows = evaluation.approx_operating_point(spark, folder).collect()
    assert sorted(row.scorer for row in rows) == sorted(cases)
    for row in rows:
        check_operating_point(row, list(cases[row.scorer].values()))


def test_operating_point_with_far_more_cases_than_bins(any_spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(60_000) < 0.3).astype(int)
    signal = rng.normal(1.5 * labels, 1.0)
    scorers = {
        "smooth": signal,
        "crowded": 1 / (1 + np.exp(-40 * signal)),
        "coarse": signal.round(),
        "clean_on_top": np.where((labels == 0) & (signal > 0.5), 9.0, signal),
    }
    cases = {
        name: list(zip(scores.tolist(), labels.tolist()))
        for name, scores in scorers.items()
    }
    rows = [
        (name, *case) for name, scorer_cases in cases.items() for case in scorer_cases
    ]
    scores_df = create_small_df(
        any_spark, rows, "scorer STRING, score DOUBLE, label INT"
    )
    for row in binned_curve.approx_operating_point(scores_df, "scorer").collect():
        check_operating_point(row, cases[row.scorer])


def check_interval(row, cases):
    scores, labels = map(np.array, zip(*cases))
    resample_counts = np.random.default_rng(4).multinomial(
        len(cases), np.full(len(cases), 1 / len(cases)), 10_000
    )
    bounds = np.percentile(
        [
            compute_weighted_metrics(scores, labels, weights)[0]
            for weights in resample_counts
        ],
        [0.5, 7.5, 92.5, 99.5],
    )
    assert (row.n_cases, row.pr_auc) == (
        len(cases),
        pytest.approx(brute_force.average_precision(cases)),
    )
    assert bounds[0] - 1e-4 <= row.ci_low <= bounds[1] + 1e-4
    assert bounds[2] - 1e-4 <= row.ci_high <= bounds[3] + 1e-4


def compute_ap_interval(spark, cases, **kwargs):
    return average_precision_interval(
        create_small_df(spark, cases, "score DOUBLE, label INT"), **kwargs
    ).first()


def test_bootstrap_interval(spark, folder):
    check_interval(
        evaluation.bootstrap_ap_interval(spark, folder).first(),
        brute_force.score_dev_cases(folder),
    )


@pytest.mark.parametrize(
    "cases",
    [[(0.5, 1), (0.2, 1)], [(0.5, 0)], [(0.9, 0), (0.5, 1), (0.5, 0), (0.1, 1)]],
)
def test_bootstrap_on_small_samples(spark, cases):
    check_interval(compute_ap_interval(spark, cases, stretch_size=1), cases)


def test_bootstrap_across_many_chunks_is_correct_and_deterministic(spark):
    rng = random.Random(5)
    cases = [
        (round(rng.gauss(label, 1), 1), label)
        for label in rng.choices([0, 0, 0, 1], k=400)
    ]
    interval = compute_ap_interval(spark, cases, stretch_size=16)
    check_interval(interval, cases)
    assert (
        compute_ap_interval(cluster_like(spark), cases[::-1], stretch_size=16)[2:]
        == interval[2:]
    )
    assert (
        compute_ap_interval(spark, cases, stretch_size=16, seed=1)[2:] != interval[2:]
    )


def test_bootstrap_rejects_empty_input(spark):
    with pytest.raises(DataError, match="at least one"):
        compute_ap_interval(spark, [])


def check_gap(row, cases):
    """Check ``row`` against a reference paired bootstrap of (candidate score, preferred score, label) tuples."""
    candidate_scores, preferred_scores, labels = map(np.array, zip(*cases))
    resample_counts = np.random.default_rng(0).multinomial(
        len(cases), np.full(len(cases), 1 / len(cases)), 3000
    )
    observed_gap, *gaps = (
        compute_weighted_metrics(candidate_scores, labels, weights)[0]
        - compute_weighted_metrics(preferred_scores, labels, weights)[0]
        for weights in (np.ones(len(cases)), *resample_counts)
    )
    bounds = np.percentile(gaps, [0.5, 7.5, 92.5, 99.5]) + [-1e-6, 1e-6, -1e-6, 1e-6]
    assert (row.n_cases, row.gap) == (len(cases), pytest.approx(observed_gap, abs=1e-9))
    assert (
        bounds[0] <= row.ci_low <= bounds[1] and bounds[2] <= row.ci_high <= bounds[3]
    )
    assert row.verdict == (
        "better" if row.ci_low > 1e-6 else "worse" if row.ci_high < -1e-6 else "tie"
    )


def test_paired_gap_intervals(spark, folder):
    dev = brute_force.comments(folder, "dev")
    scores = defaultdict(dict)
    for comment_id, scorer, score in map(
        dict.values, read_stored_rows(folder, "outside_scores")
    ):
        if comment_id in dev and score is not None and not np.isnan(score):
            scores[scorer][comment_id] = score
    incumbent = scores.pop("incumbent")
    intervals = {
        row.scorer: row
        for row in evaluation.paired_scorer_gap_interval(spark, folder).collect()
    }
    assert intervals.keys() == scores.keys()
    for scorer, candidate in scores.items():
        check_gap(
            intervals[scorer],
            [
                (candidate[key], incumbent[key], dev[key][1])
                for key in candidate
                if key in incumbent
            ],
        )
    assert "twin" not in intervals or intervals["twin"].verdict == "tie"


def test_paired_gaps_across_many_chunks_are_correct_and_deterministic(spark):
    rng = random.Random(6)
    cases = [
        (round(rng.gauss(2 * y, 1), 1), rng.gauss(y, 1), y)
        for y in [1, *rng.choices([0, 0, 1], k=199)]
    ]
    scores_by_scorer = {
        "new": [case[0] for case in cases],
        "few": [case[0] for case in cases[:3]],
        "old": [c[1] for c in cases],
    }
    rows = [
        (name, i, score, cases[i][2])
        for name, scores in scores_by_scorer.items()
        for i, score in enumerate(scores)
    ]

    def compute_intervals(session, rows):
        scores_df = create_small_df(
            session, rows, "scorer STRING, comment_id BIGINT, score DOUBLE, label INT"
        )
        return sorted(paired_gap_intervals(scores_df, "old", stretch_size=16).collect())

    subset_interval, full_interval = compute_intervals(spark, rows)
    check_gap(subset_interval, cases[:3])
    check_gap(full_interval, cases)
    assert [row[3:] for row in compute_intervals(cluster_like(spark), rows[::-1])] == [
        subset_interval[3:],
        full_interval[3:],
    ]


def collect_resample_counts(resamples, case_numbers):
    n_remaining_draws = resamples.n_cases - resamples.first_draws(
        np.arange(1, resamples.n_cases + 1)
    )
    return np.concatenate(
        [counts for _, counts in resamples.draws(case_numbers, n_remaining_draws)]
    )


@pytest.mark.parametrize("n_cases", [1, 3, 40, 900])
def test_resamples_draw_with_replacement_and_are_consistent_across_subsets(n_cases):
    resamples = Resamples(n_cases, 2000, seed=7)
    case_numbers = np.arange(1, n_cases + 1)
    resample_counts = collect_resample_counts(resamples, case_numbers)
    assert (resample_counts.sum(axis=1) == n_cases).all() and np.abs(
        resample_counts.mean(axis=0) - 1
    ).max() < 0.12
    assert resample_counts.var() == pytest.approx(1 - 1 / n_cases, abs=0.04)
    assert (resample_counts == 0).mean() == pytest.approx(
        (1 - 1 / n_cases) ** n_cases, abs=0.02
    )
    assert (
        collect_resample_counts(resamples, case_numbers[::-3])
        == resample_counts[:, ::-3]
    ).all()


def test_paired_interval_with_many_ties_matches_reference_on_same_resamples(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(600) < 0.3).astype(int)
    new_scores = np.minimum(rng.normal(2 * labels), 0.2)
    old_scores = rng.normal(labels).round(1)
    scores_by_scorer = {"new": new_scores.tolist(), "old": old_scores.tolist()}
    rows = [
        (name, i, score, int(labels[i]))
        for name, scores in scores_by_scorer.items()
        for i, score in enumerate(scores)
    ]
    scores_df = create_small_df(
        spark, rows, "scorer STRING, comment_id BIGINT, score DOUBLE, label INT"
    )
    (interval,) = paired_gap_intervals(
        scores_df, "old", n_resamples=200, stretch_size=16
    ).collect()

    resample_counts = collect_resample_counts(
        Resamples(600, 200, seed=42), np.arange(1, 601)
    )
    gaps = [
        compute_weighted_metrics(new_scores, labels, weights)[0]
        - compute_weighted_metrics(old_scores, labels, weights)[0]
        for weights in resample_counts
    ]
    assert [interval.ci_low, interval.ci_high] == pytest.approx(
        np.percentile(gaps, [2.5, 97.5]), abs=1e-9
    )
