"""Precision-recall curves, threshold tuning and holdout evaluation for external scorers and the default model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from hushmark.operators import binned_curve, curves, metrics
from hushmark.operators.bootstrap import average_precision_interval
from hushmark.operators.calibration import fit_calibration
from hushmark.operators.corpus import canonical_corpus
from hushmark.operators.holdout import labelled_margins, tune_threshold
from hushmark.operators.paired_bootstrap import paired_gap_intervals
from hushmark.plans import evaluation
from hushmark.queries.dataset import Dataset
from hushmark.runtime import materialize
from hushmark.sources.artifacts import load_threshold, save_threshold
from hushmark.sources.reports import read_report_metrics


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's exact precision-recall curve on the dev split."""
    curve_df = curves.pr_curve(Dataset(spark, folder).scored_cases("dev"), ["scorer"])
    return curve_df.select("scorer", "threshold", "tp", "fp", *metrics.METRICS)


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for the toxic class at a threshold of 0.5, per scorer and split."""
    return metrics.class_metrics(
        Dataset(spark, folder).scored_cases(), ["scorer", "split"]
    )


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve, per scorer and split."""
    return curves.average_precision(
        Dataset(spark, folder).scored_cases(), ["scorer", "split"]
    )


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes dev F1 for each scorer."""
    return curves.best_f1_threshold(
        Dataset(spark, folder).scored_cases("dev"), ["scorer"]
    )


def precision_floor_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find each scorer's threshold that maximizes dev recall with precision of at least 0.80, if one exists."""
    data = Dataset(spark, folder)
    thresholds_df = curves.precision_floor_threshold(
        data.scored_cases("dev"), ["scorer"]
    )
    return (
        data.table("outside_scores")
        .select("scorer")
        .distinct()
        .join(thresholds_df, "scorer", "left")
        .fillna(False)
    )


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block decision for each test example at its scorer's dev-tuned threshold."""
    data = Dataset(spark, folder)
    thresholds = curves.tune_thresholds(data.scored_cases("dev"), "scorer")
    predictions_df = curves.apply_thresholds(data.scored_cases("test"), thresholds)
    return predictions_df.select(
        "scorer", "comment_id", "score", "threshold", "blocked", "label"
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's full confusion matrix on the test split at its dev-tuned threshold."""
    data = Dataset(spark, folder)
    thresholds = curves.tune_thresholds(data.scored_cases("dev"), "scorer")
    predictions_df = curves.apply_thresholds(data.scored_cases("test"), thresholds)
    counts_df = metrics.confusion_counts(predictions_df, ["scorer"], col("blocked"))
    return metrics.confusion_matrix(
        thresholds.rows.join(counts_df, "scorer", "left"), ["scorer"]
    )


def select_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the scorers on the dev split, keeping the incumbent unless a challenger clearly outperforms it."""
    data = Dataset(spark, folder)
    scores_df = data.table("outside_scores")
    comments_df = data.table("labelled_comments")
    return evaluation.select_scorer(scores_df, comments_df, data.scratch("reports"))


def approx_operating_point(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each scorer's best threshold and average precision from binned scores, avoiding a full sort."""
    return binned_curve.approx_operating_point(
        Dataset(spark, folder).scored_cases("dev"), "scorer"
    )


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a baseline that always predicts the majority class of the train split."""
    return metrics.majority_baseline(
        canonical_corpus(Dataset(spark, folder).table("labelled_comments"))
    )


def tune_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved model on dev and test at its dev-tuned threshold, alongside the majority baseline."""
    data = Dataset(spark, folder)
    return evaluation.tune_and_evaluate(
        data.comments, data.store_model(), data.scratch("reports")
    )


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON evaluation report and read its metrics back."""
    data = Dataset(spark, folder)
    reports_path = data.scratch("reports")
    evaluation.tune_and_evaluate(data.comments, data.store_model(), reports_path)
    return read_report_metrics(spark, f"{reports_path}/{evaluation.METRICS_REPORT}")


def threshold_store(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the tuned threshold, and return it with the number of dev comments it blocks."""
    data = Dataset(spark, folder)
    margins_df = materialize(labelled_margins(data.model, data.corpus("dev")))
    threshold_path = data.scratch("threshold")
    save_threshold(spark, tune_threshold(data.model, margins_df), threshold_path)
    threshold = load_threshold(spark, threshold_path, data.model)
    return margins_df.agg(
        lit(threshold.margin).alias("margin_threshold"),
        lit(threshold.probability).alias("operating_threshold"),
        lit(threshold.selection_rule).alias("selection_rule"),
        lit(threshold.locked_on).alias("locked_on"),
        lit(threshold.model_id).alias("model_id"),
        count_if(threshold.blocks(col("margin"))).alias("n_dev_blocked"),
    )


def bootstrap_ap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the model's dev average precision."""
    data = Dataset(spark, folder)
    return average_precision_interval(
        labelled_margins(data.model, data.corpus("dev")), "margin"
    )


def paired_scorer_gap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% paired bootstrap confidence interval for the difference in dev average precision.

    Each scorer is compared with the incumbent on the examples that both have scored.
    """
    return paired_gap_intervals(Dataset(spark, folder).scored_cases("dev"), "incumbent")


def calibrate_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a sigmoid calibration on the dev split and return calibrated probabilities for the test comments."""
    data = Dataset(spark, folder)
    margins_df = materialize(
        labelled_margins(data.model, data.corpus("dev", "test"), "split")
    )
    calibration = fit_calibration(margins_df.filter(col("split") == "dev"))
    return margins_df.filter(col("split") == "test").select(
        "comment_id",
        "margin",
        lit(calibration.slope).alias("slope"),
        lit(calibration.intercept).alias("intercept"),
        calibration.probability(col("margin")).alias("p_calibrated"),
    )
