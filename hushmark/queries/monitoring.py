"""Drift monitoring and approximate statistics for chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators import monitoring
from hushmark.operators.holdout import candidate_thresholds, labelled_margins
from hushmark.operators.model import Threshold
from hushmark.operators.moderation import MESSAGE_KEY
from hushmark.queries.dataset import Dataset


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily share of out-of-vocabulary n-grams."""
    data = Dataset(spark, folder)
    return monitoring.vocabulary_drift(
        data.messages("received_at"), data.model, Threshold.shipped()
    )


def threshold_traffic_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that the shipped, best-F1 and precision-floor thresholds would each block per day."""
    data = Dataset(spark, folder)
    thresholds = candidate_thresholds(labelled_margins(data.model, data.corpus("dev")))
    return monitoring.blocked_by_threshold(
        data.messages("received_at"), data.model, thresholds
    )


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily quartiles and 99th percentile of message length."""
    return monitoring.length_quantiles(Dataset(spark, folder).messages("received_at"))


def approx_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cumulative distinct word and n-gram counts by day."""
    return monitoring.vocabulary_growth(
        Dataset(spark, folder).deliveries("received_at")
    )


def approx_frequent_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent n-grams in blocked and allowed messages."""
    data = Dataset(spark, folder)
    predictions_df = Threshold.shipped().decide(
        data.model.with_margins(data.messages(), MESSAGE_KEY)
    )
    return monitoring.frequent_ngrams(predictions_df, ["blocked"])
