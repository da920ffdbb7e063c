"""Experiments that evaluate alternative hyperparameters, cleaning stages and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators import experiments
from hushmark.operators.model import Threshold
from hushmark.queries.dataset import Dataset


def settings_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dev average precision over a grid of three n-gram ranges and three smoothing values."""
    data = Dataset(spark, folder)
    return experiments.grid_search(data.corpus("train"), data.corpus("dev"))


def cleaning_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vocabulary size and dev average precision with each cleaning stage skipped in turn."""
    data = Dataset(spark, folder)
    return experiments.cleaning_ablation(data.corpus("train"), data.corpus("dev"))


def word_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare character n-gram and word features on the dev split and on obfuscated abuse."""
    data = Dataset(spark, folder)
    return experiments.compare_feature_kinds(
        data.corpus("train"), data.corpus("dev"), data.hard_cases()
    )


def pruned_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how pruning rare n-grams affects model size and quality."""
    data = Dataset(spark, folder)
    return experiments.evaluate_pruning(
        data.corpus("train"), data.corpus("dev"), Threshold.shipped()
    )


def shadow_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages whose block decision changes under a shadow model with less smoothing."""
    data = Dataset(spark, folder)
    return experiments.shadow_comparison(
        data.corpus("train"), data.corpus("dev"), data.messages()
    )
