"""Logistic regression on L2-normalised n-gram counts. Its probabilities saturate far less than those of Naive Bayes.

MLlib's solver scales every feature by its standard deviation. With a plain L2 penalty and mostly rare n-grams, this
makes the problem too ill-conditioned to converge in hundreds of passes; ``fit_linear`` converges in about ten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hushmark.functions.features import Features, Scaling
from hushmark.operators.classifiers import (
    L2_PENALTY,
    LinearClassifier,
    TrainingSet,
    scaled_margins,
)
from hushmark.operators.lookup import LookupTable
from hushmark.operators.model import Model
from hushmark.operators.vocabulary import term_counts
from hushmark.operators.weights import Weights


@dataclass(frozen=True)
class LogisticModel(Model):
    """A linear model that L2-normalises the counts, so long texts do not get inflated margins."""

    is_additive = False

    def margins(
        self, rows: DataFrame, keys: Sequence[str], text_col: str = "text"
    ) -> DataFrame:
        """Return ``keys`` and the ``margin`` of each text."""
        counts = term_counts(
            rows.withColumn("text", col(text_col)), keys, self.features, keep_empty=True
        )
        return scaled_margins(
            self.weights.table.attach(counts),
            keys,
            Scaling(unit_length=True),
            self.bias,
        )


def fit_logistic(
    train: DataFrame,
    features: Features = Features(),
    penalty: float = L2_PENALTY,
    tolerance: float = 0.005,
) -> LogisticModel:
    """Minimise mean log-loss plus ``penalty`` times the squared weights, to a relative ``tolerance``."""
    fitted = LinearClassifier(penalty=penalty, tolerance=tolerance).fit(
        TrainingSet(train, features)
    )
    return LogisticModel(
        "logistic",
        Weights(LookupTable.measure(fitted.weights, "ngram"), features),
        fitted.bias,
    )
