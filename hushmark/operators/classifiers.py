"""Support for custom classifiers. A classifier is any object whose ``fit`` returns a DataFrame of weights.

The weights stay distributed, so no single process holds vocabulary-sized data. The result is tuned, stored and
served like the built-in model::

    class CountRatio:
        def fit(self, train: TrainingSet) -> Fit:
            return Fit(train.counts.selectExpr("ngram", "ln((n_toxic + 1) / (n_clean + 1)) AS weight"))
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sign

from hushmark.errors import DataError
from hushmark.functions.features import Features, Scaling
from hushmark.functions.numeric import exact_sum, safe_divide, total
from hushmark.operators.count_matrix import CountMatrix, Loss
from hushmark.operators.frames import require_columns
from hushmark.operators.linear_fit import fit_linear, log_loss
from hushmark.operators.lookup import SUPPORT, LookupTable
from hushmark.operators.model import Model
from hushmark.operators.naive_bayes import ALPHA, NaiveBayes
from hushmark.operators.vocabulary import euclidean_norm, term_counts
from hushmark.operators.weights import Weights

L2_PENALTY = 0.00005


@dataclass(frozen=True)
class TrainingSet:
    """Training ``comments`` with ``text`` and a binary ``label``. Derived data is cached and shared by classifiers."""

    comments: DataFrame
    features: Features = Features()

    @cached_property
    def naive_bayes(self) -> NaiveBayes:
        """The built-in Naive Bayes model."""
        return NaiveBayes(self.comments, self.features)

    @property
    def counts(self) -> DataFrame:
        """The per-class occurrence counts (``n_clean``, ``n_toxic``) of each ``ngram``."""
        return self.naive_bayes.counts.table

    @cached_property
    def matrix(self) -> CountMatrix:
        """The per-comment n-gram count matrix, for iterative training."""
        return CountMatrix(self.comments, self.features)


class Fit(NamedTuple):
    """Fitted parameters. A text's margin is ``bias`` plus the dot product of its scaled n-gram counts and ``weights``.

    Training n-grams missing from ``weights`` get weight 0, and duplicate ``ngram`` rows are summed. Set
    ``extends_counts`` to skip that aggregation when ``weights`` has exactly the rows of ``TrainingSet.counts``
    plus a non-null ``weight`` column.
    """

    weights: DataFrame
    bias: float = 0.0
    scaling: Scaling = Scaling()
    alpha: float | None = None
    extends_counts: bool = False


class Classifier(Protocol):
    """Interface that a classifier must implement for training."""

    def fit(self, train: TrainingSet) -> Fit:
        """Fit the classifier on ``train``."""


@dataclass(frozen=True)
class BayesClassifier:
    """Complement or multinomial Naive Bayes with smoothing parameter ``alpha``."""

    variant: str = "complement"
    alpha: float = ALPHA

    def fit(self, train: TrainingSet) -> Fit:
        """Compute log-odds weights as a projection of the per-class counts."""
        naive_bayes = train.naive_bayes
        weights = naive_bayes.counts.log_odds(self.alpha)
        return Fit(
            weights,
            naive_bayes.bias(self.variant),
            alpha=self.alpha,
            extends_counts=True,
        )


@dataclass(frozen=True)
class LinearClassifier:
    """Regularised linear model. Defaults to logistic regression; accepts another ``loss`` such as ``squared_hinge``."""

    loss: Loss = log_loss
    penalty: float = L2_PENALTY
    scaling: Scaling = Scaling(unit_length=True)
    tolerance: float = 0.005

    def fit(self, train: TrainingSet) -> Fit:
        """Iterate over the count matrix until the objective is within the relative ``tolerance`` of its minimum."""
        return Fit(
            *fit_linear(
                train.matrix, self.loss, self.penalty, self.scaling, self.tolerance
            ),
            self.scaling,
        )


@dataclass(frozen=True, kw_only=True)
class ScaledModel(Model):
    """Linear model over scaled counts. ``coefficients`` classify texts; ``weights`` are only used to score words."""

    coefficients: LookupTable
    scaling: Scaling

    is_additive = False

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training n-grams."""
        return self.coefficients.facts.n_rows

    def describe(self) -> dict:
        """Return the model settings, including the scaling and the coefficient table's metadata."""
        return super().describe() | {
            "coefficients": self.coefficients.facts._asdict(),
            "scaling": asdict(self.scaling),
        }

    def margins(
        self, df: DataFrame, keys: Sequence[str], text_column: str = "text"
    ) -> DataFrame:
        """Return ``keys`` and the ``margin`` of each text."""
        counts = term_counts(
            df.withColumn("text", col(text_column)),
            keys,
            self.features,
            keep_empty=True,
        )
        return scaled_margins(
            self.coefficients.attach(counts), keys, self.scaling, self.bias
        )


def scaled_margins(
    weighted_counts: DataFrame, keys: Sequence[str], scaling: Scaling, bias: float
) -> DataFrame:
    """Aggregate each n-gram's term frequency ``tf`` and ``weight`` into a ``margin``, grouped by ``keys``."""
    if scaling.presence:
        weighted_counts = weighted_counts.withColumn("tf", sign("tf"))
    dot_product = exact_sum(col("weight") * col("tf"))
    margin = (
        safe_divide(dot_product, euclidean_norm())
        if scaling.unit_length
        else dot_product
    )
    return weighted_counts.groupBy(*keys).agg((margin + bias).alias("margin"))


def fit_classifier(
    name: str, classifier: Classifier, train: TrainingSet, fallback_weights: Weights
) -> Model:
    """Fit ``classifier`` on ``train`` and return the resulting model.

    The fitted weights are also used to score words, unless length normalisation makes an n-gram's contribution
    depend on the text's length. In that case words are scored with ``fallback_weights``.
    """
    fit = classifier.fit(train)
    counts = train.naive_bayes.counts
    require_columns(fit.weights, "ngram", "weight")
    support = (col("n_clean") + col("n_toxic")).alias(SUPPORT)
    weight = col("weight").cast("double")
    if fit.extends_counts:
        weights_df = fit.weights.select("ngram", support, weight)
    else:
        support_df = counts.table.select("ngram", support)
        combined_df = support_df.unionByName(
            fit.weights.select("ngram", weight), allowMissingColumns=True
        )
        weights_df = combined_df.groupBy("ngram").agg(
            total(SUPPORT).alias(SUPPORT), total("weight").alias("weight")
        )
    table = LookupTable.measure(weights_df, "ngram")
    if not math.isfinite(fit.bias + table.rows.agg(F.sum(F.abs("weight"))).first()[0]):
        raise DataError(
            f"The classifier {name!r} gave a weight or a bias that is not a finite number."
        )

    weights = (
        fallback_weights if fit.scaling.unit_length else counts.with_shortcuts(table)
    )
    if fit.scaling == Scaling():
        return Model(name, weights, fit.bias, fit.alpha)
    return ScaledModel(
        name, weights, fit.bias, fit.alpha, coefficients=table, scaling=fit.scaling
    )
