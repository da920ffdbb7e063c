"""Adapt any MLlib classifier to the ``Model`` interface as a drop-in replacement for Naive Bayes.

Each training n-gram is a separate feature. MLlib holds a fitted model's arrays in one process, so vocabularies that
exceed the broadcast limit are rejected. Plain MLlib Naive Bayes is fitted as a table instead and has no such limit.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import Binarizer, IDFModel, MaxAbsScalerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    greatest,
    lit,
    log,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from hushmark.errors import DataError
from hushmark.functions.features import Features
from hushmark.operators.classifiers import (
    BayesClassifier,
    Classifier,
    Fit,
    TrainingSet,
    fit_classifier,
)
from hushmark.operators.corpus import COMMENT_KEY
from hushmark.operators.frames import join_derived
from hushmark.operators.lookup import LookupTable
from hushmark.operators.model import Model
from hushmark.operators.naive_bayes import VARIANTS, class_sizes
from hushmark.operators.vocabulary import (
    build_vocabulary,
    count_vectors,
    build_vocabulary_lookup,
)
from hushmark.operators.weights import Weights
from hushmark.runtime import BROADCAST_SETTING, get_max_broadcast_bytes, materialize

# Pipeline stages that rescale features but preserve each n-gram's feature index.
_RESCALERS = (Binarizer, IDFModel, MaxAbsScalerModel, Normalizer)
# One double for each of the two classes.
_BYTES_PER_FEATURE = 16


@dataclass(frozen=True, kw_only=True)
class EstimatorModel(Model):
    """A model that predicts with an MLlib pipeline fitted on ``vocabulary`` counts. ``weights`` only score words."""

    vocabulary: LookupTable
    pipeline: PipelineModel

    is_additive = False

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training n-grams."""
        return self.vocabulary.facts.n_rows

    def describe(self) -> dict:
        """Return the model settings, plus the vocabulary metadata and pipeline UID that identify this fit."""
        return {
            **super().describe(),
            "vocabulary": self.vocabulary.facts._asdict(),
            "pipeline": self.pipeline.uid,
        }

    def margins(
        self, rows: DataFrame, keys: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Return the log-odds of the predicted probability, or the raw score if the classifier has no probability."""
        vectors = _build_sparse_vectors(
            rows.withColumn("text", col(text)), keys, self.vocabulary, self.features
        )
        predictions = self.pipeline.transform(vectors)
        if "probability" in predictions.columns:
            probabilities = vector_to_array(col("probability"))
            p_clean, p_toxic = (
                greatest(probabilities[label], lit(sys.float_info.min))
                for label in (0, 1)
            )
            margin = log(p_toxic) - log(p_clean)
        else:
            margin = vector_to_array(col("rawPrediction"))[1]
        return predictions.select(*keys, margin.alias("margin"))


def fit_estimators(
    classifiers: Mapping[str, Classifier | Estimator],
    train: TrainingSet,
    seed_weights: Weights,
) -> list[Model]:
    """Fit table-based classifiers, and MLlib classifiers that read the ``features`` and ``label`` columns.

    An MLlib model whose margin is a sum of n-gram weights is converted to a plain ``Model``. Naive Bayes on rescaled
    counts keeps its pipeline but still scores words by its log-odds. Word scores fall back to ``seed_weights`` only
    when n-grams have no individual weights, as in a random forest or when their contribution depends on text length.
    """

    @cache
    def vectorize_training_set() -> tuple[LookupTable, DataFrame]:
        n_features = train.naive_bayes.counts.totals.vocabulary_size
        max_bytes = get_max_broadcast_bytes(train.comments.sparkSession)
        if n_features * _BYTES_PER_FEATURE > max_bytes:
            raise DataError(
                f"MLlib would broadcast arrays over {n_features} n-grams, beyond the {max_bytes} bytes of {BROADCAST_SETTING}. "
                "Raise that, or use a classifier that returns a table, such as LinearClassifier."
            )
        vocabulary = build_vocabulary_lookup(
            build_vocabulary(train.comments, train.features)
        )
        return vocabulary, materialize(
            _build_sparse_vectors(
                train.comments, [*COMMENT_KEY, "label"], vocabulary, train.features
            )
        )

    def fit(name: str, classifier: Classifier | Estimator) -> Model:
        if not isinstance(classifier, Estimator):
            return fit_classifier(name, classifier, train, seed_weights)
        vocabulary, vectors = vectorize_training_set()
        return _pipeline_to_model(
            name, Pipeline(stages=[classifier]).fit(vectors), vocabulary, seed_weights
        )

    return [
        fit(name, _as_table_classifier(classifier))
        for name, classifier in classifiers.items()
    ]


def _as_table_classifier(classifier: Classifier | Estimator) -> Classifier | Estimator:
    """Replace MLlib Naive Bayes on raw counts with a table-based equivalent, as it needs only per-class counts."""
    if isinstance(classifier, Pipeline) and len(classifier.getStages()) == 1:
        return _as_table_classifier(classifier.getStages()[0])
    if (
        not isinstance(classifier, NaiveBayes)
        or classifier.isSet("weightCol")
        or classifier.getSmoothing() <= 0
    ):
        return classifier
    uses_default_cols = (classifier.getFeaturesCol(), classifier.getLabelCol()) == (
        "features",
        "label",
    )
    variant = classifier.getModelType()
    return (
        _SmoothedPriorNaiveBayes(variant, classifier.getSmoothing())
        if uses_default_cols and variant in VARIANTS
        else classifier
    )


class _SmoothedPriorNaiveBayes(BayesClassifier):
    """Naive Bayes with smoothed class priors, matching MLlib's definition."""

    def fit(self, train: TrainingSet) -> Fit:
        fit = BayesClassifier("complement", self.alpha).fit(train)
        if self.variant == "complement":
            return fit
        n_clean, n_toxic = class_sizes(train.comments)
        return fit._replace(
            bias=math.log((n_toxic + self.alpha) / (n_clean + self.alpha))
        )


def _pipeline_to_model(
    name: str, pipeline: PipelineModel, vocabulary: LookupTable, seed_weights: Weights
) -> Model:
    def build_weights(coefficients: np.ndarray) -> Weights:
        indexed_weights = pa.table(
            {"feature_index": np.arange(len(coefficients)), "weight": coefficients}
        )
        weights_df = join_derived(
            vocabulary.rows,
            vocabulary.rows.sparkSession.createDataFrame(indexed_weights),
            ["feature_index"],
        )
        return Weights(
            LookupTable.measure(weights_df.drop("feature_index"), "ngram"),
            seed_weights.features,
        )

    (*feature_stages, final_stage), weights = _flatten_stages(pipeline), seed_weights
    if isinstance(final_stage, NaiveBayesModel) and all(
        isinstance(stage, _RESCALERS) for stage in feature_stages
    ):
        model_type, (theta_clean, theta_toxic) = (
            final_stage.getModelType(),
            final_stage.theta.toArray(),
        )
        weights = (
            seed_weights
            if model_type == "gaussian"
            else build_weights(theta_toxic - theta_clean)
        )
        if not feature_stages and model_type in ("complement", "multinomial"):
            bias = (
                float(final_stage.pi[1] - final_stage.pi[0])
                if model_type == "multinomial"
                else 0.0
            )
            return Model(name, weights, bias, final_stage.getSmoothing())
    is_logistic = (
        isinstance(final_stage, LogisticRegressionModel)
        and final_stage.getFamily() != "multinomial"
    )
    if not feature_stages and (is_logistic or isinstance(final_stage, LinearSVCModel)):
        return Model(
            name,
            build_weights(final_stage.coefficients.toArray()),
            final_stage.intercept,
        )
    return EstimatorModel(name, weights, vocabulary=vocabulary, pipeline=pipeline)


def _flatten_stages(transformer: Transformer) -> list[Transformer]:
    is_pipeline = isinstance(transformer, PipelineModel)
    return (
        [stage for child in transformer.stages for stage in _flatten_stages(child)]
        if is_pipeline
        else [transformer]
    )


def _build_sparse_vectors(
    rows: DataFrame, keys: Sequence[str], vocabulary: LookupTable, features: Features
) -> DataFrame:
    """Return ``keys`` and a sparse ``features`` vector. Parsing JSON is the only way to build one without a UDF."""
    fields = {"type": lit(0), "size": lit(vocabulary.facts.n_rows)}
    fields |= {"indices": col("feature_indexes"), "values": col("counts")}
    vector_json = to_json(
        array(struct(*(value.alias(name) for name, value in fields.items())))
    )
    vector = from_json(vector_json, ArrayType(VectorUDT()))[0]
    return count_vectors(rows, keys, vocabulary, features).select(
        *keys, vector.alias("features")
    )
