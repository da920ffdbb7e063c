"""Queries for feature extraction, model training and model persistence."""

from __future__ import annotations

import unicodedata

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hushmark.functions.cleaning import Cleaning
from hushmark.functions.features import Features, Scaling
from hushmark.operators import vocabulary
from hushmark.operators.classifiers import BayesClassifier, LinearClassifier
from hushmark.operators.corpus import COMMENT_KEY
from hushmark.operators.frames import alias_columns
from hushmark.operators.linear_fit import log_loss, squared_hinge
from hushmark.operators.moderation import MESSAGE_KEY
from hushmark.operators.ordering import top_k
from hushmark.operators.task_sizes import partition_for_scoring
from hushmark.plans import training
from hushmark.queries.dataset import Dataset
from hushmark.sources.artifacts import load_model, load_moderator, load_release
from hushmark.sources.reports import read_report_metrics

# Example custom cleaning rule: map leetspeak digits to letters and strip punctuation used to split up words.
UNDISGUISE = "regexp_replace(translate(text, '01345', 'oieas'), '[.*_-]+', '')"


def char_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Count the character n-grams in each comment."""
    return vocabulary.term_counts(
        Dataset(spark, folder).comments.withColumnRenamed("free_text", "text"),
        COMMENT_KEY,
    )


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training n-gram vocabulary with counts, assigning feature indexes in code point order."""
    return vocabulary.build_vocabulary(Dataset(spark, folder).corpus("train"))


def doc_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode dev and test comments as sparse count vectors over the fixed training vocabulary."""
    data = Dataset(spark, folder)
    vocabulary_lookup = vocabulary.build_vocabulary_lookup(
        vocabulary.build_vocabulary(data.corpus("train"))
    )
    return vocabulary.count_vectors(
        data.corpus("dev", "test"), ["comment_id", "split"], vocabulary_lookup
    )


def fit_complement_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Complement Naive Bayes and return its per-class log-probabilities."""
    return Dataset(spark, folder).naive_bayes.log_probabilities("complement")


def fit_multinomial_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Multinomial Naive Bayes and return its per-class log-probabilities and prior."""
    return Dataset(spark, folder).naive_bayes.log_probabilities("multinomial")


def ngram_log_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weight table used for scoring: the toxic log-odds of each training n-gram."""
    return Dataset(spark, folder).naive_bayes.counts.log_odds()


def top_toxic_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 n-grams with the highest toxic log-odds."""
    return top_k(ngram_log_odds(spark, folder), "weight", ties_by="ngram", k=20)


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's weights and settings after a save/load round trip."""
    model = load_model(spark, Dataset(spark, folder).store_model())
    settings = {
        "variant": lit(model.variant),
        "alpha": lit(model.alpha),
        "ngram_min": lit(model.features.ngram_min),
        "ngram_max": lit(model.features.ngram_max),
        "bias": lit(model.bias),
    }
    return model.weights.table.rows.select("ngram", "weight", *alias_columns(settings))


def train_and_select(spark: SparkSession, folder: str) -> DataFrame:
    """Train both Naive Bayes variants, compare them on the dev split and save the selected model."""
    data = Dataset(spark, folder)
    return training.train_and_select(
        data.comments, data.scratch("model"), data.scratch("reports")
    )


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run model selection and read the metrics back from its JSON comparison report."""
    data = Dataset(spark, folder)
    reports_folder = data.scratch("reports")
    training.train_and_select(data.comments, data.scratch("model"), reports_folder)
    return read_report_metrics(spark, f"{reports_folder}/{training.COMPARISON_REPORT}")


def fit_logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train logistic regression on the same n-grams as Naive Bayes and return the saved weights."""
    data = Dataset(spark, folder)
    model_folder = data.scratch("model")
    training.train_logistic(data.comments, model_folder, data.scratch("reports"))
    model = load_model(spark, model_folder)
    return model.weights.table.rows.select(
        "ngram", "weight", lit(model.bias).alias("intercept")
    )


def train_custom_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train two user-supplied classifiers with a custom cleaning rule and moderate the test split with the better one.

    Both normalize by text length, so n-grams have no standalone score and ``spans`` are scored with the fallback lexicon.
    """
    data = Dataset(spark, folder)
    classifiers = {
        "logistic_on_counts": LinearClassifier(log_loss),
        "svm_on_presence": LinearClassifier(
            squared_hinge, 0.0005, Scaling(presence=True, unit_length=True)
        ),
    }
    model_folder = data.scratch("model")
    features = Features(Cleaning(rule=UNDISGUISE))
    comparison, baseline = training.train_custom(
        data.comments,
        model_folder,
        data.scratch("reports"),
        classifiers,
        data.terms("fallback"),
        features,
    )

    explained_df = load_moderator(spark, model_folder, data.lexicon()).explain(
        data.corpus("test"), COMMENT_KEY
    )
    model_metadata = {
        "model": lit(comparison.winner),
        "dev_pr_auc": lit(comparison.results[comparison.winner].pr_auc),
        "naive_bayes_pr_auc": lit(baseline.pr_auc),
    }
    moderation_columns = ("p_toxic", "blocked", "flagged", "display", "spans")
    return explained_df.select(
        "comment_id", "label", *moderation_columns, *alias_columns(model_metadata)
    )


def serve_custom_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message and its tokens with a saved MLlib Complement Naive Bayes model trained on 4- and 5-grams."""
    data = Dataset(spark, folder)
    classifiers = {"complement_4_5": NaiveBayes(modelType="complement", smoothing=1.0)}
    model_folder = data.scratch("model")
    features = Features(ngram_min=4, ngram_max=5)
    training.train_custom(
        data.comments,
        model_folder,
        data.scratch("reports"),
        classifiers,
        features=features,
    )

    model, threshold = load_release(spark, model_folder)
    return threshold.decide(
        model.with_margins(
            partition_for_scoring(data.messages()), MESSAGE_KEY, per_token=True
        )
    ).select(
        "message_id",
        "margin",
        lit(threshold.margin).alias("threshold"),
        "blocked",
        col("token_scores").alias("word_scores"),
        lit(model.vocabulary_size).cast("long").alias("vocabulary_size"),
    )


def serve_python_cleaner(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and score each message using a model saved with a custom Python cleaning function."""
    data = Dataset(spark, folder)
    model_folder = data.scratch("model")
    features = Features(Cleaning.by(_normalize_and_demojize))
    classifiers = {"complement": BayesClassifier()}
    training.train_custom(
        data.comments,
        model_folder,
        data.scratch("reports"),
        classifiers,
        features=features,
    )

    model, threshold = load_release(spark, model_folder)
    messages_df = data.messages().withColumn(
        "cleaned", model.features.cleaning.clean("text")
    )
    return threshold.decide(model.with_margins(messages_df, MESSAGE_KEY)).select(
        "message_id",
        "cleaned",
        "margin",
        lit(threshold.margin).alias("threshold"),
        "blocked",
        lit(model.vocabulary_size).cast("long").alias("vocabulary_size"),
    )


def _normalize_and_demojize(text: str) -> str:
    """Apply NFKC normalization, drop invisible format characters, replace emoji with their names and casefold.

    This is an example of a custom cleaning function.
    """

    def replace_character(character: str) -> str:
        category = unicodedata.category(character)
        return (
            f" {unicodedata.name(character, '')} "
            if category == "So"
            else "" if category == "Cf" else character
        )

    return "".join(
        map(replace_character, unicodedata.normalize("NFKC", text))
    ).casefold()


def retrain_from_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with moderator decisions as extra labels, compare with the current model and save the one to serve."""
    data = Dataset(spark, folder)
    inputs = data.comments, data.deliveries(), data.table("moderator_decisions")
    return training.retrain_from_decisions(
        *inputs, data.scratch("model"), data.scratch("reports")
    )
