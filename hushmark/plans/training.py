"""Training jobs that fit candidates on train, compare them on dev, and save a model.

The selected model is never refitted on train and dev combined: dev must stay held out for threshold tuning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, lit

from hushmark.functions.features import Features
from hushmark.operators.classifiers import Classifier, TrainingSet
from hushmark.operators.curves import ranking_summary
from hushmark.operators.decisions import label_messages_from_verdicts
from hushmark.operators.estimators import fit_estimators
from hushmark.operators.frames import map_values, create_small_df
from hushmark.operators.holdout import labelled_margins, threshold_from_summary
from hushmark.operators.lexicon import STARTER_SEEDS, create_term_table
from hushmark.operators.logistic import fit_logistic
from hushmark.operators.model import Model, Threshold
from hushmark.operators.naive_bayes import ALPHA, VARIANTS, NaiveBayes
from hushmark.operators.selection import (
    CandidateMetrics,
    ModelSelection,
    collect_candidate_metrics,
    evaluate_candidates,
)
from hushmark.operators.weights import seed_weights
from hushmark.plans.preparation import load_validated_corpus
from hushmark.runtime import materialize
from hushmark.sources.artifacts import save_model
from hushmark.sources.files import write_json

COMPARISON_REPORT = "model_comparison.json"

# Margins that differ only by a bias term produce the same ranking, up to rounding error.
_EQUALITY_TOLERANCE = 1e-9


def train_and_select(
    comments: DataFrame,
    model_folder: str,
    report_folder: str,
    features: Features = Features(),
    alpha: float = ALPHA,
    strict: bool = False,
) -> DataFrame:
    """Compare both Naive Bayes variants and save the best, preferring complement as it suits imbalanced classes.

    The variants share their weights, so training counts and dev scores are each computed once.
    """
    train, dev = _load_train_and_dev(comments, report_folder, strict)
    naive_bayes = NaiveBayes(train, features)
    biases = {variant: naive_bayes.bias(variant) for variant in VARIANTS}
    zero_bias_model = naive_bayes.model("complement", alpha)
    margins = labelled_margins(zero_bias_model, dev).withColumn(
        "model", explode(lit(list(VARIANTS)))
    )
    selection = _select_model(
        margins.withColumn("score", col("margin") + map_values("model", biases)),
        "complement",
    )
    _save_model_and_report(
        naive_bayes.model(selection.winner, alpha),
        selection,
        model_folder,
        report_folder,
    )
    return selection.to_frame(comments.sparkSession, "model").select(
        "model",
        map_values("model", biases).alias("bias"),
        lit(zero_bias_model.vocabulary_size).cast("long").alias("vocabulary_size"),
        "pr_auc",
        "f1_toxic",
        "is_leader",
        "is_primary",
    )


def train_logistic(
    comments: DataFrame,
    model_folder: str,
    report_folder: str,
    features: Features = Features(),
    strict: bool = False,
) -> ModelSelection:
    """Train and save a logistic regression challenger, and compare its dev metrics with those of Naive Bayes."""
    train, dev = _load_train_and_dev(comments, report_folder, strict, needs_dev=False)
    logistic = fit_logistic(train, features)
    baseline = NaiveBayes(train, features).model()
    selection = compare_models([baseline, logistic], dev)
    _save_model_and_report(logistic, selection, model_folder, report_folder)
    return selection


def train_custom(
    comments: DataFrame,
    model_folder: str,
    report_folder: str,
    classifiers: Mapping[str, Classifier | Estimator],
    seed_terms: DataFrame | None = None,
    features: Features = Features(),
    strict: bool = False,
) -> tuple[ModelSelection, CandidateMetrics]:
    """Fit ``classifiers`` on ``features`` and save the best model with a threshold tuned on dev.

    Each is a ``Classifier`` or an MLlib estimator, and ties go to the first. Returns their comparison and the baseline
    metrics of the built-in Naive Bayes on the same features. A classifier without per-n-gram weights uses
    ``seed_terms`` (the starter list by default) for word-level explanations.
    """
    train, dev = _load_train_and_dev(comments, report_folder, strict)
    if seed_terms is None:
        seed_terms = create_term_table(comments.sparkSession, STARTER_SEEDS)
    training_set = TrainingSet(train, features)
    fallback_weights = training_set.naive_bayes.counts.add_shortcuts(
        seed_weights(seed_terms, features)
    )
    models = dict(
        zip(classifiers, fit_estimators(classifiers, training_set, fallback_weights))
    )
    dev_summaries = {name: _dev_summary(model, dev) for name, model in models.items()}
    metrics = {
        name: _metrics_from_summary(summary) for name, summary in dev_summaries.items()
    }
    selection = ModelSelection(
        metrics, next(iter(models)), cut=0.0, equal_within=_EQUALITY_TOLERANCE
    )
    baseline = _metrics_from_summary(
        _dev_summary(training_set.naive_bayes.model(), dev)
    )
    best_model = models[selection.winner]
    threshold = threshold_from_summary(
        dev_summaries[selection.winner], best_model.model_id
    )
    _save_model_and_report(
        best_model,
        selection,
        model_folder,
        report_folder,
        threshold,
        naive_bayes_yardstick=baseline._asdict(),
    )
    return selection, baseline


def retrain_from_decisions(
    comments: DataFrame,
    messages: DataFrame,
    decisions: DataFrame,
    model_folder: str,
    report_folder: str,
) -> DataFrame:
    """Retrain with moderator-labelled messages added to train, and save the model only if it clearly improves on dev.

    Otherwise the corpus-only model is saved. Either is saved with its own threshold. Each run starts from the
    corpus, so no decision is double-counted. Returns the metrics for ``current`` and ``retrained``.
    """
    train, dev = _load_train_and_dev(comments, report_folder, strict=False)
    labelled = materialize(label_messages_from_verdicts(messages, decisions))
    counts = NaiveBayes(train).counts
    n_train = train.count()
    models = {"current": counts.model(), "retrained": counts.extended(labelled).model()}
    train_sizes = {"current": n_train, "retrained": n_train + labelled.count()}
    dev_summaries = {name: _dev_summary(model, dev) for name, model in models.items()}
    selection = ModelSelection(
        {
            name: _metrics_from_summary(summary)
            for name, summary in dev_summaries.items()
        },
        "current",
        0.0,
    )

    rows = []
    for name, summary in dev_summaries.items():
        best = summary.best
        metric_fields = (
            summary.pr_auc,
            best.threshold,
            2 * best.tp / (best.tp + best.fp + summary.n_toxic),
        )
        rows.append(
            (
                name,
                train_sizes[name],
                models[name].vocabulary_size,
                *metric_fields,
                name == selection.winner,
            )
        )
    best_model = models[selection.winner]
    threshold = threshold_from_summary(
        dev_summaries[selection.winner], best_model.model_id
    )
    _save_model_and_report(
        best_model,
        selection,
        model_folder,
        report_folder,
        threshold,
        n_train=train_sizes,
    )
    metric_fields = "n_train BIGINT, vocabulary_size BIGINT, pr_auc DOUBLE, threshold DOUBLE, dev_f1 DOUBLE"
    return create_small_df(
        comments.sparkSession,
        rows,
        f"model STRING, {metric_fields}, is_primary BOOLEAN",
    )


def compare_models(models: Sequence[Model], dev: DataFrame) -> ModelSelection:
    """Select among fitted models on dev, preferring the first. Variant names must be unique."""
    names = [model.variant for model in models]
    if len(set(names)) < len(names):
        raise ValueError(f"Models need distinct names to be compared, got {names}.")
    scored = (
        labelled_margins(model, dev).withColumn("model", lit(model.variant))
        for model in models
    )
    return _select_model(
        reduce(DataFrame.unionByName, scored).withColumnRenamed("margin", "score"),
        names[0],
    )


def _dev_summary(model: Model, dev: DataFrame) -> Row:
    """Compute a model's metrics and best threshold from a single scoring pass over dev."""
    return ranking_summary(
        labelled_margins(model, dev), score="margin", cut=0.0
    ).first()


def _metrics_from_summary(summary: Row) -> CandidateMetrics:
    return CandidateMetrics(summary.pr_auc, summary.f1_at_cut)


def _select_model(dev_scores: DataFrame, preferred: str) -> ModelSelection:
    metrics = collect_candidate_metrics(
        evaluate_candidates(dev_scores, "model", cut=0.0)
    )
    return ModelSelection(metrics, preferred, cut=0.0, equal_within=_EQUALITY_TOLERANCE)


def _load_train_and_dev(
    comments: DataFrame, report_folder: str, strict: bool, needs_dev: bool = True
) -> tuple[DataFrame, DataFrame]:
    required = ["train", "dev"] if needs_dev else ["train"]
    corpus = load_validated_corpus(
        comments,
        f"{report_folder}/unusable_for_training",
        ["train", "dev"],
        required,
        strict,
    )
    return corpus.filter(col("split") == "train"), corpus.filter(col("split") == "dev")


def _save_model_and_report(
    model: Model,
    selection: ModelSelection,
    model_folder: str,
    report_folder: str,
    threshold: Threshold | None = None,
    **extra_fields: object,
) -> None:
    save_model(model, model_folder, threshold)
    report = selection.to_report(alpha=model.alpha, features=model.features.to_dict())
    metadata = {
        "variant": model.variant,
        "model_id": model.model_id,
        "vocabulary_size": model.vocabulary_size,
    }
    write_json(
        model.spark,
        f"{report_folder}/{COMPARISON_REPORT}",
        {**report, **extra_fields, "stored_model": metadata},
    )
