"""A caller's own classifiers and cleaning functions. All texts are made up for the tests."""

import importlib
import json
import math
import sys
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, classification

from hushmark import (
    ArtifactError,
    Cleaning,
    DataError,
    Features,
    Fit,
    LinearClassifier,
    NaiveBayes,
    Scaling,
    TrainingSet,
    load_model,
    save_model,
)
from hushmark.operators import estimators, linear_fit, lookup
from hushmark.operators.classifiers import BayesClassifier, fit_classifier
from hushmark.operators.count_matrix import CountMatrix
from hushmark.operators.estimators import fit_estimators
from hushmark.operators.weights import seed_weights
from hushmark.queries import models
from hushmark.runtime import BROADCAST_SETTING, create_isolated_session
from tests import brute_force
from tests.support import (
    assert_same_rows,
    cluster_like,
    in_order,
    make_labelled_df,
    make_messages_df,
)
from tests.test_streaming import count_shuffled_rows

COMMENTS = [
    ("zab zab", 1),
    ("zab lam", 1),
    ("vux", 1),
    ("lam", 0),
    ("lam lam vux", 0),
    ("sol", 0),
    (None, 0),
]


class FixedWeightsClassifier:
    """Stub classifier that returns the weights passed to its constructor."""

    def __init__(self, *weights, **fit_kwargs):
        self.weights, self.rest = weights, fit_kwargs

    def fit(self, train):
        return Fit(
            train.comments.sparkSession.createDataFrame(
                self.weights, ["ngram", "weight"]
            ),
            **self.rest,
        )


@pytest.fixture(scope="module")
def train(spark):
    return TrainingSet(make_labelled_df(spark, COMMENTS))


@pytest.fixture(scope="module")
def seeds(spark):
    return seed_weights(spark.sql("SELECT 'zab' AS term"))


@pytest.mark.parametrize(
    "scaling, margin, score",
    [
        (Scaling(), 6, 3),
        (Scaling(presence=True), 3, 3),
        (Scaling(unit_length=True), 1, 9),
    ],
)
def test_custom_weights_are_saved_loaded_and_served(
    spark, train, seeds, tmp_path, scaling, margin, score
):
    classifier = FixedWeightsClassifier(
        ("zab", 2.0), ("zab", 1.0), bias=-0.5, scaling=scaling
    )
    save_model(fit_classifier("own", classifier, train, seeds), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    scored_df = model.with_margins(
        make_messages_df(spark, ["ZAB zab", None]), ["message_id"], per_token=True
    )
    assert_same_rows(
        scored_df.select("margin", "token_scores"),
        [(margin - 0.5, [score] * 2), (-0.5, [])],
    )
    assert model.vocabulary_size == train.counts.count()


def test_naive_bayes_builds_same_model_without_shuffling_counts(
    spark, seeds, monkeypatch
):
    train = TrainingSet(make_labelled_df(spark, [*COMMENTS, *COMMENTS, ("", 1)]))
    plans, materialize = [], lookup.materialize

    class RegroupingClassifier:
        def fit(self, train):
            return BayesClassifier().fit(train)._replace(extends_counts=False)

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    direct_model, regrouped_model = (
        fit_classifier("own", classifier_cls(), train, seeds)
        for classifier_cls in (BayesClassifier, RegroupingClassifier)
    )
    assert ["Exchange" in plan for plan in plans] == [False, True]
    assert direct_model.model_id == regrouped_model.model_id


def test_rejects_nan_weight(train, seeds):
    with pytest.raises(DataError, match="'own' gave a weight"):
        fit_classifier("own", FixedWeightsClassifier(("zab", math.nan)), train, seeds)


@pytest.mark.parametrize("variant", ["complement", "multinomial"])
def test_table_based_naive_bayes_matches_mllib_margins(
    train, seeds, monkeypatch, variant
):
    def fit_and_score():
        classifier = Pipeline(
            stages=[classification.NaiveBayes(modelType=variant, smoothing=0.5)]
        )
        (model,) = fit_estimators({"own": classifier}, train, seeds)
        return model.margins(train.comments, ["comment_id"])

    with monkeypatch.context() as patch:
        patch.setattr(
            Pipeline, "fit", lambda *_: pytest.fail("MLlib would hold the vocabulary.")
        )
        table_margins_df = fit_and_score()
    monkeypatch.setattr(
        estimators, "_as_table_classifier", lambda classifier: classifier
    )
    assert_same_rows(table_margins_df, fit_and_score())


def test_mllib_fit_rejects_vocabulary_over_broadcast_limit(spark, seeds):
    train = TrainingSet(
        make_labelled_df(
            create_isolated_session(spark, {BROADCAST_SETTING: "100"}), COMMENTS
        )
    )
    with pytest.raises(DataError, match="MLlib would broadcast"):
        fit_estimators({"svm": classification.LinearSVC()}, train, seeds)


def test_linear_fit_converges_without_shuffling_matrix(spark, monkeypatch):
    session = cluster_like(spark)
    materialized_dfs = []
    materialize = linear_fit.materialize
    original_conf = session.conf.getAll
    classifier = LinearClassifier(linear_fit.squared_hinge, 0.1, Scaling(presence=True))
    matrix = CountMatrix(make_labelled_df(session, COMMENTS), block_size=1)
    monkeypatch.setattr(
        linear_fit,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    weights_df, bias = linear_fit.fit_linear(
        matrix, classifier.loss, classifier.penalty, classifier.scaling, 1e-4
    )
    assert session.conf.getAll == original_conf

    ngrams, weights = map(
        np.array, zip(*weights_df.select("ngram", "weight").collect())
    )
    presence_matrix = np.array(
        [
            np.isin(ngrams, list(brute_force.ngrams(brute_force.words(text))))
            for text, _ in COMMENTS
        ]
    )
    signs = np.array([2 * label - 1 for _, label in COMMENTS])
    loss_gradients = (
        -2
        * signs
        * np.maximum(1 - signs * (presence_matrix @ weights + bias), 0)
        / len(COMMENTS)
    )
    assert (
        np.abs(
            [
                *(loss_gradients @ presence_matrix + 2 * classifier.penalty * weights),
                loss_gradients.sum(),
            ]
        ).max()
        < 0.005
    )

    plan = json.loads(
        materialized_dfs[-1]._jdf.queryExecution().executedPlan().toJSON()
    )
    shuffles = [
        str(node["outputPartitioning"])
        for node in plan
        if node["class"].endswith("ShuffleExchangeExec")
    ]
    assert (
        sum("'block'" in partitioning for partitioning in shuffles) == 1
    ), "only the weights go to the blocks"
    assert not any("Broadcast" in node["class"] for node in plan)


def test_linear_fit_iteration_does_not_shuffle_one_row_per_ngram(spark, monkeypatch):
    materialized_dfs = []
    materialize = linear_fit.materialize
    comments = [
        (" ".join(f"{i % 2}w{i * j}" for j in range(40)), i % 2) for i in range(200)
    ]
    matrix = CountMatrix(make_labelled_df(spark, [*comments, (None, 0)]).repartition(3))
    monkeypatch.setattr(
        linear_fit,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    weights_df, _ = linear_fit.fit_linear(
        matrix, linear_fit.log_loss, 0.1, Scaling(unit_length=True), 0.05
    )
    doc_frequencies = Counter(
        ngram
        for text, _ in comments
        for ngram in set(brute_force.ngrams(brute_force.words(text)))
    )
    assert (
        dict(weights_df.select("ngram", "support").collect()) == doc_frequencies
        and len(doc_frequencies) > 1000
    )
    assert (
        count_shuffled_rows(materialized_dfs[-1]._jdf.queryExecution().executedPlan())
        < 30
    )


def test_serving_applies_saved_python_cleaner(spark, folder):
    def tokenize(text):
        chars = [
            c
            for c in unicodedata.normalize("NFKC", text or "")
            if unicodedata.category(c) != "Cf"
        ]
        expanded_chars = (
            f" {unicodedata.name(c)} " if unicodedata.category(c) == "So" else c
            for c in chars
        )
        return "".join(expanded_chars).casefold().split()

    train, dev = (
        brute_force.comments(folder, split).values() for split in ("train", "dev")
    )
    weights = brute_force.fit_weights(
        train, lambda text: brute_force.ngrams(tokenize(text))
    )
    labelled_margins = [
        (round(brute_force.score(tokenize(text), weights), 7), label)
        for text, label in dev
    ]
    threshold = max(
        sorted(margin for margin, _ in labelled_margins),
        key=lambda margin: brute_force.f1(labelled_margins, margin),
    )
    texts = {row["message_id"]: row["text"] for row in brute_force.messages(folder)}
    rows = models.serve_python_cleaner(spark, folder).collect()
    assert sorted(row.message_id for row in rows) == sorted(texts)
    for row in rows:
        tokens = tokenize(texts[row.message_id])
        margin = brute_force.score(tokens, weights)
        expected = (
            " ".join(tokens),
            margin,
            threshold,
            round(margin, 7) >= threshold,
            len(weights),
        )
        assert row[1:] == pytest.approx(expected, abs=1e-6)


def test_cleaner_loads_without_source_module_and_load_errors_name_it(
    spark, tmp_path, monkeypatch
):
    source = "SWAPS = {'z a b': 'zab'}\ndef tidy(text):\n    return SWAPS.get(text, text).replace('4', 'a') + '!'\n"
    (tmp_path / "house_rules.py").write_text(source)
    with monkeypatch.context() as patch:
        patch.syspath_prepend(str(tmp_path))
        features = Features(Cleaning.by(importlib.import_module("house_rules").tidy))
    del sys.modules["house_rules"]
    saved_model = NaiveBayes(make_labelled_df(spark, COMMENTS), features).model()
    save_model(saved_model, str(tmp_path))

    model = load_model(spark, str(tmp_path))
    weights = brute_force.fit_weights(
        COMMENTS, lambda text: brute_force.ngrams(f"{text or ''}!".split())
    )
    scored_df = model.with_margins(
        make_messages_df(spark, ["z a b", "z4b LAM"]), ["message_id"], per_token=True
    )
    zab_score, lam_score, combined_score = (
        brute_force.score(tokens, weights)
        for tokens in (["zab!"], ["LAM!"], ["zab", "LAM!"])
    )
    assert (
        in_order(scored_df, "margin") == pytest.approx([zab_score, combined_score])
        and model.model_id == saved_model.model_id
    )
    assert in_order(scored_df, "token_scores")[1] == pytest.approx(
        [zab_score, lam_score]
    )

    original_json = (tmp_path / "model.json").read_text()
    for invalid_fields in ({"code": "AAAA"}, {"python": "2.7"}):
        metadata = json.loads(original_json)
        metadata["features"]["cleaning"]["function"] |= invalid_fields
        (tmp_path / "model.json").write_text(json.dumps(metadata))
        with pytest.raises(
            ArtifactError, match="cleaning function tidy cannot be loaded"
        ):
            load_model(spark, str(tmp_path))
