"""Fitting and scoring. All texts are made up for the tests."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.ml import classification, feature
from pyspark.sql.functions import struct

from hushmark import DataError, Lexicon, Moderator, NaiveBayes, Threshold
from hushmark.operators.model import probability_to_margin
from hushmark.operators.review import decisive_words
from tests import brute_force
from tests.awkward_data import CLEAN_WORDS, TOXIC_WORDS, generate_fuzz_texts
from tests.support import cluster_like, in_order, make_labelled_df, make_messages_df

KEY = ["message_id"]
TINY_CORPUS = [("a", 1), ("b", 0), ("b", 0)]


def predict_probabilities(spark, model, texts):
    return in_order(
        Threshold.shipped().decide(model.margins(make_messages_df(spark, texts), KEY)),
        "p_toxic",
    )


def test_model_matches_hand_computed_values(spark):
    naive_bayes = NaiveBayes(make_labelled_df(spark, TINY_CORPUS))
    weights = dict(naive_bayes.counts.log_odds().select("ngram", "weight").collect())
    a_weights = dict.fromkeys([" a", "a ", " a "], math.log(8 / 3))
    b_weights = dict.fromkeys([" b", "b ", " b "], math.log(4 / 9))
    assert weights == pytest.approx(a_weights | b_weights)
    complement_probs = predict_probabilities(
        spark, naive_bayes.model(), ["a", "b", None, "unseen"]
    )
    assert complement_probs == pytest.approx([512 / 539, 64 / 793, 0.5, 0.5])
    assert predict_probabilities(
        spark, naive_bayes.model("multinomial"), ["a", ""]
    ) == pytest.approx([256 / 283, 1 / 3])


def test_complement_model_matches_mllib(spark, awkward):
    train = list(brute_force.comments(awkward.folder, "train").values())
    rows = [
        (i, list(brute_force.ngrams(brute_force.words(text)).elements()), label)
        for i, (text, label) in enumerate(train)
    ]
    train_df = spark.createDataFrame(
        rows, "message_id BIGINT, ngrams ARRAY<STRING>, label INT"
    )
    vectors_df = (
        feature.CountVectorizer(inputCol="ngrams", outputCol="features")
        .fit(train_df)
        .transform(train_df)
    )
    predictions_df = (
        classification.NaiveBayes(modelType="complement")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    expected = [p_toxic for _, p_toxic in in_order(predictions_df, "probability")]
    assert predict_probabilities(
        spark, awkward.model, [text for text, _ in train]
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "train, message",
    [
        ([], "both classes"),
        ([("a", 1), ("b", 1)], "both classes"),
        ([("", 0), ("😡", 1)], "no n-gram"),
    ],
)
def test_fitting_fails_without_both_classes_or_any_ngram(spark, train, message):
    with pytest.raises(DataError, match=message):
        NaiveBayes(make_labelled_df(spark, train))


def test_class_with_only_empty_texts_contributes_to_prior(spark):
    naive_bayes = NaiveBayes(make_labelled_df(spark, [("a", 0), (None, 1), ("", 1)]))
    assert naive_bayes.bias("multinomial") == pytest.approx(math.log(2))


def test_margins_are_identical_across_query_plans(spark, awkward):
    texts = [
        *generate_fuzz_texts(500),
        *(row["text"] for row in brute_force.messages(awkward.folder)),
    ]
    margins = in_order(
        awkward.model.margins(make_messages_df(spark, texts), KEY), "margin"
    )
    weights = brute_force.model(awkward.folder)
    assert margins == pytest.approx(
        [brute_force.score(brute_force.words(text), weights) for text in texts],
        abs=1e-8,
    )

    assert awkward.model.weights.shortcuts.count() > 10
    no_shortcuts_model = replace(
        awkward.model, weights=replace(awkward.model.weights, shortcuts=None)
    )
    assert (
        in_order(
            no_shortcuts_model.margins(
                make_messages_df(spark, texts).repartition(7), KEY
            ),
            "margin",
        )
        == margins
    )
    cluster_dataset = replace(awkward, spark=cluster_like(spark))
    assert (
        in_order(
            cluster_dataset.model.margins(
                make_messages_df(cluster_dataset.spark, texts), KEY
            ),
            "margin",
        )
        == margins
    )
    assert cluster_dataset.model.model_id == awkward.model.model_id


def test_margins_are_invariant_to_word_order_and_case(spark, awkward):
    rng = random.Random(1)
    words = rng.choices(TOXIC_WORDS + CLEAN_WORDS, k=3000)
    permutations = [rng.sample(words, len(words)) for _ in range(10)]
    texts = [
        " ".join(rng.choice([word, word.upper()]) for word in permutation)
        for permutation in permutations
    ]
    assert (
        len(
            set(
                in_order(
                    awkward.model.margins(make_messages_df(spark, texts), KEY), "margin"
                )
            )
        )
        == 1
    )


def test_probabilities_of_long_texts_saturate_without_overflow(spark):
    model = NaiveBayes(make_labelled_df(spark, TINY_CORPUS)).model()
    assert predict_probabilities(spark, model, ["a " * 50_000, "b " * 50_000]) == [
        1.0,
        0.0,
    ]
    assert (
        Threshold(5000.0, "test").probability,
        Threshold(-5000.0, "test").probability,
    ) == (1.0, 0.0)


def test_classifier_and_lexicon_flag_independently(spark):
    model = NaiveBayes(make_labelled_df(spark, TINY_CORPUS)).model()
    moderator = Moderator(
        model, Threshold(probability_to_margin(0.9), "test"), Lexicon.of(spark, ["vux"])
    )
    moderated_df = moderator.moderate(
        make_messages_df(spark, ["a", "b vux", "a vux", "b", None])
    )
    assert in_order(moderated_df, struct("display", "blocked", "flagged")) == [
        ("a", True, True),
        ("b ***", False, True),
        ("a ***", True, True),
        ("b", False, False),
        ("", False, False),
    ]


def test_explain_supports_composite_keys(spark, awkward):
    turns_df = spark.createDataFrame(
        [(1, 1, "zab"), (1, 2, "lam"), (2, 1, None)], "chat INT, turn INT, text STRING"
    )
    explained_df = (
        awkward.moderator().explain(turns_df, ["chat", "turn"]).orderBy("chat", "turn")
    )
    assert [(row.display, len(row.spans)) for row in explained_df.collect()] == [
        ("***", 1),
        ("lam", 1),
        ("", 0),
    ]


def test_words_inside_html_tag_are_excluded_from_margin_but_scored_in_spans(
    spark, awkward
):
    row = awkward.moderator().explain(make_messages_df(spark, ["<i zab i>"])).first()
    assert row.margin == 0
    assert row.spans[1].score > 0 and row.spans[1].toxic


def test_all_words_are_decisive_when_threshold_blocks_empty_text(spark):
    model = NaiveBayes(make_labelled_df(spark, TINY_CORPUS)).model()
    result_df = decisive_words(
        make_messages_df(spark, ["a c a", "a b a", ""]), model, Threshold(-1.0, "test")
    )
    assert in_order(result_df, "words") == [["a", "a", "c"], ["a", "a"], []]
    assert in_order(result_df, "margin_after") == pytest.approx(
        [0, 3 * math.log(4 / 9), 0]
    )
