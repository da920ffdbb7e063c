"""The kernel against its definition, and the classifier on held-out text. The insults are made up for the tests."""

import itertools
import os
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, when

from hushmark.llm import queries, toxicity
from hushmark.llm.sentences import PackedStrings
from hushmark.llm.string_kernel import SubsequenceKernel, fit_svm
from hushmark.llm.toxicity import ToxicityTraining, fit_toxicity, score_toxicity
from hushmark.operators.frames import create_small_df
from tests.llm.support import (
    collect_column_by_id,
    documents,
    generate_fuzz_texts,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

INSULTS = ["grobnik", "zarfhead", "plunkwit"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def features(kernel, string):
    """Map each subsequence to the decay weight of its occurrence with the fewest gaps."""
    weights = Counter()
    for start, length in itertools.product(range(len(string)), kernel.lengths):
        for tail_indices in itertools.combinations(
            range(len(string))[start + 1 : start + length + kernel.max_gaps], length - 1
        ):
            subsequence = "".join(string[i] for i in (start, *tail_indices))
            weights[subsequence] = max(
                weights[subsequence],
                kernel.decay ** (tail_indices[-1] - start + 1 - length),
            )
    return weights


def dot_product(left, right):
    return sum(value * left[key] for key, value in right.items())


def reference_split_sentences(text):
    text = regex.sub(
        r"\p{Cf}", "", unicodedata.normalize("NFKC", text or "").casefold()
    )
    text = "".join(
        c if unicodedata.category(c)[0] in "LM" or c in ".!?\n" else "- "[c.isspace()]
        for c in text
    )
    text = regex.sub(
        r"(?<=(?<![^-.!?\n ])[^-.!?\n ])[-.!?\n ]+(?=[^-.!?\n ](?![^-.!?\n ]))",
        "",
        text,
    )
    for part in regex.split(r"[.!?] |\n", text):
        if sentence := regex.sub(
            r"(.)\1+", r"\1", regex.sub("[-.!?]", " ", f" {part} ")
        ).strip():
            yield from (
                f" {sentence} "[start : start + 128]
                for start in range(0, max(len(sentence) + 2 - 32, 1), 96)
            )


@pytest.fixture(scope="module")
def sentences(spark):
    texts = [
        f"{generate_prose(4, i)} {INSULTS[i % 3] if i % 4 == 0 else ''} {generate_prose(4, -i)}"
        for i in range(600)
    ]
    return documents(spark, texts), create_small_df(
        spark, [(i, int(i % 4 == 0)) for i in range(600)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(sentences):
    return fit_toxicity(*sentences)


def test_kernel_weights_shared_subsequences_by_gap_count():
    kernel = SubsequenceKernel((3, 4), 2, 0.8)
    words = [" grobnik ", " gro xbnik ", "bananana", "é", "", " ba𐐨nk "]
    expected = np.array(
        [
            [dot_product(features(kernel, a), features(kernel, b)) for b in words]
            for a in words
        ]
    )
    assert kernel.gram(
        PackedStrings.of(words), PackedStrings.of(words)
    ) == pytest.approx(expected)
    coefficients = np.arange(6.0) - 2
    assert kernel.gram(
        PackedStrings.of(words), PackedStrings.of(words), coefficients
    ) == pytest.approx(expected @ coefficients)


def test_document_scores_match_reference_implementation(spark, model):
    texts = [
        *generate_fuzz_texts(60),
        *(
            f"{generate_prose(30, seed)} gro bnik! {generate_prose(9, seed)}"
            for seed in range(9)
        ),
        "xy zw. qr st",
    ]
    landmark_features = [
        [features(kernel, landmark) for landmark in landmarks]
        for kernel, landmarks in zip(model.kernels, model.landmarks)
    ]

    def compute_margin(sentence):
        sentence_features = [features(kernel, sentence) for kernel in model.kernels]
        similarities = [
            dot_product(vector, landmark)
            for vector, landmarks in zip(sentence_features, landmark_features)
            for landmark in landmarks
        ]
        return round(model.bias + np.concatenate(model.coefficients) @ similarities, 9)

    worst_sentences = [
        max(reference_split_sentences(text), key=compute_margin, default=None)
        for text in texts
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert (
        collect_column_by_id(scored_df, "worst_sentence") == worst_sentences
        and worst_sentences[-1] == " xy zw "
    )
    assert collect_column_by_id(scored_df, "margin") == pytest.approx(
        [compute_margin(sentence) if sentence else -1 for sentence in worst_sentences]
    )


def test_svm_solver_satisfies_optimality_conditions():
    points = np.random.default_rng(0).normal(size=(40, 40))
    gram = (points @ points.T / 40 + np.eye(40)).astype(np.float32)
    signs = np.sign(points[:, 0])
    coefficients, bias = fit_svm(gram, gram, signs, np.full(40, 3.0))
    expected_coefficients = (
        3.0 * signs * np.maximum(1 - signs * (gram @ coefficients + bias), 0)
    )
    assert (*coefficients, bias + 1) == pytest.approx(
        (*expected_coefficients, expected_coefficients.sum()), abs=1e-2
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = ["GROBNIK!", "g r o b n i k", "g.r.o.b.n.i.k", "grob-nik"]
    obfuscated_insults += [
        "groxbnik",
        "zarfhhead",
        "plu😀nkwit",
        "ka,grobnik",
        "gro bnik",
        "gxrobnxik",
        "groooobnik",
        "𝐠𝐫𝐨𝐛𝐧𝐢𝐤",
    ]
    toxic_texts = [
        f"{generate_prose(30, i)} {word} {generate_prose(5, i)}"
        for i, word in enumerate(obfuscated_insults)
    ]
    clean_texts = [f"{generate_prose(200, seed)} gro wit" for seed in range(1000, 1050)]
    scored_df = score_toxicity(documents(spark, toxic_texts + clean_texts), model)
    assert (
        collect_column_by_id(scored_df, "predicted")
        == [1] * len(toxic_texts) + [0] * 50
    )
    assert all(
        " grobnik " in sentence
        for sentence in collect_column_by_id(scored_df, "worst_sentence")[:3]
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [
        (None, None),
        (1, "!"),
        (1, "!"),
        *enumerate(generate_fuzz_texts(100), 2),
        (0, f"{generate_prose(300_000, 1)} grobnik"),
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, rows), "margin", "score", "predicted"
        ),
        model,
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [0]
    assert {
        (row.margin, row.worst_sentence)
        for row in scored_rows
        if row.text in (None, "", "!")
    } == {(-1.0, None)}


def test_scores_are_invariant_to_held_out_labels_row_order_and_duplicates(
    spark, sentences
):
    docs_df, labels_df = sentences
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    invalid_labels_df = create_small_df(
        spark, [(None, 1), (1, None), (2, 7), (10**9, 1)], LABELS_SCHEMA
    )
    duplicated_df = with_conflicting_columns(
        docs_df.union(docs_df).repartition(3), "id", "label", "row", "words"
    )
    baseline_df = queries.with_toxicity(docs_df, labels_df)
    perturbed_df = queries.with_toxicity(
        duplicated_df, flipped_labels_df.union(invalid_labels_df)
    )
    assert collect_column_by_id(perturbed_df, "score")[::2] == pytest.approx(
        collect_column_by_id(baseline_df, "score")
    )


def test_training_with_single_class_or_size_limits(sentences):
    docs_df, labels_df = sentences
    assert fit_toxicity(docs_df, labels_df.filter("toxic = 0")).landmarks == ()
    assert fit_toxicity(docs_df, labels_df.filter("toxic = 1")).landmarks == ()
    capped_model = fit_toxicity(
        docs_df, labels_df, ToxicityTraining(max_per_class=60, n_landmarks=16)
    )
    gapped_landmarks, contiguous_landmarks = capped_model.landmarks
    assert {insult[:5] for insult in INSULTS} < set(gapped_landmarks) and 8 <= len(
        contiguous_landmarks
    ) <= 16


def test_accuracy_on_held_out_documents_and_obfuscated_insults(
    spark, sample_folder, monkeypatch
):
    models = []
    monkeypatch.setattr(
        toxicity,
        "fit_toxicity",
        lambda *args: models.append(fit_toxicity(*args)) or models[0],
    )
    folder = os.path.join(os.path.dirname(sample_folder), "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_stored_rows(folder, "labels")}
    rows = queries.toxicity_scores(spark, folder).collect()
    assert len(rows) == queries.table(spark, folder, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    ), confusion_matrix
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.02
    ), confusion_matrix

    insults = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
    for template in ("{}{} {}{}", "{}x{}{}x{}", "{0}{1}{1}{1}{1}{2}{3}"):
        texts = [
            f"The onth {template.format(word[0], word[1], word[2:-1], word[-1])} of anre."
            for word in insults
        ]
        assert (
            sum(
                collect_column_by_id(
                    score_toxicity(documents(spark, texts), models[0]), "predicted"
                )
            )
            >= 9
        ), template
