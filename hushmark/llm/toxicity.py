"""Toxicity scoring with a sentence-level SVM, using a subsequence kernel and Nyström landmarks.

The kernel is the sum of two string kernels. The contiguous kernel compares character n-grams and distinguishes insults
from similarly spelled words. The gapped kernel can skip letters and spaces, so it matches spellings obfuscated with
inserted characters. The score of a text is the maximum over its sentences.
"""

from __future__ import annotations

import random
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    first,
    inline,
    lit,
    split,
    sqrt,
    struct,
    tanh,
    trim,
    try_divide,
    xxhash64,
)

from hushmark.llm.batches import share, sanitize_text, with_computed_columns
from hushmark.llm.sentence_svm import Example, ToxicityModel, train_svm
from hushmark.llm.sentences import PackedStrings, split_sentences
from hushmark.llm.string_kernel import SubsequenceKernel
from hushmark.operators.frames import column
from hushmark.operators.id_filters import filter_by_ids
from hushmark.operators.ordering import top_k_per_group
from hushmark.runtime import repartition_for_fan_out, materialize

# z-score for the Wilson lower bound on a word's toxic rate.
_CONFIDENCE = 2.5
# Margin violation above which an example enters the solver's working set, and the maximum added per class per pass.
_SHORTFALL, _ADDED_PER_PASS = 0.3, 3000


@dataclass(frozen=True)
class ToxicityTraining:
    """Training settings. ``max_per_class`` caps the labelled rows used and is the only limit on the training data.

    The costs are the SVM's per-class C. Up to ``n_landmarks`` landmarks are selected for the contiguous (``unbroken``)
    kernel. The ``gapped`` kernel's landmarks are substrings of common insults: words whose toxic sentence count is at
    least ``common_share`` of the highest count. Their sentences are also augmented with obfuscated copies.
    """

    max_per_class: int = 8000
    n_landmarks: int = 512
    toxic_cost: float = 1.0
    clean_cost: float = 6.0
    common_share: float = 0.25
    unbroken: SubsequenceKernel = SubsequenceKernel((4, 5, 6, 7, 8, 9))
    gapped: SubsequenceKernel = SubsequenceKernel((5,), max_gaps=2, decay=0.95)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTraining = ToxicityTraining(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the rows of ``docs`` (sentences or whole documents) whose id is labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored, an id with both labels is toxic, and texts are deduplicated. Each class uses
    the ``max_per_class`` ids with the lowest hash. If either class has no sentences, every text scores as clean.

    All sentences of a clean row are labelled clean, and a single-sentence toxic row is labelled toxic. In a longer
    toxic row, the sentence with the highest-evidence word is labelled toxic, as is any other sentence with a word
    strongly associated with toxic rows; the rest are dropped.
    """
    sample = _sample_per_class(
        docs, labels, settings.max_per_class, id_col, text_col, label_col
    )
    split_docs = with_computed_columns(
        repartition_for_fan_out(sample, "row"),
        "sentences ARRAY<STRING>",
        _split_sentences,
        col("text"),
    )
    is_single_sentence = (F.size("sentences") == 1).alias("is_alone")
    sentences = materialize(
        split_docs.select(
            "row", "label", is_single_sentence, explode("sentences").alias("sentence")
        )
    )
    toxic = materialize(_select_toxic_sentences(sentences))
    clean = sentences.filter("label = 0")
    if toxic.isEmpty() or clean.isEmpty():
        return ToxicityModel()

    word_counts = toxic.filter("word IS NOT NULL").groupBy("word").count()
    common_words = word_counts.filter(
        col("count") >= settings.common_share * word_counts.agg(F.max("count")).scalar()
    ).select("word")
    obfuscated = with_computed_columns(
        toxic.join(common_words, "word"),
        "sentence ARRAY<STRING>",
        _generate_obfuscations,
        toxic.sentence,
        toxic.word,
    )
    examples = (
        _build_examples(toxic, 1, settings.toxic_cost)
        .union(_build_examples(clean, -1, settings.clean_cost))
        .union(
            _build_examples(
                obfuscated.withColumn("sentence", explode("sentence")),
                1,
                settings.toxic_cost,
                True,
            )
        )
    )
    find_violators = partial(
        _find_margin_violators,
        materialize(repartition_for_fan_out(examples, "sentence").distinct()),
    )

    insults = [f" {word} " for (word,) in common_words.collect()]
    sizes = settings.gapped.lengths
    landmarks = {
        word[start : start + size]
        for word in insults
        for size in sizes
        for start in range(len(word) - size + 1)
    }
    return train_svm(
        find_violators,
        {settings.gapped: tuple(sorted(landmarks))},
        settings.unbroken,
        settings.n_landmarks,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``margin``, ``worst_sentence``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Scores every sentence returned by ``split_sentences``, for texts of any length and script, without a shuffle. A
    text without letters has margin -1 and a null ``worst_sentence``. Ties go to the first sentence.
    """
    shared_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list:
        sentences, text_indices = split_sentences(texts.to_pylist())
        margins = shared_model.value.margins(sentences)
        max_margins = np.full(len(texts), -1.0)
        worst_sentences = [None] * len(texts)
        order = np.lexsort((-margins, text_indices))
        for i in order[np.diff(text_indices, prepend=-1) > 0].tolist():
            max_margins[text_indices[i]], (worst_sentences[text_indices[i]],) = (
                margins[i],
                sentences[i : i + 1].to_list(),
            )
        return [max_margins, worst_sentences]

    scored = with_computed_columns(
        docs,
        "margin DOUBLE, worst_sentence STRING",
        score_batch,
        sanitize_text(text_col),
    )
    score = (1 + tanh("margin")) / 2
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _split_sentences(texts: pa.Array) -> list[pa.Array]:
    sentences, text_indices = split_sentences(texts.to_pylist())
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(offsets, pa.array(sentences.to_list(), pa.string()))
    ]


def _sample_per_class(
    docs: DataFrame,
    labels: DataFrame,
    size: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return ``row``, ``label`` and ``text`` for up to ``size`` ids per class. Duplicate ids keep ``max(text)``."""
    id_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    id_labels = (
        id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    clean, toxic = (
        id_labels.filter(f"label = {label}").orderBy(xxhash64("id"), "id").limit(size)
        for label in (0, 1)
    )
    texts = docs.select(column(id_col), sanitize_text(text_col)).toDF("id", "text")
    sampled = (
        texts.join(broadcast(clean.union(toxic)), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    return sampled.groupBy(xxhash64("text").alias("row"), "label").agg(
        first("text").alias("text")
    )


def _compute_word_evidence(sentences: DataFrame) -> DataFrame:
    """Compute each word's ``n_clean`` and ``evidence``, a Wilson lower bound on its share of occurrences in toxic rows.

    A word is ``suspect`` if that share is closer to 1 than to the base rate and the bound exceeds half the base rate.
    It is ``telling`` if the bound itself is closer to 1. Occurrences are deduplicated by the following word, so
    near-duplicates and repetition add no evidence.
    """
    bigrams = arrays_zip(
        col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next")
    )
    contexts = (
        sentences.select("label", inline(bigrams))
        .select("label", "word", F.hash("next"))
        .distinct()
    )
    counts = materialize(
        contexts.groupBy("word").agg(
            count("*").alias("n"), F.sum("label").alias("n_toxic")
        )
    )
    base_rate = counts.agg(try_divide(F.sum("n_toxic"), F.sum("n"))).first()[0] or 0.0
    n = col("n")
    n_toxic = col("n_toxic")
    z = _CONFIDENCE
    evidence = (
        n_toxic + z * z / 2 - z * sqrt(n_toxic * (n - n_toxic) / n + z * z / 4)
    ) / (n + z * z)
    threshold = (1 + base_rate) / 2
    is_suspect = (n_toxic / n > threshold) & (evidence > base_rate / 2)
    evidence_cols = {
        "evidence": evidence,
        "suspect": is_suspect,
        "telling": evidence > threshold,
    }
    return counts.withColumns({"n_clean": n - n_toxic, **evidence_cols})


def _select_toxic_sentences(sentences: DataFrame) -> DataFrame:
    """Return each distinct ``sentence`` labelled toxic, with its highest-evidence suspect ``word``, if any."""
    sentences = sentences.withColumn("words", split(trim("sentence"), " "))
    toxic = sentences.filter("label = 1")
    suspect_words = _compute_word_evidence(sentences).filter("suspect")
    occurrences = toxic.select(
        "row", "sentence", explode(array_distinct("words")).alias("word")
    )
    # Few words are suspect, so filter before the join to shuffle only their sentences.
    occurrences = materialize(
        filter_by_ids(occurrences, "word", suspect_words.select("word")).join(
            suspect_words, "word"
        )
    )
    best = F.max(struct("evidence", "word", "telling", "sentence")).alias("best")
    selected = (
        occurrences.filter("telling").groupBy("sentence").agg(best).select("best.*")
    )
    selected = selected.union(
        occurrences.groupBy("row").agg(best).select("best.*")
    ).select("sentence", "word")
    return selected.unionByName(
        toxic.filter("is_alone").select("sentence"), allowMissingColumns=True
    ).distinct()


def _generate_obfuscations(sentences: pa.Array, words: pa.Array) -> list[list]:
    """Generate three variants per sentence: one inserts a space into the word, two insert two of the sentence's characters."""

    def obfuscate(sentence: str, word: str) -> list[str]:
        rng, variants = random.Random(sentence), []
        for insertions in (" ", rng.choices(sentence, k=2), rng.choices(sentence, k=2)):
            letters = list(word)
            for char in insertions:
                letters.insert(rng.randrange(1, max(len(letters), 2)), char)
            variants.append(sentence.replace(f" {word} ", f" {''.join(letters)} "))
        return variants

    return [list(map(obfuscate, sentences.to_pylist(), words.to_pylist()))]


def _build_examples(
    sentences: DataFrame, sign: int, cost: float, is_obfuscated: bool = False
) -> DataFrame:
    return sentences.select(
        "sentence", *map(lit, (sign, float(cost), is_obfuscated))
    ).toDF(*Example._fields)


def _find_margin_violators(
    examples: DataFrame, model: ToxicityModel, working: Collection[Example]
) -> list[Example]:
    shared_state = share(
        examples.sparkSession, (model, {example[:2] for example in working})
    )

    def flag_new_violators(sentences: pa.Array, signs: pa.Array) -> list[list[bool]]:
        (model, working_keys), sentences, signs = (
            shared_state.value,
            sentences.to_pylist(),
            signs.to_pylist(),
        )
        violates_margin = (
            1 - model.margins(PackedStrings.of(sentences)) * signs > _SHORTFALL
        )
        return [
            [
                is_violator and key not in working_keys
                for is_violator, key in zip(
                    violates_margin.tolist(), zip(sentences, signs)
                )
            ]
        ]

    violators = with_computed_columns(
        examples, "is_new BOOLEAN", flag_new_violators, col("sentence"), col("sign")
    ).filter("is_new")
    batch = top_k_per_group(
        violators, ["sign"], [xxhash64("sentence"), "is_disguised"], _ADDED_PER_PASS
    )
    return sorted(Example(*row) for row in batch.select(*Example._fields).collect())
