"""Test base quality metrics against SQL, and the likelihood ratio against its formula and labeled data."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hushmark.llm import queries, queries_sql
from hushmark.llm.quality import PSEUDO_COUNT, fit_log_ratios, score_quality
from tests.llm.support import (
    assert_matches_sql,
    collect_column_by_id,
    documents,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows


def test_base_metrics_match_sql(spark, corpus):
    scored_df = queries.quality_verdicts(spark, corpus)
    assert_matches_sql(scored_df, queries_sql.QUALITY_MEASURES, corpus)
    assert scored_df.filter("kept AND base_failed").isEmpty()


def test_base_metrics_match_python_reference(spark, corpus):
    find_words = re.compile(r"[^ \t-\r]+").findall

    def compute_metrics(text):
        words = find_words(text)
        lines = list(filter(find_words, text.split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
            words
        ) < 50 or 2 * len(repeated_positions) > len(words)
        return (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
            failed,
        )

    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (row["doc_id"], *compute_metrics(row["text"] or ""))
        for row in read_stored_rows(corpus, "documents")
    ]
    assert_same_rows(queries.quality_verdicts(spark, corpus).select(*columns), expected)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["a b a b.", "a b c", "B!! a|b", "c", "c"]
    n_buckets = 2**20

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w ]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    raw_counts, trusted_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts, texts[:2])
    )

    def log_ratio(ngram):
        return math.log(
            (trusted_counts[ngram] + PSEUDO_COUNT)
            / (
                raw_counts[ngram] / raw_counts.total() * trusted_counts.total()
                + PSEUDO_COUNT
            )
        )

    docs_df = documents(spark, texts)
    scored_df = score_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id < 2"), n_buckets)
    )
    assert collect_column_by_id(scored_df, "quality_score") == pytest.approx(
        [np.mean([*map(log_ratio, extract_ngrams(text))]) for text in texts]
    )


def test_quality_filter_has_low_error_rates_on_held_out_labels(spark, sample_folder):
    docs_df, labels_df = (
        queries.table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    scored_df = queries.with_quality(
        docs_df, labels_df.filter(col("doc_id") % 2 == 0)
    ).filter("NOT base_failed")
    confusion = Counter(
        scored_df.join(labels_df.filter(col("doc_id") % 2 == 1), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
        and confusion[0, False]
    )


def test_thresholds_are_inclusive_and_edge_case_rows_are_scored_independently(spark):
    fifty_words = " ".join(f"w{i}" for i in range(50))
    at_repeat_limit, over_repeat_limit = (
        f"{fifty_words} {'x ' * size}" for size in (50, 51)
    )
    rows = [
        (None, None),
        (1, fifty_words),
        (1, fifty_words),
        (2, fifty_words[3:]),
        (3, at_repeat_limit),
        (4, over_repeat_limit),
        (5, generate_prose(300_000, 1, 9)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "kept", "quality_score"
    )
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0))
    assert log_ratios == pytest.approx(0)
    expected = [
        (None, 0, False),
        (1, 50, True),
        (1, 50, True),
        (2, 49, False),
        (3, 100, True),
        (4, 101, False),
    ]
    scored_df = score_quality(docs_df, log_ratios).select("doc_id", "n_words", "kept")
    assert_same_rows(scored_df, [*expected, (5, 300_000, True)])
