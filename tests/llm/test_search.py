"""Test BM25 search against SQL and against brute-force scoring of every query-document pair."""

import math
import os
import re
from collections import Counter

import pytest

from hushmark.llm import queries, queries_sql, search as searching
from hushmark.llm.search import BM25Settings, search
from hushmark.llm.search_index import SearchIndex, build_index
from hushmark.operators.frames import create_small_df
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_fuzz_texts,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id STRING, text STRING"


def terms_of(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_scores(texts, query_texts, settings=BM25Settings()):
    """Return the BM25 score of every text for each query."""
    term_counts = list(map(terms_of, texts))
    n_docs = sum(map(bool, term_counts))
    n_terms = sum(terms.total() for terms in term_counts)
    doc_freq = Counter(term for terms in term_counts for term in terms)
    b = settings.b_percent

    def score(query, terms):
        length_norm = 100 - b + b * terms.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (
                10**9
                * terms[term]
                // (1000 * terms[term] + settings.k1_tenths * length_norm)
            )
            for term in query.elements()
            if term in terms
        )

    return [
        [score(query, terms) for terms in term_counts]
        for query in map(terms_of, query_texts)
    ]


def reference_top_matches(rows, items, settings=BM25Settings()):
    for (item_id, _), scores in zip(
        items,
        reference_scores(
            [row[1] for row in rows], [item[1] for item in items], settings
        ),
    ):
        ranked = sorted(
            (-score, doc_id is None, doc_id)
            for (doc_id, _), score in zip(rows, scores)
            if score
        )
        yield from (
            (item_id, rank, row[2], -row[0])
            for rank, row in enumerate(ranked[: settings.top_k], 1)
        )


def test_search_matches_sql(spark, corpus):
    matches_df = queries.benchmark_search(spark, corpus)
    assert matches_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(matches_df, queries_sql.BENCHMARK_SEARCH, corpus)


@pytest.mark.parametrize(
    ("ranking", "bits"),
    [(BM25Settings(), 12), (BM25Settings(3, 12, 100, 1, block_terms=200), 1)],
)
def test_ranking_matches_reference_for_ties_duplicates_and_edge_cases(
    any_spark, ranking, bits
):
    duplicate_text = generate_prose(20, 1000)
    long_text = f"{generate_prose(60_000, 1, 5)} needle"
    texts = [
        *generate_fuzz_texts(80),
        *(generate_prose(5 + seed % 90, seed) for seed in range(400)),
        *[duplicate_text] * 1500,
        long_text,
        "ka " * 999,
    ]
    rows = [
        *enumerate(texts),
        (90, texts[90]),
        (90, texts[91]),
        (None, texts[90]),
        (None, None),
        (-1, duplicate_text.upper()),
    ]
    items = [
        (f"q{i}", text)
        for i, text in enumerate(
            [
                *generate_fuzz_texts(12, 3),
                duplicate_text,
                texts[90],
                "ka ka lo",
                "NEEDLE",
            ]
        )
    ]
    items += [
        (None, generate_prose(9, 7)),
        ("q13", generate_prose(300, 8)),
        ("absent", "nowhere"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(any_spark, rows), "id", "query", "score", "rank", "wanted"
    )
    queries_df = with_conflicting_columns(
        create_small_df(any_spark, [*items, items[12]], ITEMS_SCHEMA), "query", "doc_id"
    )
    matches_df = search(
        docs_df, queries_df, ranking, build_index(docs_df, bits_per_key=bits)
    )
    assert_same_rows(matches_df, reference_top_matches(rows, items, ranking))


@pytest.mark.parametrize("bits", [1, 12])
def test_scores_never_exceed_upper_bounds(spark, bits, monkeypatch):
    monkeypatch.setattr(searching, "_CELLS_AT_ONCE", 1)
    texts = [generate_prose(1 + seed**2 // 9, seed) for seed in range(150)]
    query_texts = [generate_prose(15, seed) for seed in range(20)]
    index = build_index(documents(spark, texts).coalesce(1), bits_per_key=bits)
    scorer = searching._Scorer.of(
        list(map(terms_of, query_texts)), index, index.size(), BM25Settings()
    )
    blocks = scorer.bounds(index.blocks.toArrow().to_batches())
    upper_bounds = {
        doc_id: column
        for ids, matrix in blocks
        for doc_id, column in zip(ids.to_pylist(), matrix.T)
    }
    for query_idx, scores in enumerate(reference_scores(texts, query_texts)):
        assert all(
            upper_bounds[doc_id][query_idx] >= score
            for doc_id, score in enumerate(scores)
        )


def test_appended_indexes_support_search_across_both_corpora(spark, tmp_path):
    rows = [(doc_id, generate_prose(30, doc_id)) for doc_id in range(100)]
    items = [("q", generate_prose(12, 60))]
    for batch in (rows[:50], rows[50:]):
        build_index(make_documents_df(spark, batch)).entries.write.parquet(
            str(tmp_path), mode="append"
        )
    index = SearchIndex(spark.read.parquet(str(tmp_path)))
    matches_df = search(
        make_documents_df(spark, rows),
        create_small_df(spark, items, ITEMS_SCHEMA),
        index=index,
    )
    assert_same_rows(matches_df, reference_top_matches(rows, items))


def test_signatures_prune_nearly_all_candidate_pairs(spark, sample_folder, monkeypatch):
    rescored_counts = []
    original_exact_scores = searching._exact_scores
    monkeypatch.setattr(
        searching,
        "_exact_scores",
        lambda *args: rescored_counts.append(args[1].count())
        or original_exact_scores(*args),
    )
    n_results = queries.benchmark_search(
        spark, os.path.join(os.path.dirname(sample_folder), "sf0.1")
    ).count()
    assert n_results <= rescored_counts[-1] < 10 * n_results
