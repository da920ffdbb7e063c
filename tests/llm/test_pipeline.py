"""The stages together, and every query on empty tables. The documents and the insult are made up for the tests."""

import pytest
import sentencepiece
from pyspark.sql.functions import length, lit

import corpus_pipeline
from hushmark.llm import queries
from hushmark.operators.frames import create_small_df
from hushmark.runtime import materialize
from tests.llm.support import (
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LEAKED_TEXT = " ".join(f"item{i}" for i in range(12))


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {doc_id: generate_prose(400, doc_id, 4) for doc_id in range(150)} | {
        150: generate_prose(20_000, 150, 6)
    }
    toxic = {
        doc_id: f"{generate_prose(200, doc_id, 4)} grobnik {generate_prose(200, -doc_id, 4)}"
        for doc_id in range(200, 240)
    }
    low_quality = {
        doc_id: "!! ".join(generate_prose(400, doc_id, 4).upper().split())
        for doc_id in range(300, 330)
    } | {330: None, 331: "ka " * 99}
    duplicates = {400: clean[1], 401: f"{clean[150]} ka"}
    contaminated = {500: f"{generate_prose(400, 500, 4)} {LEAKED_TEXT}."}
    rows = [
        *(clean | toxic | low_quality | duplicates | contaminated).items(),
        (2, clean[2]),
        (None, clean[3]),
    ]
    labels = [
        *((doc_id, 1, 0) for doc_id in range(120)),
        *((doc_id, None, 1) for doc_id in range(200, 230)),
        (None, None, None),
    ]
    create_small_df(
        spark, labels, "doc_id BIGINT, quality INT, toxic INT"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    create_small_df(
        spark, [(1, LEAKED_TEXT)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "original",
        "predicted",
        "kept",
        "fingerprint",
        "n_hit",
        "text_hash",
    )
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("long"), "lang": lit(None).cast("string")}
    )
    remaining_ids = {doc_id for doc_id, _ in rows}
    expected_dtypes = docs_df.dtypes
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, [*duplicates, None], []]
    ):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, str(tmp_path))
        ), remaining_ids - set(removed_ids)
        assert ({row.doc_id for row in docs_df.collect()}, docs_df.dtypes) == (
            remaining_ids,
            expected_dtypes,
        ), name
    assert docs_df.filter(
        "n_chars != length(text) OR original != 'mine' OR kept != 'mine'"
    ).isEmpty()

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (doc_id, tokenizer.encode(text.replace(LEAKED_TEXT, "[…]")))
        for doc_id, text in (clean | contaminated).items()
    ]
    assert_same_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).select(
            "doc_id", "token_ids"
        ),
        expected,
    )


def test_pipeline_runs_end_to_end_on_edge_case_corpus(spark, odd_corpus):
    session = spark.newSession()
    original_conf = session.conf.getAll
    result_df = corpus_pipeline.run(session, odd_corpus)
    assert session.conf.getAll == original_conf and result_df.sparkSession is session
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trips"]
    assert 55 < result_df.count() == result_df.select("doc_id").distinct().count()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in result_df.inputFiles()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.sentencepiece_round_trip,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.page_texts,
        queries.language_model_scores,
        queries.token_counts,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.token_alignments,
        queries.benchmark_search,
        corpus_pipeline.run,
    ],
)
def test_queries_handle_empty_and_all_null_tables(
    spark, empty_corpus, null_corpus, query
):
    assert query(spark, empty_corpus).collect() == []
    preserves_rows = query not in (queries.benchmark_search, corpus_pipeline.run)
    assert len(query(spark, null_corpus).collect()) == (2 if preserves_rows else 0)


@pytest.mark.parametrize(("number", "n_left"), enumerate([3, 0, 1, 3, 3]))
def test_each_stage_handles_null_and_empty_text_in_isolation(
    spark, odd_corpus, number, n_left
):
    _, stage = corpus_pipeline.STAGES[number]
    docs_df = make_documents_df(spark.newSession(), [(1, None), (2, ""), (None, None)])
    assert len(stage(docs_df.sparkSession, docs_df, odd_corpus).collect()) == n_left
