"""Test Stupid Backoff scores against SQL and pure-Python reference implementations."""

import math
import re
from collections import Counter

import pytest

from hushmark.llm import backoff, queries, queries_sql
from hushmark.llm.backoff import (
    EMPTY_NGRAM,
    StupidBackoff,
    count_ngrams,
    score_documents,
    score_with_counts,
)
from hushmark.llm.bundles import bundle, decode_bundles
from hushmark.llm.word_blocks import build_word_blocks
from hushmark.operators.frames import create_small_df
from hushmark.runtime import create_isolated_session
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_fuzz_texts,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tests.test_streaming import count_shuffled_rows

SALTED_BACKOFF = StupidBackoff(block_bytes=3000, n_ranges=3, salt_blocks=8)


def words_of(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts.update(
            words[end - n : end]
            for end in range(1, len(words) + 1)
            for n in range(min(order, end) + 1)
        )
    return counts


def log10_score(text, get_count, settings):
    def score_ngram(ngram):
        if get_count(ngram):
            return get_count(ngram) / get_count(ngram[:-1])
        return (
            settings.alpha * score_ngram(ngram[1:])
            if len(ngram) > 1
            else 0.5 / max(get_count(()), 1)
        )

    words = words_of(text)
    return math.fsum(
        math.log10(score_ngram(words[max(end - settings.order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def test_scores_match_sql(spark, corpus):
    assert_matches_sql(
        queries.language_model_scores(spark, corpus),
        queries_sql.LANGUAGE_MODEL_SCORES,
        corpus,
    )


def test_score_matches_hand_computed_value(spark):
    scored_df = score_documents(
        documents(spark, ["A b, c a z"]), documents(spark, ["a b c", "a b d", "c a"])
    )
    expected_score = math.log10(
        3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**2 * 0.5 / 8)
    )
    assert_same_rows(
        scored_df, [(0, 5, 2, 1, expected_score, 10 ** (-expected_score / 5))]
    )


@pytest.mark.parametrize(
    "settings",
    [StupidBackoff(1), StupidBackoff(5, 0.3, block_bytes=3000), SALTED_BACKOFF],
)
def test_leave_one_out_scores_match_reference_for_any_block_size(spark, settings):
    texts = [
        *generate_fuzz_texts(40),
        *(generate_prose(80, seed, 1) for seed in range(60)),
        generate_prose(30_000, 1, 2),
    ]
    rows = [*enumerate(texts), (50, texts[50]), (None, texts[51]), (None, None)]
    corpus_counts = ngram_counts((text for _, text in rows), settings.order)

    def compute_expected(text):
        doc_counts = ngram_counts([text], settings.order)
        return log10_score(
            text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], settings
        )

    scored_df = score_documents(
        with_conflicting_columns(
            make_documents_df(spark, rows), "id", "block", "perplexity"
        ),
        settings=settings,
    )
    assert_same_rows(
        scored_df.select("doc_id", "log10_score"),
        [(doc_id, compute_expected(text)) for doc_id, text in rows],
    )


def test_salting_preserves_scores_with_separate_training_corpus(spark):
    texts, training_texts = (
        [f"the {generate_prose(400, seed)}" for seed in seeds]
        for seeds in (range(20), range(10, 100))
    )
    scored_df = score_documents(
        documents(spark, [*texts, None]),
        documents(spark, training_texts),
        SALTED_BACKOFF,
    )
    counts = ngram_counts(training_texts, SALTED_BACKOFF.order)
    expected = [
        log10_score(text, counts.__getitem__, SALTED_BACKOFF) for text in [*texts, None]
    ]
    assert_same_rows(
        scored_df.select("doc_id", "log10_score"), list(enumerate(expected))
    )


def test_salting_spreads_skewed_ngram_across_partitions(spark):
    rows = [(7, 0, block, 2) for block in range(900)]
    ngrams_df = create_small_df(
        spark, rows, "ngram BIGINT, slot INT, block BIGINT, count INT"
    )
    joined_df = backoff._join_counts(
        ngrams_df, None, n_tasks=16, n_salts=64
    ).selectExpr("total", "spark_partition_id()")
    totals, partition_ids = zip(*joined_df.collect())
    assert totals == (2 * 899,) * 900 and max(Counter(partition_ids).values()) < 900 / 3


def test_count_table_has_one_row_per_ngram(spark):
    texts = [
        *generate_fuzz_texts(30),
        *(generate_prose(200, seed, 1) for seed in (1, 2, 2, 3)),
    ]
    counts = dict(
        count_ngrams(
            with_conflicting_columns(documents(spark, texts), "ngram", "count"),
            SALTED_BACKOFF,
        ).collect()
    )
    expected = ngram_counts(texts, SALTED_BACKOFF.order)
    assert (
        sorted(counts.values()) == sorted(expected.values())
        and counts[EMPTY_NGRAM] == expected[()]
    )


def test_appended_count_tables_match_combined_corpus_model(spark, tmp_path):
    texts = [generate_prose(150, seed, 1) for seed in range(12)]
    settings = StupidBackoff(n_ranges=2)
    for batch in (texts[:5], texts[4:9]):
        count_ngrams(documents(spark, batch)).write.parquet(str(tmp_path), "append")
    counts_df = spark.read.parquet(str(tmp_path)).union(
        spark.sql("VALUES (NULL, 1L), (5L, NULL)")
    )
    counts = ngram_counts(texts[:5] + texts[4:9], settings.order)
    expected = [log10_score(text, counts.__getitem__, settings) for text in texts]
    scored_df = score_with_counts(documents(spark, texts), counts_df, settings)
    assert_same_rows(
        scored_df.select("doc_id", "log10_score"), list(enumerate(expected))
    )


def test_scores_are_independent_of_partitioning_and_exchange_reuse(spark):
    texts = [generate_prose(300, seed % 25, 1) for seed in range(40)]
    session = create_isolated_session(spark, {"spark.sql.exchange.reuse": "false"})
    scored_df = score_documents(
        documents(session, texts).repartition(7), settings=SALTED_BACKOFF
    )
    assert_same_rows(
        scored_df,
        [tuple(row) for row in score_documents(documents(spark, texts)).collect()],
    )


def test_handles_corpora_without_words(spark):
    no_words_df = documents(spark, [None, "?"])
    one_word_df = documents(spark, ["word"])
    assert_same_rows(
        score_documents(no_words_df, one_word_df),
        [(0, 0, 0, 0, 0.0, None), (1, 0, 0, 0, 0.0, None)],
    )
    assert_same_rows(
        score_documents(one_word_df, no_words_df.limit(0)),
        [(0, 1, 0, 1, math.log10(0.5), 2.0)],
    )
    assert score_documents(no_words_df.limit(0)).count() == 0


@pytest.mark.parametrize("n_salts", [1, 5])
def test_count_and_join_share_one_shuffle_without_broadcast(
    spark, sample_folder, capsys, n_salts
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    blocks_df = build_word_blocks(
        queries.table(session, sample_folder, "documents"), "doc_id", "text", 2**20
    )
    backoff._join_counts(
        backoff._explode_ngrams(blocks_df, 3, 0, 2**62), None, 4, n_salts
    ).explain()
    plan = capsys.readouterr().out
    expected_node_counts = {
        "FileScan": 1,
        "MapInArrow": 2,
        "ShuffledHashJoin": 1,
        "Broadcast": 0,
    }
    assert {
        node: plan.count(node) for node in expected_node_counts
    } == expected_node_counts, plan


def test_bundles_round_trip_unsorted_slots_and_totals(spark):
    rows = [
        (0, 0, 0),
        (0, 1, 127),
        (0, 129, 128),
        (0, 129, 1),
        (0, 5, 2**63 - 1),
        (2**40, 2**31 - 1, 2**14),
        (0, 7, 3),
    ]
    bundles = bundle(
        create_small_df(spark, rows, "block BIGINT, slot INT, total BIGINT").coalesce(1)
    ).toArrow()
    bundle_indices, slots, totals = decode_bundles(bundles["bundle"])
    assert (
        len(bundles) == 4
        and list(zip(bundles["block"].to_numpy()[bundle_indices], slots, totals))
        == rows
    )


def test_ngrams_shuffle_once_with_at_most_one_row_per_block_and_task(spark, capsys):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    docs_df = documents(
        session, [*(generate_prose(300, seed % 25, 1) for seed in range(40)), None]
    )
    blocks_df, (low, high) = (
        build_word_blocks(docs_df, "doc_id", "text", 2**20).localCheckpoint(),
        SALTED_BACKOFF.hash_ranges[1],
    )
    joined_df = backoff._join_counts(
        backoff._partition_ngrams(blocks_df, 3, low, high, 5), None, 5, 1
    )
    expected = backoff._join_counts(
        backoff._explode_ngrams(blocks_df, 3, low, high), None, 5, 1
    ).collect()
    assert expected and sorted(joined_df.collect()) == sorted(expected)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node)
        for node in ("- Exchange", "ReusedExchange", "ShuffledHashJoin")
    ] == [1, 1, 1], plan
    assert (
        count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan())
        <= 5 * blocks_df.count()
    )
