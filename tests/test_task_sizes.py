"""How much scoring and fitting shuffle, and how much one task is given. All texts are made up for the tests."""

import re
from collections import Counter

import pytest

from hushmark import Features
from hushmark.operators import task_sizes
from hushmark.operators.frames import drop_exact_duplicates, create_small_df
from hushmark.operators.lookup import LookupTable
from hushmark.operators.task_sizes import partition_for_scoring
from hushmark.operators.weights import Weights
from hushmark.runtime import BROADCAST_SETTING, create_isolated_session
from tests.support import make_messages_df
from tests.test_streaming import count_shuffled_rows

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def make_word_weights(spark):
    """Build weights for one common word and 30 rare ones, large enough that summing their exact parts requires rounding."""
    rows = [
        ("ok", 10**6, 7000 + 1 / 3),
        *((f"rare{i}", 1, -9000 + i / 7) for i in range(30)),
    ]
    table = LookupTable.measure(
        create_small_df(spark, rows, "ngram STRING, support BIGINT, weight DOUBLE"),
        "ngram",
    )
    return Weights(table, Features(kind="words"))


def get_executed_plan(df):
    """Return the final physical plan after adaptive query execution, as a string."""
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_large_model_shuffles_texts_and_rare_ngrams_not_every_token(spark):
    session = create_isolated_session(spark, AQE_DISABLED_CONF)
    texts = [
        f"rare{i} {'ok ' * 500}{'ok<b>' * i}rare{i}<b>rare{i} unknown ok"
        for i in range(20)
    ]
    weights = make_word_weights(session)
    messages_df = drop_exact_duplicates(
        make_messages_df(session, [*texts, None, "ok"]), "message_id"
    )
    expected = sorted(
        weights.with_sums(messages_df, ["message_id"], per_token=True).collect()
    )
    session.conf.set(BROADCAST_SETTING, "500")
    scored_df = weights.with_sums(messages_df, ["message_id"], per_token=True)
    assert not weights.table.fits_broadcast and sorted(scored_df.collect()) == expected
    assert count_shuffled_rows(
        scored_df._jdf.queryExecution().executedPlan()
    ) < 30 * len(texts)


@pytest.mark.parametrize("n_texts", [4000, 16_000])
def test_scoring_task_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, n_texts
):
    monkeypatch.setattr(task_sizes, "TASK_TEXT_BYTES", 2**14)
    path = f"{tmp_path}/100% of it"
    texts_df = spark.range(n_texts).selectExpr("id", "'ok ' || md5(string(id)) AS text")
    texts_df.write.parquet(path)
    scored_df = make_word_weights(spark).with_sums(
        drop_exact_duplicates(spark.read.parquet(path), "id"), ["id"], per_token=True
    )
    scores, partition_ids = zip(
        *scored_df.selectExpr("token_scores", "spark_partition_id()").collect()
    )
    assert (
        list(scores) == [pytest.approx([7000 + 1 / 3, 0])] * n_texts
        and max(Counter(partition_ids).values()) < 600
    )


@pytest.mark.parametrize("budget", [2**20, 500])
def test_deduplication_and_scoring_share_one_shuffle(
    spark, tmp_path, monkeypatch, budget
):
    monkeypatch.setattr(task_sizes, "TASK_TEXT_BYTES", 2**14)
    session = create_isolated_session(spark, {BROADCAST_SETTING: str(budget)})
    path = f"{tmp_path}/messages"
    edge_cases_df = create_small_df(
        spark,
        [(-1, None), (-2, ""), *[(-3, "ok rare1")] * 1000],
        "id BIGINT, text STRING",
    )
    spark.range(3000).selectExpr("id", "'ok ' || md5(string(id)) AS text").union(
        edge_cases_df
    ).write.parquet(path)
    weights = make_word_weights(session)
    deduped_df = drop_exact_duplicates(session.read.parquet(path), "id")
    original_conf = session.conf.getAll

    baseline_df, shared_shuffle_df = (
        weights.with_sums(df, ["id"], per_token=True)
        for df in (deduped_df, partition_for_scoring(deduped_df))
    )
    assert sorted(shared_shuffle_df.collect()) == sorted(baseline_df.collect())
    id_exchange_pattern = r"Exchange hashpartitioning\(id#.*plan_id=(\d+)"
    assert [
        len(set(re.findall(id_exchange_pattern, get_executed_plan(df))))
        for df in (baseline_df, shared_shuffle_df)
    ] == [2, 1]
    assert re.search(
        r"Exchange.*\n.*partial_first", get_executed_plan(shared_shuffle_df)
    )
    assert session.conf.getAll == original_conf and not session.catalog.listTables(
        "global_temp"
    )
