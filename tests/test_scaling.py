"""Tests for physical query plans and the operators that mitigate data skew from hot keys."""

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from hushmark import Moderator, Threshold, canonical_corpus, load_moderator, save_model
from hushmark.operators import deliveries
from hushmark.operators.frames import drop_exact_duplicates
from hushmark.operators.lookup import SUPPORT, LookupTable
from hushmark.operators.ordering import running_totals, top_k, top_k_per_group
from hushmark.operators.review import session_history
from hushmark.operators.text import token_spans
from hushmark.operators.vocabulary import term_counts
from hushmark.plans.preparation import export_splits
from hushmark.queries.dataset import Dataset
from hushmark.runtime import BROADCAST_SETTING, parallelism
from tests.support import assert_same_rows, cluster_like


@pytest.fixture
def static(spark, awkward):
    """Return the edge-case dataset in a session with AQE disabled, so the full plan is visible before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Dataset(session, awkward.folder)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def make_skewed_df(spark, size=3000):
    """Build a DataFrame where half the rows share one ``key``, a few have a null key, and the rest span many keys."""
    key = when(col("id") % 2 == 0, 40).when(col("id") % 101 > 0, col("id") % 97)
    return spark.range(size).select(
        "id", key.alias("key"), (col("id") % 5).alias("amount")
    )


@pytest.mark.parametrize("method", [Moderator.moderate, Moderator.explain])
def test_batch_moderation_shuffles_once_without_self_joins_or_python_udfs(
    static, model_folder, plan_of, method
):
    plan = plan_of(
        method(
            load_moderator(static.spark, model_folder, static.lexicon()),
            static.messages(),
        )
    )
    assert len(re.findall(r"- Exchange ", plan)) == 1
    assert (
        len(re.findall(r"ReadSchema: struct<message_id:bigint,text:string>", plan)) == 1
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SortMergeJoin|Window", plan
    )


@pytest.mark.parametrize("budget", [0, 5000])
def test_large_model_scores_lazily_with_identical_results(
    static, model_folder, plan_of, budget
):
    moderator = load_moderator(static.spark, model_folder, static.lexicon())
    messages_df = static.messages()
    expected = sorted(moderator.explain(messages_df).collect())
    sc = static.spark.sparkContext
    static.spark.conf.set(BROADCAST_SETTING, str(budget))
    sc.setJobGroup(f"planning-{budget}", "")
    explained_df = moderator.explain(messages_df)
    assert sc.statusTracker().getJobIdsForGroup(f"planning-{budget}") == []
    sc.setJobGroup("", "")
    plan = plan_of(explained_df)
    assert (
        "ExistingRDD" not in plan
        and "SortMergeJoin [_salted" in plan
        and "SortMergeJoin [message_id" not in plan
    )
    assert (
        plan.count("ReadSchema: struct<message_id:bigint,text:string>")
        == plan.count("posexplode(")
        == 1
    )
    assert sorted(explained_df.collect()) == expected
    assert sorted(moderator.model.margins(messages_df, ["message_id"]).collect()) == [
        (row.message_id, row.margin) for row in expected
    ]


def test_large_model_is_bucketed_to_avoid_shuffling_weights(
    static, awkward, plan_of, tmp_path
):
    model = static.model
    folder = f"{tmp_path}/the team's model"
    static.spark.conf.set(BROADCAST_SETTING, "5000")
    save_model(model, folder, Threshold.shipped())
    explained_df = load_moderator(static.spark, folder, static.lexicon()).explain(
        static.messages()
    )
    assert (
        plan_of(explained_df).count("Exchange hashpartitioning(ngram") == 1
    ), "only the questions are shuffled"
    assert (
        "Bucketed: true" in plan_of(explained_df)
        and static.spark.catalog.listTables() == []
    )
    assert sorted(explained_df.collect()) == sorted(
        awkward.moderator().explain(awkward.messages()).collect()
    )


def test_session_history_checkpoints_and_shuffles_text_once(
    static, plan_of, monkeypatch
):
    moderated_df = static.moderator().moderate(
        static.messages("session_id", "received_at")
    )
    checkpointed_dfs = []
    checkpoint = type(moderated_df).checkpoint
    monkeypatch.setattr(
        type(moderated_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    main_branch = plan_of(session_history(moderated_df)).partition("BroadcastExchange")[
        0
    ]
    assert (
        len(checkpointed_dfs) == main_branch.count("Exchange ") == 1
        and "from_json" not in main_branch
    )


def test_masking_counting_and_reading_files_need_no_shuffle(static, plan_of):
    assert "Exchange" not in plan_of(static.lexicon().censor(static.deliveries()))
    assert "Exchange" not in plan_of(term_counts(static.deliveries(), ["message_id"]))
    assert "Exchange" not in plan_of(token_spans(static.deliveries(), ["message_id"]))
    assert "Exchange" not in plan_of(
        deliveries.inspect_files(static.table("split_files"))
    )


def test_downstream_filter_does_not_duplicate_expensive_expressions(static, plan_of):
    counts_df = term_counts(static.deliveries(), ["message_id"])
    assert (
        plan_of(counts_df.where("ngram IS NOT NULL AND tf > 1")).count("sort_array")
        == 1
    )
    inspected_df = deliveries.inspect_files(static.table("split_files"))
    records_df = deliveries.canonical_records(deliveries.accepted_files(inspected_df))
    assert plan_of(records_df).count("regexp_extract_all") == plan_of(
        inspected_df
    ).count("regexp_extract_all")


def test_split_filter_is_pushed_down_to_scan(static, plan_of, tmp_path):
    comments_df = static.table("labelled_comments")
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(split,train\)",
        plan_of(canonical_corpus(comments_df, ["train"])),
    )
    exported_df = export_splits(comments_df, str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[[^\]]*train",
        plan_of(canonical_corpus(exported_df, ["train"])),
    )


def test_deduplication_and_top_k_reduce_rows_before_shuffle(static, plan_of):
    df = make_skewed_df(static.spark)
    assert re.search(
        r"Exchange.*\n.*partial_first", plan_of(drop_exact_duplicates(df, "key"))
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(top_k_per_group(df, ["key"], ["id"], 20)),
    )
    assert [row.id for row in sorted(top_k(df, "amount", "id", 3).collect())] == [
        4,
        9,
        14,
    ]


def test_deduplication_raises_on_null_key(spark):
    with pytest.raises(PySparkException, match="A row has no key"):
        drop_exact_duplicates(make_skewed_df(spark), "key").collect()


def test_running_totals_match_window_and_spread_hot_key_across_partitions(spark):
    session = cluster_like(spark)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = make_skewed_df(session)
    window = Window.partitionBy("key")
    actual_df = running_totals(df, ["key"], [-col("id")], {"sum": col("amount")})
    expected_df = df.select(
        "*",
        F.sum("amount").over(window.orderBy(desc("id"))),
        F.sum("amount").over(window),
    )
    assert_same_rows(actual_df, expected_df)
    partition_counts = Counter(
        row.task
        for row in actual_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 40
    )
    assert max(partition_counts.values()) < 0.6 * partition_counts.total()


@pytest.mark.parametrize("n_groups, is_stitched", [(1, True), (3, True), (1000, False)])
def test_running_totals_use_join_only_for_large_groups(
    spark, plan_of, n_groups, is_stitched
):
    key = nullif(col("id") % n_groups, lit(0))
    df = cluster_like(spark).range(3000).withColumn("key", key)
    window = Window.partitionBy("key")
    actual_df = running_totals(df, ["key"], ["id"], {"place": lit(1)})
    assert ("Join" in plan_of(actual_df)) == is_stitched
    assert_same_rows(
        actual_df,
        df.select("*", count("*").over(window.orderBy("id")), count("*").over(window)),
    )


@pytest.mark.parametrize(
    "limit, n_common, is_salted", [(10**6, 60, False), (2000, 1, True), (0, 0, True)]
)
def test_lookup_respects_broadcast_limit(static, plan_of, limit, n_common, is_salted):
    static.spark.conf.set(BROADCAST_SETTING, str(limit))
    df = make_skewed_df(static.spark)
    lookup_df = (
        df.where("key < 60")
        .groupBy("key")
        .agg(count("*").alias(SUPPORT), F.max("id").alias("value"))
    )
    lookup = LookupTable.measure(lookup_df, "key")
    joined_df = lookup.attach(df)
    assert lookup.commonest().count() == n_common <= lookup.capacity
    assert (
        "BroadcastHashJoin" in plan_of(joined_df),
        "_salt" in plan_of(joined_df),
    ) == (n_common > 0, is_salted)
    assert_same_rows(joined_df, df.join(lookup_df.drop(SUPPORT), "key", "left"))


def test_lookup_spreads_hot_key_across_partitions_when_broadcast_is_disabled(spark):
    session = cluster_like(spark)
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    lookup = LookupTable.measure(
        session.range(50).select(col("id").alias("key"), lit(1).alias("value")), "key"
    )
    joined_df = lookup.attach(make_skewed_df(session)).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = Counter(row.task for row in joined_df.collect() if row.key == 40)
    assert max(partition_counts.values()) < 0.25 * partition_counts.total()


def test_local_session_defaults_to_one_partition_per_core(spark):
    session = spark.newSession()
    assert parallelism(session) == 4
    session.conf.unset("spark.sql.shuffle.partitions")
    assert parallelism(session) == session.sparkContext.defaultParallelism
