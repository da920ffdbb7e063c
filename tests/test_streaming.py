"""Streams give the batch result despite crashes, restarts and late data. The chat turns are made up for the tests."""

import os
import random
import shutil
from datetime import timedelta
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hushmark import (
    VIETNAMESE_ALPHABET,
    ArtifactError,
    Features,
    Lexicon,
    Threshold,
    load_model,
    save_model,
    save_threshold,
)
from hushmark.operators import task_sizes
from hushmark.plans.serving import build_review_table
from hushmark.queries import corpus_sql, moderation_sql, streams_sql
from hushmark.runtime import BROADCAST_SETTING, create_isolated_session
from hushmark.sources import inputs
from hushmark.sources.tables import Table
from hushmark.streaming import labels, messages
from hushmark.streaming.inputs import (
    replay_table,
    create_stateful_session,
    watch_folder,
)
from hushmark.streaming.seen_ids import SeenIds
from hushmark.streaming.views import LiveView, start_views
from tests.awkward_data import START
from tests.support import assert_same_rows, cluster_like, run_sql


@pytest.fixture
def shuffled_stream(spark, awkward, tmp_path):
    """Return a function that streams a table's rows in random order across three micro-batches."""

    def open_stream(name, schema):
        table = pq.read_table(awkward.path(name))
        input_dir = tmp_path / name
        indices = random.Random(name).sample(range(table.num_rows), table.num_rows)
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                table.take(indices[batch_id::3]), input_dir / f"{batch_id}.parquet"
            )
        return watch_folder(spark, str(input_dir), schema, files_per_batch=1)

    return open_stream


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a function that runs a query, fails it after the second batch's first table write, and restarts it."""

    def run(start_query):
        original_add = Table.add

        def add_then_crash(table, df, batch_id):
            original_add(table, df, batch_id)
            if batch_id == 1:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "add", add_then_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_all_message_views_recover_from_crash(
    spark, awkward, model_folder, tmp_path, shuffled_stream, run_with_a_crash
):
    stream = shuffled_stream("chat_messages", inputs.MESSAGES_SCHEMA)
    output_dir = f"{tmp_path}/out"
    run_with_a_crash(
        lambda: messages.start_moderation(
            stream, model_folder, awkward.lexicon(), output_dir
        )
    )
    for view, sql in [
        (messages.HISTORY, streams_sql.MODERATE_STREAM),
        (messages.HISTORY, moderation_sql.EXPLAIN_MESSAGES),
        (messages.HOURLY_FLAG_RATES, streams_sql.STREAM_HOURLY_FLAG_RATES),
        (messages.SESSION_STATUS, streams_sql.STREAM_SESSION_STATUS),
        (messages.ABUSE_BURSTS, streams_sql.STREAM_ABUSE_BURSTS),
    ]:
        assert_matches_sql(view.read(spark, output_dir), sql, awkward.folder)
    panels_df = build_review_table(spark, f"{output_dir}/history", f"{tmp_path}/review")
    assert_matches_sql(panels_df, moderation_sql.REVIEW_PANELS, awkward.folder)


def test_model_update_recovers_from_crash(
    spark, awkward, tmp_path, shuffled_stream, run_with_a_crash
):
    stream = shuffled_stream("labelled_comments", inputs.COMMENTS_SCHEMA)
    output_dir = f"{tmp_path}/out"
    run_with_a_crash(lambda: labels.start_model_update(stream, output_dir))
    assert_matches_sql(
        labels.read_current_counts(spark, output_dir).log_odds(),
        streams_sql.STREAM_MODEL_UPDATE,
        awkward.folder,
    )
    assert (
        labels.UNUSABLE_COMMENTS.read(spark, output_dir).count()
        == awkward.comments.count() - awkward.corpus().count()
    )
    labels.save_model_snapshot(spark, output_dir, f"{tmp_path}/model")
    assert load_model(spark, f"{tmp_path}/model").model_id == awkward.model.model_id
    with pytest.raises(ArtifactError, match="other text settings"):
        labels.start_model_update(stream, output_dir, Features(ngram_max=5))


def test_file_refresh_recovers_from_crash(
    spark, awkward, tmp_path, shuffled_stream, run_with_a_crash
):
    stream = shuffled_stream("split_files", inputs.SPLIT_FILES_SCHEMA)
    output_dir = f"{tmp_path}/out"
    run_with_a_crash(lambda: labels.start_file_refresh(stream, output_dir))
    assert_matches_sql(
        labels.CURRENT_CORPUS.read(spark, output_dir),
        streams_sql.STREAM_FILE_REFRESH,
        awkward.folder,
    )
    rejected_sql = f"SELECT file_id, status AS reason FROM ({corpus_sql.VALIDATE_SPLIT_FILES}) WHERE status <> 'ok'"
    assert_matches_sql(
        labels.REFUSED_FILES.read(spark, output_dir), rejected_sql, awkward.folder
    )


def test_scorer_metrics_recover_from_crash(
    spark, awkward, tmp_path, shuffled_stream, run_with_a_crash
):
    scores = shuffled_stream("outside_scores", inputs.SCORES_SCHEMA)
    comments = shuffled_stream("labelled_comments", inputs.COMMENTS_SCHEMA)
    run_with_a_crash(
        lambda: labels.start_scorer_metrics(scores, comments, f"{tmp_path}/out")
    )
    metrics_df = labels.SCORER_METRICS.read(spark, f"{tmp_path}/out")
    assert_matches_sql(metrics_df, streams_sql.STREAM_SCORER_METRICS, awkward.folder)


def test_late_message_merges_bursts_and_late_duplicate_is_ignored(
    spark, awkward, model_folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    stream = watch_folder(spark, str(input_dir), inputs.MESSAGES_SCHEMA)

    def ingest_and_get_bursts(*seconds):
        timestamps = [START + timedelta(seconds=second) for second in seconds]
        columns = {
            "message_id": seconds,
            "session_id": [1] * len(seconds),
            "sent_at": timestamps,
            "received_at": timestamps,
        }
        pq.write_table(
            pa.table({**columns, "text": ["zab"] * len(seconds)}),
            input_dir / f"{seconds[0]}.parquet",
        )
        query = messages.start_moderation(
            stream, model_folder, awkward.lexicon(), output_dir, [messages.ABUSE_BURSTS]
        )
        query.awaitTermination()
        bursts = sorted(messages.ABUSE_BURSTS.read(spark, output_dir).collect())
        return [
            ((burst.last_at - burst.first_at).total_seconds(), burst.n_flagged)
            for burst in bursts
        ]

    assert ingest_and_get_bursts(0, 1, 601, 1801, 1802, 2403) == [(601, 3)]
    assert ingest_and_get_bursts(1201, 0) == [(1802, 6)]
    with pytest.raises(ArtifactError, match="other tables"):
        messages.start_moderation(stream, model_folder, awkward.lexicon(), output_dir)


def test_moderation_splits_large_batch_into_small_tasks(
    spark, model_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_sizes, "TASK_TEXT_BYTES", 2**13)
    columns = (
        "id AS message_id",
        "timestamp_seconds(id) AS received_at",
        "'zab ' || md5(string(id)) AS text",
    )
    spark.range(3000).selectExpr(*columns).write.parquet(f"{tmp_path}/inbox")
    stream = watch_folder(spark, f"{tmp_path}/inbox", inputs.MESSAGES_SCHEMA)
    lexicon = Lexicon.of(spark, ["zab"])
    messages.start_moderation(
        stream, model_folder, lexicon, f"{tmp_path}/out", [messages.HISTORY]
    ).awaitTermination()
    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "out" / "history").glob("data-*/*.parquet")
    ]
    assert sum(rows_per_task) == 3000 and max(rows_per_task) < 300


def test_compacts_batches_and_drops_late_duplicates_without_state_store(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    view = LiveView("all", lambda df: df)
    input_dir.mkdir()
    for batch_id, ids in enumerate([*([i, i] for i in range(16)), [0, 16, 9]]):
        timestamps = [START + timedelta(days=30 * i) for i in ids]
        pq.write_table(
            pa.table({"message_id": ids, "received_at": timestamps}),
            input_dir / f"{batch_id}.parquet",
        )
        os.utime(input_dir / f"{batch_id}.parquet", (batch_id, batch_id))
    stream = watch_folder(
        spark, str(input_dir), inputs.MESSAGES_SCHEMA, files_per_batch=1
    )
    query = start_views(
        stream, output_dir, [view], seen=SeenIds("message_id", "received_at")
    )
    query.awaitTermination()
    assert sorted(
        row.message_id for row in view.read(spark, output_dir).collect()
    ) == list(range(17))
    assert [
        len(Table(spark, f"{output_dir}/{name}").folders())
        for name in ("all", "seen_ids")
    ] == [3, 3]
    assert query.lastProgress.stateOperators == []


def test_each_batch_is_read_from_its_source_only_twice(spark, model_folder, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    lexicon = Lexicon.of(spark, ["zab"])
    input_dir.mkdir()
    first_batch = [
        (1, START, "zab"),
        (1, START, "zab"),
        (2, None, None),
        (3, START, ""),
    ]
    for batch_id, rows in enumerate(
        [first_batch, [*first_batch, (4, START + timedelta(days=1), "ok")]]
    ):
        table = pa.table(
            list(map(list, zip(*rows))), ["message_id", "received_at", "text"]
        )
        pq.write_table(table, input_dir / f"{batch_id}.parquet")
    pq.write_table(table[:0], input_dir / "2.parquet")
    for batch_id in range(3):
        os.utime(input_dir / f"{batch_id}.parquet", (batch_id, batch_id))
    stream = watch_folder(
        spark, str(input_dir), inputs.MESSAGES_SCHEMA, files_per_batch=1
    )
    query = messages.start_moderation(
        stream, model_folder, lexicon, output_dir, [messages.HISTORY]
    )
    query.awaitTermination()
    history_df = messages.HISTORY.read(spark, output_dir).select(
        "message_id", "session_id", "text", "display"
    )
    assert_same_rows(
        history_df,
        [
            (1, None, "zab", "***"),
            (2, None, "", ""),
            (3, None, "", ""),
            (4, None, "ok", "ok"),
        ],
    )
    assert [progress.numInputRows for progress in query.recentProgress] == [
        2 * 4,
        2 * 5,
        0,
    ]


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize(("budget", "seconds_apart"), [(2**20, 0), (2**14, 0), (0, 1)])
def test_deduplication_shuffle_scales_with_batch_size_not_daily_volume(
    spark, tmp_path, budget, seconds_apart
):
    session = create_isolated_session(
        spark, {BROADCAST_SETTING: str(budget), "spark.sql.adaptive.enabled": "false"}
    )
    seen_ids = SeenIds("id", "received_at")
    timestamp_expr = f"timestamp_seconds(id * {seconds_apart}) AS received_at"
    day_df = session.range(80_000).selectExpr("id", timestamp_expr)
    seen_ids.add(str(tmp_path), day_df.filter("id < 79500"), 0)
    new_df = seen_ids.new_rows(
        str(tmp_path), day_df.filter("id >= 79500 OR id % 10000 = 0"), 1
    )
    assert sorted(row.id for row in new_df.collect()) == list(range(79_500, 80_000))
    assert (
        500
        <= count_shuffled_rows(new_df._jdf.queryExecution().executedPlan())
        < 6 * 500
    )


@pytest.mark.parametrize("changed", ["model", "threshold", "lexicon", "alphabet"])
def test_stream_restart_fails_when_moderation_config_changes(
    spark, awkward, model_folder, tmp_path, changed
):
    model_dir = str(shutil.copytree(urlparse(model_folder).path, tmp_path / "model"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_moderation(terms, alphabet=VIETNAMESE_ALPHABET):
        stream = watch_folder(spark, str(input_dir), inputs.MESSAGES_SCHEMA)
        lexicon = Lexicon.of(spark, terms, alphabet)
        messages.start_moderation(
            stream, model_dir, lexicon, f"{tmp_path}/out"
        ).awaitTermination()

    run_moderation(["zab", "vux"])
    run_moderation(["vux", "zab", "zab"])
    if changed == "model":
        save_model(awkward.naive_bayes.model(alpha=0.5), model_dir)
    if changed == "threshold":
        save_threshold(spark, Threshold(1.0, "set by hand"), model_dir)
    with pytest.raises(ArtifactError, match=f"started with other {changed}"):
        run_moderation(
            ["zab"] if changed == "lexicon" else ["zab", "vux"],
            *["a-z"] * (changed == "alphabet"),
        )


def test_join_state_uses_rocksdb_without_modifying_caller_session(
    spark, awkward, tmp_path
):
    session = cluster_like(spark)
    original_conf = session.conf.getAll
    stateful_session = create_stateful_session(session)
    scores = replay_table(
        stateful_session, awkward.path("outside_scores"), inputs.SCORES_SCHEMA
    )
    comments = replay_table(
        stateful_session, awkward.path("labelled_comments"), inputs.COMMENTS_SCHEMA
    )
    query = labels.start_scorer_metrics(scores, comments, str(tmp_path))
    query.awaitTermination()
    assert (
        session.conf.getAll == original_conf
        and original_conf.items() <= stateful_session.conf.getAll.items()
    )
    assert all(
        "rocksdb" in str(state.customMetrics)
        for state in query.lastProgress.stateOperators
    )


def test_stream_start_fails_without_model(spark, awkward, tmp_path):
    stream = watch_folder(spark, str(tmp_path), inputs.MESSAGES_SCHEMA)
    with pytest.raises(ArtifactError, match="No model found"):
        messages.start_moderation(
            stream, f"{tmp_path}/model", awkward.lexicon(), f"{tmp_path}/out"
        )


@pytest.mark.parametrize("n_files", [1, 3, 6])
def test_replay_delivers_all_rows_in_multiple_batches(
    spark, awkward, tmp_path, n_files
):
    awkward.table("split_files").repartition(n_files).write.parquet(f"{tmp_path}/in")
    query = labels.start_file_refresh(
        replay_table(spark, f"{tmp_path}/in", inputs.SPLIT_FILES_SCHEMA),
        f"{tmp_path}/out",
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == awkward.table("split_files").count()
    )
