"""Queries that replay the stored tables through the streaming jobs until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushmark.queries.dataset import Dataset
from hushmark.sources import inputs
from hushmark.streaming import labels, messages
from hushmark.streaming.inputs import replay_table, create_stateful_session
from hushmark.streaming.views import LiveView


def moderate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moderation history, with each message appended once."""
    history_df = _moderated_view(Dataset(spark, folder), messages.HISTORY)
    return history_df.select(
        "message_id",
        "session_id",
        "received_at",
        "text",
        "display",
        "p_toxic",
        "flagged",
    )


def stream_hourly_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of blocked, masked and flagged messages, including late-arriving data."""
    return _moderated_view(Dataset(spark, folder), messages.HOURLY_FLAG_RATES)


def stream_session_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return one moderation status row per session."""
    return _moderated_view(Dataset(spark, folder), messages.SESSION_STATUS)


def stream_abuse_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of flagged messages within each session."""
    return _moderated_view(Dataset(spark, folder), messages.ABUSE_BURSTS)


def stream_model_update(spark: SparkSession, folder: str) -> DataFrame:
    """Update the model incrementally from micro-batches of labelled comments and return the n-gram weights."""
    data = Dataset(spark, folder)
    output_folder = data.scratch("live-model")
    labels.start_model_update(
        _replay(data, "labelled_comments", inputs.COMMENTS_SCHEMA), output_folder
    ).awaitTermination()
    return labels.read_current_counts(spark, output_folder).log_odds()


def stream_file_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from the latest valid file for each delivery and split."""
    data = Dataset(spark, folder)
    output_folder = data.scratch("live-corpus")
    labels.start_file_refresh(
        _replay(data, "split_files", inputs.SPLIT_FILES_SCHEMA), output_folder
    ).awaitTermination()
    records_df = labels.CURRENT_CORPUS.read(spark, output_folder)
    return records_df.select(
        "delivery_id", "split", "record_no", "file_id", "text", "label"
    )


def stream_scorer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute classification metrics per scorer and split from separate score and label streams."""
    data = Dataset(create_stateful_session(spark), folder)
    output_folder = data.scratch("live-metrics")
    scores_df = _replay(data, "outside_scores", inputs.SCORES_SCHEMA)
    comments_df = _replay(data, "labelled_comments", inputs.COMMENTS_SCHEMA)
    labels.start_scorer_metrics(
        scores_df, comments_df, output_folder
    ).awaitTermination()
    return labels.SCORER_METRICS.read(spark, output_folder)


def _replay(data: Dataset, table_name: str, schema: str) -> DataFrame:
    return replay_table(data.spark, data.path(table_name), schema)


def _moderated_view(data: Dataset, view: LiveView) -> DataFrame:
    output_folder = data.scratch("live-moderation")
    messages_df = _replay(data, "chat_messages", inputs.MESSAGES_SCHEMA)
    messages.start_moderation(
        messages_df, data.store_model(), data.lexicon(), output_folder, [view]
    ).awaitTermination()
    return view.read(data.spark, output_folder)
