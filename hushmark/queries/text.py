"""Queries for cleaning, tokenizing and masking messages. None of them require a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hushmark.operators import text
from hushmark.operators.moderation import MESSAGE_KEY
from hushmark.plans import serving
from hushmark.queries.dataset import Dataset


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each message with the cleaning stages shared by training and serving."""
    return text.normalize(Dataset(spark, folder).messages()).select(
        "message_id", "cleaned", "n_words"
    )


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count changed messages, blank messages and remaining characters after each cleaning stage."""
    return text.cleaning_stage_counts(Dataset(spark, folder).messages())


def token_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's tokens with their offsets in the original text."""
    return text.token_spans(Dataset(spark, folder).messages(), MESSAGE_KEY)


def lexicon_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens that match a lexicon term, ignoring case, repeated characters and punctuation."""
    data = Dataset(spark, folder)
    return data.lexicon().hit_spans(data.messages(), MESSAGE_KEY)


def censor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Mask the lexicon terms in each message with asterisks."""
    data = Dataset(spark, folder)
    censored_df = data.lexicon().censor(data.messages())
    return censored_df.select("message_id", "display", col("n_hits").alias("n_masked"))


def highlight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Render each message as escaped HTML with lexicon terms highlighted."""
    data = Dataset(spark, folder)
    highlighted_df = data.lexicon().highlight(data.messages())
    return highlighted_df.select("message_id", "html", col("n_hits").alias("n_marked"))


def remask_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the message history masked with the active lexicon, then remask it with the proposed lexicon."""
    data = Dataset(spark, folder)
    path = data.scratch("history")
    serving.store_masked_history(data.deliveries(), data.lexicon(), path)
    history_df = serving.remask_history(spark, data.lexicon("proposed"), path)
    return history_df.select(
        "message_id", "display", "n_masked", "n_masked_before", "changed"
    )
