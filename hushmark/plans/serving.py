"""Jobs that apply a saved model and a lexicon to a message backlog and maintain the output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hushmark.operators.frames import drop_exact_duplicates
from hushmark.operators.lexicon import PER_TOKEN_COLUMNS, Lexicon
from hushmark.operators.review import build_review_panels
from hushmark.sources.artifacts import load_moderator
from hushmark.sources.tables import Table

SPAN_CHOICES = ("none", "flagged", "all")


def moderate_backlog(
    messages: DataFrame,
    model_folder: str,
    lexicon: Lexicon,
    output_path: str,
    spans: str = "none",
) -> DataFrame:
    """Deduplicate and moderate the messages, then overwrite the table at ``output_path``.

    ``spans`` controls which messages include word spans. Returns the stored table.
    """
    if spans not in SPAN_CHOICES:
        raise ValueError(
            f"Unknown choice of spans {spans!r}; choose one of {list(SPAN_CHOICES)}."
        )
    spark = messages.sparkSession
    moderator = load_moderator(spark, model_folder, lexicon)
    deduped = drop_exact_duplicates(messages, "message_id")
    moderated = (
        moderator.moderate(deduped)
        if spans == "none"
        else moderator.explain(deduped, only_flagged=spans != "all")
    )
    return Table(spark, output_path).replace(
        moderated.withColumn("threshold", lit(moderator.threshold.margin))
    )


def build_review_table(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write a review panel for each flagged message in a backlog stored with spans or in a stream's history."""
    return Table(spark, output_path).replace(
        build_review_panels(Table(spark, input_path).read())
    )


def store_masked_history(messages: DataFrame, lexicon: Lexicon, path: str) -> DataFrame:
    """Store deduplicated messages with both original and masked text, so that they can be remasked later."""
    masked = _mask_messages(drop_exact_duplicates(messages, "message_id"), lexicon)
    initial_version = masked.withColumns(
        {"n_masked_before": col("n_masked"), "changed": lit(False)}
    )
    return masked_history_table(messages.sparkSession, path).replace(initial_version)


def remask_history(spark: SparkSession, lexicon: Lexicon, path: str) -> DataFrame:
    """Remask the stored history with an updated lexicon, upserting only messages whose display text changes.

    Updated rows have ``changed`` set and keep their previous count in ``n_masked_before``. Rerunning with the same
    lexicon changes nothing.
    """
    history = masked_history_table(spark, path)
    existing = history.read()
    candidates = existing.withColumns(
        {
            "_shown": col("display"),
            "n_masked_before": col("n_masked"),
            "changed": lit(True),
        }
    )
    updates = _mask_messages(candidates, lexicon).filter(
        col("display") != col("_shown")
    )
    history.add(updates.select(*existing.columns))
    return history.read()


def masked_history_table(spark: SparkSession, path: str) -> Table:
    """Return the table written by ``store_masked_history``, with ``message_id`` as its upsert key."""
    return Table(spark, path, key="message_id")


def _mask_messages(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    censored = lexicon.censor(messages)
    return censored.withColumn("n_masked", col("n_hits")).drop(
        *PER_TOKEN_COLUMNS, "n_hits"
    )
