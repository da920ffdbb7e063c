"""Streaming message moderation and its derived views. A single stream can update any subset of the views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    octet_length,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hushmark.functions.numeric import utc_hour
from hushmark.functions.tokens import or_empty
from hushmark.operators.frames import sum_by
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.moderation import flag_counts, with_flag_rate
from hushmark.operators.task_sizes import estimate_num_partitions
from hushmark.runtime import PARTITIONS_SETTING
from hushmark.sources.artifacts import load_moderator
from hushmark.streaming.seen_ids import SeenIds
from hushmark.streaming.views import LiveView, start_views

# A burst is defined by a minimum number of flagged messages in one chat session and a maximum gap between them.
BURST_MIN_MESSAGES = 3
BURST_GAP_SECONDS = 600

_GAP_MICROS = BURST_GAP_SECONDS * 1_000_000
# Fixed per-message overhead for task sizing, counted even when the text is empty.
_ROW_OVERHEAD_BYTES = 8


def _count_hourly_flags(moderated: DataFrame) -> DataFrame:
    timestamped_df = moderated.filter(col("sent_at").isNotNull())
    return flag_counts(
        timestamped_df, [utc_hour(col("sent_at")).alias("hour_start")], "n_messages"
    )


def _aggregate_session_statuses(moderated: DataFrame) -> DataFrame:
    is_flagged = col("flagged")
    return _combine_statuses(
        moderated.filter(col("session_id").isNotNull()).select(
            "session_id",
            lit(1).alias("n_messages"),
            is_flagged.cast("int").alias("n_flagged"),
            col("p_toxic").alias("max_p_toxic"),
            when(is_flagged, col("message_id")).alias("last_flagged_id"),
            when(is_flagged, col("received_at")).alias("last_flagged_at"),
        )
    )


def _combine_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("session_id").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_flagged").alias("n_flagged"),
        F.max("max_p_toxic").alias("max_p_toxic"),
        max_by("last_flagged_id", struct("last_flagged_at", "last_flagged_id")).alias(
            "last_flagged_id"
        ),
        F.max("last_flagged_at").alias("last_flagged_at"),
    )


def _aggregate_flagged_intervals(moderated: DataFrame) -> DataFrame:
    """Aggregate flagged messages per session into ``BURST_GAP_SECONDS`` buckets, so no bucket spans two runs.

    Partial aggregation reduces a burst of any size to one row per ten minutes before the shuffle.
    """
    flagged_df = moderated.filter(
        col("flagged") & col("session_id").isNotNull() & col("sent_at").isNotNull()
    )
    buckets = flagged_df.groupBy(
        "session_id", floor(unix_seconds("sent_at") / BURST_GAP_SECONDS).alias("_slot")
    )
    aggs = (
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        count("*").alias("n_flagged"),
    )
    return buckets.agg(*aggs).drop("_slot")


def _merge_intervals(stretches: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are within the burst gap. Keep short runs, since late data may extend them."""
    window = Window.partitionBy("session_id").orderBy("first_at", "last_at")
    prev_max_end = F.max(unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked_df = stretches.withColumn(
        "_opens_run", unix_micros("first_at") - prev_max_end > _GAP_MICROS
    )
    runs = marked_df.withColumn("_run", count_if("_opens_run").over(window)).groupBy(
        "session_id", "_run"
    )
    return runs.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_flagged").alias("n_flagged"),
    ).drop("_run")


# One row per message, with its verdict and word spans.
HISTORY = LiveView("history", lambda df: df.withColumn("text", or_empty("text")))

# Blocked, masked and flagged message counts per UTC hour of event time (sent_at).
HOURLY_FLAG_RATES = LiveView(
    "hourly_flag_rates",
    _count_hourly_flags,
    combine=lambda counts: sum_by(counts, "hour_start"),
    finish=lambda counts: with_flag_rate(counts, "n_messages"),
)

# One status row per chat session.
SESSION_STATUS = LiveView(
    "session_status", _aggregate_session_statuses, _combine_statuses
)

# Maximal runs of closely spaced flagged messages in one chat session, such as raids or arguments.
ABUSE_BURSTS = LiveView(
    "abuse_bursts",
    _aggregate_flagged_intervals,
    combine=_merge_intervals,
    finish=lambda runs: runs.filter(col("n_flagged") >= BURST_MIN_MESSAGES),
)

VIEWS = (HISTORY, HOURLY_FLAG_RATES, SESSION_STATUS, ABUSE_BURSTS)


def start_moderation(
    messages: DataFrame,
    model_folder: str,
    lexicon: Lexicon,
    folder: str,
    views: Sequence[LiveView] = VIEWS,
    follow: bool = False,
) -> StreamingQuery:
    """Start or resume a query that moderates messages and updates ``views``. Requires a saved model and threshold.

    Both are loaded once and pinned in ``folder`` along with the lexicon, so a resumed stream cannot mix verdicts
    from different rules. Each message is scored once, no matter how late it or a duplicate arrives.
    """
    moderator = load_moderator(messages.sparkSession, model_folder, lexicon)
    moderate = moderator.explain if HISTORY in views else moderator.moderate
    settings = {
        "model weights": moderator.model.model_id,
        "threshold margin": moderator.threshold.margin,
        "lexicon terms": lexicon.digest,
        "alphabet letters": lexicon.alphabet,
    }

    def moderate_batch(batch: DataFrame) -> DataFrame:
        return moderate(batch).withColumn("model_id", lit(moderator.model.model_id))

    seen = SeenIds(
        "message_id",
        "received_at",
        weight=octet_length(or_empty("text")) + _ROW_OVERHEAD_BYTES,
    )
    return start_views(
        messages,
        folder,
        views,
        moderate_batch,
        follow,
        settings,
        seen,
        partial(_get_batch_partition_settings, seen),
    )


def _get_batch_partition_settings(seen: SeenIds, batch: DataFrame) -> dict[str, str]:
    """Return Spark settings that scale the partition count with the batch size to keep task size bounded."""
    n_partitions = estimate_num_partitions(
        batch.sparkSession, seen.outline(batch).weight
    )
    if n_partitions is None:
        return {}
    return {
        PARTITIONS_SETTING: str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
