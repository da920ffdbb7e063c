"""Views for moderators: flag explanations, prioritized review queues and ordered chat histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from hushmark.functions.cleaning import words
from hushmark.functions.numeric import exact_sum, utc_day
from hushmark.functions.tokens import highlight_tokens
from hushmark.operators.frames import join_derived
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.model import Model, Threshold
from hushmark.operators.moderation import MESSAGE_KEY
from hushmark.operators.ordering import running_totals, top_k_per_group
from hushmark.operators.weights import Weights
from hushmark.runtime import repartition_for_fan_out, materialize


def flag_reason() -> Column:
    """Return the source of a message's flag: ``classifier``, ``lexicon`` or ``both``."""
    return (
        when(col("n_hits") == 0, "classifier")
        .when(col("blocked"), "both")
        .otherwise("lexicon")
    )


def build_review_panels(
    explained: DataFrame, keys: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Summarize why each flagged message was filtered, using stored ``Moderator.explain`` results without rescoring."""
    hits = F.filter("spans", lambda span: span["toxic"])
    ranked_hits = sort_array(
        transform(
            hits,
            lambda hit: struct(
                -hit["score"], hit["start_pos"], hit["word"].alias("word")
            ),
        )
    )
    return explained.filter("flagged").select(
        *keys,
        flag_reason().alias("reason"),
        rint(100 * col("p_toxic")).cast("int").alias("percent_toxic"),
        "display",
        highlight_tokens("text", col("spans.toxic")).alias("html"),
        ranked_hits["word"].alias("masked_words"),
    )


def rank_flagged_words(
    df: DataFrame, lexicon: Lexicon, weights: Weights, keys: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Rank each text's lexicon hits in ``place`` by descending ``score``, then round scores to three decimals."""
    scored = weights.score_words(
        lexicon.hit_spans(df, keys).select(*keys, "word", "start_pos")
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("score"), "start_pos")
    )
    ranked = scored.select(*keys, rank.alias("place"), "word", "start_pos", "score")
    return ranked.withColumn("score", bround("score", 3))


def decisive_words(
    df: DataFrame, model: Model, threshold: Threshold, keys: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Find the fewest cleaned ``words`` whose removal unblocks each blocked text, and the resulting ``margin_after``.

    The margin is a sum over words, so greedily removing the highest scores is optimal. If the threshold is too low
    for any removal to unblock the text, all words are listed.
    """
    blocked = model.with_margins(df, keys).filter(threshold.blocks(col("margin")))
    blocked = blocked.select(
        *keys, "margin", words(model.features.cleaning.clean("text")).alias("_words")
    )
    blocked = repartition_for_fan_out(materialize(blocked), *keys)

    words_df = blocked.select(*keys, posexplode("_words").alias("_at", "word"))
    scores = model.weights.sum_words(words_df, [*keys, "_at"], is_cleaned=True)
    # Sum in ascending weight order: a growing window frame is linear in text length, a shrinking one is quadratic.
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("weight", desc("_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    steps = scores.withColumn("_left", exact_sum(col("weight"), preceding) + model.bias)
    ordered = steps.groupBy(*keys).agg(
        sort_array(collect_list(struct(-col("weight"), "_at", "_left"))).alias("_steps")
    )
    first_unblocked = array_position(
        transform("_steps._left", lambda margin: ~threshold.blocks(margin)), True
    )
    n_removals = when(first_unblocked > 0, first_unblocked.cast("int")).otherwise(
        size("_steps")
    )
    removals = ordered.select(*keys, F.slice("_steps", 1, n_removals).alias("_steps"))
    removed_positions = coalesce("_steps._at", array())
    return join_derived(blocked, removals, keys, "left").select(
        *keys,
        "margin",
        size(removed_positions).cast("long").alias("n_removed"),
        transform(removed_positions, lambda pos: get("_words", pos)).alias("words"),
        coalesce(try_element_at("_steps._left", lit(-1)), "margin").alias(
            "margin_after"
        ),
    )


def daily_review_queue(moderated: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` flagged messages with the highest margin for each UTC day of ``received_at``."""
    flagged = moderated.filter("flagged").withColumn(
        "utc_day", utc_day(col("received_at"))
    )
    top_flagged = top_k_per_group(
        flagged, ["utc_day"], [desc("margin"), "message_id"], k
    )
    return top_flagged.select(
        "utc_day", "place", "message_id", "session_id", "margin", "n_hits", "display"
    )


def session_history(moderated: DataFrame) -> DataFrame:
    """Return each chat's messages with ``turn_no`` and a running flag count. Large chats are split across tasks."""
    turns = moderated.filter(col("session_id").isNotNull())
    turns = turns.select(
        "session_id", "received_at", "message_id", "display", "flagged"
    )
    amounts = {"turn_no": lit(1), "flagged_so_far": col("flagged").cast("int")}
    numbered = running_totals(
        turns, ["session_id"], ["received_at", "message_id"], amounts
    )
    return numbered.select(
        "session_id", "turn_no", "message_id", "display", "flagged", "flagged_so_far"
    )
