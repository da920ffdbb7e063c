"""Moderator decisions, used to evaluate flags and to derive additional training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from hushmark.functions.numeric import total
from hushmark.functions.tokens import or_empty
from hushmark.operators.frames import (
    drop_exact_duplicates,
    join_derived,
    require_columns,
)
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.review import flag_reason


def latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Return the latest non-null ``upheld`` per ``message_id``, breaking ties by the highest ``decision_id``."""
    require_columns(decisions, "decision_id", "message_id", "decided_at", "upheld")
    latest = max_by("upheld", struct("decided_at", "decision_id"))
    return (
        decisions.filter(col("upheld").isNotNull())
        .groupBy("message_id")
        .agg(latest.alias("upheld"))
    )


def overturn_rates(
    moderated: DataFrame, lexicon: Lexicon, decisions: DataFrame
) -> DataFrame:
    """Compute how often moderators overturn a flag, per ``reason`` and matched ``term``.

    The empty term aggregates all messages for a reason. The rate is over decided messages, and null if there are none.
    """
    terms = array_union(array(lit("")), array_compact("token_terms"))
    flagged = lexicon.match(moderated.filter("flagged"))
    flagged = flagged.select(
        "message_id", flag_reason().alias("reason"), terms.alias("terms")
    )
    with_verdicts = flagged.join(
        latest_verdicts(decisions), "message_id", "left"
    ).withColumn("term", explode("terms"))
    counts = with_verdicts.groupBy("reason", "term").agg(
        count("*").alias("n_flagged"),
        count("upheld").alias("n_decided"),
        count_if(~col("upheld")).alias("n_overturned"),
    )
    return counts.withColumn("overturn_rate", try_divide("n_overturned", "n_decided"))


def summarize_disagreement(messages: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return a one-row summary of moderator disagreement, excluding unresolved decisions and unknown messages.

    ``n_decided`` counts messages with at least one decision. The other metrics cover messages with multiple decisions:
    the number disputed, the number whose first and last decisions differ, the pairwise disagreement rate, and the
    ``accuracy_ceiling``, the fraction of decisions that an optimal classifier would agree with.
    """
    require_columns(decisions, "decision_id", "message_id", "decided_at", "upheld")
    sort_key = struct("decided_at", "decision_id")
    resolved = decisions.filter(col("upheld").isNotNull()).select(
        "decision_id", "message_id", "decided_at", "upheld"
    )
    per_message = (
        resolved.distinct()
        .groupBy("message_id")
        .agg(
            count_if("upheld").alias("n_upheld"),
            count_if(~col("upheld")).alias("n_overturned"),
            (min_by("upheld", sort_key) != max_by("upheld", sort_key)).alias(
                "is_reversed"
            ),
        )
    )
    matched = join_derived(
        per_message,
        messages.select("message_id").distinct(),
        ["message_id"],
        "left_semi",
    )

    upheld = col("n_upheld")
    overturned = col("n_overturned")
    n = when(upheld + overturned > 1, upheld + overturned)
    n_disputed = count_if((upheld > 0) & (overturned > 0))
    return matched.agg(
        count("*").alias("n_decided"),
        count(n).alias("n_rechecked"),
        total(n).alias("n_rulings"),
        n_disputed.alias("n_disputed"),
        count_if("is_reversed").alias("n_reversed"),
        try_divide(n_disputed, count(n)).alias("dispute_rate"),
        try_divide(
            F.sum(upheld.cast("double") * overturned), F.sum(n / 2 * (n - 1))
        ).alias("pair_disagreement"),
        try_divide(F.sum(n - least(upheld, overturned)), F.sum(n)).alias(
            "accuracy_ceiling"
        ),
    )


def label_messages_from_verdicts(
    messages: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the ``text`` and binary ``label`` of each message with a verdict, deduplicated by ``message_id``."""
    deduplicated = drop_exact_duplicates(
        messages.select("message_id", "text"), "message_id"
    )
    with_verdicts = deduplicated.join(latest_verdicts(decisions), "message_id")
    return with_verdicts.select(
        or_empty("text").alias("text"), col("upheld").cast("int").alias("label")
    )
