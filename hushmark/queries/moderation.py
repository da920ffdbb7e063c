"""Queries for scoring, moderating and explaining chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators import review
from hushmark.operators.decisions import summarize_disagreement, overturn_rates
from hushmark.operators.model import Threshold
from hushmark.operators.moderation import MESSAGE_KEY
from hushmark.operators.text import distinct_tokens
from hushmark.operators.weights import seed_weights
from hushmark.plans import serving
from hushmark.plans.rebuild import RebuildPipeline
from hushmark.queries.dataset import Dataset
from hushmark.sources.artifacts import load_moderator


def score_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each message's margin, toxic probability and block decision."""
    data = Dataset(spark, folder)
    return Threshold.shipped().decide(data.model.margins(data.messages(), MESSAGE_KEY))


def score_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct message token by summing the log-odds of its n-grams."""
    data = Dataset(spark, folder)
    return data.model.weights.score_words(distinct_tokens(data.messages()))


def seed_weight_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct token using the fallback lexicon instead of a trained model."""
    data = Dataset(spark, folder)
    return seed_weights(data.terms("fallback")).score_words(
        distinct_tokens(data.messages())
    )


def moderate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Mask lexicon terms in the backlog and flag messages that the classifier blocks or the lexicon matches."""
    data = Dataset(spark, folder)
    moderated_df = serving.moderate_backlog(
        data.deliveries(), data.store_model(), data.lexicon(), data.scratch("moderated")
    )
    return moderated_df.select(
        "message_id", "display", "p_toxic", "blocked", "n_hits", "flagged"
    )


def explain_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's block decision with a score and lexicon match flag for every token span."""
    data = Dataset(spark, folder)
    moderator = load_moderator(spark, data.store_model(), data.lexicon())
    return moderator.explain(data.messages()).select(
        "message_id", "p_toxic", "blocked", "spans"
    )


def review_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Build review panels from the stored moderation results, showing why each message was flagged."""
    data = Dataset(spark, folder)
    explained_path = data.scratch("explained")
    serving.moderate_backlog(
        data.deliveries(),
        data.store_model(),
        data.lexicon(),
        explained_path,
        spans="flagged",
    )
    return serving.build_review_table(spark, explained_path, data.scratch("review"))


def rank_flagged_words(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the masked words in each message by descending score."""
    data = Dataset(spark, folder)
    return review.rank_flagged_words(
        data.messages(), data.lexicon(), data.model.weights
    )


def decisive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fewest words whose removal would bring each blocked message below the threshold."""
    data = Dataset(spark, folder)
    return review.decisive_words(data.messages(), data.model, Threshold.shipped())


def session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's moderated messages with a turn number and a running count of flags."""
    data = Dataset(spark, folder)
    return review.session_history(
        data.moderator().moderate(data.messages("session_id", "received_at"))
    )


def daily_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 flagged messages per day, ranked by margin."""
    data = Dataset(spark, folder)
    return review.daily_review_queue(
        data.moderator().moderate(data.messages("session_id", "received_at"))
    )


def moderator_overturn_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate at which moderators overturn flags, by reason and term."""
    data = Dataset(spark, folder)
    moderator = data.moderator()
    return overturn_rates(
        moderator.moderate(data.messages()),
        moderator.lexicon,
        data.table("moderator_decisions"),
    )


def moderator_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often moderator decisions on the same message conflict, which limits the gain from retraining on them."""
    data = Dataset(spark, folder)
    return summarize_disagreement(data.deliveries(), data.table("moderator_decisions"))


def rebuild_and_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Export the corpus, train a model, tune a new threshold and return the moderated messages."""
    data = Dataset(spark, folder)
    moderated_df = RebuildPipeline(
        data.comments, data.deliveries(), data.lexicon(), data.scratch("rebuild")
    ).run()
    return moderated_df.select(
        "message_id", "margin", "threshold", "blocked", "display", "flagged"
    )
