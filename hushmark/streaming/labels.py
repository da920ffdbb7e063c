"""Streaming jobs for labelled data: incremental training, corpus updates from deliveries, and scorer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hushmark.errors import DataError
from hushmark.functions.features import Features
from hushmark.operators import deliveries
from hushmark.operators.corpus import canonical_corpus, unusable_comments
from hushmark.operators.frames import sum_by
from hushmark.operators.metrics import (
    COMPARISON_PROBABILITY,
    confusion_counts,
    scored_cases,
    with_class_metrics,
)
from hushmark.operators.model import Model
from hushmark.operators.naive_bayes import (
    ALPHA,
    NgramCounts,
    add_up_counts,
    count_ngrams_by_class,
    count_pieces_by_class,
)
from hushmark.runtime import materialize
from hushmark.sources.artifacts import save_model
from hushmark.streaming.views import LiveView, start_views, stream_settings

# Comments with an unknown split or an invalid label, with the rejection reason.
UNUSABLE_COMMENTS = LiveView("unusable_comments", unusable_comments)

# Records from the latest valid file per delivery and split. Each file is stored as one row, so it is replaced in full.
CURRENT_CORPUS = LiveView(
    "current_corpus",
    deliveries.accepted_files,
    combine=deliveries.current_versions,
    finish=deliveries.canonical_records,
)

# Delivered files that failed validation, with the rejection reason.
REFUSED_FILES = LiveView("refused_files", deliveries.refused_files)

# Confusion counts and metrics at the fixed threshold, per scorer and split.
SCORER_METRICS = LiveView(
    "scorer_metrics",
    lambda cases: confusion_counts(
        cases, ["scorer", "split"], col("score") >= COMPARISON_PROBABILITY
    ),
    combine=lambda counts: sum_by(counts, "scorer", "split"),
    finish=with_class_metrics,
)

VIEWS = (UNUSABLE_COMMENTS, CURRENT_CORPUS, REFUSED_FILES, SCORER_METRICS)


def start_model_update(
    comments: DataFrame,
    folder: str,
    features: Features = Features(),
    follow: bool = False,
) -> StreamingQuery:
    """Merge n-gram counts from newly labelled training comments into a stored model without rereading earlier ones."""
    views = [_build_ngram_counts_view(features), UNUSABLE_COMMENTS]
    return start_views(
        comments,
        folder,
        views,
        follow=follow,
        settings={"text settings": features.to_dict()},
    )


def read_current_counts(spark: SparkSession, folder: str) -> NgramCounts:
    """Read the counts accumulated by ``start_model_update``. All weights derived from them use the latest totals."""
    features = Features.from_dict(stream_settings(spark, folder)["text settings"])
    return NgramCounts(
        materialize(_build_ngram_counts_view(features).read(spark, folder)), features
    )


def save_model_snapshot(
    spark: SparkSession, folder: str, model_folder: str, alpha: float = ALPHA
) -> Model:
    """Save the current counts as a complement naive Bayes model, ready for threshold tuning."""
    counts = read_current_counts(spark, folder)
    if not (counts.totals.clean and counts.totals.toxic):
        raise DataError(
            f"The live model in {folder} has not yet seen text of both classes."
        )
    model = counts.model(alpha)
    save_model(model, model_folder)
    return model


def _build_ngram_counts_view(features: Features) -> LiveView:
    def count_train_ngrams(comments: DataFrame) -> DataFrame:
        train_df = canonical_corpus(comments, ["train"])
        return count_ngrams_by_class(
            count_pieces_by_class(train_df, features.cleaning), features
        )

    return LiveView("ngram_counts", count_train_ngrams, add_up_counts)


def start_file_refresh(
    split_files: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Validate delivered files on arrival. An invalid or older file never replaces the current version of its split."""
    return start_views(
        split_files,
        folder,
        [CURRENT_CORPUS, REFUSED_FILES],
        deliveries.inspect_files,
        follow,
    )


def start_scorer_metrics(
    scores: DataFrame, comments: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Maintain scorer metrics from a stream-stream join of scores and labels, which may arrive in either order.

    A match can arrive arbitrarily late, so join state is never evicted. Open both streams in a session from
    ``create_stateful_session``.
    """
    # Materializing runs the stateful join exactly once, even for a replayed batch that the table skips.
    return start_views(
        scored_cases(scores, canonical_corpus(comments)),
        folder,
        [SCORER_METRICS],
        materialize,
        follow,
    )
