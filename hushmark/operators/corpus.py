"""Labelled corpus preparation: split name normalisation, binary labels and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from hushmark.errors import DataError
from hushmark.operators.frames import require_columns, create_small_df
from hushmark.runtime import repartition_for_fan_out, materialize

SPLITS = ("train", "dev", "test")
DEV_ALIASES = ("validation", "valid")

# Annotation labels: clean, offensive, hate. Moderation only blocks or allows, so the last two both map to toxic.
LABEL_IDS = (0, 1, 2)

COMMENT_KEY = ("comment_id",)

_MAX_ERRORS_SHOWN = 10


def normalize_split_name(split: Column) -> Column:
    """Map aliases of the dev split to ``dev``. All other names, including unknown ones, are unchanged."""
    return when(split.isin(*DEV_ALIASES), "dev").otherwise(split)


def has_valid_label(label_id: Column) -> Column:
    """Return true if the label is in range and false otherwise. The result is never null."""
    return label_id.isNotNull() & label_id.isin(*LABEL_IDS)


def binary_label(label_id: Column) -> Column:
    """Return 0 for clean and 1 for offensive or hate."""
    return (label_id > 0).cast("int")


def class_counts() -> list[Column]:
    """Return the ``n_clean`` and ``n_toxic`` aggregate expressions for rows with a binary ``label``."""
    return [
        count_if(col("label") == 0).alias("n_clean"),
        count_if(col("label") == 1).alias("n_toxic"),
    ]


def canonical_corpus(
    comments: DataFrame,
    splits: Sequence[str] = SPLITS,
    *,
    text_column: str = "free_text",
    label_column: str = "label_id",
    null_text: str = "",
    strict: bool = False,
) -> DataFrame:
    """Return the valid comments in ``splits`` with standardised ``split``, ``text`` and binary ``label`` columns.

    Other columns and split assignments are preserved. Rows reported by ``unusable_comments`` are dropped,
    or raise ``DataError`` if ``strict`` is set.
    """
    require_columns(comments, "split", text_column, label_column)
    require_official_splits(splits)
    if strict:
        invalid_row = (
            unusable_comments(comments, splits, label_column)
            .select("split", label_column, "reason")
            .first()
        )
        if invalid_row:
            raise DataError(
                f"Unusable comment in split {invalid_row.split!r} with label {invalid_row[1]}: {invalid_row.reason}."
            )
    # Filter on the stored names rather than the normalised ones, so predicate pushdown can skip other splits.
    stored_names = [*splits, *DEV_ALIASES] if "dev" in splits else list(splits)
    valid_comments = comments.filter(
        col("split").isin(stored_names) & has_valid_label(col(label_column))
    )
    return valid_comments.withColumns(
        {
            "split": normalize_split_name(col("split")),
            "text": coalesce(text_column, lit(null_text)),
            "label": binary_label(col(label_column)),
        }
    )


def with_comment_ids(comments: DataFrame) -> DataFrame:
    """Add a ``comment_id`` column if it is missing. Checkpointing keeps the generated ids stable for later joins."""
    if "comment_id" in comments.columns:
        return comments
    return materialize(
        repartition_for_fan_out(comments).withColumn(
            "comment_id", monotonically_increasing_id()
        )
    )


def unusable_comments(
    comments: DataFrame, splits: Sequence[str] = SPLITS, label_column: str = "label_id"
) -> DataFrame:
    """Return rows with an unknown split and rows in ``splits`` with an invalid label, each with a ``reason``."""
    split = normalize_split_name(col("split"))
    reason = (
        when(split.isNull() | ~split.isin(*SPLITS), "unknown_split")
        .when(~split.isin(*splits), None)
        .when(col(label_column).isNull(), "null_label")
        .when(~has_valid_label(col(label_column)), "label_out_of_range")
    )
    return comments.withColumn("reason", reason).filter(col("reason").isNotNull())


def validate_corpus(
    comments: DataFrame,
    *,
    text_column: str = "free_text",
    label_column: str = "label_id",
    strict: bool = False,
) -> DataFrame:
    """Return a validation report with one row per split.

    A split is valid if it is official, non-empty and all its labels are in range. If ``strict`` is set, an
    invalid split raises ``DataError``.
    """
    require_columns(comments, "split", text_column, label_column)
    label = col(label_column)
    out_of_range = when(~label.isin(*LABEL_IDS), label)
    split_stats = comments.groupBy(
        normalize_split_name(col("split")).alias("split")
    ).agg(
        count("*").alias("n_rows"),
        count_if(col(text_column).isNull()).alias("n_null_text"),
        count_if(label.isNull()).alias("n_null_labels"),
        count(out_of_range).alias("n_out_of_range"),
        sort_array(collect_set(out_of_range)).alias("unexpected_labels"),
    )
    is_official = coalesce(col("split").isin(*SPLITS), lit(False))
    report = fill_missing_splits(split_stats, "full").select(
        "split",
        is_official.alias("official"),
        "n_rows",
        "n_null_text",
        "n_null_labels",
        "n_out_of_range",
        coalesce("unexpected_labels", array()).alias("unexpected_labels"),
        (
            is_official
            & (col("n_rows") > 0)
            & (col("n_null_labels") + col("n_out_of_range") == 0)
        ).alias("valid"),
    )
    if strict:
        _raise_on_validation_errors(report)
    return report


def fill_missing_splits(counts: DataFrame, how: str = "left") -> DataFrame:
    """Add a zero-filled row for each official split missing from the per-split ``counts``."""
    official_splits = create_small_df(
        counts.sparkSession, [(name,) for name in SPLITS], "split STRING"
    )
    return official_splits.join(counts, "split", how).fillna(0)


def require_official_splits(splits: Sequence[str]) -> None:
    """Raise ``DataError`` unless every name is one of the three official splits."""
    unknown = [name for name in splits if name not in SPLITS]
    if unknown:
        raise DataError(
            f"Unknown splits {unknown}; the official ones are {list(SPLITS)}."
        )


def _raise_on_validation_errors(report: DataFrame) -> None:
    invalid_splits = report.filter(~col("valid"))
    errors = [
        f"{'' if row.official else 'unknown '}split {row.split!r} has {row.n_rows} rows, "
        f"{row.n_null_labels} null labels and unexpected labels {row.unexpected_labels}"
        for row in invalid_splits.orderBy(desc("official"), "split").take(
            _MAX_ERRORS_SHOWN
        )
    ]
    if len(errors) == _MAX_ERRORS_SHOWN and (
        n_omitted := invalid_splits.count() - _MAX_ERRORS_SHOWN
    ):
        errors.append(f"{n_omitted} more splits are faulty")
    if errors:
        raise DataError(f"The corpus is not valid: {'; '.join(errors)}.")
