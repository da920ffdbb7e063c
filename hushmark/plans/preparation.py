"""Data preparation jobs that export, ingest and profile labelled comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from hushmark.errors import DataError, GateError
from hushmark.operators import deliveries, profiling
from hushmark.operators.corpus import (
    SPLITS,
    canonical_corpus,
    unusable_comments,
    validate_corpus,
)
from hushmark.runtime import materialize
from hushmark.sources import split_csv
from hushmark.sources.files import write_json
from hushmark.sources.tables import Table

EXPORT_REPORT = "export.json"
EXPORT_SIZES = "_rows_per_split"


def export_splits(comments: DataFrame, folder: str) -> DataFrame:
    """Export all comments to CSV by split, and return them as read back from the export.

    The ``_rows_per_split`` table lists every split's row count and columns; ``export.json`` covers the official splits.
    """
    spark = comments.sparkSession
    split_csv.write_splits(comments, folder)
    exported = split_csv.read_exported_splits(spark, folder)
    agg_exprs = count("*").alias("rows"), lit(list(split_csv.EXPORTED_COLUMNS)).alias(
        "columns"
    )
    sizes = Table(spark, f"{folder}/{EXPORT_SIZES}").replace(
        exported.groupBy("split").agg(*agg_exprs)
    )
    official_sizes = sorted(sizes.filter(col("split").isin(*SPLITS)).collect())
    report = {
        split: {"rows": n_rows, "columns": columns}
        for split, n_rows, columns in official_sizes
    }
    write_json(spark, f"{folder}/{EXPORT_REPORT}", report)
    return exported


def ingest_split_files(
    files: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Write records from valid files to ``corpus``, partitioned by split, and list rejected files in ``refused``.

    With ``strict``, an invalid file raises ``DataError`` and leaves the corpus unchanged. Returns the stored corpus.
    """
    spark = files.sparkSession
    inspected = materialize(deliveries.inspect_files(files))
    rejected = Table(spark, f"{folder}/refused").replace(
        deliveries.refused_files(inspected)
    )
    if strict and (invalid_file := rejected.orderBy("file_id").first()):
        raise DataError(
            f"File {invalid_file.file_id} (split {invalid_file.split!r}) is faulty: {invalid_file.reason}."
        )
    corpus = Table(spark, f"{folder}/corpus", partition_by=["split"])
    return corpus.replace(
        deliveries.canonical_records(deliveries.accepted_files(inspected))
    )


def profile_corpus(
    comments: DataFrame,
    folder: str,
    bounds: tuple[float, float] = profiling.BALANCE_BAND,
    strict: bool = False,
) -> DataFrame:
    """Write the validation, preview, length, n-gram and balance reports, and return the class balance per split.

    With ``strict``, a split whose toxic ratio is outside ``bounds`` raises ``GateError``. The reports are written
    first so that the failure can be diagnosed.
    """
    spark = comments.sparkSession
    corpus = canonical_corpus(comments)
    train = canonical_corpus(comments, ["train"])
    write_json(
        spark,
        f"{folder}/columns.json",
        {"raw": dict(comments.dtypes), "canonical": dict(corpus.dtypes)},
    )
    reports = {
        "validation": validate_corpus(comments),
        "preview": profiling.preview_splits(corpus),
        "length_stats": profiling.length_stats(train),
        "top_ngrams": profiling.top_ngrams_by_class(train),
    }
    for name, report in reports.items():
        Table(spark, f"{folder}/{name}").replace(report)
    balance = Table(spark, f"{folder}/balance").replace(
        profiling.class_balance(corpus, bounds)
    )
    if strict and (
        imbalanced := {
            row.split: row.toxic_ratio for row in balance.collect() if not row.balanced
        }
    ):
        raise GateError(
            f"Toxic shares outside {bounds[0]} to {bounds[1]}: {imbalanced}."
        )
    return balance


def load_validated_corpus(
    comments: DataFrame,
    folder: str,
    splits: Sequence[str] = SPLITS,
    required: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return the canonical ``splits`` and quarantine invalid rows in ``folder``.

    Raises ``DataError`` if a ``required`` split is empty.
    """
    corpus = canonical_corpus(comments, splits, strict=strict)
    Table(comments.sparkSession, folder).replace(unusable_comments(comments, splits))
    if required:
        present_splits = {
            row.split for row in corpus.select("split").distinct().collect()
        }
        if empty_splits := [split for split in required if split not in present_splits]:
            raise DataError(f"No usable comments in the splits {empty_splits}.")
    return corpus
