"""Queries that load, validate and profile labelled comments and delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from hushmark.operators import corpus, deliveries, profiling
from hushmark.operators.frames import alias_columns
from hushmark.plans import preparation
from hushmark.queries.dataset import Dataset
from hushmark.sources import split_csv


def canonical_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three official splits with non-null text and a binary label, quarantining invalid rows."""
    data = Dataset(spark, folder)
    valid_df = preparation.load_validated_corpus(
        data.table("labelled_comments"), data.scratch("unusable")
    )
    return valid_df.select("comment_id", "split", "text", "label_id", "label")


def validate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each split is official, is non-empty and has only valid labels."""
    return corpus.validate_corpus(Dataset(spark, folder).table("labelled_comments"))


def export_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Export each split to CSV and read it back in a lossless round trip."""
    data = Dataset(spark, folder)
    return preparation.export_splits(
        data.table("labelled_comments"), data.scratch("splits")
    )


def profile_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profiling reports and return the row count and class balance per split."""
    data = Dataset(spark, folder)
    return preparation.profile_corpus(data.comments, data.scratch("profile"))


def preview_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three comments of each split."""
    return profiling.preview_splits(
        corpus.canonical_corpus(Dataset(spark, folder).table("labelled_comments"))
    )


def length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute length statistics, in characters and tokens, for clean and toxic training comments."""
    return profiling.length_stats(Dataset(spark, folder).corpus("train"))


def top_ngrams_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent n-grams per class in the raw training text."""
    return profiling.top_ngrams_by_class(Dataset(spark, folder).corpus("train"))


def read_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed records of every delivered file that can be parsed."""
    return deliveries.explode_file_records(_inspect_split_files(spark, folder)).select(
        "file_id", "record_no", "free_text", "label_id"
    )


def validate_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each delivered file."""
    return _inspect_split_files(spark, folder).select(
        "file_id", "split", "status", "n_records", "n_bad_labels"
    )


def ingest_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all valid delivered files and return the stored canonical corpus."""
    data = Dataset(spark, folder)
    ingested_df = preparation.ingest_split_files(
        data.table("split_files", spread_by="file_id"), data.scratch("ingest")
    )
    return ingested_df.select(
        "file_id",
        "record_no",
        "delivery_id",
        "split",
        "free_text",
        "label_id",
        "text",
        "label",
    )


def load_split_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write each delivery to a corpus folder and report its load status. One invalid file fails the whole folder."""
    data = Dataset(spark, folder)
    root = data.scratch("deliveries")
    status_df, records_df = split_csv.load_folders(
        split_csv.write_delivery_folders(data.table("split_files"), root), root
    )
    agg_exprs = {
        "n_records": count("*"),
        "n_toxic": F.sum("label"),
        "n_chars": F.sum(length("text")),
    }
    summary_df = status_df.join(
        records_df.groupBy("folder", "split").agg(*alias_columns(agg_exprs)),
        ["folder", "split"],
        "left",
    ).fillna(0)
    return summary_df.select(
        col("folder").cast("long").alias("delivery_id"),
        "split",
        "status",
        "loaded",
        *agg_exprs,
    )


def load_large_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write one CSV file per split and read the files back in parallel, numbering records in file order."""
    data = Dataset(spark, folder)
    corpus_folder = data.scratch("corpus")
    split_csv.write_split_files(
        corpus.canonical_corpus(data.table("labelled_comments")), corpus_folder
    )
    corpus_df = split_csv.read_splits(spark, corpus_folder)
    return corpus_df.select(
        "split", "record_no", "comment_id", "text", "label_id", "label"
    )


def file_balance_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the toxic ratio of each valid delivered file is within the expected range."""
    balance_df = profiling.file_balance(
        deliveries.accepted_files(_inspect_split_files(spark, folder))
    )
    return balance_df.select(
        "file_id",
        "delivery_id",
        "split",
        "n_clean",
        "n_toxic",
        "toxic_ratio",
        "balanced",
    )


def _inspect_split_files(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.inspect_files(
        Dataset(spark, folder).table("split_files", spread_by="file_id")
    )
