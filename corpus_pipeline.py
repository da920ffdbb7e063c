"""Corpus pipeline: filter toxic and low-quality documents, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All
stages except the last preserve the input columns, regardless of their names. Null text is treated as an empty string,
and empty input produces empty output. Duplicate rows get the same result until near-duplicate removal keeps one of
them. Long texts are never truncated.

The stages reduce the Arrow batch size unless the session already configures it. This does not affect results, and
``run`` applies the setting in an isolated session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from hushmark.llm import queries
from hushmark.llm.decontamination import decontaminate
from hushmark.llm.pieces import encode_pieces
from hushmark.llm.simhash import drop_near_duplicates
from hushmark.runtime import create_isolated_session, new_scratch_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a classifier trained on the labels. Keep all rows if no label is toxic."""
    _limit_arrow_batch_size(spark)
    scored_df = queries.with_toxicity(
        _with_original_row(docs), queries.table(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("predicted") == 0).select("original.*")


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or unlike those labelled as good."""
    _limit_arrow_batch_size(spark)
    scored_df = queries.with_quality(
        _with_original_row(docs), queries.table(spark, sf_dir, "labels")
    )
    return scored_df.filter("kept").select("original.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (four-word shingles, Hamming distance <= 4), keeping the lowest id per cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and update ``n_chars``. Drop documents that consist mostly of such passages."""
    _limit_arrow_batch_size(spark)
    return decontaminate(
        docs, queries.table(spark, sf_dir, "benchmark"), length_col="n_chars"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``n_tokens``, ``token_ids`` and a round-trip flag."""
    _limit_arrow_batch_size(spark)
    return encode_pieces(docs, queries.get_tokenizer_path(queries.PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    session = create_isolated_session(spark)
    docs = queries.table(session, sf_dir, "documents", spread_by="doc_id")
    for name, stage in STAGES:
        output_path = new_scratch_path(session, name)
        stage(session, docs, sf_dir).write.parquet(output_path)
        docs = session.read.parquet(output_path)
    return spark.read.parquet(output_path)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Tasks hold several off-heap copies of a batch, each up to 64 MB by default."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Copy the input row into an ``original`` struct so that operators cannot overwrite the caller's columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
