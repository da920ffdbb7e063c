"""Schemas and reader for the moderation service's input tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hushmark.errors import DataError
from hushmark.sources import files
from hushmark.sources.tables import Table

MESSAGES_SCHEMA = "message_id BIGINT, session_id BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, text STRING"
COMMENTS_SCHEMA = "comment_id BIGINT, split STRING, free_text STRING, label_id INT"
SPLIT_FILES_SCHEMA = "file_id BIGINT, delivery_id BIGINT, split STRING, written_at TIMESTAMP, csv_text STRING"
SCORES_SCHEMA = "comment_id BIGINT, scorer STRING, score DOUBLE"

_SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20


def read_input(
    spark: SparkSession, path: str, repartition_key: str | None = None
) -> DataFrame:
    """Read a Parquet dataset or a table written by one of the jobs.

    Spark may read a few small files in a single task, and processing text costs far more than reading it. If
    ``repartition_key`` names a unique column, such inputs are repartitioned across all cores. Large inputs are not.
    """
    table = Table(spark, path)
    try:
        df = table.read() if table.exists() else spark.read.parquet(path)
    except AnalysisException as error:
        raise DataError(f"Cannot read {path}: {error.getMessage()}") from error
    if repartition_key not in df.columns:
        return df
    n_cores = spark.sparkContext.defaultParallelism
    usage = files.get_storage_usage(spark, path)
    is_small = (
        usage.n_files < n_cores
        and 0 < usage.n_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(n_cores, repartition_key) if is_small else df
