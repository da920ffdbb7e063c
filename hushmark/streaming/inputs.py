"""File stream sources with an explicit schema. The jobs also accept any other streaming DataFrame, e.g. from Kafka."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from hushmark.runtime import (
    PARTITIONS_SETTING,
    create_isolated_session,
    parallelism,
    new_scratch_path,
)
from hushmark.sources import files

_REPLAY_FILE_BYTES = 8 * 2**20
_MIN_REPLAY_BATCHES = 3

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session that inherits the current settings and defaults to the RocksDB state store."""
    return create_isolated_session(
        spark, {**_ROCKSDB_STATE_SETTINGS, PARTITIONS_SETTING: str(parallelism(spark))}
    )


def watch_folder(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``folder``."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_table(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Stream a Parquet table in batches of about ``batch_bytes`` (at least three batches) to backfill a live view.

    Batches consist of whole files, so a table with too few files is first repartitioned into a scratch copy.
    """
    df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    n_bytes = files.get_storage_usage(spark, path).n_bytes
    n_batches = max(_MIN_REPLAY_BATCHES, math.ceil(n_bytes / batch_bytes))
    if n_files < n_batches:
        n_files = n_batches * (1 + n_bytes // (n_batches * _REPLAY_FILE_BYTES))
        path = new_scratch_path(spark, "replay")
        df.repartition(n_files).write.parquet(path)
    return watch_folder(spark, path, schema, math.ceil(n_files / n_batches))
