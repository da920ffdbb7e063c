"""Partition sizing for stages that explode text into one row per token.

These stages need about 50 times as much memory as their input text. Spark sizes partitions by input bytes, so by
default each task receives more text as the input grows, until it spills.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hushmark.operators.frames import temp_column_name
from hushmark.runtime import PARTITIONS_SETTING, create_isolated_session, parallelism
from hushmark.sources import files

TASK_TEXT_SETTING = "spark.hushmark.taskTextBytes"
TASK_TEXT_BYTES = 2 * 2**20
_MAX_TASKS = 2**17
_MAX_FILES_ASKED = 256


def target_bytes_per_task(spark: SparkSession) -> int:
    """Return the target amount of text per task, in bytes."""
    return int(spark.conf.get(TASK_TEXT_SETTING, str(TASK_TEXT_BYTES)))


def estimate_num_partitions(spark: SparkSession, n_bytes: int) -> int | None:
    """Estimate the partition count for about ``target_bytes_per_task`` each, rounded up to full task waves.

    Return None if the session's existing parallelism is sufficient.
    """
    n_tasks = math.ceil(n_bytes / target_bytes_per_task(spark))
    cores = spark.sparkContext.defaultParallelism
    if n_tasks <= min(cores, parallelism(spark)):
        return None
    return min(math.ceil(n_tasks / cores) * cores, max(_MAX_TASKS, parallelism(spark)))


def partition_for_scoring(rows: DataFrame) -> DataFrame:
    """Return the same rows with their existing shuffle, e.g. from ``drop_exact_duplicates``, sized for scoring.

    This avoids a second shuffle during scoring. An aggregation's shuffle can only be sized through session config, so
    large inputs move to an isolated session. Repartitioning first would send all duplicates of a row to one task.
    """
    n_bytes = estimate_input_bytes(rows)
    if estimate_num_partitions(rows.sparkSession, n_bytes) is None:
        return rows
    session = create_isolated_session(rows.sparkSession)
    # These tasks also run the final aggregation, so give them less text to score.
    session.conf.set(TASK_TEXT_SETTING, math.ceil(target_bytes_per_task(session) / 2))
    session.conf.set(PARTITIONS_SETTING, estimate_num_partitions(session, n_bytes))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    view_name = temp_column_name()
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total input file size, estimated from a sample if there are many files. Triggers no Spark job."""
    paths = sorted(rows.inputFiles())
    sampled_paths = paths[:: 1 + len(paths) // _MAX_FILES_ASKED]
    sizes = (
        files.get_storage_usage(rows.sparkSession, unquote(path)).n_bytes
        for path in sampled_paths
    )
    return sum(sizes) * len(paths) // max(len(sampled_paths), 1)
