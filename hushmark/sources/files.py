"""Helpers for folders and small JSON files, built on the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hushmark.errors import ArtifactError


class StorageUsage(NamedTuple):
    """File count and total size of a file or directory tree."""

    n_files: int
    n_bytes: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_storage_usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the file count and total bytes at ``path``, or zeros if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return StorageUsage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return get_fs_and_path(spark, path)[1].toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def list_input_files(rows: DataFrame) -> list[str]:
    """Return ``rows.inputFiles()``, fetching all paths in one JVM call instead of one call per file."""
    joined_paths = rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", rows._jdf.inputFiles()
    )
    return joined_paths.split("\n") if joined_paths else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. ``target`` must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise ArtifactError(f"Cannot move {source} to {target}.")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write UTF-8 JSON atomically so that readers never see a partially written document."""
    payload = json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False) + "\n"
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target = get_fs_and_path(spark, path)
    temp_path = hadoop.Path(
        target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(payload.encode()))
    finally:
        stream.close()
    # A plain rename overwrites the target on POSIX file systems, but HDFS requires the OVERWRITE option.
    if not fs.rename(temp_path, target):
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(target.toUri(), fs.getConf()).rename(
            temp_path, target, rename_options
        )


def read_json(spark: SparkSession, path: str, what: str) -> dict:
    """Read a JSON document. ``what`` names the artifact in the error raised if it is missing or corrupt."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise ArtifactError(
            f"No {what} found at {path}: it was never stored, or storing it did not finish."
        )
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError as error:
        raise ArtifactError(
            f"The {what} at {path} is damaged and cannot be read."
        ) from error
    finally:
        stream.close()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Bypass local checksum files, which would make Hadoop reject manually edited documents.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)
