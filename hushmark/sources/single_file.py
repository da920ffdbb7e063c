"""Write ordered lines to a single file of any size."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hushmark.errors import ArtifactError
from hushmark.operators.frames import create_small_df
from hushmark.sources import files

_COPY_BUFFER_BYTES = 2**22


def write_lines(lines_df: DataFrame, path: str, header: str) -> None:
    """Atomically create a file containing ``header`` followed by the single column of ``lines_df``, in order.

    Spark first writes part files. On a mounted file system, tasks then copy them to their byte offsets in parallel.
    Other stores only support sequential writes, so the parts are streamed one at a time through a small buffer.
    """
    spark = lines_df.sparkSession
    if files.exists(spark, path):
        raise ArtifactError(f"{path} already exists.")
    folder, _, name = path.rpartition("/")
    staging_folder = f"{folder}/.{name}.{uuid.uuid4().hex}"
    lines_df.write.text(staging_folder, compression="none", lineSep="\n")

    fs, temp_path = files.get_fs_and_path(spark, f"{staging_folder}/draft")
    parts = fs.listStatus(temp_path.getParent())
    parts = sorted(
        (part for part in parts if _part_file_sort_key(part).startswith("part-")),
        key=_part_file_sort_key,
    )
    stream = fs.create(temp_path, False)
    header_bytes = f"{header}\n".encode()
    is_mounted = temp_path.toUri().getScheme() == "file"
    try:
        stream.write(bytearray(header_bytes))
        for part in [] if is_mounted else parts:
            _copy_stream(spark, fs.open(part.getPath()), stream)
    finally:
        stream.close()
    if is_mounted:
        _write_parts_at_offset(
            spark, parts, temp_path.toUri().getPath(), len(header_bytes)
        )
    files.move(spark, f"{staging_folder}/draft", path)
    fs.delete(temp_path.getParent(), True)


def _part_file_sort_key(status: JavaObject) -> str:
    """Return the file name with its partition ID zero-padded so that part files sort numerically."""
    prefix, _, suffix = status.getPath().getName().partition("-")
    partition_id, _, suffix = suffix.partition("-")
    return f"{prefix}-{partition_id:0>12}-{suffix}"


def _copy_stream(spark: SparkSession, source: JavaObject, target: JavaObject) -> None:
    try:
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            source, target, _COPY_BUFFER_BYTES
        )
    finally:
        source.close()


def _write_parts_at_offset(
    spark: SparkSession, parts: list[JavaObject], target: str, start_offset: int
) -> None:
    """Copy part files into ``target`` in parallel. Each has a fixed offset, so task retries are idempotent."""

    def copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(*batch.to_pydict().values()):
                with open(path, "rb") as source_file, open(
                    target, "r+b"
                ) as target_file:
                    target_file.seek(offset)
                    shutil.copyfileobj(source_file, target_file, _COPY_BUFFER_BYTES)
            yield batch

    paths = [part.getPath().toUri().getPath() for part in parts]
    sizes = [part.getLen() for part in parts]
    parts_df = create_small_df(
        spark,
        zip(paths, accumulate(sizes, initial=start_offset)),
        "path STRING, offset BIGINT",
    )
    parts_df.mapInArrow(copy_parts, parts_df.schema).count()
