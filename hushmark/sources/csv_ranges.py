"""Parallel reader for CSV files of any size with multiline quoted fields.

Spark reads a multiline CSV in one task because a byte range may start inside quotes. This reader works in three steps:

1. Validate quoting and count the records ending in each range, for both start states: outside and inside quotes.
2. Use the running quote parity across a file's ranges to resolve each range's start state and first record number.
3. Assemble each range's lines into numbered records. Only fragments of records that span a boundary are shuffled.

Malformed quoting is detected in step 2, so an unterminated record of unbounded size is never assembled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    get,
    is_valid_utf8,
    lit,
    pmod,
    sort_array,
    struct,
    unix_millis,
    when,
)

from hushmark.errors import DataError
from hushmark.functions import csv_text
from hushmark.operators.frames import prefetch_batches
from hushmark.runtime import changed_settings, parallelism
from hushmark.sources import files
from hushmark.sources.scratch import ScratchStore

# A range is keyed by its file's path, size and modification time, and by its start offset.
_RANGE = ["path", "size", "changed_at", "start"]
# In each array, index 0 applies if the range starts outside quotes and index 1 if it starts inside.
_SURVEY = """path STRING, size BIGINT, changed_at BIGINT, start BIGINT, n_lines BIGINT, n_bytes BIGINT, n_quotes BIGINT,
    is_sound ARRAY<BOOLEAN>, n_records ARRAY<BIGINT>, tail BINARY"""
_PARTS = "file STRING, record_no BIGINT, start BIGINT, line_no BIGINT, is_whole BOOLEAN, text BINARY"


class CsvFiles(NamedTuple):
    """``listing`` holds each ``file`` (a relative path) and an ``is_sound`` flag: valid UTF-8 with no unclosed or
    misplaced quotes. ``records`` holds the ``fields`` and zero-based ``record_no`` of each record in valid files.
    """

    listing: DataFrame
    records: DataFrame


class _RangeStartState(NamedTuple):
    """Initial parser state of a range. ``open_line`` is the index of its unterminated line at EOF, or -1 if none."""

    is_sound: bool
    parity: int
    record_no: int
    open_line: int


def read_csv_files(
    spark: SparkSession, folder: str, names: Sequence[str], recursive: bool = False
) -> CsvFiles:
    """Read the files of these ``names`` in ``folder``, in ranges of up to ``spark.sql.files.maxPartitionBytes``.

    Records end in LF or CRLF. A byte-order mark, and empty lines outside quotes, are skipped. A task holds a
    bounded share of the lines at a time, so only the longest record has to fit in memory. The records are stored in the
    shared folder, and later changes to the files do not affect them.
    """
    root = files.get_fs_and_path(spark, folder)[1].toUri().getPath()
    scratch = ScratchStore(spark, "csv")

    def to_relative_path(path: str) -> str:
        return unquote(urlsplit(path).path).removeprefix(root).removeprefix("/")

    # Both passes must get the same ranges, even if executors are added or removed in between.
    conf_keys = (
        "spark.sql.files.minPartitionNum",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    with changed_settings(spark, dict.fromkeys(conf_keys, str(parallelism(spark)))):
        reader = spark.read.options(
            pathGlobFilter=f"{{{','.join(names)}}}", recursiveFileLookup=recursive
        )
        raw_df = reader.text(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder), lineSep="\n")
        metadata_fields = (
            "file_path",
            "file_size",
            "file_modification_time",
            "file_block_start",
        )
        path, size, mtime, start = (
            col(f"_metadata.{name}") for name in metadata_fields
        )
        line_cols = col("value").cast("binary"), is_valid_utf8("value")
        lines_df = raw_df.select(
            path, size, unix_millis(mtime), start, *line_cols
        ).toDF(*_RANGE, "line", "is_text")

        # Safe to collect: one row per range is less than the driver already holds to schedule the scan.
        state_rows = _scan(lines_df.mapInArrow(_survey, _SURVEY)).collect()
        states_bc = spark.sparkContext.broadcast(
            {row[: len(_RANGE)]: row[len(_RANGE) :] for row in state_rows}
        )

        def assemble_fragments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, chunks in _iter_ranges(prefetch_batches(batches)):
                if key not in states_bc.value:
                    raise DataError(f"{key[0]} changed while it was being read.")
                if (state := _RangeStartState(*states_bc.value[key])).is_sound:
                    yield from _iter_record_fragments(
                        chunks, state, to_relative_path(key[0]), key[-1]
                    )

        parts_df = lines_df.mapInArrow(assemble_fragments, _PARTS)
        fields = when(
            col("is_whole"), csv_text.fields(col("text").cast("string"))
        ).alias("fields")
        part = when(
            ~col("is_whole"),
            struct("start", "line_no", col("text").cast("string").alias("text")),
        )
        staged_df = scratch.write(
            parts_df.select("file", "record_no", fields, part.alias("part"))
        )

    grouped_parts = staged_df.filter(col("part").isNotNull()).groupBy(
        "file", "record_no"
    )
    merged_df = grouped_parts.agg(
        csv_text.fields(array_join(sort_array(collect_list("part"))["text"], "\n"))
    )
    invalid = {to_relative_path(row.path) for row in state_rows if not row.is_sound}
    # Spark lists empty files but creates no ranges for them.
    paths = list(map(to_relative_path, files.list_input_files(raw_df)))
    listing = {
        "file": pa.array(paths, pa.string()),
        "is_sound": pa.array([f not in invalid for f in paths], "bool"),
    }
    records_df = (
        staged_df.filter(col("fields").isNotNull()).drop("part").union(merged_df)
    )
    return CsvFiles(spark.createDataFrame(pa.table(listing)), records_df)


def _scan(surveys: DataFrame) -> DataFrame:
    """Return the key and ``_RangeStartState`` fields of each range, computed from the per-range statistics."""
    by_file = Window.partitionBy("path")
    preceding = by_file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges_df = surveys.withColumn(
        "parity", coalesce(F.sum("n_quotes").over(preceding) % 2, lit(0)).cast("int")
    )
    is_valid = bool_and(get("is_sound", "parity")).over(by_file) & (
        F.sum("n_quotes").over(by_file) % 2 == 0
    )
    record_no = coalesce(F.sum(get("n_records", "parity")).over(preceding), lit(0))
    # n_bytes assumes a line feed after every line and excludes the three-byte BOM, hence the modulo 3.
    is_unterminated = pmod(F.sum("n_bytes").over(by_file) - col("size"), lit(3)) == 1
    is_unterminated &= col("start") == F.max("start").over(by_file)
    # A carriage return without a line feed is field data, which is invalid after a closing quote.
    ranges_df = ranges_df.withColumn(
        "is_cut", is_unterminated & (col("tail") == b'"\r')
    )
    is_valid &= ~bool_or("is_cut").over(by_file)
    open_line = when(is_unterminated, col("n_lines") - 1).otherwise(-1)
    return ranges_df.select(*_RANGE, is_valid, "parity", record_no, open_line).toDF(
        *_RANGE, *_RangeStartState._fields
    )


class _LineChunk:
    """Consecutive lines from one range, with line feeds stripped, and the byte offsets of their quotes."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.lines = batch["line"].cast(pa.large_binary())
        self.is_text = pc.all(batch["is_text"]).as_py()
        self.ends = np.cumsum(pc.binary_length(self.lines).to_numpy() + 1)
        self.data = np.frombuffer(
            b"\n%b\n\n" % self.joined(np.array([0, len(batch)]))[0].as_py(), np.uint8
        )
        self.quotes = np.flatnonzero(self.data == ord('"'))

    def __len__(self) -> int:
        return len(self.lines)

    def joined(self, offsets: np.ndarray) -> pa.Array:
        """Concatenate the lines between each pair of consecutive ``offsets``, separated by line feeds."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self.lines),
            pa.scalar(b"\n", self.lines.type),
        )

    def is_sound(self, parity: int) -> bool:
        """Return whether the chunk is valid UTF-8 and its unescaped quotes alternately open and close a field."""
        prev_bytes = self.data[self.quotes[parity::2] - 1]
        next_pos = self.quotes[1 - parity :: 2] + 1
        next_pos += (self.data[next_pos] == ord("\r")) & (
            self.data[next_pos + 1] == ord("\n")
        )
        return self.is_text and bool(
            np.isin(
                np.concatenate([prev_bytes, self.data[next_pos]]), list(b',"\n')
            ).all()
        )

    def ends_outside(self, parity: int) -> np.ndarray:
        """Return a boolean mask of the lines that end outside quotes."""
        return np.searchsorted(self.quotes, self.ends) % 2 == parity

    def is_blank(self) -> np.ndarray:
        """Return a boolean mask of the lines that contain only a line terminator."""
        return pc.is_in(self.lines, pa.array([b"", b"\r"], self.lines.type)).to_numpy(
            zero_copy_only=False
        )


def _iter_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[_LineChunk]]]:
    """Group a task's batches by range, yielding each range key with an iterator over its line chunks."""

    def iter_chunks() -> Iterator[tuple[tuple, _LineChunk]]:
        for batch in batches:
            changes = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("path", "start")
                )
            )
            for start, stop in pairwise(
                [
                    0,
                    *np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1,
                    len(batch),
                ]
            ):
                yield tuple(batch[name][start].as_py() for name in _RANGE), _LineChunk(
                    batch[start:stop]
                )

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    range_stats = []
    for key, chunks in _iter_ranges(batches):
        n_lines = 0
        n_bytes = 0
        n_quotes = 0
        is_valid = [True, True]
        n_records = [0, 0]
        for chunk in chunks:
            for start_parity in (0, 1):
                parity = (start_parity + n_quotes) % 2
                is_valid[start_parity] &= chunk.is_sound(parity)
                n_records[start_parity] += np.count_nonzero(
                    chunk.ends_outside(parity) & ~chunk.is_blank()
                )
            n_lines = n_lines + len(chunk)
            n_bytes = n_bytes + chunk.ends[-1]
            n_quotes = n_quotes + len(chunk.quotes)
        range_stats.append(
            (
                *key,
                n_lines,
                n_bytes,
                n_quotes,
                is_valid,
                n_records,
                chunk.data[-4:-2].tobytes(),
            )
        )
    if range_stats:
        column_names = [
            *_RANGE,
            "n_lines",
            "n_bytes",
            "n_quotes",
            "is_sound",
            "n_records",
            "tail",
        ]
        yield pa.record_batch(list(zip(*range_stats)), column_names)


def _iter_record_fragments(
    chunks: Iterable[_LineChunk], state: _RangeStartState, file: str, start: int
) -> Iterator[pa.RecordBatch]:
    """Yield a range's records in batches. Fragments of records that span chunks have ``is_whole`` set to false."""
    parity, record_no, line_no = state.parity, state.record_no, 0
    for chunk in chunks:
        ends_outside_quotes = chunk.ends_outside(parity)
        end_indices = np.flatnonzero(np.append(ends_outside_quotes[:-1], True))
        texts, is_closed = (
            chunk.joined(np.append(0, end_indices + 1)),
            ends_outside_quotes[end_indices],
        )
        has_line_break = is_closed & (line_no + end_indices != state.open_line)
        ends_in_crlf = has_line_break & (
            chunk.data[chunk.ends[end_indices] - 1] == ord("\r")
        )
        texts = pc.if_else(ends_in_crlf, pc.binary_slice(texts, 0, -1), texts)
        keep_mask = ~is_closed | (pc.binary_length(texts).to_numpy() > 0)
        is_complete = is_closed & (np.arange(len(end_indices)) >= parity)

        record_nos = record_no + np.cumsum(keep_mask) - 1
        paths, start_offsets, line_nos = (
            pa.repeat(value, len(texts)) for value in (file, start, line_no)
        )
        columns = {
            "file": paths,
            "record_no": record_nos,
            "start": start_offsets,
            "line_no": line_nos,
        }
        yield pa.record_batch(
            {**columns, "is_whole": is_complete, "text": texts.cast(pa.binary())}
        ).filter(keep_mask)
        record_no += np.count_nonzero(keep_mask & is_closed)
        parity, line_no = int(not is_closed[-1]), line_no + len(chunk)
