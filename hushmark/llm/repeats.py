"""Substring deduplication with a suffix array (Lee et al., ACL 2022), built by distributed prefix doubling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    substring,
    transform,
    try_validate_utf8,
    unhex,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from hushmark.llm.anchors import RUN_BITS, fold_copies, find_candidate_runs, encode_run
from hushmark.llm.batches import sanitize_text
from hushmark.llm.packed_rows import (
    hash_rows,
    factorize_rows,
    pack_rows,
    packed_schema,
    map_buckets,
    to_buckets,
)
from hushmark.llm.prefix_doubling import MIN_PREFIX_BYTES, rank_suffixes
from hushmark.operators.frames import (
    column,
    join_derived,
    alias_columns,
    prefetch_batches,
    temp_column_name,
)
from hushmark.sources.scratch import ScratchStore

MIN_BYTES = 50


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    narrow: bool = True,
    task_rows: int = 2**20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches never cross document boundaries and are computed on the original input, so the first document containing a
    passage keeps all its occurrences. Adds ``n_bytes``; ``spans``, the maximal removed byte ranges (end-exclusive);
    ``n_removed``; ``kept``, the remaining bytes; and ``clean_text``, the same with partial UTF-8 characters dropped.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Very long texts are read in
    slices, and their suffixes are sorted across multiple tasks.

    Sorting shuffles about 20 bytes per suffix per round. To reduce this cost, ``narrow`` first prunes provably unique
    suffixes and collapses identical texts (by SHA-256) and chunks into their first occurrence. ``task_rows`` is the
    approximate number of suffixes per task. Neither setting affects the result.
    """
    if min_bytes < MIN_PREFIX_BYTES:
        raise ValueError(
            f"min_bytes must be at least {MIN_PREFIX_BYTES}, got {min_bytes}."
        )
    key_exprs = {"id": column(id_col)}
    content = sanitize_text(text_col).cast("binary")
    texts = docs.select(*alias_columns(key_exprs), content.alias("content")).filter(
        col("id").isNotNull()
    )
    if not texts.groupBy("id").count().filter("count > 1").isEmpty():
        key_exprs["variant"] = xxhash64(content)
        texts = texts.withColumn("variant", xxhash64("content"))

    keys = list(key_exprs)
    spans = _merge_runs_into_spans(
        _find_repeated_runs(texts, keys, min_bytes, narrow, task_rows),
        keys,
        min_bytes,
        task_rows,
    )
    return _remove_spans(docs, key_exprs, content, spans)


def _remove_spans(
    docs: DataFrame, key_exprs: Mapping[str, Column], content: Column, spans: DataFrame
) -> DataFrame:
    """Join ``spans`` to the documents on ``key_exprs`` and remove those byte ranges from ``content``.

    The content is derived after the join, so each text is shuffled only once and unused columns can be pruned.
    """
    temp_names = {name: temp_column_name() for name in (*key_exprs, "content", "spans")}
    join_keys = {temp_names[name]: expr for name, expr in key_exprs.items()}
    joined = join_derived(
        docs.withColumns(join_keys),
        spans.withColumnsRenamed(temp_names),
        list(join_keys),
        "left",
    )
    joined = joined.withColumns(
        {
            temp_names["content"]: content,
            temp_names["spans"]: coalesce(temp_names["spans"], array()),
        }
    )
    added_columns = _build_output_columns(
        col(temp_names["content"]), col(temp_names["spans"])
    )
    columns = {name: column(name) for name in docs.columns} | added_columns
    return joined.select(*columns.values()).toDF(*columns)


def _find_repeated_runs(
    texts: DataFrame, keys: Sequence[str], length: int, narrow: bool, task_rows: int
) -> DataFrame:
    """Return ``keys`` and ``run`` for the windows that also occur in a text with a smaller id."""
    scratch = ScratchStore(texts.sparkSession, "repeats")
    distinct_texts = texts.distinct() if "variant" in keys else texts

    def find_duplicate_windows(passages: DataFrame) -> DataFrame:
        repeated = rank_suffixes(passages, keys, length, scratch, task_rows).filter(
            col("first_holder") < col("id")
        )
        return repeated.select(*keys, encode_run(col("at"), lit(1)).alias("run"))

    if not narrow:
        return find_duplicate_windows(distinct_texts.withColumn("start", lit(0)))
    duplicates = _find_exact_duplicates(texts, keys, length, scratch)
    candidate_runs = scratch.write(
        find_candidate_runs(distinct_texts, keys, length, task_rows)
    )
    candidate_spans = scratch.write(
        join_derived(
            _merge_runs_into_spans(candidate_runs, keys, length, task_rows),
            duplicates,
            keys,
            "left_anti",
        )
    )
    exploded = join_derived(distinct_texts, candidate_spans, keys).select(
        "*", inline("spans")
    )
    passages = scratch.write(
        exploded.select(
            *keys, "start", _slice_content(*map(col, ("content", "start", "end")))
        )
    )
    chunks = scratch.write(fold_copies(passages, keys, length, task_rows))
    scratch.release(candidate_runs, candidate_spans, passages)

    is_duplicate = col("content").isNull()
    run = encode_run(col("start"), col("n_windows"))
    duplicate_runs = (
        chunks.filter(is_duplicate)
        .select(*keys, run)
        .union(_full_text_runs(duplicates, keys))
    )
    return find_duplicate_windows(chunks.filter(~is_duplicate)).union(duplicate_runs)


def _find_exact_duplicates(
    texts: DataFrame, keys: Sequence[str], length: int, scratch: ScratchStore
) -> DataFrame:
    """Return ``keys`` and ``n_windows`` for texts identical to one with a smaller id. Only digests are shuffled.

    Every window in such a text is a duplicate and none is a first occurrence, so the text can skip chunking.
    """
    n_windows = F.length("content") - length + 1
    digest = unhex(sha2("content", 256))
    digests = scratch.write(
        texts.select(*keys, n_windows.alias("n_windows"), digest.alias("digest"))
    )
    eligible = digests.filter(col("n_windows") > 0)
    groups = eligible.groupBy("digest").agg(
        F.min("id").alias("first_holder"), count("*").alias("n_holders")
    )
    # Materialize this side so Spark can split a skewed join when a text has many duplicates.
    duplicate_groups = scratch.write(
        groups.filter(col("n_holders") > 1).drop("n_holders")
    )
    duplicate_rows = join_derived(eligible, duplicate_groups, ["digest"]).filter(
        col("first_holder") < col("id")
    )
    duplicates = scratch.write(duplicate_rows.select(*keys, "n_windows"))
    scratch.release(digests, duplicate_groups)
    return duplicates


def _full_text_runs(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and ``run`` rows covering all ``n_windows`` of each text."""
    n_windows = col("n_windows")
    max_run = lit(2**RUN_BITS - 1)
    starts = texts.withColumn(
        "start", explode(sequence(lit(0), n_windows - 1, max_run))
    )
    return starts.select(
        *keys,
        encode_run(col("start"), least(n_windows - col("start"), max_run)).alias("run"),
    )


def _merge_runs_into_spans(
    runs: DataFrame, keys: Sequence[str], length: int, task_rows: int
) -> DataFrame:
    """Merge each text's materialized runs into non-overlapping byte ``spans``."""
    n_buckets = 1 + runs.count() // task_rows

    def bucket_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_rows(batch, to_buckets(hash_rows(batch.select(keys)), n_buckets))
            for batch in prefetch_batches(batches)
        )

    def merge_bucket(_: int, rows: pa.RecordBatch) -> pa.RecordBatch:
        text_indices = factorize_rows(rows.select(keys))
        encoded_runs = rows["run"].to_numpy()
        starts = (text_indices << 32) + (encoded_runs >> RUN_BITS)
        starts, ends = np.sort(starts), np.sort(
            starts + encoded_runs % 2**RUN_BITS + length - 1
        )
        is_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, is_gap)]
        ends = ends[np.append(is_gap, True)]
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        distinct_keys = rows.select(keys).filter(
            np.diff(np.maximum.accumulate(text_indices), prepend=-1) > 0
        )
        offsets = np.searchsorted(starts >> 32, np.arange(len(distinct_keys) + 1))
        return distinct_keys.append_column(
            "spans", pa.ListArray.from_arrays(offsets, spans)
        )

    output_schema = StructType(
        [
            *runs.select(*keys).schema,
            *StructType.fromDDL("spans ARRAY<STRUCT<start: INT, end: INT>>"),
        ]
    )
    return map_buckets(
        runs.mapInArrow(bucket_by_key, packed_schema(runs.schema)),
        runs.schema,
        n_buckets,
        merge_bucket,
        output_schema,
    )


def _slice_content(content: Column, start: Column, end: Column) -> Column:
    return substring(content, start + 1, end - start).alias("content")


def _build_output_columns(content: Column, spans: Column) -> dict[str, Column]:
    kept_starts = array_prepend(spans["end"], 0)
    kept_ends = array_append(spans["start"], F.length(content))
    # Casting between binary and string preserves the bytes, even when they are not valid UTF-8.
    segments = zip_with(
        kept_starts,
        kept_ends,
        lambda start, end: _slice_content(content, start, end).cast("string"),
    )

    def trim_partial_chars(segment: Column) -> Column:
        return coalesce(
            try_validate_utf8(segment), btrim(make_valid_utf8(segment), lit("�"))
        )

    return {
        "n_bytes": F.length(content).cast("long"),
        "spans": spans,
        "n_removed": aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "kept": array_join(segments, "").cast("binary"),
        "clean_text": array_join(transform(segments, trim_partial_chars), ""),
    }
