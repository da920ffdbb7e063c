"""Stupid-backoff language-model scores (Brants et al., EMNLP 2007) from hash-partitioned n-gram count tables.

1. Tokenize the texts into words once and store them in blocks of a few megabytes.
2. Explode each block into one row per distinct n-gram. Summing these rows by n-gram gives the count table.
3. Join the count table to the exploded n-grams.
4. Shuffle the matched counts back to their blocks to find each word's longest known n-gram and its context.
5. Score those rows and aggregate per document.

Steps 2 and 3 process one hash range at a time, so only one range's shuffle data is on disk at once. A block emits one
row per n-gram regardless of frequency, and blocks are also salted in a large corpus, so frequent words and duplicate
passages do not create hot keys. Nothing is broadcast, and only the block and word counts are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log10,
    pmod,
    posexplode,
    stack,
    try_divide,
    xxhash64,
)

from hushmark.llm.bundles import bundle, decode_bundles
from hushmark.llm.word_blocks import BLOCK_COLUMNS, WordBlock, build_word_blocks
from hushmark.operators.frames import (
    join_derived,
    prefetch_batches,
    require_columns,
    sum_by,
)
from hushmark.runtime import changed_settings, parallelism
from hushmark.sources.scratch import ScratchStore

# Hash of the zero-length n-gram. It occurs once per word, so its count is the corpus size.
EMPTY_NGRAM = 0
_TASK_NGRAMS, _MAX_TASKS = 2**20, 2**16
# Size the fast first-level map of Spark's hash aggregation to fit a task's n-grams. This uses about 20 MB.
_COUNTING_SPARK_CONF = {
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
}


@dataclass(frozen=True)
class StupidBackoff:
    """Scoring settings. Only ``order`` and the per-step backoff factor ``alpha`` affect the scores.

    A block holds up to ``block_bytes`` of text. The hash space is processed in ``n_ranges`` passes, and about
    ``salt_blocks`` blocks share a salt, which bounds the number of rows a task receives for one n-gram.
    """

    order: int = 3
    alpha: float = 0.4
    block_bytes: int = 2**22
    n_ranges: int = 4
    salt_blocks: int = 2**16

    def __post_init__(self) -> None:
        if (
            min(self.order, self.block_bytes, self.n_ranges, self.salt_blocks) < 1
            or not 0 < self.alpha <= 1
        ):
            raise ValueError(
                "alpha must be above 0 and at most 1, and all other settings positive."
            )

    @property
    def hash_ranges(self) -> list[tuple[int, int]]:
        """The inclusive lower and upper bounds of each hash range."""
        boundaries = [
            2**64 * i // self.n_ranges - 2**63 for i in range(self.n_ranges + 1)
        ]
        return [(start, stop - 1) for start, stop in zip(boundaries, boundaries[1:])]


def count_ngrams(
    docs: DataFrame, settings: StupidBackoff = StupidBackoff(), text_col: str = "text"
) -> DataFrame:
    """Build the language model of ``docs``: the 64-bit ``ngram`` hash and ``count`` of every n-gram up to the order.

    The result is a plain table that can be saved with any writer and passed to ``score_with_counts``. The
    ``EMPTY_NGRAM`` row holds the total word count. Null and empty texts are ignored; duplicate rows are each counted.
    """
    blocks = build_word_blocks(docs, None, text_col, settings.block_bytes)
    exploded = _explode_ngrams(blocks, settings.order, -(2**63), 2**63 - 1)
    return sum_by(exploded.select("ngram", "count"), "ngram")


def score_with_counts(
    docs: DataFrame,
    counts: DataFrame,
    settings: StupidBackoff = StupidBackoff(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score like ``score_documents``, using a saved ``count_ngrams`` table that is read once per hash range.

    Counts for the same n-gram are summed, so the union of two corpora's tables models both. Rows with a null or a
    count below one are ignored, and n-grams longer than those that were counted are treated as unknown.
    """
    require_columns(counts, "ngram", "count")
    valid_counts = counts.select("ngram", col("count").cast("long")).filter(
        col("count") > 0
    )
    return _score(docs, valid_counts, settings, id_col, text_col)


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    settings: StupidBackoff = StupidBackoff(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row of ``docs`` using n-gram counts from ``training``, or leave-one-out counts from ``docs`` if omitted.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word's score is the count
    of the longest known n-gram ending in it divided by the count of that n-gram's context, multiplied by ``alpha`` for
    each backoff step. An unknown word counts as half an occurrence. Duplicate texts are separate rows, so they raise
    each other's scores.

    Returns the id column, ``n_words``, ``n_backoffs`` (words that backed off), ``n_unknown``, ``log10_score`` (summed
    over all words) and ``perplexity``. A text without words gets zeros and a null perplexity, and a very long text is
    scored whole, in a larger block. Null and duplicate ids are preserved; other columns are ignored.
    """
    if training is None:
        return _score(docs, None, settings, id_col, text_col)
    counts = ScratchStore(docs.sparkSession, "counts").write(
        count_ngrams(training, settings, text_col)
    )
    return score_with_counts(docs, counts, settings, id_col, text_col)


def _score(
    docs: DataFrame,
    counts: DataFrame | None,
    settings: StupidBackoff,
    id_col: str,
    text_col: str,
) -> DataFrame:
    scratch = ScratchStore(docs.sparkSession, "ngrams")
    blocks = scratch.write(
        build_word_blocks(docs, id_col, text_col, settings.block_bytes)
    )
    n_blocks, n_words = blocks.agg(
        F.count("*"), coalesce(F.sum("n_words"), lit(0))
    ).first()
    n_tasks = math.ceil(n_words * settings.order / settings.n_ranges / _TASK_NGRAMS)
    n_tasks = max(min(n_tasks, _MAX_TASKS), parallelism(docs.sparkSession))
    n_salts = max(math.ceil(n_blocks / settings.salt_blocks), 1)

    bundle_dfs = []
    for low, high in settings.hash_ranges:
        range_counts = (
            None if counts is None else counts.filter(col("ngram").between(low, high))
        )
        if counts is None and n_salts == 1:
            ngrams = _partition_ngrams(blocks, settings.order, low, high, n_tasks)
        else:
            ngrams = _explode_ngrams(blocks, settings.order, low, high)
        joined = _join_counts(ngrams, range_counts, n_tasks, n_salts)
        with changed_settings(docs.sparkSession, _COUNTING_SPARK_CONF):
            bundle_dfs.append(
                scratch.write(bundle(joined)).withColumn(
                    "hash_range", lit(len(bundle_dfs))
                )
            )
    matches = _find_longest_matches(
        blocks,
        reduce(DataFrame.union, bundle_dfs),
        settings,
        n_tasks,
        leave_out=counts is None,
    )
    return _sum_per_document(blocks, matches, settings.alpha).withColumnRenamed(
        "id", id_col
    )


def _explode_ngrams(blocks: DataFrame, order: int, low: int, high: int) -> DataFrame:
    """Explode each block into its distinct n-grams in a hash range, with their ``count`` and hash rank (``slot``)."""

    def explode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            WordBlock.read(batch, row)
            for batch in prefetch_batches(batches)
            for row in range(len(batch))
        ):
            hashes, counts = _count_block_ngrams(block, order, low, high)
            slots = np.arange(len(hashes), dtype=np.int32)
            block_ids = np.full(len(hashes), block.first_row)
            yield pa.record_batch(
                {
                    "ngram": hashes,
                    "slot": slots,
                    "block": block_ids,
                    "count": counts.astype(np.int32),
                }
            )

    return blocks.select(*BLOCK_COLUMNS).mapInArrow(
        explode_blocks, "ngram BIGINT, slot INT, block BIGINT, count INT"
    )


def _partition_ngrams(
    blocks: DataFrame, order: int, low: int, high: int, n_tasks: int
) -> DataFrame:
    """Return the rows of ``_explode_ngrams``, range-partitioned by hash with the partition id in ``task``.

    Shuffle cost depends far more on rows than on bytes, so n-grams are shuffled as arrays and exploded afterwards.
    """
    lower_bounds = np.array(
        [low + (high - low + 1) * task // n_tasks for task in range(n_tasks)], np.int64
    )

    def bucket_by_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            WordBlock.read(batch, row)
            for batch in prefetch_batches(batches)
            for row in range(len(batch))
        ):
            hashes, counts = _count_block_ngrams(block, order, low, high)
            starts = np.searchsorted(hashes, lower_bounds)
            tasks = np.flatnonzero(np.diff(starts, append=len(hashes))).astype(np.int32)
            offsets = np.append(starts[tasks], len(hashes)).astype(np.int32)
            yield pa.record_batch(
                {
                    "task": tasks,
                    "block": np.full(len(tasks), block.first_row),
                    "first_slot": offsets[:-1],
                    "ngrams": pa.ListArray.from_arrays(offsets, hashes),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
            )

    schema = "task INT, block BIGINT, first_slot INT, ngrams ARRAY<BIGINT>, counts ARRAY<INT>"
    buckets = (
        blocks.select(*BLOCK_COLUMNS)
        .mapInArrow(bucket_by_task, schema)
        .filter("task IS NOT NULL")
    )
    exploded = buckets.repartitionById(n_tasks, "task").select(
        "*", posexplode("ngrams").alias("pos", "ngram")
    )
    return exploded.selectExpr(
        "task", "ngram", "first_slot + pos AS slot", "block", "counts[pos] AS count"
    )


def _join_counts(
    ngrams: DataFrame, counts: DataFrame | None, n_tasks: int, n_salts: int
) -> DataFrame:
    """Return ``block``, ``slot`` and ``total`` for each n-gram found in ``counts``, or in other blocks if it is None."""
    if "task" in ngrams.columns:
        join_keys, partitioned = ["task", "ngram"], ngrams
    else:
        join_keys = ["ngram", "salt"] if n_salts > 1 else ["ngram"]
        salted = (
            ngrams.withColumn("salt", pmod(xxhash64("block"), lit(n_salts)))
            if n_salts > 1
            else ngrams
        )
        # Spark reuses the exchange as long as all consumers need the same columns and no join adds a null-key filter.
        partitioned = salted.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
        ).repartition(n_tasks, *join_keys)
    aggregations = F.sum("count").alias("total"), F.expr("count(block, slot)").alias(
        "n_blocks"
    )
    if counts is None and n_salts == 1:
        count_table = (
            partitioned.groupBy(*join_keys)
            .agg(*aggregations)
            .filter(col("n_blocks") > 1)
        )
    else:
        # One consumer needs only the keys. The generator blocks Catalyst's column pruning, preserving exchange reuse.
        partitioned = partitioned.select(
            *join_keys,
            stack(lit(1), "slot", "block", "count").alias("slot", "block", "count"),
        )
        subtotals = partitioned.groupBy(*join_keys).agg(*aggregations)
        corpus_totals = sum_by(subtotals.drop("salt"), "ngram").filter(
            col("n_blocks") > 1
        )
        totals = (
            corpus_totals
            if counts is None
            else counts.groupBy("ngram").agg(F.sum("count").alias("total"))
        )
        count_table = join_derived(
            subtotals.select(*join_keys), totals, ["ngram"]
        ).repartition(n_tasks, *join_keys)
    # A count table partition is no larger than its n-gram partition, whose size is bounded until _MAX_TASKS is reached.
    strategy = "shuffle_hash" if n_tasks < _MAX_TASKS else "merge"
    total = col("total") - col("count") if counts is None else col("total")
    return partitioned.join(count_table.hint(strategy), join_keys).select(
        "block", "slot", total.alias("total")
    )


def _find_longest_matches(
    blocks: DataFrame,
    bundles: DataFrame,
    settings: StupidBackoff,
    n_tasks: int,
    leave_out: bool,
) -> DataFrame:
    """Return one row per word with its longest known n-gram's ``count``, the ``context`` count and ``steps_back``."""

    def match_group(block_table: pa.Table, bundle_table: pa.Table) -> pa.Table:
        return _match_block(
            WordBlock.read(block_table, 0), bundle_table, settings, leave_out
        )

    grouped_blocks, grouped_bundles = (
        df.repartition(n_tasks, "block").groupBy("block")
        for df in (blocks[BLOCK_COLUMNS], bundles)
    )
    return grouped_blocks.cogroup(grouped_bundles).applyInArrow(
        match_group, "row BIGINT, count BIGINT, context BIGINT, steps_back INT"
    )


def _sum_per_document(blocks: DataFrame, matches: DataFrame, alpha: float) -> DataFrame:
    count = col("count")
    backoff_steps = col("steps_back")
    word_score = log10(
        greatest(count, lit(0.5)) / col("context")
    ) + backoff_steps * math.log10(alpha)
    aggregations = {
        "n_words": F.count("*"),
        "n_backoffs": count_if(backoff_steps > 0),
        "n_unknown": count_if(count == 0),
        "log10_score": F.sum(word_score),
    }
    scores = matches.groupBy("row").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    ids = blocks.select("block", posexplode("ids")).selectExpr(
        "block + pos AS row", "col AS id"
    )
    scores = (
        join_derived(ids, scores, ["row"], "left")
        .drop("row")
        .fillna(0, list(aggregations))
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _count_block_ngrams(
    block: WordBlock, order: int, low: int, high: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram hashes of all orders within ``[low, high]``, and their counts."""
    hashes_by_order = [
        np.full(block.n_words * (low <= EMPTY_NGRAM <= high), EMPTY_NGRAM),
        *block.ngrams(order),
    ]
    hashes_in_range = [
        hashes.compress((hashes >= low) & (hashes <= high))
        for hashes in hashes_by_order
    ]
    return np.unique(np.concatenate(hashes_in_range), return_counts=True)


def _match_block(
    block: WordBlock, bundles: pa.Table, settings: StupidBackoff, leave_out: bool
) -> pa.Table:
    ngrams = block.ngrams(settings.order)
    text_indices = block.owners
    positions = block.positions
    distinct_hashes = np.sort(np.concatenate([[EMPTY_NGRAM], *ngrams]))
    distinct_hashes = distinct_hashes.compress(_is_run_start(distinct_hashes))
    range_offsets = np.searchsorted(
        distinct_hashes, [low for low, _ in settings.hash_ranges]
    )
    (bundle_indices, slots, known_totals), totals = decode_bundles(
        bundles["bundle"]
    ), np.zeros_like(distinct_hashes)
    totals[range_offsets[bundles["hash_range"].to_numpy()][bundle_indices] + slots] = (
        known_totals
    )

    n_words = (
        totals[np.searchsorted(distinct_hashes, EMPTY_NGRAM)]
        + (block.n_words - block.sizes) * leave_out
    )
    prefix_counts = np.maximum(n_words, 1)[text_indices]
    counts = np.zeros_like(text_indices)
    matched_orders = np.ones(len(text_indices), np.int32)
    context_counts = prefix_counts
    for n, hashes in enumerate(ngrams, 1):
        sort_indices = np.argsort(hashes)
        sorted_hashes = hashes[sort_indices]
        end_indices = np.flatnonzero(positions >= n - 1)[sort_indices]
        run_starts = np.flatnonzero(_is_run_start(sorted_hashes))
        ngram_counts = np.zeros_like(text_indices)
        run_lengths = np.diff(run_starts, append=len(end_indices))
        ngram_counts[end_indices] = np.repeat(
            totals[np.searchsorted(distinct_hashes, sorted_hashes[run_starts])],
            run_lengths,
        )
        if leave_out:
            _add_counts_from_other_texts(
                ngram_counts,
                end_indices.compress(np.repeat(run_lengths > 1, run_lengths)),
                run_lengths.compress(run_lengths > 1),
                text_indices,
            )
        is_known = ngram_counts > 0
        counts = np.where(is_known, ngram_counts, counts)
        context_counts = np.where(
            is_known, np.maximum(prefix_counts, ngram_counts), context_counts
        )
        matched_orders = np.where(is_known, n, matched_orders)
        prefix_counts = np.roll(ngram_counts, 1)
    backoff_steps = (
        np.minimum(positions + 1, settings.order).astype(np.int32) - matched_orders
    )
    return pa.table(
        {
            "row": block.first_row + text_indices,
            "count": counts,
            "context": context_counts,
            "steps_back": backoff_steps,
        }
    )


def _add_counts_from_other_texts(
    counts: np.ndarray,
    end_indices: np.ndarray,
    run_lengths: np.ndarray,
    text_indices: np.ndarray,
) -> None:
    """Add n-gram counts from the block's other texts. ``end_indices`` holds one run of last-word indices per n-gram."""
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    end_indices = np.sort(run_ids << 32 | end_indices) & (2**32 - 1)
    group_ids = np.cumsum(
        _is_run_start(run_ids) | _is_run_start(text_indices[end_indices])
    )
    counts[end_indices] += run_lengths[run_ids] - np.bincount(group_ids)[group_ids]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])
