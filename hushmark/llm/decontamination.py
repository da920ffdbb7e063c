"""Detect and redact passages in training documents that overlap with benchmark items."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from hushmark.llm.batches import share, sanitize_text, with_computed_columns
from hushmark.llm.suffix_automaton import AutomatonBuilder, SuffixAutomaton
from hushmark.llm.texts import WORD_NORMALIZATION_TABLE
from hushmark.operators.frames import column, temp_column_name
from hushmark.sources.scratch import ScratchStore

# Replaces a redacted passage. The ellipsis counts as a word, so the surrounding text cannot join into a new match.
REDACTION_MARKER = "[…]"

_CONTAMINATION_SCHEMA = """n_words BIGINT, n_hit BIGINT, longest_match INT, spans ARRAY<STRUCT<start: INT, end: INT>>,
    item_ids ARRAY<STRING>, clean_text STRING"""


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for detecting benchmark contamination.

    A matching word sequence is contaminated if it has at least ``window_words`` words or covers ``item_share`` of an
    item. A document is dropped if more than ``document_share`` of its words are contaminated. ``automaton_words``
    limits the benchmark words held in memory at once (about 60 bytes each per task) and does not affect the result.
    """

    window_words: int = 10
    item_share: float = 1.0
    document_share: float = 0.5
    automaton_words: int = 2_000_000

    def __post_init__(self) -> None:
        if self.window_words < 1 or not 0 < self.item_share <= 1:
            raise ValueError(
                "window_words must be positive, and item_share above 0 and at most 1."
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Scan each text with a suffix automaton of ``benchmark_df`` (``item_id``, ``text``) and add contamination columns.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null texts and items
    have no words. The added columns are:

    - ``n_words``: the document's word count.
    - ``spans``: the merged, end-exclusive word ranges of all contaminated passages.
    - ``n_hit``: the number of words in those spans.
    - ``contaminated``: whether any span was found.
    - ``longest_match``: the length of the longest match in words, even if it is below the thresholds.
    - ``item_ids``: the distinct ids of the leaked items as sorted strings. A null id becomes an empty string.
    - ``clean_text``: the text with each span replaced by ``REDACTION_MARKER``.

    Texts are never truncated. Documents are only shuffled if the benchmark exceeds ``automaton_words``. In that case,
    each additional automaton needs a pass that stores only its matches, which are then added in a single join.
    """
    scratch = ScratchStore(docs_df.sparkSession, "leaks")
    text = sanitize_text(text_col)
    match_dfs = []
    digest = unhex(sha2(text, 256))
    prior_matches_col = temp_column_name()
    null_literal = lit(None).cast("int")
    for automaton, is_last in _build_automata(benchmark_df, thresholds):
        scan = partial(_scan, automaton=automaton)
        if not is_last:
            scanned_df = with_computed_columns(
                docs_df.select(column(text_col)),
                _CONTAMINATION_SCHEMA,
                scan,
                text,
                null_literal,
            )
            spans_df = scanned_df.filter("longest_match > 0").select(
                digest, struct("spans", "item_ids", "longest_match")
            )
            match_dfs.append(scratch.write(spans_df.toDF("digest", "found")))
            automaton.destroy()
    if match_dfs:
        merged_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("digest")
            .agg(collect_set("found").alias(prior_matches_col))
        )
        docs_df = docs_df.join(
            merged_df.hint("merge"), digest == merged_df["digest"], "left"
        ).drop(merged_df["digest"])
    docs_df = with_computed_columns(
        docs_df,
        _CONTAMINATION_SCHEMA,
        scan,
        text,
        col(prior_matches_col) if match_dfs else null_literal,
    ).drop(prior_matches_col)
    clean_text = coalesce("clean_text", column(text_col))
    return docs_df.withColumns(
        {"clean_text": clean_text, "contaminated": col("n_hit") > 0}
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Redact contaminated passages and drop documents that exceed ``document_share``, preserving the input columns.

    For redacted rows, ``length_col`` is set to the new text length. Other rows are unchanged, including null texts.
    """
    nested_df = docs_df.select(struct("*").alias("row"), column(text_col).alias("text"))
    scanned_df = find_contamination(nested_df, benchmark_df, thresholds)
    updates = {text_col: col("clean_text"), length_col: length("clean_text")}
    columns = {name: col("row")[name] for name in docs_df.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = when(col("contaminated"), updates[name]).otherwise(
            columns[name]
        )
    filtered_df = scanned_df.filter(
        col("n_hit") <= thresholds.document_share * col("n_words")
    )
    return filtered_df.select(*columns.values()).toDF(*columns)


def _build_automata(
    benchmark_df: DataFrame, thresholds: OverlapThresholds
) -> Iterator[tuple[Broadcast, bool]]:
    """Build and broadcast automata covering all items with words, yielding one ``(automaton, is_last)`` at a time."""
    builder = AutomatonBuilder()
    for item_id, text in (
        benchmark_df.select(sanitize_text("item_id"), sanitize_text("text"))
        .distinct()
        .toLocalIterator()
    ):
        words = text.encode().translate(WORD_NORMALIZATION_TABLE).split()
        if (
            builder.n_words
            and builder.n_words + len(words) > thresholds.automaton_words
        ):
            yield share(benchmark_df.sparkSession, builder.build()), False
            builder = AutomatonBuilder()
        if words:
            builder.add(
                item_id,
                words,
                min(
                    thresholds.window_words,
                    math.ceil(thresholds.item_share * len(words)),
                ),
            )
    yield share(benchmark_df.sparkSession, builder.build()), True


def _scan(texts: pa.Array, earlier: pa.Array, automaton: Broadcast) -> Iterable:
    rows = zip(texts.cast(pa.large_binary()).to_pylist(), earlier.to_pylist())
    return zip(
        *(
            _scan_for_contamination(text, prior_matches, automaton.value)
            for text, prior_matches in rows
        )
    )


def _scan_for_contamination(
    text: bytes, earlier: list[dict] | None, automaton: SuffixAutomaton
) -> tuple:
    normalized = text.translate(WORD_NORMALIZATION_TABLE)
    words = normalized.split()
    ranges, item_ids, longest_match = automaton.scan(words)
    for prior_match in earlier or ():
        ranges += [(span["start"], span["end"]) for span in prior_match["spans"]]
        item_ids.update(prior_match["item_ids"])
        longest_match = max(longest_match, prior_match["longest_match"])
    spans = _merge_ranges(ranges)
    n_hit = sum(end - start for start, end in spans)
    return (
        len(words),
        n_hit,
        longest_match,
        spans,
        sorted(item_ids),
        _redact_spans(text, normalized, spans) if spans else None,
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _redact_spans(text: bytes, normalized: bytes, spans: list[tuple[int, int]]) -> str:
    word_mask = np.frombuffer(normalized, np.uint8) != ord(" ")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    clean_starts = [0, *(word_ends[end - 1] for _, end in spans)]
    clean_ends = [*(word_starts[start] for start, _ in spans), len(text)]
    return REDACTION_MARKER.join(
        text[start:end].decode() for start, end in zip(clean_starts, clean_ends)
    )
