"""Quality filtering: heuristic rules, followed by a likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams (Xie et al., NeurIPS 2023). Tokens are
case-sensitive words and runs of punctuation, since all-caps text and stray symbols are also quality signals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hushmark.llm.batches import share, slices, sanitize_text, with_computed_columns
from hushmark.llm.texts import (
    WHITE_SPACE,
    WORD_BYTES,
    PackedTexts,
    EncodedWords,
    byte_lookup_table,
    dense_ids,
    offsets_to_parent_indices,
)

PSEUDO_COUNT = 10

_METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    quality_score DOUBLE"""
_NOT_SPACE = ~byte_lookup_table(WHITE_SPACE)
_STARTS_WORD_CHARACTER = _NOT_SPACE & ~byte_lookup_table(bytes(range(0x80, 0xC0)))
_SYMBOL = byte_lookup_table(b"#*$%&|<>")
_TOKEN_KIND = _NOT_SPACE.astype(np.uint8) + byte_lookup_table(WORD_BYTES)


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, n_buckets: int = 2**16, text_col: str = "text"
) -> np.ndarray:
    """Return each hash bucket's log probability ratio of ``trusted`` to ``raw``, using every row of both.

    Raw counts are scaled to the size of the trusted corpus, then both are smoothed by adding ``PSEUDO_COUNT`` per
    bucket. This keeps the log ratio near zero for rare buckets, and for all buckets if ``trusted`` is empty. Each task
    emits at most one partial count per bucket, regardless of input size.
    """
    raw_counts, trusted_counts = (
        _collect_bucket_counts(docs, n_buckets, text_col) for docs in (raw, trusted)
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
) -> DataFrame:
    """Add document-level quality metrics and the ``base_failed`` and ``kept`` flags, without a shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``, characters in ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, words covered by a repeated trigram; and ``quality_score``, the mean log ratio per n-gram.
    All are zero for null or blank text.

    ``base_failed`` flags texts with fewer than ``min_words`` words or more than ``max_repeat_percent`` percent
    repeated words. Other texts are kept if they score at least ``min_score``. A score of zero means the text is
    equally likely under the raw and trusted corpora.
    """
    log_ratios_bc = share(docs.sparkSession, log_ratios)
    scored = with_computed_columns(
        docs,
        _METRICS_SCHEMA,
        lambda texts: _compute_metrics(texts, log_ratios_bc.value),
        sanitize_text(text_col),
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("quality_score") >= min_score)}
    )


def _collect_bucket_counts(
    docs: DataFrame, n_buckets: int, text_col: str
) -> np.ndarray:
    count_partition = partial(_count_buckets, n_buckets=n_buckets)
    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_partition, "bucket BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _count_buckets(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for texts in (batch[0][part] for batch in batches for part in slices(batch[0])):
        counts += np.bincount(
            _hash_ngrams_to_buckets(PackedTexts.of(texts), n_buckets)[0],
            minlength=n_buckets,
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _hash_ngrams_to_buckets(
    texts: PackedTexts, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    tokens = texts.words(_TOKEN_KIND)
    (unigrams, bigrams), text_indices, has_previous = (
        tokens.ngram_hashes(2),
        offsets_to_parent_indices(tokens.offsets),
        tokens.positions() > 0,
    )
    buckets = np.concatenate([unigrams, bigrams[has_previous]]) % np.uint64(n_buckets)
    return buckets.view(np.int64), np.concatenate(
        [text_indices, text_indices[has_previous]]
    )


def _compute_metrics(array: pa.Array, log_ratios: np.ndarray) -> list:
    texts = PackedTexts.of(array)
    words = texts.words(_NOT_SPACE)
    buckets, text_indices = _hash_ngrams_to_buckets(texts, len(log_ratios))
    n_ngrams = np.bincount(text_indices, minlength=len(texts))
    return [
        np.diff(words.offsets),
        _count_bytes(texts, _STARTS_WORD_CHARACTER),
        _count_bytes(texts, _SYMBOL),
        [_count_duplicate_lines(text) for text in texts.to_arrow().to_pylist()],
        _count_repeated_words(words),
        np.bincount(text_indices, log_ratios[buckets], len(texts))
        / np.maximum(n_ngrams, 1),
    ]


def _count_bytes(texts: PackedTexts, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(
        np.searchsorted(np.flatnonzero(byte_mask.take(texts.data)), texts.offsets)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    text_indices = offsets_to_parent_indices(words.offsets)
    trigram_ends = np.flatnonzero(words.positions() >= 2)
    # Build collision-free trigram ids by starting from the text index and folding in one word at a time.
    trigram_ids = text_indices[trigram_ends]
    for lag in range(3):
        trigram_ids = dense_ids(
            trigram_ids * len(words.vocabulary) + words.ids[trigram_ends - lag]
        )
    trigram_ends = trigram_ends[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[np.concatenate([trigram_ends, trigram_ends - 1, trigram_ends - 2])] = (
        True
    )
    return np.bincount(text_indices[is_repeated], minlength=len(words.offsets) - 1)
