"""Queries that run each operator with its production settings on a directory of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
    when,
)

from hushmark.errors import ArtifactError
from hushmark.llm import (
    alignment,
    backoff,
    chat,
    decontamination,
    html_text,
    pieces,
    quality,
    repeats,
    search,
    simhash,
    toxicity,
    url_filter,
)
from hushmark.llm.batches import sanitize_text
from hushmark.llm.token_counts import count_tokens
from hushmark.operators.id_filters import filter_by_ids
from hushmark.sources.inputs import read_input

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_input(spark, f"{data_dir}/{name}.parquet", spread_by)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ArtifactError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split that is excluded from classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality, using those labelled high quality as the trusted corpus."""
    trusted = filter_by_ids(
        docs, "doc_id", labels.filter(col("quality") == 1).select("doc_id")
    )
    return quality.score_quality(docs, quality.fit_log_ratios(docs, trusted))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_load_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format text-only conversations and compute counts and digests from the formatted output."""
    records = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts(sanitize_text("text")))
    )
    return chat.compute_conversation_digests(records)


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.encode_pieces(
        _load_documents(spark, sf_dir), get_tokenizer_path(PIECE_MODEL)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    classified = url_filter.classify_urls(
        table(spark, sf_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "weight",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    scored = with_toxicity(
        _load_documents(spark, sf_dir), table(spark, sf_dir, "labels")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "worst_sentence",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    scored = with_quality(
        _load_documents(spark, sf_dir), table(spark, sf_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality_score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text from each page."""
    pages = html_text.extract_text(
        table(spark, sf_dir, "pages", spread_by="page_id").select("page_id", "html")
    )
    return pages.select("page_id", "text", length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return backoff.score_documents(_load_documents(spark, sf_dir))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = count_tokens(
        _load_documents(spark, sf_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: matched word count, benchmark items and spans."""
    contamination = decontamination.find_contamination(
        _load_documents(spark, sf_dir), table(spark, sf_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long")
    digest = sha2(array_join("item_ids", ","), 256)
    item_cols = (n_items.alias("n_items"), digest.alias("items_sha256"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        *item_cols,
        "contaminated",
        "longest_match",
        "spans",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates one with a smaller id, and a digest of the remaining text."""
    deduplicated = repeats.remove_repeats(_load_documents(spark, sf_dir))
    n_spans = size("spans").cast("long")
    digest = sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizer_paths = get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(
        PIECE_MODEL
    )
    aligned = alignment.align_tokens(
        _load_documents(spark, sf_dir), *tokenizer_paths, describe=True
    )
    count_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_ends"}
    sizes = (
        size(array_col).cast("long").alias(name)
        for name, array_col in count_cols.items()
    )
    digest = (
        when(size("a_ends") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = alignment.score_links(aligned.select("doc_id", *sizes, digest, "links"))
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    return search.search(
        _load_documents(spark, sf_dir), table(spark, sf_dir, "benchmark")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents", spread_by="doc_id").select(
        "doc_id", "text"
    )
