"""Tokenize raw text and replace selected tokens while preserving all other characters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    when,
    zip_with,
)

from hushmark.functions.arrays import bind, cumulative_sums
from hushmark.functions.reuse import built_once

# Unicode whitespace plus the four ASCII separators. Java's \s covers only six of these 29 characters.
WHITESPACE = r"\p{IsWhite_Space}\x1C-\x1F"
TOKEN = f"[^{WHITESPACE}]+"

MASK = "***"

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


@built_once
def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


@built_once
def tokens(text: Column | str) -> Column:
    """Return the whitespace-delimited tokens in order."""
    return regexp_extract_all(or_empty(text), lit(TOKEN), 0)


@built_once
def gaps(text: Column | str) -> Column:
    """Return the whitespace before each token and after the last one. The first and last entries may be empty."""
    return split(or_empty(text), TOKEN)


def tokenize_with_offsets(text: Column | str, **per_token: Column) -> Column:
    """Return one struct per token with ``word`` and its code point offsets ``start_pos`` and ``end_pos`` (exclusive).

    Each ``per_token`` array has one element per token and is added as an extra struct field.
    """

    def with_offsets(words: Column, ends: Column) -> Column:
        starts = zip_with(ends, words, lambda end, word: end - length(word))
        fields = {"word": words, "start_pos": starts, "end_pos": ends, **per_token}
        return F.slice(
            arrays_zip(*(values.alias(name) for name, values in fields.items())),
            1,
            size(words),
        )

    def compute_offsets(words: Column) -> Column:
        lengths = zip_with(
            gaps(text), words, lambda gap, word: length(gap) + length(word)
        )
        return bind(cumulative_sums(lengths), lambda ends: with_offsets(words, ends))

    return bind(tokens(text), compute_offsets)


def count_tokens(text: Column | str) -> Column:
    """Return the number of tokens, or 0 for null text."""
    return size(tokens(text)).cast("long")


@built_once
def mask_tokens(text: Column | str, hits: Column | str, mask: str = MASK) -> Column:
    """Replace each token whose entry in the boolean array ``hits`` is true with ``mask``."""
    return _replace_tokens(or_empty(text), hits, lambda _: lit(mask))


def highlight_tokens(
    text: Column | str,
    hits: Column,
    open_tag: str = "<mark>",
    close_tag: str = "</mark>",
) -> Column:
    """HTML-escape the text and wrap each token whose entry in ``hits`` is true in the given tags."""
    escaped = or_empty(text)
    for character, entity in _HTML_ESCAPES.items():
        escaped = F.replace(escaped, lit(character), lit(entity))
    # Escaping neither adds nor removes whitespace, so the flags stay aligned with the tokens.
    return _replace_tokens(
        escaped, hits, lambda token: concat(lit(open_tag), token, lit(close_tag))
    )


def _replace_tokens(
    text: Column, hits: Column | str, replace: Callable[[Column], Column]
) -> Column:
    rewritten = zip_with(
        tokens(text),
        hits,
        lambda token, hit: when(hit, replace(token)).otherwise(token),
    )
    rejoined = array_join(
        zip_with(
            gaps(text), rewritten, lambda gap, token: concat(gap, or_empty(token))
        ),
        "",
    )
    return when(array_contains(hits, True), rejoined).otherwise(text)
