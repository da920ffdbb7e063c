"""Match and mask terms from a manually curated lexicon.

Masking uses the lexicon, never the classifier. A word's score shows that it co-occurs with abuse, not that it is
abusive, so masking by score causes false positives in clean text (measured by ``audits.token_cutoff_sweep``).
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    crc32,
    exists,
    get,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
)

from hushmark.errors import DataError
from hushmark.functions.cleaning import (
    FORM_SEPARATOR,
    VIETNAMESE_ALPHABET,
    distinct_forms,
    token_forms,
)
from hushmark.functions.tokens import MASK, highlight_tokens, mask_tokens
from hushmark.operators.frames import create_small_df
from hushmark.operators.text import token_spans

# A starter list of Vietnamese obscenities, their abbreviations and insults, in cleaned form. Words that are offensive
# only in some contexts are excluded.
STARTER_TERMS = (
    "địt",
    "đụ",
    "đéo",
    "đéch",
    "đách",
    "cặc",
    "buồi",
    "lồn",
    "đm",
    "đcm",
    "dcm",
    "đcmm",
    "clm",
    "cmm",
    "cml",
    "vcl",
    "vkl",
    "cứt",
    "ngu",
    "ngốc",
    "đần",
    "khốn",
    "đĩ",
    "điếm",
)
# Subset of the starter terms used to seed word scores for classifiers without their own weights.
STARTER_SEEDS = ("ngu", "cặc", "đcm", "clm", "cmm", "địt", "lồn")

# Fits about two million terms. A larger table is not a curated list, so it is rejected rather than truncated.
MAX_LEXICON_BYTES = 16 * 2**20

# Intermediate array columns added by ``Lexicon.match``. They are too large to store.
PER_TOKEN_COLUMNS = ("token_terms", "hits")


class Lexicon:
    """A list of ``term`` values. A token is a hit when one of its normalized forms exactly equals a stored term.

    Matching whole forms rather than substrings detects ``ZABBB!`` and ``z.a.b`` but not ``zabu`` or ``záb``.
    The terms are collected once and embedded in the query plan as a hash table. Matching is therefore a projection of
    the ``text`` column: its cost is independent of lexicon size, it needs no shuffle, and it works on streams.
    """

    def __init__(self, terms: DataFrame, alphabet: str = VIETNAMESE_ALPHABET) -> None:
        self.alphabet = alphabet
        self.terms = terms.select("term").filter(col("term") != "").distinct()
        # Forms contain no whitespace, so terms with whitespace never match and it is a safe delimiter for the rest.
        self.matchable = sorted(
            term for term in _read_terms(self.terms) if term.split() == [term]
        )
        buckets = [" "] * max(len(self.matchable), 1)
        for term in self.matchable:
            buckets[zlib.crc32(term.encode()) % len(buckets)] += f"{term} "
        self._n_buckets = len(buckets)
        self._buckets = split(lit("\n".join(buckets)), "\n")

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        terms: Iterable[str] = STARTER_TERMS,
        alphabet: str = VIETNAMESE_ALPHABET,
    ) -> Lexicon:
        """Create a lexicon from an iterable of strings."""
        return cls(create_term_table(spark, terms), alphabet)

    @property
    def digest(self) -> str:
        """A hash of the matchable terms, independent of order and duplicates."""
        return hashlib.sha256(" ".join(self.matchable).encode()).hexdigest()[:16]

    def is_term(self, form: Column) -> Column:
        """Return whether a normalized form is in the lexicon."""
        bucket = get(
            self._buckets, (crc32(form.cast("binary")) % self._n_buckets).cast("int")
        )
        return bucket.contains(concat(lit(" "), form, lit(" ")))

    def has_hit(self, text: Column | str) -> Column:
        """Return whether any token in ``text`` matches the lexicon."""
        return exists(distinct_forms(text, self.alphabet), self.is_term)

    def match(self, rows: DataFrame, only_if: Column | None = None) -> DataFrame:
        """Add ``n_hits`` and the per-token arrays ``token_terms`` (the first matching form) and ``hits``.

        Rows that fail ``only_if`` are assumed to have no hits. Matching is skipped for them, and both arrays are empty.
        """
        terms = (
            self._token_terms
            if only_if is None
            else when(only_if, self._token_terms).otherwise(array())
        )
        matched = rows.withColumn("token_terms", terms)
        hit_cols = {
            "hits": transform("token_terms", lambda term: term.isNotNull()),
            "n_hits": size(array_compact("token_terms")).cast("long"),
        }
        return matched.withColumns(hit_cols)

    def censor(
        self, rows: DataFrame, mask: str = MASK, only_if: Column | None = None
    ) -> DataFrame:
        """Apply ``match`` and add ``display``: the text with each matched token fully masked and the rest unchanged."""
        return self.match(rows, only_if).withColumn(
            "display", mask_tokens("text", "hits", mask)
        )

    def highlight(
        self, rows: DataFrame, open_tag: str = "<mark>", close_tag: str = "</mark>"
    ) -> DataFrame:
        """Apply ``match`` and add ``html``: the escaped original text with each hit wrapped in the given tags."""
        return self.match(rows).withColumn(
            "html", highlight_tokens("text", col("hits"), open_tag, close_tag)
        )

    def hit_spans(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per hit, with the ``token_spans`` columns and the matched ``term``."""
        with_hits = self.match(rows).filter(col("n_hits") > 0)
        return token_spans(with_hits, keys, term=col("token_terms")).filter(
            col("term").isNotNull()
        )

    def held_terms(self, rows: DataFrame) -> DataFrame:
        """Add ``held``: the distinct terms that match any form of any token, sorted by code point."""
        return rows.withColumn(
            "held",
            sort_array(F.filter(distinct_forms("text", self.alphabet), self.is_term)),
        )

    @cached_property
    def _token_terms(self) -> Column:
        def find_first_term(forms: Column) -> Column:
            first_match = get(F.filter(split(forms, FORM_SEPARATOR), self.is_term), 0)
            return when(forms.contains(FORM_SEPARATOR), first_match).when(
                self.is_term(forms), forms
            )

        return transform(token_forms("text", self.alphabet), find_first_term)


def _read_terms(terms_df: DataFrame) -> set[str]:
    terms, n_bytes = set(), 0
    for (term,) in terms_df.toLocalIterator():
        n_bytes += len(term.encode())
        if n_bytes > MAX_LEXICON_BYTES:
            raise DataError(
                f"The distinct terms take over {MAX_LEXICON_BYTES} bytes; is this table a word list?"
            )
        terms.add(term)
    return terms


def create_term_table(spark: SparkSession, terms: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``term`` column from an iterable of strings."""
    return create_small_df(spark, [(term,) for term in terms], "term STRING")


def get_terms_by_list(lexicon_terms: DataFrame, list_name: str) -> DataFrame:
    """Return the ``term`` values for the given ``list_name``."""
    return lexicon_terms.filter(col("list_name") == list_name).select("term")
