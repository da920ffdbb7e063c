"""Text normalization shared by training and serving, and normalized token forms for lexicon matching.

Cleaning removes noise but keeps diacritics and punctuation, since both distinguish offensive words from benign ones.
It is not idempotent (``httpsss://x`` becomes a URL only after repeated characters are collapsed), so text must be
cleaned exactly once.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    call_function,
    expr,
    lit,
    reflect,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from hushmark.functions.python_cleaner import PythonCleaner
from hushmark.functions.reuse import built_once
from hushmark.functions.tokens import TOKEN, WHITESPACE, or_empty

# Emoji code points: zero-width joiner, symbols and dingbats, variation selectors, flags and the pictograph blocks.
_EMOJI = (
    r"\x{200D}\x{2600}-\x{27BF}\x{FE00}-\x{FE0F}\x{1F1E6}-\x{1F1FF}"
    r"\x{1F300}-\x{1F64F}\x{1F680}-\x{1F77F}\x{1F900}-\x{1F9FF}\x{1FA70}-\x{1FAFF}"
)

# Alphabets are regex character class bodies, applied to lowercased text. The range from ạ to ỹ covers the
# Vietnamese vowels with tone marks that are not listed individually.
VIETNAMESE_ALPHABET = "0-9a-zàáâãèéêìíòóôõùúýăđĩũơưạ-ỹ"
ANY_LETTER_OR_NUMBER = r"\p{L}\p{N}"

# These letters, along with İ, lowercase differently in Turkish, Azerbaijani or Lithuanian.
_LOCALE_SENSITIVE = "IJĮÌÍĨ"

# Separates a token's forms when cleaning splits it into multiple parts.
FORM_SEPARATOR = "\t"


def _normalize_nfc(text: Column) -> Column:
    # Spark SQL has no NFC function, but it bundles ICU; calling that avoids sending the text to Python workers.
    return reflect(lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False))


def lower_case(text: Column) -> Column:
    """Lowercase non-null text using full, locale-independent Unicode case mapping.

    Uses the same ICU call as Spark's ``lower``, but avoids the lookup tables that ``lower`` builds on first use, which
    take several seconds per executor. ICU uses the JVM's default locale, so locale-sensitive letters are replaced
    first on executors where a test string shows that the locale affects the result.
    """

    def lower_in_jvm_locale(value: Column) -> Column:
        return reflect(lit("com.ibm.icu.lang.UCharacter"), lit("toLowerCase"), value)

    locale_safe_text = replace(text, lit("İ"), lit("İ".lower()))
    locale_safe_text = translate(
        locale_safe_text, _LOCALE_SENSITIVE, _LOCALE_SENSITIVE.lower()
    )
    return lower_in_jvm_locale(
        when(lower_in_jvm_locale(lit("IÌ")) == "iì", text).otherwise(locale_safe_text)
    )


def _drop_links(text: Column, filler: str = " ") -> Column:
    return regexp_replace(text, rf"(?i:https?://|www\.){TOKEN}", filler)


def _drop_tags(text: Column, filler: str = " ", never_across: str = "") -> Column:
    # Each match resumes where the last one ended, so a text full of unclosed "<" is scanned once, not once per "<".
    tag_char = f"[^>{never_across}]"
    return regexp_replace(
        text, rf"\G((?:[^<]++|<>|<{tag_char}*+(?!>))*+)<{tag_char}++>", f"$1{filler}"
    )


def _drop_emoji(text: Column, filler: str = " ") -> Column:
    # The first range in the intersection rejects ordinary letters with a single comparison.
    return regexp_replace(text, rf"[\x{{2000}}-\x{{1FFFF}}&&[{_EMOJI}]]", filler)


def _collapse_repeated_chars(text: Column) -> Column:
    return regexp_replace(text, r"(?s)(.)\1\1++", "$1")


def _normalize_whitespace(text: Column) -> Column:
    # Skip single ASCII spaces, by far the most common separator, to avoid unnecessary replacements.
    return trim(regexp_replace(text, f"[{WHITESPACE}](?:[{WHITESPACE}]++|(?<! ))", " "))


STAGES: dict[str, Callable[[Column], Column]] = {
    "nfc": _normalize_nfc,
    "lower": lower_case,
    "links": _drop_links,
    "tags": _drop_tags,
    "emoji": _drop_emoji,
    "runs": _collapse_repeated_chars,
    "spaces": _normalize_whitespace,
}
OPTIONAL_STAGES = tuple(STAGES)[:-1]


@dataclass(frozen=True)
class Cleaning:
    """Serializable text cleaning configuration, stored with the model to prevent training-serving skew.

    ``skip`` lists the stages to disable. ``rule`` is a custom Spark SQL expression over ``text``, such as
    ``translate(text, '013', 'oie')``; it runs after the optional stages and before whitespace normalization.
    ``function`` is a custom Python function that runs before all other stages.
    """

    skip: tuple[str, ...] = ()
    rule: str | None = None
    function: PythonCleaner | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "skip", tuple(self.skip))
        unknown_stages = sorted(set(self.skip) - set(OPTIONAL_STAGES))
        if unknown_stages:
            raise ValueError(
                f"Cannot skip {unknown_stages}; the optional stages are {list(OPTIONAL_STAGES)}."
            )

    @classmethod
    def by(cls, function: Callable[[str], str]) -> Cleaning:
        """Create a config that replaces the optional stages with ``function``. Nulls are passed as empty strings."""
        return cls(OPTIONAL_STAGES, function=PythonCleaner.of(function))

    @property
    def runs_python(self) -> bool:
        """Whether cleaning requires a Python UDF."""
        return self.function is not None

    @built_once
    def clean(self, text: Column | str) -> Column:
        """Return the cleaned text as words separated by single spaces, or an empty string."""
        text = self.function.apply(or_empty(text)) if self.function else or_empty(text)
        for stage in OPTIONAL_STAGES:
            if stage not in self.skip:
                text = STAGES[stage](text)
        if self.rule:
            text = or_empty(
                call_function("transform", array(text), expr(f"text -> ({self.rule})"))[
                    0
                ]
            )
        return _normalize_whitespace(text)

    def reaches_across_spaces(self, text: Column) -> Column:
        """Return whether the text must be cleaned as a whole. Only tags and custom steps can span token boundaries."""
        return (
            lit(True)
            if self.rule or self.function
            else text.contains("<") & text.contains(">")
        )


def words(cleaned_text: Column | str) -> Column:
    """Split cleaned text into words, returning an empty array for an empty string."""
    return array_remove(split(cleaned_text, " "), "")


@built_once
def token_forms(text: Column | str, alphabet: str = VIETNAMESE_ALPHABET) -> Column:
    """Return one entry per token, cleaned independently and restricted to the characters in ``alphabet``.

    A token that is split by cleaning (``ok<br>zab``) has multiple forms, joined by ``FORM_SEPARATOR``.
    """
    return split(_normalize_preserving_tokens(text, alphabet), " ")


@built_once
def distinct_forms(text: Column | str, alphabet: str = VIETNAMESE_ALPHABET) -> Column:
    """Return the distinct non-empty normalized forms of all tokens in the text."""
    forms = replace(
        _normalize_preserving_tokens(text, alphabet), lit(FORM_SEPARATOR), lit(" ")
    )
    return array_distinct(words(forms))


def strip_to_alphabet(cleaned_text: Column | str, alphabet: str) -> Column:
    """Remove all characters outside ``alphabet``, except word separators."""
    if alphabet == VIETNAMESE_ALPHABET:
        # Java scans this long character class linearly but checks explicitly listed ASCII letters in one step.
        # Excluding those first makes the replacement about ten times faster.
        return regexp_replace(
            cleaned_text,
            f"[^{string.ascii_lowercase} ](?<![{alphabet}{FORM_SEPARATOR}])",
            "",
        )
    return regexp_replace(cleaned_text, f"[^{alphabet} {FORM_SEPARATOR}]+", "")


def _normalize_preserving_tokens(text: Column | str, alphabet: str) -> Column:
    # The stages run once over the whole text rather than once per token. Single spaces mark the token
    # boundaries throughout: no stage adds, removes or matches across one.
    text = lower_case(_normalize_nfc(_normalize_whitespace(or_empty(text))))
    text = _drop_tags(
        _drop_links(text, FORM_SEPARATOR), FORM_SEPARATOR, never_across=" "
    )
    return strip_to_alphabet(
        _collapse_repeated_chars(_drop_emoji(text, FORM_SEPARATOR)), alphabet
    )
