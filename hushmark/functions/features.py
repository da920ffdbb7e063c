"""Feature extraction for the classifier: character n-grams within word boundaries, or whole words."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, regexp_replace

from hushmark.functions.cleaning import Cleaning, words
from hushmark.functions.python_cleaner import PythonCleaner
from hushmark.functions.reuse import built_once

KINDS = ("char_ngrams", "words")


@dataclass(frozen=True)
class Features:
    """Feature extraction configuration, stored with each model.

    Character n-grams need no word segmenter and still overlap when a word is misspelled or obfuscated with dots or
    asterisks.
    """

    cleaning: Cleaning = Cleaning()
    ngram_min: int = 2
    ngram_max: int = 4
    kind: str = "char_ngrams"

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown kind of features {self.kind!r}; choose one of {list(KINDS)}."
            )
        if not 1 <= self.ngram_min <= self.ngram_max:
            raise ValueError(
                f"Need 1 <= ngram_min <= ngram_max, got {self.ngram_min} and {self.ngram_max}."
            )

    @built_once
    def extract(self, cleaned_text: Column | str) -> Column:
        """Extract all features from an already cleaned text or word, including duplicates.

        A word that is shorter than the smallest n-gram, even after padding, is emitted as a single feature.
        """
        if self.kind == "words":
            return words(cleaned_text)
        ngram_arrays = [
            _char_ngrams(cleaned_text, size)
            for size in range(self.ngram_min, self.ngram_max + 1)
        ]
        if self.ngram_min > 3:
            ngram_arrays.append(
                _windows(cleaned_text, f" [^ ]{{1,{self.ngram_min - 3}}} ")
            )
        return concat(*ngram_arrays)

    def to_dict(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        settings = asdict(self)
        if not self.cleaning.function:
            del settings["cleaning"]["function"]
        return settings

    @classmethod
    def from_dict(cls, settings: dict) -> Features:
        """Deserialize the output of ``to_dict``. Raise ``ArtifactError`` if its cleaning function cannot be loaded."""
        cleaning = dict(settings["cleaning"])
        if "function" in cleaning:
            cleaning["function"] = PythonCleaner(**cleaning["function"])
            cleaning["function"].load()
        return cls(**{**settings, "cleaning": Cleaning(**cleaning)})


@dataclass(frozen=True)
class Scaling:
    """Feature count scaling for linear models: binarization (``presence``), L2 norm (``unit_length``), or both."""

    presence: bool = False
    unit_length: bool = False

    def apply(self, counts: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Scale positive counts. ``text_indices`` holds the index of the text that each count belongs to."""
        values = np.ones(len(counts)) if self.presence else counts.astype(float)
        return (
            values / np.sqrt(np.bincount(text_indices, values**2))[text_indices]
            if self.unit_length
            else values
        )


def _char_ngrams(cleaned_text: Column | str, size: int) -> Column:
    """Extract n-grams of ``size`` code points from each word, padded with a space on both sides."""
    if size == 1:
        return regexp_extract_all(
            regexp_replace(cleaned_text, "([^ ]+) ?", " $1 "), lit("(?s)."), 0
        )
    # An n-gram stays within one padded word when spaces occur only at its ends.
    return _windows(
        cleaned_text, "(?!  ).." if size == 2 else f".{'[^ ]' * (size - 2)}."
    )


def _windows(cleaned_text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in the padded text, including overlapping matches.

    A lookahead is linear in the text length, whereas substring() rescans a UTF-8 string from the start on every call.
    """
    return regexp_extract_all(
        concat(lit(" "), cleaned_text, lit(" ")), lit(f"(?s)(?=({pattern}))."), 1
    )
