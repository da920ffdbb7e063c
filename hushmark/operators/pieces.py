"""Split texts into pieces that can be processed independently.

Pieces repeat far more often than whole texts. Aggregating or looking them up before cleaning and n-gram extraction
avoids most of the work without changing the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, split, when

from hushmark.functions.cleaning import Cleaning
from hushmark.functions.features import Features
from hushmark.functions.reuse import built_once
from hushmark.functions.tokens import or_empty

PIECE_COLUMNS = ("piece", "is_cleaned")


def explode_pieces(
    df: DataFrame, columns: Sequence[str], cleaning: Cleaning, text_col: str = "text"
) -> DataFrame:
    """Explode each text into one or more rows with ``columns``, a ``piece`` and an ``is_cleaned`` flag.

    Most texts are split on spaces as is. If cleaning would span a space, the text is cleaned first and then split.
    """
    raw = or_empty(text_col)
    is_cleaned = cleaning.reaches_across_spaces(raw)
    splittable_text = when(is_cleaned, cleaning.clean(text_col)).otherwise(raw)
    prepared = df.select(
        *columns, is_cleaned.alias("is_cleaned"), splittable_text.alias("_cuttable")
    )
    return prepared.select(
        *columns, explode(split("_cuttable", " ")).alias("piece"), "is_cleaned"
    )


@built_once
def cleaned_piece(cleaning: Cleaning, has_tokens: bool = False) -> Column:
    """Return each piece's cleaned form, including standalone tokens if ``has_tokens``. Nothing is cleaned twice."""
    if not cleaning.runs_python:
        return when(col("is_cleaned"), col("piece")).otherwise(cleaning.clean("piece"))
    # Spark evaluates a Python UDF for every row, even inside a conditional expression.
    cleaned_token = cleaning.clean(when(~col("is_cleaned"), col("piece")))
    return (
        when(col("is_cleaned"), col("piece")).otherwise(cleaned_token)
        if has_tokens
        else col("piece")
    )


def explode_features(df: DataFrame, features: Features) -> DataFrame:
    """Replace the ``cleaned`` column with one ``ngram`` per row, or null if a text has none.

    Exploding into words first avoids holding all n-grams of a long text in memory at once.
    """
    other_cols = [name for name in df.columns if name != "cleaned"]
    words_df = df.select(
        *other_cols, explode_outer(split("cleaned", " ")).alias("_word")
    )
    return words_df.select(
        *other_cols, explode_outer(features.extract("_word")).alias("ngram")
    )
