"""Detect obfuscated spelling in real comments, whether abusive or benign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from hushmark.functions.cleaning import Cleaning
from hushmark.operators.frames import with_columns_no_inline

# Letters used in chat abbreviations such as "vcl".
CONSONANTS = "bcdđfghjklmnpqrstvwxz"

# One regex per obfuscation type, applied to text cleaned without collapsing repeated characters.
OBFUSCATION_PATTERNS = {
    "spaced": r"(?:\A| )\p{L} \p{L}(?: |\z)",
    "dotted": r"(?:\A|\P{L})\p{L}\.\p{L}(?:\P{L}|\z)",
    "elongated": r"(\p{L})\1\1",
    "abbreviated": rf"(?:\A| )(?:[^\p{{L}} ]*+[{CONSONANTS}]){{2}}[{CONSONANTS}[^\p{{L}} ]]*+(?: |\z)",
    "starred": r"\*\p{L}|\p{L}\*",
    "digits": r"[0-9]\p{L}|\p{L}[0-9]",
}


def detect_obfuscations(df: DataFrame) -> DataFrame:
    """Emit each row once per obfuscation type found in its ``text``, with the type in ``note``. Needs no shuffle."""
    cleaned = with_columns_no_inline(
        df, _cleaned=Cleaning(skip=("runs",)).clean("text")
    )
    matches = (
        when(col("_cleaned").rlike(pattern), name)
        for name, pattern in OBFUSCATION_PATTERNS.items()
    )
    return cleaned.withColumn("note", explode(array_compact(array(*matches)))).drop(
        "_cleaned"
    )
