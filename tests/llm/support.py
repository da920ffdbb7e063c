"""Small tables of documents. All their texts are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from hushmark.operators.frames import create_small_df
from tests.support import assert_same_rows, run_sql

_FRAGMENTS = [
    "a",
    "B",
    "ha",
    "the",
    "ing",
    "re",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x0b",
    "\xa0",
    "\x85",
    "\x1c",
    "\x00",
    "'",
    "'s",
    "'ll",
    "é",
    "É",
    "中",
    "文",
    "😀",
    "𝒜",
    "\U000323b0",
    "▁",
    "<|endoftext|>",
    "<|",
    "</s>",
    "[INST]",
    "\\",
    "-",
    "=",
    ".",
    "#",
    "1",
    "23",
]


def generate_fuzz_texts(count: int, seed: int = 1) -> list[str | None]:
    """Generate null, empty and blank texts, then random mixes of unusual characters, special tokens and long runs."""
    rng = random.Random(seed)

    def sample_fragment() -> str:
        return rng.choice(_FRAGMENTS) * rng.choice([1, 1, 1, 1, 1, 2, 3, 45])

    return [
        None,
        "",
        " \n\t",
        *(
            "".join(sample_fragment() for _ in range(rng.randrange(25)))
            for _ in range(count - 3)
        ),
    ]


def generate_prose(n_words: int, seed: int, max_syllables: int = 3) -> str:
    """Generate random sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ra", "te", "vo", "shi", "bu"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, max_syllables)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_small_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus a dotted-name column and a map column."""
    extra_cols = {name: lit("mine") for name in (*col_names, "odd.name")}
    return df.withColumns({**extra_cols, "settings": create_map(lit(1), lit(2))})


def collect_column_by_id(df: DataFrame, col_name: str) -> list:
    """Collect a column's values, ordered by the first column."""
    return [
        value
        for _, value in sorted(
            df.select(df.columns[0], col_name).collect(), key=lambda row: row[0]
        )
    ]


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame matches the SQL result on the columns the query returns."""
    expected = run_sql(query, folder)
    assert_same_rows(df.select(*expected.column_names), expected)
