"""Helpers for building sessions and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from hushmark.operators.frames import create_small_df
from hushmark.runtime import BROADCAST_SETTING

_CLUSTER_LIKE_SETTINGS = {
    BROADCAST_SETTING: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def cluster_like(spark: SparkSession) -> SparkSession:
    """Create a session with a broadcast limit too low for any model, no partition coalescing and a non-UTC time zone."""
    session = spark.newSession()
    for key, value in _CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(key, value)
    return session


def make_messages_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a messages DataFrame from texts, with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "message_id BIGINT, text STRING")


def make_labelled_df(
    spark: SparkSession, comments: Iterable[tuple[str | None, int]]
) -> DataFrame:
    """Create a comments DataFrame from (text, binary label) pairs, with sequential IDs starting at 0."""
    rows = [(comment_id, *comment) for comment_id, comment in enumerate(comments)]
    return create_small_df(spark, rows, "comment_id BIGINT, text STRING, label INT")


def in_order(df: DataFrame, column: Column | str) -> list:
    """Collect the values of a column, ordered by ``message_id``."""
    return [
        value
        for _, value in sorted(
            df.select("message_id", column).collect(), key=lambda row: row[0]
        )
    ]


def read_stored_rows(folder: str, table: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to plain nested tuples, with timestamps as seconds since the epoch."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return [
        _normalize_value(row)
        for row in (rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that two results are equal, ignoring row order. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}\nexpected {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return value.timestamp() if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-8)
    return actual == expected
