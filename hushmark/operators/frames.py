"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    first,
    inline,
    lit,
    raise_error,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hushmark.errors import DataError


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``DataError`` listing the missing and available columns if ``df`` lacks any of ``names``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise DataError(f"Missing columns {missing}; the input has {df.columns}.")


def drop_exact_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``keys``, assuming rows with the same keys are identical.

    Map-side deduplication prevents a heavily duplicated key from skewing one task. Streams keep key state
    without a watermark, because duplicates can arrive arbitrarily late.
    """
    for key in keys:
        non_null_key = coalesce(key, raise_error(f"A row has no {key}."))
        # This no-op filter stops downstream joins from pushing their own null filter into only one branch of the plan.
        df = df.withColumn(key, non_null_key).where(col(key).isNotNull())
    if df.isStreaming:
        return _deduplicate_within_batches(df, list(keys)).dropDuplicates(list(keys))
    # Pack the non-key columns into one struct so plans that read the result twice reuse the same shuffle.
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return df.groupBy(*keys).agg(first(payload).alias("_row")).select(*keys, "_row.*")


def _deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, since streaming deduplication has no map-side step."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate, stream.schema)


def prefetch_batches(
    batches: Iterable[pa.RecordBatch], prefetch_bytes: int = 2**27
) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, buffering about ``prefetch_bytes`` from the JVM at a time.

    Intended for tasks that write as much as they read. A Python worker's loopback socket can deadlock when it is full
    in both directions. Buffering a typical partition in full before writing keeps reads and writes from overlapping.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= prefetch_bytes:
            yield from (buffer.popleft() for _ in range(len(buffer)))
            buffered_bytes = 0
    yield from buffer


def join_derived(
    df: DataFrame, derived: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join per-row results to their source rows. Both sides scale with the data, so neither is broadcast."""
    return df.join(derived.hint("merge"), list(keys), how)


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so Catalyst cannot inline them into downstream filters and lambdas."""
    return df.select("*", inline(array(F.struct(*alias_columns(columns)))))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def map_values(key_col: str, mapping: Mapping[str, object]) -> Column:
    """Look up each value of ``key_col`` in a small dictionary."""
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))[
        col(key_col)
    ]


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def stacked_aggregates(
    df: DataFrame,
    agg_sets: Sequence[Mapping[str, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and set of named aggregates, computed in a single pass over ``df``."""
    stacked = array(*(F.struct(*alias_columns(aggs)) for aggs in agg_sets))
    return (
        df.groupBy(*group_cols)
        .agg(stacked.alias("_lines"))
        .select(*group_cols, inline("_lines"))
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small local collection, such as settings or report rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
