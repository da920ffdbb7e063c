"""Read and write bucketed Parquet tables, which can be joined on the bucket key without being shuffled.

Spark only reads bucketing metadata from its catalog, so both functions temporarily register the folder as an external
table. Dropping the table does not delete the data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hushmark.sources import files


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write ``df`` to a new folder, bucketed and sorted by ``key``, with one file per bucket."""
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(df.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed`` with the same ``key`` and ``n_buckets``."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    table_spec = f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {table_spec}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"hushmark_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
