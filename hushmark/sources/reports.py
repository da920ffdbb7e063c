"""Read JSON reports as DataFrames for dashboards and run comparisons."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import BooleanType, NumericType, StructType


def read_report_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a report to one row per numeric or boolean field, with its dotted ``path`` and value (``figure``)."""
    report_df = spark.read.json(path, multiLine=True)
    metric_structs = (
        struct(
            lit(".".join(keys)).alias("path"),
            col(f"`{'`.`'.join(keys)}`").cast("double").alias("figure"),
        )
        for keys in _iter_metric_paths(report_df.schema)
    )
    return report_df.select(inline(array(*metric_structs)))


def _iter_metric_paths(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_metric_paths(field.dataType, (*parent_path, field.name))
        elif isinstance(field.dataType, (NumericType, BooleanType)):
            yield (*parent_path, field.name)
