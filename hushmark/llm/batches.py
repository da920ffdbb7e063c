"""Apply vectorized functions to text columns in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hushmark.errors import DataError
from hushmark.operators.frames import column, temp_column_name

SLICE_BYTES = 2**20
MAX_MODEL_BYTES = 256 * 2**20


def sanitize_text(name: str) -> Column:
    """Return the column as a string, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slices(values: pa.Array, max_size: int = SLICE_BYTES) -> list[slice]:
    """Split texts or lists into row slices of at most ``max_size`` bytes or items, excluding each slice's first row."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes + 1, dtype=np.int64) // max_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    ]


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Iterable],
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to Arrow slices of ``inputs`` and add the returned columns, which must be in ``schema`` order.

    Slices are sized by the first input. Only the input columns are sent to Python, and nothing is shuffled.
    """
    fields = list(arrow_schema(schema))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in slices(arrays[0], slice_bytes):
            results = zip(
                compute(*(array[row_slice] for array in arrays)), fields, strict=True
            )
            typed_arrays = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(typed_arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF as nondeterministic so Catalyst does not evaluate it again in a downstream filter.
    compute_udf = arrow_udf(
        compute_batch, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = temp_column_name()
    df = df.withColumn(result_col, compute_udf(*inputs))
    return df.withColumns(
        {field.name: col(result_col)[field.name] for field in fields}
    ).drop(result_col)


class _PickledPayload:
    """Deserializes to the object pickled in ``payload`` when a worker first reads the broadcast."""

    def __init__(self, payload: bytes) -> None:
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its serialized size, which should not depend on the corpus."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise DataError(
            f"{type(model).__name__} takes {len(payload)} bytes; at most {MAX_MODEL_BYTES} are broadcast."
        )
    return spark.sparkContext.broadcast(_PickledPayload(payload))
