"""Array expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst may inline a column expression wherever it is used. Inside a lambda it would then be re-evaluated
    for every element, turning linear work on a long text into quadratic work.
    """
    return transform(array(value), lambda x: func(x))[0]


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array in O(n log n), doubling the offset at each step."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(elements: Column) -> Column:
        last_step = log2(greatest(size(elements) - 0.5, lit(1.0))).cast("int")
        return aggregate(sequence(lit(0), last_step), elements, add_shifted)

    return bind(values, scan)


def value_counts(values: Column) -> Column:
    """Count each distinct non-null element, returning ``(value, n)`` structs in ascending order of value."""

    def count_runs(sorted_values: Column) -> Column:
        def count_run(start: Column, end: Column) -> Column:
            return struct(
                get(sorted_values, start).alias("value"),
                (end - start).cast("long").alias("n"),
            )

        positions = sequence(lit(0), size(sorted_values))
        boundaries = F.filter(
            positions,
            lambda i: ~get(sorted_values, i - 1).eqNullSafe(get(sorted_values, i)),
        )
        return bind(
            boundaries,
            lambda bounds: transform(
                F.slice(bounds, 2, size(bounds)),
                lambda end, i: count_run(bounds[i], end),
            ),
        )

    return bind(sort_array(values), count_runs)
