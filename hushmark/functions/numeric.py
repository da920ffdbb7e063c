"""Arithmetic and datetime expressions whose results do not depend on partitioning or session settings."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    rint,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)


def split_fixed_point(value: Column) -> tuple[Column, Column]:
    """Split a double into a multiple of 2^-20 and a remainder rounded to a multiple of 2^-40.

    These parts add without floating-point error, so their sums do not depend on row order or grouping.
    This matters because a threshold is a specific comment's margin, and identical texts must match it exactly.
    """
    high = rint(value * 2.0**20) * 2.0**-20
    return high, rint((value - high) * 2.0**40) * 2.0**-40


def exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum doubles deterministically using ``split_fixed_point``. Return 0 if there are no values."""
    high_sum, low_sum = (
        F.sum(part) if window is None else F.sum(part).over(window)
        for part in split_fixed_point(value)
    )
    return coalesce(high_sum + low_sum, lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability; extreme margins give exactly 0 or 1, never NaN."""
    return 1.0 / (1.0 + exp(-margin))


def softplus(margin: Column) -> Column:
    """Compute ``ln(1 + exp(margin))`` without overflow. This is the log-loss of a negative (non-toxic) example."""
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)
