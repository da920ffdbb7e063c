"""Ordered computations within groups that stay parallel under heavy data skew."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from hushmark.functions.arrays import bind
from hushmark.runtime import materialize, parallelism

_SAMPLES_PER_RANGE = 20


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each named amount, add its running total as ``<name>`` and its group total as ``all_<name>``.

    A plain window would sort each group in a single task. Instead, large groups are split into ranges of similar
    size, windows run within each range, and offsets from the other ranges are added afterwards. The input is
    checkpointed once and shuffled once. ``order_by`` is ascending and must be unique within each group.
    """
    df = materialize(df)
    fields = (
        col(name) if isinstance(name, str) else name
        for name in (*group_cols, *order_by)
    )
    key = struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))
    grouped = df.withColumn("_group", struct(*group_cols) if group_cols else lit(0))
    boundaries = (
        _RangeBoundaries.sample(grouped, key) if df.rdd.getNumPartitions() > 1 else None
    )
    ranged_df = grouped.withColumn(
        "_range", boundaries.number(key) if boundaries else lit(0)
    )

    range_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    sums |= {
        f"all_{name}": F.sum(amount).over(full_window)
        for name, amount in amounts.items()
    }
    if boundaries:
        offsets = _compute_range_offsets(
            ranged_df.filter(boundaries.in_large_group), amounts
        )
        ranged_df = ranged_df.join(broadcast(offsets), ["_group", "_range"], "left")
        sums = {
            name: range_sum + coalesce(col("_carry")[name], lit(0))
            for name, range_sum in sums.items()
        }
    return ranged_df.withColumns(sums).drop("_group", "_range", "_carry")


@dataclass(frozen=True)
class _RangeBoundaries:
    """Boundary keys that split sorted rows into several ranges per task. A group with two or more counts as large."""

    borders: Column
    n_borders: int
    in_large_group: Column

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> _RangeBoundaries | None:
        """Compute the boundaries once from a sample sized by parallelism alone. Return None if no group is large."""
        n_steps = (4 * parallelism(df.sparkSession)).bit_length()
        keys = df.select(key.alias("key"), xxhash64("_group").alias("group"))
        sample = keys.filter(
            xxhash64("key") % (1 + (df.count() >> n_steps) // _SAMPLES_PER_RANGE) == 0
        )
        sample = sample.agg(
            sort_array(collect_list(struct("key", "group"))).alias("keys")
        )
        evenly_spaced = F.filter(
            "keys", lambda _, i: i % (1 + shiftright(size("keys"), n_steps)) == 0
        )
        boundaries_json, group_hashes = sample.select(
            to_json(evenly_spaced["key"]), evenly_spaced["group"]
        ).first()
        large_groups_sql = ", ".join(
            f"{group}L" for group, count in Counter(group_hashes).items() if count > 1
        )
        if not large_groups_sql:
            return None
        boundaries = from_json(
            lit(boundaries_json), f"ARRAY<{keys.schema['key'].dataType.simpleString()}>"
        )
        return cls(
            boundaries,
            len(group_hashes),
            expr(f"xxhash64(_group) IN ({large_groups_sql})"),
        )

    def number(self, key: Column) -> Column:
        """Find the range index by binary search. It is non-decreasing in ``key`` for large groups, otherwise zero."""
        steps = lit(
            [2**power for power in reversed(range(self.n_borders.bit_length()))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(self.borders, index + step - 1) <= target, index + step
                ).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return when(self.in_large_group, bind(key, binary_search)).otherwise(0)


def _compute_range_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """For each range of a large group, sum the amounts in its preceding ranges and in all its other ranges.

    Every large group contains a boundary, so there are at most two rows per range.
    """
    subtotals = df.groupBy("_group", "_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = Window.partitionBy("_group")
    preceding_sums = [
        (F.sum(name).over(window.orderBy("_range")) - col(name)).alias(name)
        for name in amounts
    ]
    other_sums = [
        (F.sum(name).over(window) - col(name)).alias(f"all_{name}") for name in amounts
    ]
    return subtotals.select(
        "_group", "_range", struct(*preceding_sums, *other_sums).alias("_carry")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Each task shuffles only its local top ``k``."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_k(df: DataFrame, value_col: str, ties_by: str, k: int) -> DataFrame:
    """Return the ``k`` highest rows by a numeric column, ranked in ``place``. Ties sort by ``ties_by`` ascending."""
    top_df = df.orderBy(desc(value_col), ties_by).limit(k)
    ranked = sort_array(
        collect_list(struct(-col(value_col), ties_by, struct("*").alias("row")))
    )
    return top_df.select(posexplode(ranked)).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )
