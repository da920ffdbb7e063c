"""Skew-tolerant left joins against a lookup table, with the join strategy chosen from its measured size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from hushmark.functions.numeric import total
from hushmark.runtime import get_max_broadcast_bytes, materialize, parallelism

# Optional column of a lookup table: how often each key occurred when the table was built.
SUPPORT = "support"

HASH_ENTRY_BYTES = 64


def count_by_support(support_expr: str) -> Column:
    """Build the aggregate that computes ``LookupTable.support_counts`` from a SQL expression."""
    return expr(
        f"array({', '.join(f'count_if({support_expr} >= {2**power})' for power in range(40))})"
    )


class TableStats(NamedTuple):
    """Single-pass statistics of a keyed table: its size and a content digest that is independent of row order."""

    n_rows: int
    key_bytes: int
    digest: int

    @staticmethod
    def aggregate(rows: DataFrame, key: str) -> Column:
        """Build the aggregate for these fields, so callers can compute them as part of an existing scan."""
        digest = coalesce(bit_xor(xxhash64(*rows.columns)), lit(0))
        return struct(count("*"), total(octet_length(col(key).cast("string"))), digest)


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per ``key``. ``array_bytes`` bounds the size of a row excluding its key and numeric scalars.
    ``total_support`` is the sum of the ``support`` column, if present. ``support_counts``, if known, holds the
    number of rows with a support of at least 1, 2, 4 and so on."""

    rows: DataFrame
    key: str
    facts: TableStats
    array_bytes: int = 0
    total_support: int = 0
    support_counts: Sequence[int] = ()

    @classmethod
    def measure(cls, rows: DataFrame, key: str, array_bytes: int = 0) -> LookupTable:
        """Build a lookup table by materializing ``rows`` and computing their statistics."""
        rows = materialize(rows)
        support_sum = total(SUPPORT) if SUPPORT in rows.columns else lit(0)
        stats, total_support = rows.agg(
            TableStats.aggregate(rows, key), support_sum
        ).first()
        return cls(rows, key, TableStats(*stats), array_bytes, total_support)

    @property
    def values(self) -> list[str]:
        """The value columns that ``attach`` adds."""
        return [name for name in self.rows.columns if name not in (self.key, SUPPORT)]

    @property
    def capacity(self) -> int:
        """The number of rows of this table that fit within ``spark.hushmark.broadcastBytes``."""
        avg_key_bytes = self.facts.key_bytes / max(self.facts.n_rows, 1)
        row_bytes = (
            HASH_ENTRY_BYTES
            + 2 * avg_key_bytes
            + 8 * len(self.rows.columns)
            + self.array_bytes
        )
        return int(get_max_broadcast_bytes(self.rows.sparkSession) / row_bytes)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the whole table fits within the broadcast limit."""
        return self.facts.n_rows <= self.capacity

    def commonest(self) -> DataFrame:
        """Return the rows with the highest support, using a cutoff that guarantees they fit within ``capacity``.

        Without ``support_counts``, only rows with over ``1 / capacity`` of the total support are returned.
        """
        for power, n_rows in enumerate(self.support_counts):
            if 0 < n_rows <= self.capacity:
                return self.rows.filter(col(SUPPORT) >= 2**power)
        if not (self.total_support and self.capacity):
            return self.rows.limit(0)
        return self.rows.filter(col(SUPPORT) > self.total_support // self.capacity)

    def attach(self, probe: DataFrame) -> DataFrame:
        """Left join the table's values onto ``probe``, with nulls for unmatched keys. Does not trigger a Spark job.

        If the table fits, it is broadcast and ``probe`` is not shuffled. Otherwise only the hot keys are
        broadcast, and the remaining rows are joined through ``fetch``.
        """
        if self.fits_broadcast:
            return probe.join(broadcast(self.rows.drop(SUPPORT)), self.key, "left")
        hot_rows = broadcast(self.commonest().drop(SUPPORT))
        remaining = self.fetch(
            probe.join(hot_rows, self.key, "left_anti"), probe.columns
        ).select(*probe.columns, "_found.*")
        return probe.join(hot_rows, self.key).unionByName(remaining)

    def fetch(self, probe: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add the table's values as the struct ``_found``, without a broadcast. ``probe`` is computed once.

        Probe rows are repartitioned by salted key to spread hot keys across tasks. Each distinct salted key is looked
        up once, and the result is joined back. A bucketed lookup table is not shuffled at all. The salt is a hash of
        ``spread_by``, so partitioning is deterministic across task retries.
        """
        return self._answered(self._dealt(probe, spread_by), "left").drop("_salted")

    def fetch_for_owners(
        self,
        probe: DataFrame,
        keys: Sequence[str],
        summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
        n_tasks: int,
    ) -> DataFrame:
        """Look up values as in ``fetch``, aggregate them and join the aggregates onto their parent rows.

        Per ``keys``, ``probe`` has one wide parent row (the owner) with a null lookup key, and narrow rows to look up.
        ``summarize`` aggregates the matched rows to one row per group of the columns it is given. Each parent is
        returned with its aggregates, or nulls if nothing matched. The aggregates are co-partitioned with the parents,
        so the wide rows are shuffled only once.
        """
        partitioned = self._dealt(probe, keys, n_tasks)
        key = col(self.key)
        matched = self._answered(partitioned.filter(key.isNotNull()), "inner")
        parent_key = struct(*keys)
        parent_hash = xxhash64(xxhash64(*keys))
        matched = matched.withColumns(
            {"_lane": parent_hash, "_owner": parent_key}
        ).repartition(n_tasks, "_lane")
        summaries = summarize(matched, ["_lane", "_owner"]).hint("merge")
        joined = partitioned.filter(key.isNull()).join(
            summaries, _salted_join_condition(parent_key, "_owner"), "left"
        )
        return joined.drop("_salted", "_lane", "_owner")

    def _dealt(
        self, probe: DataFrame, spread_by: Sequence[str], n_tasks: int | None = None
    ) -> DataFrame:
        key = col(self.key)
        salt = xxhash64(*spread_by)
        salt = when(key.isNull(), salt).otherwise(
            pmod(salt, lit(4 * parallelism(probe.sparkSession)))
        )
        salted = probe.select(
            xxhash64(key, salt).alias("_salted"), struct("*").alias("_probe")
        )
        partitioned = (
            salted.repartition(n_tasks, "_salted")
            if n_tasks
            else salted.repartition("_salted")
        )
        # The generator blocks Catalyst's predicate pushdown and column pruning, so all consumers reuse one shuffle.
        return partitioned.select("_salted", inline(array("_probe")))

    def _answered(self, partitioned: DataFrame, how: str) -> DataFrame:
        key = col(self.key)
        matched = (
            partitioned.select("_salted", key)
            .distinct()
            .join(self.rows.hint("merge"), self.key)
        )
        salted_lookup = matched.select("_salted", key, struct(*self.values)).toDF(
            "_lane", "_asked", "_found"
        )
        return partitioned.join(
            salted_lookup.hint("merge"), _salted_join_condition(key, "_asked"), how
        ).drop("_lane", "_asked")


def _salted_join_condition(value: Column, other_col: str) -> Column:
    # Use between() because an equality would make the value another join key and force an extra shuffle.
    return (col("_salted") == col("_lane")) & value.between(
        col(other_col), col(other_col)
    )
