"""A persistent ID index for deduplicating arbitrarily late records without unbounded streaming state."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
    transform,
    unix_micros,
)

from hushmark.functions.numeric import total
from hushmark.operators.frames import drop_exact_duplicates, join_derived
from hushmark.operators.id_filters import estimate_broadcast_bytes, filter_by_ids
from hushmark.runtime import materialize
from hushmark.sources.tables import Table

# Maximum number of time ranges covering a batch. Ranges are split at the largest gaps between its minute buckets.
_MAX_PERIODS = 32
_MINUTE_MICROS = 60_000_000


class BatchSummary(NamedTuple):
    """A batch's timestamped ``ids``, their time ranges (``periods``), ``size`` (count, bytes) and total ``weight``."""

    ids: DataFrame
    periods: list[tuple[int, int]]
    size: tuple[int, int]
    weight: int


class SeenIds:
    """A table of processed IDs, sorted by a timestamp column (``moment``) that duplicates share with the original.

    Each batch reads only the Parquet pages that overlap its time ranges and filters them map-side by its own IDs.
    Shuffle volume therefore scales with the batch, not with the number of IDs already stored for the same days.

    Every action on a micro-batch rereads all its columns from the source, so the processing steps share one cached
    summary, ``outline``. It also sums the rows' ``weight``, which callers can use for task sizing.
    """

    def __init__(
        self, key: str, timestamp_col: str, weight: Column | None = None
    ) -> None:
        self.key = key
        self.moment = timestamp_col
        self._weight = lit(1) if weight is None else weight
        self.outline = lru_cache(maxsize=1)(self._outline)

    def new_rows(self, folder: str, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows not seen in earlier batches, deduplicated and partitioned by ID."""
        deduped = drop_exact_duplicates(batch, self.key)
        return (
            join_derived(
                deduped, self.earlier_ids(folder, batch), [self.key], "left_anti"
            )
            if batch_id
            else deduped
        )

    def earlier_ids(self, folder: str, batch: DataFrame) -> DataFrame:
        """Return the batch's IDs that are already in the index."""
        ids, time_ranges, size, _ = self.outline(batch)
        time_filter = " OR ".join(
            f"moment BETWEEN {start}L AND {end}L" for start, end in time_ranges
        )
        candidate_ids = (
            self._table(batch, folder)
            .read()
            .filter(time_filter or "false")
            .select(self.key)
        )
        return filter_by_ids(candidate_ids, self.key, ids.select(self.key), size=size)

    def add(self, folder: str, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's IDs to the index. Sorting lets later scans skip pages outside their time ranges."""
        self._table(batch, folder).add(
            self.outline(batch).ids.distinct().sortWithinPartitions("moment"), batch_id
        )

    def _outline(self, batch: DataFrame) -> BatchSummary:
        ids = materialize(self._ids(batch))
        return BatchSummary(ids.drop("_weight"), *self._survey(ids))

    def _survey(
        self, ids: DataFrame
    ) -> tuple[list[tuple[int, int]], tuple[int, int], int]:
        """Compute the IDs' time range bounds, size and total weight. Collects only one small row to the driver."""
        spans = struct(
            F.min("moment").alias("first"), F.max("moment").alias("last")
        ).alias("span")
        size_aggs = count("*").alias("n_ids"), F.sum(
            estimate_broadcast_bytes(col(self.key))
        ).alias("n_bytes")
        weight = total("_weight").alias("_weight")
        minute_stats = ids.groupBy(floor(col("moment") / _MINUTE_MICROS)).agg(
            spans, *size_aggs, weight
        )
        size = struct(total("n_ids"), total("n_bytes")).alias("size")
        summary = minute_stats.agg(
            sort_array(collect_list("span")).alias("spans"), size, weight
        )

        spans = col("spans")
        gaps = transform(
            F.slice(spans, 2, F.size(spans)),
            lambda span, i: array(
                spans[i]["last"] - span["first"], spans[i]["last"], span["first"]
            ),
        )
        outer_bounds = array_compact(
            array(array_min(spans["first"]), array_max(spans["last"]))
        )
        largest_gaps = F.slice(sort_array(gaps), 1, _MAX_PERIODS - 1)
        outer_bounds, largest_gaps, size, weight = summary.select(
            outer_bounds, largest_gaps, "size", "_weight"
        ).first()
        bounds = sorted(
            [
                *outer_bounds,
                *(bound for _, *gap_bounds in largest_gaps for bound in gap_bounds),
            ]
        )
        return list(zip(bounds[::2], bounds[1::2])), tuple(size), weight

    def _ids(self, batch: DataFrame) -> DataFrame:
        timestamp_micros = coalesce(unix_micros(self.moment), lit(0))
        return batch.select(
            self.key, timestamp_micros.alias("moment"), self._weight.alias("_weight")
        )

    def _table(self, batch: DataFrame, folder: str) -> Table:
        return Table(batch.sparkSession, f"{folder}/seen_ids")
