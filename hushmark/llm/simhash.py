"""Near-duplicate detection with 64-bit SimHash fingerprints.

A fingerprint is embedded as a point whose coordinates are the bit counts of its segments. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.

The range join buckets points into unit grids over subsets of the axes. Points within distance d differ on at most d of
g groups of axes, so they share a cell in the grid over some g - d groups. Only points that share a cell are compared:
first by Manhattan distance, then by Hamming distance. There are no false negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hushmark.llm.batches import slices, sanitize_text, with_computed_columns
from hushmark.llm.components import connected_components
from hushmark.llm.joins import attach
from hushmark.llm.texts import PackedTexts, sizes_to_offsets, offsets_to_parent_indices
from hushmark.operators.frames import column
from hushmark.operators.id_filters import filter_by_ids
from hushmark.runtime import repartition_for_fan_out, materialize

FINGERPRINT_BITS = 64
SEED = 42
# Comparing a point with this many others costs about as much as shuffling it into one more grid.
_COMPARISONS_PER_SHUFFLED_ROW = 200


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. ``shingle_words`` and ``max_distance`` determine the result; the rest only affect performance.

    A cell with more than ``block_size`` distinct fingerprints is split into blocks of about that size.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    block_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.max_distance < FINGERPRINT_BITS // self.segment_bits - 1
        ):
            raise ValueError(
                "segment_bits must be 2, 4 or 8 and leave at least max_distance + 2 segments."
            )
        if self.shingle_words < 1 or self.block_size < 1:
            raise ValueError("shingle_words and block_size must be positive.")

    def point(self, fingerprint: Column) -> Column:
        """Replace each segment with its bit count in unary, so that Manhattan distance is ``bit_count(a ^ b)``."""
        unary = array(
            *(lit(2**count - 1).cast("long") for count in range(self.segment_bits + 1))
        )
        coordinates = []
        for shift in range(0, FINGERPRINT_BITS, self.segment_bits):
            segment = shiftrightunsigned(fingerprint, shift).bitwiseAND(
                2**self.segment_bits - 1
            )
            coordinates.append(shiftleft(get(unary, bit_count(segment)), shift))
        return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)

    def grids(self, n_points: int) -> list[int]:
        """Return the bit mask that selects each grid's axes. Larger inputs justify more and finer grids."""
        width = self.segment_bits
        distance = self.max_distance
        axes = [(2**width - 1) << shift for shift in range(0, FINGERPRINT_BITS, width)]
        collision_probability = comb(2 * width, width) / 4**width

        def estimate_cost(n_groups: int) -> float:
            cell_size = n_points * collision_probability ** (
                len(axes) * (1 - distance / n_groups)
            )
            return comb(n_groups, distance) * (
                _COMPARISONS_PER_SHUFFLED_ROW + cell_size
            )

        n_groups = min(range(distance + 2, len(axes) + 1), key=estimate_cost)
        groups = [sum(axes[start::n_groups]) for start in range(n_groups)]
        masks = [
            reduce(operator.or_, subset)
            for subset in combinations(groups, n_groups - distance)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def with_fingerprints(
    docs: DataFrame, settings: SimHash = SimHash(), text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a BIGINT in which a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text shorter
    than a shingle is treated as one shingle, and a null or blank text has fingerprint zero.
    """
    compute = partial(_compute_fingerprints, size=settings.shingle_words)
    return with_computed_columns(
        docs, "fingerprint BIGINT", compute, sanitize_text(text_col), slice_bytes=2**18
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``fingerprint`` and ``component_id`` of each input row. Other columns are ignored.

    ``component_id`` is the smallest id in the row's connected component, where edges join fingerprints that differ by
    at most ``max_distance`` bits. Rows with a null id are matched like any other; ``component_id`` is null only if
    every id in the component is null.
    """
    clustered_df = _with_representatives(docs, settings, id_col, text_col)
    return clustered_df.select(
        col("id").alias(id_col), "fingerprint", col("leader.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties are broken by the smallest fingerprint, then the smallest text.
    """
    clustered_df = _with_representatives(docs, settings, id_col, text_col)
    is_representative = col("id").eqNullSafe(col("leader.id")) & (
        col("fingerprint") == col("leader.fingerprint")
    )
    id_stats_df = clustered_df.groupBy("id").agg(
        F.count("*").alias("n_rows"), bool_or(is_representative).alias("leads")
    )
    duplicate_ids_df = materialize(id_stats_df.filter("n_rows > 1 OR NOT leads"))
    deduplicated_df = filter_by_ids(
        docs, id_col, duplicate_ids_df.select("id"), keep=False
    )
    tied_ids_df = duplicate_ids_df.filter("leads").select("id")
    if tied_ids_df.isEmpty():
        return deduplicated_df

    # A non-unique id does not identify the representative row, so recompute those rows' fingerprints to break the tie.
    tied_df = filter_by_ids(docs, id_col, tied_ids_df).select(
        column(id_col), sanitize_text(text_col), struct("*")
    )
    tied_df = with_fingerprints(tied_df.toDF("id", "text", "row"), settings)
    tied_df = tied_df.groupBy(struct("id", "fingerprint").alias("key")).agg(
        min_by("row", "text").alias("row")
    )
    representatives_df = (
        filter_by_ids(clustered_df.filter(is_representative), "id", tied_ids_df)
        .select(struct("id", "fingerprint"))
        .distinct()
    )
    return deduplicated_df.union(
        filter_by_ids(tied_df, "key", representatives_df).select("row.*")
    )


def _with_representatives(
    docs: DataFrame, settings: SimHash, id_col: str, text_col: str
) -> DataFrame:
    """Return ``id``, ``fingerprint`` and ``leader``, a struct with the group representative's id and fingerprint."""
    texts = docs.select(column(id_col), column(text_col)).toDF("id", "text")
    fingerprints_df = materialize(with_fingerprints(texts, settings).drop("text"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("n_rows")
        )
    )
    edges_df = link_fingerprints(distinct_df.select("fingerprint"), settings)
    components_df = connected_components(edges_df).toDF("fingerprint", "root")

    sort_key = struct(col("id").isNull().alias("has_no_id"), "id", "fingerprint")
    duplicates_df = distinct_df.join(
        components_df.hint("merge"), "fingerprint", "left"
    ).filter("n_rows > 1 OR root IS NOT NULL")
    duplicates_df = materialize(
        duplicates_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    n_duplicates = duplicates_df.count()
    min_keys_df = duplicates_df.groupBy("root").agg(F.min(sort_key).alias("leader"))
    representatives_df = attach(
        duplicates_df, min_keys_df, ["root"], "fingerprint", n_duplicates
    ).select("fingerprint", "leader")
    return attach(
        fingerprints_df, representatives_df, ["fingerprint"], "id", n_duplicates
    ).withColumn("leader", coalesce("leader", sort_key))


def link_fingerprints(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return a reduced edge list over distinct fingerprints with the same components as the full similarity graph."""
    masks = array(
        *(lit(mask).cast("long") for mask in settings.grids(fingerprints.count()))
    )
    points_df = repartition_for_fan_out(fingerprints, "fingerprint").withColumn(
        "point", settings.point(col("fingerprint"))
    )
    bucketed_df = points_df.select("*", explode(masks).alias("axes"))
    cell = xxhash64("axes", col("point").bitwiseAND(col("axes")))
    bucketed_df = bucketed_df.select("fingerprint", "point", cell.alias("cell"))

    block_counts_df = bucketed_df.groupBy("cell").agg(
        ceil(F.count("*") / settings.block_size).alias("n_blocks")
    )
    skewed_cells_df = materialize(block_counts_df.filter("n_blocks > 1"))
    bucketed_df = attach(
        bucketed_df, skewed_cells_df, ["cell"], "fingerprint", skewed_cells_df.count()
    ).fillna(1, "n_blocks")

    # Each pair of blocks in a cell forms one tile, which splits a skewed cell into many tasks of bounded size.
    block = pmod(xxhash64("fingerprint"), col("n_blocks"))
    other_block = col("other")
    bucketed_df = bucketed_df.select(
        "*", explode(sequence(lit(0), col("n_blocks") - 1)).alias("other")
    )
    tiles = bucketed_df.groupBy(
        "cell",
        least(block, other_block) * col("n_blocks") + greatest(block, other_block),
    )
    tiles = tiles.agg(collect_list(struct("fingerprint", "point")).alias("members"))
    find_edges = partial(_link_tiles, max_distance=settings.max_distance)
    return (
        tiles.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(find_edges, "node BIGINT, root BIGINT")
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> list[np.ndarray]:
    normalized = PackedTexts.of(
        [
            b" ".join([*text.lower().split(), b""])
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )
    word_starts = np.concatenate([[0], np.flatnonzero(normalized.data == ord(" ")) + 1])
    word_offsets = np.searchsorted(word_starts, normalized.offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    offsets = sizes_to_offsets(n_shingles)
    text_indices = offsets_to_parent_indices(offsets)
    first_words = np.arange(len(text_indices)) + (word_offsets - offsets)[text_indices]
    starts = word_starts[first_words]
    stops = word_starts[first_words + np.minimum(n_words, size)[text_indices]] - 1

    data = normalized.data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(memoryview(starts), memoryview(stops))
    hashes = np.fromiter(
        (digest(data[start:stop], SEED) for start, stop in spans),
        np.uint64,
        len(starts),
    )
    fingerprints = np.zeros(len(normalized), np.uint64)
    has_shingles = n_shingles > 0
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            (hashes >> bit) & np.uint64(1), offsets[:-1][has_shingles]
        )
        fingerprints[has_shingles] |= (
            2 * bit_counts > n_shingles[has_shingles]
        ).astype(np.uint64) << bit
    return [fingerprints.view(np.int64)]


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's members pairwise and link every match to the smallest fingerprint in its local component."""
    for tiles in (
        batch[0][chunk] for batch in batches for chunk in slices(batch[0], 2**17)
    ):
        offsets = sizes_to_offsets(tiles.value_lengths().to_numpy())
        fingerprints, points = (
            field.to_numpy().view(np.uint64) for field in tiles.flatten().flatten()
        )
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))
        members = np.arange(len(points))
        n_remaining = offsets[1:][offsets_to_parent_indices(offsets)] - members - 1
        for step in range(1, n_remaining.max() + 1):
            members = members[n_remaining[members] >= step]
            candidates = members[
                np.bitwise_count(points[members] ^ points[members + step])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + step]
                )
                <= max_distance
            ]
            roots = _union_sets(
                roots, node_indices[matches], node_indices[matches + step]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair. ``roots`` maps every node to the smallest member of its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
