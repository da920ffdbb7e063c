"""Align two tokenizations of the same texts, as needed to distil a model into one with a different vocabulary.

Merge Path diagonal searches split the merge of the token end offsets into chunks of equal work. A task processes its
chunks together, and each chunk of a long text is a separate row that can be assigned to any task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    inline,
    inline_outer,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hushmark.functions.numeric import total
from hushmark.llm.batches import share, slices, with_computed_columns
from hushmark.llm.joins import attach
from hushmark.llm.long_texts import split_by_size
from hushmark.llm.merge_path import find_diagonal_intersections, find_overlaps
from hushmark.llm.texts import PackedTexts, sizes_to_offsets, offsets_to_parent_indices
from hushmark.llm.tokenizer_files import Tokenizer, load_tokenizer, find_word_boundaries
from hushmark.operators.frames import join_derived, prefetch_batches, temp_column_name
from hushmark.runtime import repartition_for_fan_out
from hushmark.sources.scratch import ScratchStore

_IDS_SCHEMA = "a_ids ARRAY<INT>, b_ids ARRAY<INT>"
_LINKS_SCHEMA = "links ARRAY<STRUCT<a_id: INT, b_id: INT, n: INT>>"
_ALIGNMENT_SCHEMA = f"a_ends ARRAY<INT>, b_ends ARRAY<INT>, {_LINKS_SCHEMA}"
_CHUNK_FIELDS = ["a_from", "a_to", "b_from", "b_to", "a_lead"]
_CHUNKS_SCHEMA = (
    f"pieces ARRAY<STRUCT<{', '.join(f'{name}: INT' for name in _CHUNK_FIELDS)}>>"
)
# Each distinct word is encoded once per slice of text. Merging needs more memory per token, so it uses smaller slices.
_ENCODE_BYTES, _MERGE_TOKENS = 2**22, 2**17


def align_tokens(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_steps: int = 2**16,
    describe: bool = False,
) -> DataFrame:
    """Encode each text, prefixed with a space, with tokenizers A and B and align the tokens that cover the same bytes.

    Returns the id column, ``a_ids`` and ``b_ids``, without special tokens. A group ends at each token boundary that
    A and B share; ``a_ends`` and ``b_ends`` hold the cumulative token counts there. A link is an A token and a B token
    whose bytes overlap; ``links`` lists the distinct linked id pairs in ascending order, each with its link count
    ``n``. If ``describe`` is set, the ``groups`` column from ``describe_groups`` is added in the same pass.

    Texts that are null or empty, or do not round-trip byte for byte through both tokenizers, get empty lists. Null and
    duplicate ids are preserved, and other columns are ignored. Texts of up to ``piece_steps`` bytes are aligned within
    their partition. Longer texts are encoded there, then merged across tasks in chunks of ``piece_steps`` tokens.
    """
    aligner = share(
        docs.sparkSession,
        _Aligner(load_tokenizer(a_file), load_tokenizer(b_file), piece_steps),
    )
    short_df, long_df = (
        df.select("key", "text")
        for df in split_by_size(docs, [id_col], text_col, piece_steps)
    )
    schema = StructType(
        [
            short_df.schema["key"],
            *StructType.fromDDL(
                f"{_IDS_SCHEMA}, {_ALIGNMENT_SCHEMA}" + ", groups STRING" * describe
            ),
        ]
    )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter = _GroupFormatter()
        for rows in (
            batch[row_slice]
            for batch in prefetch_batches(batches)
            for row_slice in slices(batch["text"], _ENCODE_BYTES)
        ):
            a_ids, b_ids = aligner.value.encode(rows["text"])
            for row_slice in slices(a_ids, _MERGE_TOKENS):
                columns = [
                    a_ids[row_slice],
                    b_ids[row_slice],
                    *aligner.value.align(a_ids[row_slice], b_ids[row_slice]),
                ]
                columns += formatter.write(*columns[:4]) if describe else []
                yield pa.record_batch([rows["key"][row_slice], *columns], schema.names)

    long_aligned = _align_in_chunks(long_df, aligner)
    aligned = short_df.mapInArrow(align_batches, schema).unionByName(
        describe_groups(long_aligned) if describe else long_aligned
    )
    return aligned.select("key.*", *schema.names[1:])


def describe_groups(aligned: DataFrame) -> DataFrame:
    """Add a ``groups`` column with each group's ids formatted as ``a1,a2|b1;a3|b2,b3``, empty if there are no tokens."""
    inputs = map(col, ("a_ids", "b_ids", "a_ends", "b_ends"))
    return with_computed_columns(
        aligned,
        "groups STRING",
        _GroupFormatter().write,
        *inputs,
        slice_bytes=_MERGE_TOKENS,
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: each linked ``a_id`` and ``b_id``, with ``n_docs``, the number of rows linking them.

    ``is_best`` flags the pairs with the highest count for their A id. Counts are pre-aggregated before the shuffle.
    """
    counts = (
        aligned.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("n_docs"))
    )
    # Each window partition is bounded by the size of B's vocabulary.
    return counts.withColumn(
        "is_best", F.expr("n_docs = max(n_docs) OVER (PARTITION BY a_id)")
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` with frequency scores based on ``count_links`` over all rows. Rows without links score 0.

    ``n_links`` counts the links, ``n_best`` counts those whose pair is best (including ties), and ``count_sum`` sums
    their pairs' ``n_docs``. The input is materialized once, so drop unneeded columns first.
    """
    scratch = ScratchStore(aligned.sparkSession, "links")
    row_id_col = temp_column_name()
    materialized = scratch.write(
        aligned.withColumn(row_id_col, monotonically_increasing_id())
    )
    counts = scratch.write(count_links(materialized))
    links = attach(
        materialized.select(row_id_col, inline_outer("links")),
        counts,
        ["a_id", "b_id"],
        row_id_col,
        counts.count(),
    )
    n = col("n").cast("long")
    aggregations = {
        "n_links": total(n),
        "n_best": total(when(col("is_best"), n)),
        "count_sum": total(n * col("n_docs")),
    }
    scores = links.groupBy(row_id_col).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return join_derived(
        materialized.drop("links", *aggregations), scores, [row_id_col]
    ).drop(row_id_col)


def _align_in_chunks(texts: DataFrame, aligner: Broadcast) -> DataFrame:
    """Split each text's merge into chunks, align the chunks across tasks, and combine the results per text."""
    chunked = with_computed_columns(
        texts,
        f"{_IDS_SCHEMA}, {_CHUNKS_SCHEMA}",
        lambda text: aligner.value.encode_and_cut(text),
        col("text"),
    )
    with_row_ids = chunked.drop("text").withColumn("row", monotonically_increasing_id())
    encoded = ScratchStore(texts.sparkSession, "tokens").write(with_row_ids)

    chunks = encoded.select("row", "a_ids", "b_ids", inline("pieces"))
    # Each chunk also needs one lookahead token from both A and B.
    chunk_tokens = {
        f"{side}_ids": F.expr(
            f"slice({side}_ids, {side}_from + 1, {side}_to - {side}_from + 1)"
        )
        for side in "ab"
    }
    chunks = repartition_for_fan_out(
        chunks.withColumns(chunk_tokens), "row", "a_from", "b_from"
    )
    inputs = col("a_ids"), col("b_ids"), struct(*_CHUNK_FIELDS)
    aligned_chunks = with_computed_columns(
        chunks, _ALIGNMENT_SCHEMA, lambda *arrays: aligner.value.walk(*arrays), *inputs
    )

    # A group that spans chunks ends at the next shared token boundary, whichever chunk contains it.
    aggregations = (
        sort_array(flatten(collect_list(name))).alias(name)
        for name in ("a_ends", "b_ends", "links")
    )
    combined = join_derived(
        encoded.drop("pieces"),
        aligned_chunks.groupBy("row").agg(*aggregations),
        ["row"],
    ).drop("row")
    return with_computed_columns(
        combined,
        _LINKS_SCHEMA,
        lambda links: [aligner.value.add_up(links)],
        col("links"),
    )


@dataclass(frozen=True)
class _Aligner:
    """Tokenizes and aligns texts within a single task."""

    a: Tokenizer
    b: Tokenizer
    piece_steps: int

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the A and B token ids of each text."""
        prefixed = PackedTexts.of(
            [
                b" " + text if text else b""
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
        words = prefixed.cut(
            find_word_boundaries(prefixed)
            & (self.a.keeps_words_apart and self.b.keeps_words_apart)
        )
        dict_encoded = words.to_arrow().dictionary_encode()
        word_offsets = np.searchsorted(words.offsets, prefixed.offsets)
        ids_by_word = [
            tokenizer.encode(PackedTexts.of(dict_encoded.dictionary))
            for tokenizer in (self.a, self.b)
        ]

        is_lossy_word = (
            pc.or_(*(ids.is_null() for ids in ids_by_word))
            .take(dict_encoded.indices)
            .to_numpy(zero_copy_only=False)
        )
        is_lossless_text = np.diff(sizes_to_offsets(is_lossy_word)[word_offsets]) == 0
        valid_indices = dict_encoded.indices.filter(
            np.repeat(is_lossless_text, np.diff(word_offsets))
        )
        valid_offsets = sizes_to_offsets(np.diff(word_offsets) * is_lossless_text)
        ordered_ids = (ids.take(valid_indices) for ids in ids_by_word)
        return [
            pa.ListArray.from_arrays(ids.offsets.take(valid_offsets), ids.values)
            for ids in ordered_ids
        ]

    def align(self, a_lists: pa.ListArray, b_lists: pa.ListArray) -> list[pa.ListArray]:
        """Return the group ends and links of whole texts, concatenated into one merge whose chunks may span texts."""
        (a_ids, a_offsets), (b_ids, b_offsets) = _flatten_lists(
            a_lists
        ), _flatten_lists(b_lists)
        overlaps = find_overlaps(*self._offsets(a_ids, b_ids), len(a_ids) + len(b_ids))
        group_offsets = np.searchsorted(overlaps.a_ends, a_offsets, "right")
        ends = [
            pa.ListArray.from_arrays(
                group_offsets,
                ends - offsets[:-1].astype(np.int32).repeat(np.diff(group_offsets)),
            )
            for ends, offsets in (
                (overlaps.a_ends, a_offsets),
                (overlaps.b_ends, b_offsets),
            )
        ]
        link_offsets = np.searchsorted(overlaps.a_tokens, a_offsets)
        return [
            *ends,
            self._tally(
                a_ids[overlaps.a_tokens], b_ids[overlaps.b_tokens], link_offsets
            ),
        ]

    def encode_and_cut(self, texts: pa.Array) -> list:
        """Return each text's token ids and at least one chunk: its token ranges and A's start offset relative to B's."""
        (a_lists, b_lists), chunks = self.encode(texts), []
        for a_ids, b_ids in zip(a_lists, b_lists):
            (a_offsets, b_offsets), n_steps = self._offsets(
                a_ids.values, b_ids.values
            ), len(a_ids) + len(b_ids)
            diagonals = np.append(
                np.arange(0, max(n_steps, 1), self.piece_steps), n_steps
            )
            a_splits = find_diagonal_intersections(a_offsets, b_offsets, diagonals)
            b_splits = diagonals - a_splits
            chunks.append(
                list(
                    zip(
                        a_splits,
                        a_splits[1:],
                        b_splits,
                        b_splits[1:],
                        a_offsets[a_splits] - b_offsets[b_splits],
                    )
                )
            )
        return [a_lists, b_lists, chunks]

    def walk(
        self, a_lists: pa.ListArray, b_lists: pa.ListArray, chunks: pa.StructArray
    ) -> list:
        """Return each chunk's group ends, relative to the start of the text, and its links."""
        a_ends, b_ends, links = [], [], []
        for a_list, b_list, chunk in zip(a_lists, b_lists, chunks.to_pylist()):
            a_from, a_to, b_from, b_to, a_lead = chunk.values()
            a_ids = a_list.values.to_numpy()
            b_ids = b_list.values.to_numpy()
            a_offsets, b_offsets = self._offsets(a_ids, b_ids)
            overlaps = find_overlaps(
                a_offsets + a_lead, b_offsets, a_to - a_from + b_to - b_from
            )
            a_ends.append(overlaps.a_ends + a_from)
            b_ends.append(overlaps.b_ends + b_from)
            links.append(
                self._tally(
                    a_ids[overlaps.a_tokens],
                    b_ids[overlaps.b_tokens],
                    np.array([0, len(overlaps.a_tokens)]),
                )
            )
        return [a_ends, b_ends, pa.concat_arrays(links)]

    def add_up(self, lists: pa.ListArray) -> pa.ListArray:
        """Sum the counts of duplicate id pairs within each sorted list of links."""
        a_ids, b_ids, counts = (field.to_numpy() for field in lists.flatten().flatten())
        keys = self._keys(
            a_ids, b_ids, sizes_to_offsets(lists.value_lengths().to_numpy())
        )
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return self._links(
            keys[run_starts], np.add.reduceat(counts, run_starts), len(lists)
        )

    def _offsets(
        self, a_ids: np.ndarray, b_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return sizes_to_offsets(self.a.sizes[a_ids]), sizes_to_offsets(
            self.b.sizes[b_ids]
        )

    def _tally(
        self, a_ids: np.ndarray, b_ids: np.ndarray, list_offsets: np.ndarray
    ) -> pa.ListArray:
        return self._links(
            *np.unique(self._keys(a_ids, b_ids, list_offsets), return_counts=True),
            len(list_offsets) - 1,
        )

    def _keys(
        self, a_ids: np.ndarray, b_ids: np.ndarray, list_offsets: np.ndarray
    ) -> np.ndarray:
        """Encode each link as an integer key that sorts by list index, A id and B id."""
        return (
            offsets_to_parent_indices(list_offsets) * len(self.a.sizes) + a_ids
        ) * len(self.b.sizes) + b_ids

    def _links(
        self, keys: np.ndarray, counts: np.ndarray, n_lists: int
    ) -> pa.ListArray:
        list_indices, a_ids, b_ids = np.unravel_index(
            keys, (n_lists, len(self.a.sizes), len(self.b.sizes))
        )
        fields = [values.astype(np.int32) for values in (a_ids, b_ids, counts)]
        entries = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "n"])
        return pa.ListArray.from_arrays(
            np.searchsorted(list_indices, np.arange(n_lists + 1)), entries
        )


class _GroupFormatter:
    """Formats token groups using a lookup table of ids with their trailing delimiters, which grows on demand."""

    MARKS = (",", "|", ";", "")

    def __init__(self) -> None:
        self.written = pa.array([], pa.large_binary())

    def write(self, *lists: pa.ListArray) -> list[pa.Array]:
        """Format each row's groups as a string."""
        (a_ids, a_offsets), (b_ids, b_offsets), (a_ends, group_offsets), (b_ends, _) = (
            map(_flatten_lists, lists)
        )
        n_ids = max(a_ids.max(initial=0), b_ids.max(initial=0)) + 1
        if len(self.written) < n_ids * len(self.MARKS):
            delimited_ids = [
                f"{id_}{delimiter}"
                for id_ in range(2 * n_ids)
                for delimiter in self.MARKS
            ]
            self.written = pa.array(delimited_ids, pa.large_binary())

        n_groups = np.diff(group_offsets)
        a_ends = a_ends + np.repeat(a_offsets[:-1], n_groups)
        b_ends = b_ends + np.repeat(b_offsets[:-1], n_groups)
        b_starts = a_ends + np.append(0, b_ends)[:-1]
        group_ends = a_ends + b_ends
        row_offsets = a_offsets + b_offsets
        is_side_boundary = np.zeros(row_offsets[-1] + 1, bool)
        is_side_boundary[b_starts] = is_side_boundary[group_ends] = True
        is_b = np.logical_xor.accumulate(is_side_boundary[:-1])
        lookup_indices = np.empty(row_offsets[-1], np.int32)
        lookup_indices[np.flatnonzero(~is_b)], lookup_indices[np.flatnonzero(is_b)] = (
            a_ids,
            b_ids,
        )
        lookup_indices *= len(self.MARKS)
        lookup_indices[b_starts - 1] += 1
        lookup_indices[group_ends - 1] += 2
        lookup_indices[row_offsets[1:][n_groups > 0] - 1] += 1
        text = PackedTexts.of(self.written.take(lookup_indices))
        return [
            PackedTexts(text.data, text.offsets[row_offsets])
            .to_arrow()
            .cast(pa.string())
        ]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )
