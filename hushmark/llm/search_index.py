"""Index for ranked search: blocks of document signatures and the corpus statistics needed for scoring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from hushmark.functions.numeric import total
from hushmark.llm.batches import slices, sanitize_text
from hushmark.llm.signatures import SignatureBlock, hash_terms, frequency_level_keys
from hushmark.llm.texts import (
    WORD_NORMALIZATION_TABLE,
    WORD_BYTES,
    PackedTexts,
    byte_lookup_table,
    offsets_to_parent_indices,
)
from hushmark.operators.frames import column, prefetch_batches
from hushmark.sources.scratch import ScratchStore

# Gives a Bloom filter false positive rate of about 1 in 300.
BITS_PER_KEY = 12

_IS_WORD_BYTE = byte_lookup_table(WORD_BYTES)
_ENTRY_SCHEMA = "lengths ARRAY<BIGINT>, slices BINARY, term BINARY, df BIGINT"
# Approximate number of keys a task buffers before grouping its documents into blocks.
_KEYS_PER_FLUSH = 2**21
_MAX_BLOCK_DOCS = 1024


@dataclass(frozen=True)
class SearchIndex:
    """A query-independent index that can be written and read as a regular table. It stores no document text.

    Each row is either a block (``ids``, their ``lengths`` in terms, and signature ``slices``) or a ``term`` with its
    document frequency ``df`` over part of the corpus. Two indexes can therefore be merged by taking the union of their
    rows.
    """

    entries: DataFrame

    @property
    def blocks(self) -> DataFrame:
        """The signature block rows."""
        return self.entries.where(col("slices").isNotNull()).select(
            "ids", "lengths", "slices"
        )

    def size(self) -> tuple[int, int]:
        """Return the number of documents with at least one term and their total term count, including repeats."""
        return tuple(
            self.entries.select(explode("lengths").alias("n"))
            .agg(count("n"), total("n"))
            .first()
        )

    def document_frequencies(self, terms: pa.Array) -> dict[bytes, int]:
        """Return document frequencies, omitting unindexed terms. ``terms`` must be small enough to broadcast."""
        lookup_terms = self.entries.sparkSession.createDataFrame(
            pa.table({"term": terms})
        )
        counts = (
            self.entries.join(broadcast(lookup_terms), "term", "left_semi")
            .groupBy("term")
            .agg(F.sum("df"))
        )
        return {bytes(term): doc_freq for term, doc_freq in counts.collect()}


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_key: int = BITS_PER_KEY,
) -> SearchIndex:
    """Index every row with at least one term, in a single pass and without a shuffle.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks group documents of
    similar size, so a very long text gets a wide signature without affecting those of shorter texts. Lowering
    ``bits_per_key`` makes the index smaller and searches slower, but does not affect results.
    """
    texts = docs.select(column(id_col), sanitize_text(text_col)).toDF("id", "text")
    schema = StructType(
        [
            StructField("ids", ArrayType(texts.schema["id"].dataType)),
            *StructType.fromDDL(_ENTRY_SCHEMA),
        ]
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, terms in _buffer_analysed_slices(prefetch_batches(batches)):
            doc_freqs = terms.group_by("term", use_threads=False).aggregate(
                [("df", "sum")]
            )
            for rows in (
                *_blocks(documents, bits_per_key),
                doc_freqs.rename_columns({"df_sum": "df"}),
            ):
                yield from pa.concat_tables(
                    [empty_table, rows], promote_options="default"
                ).to_batches(2**16)

    return SearchIndex(
        ScratchStore(docs.sparkSession, "search-index").write(
            texts.mapInArrow(index_partition, schema)
        )
    )


def _buffer_analysed_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterable[pa.Table]]:
    """Yield document and term tables, buffering consecutive slices until there are enough keys to fill blocks."""
    buffer, n_keys = [], 0
    for rows in (batch[part] for batch in batches for part in slices(batch["text"])):
        buffer.append(_analyse_rows(rows))
        n_keys += buffer[-1][0]["keys"].nbytes // 8
        if n_keys >= _KEYS_PER_FLUSH:
            yield map(pa.concat_tables, zip(*buffer))
            buffer, n_keys = [], 0
    if buffer:
        yield map(pa.concat_tables, zip(*buffer))


def _analyse_rows(rows: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
    """Tokenize rows into (``id``, ``length``, ``keys``) and (``term``, ``df``) tables, skipping rows with no terms."""
    texts = PackedTexts.of(rows["text"])
    words = PackedTexts(
        np.frombuffer(
            texts.data.tobytes().translate(WORD_NORMALIZATION_TABLE), np.uint8
        ),
        texts.offsets,
    ).words(_IS_WORD_BYTE)
    pairs, frequencies = np.unique(
        (offsets_to_parent_indices(words.offsets) << 32) + words.ids, return_counts=True
    )
    term_ids = pairs % 2**32
    lengths = np.diff(words.offsets)
    keys, key_offsets = frequency_level_keys(
        hash_terms(words.vocabulary)[term_ids], frequencies
    )
    keys = pa.ListArray.from_arrays(
        key_offsets[np.searchsorted(pairs >> 32, np.arange(len(rows) + 1))], keys
    )
    documents = pa.table({"id": rows["id"], "length": lengths, "keys": keys}).filter(
        lengths > 0
    )
    return documents, pa.table(
        {"term": words.vocabulary.cast(pa.binary()), "df": np.bincount(term_ids)}
    )


def _blocks(documents: pa.Table, bits_per_key: int) -> Iterator[pa.Table]:
    """Yield one row per signature block. Key counts within a block differ by less than a factor of sqrt(2)."""
    ids, lengths, keys = (values.combine_chunks() for values in documents.columns)
    size_classes = np.floor(2 * np.log2(keys.value_lengths().to_numpy()))
    for size_class in np.unique(size_classes):
        members = np.flatnonzero(size_classes == size_class)
        for indices in np.split(
            members, range(_MAX_BLOCK_DOCS, len(members), _MAX_BLOCK_DOCS)
        ):
            lists = (
                pa.ListArray.from_arrays([0, len(indices)], values.take(indices))
                for values in (ids, lengths)
            )
            block = SignatureBlock.build(keys.take(indices), bits_per_key)
            yield pa.table(
                [*lists, [block.slices.tobytes()]], ["ids", "lengths", "slices"]
            )
