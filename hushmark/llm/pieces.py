"""SentencePiece encoding and decoding, with a max-plus parallel scan for long documents.

Encoding searches for the best path through the pieces that match a text. Long documents are split into fixed-size
chunks and distributed across the cluster. Each chunk yields a transfer matrix of the best scores from every state at
its left boundary to every state at its right. Multiplying these matrices pairwise in the (max, +) semiring determines
the state at each boundary, so that every chunk can then be backtraced independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    first,
    flatten,
    length,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
)

from hushmark.llm.batches import share, slices, with_computed_columns
from hushmark.llm.long_texts import (
    aggregate_per_original_row,
    row_digest,
    split_by_size,
)
from hushmark.llm.piece_model import PieceModel, load_piece_model
from hushmark.llm.texts import PackedTexts
from hushmark.operators.frames import column
from hushmark.runtime import materialize

# Sparse matrix: entry state -> exit state -> best score.
TransferMatrix = dict[int, dict[int, float]]

_IDS_SCHEMA = "token_ids ARRAY<INT>"
_MATRIX_SCHEMA = "matrix ARRAY<STRUCT<entry: BIGINT, exit: BIGINT, score: DOUBLE>>"
_ENCODE_BYTES = 2**22


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    giant_bytes: int = 2**15,
    chunk_bytes: int = 2**12,
) -> DataFrame:
    """Tokenize each input row, returning only its ``keys``, ``n_tokens``, ``token_ids`` and ``round_trips``.

    Token ids match the sentencepiece library, without BOS or EOS tokens; null or empty text yields no tokens. Texts
    over ``giant_bytes`` are encoded in chunks of ``chunk_bytes``, and only those are shuffled.

    For unigram models, ties between paths are broken by the longer last piece, as in the library. Only a tie across a
    chunk boundary may be broken differently, though still deterministically. Otherwise neither size affects the result.

    ``round_trips`` indicates whether decoding the ids reproduces the input exactly. A model without byte fallback
    emits one unknown token per run of out-of-vocabulary characters, so those characters cannot be recovered.
    """
    model = load_piece_model(model_path)
    if chunk_bytes < 2 * model.longest_piece + 8:
        raise ValueError(
            f"chunk_bytes must be at least {2 * model.longest_piece + 8} for this model."
        )
    model_bc = share(docs.sparkSession, model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = model_bc.value.merge_unknown(
            model_bc.value.encode(PackedTexts.of(model_bc.value.normalize(texts)))
        )
        return [
            ids,
            pc.equal(model_bc.value.decode(ids), texts.cast(pa.large_binary())),
        ]

    short_docs, long_docs = split_by_size(docs, keys, text_col, giant_bytes)
    encoded = with_computed_columns(
        short_docs,
        f"{_IDS_SCHEMA}, round_trips BOOLEAN",
        encode,
        col("text"),
        slice_bytes=_ENCODE_BYTES,
    )
    encoded = encoded.drop("text").unionByName(
        _encode_long_texts(long_docs, model, model_bc, chunk_bytes)
    )
    result_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "token_ids": "token_ids",
        "round_trips": "round_trips",
    }
    columns = {key: col("key")[key] for key in keys} | result_cols
    return encoded.select(*columns.values()).toDF(*columns)


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, without a shuffle.

    Null lists decode to an empty string, control ids are skipped, null or unknown ids become the model's unknown
    marker, and invalid UTF-8 becomes U+FFFD. Decoding restores the normalised text; a literal U+2581 becomes a space.
    """
    model_bc = share(df.sparkSession, load_piece_model(model_path))
    decoded = with_computed_columns(
        df, "decoded BINARY", lambda ids: [model_bc.value.decode(ids)], column(ids_col)
    )
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def max_plus_multiply(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Combine the transfer matrices of two adjacent segments using the (max, +) product."""
    product: TransferMatrix = {entry: {} for entry in left}
    for entry, row in left.items():
        for mid, left_score in row.items():
            for exit_, right_score in right.get(mid, {}).items():
                product[entry][exit_] = max(
                    product[entry].get(exit_, -math.inf), left_score + right_score
                )
    return product


def find_boundary_states(matrices: list[TransferMatrix]) -> list[int]:
    """Return the best path's state at each boundary by reducing the matrices pairwise, then backtracing top-down."""
    if len(matrices) == 1:
        cells = (
            (score, entry, exit_)
            for entry, row in matrices[0].items()
            for exit_, score in row.items()
        )
        return list(max(cells)[1:])
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_boundary_states(
        [max_plus_multiply(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), (entry, exit_) in zip(pairs, pairwise(outer_states)):
        totals = {
            mid: score + right.get(mid, {}).get(exit_, -math.inf)
            for mid, score in left[entry].items()
        }
        states += [entry, max(totals, key=totals.__getitem__)]
    return states + outer_states[len(pairs) :]


def _encode_long_texts(
    long_docs: DataFrame, model: PieceModel, model_bc: Broadcast, chunk_bytes: int
) -> DataFrame:
    schema = long_docs.drop("text").schema.add("number", "integer")
    schema.add("before", "binary").add("body", "binary").add("after", "binary")
    chunks = long_docs.mapInArrow(
        partial(_split_into_chunks, model=model_bc, chunk_bytes=chunk_bytes), schema
    )
    # Duplicate rows produce identical chunks, which are deduplicated map-side before the shuffle distributes them.
    payload = [first(name).alias(name) for name in ("key", "before", "body", "after")]
    chunks = materialize(
        chunks.groupBy("row", "number").agg(count("*").alias("n_copies"), *payload)
    )

    def compute_matrices(
        bodies: pa.Array, left_contexts: pa.Array, right_contexts: pa.Array
    ) -> list:
        return [
            model_bc.value.transfer_matrices(
                left_contexts.to_pylist(),
                bodies.to_pylist(),
                right_contexts.to_pylist(),
            )
        ]

    def resolve_boundaries(documents: pa.Array) -> list:
        states = (
            find_boundary_states(
                [_cells_to_matrix(cells.as_py()) for cells in document.values]
            )
            for document in documents
        )
        return [
            [
                list(pairwise(state % model.longest_piece for state in doc_states))
                for doc_states in states
            ]
        ]

    matrices = with_computed_columns(
        chunks,
        _MATRIX_SCHEMA,
        compute_matrices,
        *map(col, ("body", "before", "after")),
        slice_bytes=2**18,
    )
    sorted_matrices = sort_array(collect_list(struct("number", "matrix")))["matrix"]
    documents = matrices.groupBy("row").agg(sorted_matrices.alias("matrices"))
    boundaries = with_computed_columns(
        documents,
        "borders ARRAY<STRUCT<skip: INT, overhang: INT>>",
        resolve_boundaries,
        col("matrices"),
    )
    boundaries = boundaries.select(
        "row", posexplode("borders").alias("number", "border")
    )

    skip = col("border.skip")
    overhang = col("border.overhang")
    aligned_text = substring(
        concat("body", "after"), skip + 1, length("body") - skip + overhang
    )
    resolved_chunks = chunks.join(boundaries.hint("merge"), ["row", "number"])
    encoded_chunks = with_computed_columns(
        resolved_chunks,
        _IDS_SCHEMA,
        lambda texts: [model_bc.value.encode(PackedTexts.of(texts))],
        aligned_text,
    )
    token_ids = flatten(
        sort_array(collect_list(struct("number", "token_ids")))["token_ids"]
    )
    encoded_docs = aggregate_per_original_row(
        encoded_chunks, token_ids.alias("token_ids")
    )
    if not model.has_byte_fallback:
        encoded_docs = with_computed_columns(
            encoded_docs,
            _IDS_SCHEMA,
            lambda ids: [model_bc.value.merge_unknown(ids)],
            col("token_ids"),
        )
    decoded = with_computed_columns(
        encoded_docs,
        "text BINARY",
        lambda ids: [model_bc.value.decode(ids)],
        col("token_ids"),
    )
    return decoded.select(
        "key", "token_ids", (row_digest() == col("row")).alias("round_trips")
    )


def _cells_to_matrix(cells: list[dict]) -> TransferMatrix:
    matrix: TransferMatrix = {}
    for cell in cells:
        matrix.setdefault(cell["entry"], {})[cell["exit"]] = cell["score"]
    return matrix


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], model: Broadcast, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split normalised texts at character boundaries, with enough context around each chunk for the longest piece."""
    for rows in (batch[part] for batch in batches for part in slices(batch["text"])):
        chunks = []
        context_bytes = model.value.longest_piece
        for row_index, text in enumerate(model.value.normalize(rows["text"])):
            boundaries = [
                0,
                *(
                    _find_char_start(text, pos)
                    for pos in range(chunk_bytes, len(text), chunk_bytes)
                ),
                len(text),
            ]
            for chunk_index, (start, stop) in enumerate(pairwise(boundaries)):
                left_context = text[
                    _find_char_start(text, max(start - context_bytes, 0)) : start
                ]
                chunks.append(
                    (
                        row_index,
                        chunk_index,
                        left_context,
                        text[start:stop],
                        text[stop : stop + context_bytes],
                    )
                )
        row_indices, chunk_indices, *texts = zip(*chunks)
        passthrough = rows.drop_columns("text").take(list(row_indices))
        columns = [
            *passthrough.columns,
            pa.array(chunk_indices, pa.int32()),
            *(pa.array(part, pa.binary()) for part in texts),
        ]
        yield pa.record_batch(
            columns, [*passthrough.column_names, "number", "before", "body", "after"]
        )


def _find_char_start(text: bytes, pos: int) -> int:
    while pos and text[pos] & 0xC0 == 0x80:
        pos -= 1
    return pos
