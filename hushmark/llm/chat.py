"""Format multimodal conversations as training text with a loss mask and a list of attachments.

Each turn is serialized as ``<s>role<|says|>content</s>``. Text content is escaped, and each image, audio clip or
document becomes a numbered placeholder such as ``<|image_1|>``, which a trainer expands to that attachment's tokens.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from hushmark.llm.batches import SLICE_BYTES, arrow_schema, sanitize_text
from hushmark.runtime import materialize

TURN_START = "<s>"
ROLE_END = "<|says|>"
TURN_END = "</s>"
# Special tokens reserved by the chat template or common tokenizers. "<|" is the prefix of every placeholder.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|", "<unk>", "[INST]", "[/INST]")

RECORD_SCHEMA = """conv_id BIGINT, block BIGINT, piece INT, formatted STRING, loss_spans ARRAY<STRUCT<start: INT, end: INT>>,
    attachments ARRAY<STRUCT<type: STRING, uri: STRING, start: INT, end: INT, n_tokens: BIGINT>>,
    attachment_tokens BIGINT, is_whole BOOLEAN"""
DIGEST_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT, n_attachments BIGINT, attachment_tokens BIGINT"""

_NEEDS_ESCAPE = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)]
    )
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one ``(role, content)`` pair per turn. Attachments remain placeholders."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN.findall(formatted)
    ]


def text_parts(text: Column) -> Column:
    """Build the ``parts`` column for a text-only turn."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


@dataclass(frozen=True)
class ChatFormat:
    """Settings for loss masking, attachment token counts and splitting long conversations."""

    loss_roles: tuple[str, ...] = ("assistant",)
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768
    block_turns: int = 1024
    piece_chars: int = 2**22


def format_conversations(
    turns_df: DataFrame, settings: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format conversation turns as training records with ``RECORD_SCHEMA``.

    The input needs integer ``conv_id`` and ``turn`` columns, plus ``role`` and ``parts``. Other columns are ignored.

    A part is a struct with a ``type`` and the fields for that type: ``text``, or ``uri`` with ``width`` and ``height``
    for an image, ``seconds`` for audio, or ``pages`` for a document. A missing or invalid size defaults to one tile,
    second or page. Any other type is treated as text. Null parts, texts and roles are treated as empty.

    Turns are ordered by ``turn`` with nulls last, then by role and parts. Duplicate rows are kept as separate turns,
    and rows with a null ``conv_id`` form one conversation. Offsets are end-exclusive code point positions in
    ``formatted``. The loss mask covers the text of ``loss_roles``, excluding markers and placeholders.

    A conversation with turn numbers in ``[0, block_turns)`` normally produces one record with ``is_whole`` set. Longer
    conversations are split into records ordered by ``block`` and ``piece``: each range of ``block_turns`` turn numbers
    is processed independently, and a record ends with the turn that takes it over ``piece_chars``. Attachment
    numbering restarts at 1 in each record.
    """
    schema = arrow_schema(RECORD_SCHEMA)
    turn = col("turn").cast("long")
    block = coalesce(floor(turn / settings.block_turns), lit(2**63 - 1))
    df = turns_df.select(
        col("conv_id").cast("long"), block, turn, sanitize_text("role"), "parts"
    )
    df = df.toDF("conv_id", "block", "turn", "role", "parts")
    # Add a sentinel row with a null role to block 0 to flag conversations that have turns in other blocks.
    sentinels_df = (
        df.where("block != 0").select("conv_id", lit(0).alias("block")).distinct()
    )
    df = df.unionByName(sentinels_df, allowMissingColumns=True)
    sorted_df = df.repartition("conv_id", "block").sortWithinPartitions(*df.columns)
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _iter_records(_rows(batches), settings), schema
        ),
        RECORD_SCHEMA,
    )


def compute_conversation_digests(records_df: DataFrame) -> DataFrame:
    """Compute one ``DIGEST_SCHEMA`` row per conversation from formatted records, to audit an export against its source.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline. ``loss_sha256`` hashes the
    unescaped text covered by the loss mask. Records with ``is_whole`` set are hashed without a shuffle. Hashing is
    sequential, so the records of a split conversation are shuffled to one partition and streamed in order.
    """
    schema = arrow_schema(DIGEST_SCHEMA)
    unified_schema = pa.unify_schemas([schema, arrow_schema(RECORD_SCHEMA)])

    def digest_unsplit_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                next(_iter_digests([row])) if row["is_whole"] else row
                for row in _rows(batches)
            ),
            unified_schema,
        )

    # Materialize the digests together with the few split records to avoid a second pass that reformats everything.
    materialized_df = materialize(
        records_df.mapInArrow(digest_unsplit_records, from_arrow_schema(unified_schema))
    )
    split_df = (
        materialized_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "piece")
    )
    split_digests_df = split_df.mapInArrow(
        lambda batches: _to_record_batches(_iter_digests(_rows(batches)), schema),
        DIGEST_SCHEMA,
    )
    return (
        materialized_df.where("is_whole IS NULL")
        .select(*schema.names)
        .union(split_digests_df)
    )


class _Flattener:
    """Visitor that serializes content parts into one record."""

    def __init__(self, settings: ChatFormat) -> None:
        self.settings = settings
        self.written: list[str] = []
        self.length = 0
        self.in_loss = False
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    def visit_turn(self, role: str, parts: list[dict | None]) -> None:
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self.in_loss = role in self.settings.loss_roles
        self._write(TURN_START + escape(role) + ROLE_END)
        for visit, group in groupby(
            filter(None, parts), lambda part: visitors.get(part.get("type"))
        ):
            if visit is None:
                # Concatenate adjacent text parts before escaping, since a control string could span a part boundary.
                self.visit_text("".join(part.get("text") or "" for part in group))
            else:
                for part in group:
                    visit(part)
        self._write(TURN_END)

    def visit_text(self, text: str) -> None:
        span = self._write(escape(text))
        if text and self.in_loss:
            self.loss_spans.append(span)

    def visit_image(self, part: dict) -> None:
        tiles_x, tiles_y = (
            _count_units(part.get(dimension), self.settings.tile_pixels)
            for dimension in ("width", "height")
        )
        self._attach(part, tiles_x * tiles_y * self.settings.tokens_per_tile)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part, _count_units(part.get("seconds")) * self.settings.tokens_per_second
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            part, _count_units(part.get("pages")) * self.settings.tokens_per_page
        )

    def result(self) -> dict:
        return {
            "formatted": "".join(self.written),
            "loss_spans": self.loss_spans,
            "attachments": self.attachments,
            "attachment_tokens": sum(
                attachment["n_tokens"] for attachment in self.attachments
            ),
        }

    def _attach(self, part: dict, n_tokens: int) -> None:
        span = self._write(f"<|{part['type']}_{len(self.attachments) + 1}|>")
        self.attachments.append(
            {"type": part["type"], "uri": part.get("uri"), **span, "n_tokens": n_tokens}
        )

    def _write(self, text: str) -> dict:
        self.written.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def _count_units(size: float | None, unit_size: int = 1) -> int:
    return math.ceil(size / unit_size) if size is not None and 0 < size < 2**31 else 1


def _iter_records(turns: Iterable[dict], settings: ChatFormat) -> Iterator[dict]:
    for (conv_id, block), block_turns in groupby(turns, itemgetter("conv_id", "block")):
        block_key = {"conv_id": conv_id, "block": block}
        piece = 0
        flattener = _Flattener(settings)
        is_whole = block == 0
        for turn in block_turns:
            if turn["role"] is None:
                is_whole = False
                continue
            if flattener.length > settings.piece_chars:
                yield {
                    **block_key,
                    "piece": piece,
                    "is_whole": False,
                    **flattener.result(),
                }
                piece = piece + 1
                flattener = _Flattener(settings)
                is_whole = False
            flattener.visit_turn(turn["role"], turn["parts"] or [])
        if flattener.length:
            yield {
                **block_key,
                "piece": piece,
                "is_whole": is_whole,
                **flattener.result(),
            }


def _iter_digests(records: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_records in groupby(records, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            (
                "n_turns",
                "loss_chars",
                "formatted_chars",
                "n_attachments",
                "attachment_tokens",
            ),
            0,
        )
        for record in conv_records:
            for role, content in parse_turns(record["formatted"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                totals["n_turns"] += 1
            for span in record["loss_spans"]:
                text = unescape(record["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
            totals["formatted_chars"] += len(record["formatted"])
            totals["n_attachments"] += len(record["attachments"])
            totals["attachment_tokens"] += record["attachment_tokens"]
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row.values() if isinstance(value, str)
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
