"""A common interface to SentencePiece and ``tokenizers`` files that represents each token by its raw bytes."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from hushmark.errors import ArtifactError
from hushmark.llm.batches import slices
from hushmark.llm.texts import PackedTexts, sizes_to_offsets

_SPACE_MARKER = "▁"
_WORDS_PER_CALL = 32


def load_tokenizer(path: str) -> Tokenizer:
    """Read a SentencePiece ``.model`` file, or the JSON file of a byte-level tokenizer."""
    try:
        return (
            _SentencePieceTokenizer if path.endswith(".model") else _ByteLevelTokenizer
        )(Path(path).read_bytes())
    except (OSError, RuntimeError, ValueError) as error:
        raise ArtifactError(f"Cannot use {path} as a tokenizer: {error}") from error


def find_word_boundaries(texts: PackedTexts) -> np.ndarray:
    """Return a mask for ``PackedTexts.cut`` that splits before each space following a known non-whitespace character.

    A space at the very end of a text is not a boundary.
    """
    is_boundary = _is_before_space(texts.data)
    is_boundary[texts.offsets[texts.offsets > 1] - 2] = False
    return is_boundary


def _is_before_space(data: np.ndarray) -> np.ndarray:
    mask = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    # Non-ASCII whitespace and the space marker have a UTF-8 lead byte of C2 or E1 to E3.
    mask[1:] &= data[:-2] != 0xC2
    mask[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask


class Tokenizer(ABC):
    """Base tokenizer. ``surfaces`` holds the bytes of each token id and ``sizes`` holds their lengths.

    The library object is not serialised; tasks rebuild it from the file content.
    """

    def __init__(self, content: bytes) -> None:
        self.content = content
        self.surfaces = pa.array(self._read_surfaces(), pa.large_binary())
        self.sizes = pc.binary_length(self.surfaces).to_numpy()
        vocab_bytes = np.frombuffer(b"\0\0\0".join(self.surfaces.to_pylist()), np.uint8)
        # If no token spans a word boundary, the words of a text can be tokenized independently.
        self.keeps_words_apart = not _is_before_space(vocab_bytes).any()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def encode(self, words: PackedTexts) -> pa.ListArray:
        """Return the token ids of each space-prefixed string, or null if its tokens do not round-trip."""
        is_batch_start = (
            np.arange(len(words) + 1)
            % (_WORDS_PER_CALL if self.keeps_words_apart else 1)
            == 0
        )
        is_batch_start[1:] |= ~np.append(_is_before_space(words.data), False)[
            words.offsets[1:] - 1
        ]
        ids, is_lossless = self._encode_joined(words, np.flatnonzero(is_batch_start))
        if not is_lossless.all():
            ids, is_lossless = self._encode_joined(
                words, np.flatnonzero(is_batch_start | np.append(~is_lossless, True))
            )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.sizes[ids]),
            sizes_to_offsets(np.diff(words.offsets) * is_lossless),
        )
        return pa.ListArray.from_arrays(token_offsets, ids, mask=pa.array(~is_lossless))

    def _encode_joined(
        self, words: PackedTexts, batch_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches. Return the token ids of the batches that round-trip, and a mask of their words."""
        joined = PackedTexts(words.data, words.offsets[batch_offsets]).to_arrow()
        valid_ids = []
        lossless_masks = []
        for chunk in slices(joined, 2**16):
            id_lists = pa.array(
                self._encode(joined[chunk].cast(pa.large_string()).to_pylist()),
                pa.list_(pa.int32()),
            )
            tokens = PackedTexts.of(self.surfaces.take(id_lists.values))
            lossless_masks.append(
                pc.equal(
                    PackedTexts(
                        tokens.data, tokens.offsets[id_lists.offsets]
                    ).to_arrow(),
                    joined[chunk],
                )
            )
            valid_ids.append(id_lists.filter(lossless_masks[-1]).flatten())
        is_lossless = pa.chunked_array(lossless_masks, pa.bool_()).to_numpy()
        return pa.chunked_array(valid_ids, pa.int32()).to_numpy(), np.repeat(
            is_lossless, np.diff(batch_offsets)
        )

    @abstractmethod
    def _read_surfaces(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts with the underlying library, treating special token strings as ordinary text."""


class _ByteLevelTokenizer(Tokenizer):
    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _read_surfaces(self) -> list[bytes]:
        if not isinstance(self._library.decoder, tokenizers.decoders.ByteLevel):
            raise ValueError("its tokens are not written as bytes")
        # The file encodes each printable Latin-1 byte as itself and the others, in order, as U+0100 and up.
        unicode_to_byte = dict(
            enumerate(
                (
                    byte
                    for byte in range(256)
                    if byte <= 32 or not chr(byte).isprintable()
                ),
                256,
            )
        )
        entries = self._library.get_vocab(with_added_tokens=False).items()
        surfaces = {
            id_: piece.translate(unicode_to_byte).encode("latin-1", "ignore")
            for piece, id_ in entries
        }
        surfaces |= {
            id_: token.content.encode()
            for id_, token in self._library.get_added_tokens_decoder().items()
        }
        return [surfaces.get(id_, b"") for id_ in range(max(surfaces) + 1)]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SentencePieceTokenizer(Tokenizer):
    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def _read_surfaces(self) -> list[bytes]:
        pieces = map(self._library.id_to_piece, range(self._library.vocab_size()))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(id_)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for id_, piece in enumerate(pieces)
        ]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        adds_prefix_space = self._library.normalize("a").startswith(_SPACE_MARKER)
        return self._library.encode(
            [text[adds_prefix_space:] for text in texts], num_threads=1
        )
