"""Lattice-based SentencePiece model: encoding, decoding and per-chunk transfer matrices."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from hushmark.errors import ArtifactError
from hushmark.llm.batches import slices
from hushmark.llm.lattice import Lattice
from hushmark.llm.merges import MergeRules
from hushmark.llm.texts import PackedTexts, sizes_to_offsets, offsets_to_parent_indices

SPACE_MARKER = "▁"
LATTICE_BYTES = 2**18
# This byte never occurs in valid UTF-8, so no piece can span it.
_BARRIER = b"\xff"
# Unigram models score an out-of-vocabulary character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10


@lru_cache(maxsize=4)
def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model, rejecting BPE models with user-defined symbols that merges cannot produce."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    model = PieceModel(processor)
    if rules := model.lattice.rules:
        for id_ in np.flatnonzero(~rules.reachable).tolist():
            if id_ in processor.encode(symbol := processor.id_to_piece(id_)):
                raise ArtifactError(
                    f"{path} has user-defined symbols that bypass its merges, such as {symbol!r}."
                )
    return model


class PieceModel:
    """SentencePiece tokenizer that delegates only normalisation to the sentencepiece library.

    Texts are UTF-8 bytes, with the space marker replaced by a space. For unigram models, path scores are log
    probabilities. For BPE models, the merge rules allow exactly one path.

    Out-of-vocabulary characters are encoded as bytes. Models without byte fallback use 256 temporary ids past the end
    of the vocabulary for this, which ``merge_unknown`` later replaces.
    """

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        self.processor = processor
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = [processor.id_to_piece(id_).replace(SPACE_MARKER, " ") for id_ in ids]
        vocab = [
            "" if any(check(id_) for check in special_checks) else token
            for id_, token in enumerate(vocab)
        ]
        scores = np.array([processor.get_score(id_) for id_ in ids])
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.has_byte_fallback = processor.is_byte(byte_ids[0])
        if not self.has_byte_fallback:
            byte_ids = [len(ids) + byte for byte in range(256)]
            vocab, scores = vocab + [""] * 256, np.pad(scores, (0, 256))
        pieces = [token.encode() for token in vocab]
        if _is_unigram(processor):
            lead_byte_ids = [
                id_ for byte, id_ in enumerate(byte_ids) if byte & 0xC0 != 0x80
            ]
            scores[lead_byte_ids] = (
                min(score for token, score in zip(vocab, scores) if token)
                - _UNKNOWN_PENALTY
            )
            self.lattice = Lattice(pieces, scores, None, byte_ids)
        else:
            self.lattice = Lattice(
                pieces,
                np.zeros(len(pieces)),
                _build_merge_rules(vocab, scores),
                byte_ids,
            )
        self.longest_piece = max(map(len, pieces))
        self.joinable = np.zeros(2**16, bool)
        self.joinable[
            [
                256 * first + second
                for piece in pieces
                for first, second in pairwise(piece)
            ]
        ] = True
        self.joinable.reshape(256, 256)[:, 0x80:0xC0] = True

        surfaces = dict(enumerate(pieces)) | {
            id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array([surfaces[id_] for id_ in ids], pa.large_binary())
        self.squeezes_spaces = processor.normalize("a  a") == processor.normalize("a a")
        strips_leading_space = self.squeezes_spaces or processor.normalize(
            "a"
        ).startswith(SPACE_MARKER)
        self.drops_space = np.array(
            [strips_leading_space and token.startswith(" ") for token in vocab]
        )

    def normalize(self, texts: pa.Array) -> list[bytes]:
        """Apply the model's normalisation, which usually prepends a space."""
        return [
            self.processor.normalize(text).replace(SPACE_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]

    def encode(self, normalized: PackedTexts) -> pa.ListArray:
        """Return the token ids on each text's best path, encoding each distinct segment between breaks only once."""
        segments = normalized.cut(self._is_break(normalized.data))
        encoded = segments.to_arrow().dictionary_encode()
        id_batches = [pa.array([], pa.list_(pa.int32()))]
        for part in slices(encoded.dictionary, LATTICE_BYTES):
            ids, offsets = self.lattice.backtrace(
                self.lattice.best_paths(PackedTexts.of(encoded.dictionary[part]))
            )
            id_batches.append(
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
            )
        ids_per_segment = pa.concat_arrays(id_batches).take(encoded.indices)
        first_segments = np.searchsorted(segments.offsets, normalized.offsets)
        return pa.ListArray.from_arrays(
            ids_per_segment.offsets.take(first_segments), ids_per_segment.values
        )

    def merge_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse each run of temporary byte ids into one unknown token. Each list must cover a complete text."""
        if self.has_byte_fallback:
            return id_lists
        ids = id_lists.flatten().to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        is_temporary = ids >= len(self.surfaces)
        repeats = np.setdiff1d(
            np.flatnonzero(is_temporary[1:] & is_temporary[:-1]) + 1, offsets
        )
        merged = np.delete(
            np.where(is_temporary, self.processor.unk_id(), ids), repeats
        )
        return pa.ListArray.from_arrays(
            (offsets - np.searchsorted(repeats, offsets)).astype(np.int32), merged
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes.

        The first piece's leading space is stripped. If the model collapses whitespace, stripping continues until a
        piece produces non-empty output.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self.surfaces)), self.processor.unk_id(), ids
        )
        decoded = PackedTexts.of(self.surfaces.take(ids))
        list_offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        cum_bytes = (
            decoded.offsets - sizes_to_offsets(self.drops_space[ids])
            if self.squeezes_spaces
            else decoded.offsets
        )
        run_offsets = sizes_to_offsets(
            np.minimum(
                np.searchsorted(cum_bytes, cum_bytes[list_offsets[:-1]], "right"),
                list_offsets[1:],
            )
            - list_offsets[:-1]
        )
        leading = (
            np.arange(run_offsets[-1])
            + (list_offsets - run_offsets)[offsets_to_parent_indices(run_offsets)]
        )
        offsets = decoded.offsets[list_offsets]
        space_indices = decoded.offsets[leading[self.drops_space[ids[leading]]]]
        return PackedTexts(
            np.delete(decoded.data, space_indices),
            offsets - np.searchsorted(space_indices, offsets),
        ).to_arrow()

    def transfer_matrices(
        self,
        left_contexts: list[bytes],
        bodies: list[bytes],
        right_contexts: list[bytes],
    ) -> list[list[tuple]]:
        """Return the finite ``(entry state, exit state, best score)`` cells of each chunk's matrix, up to a constant.

        A piece belongs to the chunk whose body it starts in. A boundary state consists of the last piece that starts
        before the boundary and its overhang: the number of bytes it extends past the boundary.
        """
        lanes = [
            (chunk, 0, self.lattice.no_piece)
            for chunk, context in enumerate(left_contexts)
            if not context
        ]
        lanes += self._pieces_at_borders(left_contexts, bodies)
        chunks, overhangs, prev_pieces = np.array(lanes).T
        bodies = [self._without_middle(body) for body in bodies]
        texts = pa.array(
            [
                bodies[chunk][overhang:] + right_contexts[chunk]
                for chunk, overhang, _ in lanes
            ],
            pa.large_binary(),
        )
        limits = np.array([len(body) for body in bodies])[chunks] - overhangs
        matrices = [[] for _ in bodies]
        entry_states = self._state(prev_pieces, overhangs)
        for part in slices(texts, LATTICE_BYTES):
            paths = self.lattice.best_paths(
                PackedTexts.of(texts[part]), prev_pieces[part], limits[part]
            )
            slots = np.flatnonzero(np.isfinite(paths.scores))
            lane = np.searchsorted(paths.ends, slots)
            exit_overhangs = slots - paths.origins[lane] - limits[part][lane]
            slots = slots[exit_overhangs >= 0]
            lane = lane[exit_overhangs >= 0]
            exit_overhangs = exit_overhangs[exit_overhangs >= 0]
            exit_states = self._state(paths.last_pieces[slots], exit_overhangs)
            for chunk, *cell in zip(
                chunks[part][lane],
                entry_states[part][lane],
                exit_states,
                paths.scores[slots],
            ):
                matrices[chunk].append(tuple(cell))
        return matrices

    def _state(self, pieces: np.ndarray, overhangs: np.ndarray) -> np.ndarray:
        return pieces * self.longest_piece + overhangs

    def _is_break(self, data: np.ndarray) -> np.ndarray:
        """Flag adjacent byte pairs that occur in no piece and therefore force a token boundary on every path."""
        return ~self.joinable.take((data[:-1].astype(np.uint16) << 8) | data[1:])

    def _pieces_at_borders(
        self, left_contexts: list[bytes], bodies: list[bytes]
    ) -> list[tuple[int, int, int]]:
        windows = PackedTexts.of(
            [
                context + body[: self.longest_piece]
                for context, body in zip(left_contexts, bodies)
            ]
        )
        chunk_indices = offsets_to_parent_indices(windows.offsets)
        boundaries = (
            windows.offsets[:-1] + [len(context) for context in left_contexts]
        )[chunk_indices]
        starts, pieces, _ = self.lattice.edges(
            windows, np.flatnonzero(np.arange(len(chunk_indices)) < boundaries)
        )
        overhangs = starts + self.lattice.lengths[pieces] - boundaries[starts]
        return list(
            zip(
                *(
                    values[overhangs >= 0].tolist()
                    for values in (chunk_indices[starts], overhangs, pieces)
                )
            )
        )

    def _without_middle(self, body: bytes) -> bytes:
        """Replace the span between the first and last break with a barrier, as it adds the same score to every cell."""
        breaks = np.flatnonzero(self._is_break(np.frombuffer(body, np.uint8))) + 1
        return (
            body[: breaks[0]] + _BARRIER + body[breaks[-1] :] if len(breaks) else body
        )


def _is_unigram(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support, as the library does not expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _build_merge_rules(vocab: list[str], scores: np.ndarray) -> MergeRules:
    """Build a merge rule for every two pieces that concatenate to a third, ranked by descending result score."""
    ids = {token: id_ for id_, token in enumerate(vocab) if token}
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    splits = (
        (token[:size], token[size:], id_)
        for token, id_ in ids.items()
        for size in range(1, len(token))
    )
    merges = {
        (ids[left], ids[right]): (ranks[id_], id_)
        for left, right, id_ in splits
        if left in ids and right in ids
    }
    return MergeRules(
        [[ids.get(character, len(vocab)) for character in token] for token in vocab],
        merges,
    )
