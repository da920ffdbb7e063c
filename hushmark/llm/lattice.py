"""Viterbi decoding over a lattice of vocabulary pieces in the (max, +) semiring, vectorized across many short texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hushmark.llm.merges import MergeRules
from hushmark.llm.texts import PackedTexts, offsets_to_parent_indices


@dataclass(frozen=True)
class ViterbiPaths:
    """The best path to every position in a batch of texts. Position ``p`` of text ``i`` is slot ``origins[i] + p``.

    ``unfinished`` lists the slots where the remaining text is a prefix of a longer piece.
    """

    scores: np.ndarray
    last_pieces: np.ndarray
    origins: np.ndarray
    ends: np.ndarray
    unfinished: np.ndarray


class Lattice:
    """A vocabulary trie. A path's score is the sum of its piece scores, or ``-inf`` if ``rules`` forbid a pair."""

    def __init__(
        self,
        pieces: Sequence[bytes],
        scores: Sequence[float],
        rules: MergeRules | None = None,
        byte_pieces: Sequence[int] | None = None,
    ) -> None:
        """Build the trie, skipping empty pieces. ``byte_pieces`` holds 256 byte-fallback ids for unknown characters."""
        self.no_piece = len(pieces)
        self.scores = np.array(scores, np.float64)
        self.rules = rules
        self.lengths = np.array([len(piece) or 1 for piece in pieces])
        self.byte_pieces = (
            None if byte_pieces is None else np.array(byte_pieces, np.int32)
        )
        self.is_character = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in piece) == 1 for piece in pieces]
        )

        piece_to_id = {
            piece: id_
            for id_, piece in enumerate(pieces)
            if piece and (not rules or rules.reachable[id_])
        }
        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.parents = np.array(
            [-1, *(nodes[prefix[:-1]] for prefix in prefixes[1:])], np.int32
        )
        # Each node's children occupy a contiguous slice of `children`, spanning its minimum to maximum next byte.
        parents = self.parents[1:]
        next_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(nodes), 256)
        max_byte = np.full(len(nodes), -1)
        np.minimum.at(min_byte, parents, next_bytes)
        np.maximum.at(max_byte, parents, next_bytes)
        slice_sizes = np.maximum(max_byte - min_byte + 1, 0)
        self.has_children = slice_sizes > 0
        self.bases = 256 + np.cumsum(slice_sizes) - slice_sizes - min_byte
        self.children = np.zeros(512 + slice_sizes.sum(), np.int32)
        self.children[self.bases[parents] + next_bytes] = np.arange(1, len(nodes))

    def edges(
        self, texts: PackedTexts, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and id of each piece matching at ``starts``, and the starts whose text ends mid-match."""
        matched_starts = [starts[:0]]
        matched_pieces = [self.piece_at[:0]]
        partial_starts = [starts[:0]]
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        active_starts = starts
        nodes = np.zeros(len(starts), np.int32)
        depth = 0
        while len(active_starts):
            children = self.children[
                self.bases.take(nodes) + texts.data[active_starts + depth]
            ]
            valid_idx = np.flatnonzero(self.parents.take(children) == nodes)
            active_starts = active_starts[valid_idx]
            nodes = children[valid_idx]
            depth = depth + 1
            pieces = self.piece_at.take(nodes)
            match_idx = np.flatnonzero(pieces >= 0)
            matched_starts.append(active_starts[match_idx])
            matched_pieces.append(pieces[match_idx])
            can_extend = self.has_children.take(nodes)
            at_text_end = is_boundary[active_starts + depth]
            partial_starts.append(active_starts[can_extend & at_text_end])
            active_idx = np.flatnonzero(can_extend & ~at_text_end)
            active_starts = active_starts[active_idx]
            nodes = nodes[active_idx]
        edge_starts = np.concatenate(matched_starts)
        pieces = np.concatenate(matched_pieces)
        if self.byte_pieces is not None:
            char_idx = np.cumsum((texts.data & 0xC0) != 0x80)
            in_vocab = np.zeros(len(texts.data) + 1, bool)
            in_vocab[char_idx[edge_starts[self.is_character[pieces]]]] = True
            fallback_starts = starts[~in_vocab[char_idx[starts]]]
            edge_starts = np.concatenate([edge_starts, fallback_starts])
            pieces = np.concatenate(
                [pieces, self.byte_pieces[texts.data[fallback_starts]]]
            )
        return edge_starts, pieces, np.concatenate(partial_starts)

    def best_paths(
        self,
        texts: PackedTexts,
        prev_pieces: np.ndarray | None = None,
        limits: np.ndarray | None = None,
    ) -> ViterbiPaths:
        """Run Viterbi on all texts in lockstep, breaking ties in favor of the longest last piece.

        Per text, ``prev_pieces`` optionally gives the preceding piece and ``limits`` an exclusive bound on piece starts.
        """
        text_idx = offsets_to_parent_indices(texts.offsets)
        positions = np.arange(len(text_idx)) - texts.offsets[text_idx]
        starts = (
            np.arange(len(text_idx))
            if limits is None
            else np.flatnonzero(positions < limits[text_idx])
        )
        starts, pieces, partial_starts = self.edges(texts, starts)
        steps = positions[starts]
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        sources = (starts + text_idx[starts])[order]
        pieces = pieces[order]
        targets = sources + self.lengths.take(pieces)

        origins = texts.offsets + np.arange(len(texts) + 1)
        scores = np.full(origins[-1], -np.inf)
        last_pieces = np.full(origins[-1], self.no_piece)
        scores[origins[:-1]] = 0
        if prev_pieces is not None:
            last_pieces[origins[:-1]] = prev_pieces
        for start, stop in pairwise([0, *np.cumsum(np.bincount(steps))]):
            source = sources[start:stop]
            piece = pieces[start:stop]
            target = targets[start:stop]
            candidate_scores = scores[source] + self.scores.take(piece)
            improved = np.flatnonzero(candidate_scores > scores[target])
            if self.rules:
                improved = improved[
                    self.rules.allow(last_pieces[source[improved]], piece[improved])
                ]
            scores[target[improved]], last_pieces[target[improved]] = (
                candidate_scores[improved],
                piece[improved],
            )
        return ViterbiPaths(
            scores,
            last_pieces,
            origins[:-1],
            origins[1:] - 1,
            partial_starts + text_idx[partial_starts],
        )

    def backtrace(self, paths: ViterbiPaths) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of each text's best full path, and each text's offset into them."""
        on_path = np.zeros(len(paths.scores), bool)
        slots, origins = paths.ends, paths.origins
        while len(active_idx := np.flatnonzero(slots > origins)):
            slots = slots[active_idx]
            origins = origins[active_idx]
            on_path[slots] = True
            slots = slots - self.lengths[paths.last_pieces[slots]]
        slots = np.flatnonzero(on_path)
        return paths.last_pieces[slots], np.searchsorted(
            slots, np.append(paths.origins, len(on_path))
        )
