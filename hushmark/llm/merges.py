"""Determine which pieces can be adjacent under byte-pair encoding (BPE).

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This reduces BPE to a path search.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np

from hushmark.llm.texts import GOLDEN_RATIO_64

NO_MERGE_RANK = 2**31 - 1


class FixedSizeCache:
    """A fixed-size, direct-mapped cache for a vectorized function from non-negative integers to integers."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.keys = self.values = None

    def get(
        self, keys: np.ndarray, compute_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return ``compute_fn(keys)``, evaluating it only for the distinct keys that miss the cache."""
        if self.keys is None:
            self.keys, self.values = np.full(2**self.bits, -1), np.zeros(
                2**self.bits, np.int64
            )
        slots = self._slots(keys)
        values = self.values[slots]
        miss_idx = np.flatnonzero(self.keys[slots] != keys)
        if len(miss_idx):
            new_keys, inverse = np.unique(keys[miss_idx], return_inverse=True)
            new_values = compute_fn(new_keys)
            slots = self._slots(new_keys)
            values[miss_idx] = new_values[inverse]
            self.keys[slots] = new_keys
            is_stored = self.keys[slots] == new_keys
            self.values[slots[is_stored]] = new_values[is_stored]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(64 - self.bits)
        ).view(np.int64)


class MergeRules:
    """The sequence of BPE merges that builds each piece, used to check which pieces can be adjacent."""

    def __init__(
        self,
        symbols: Sequence[Sequence[int]],
        merges: Mapping[tuple[int, int], tuple[int, int]],
    ) -> None:
        """``symbols`` holds the single-character ids of each piece. ``merges`` maps a pair of ids to its rank and
        merged id. The lowest rank merges first, with ties going to the leftmost pair.
        """
        self.n_ids = len(symbols) + 1
        steps, first_steps, reachable = [], [], []
        for piece, parts in enumerate([*symbols, []]):
            parts = list(parts) or [piece]
            first_steps.append(len(steps))
            while candidates := [
                (merges[pair][0], idx)
                for idx, pair in enumerate(pairwise(parts))
                if pair in merges
            ]:
                rank, idx = min(candidates)
                steps.append((rank, parts[0], parts[-1]))
                parts[idx : idx + 2] = [merges[parts[idx], parts[idx + 1]][1]]
            steps.append((NO_MERGE_RANK, parts[0], parts[-1]))
            reachable.append(parts == [piece])
        # For each step: the rank of the next merge, and the piece's leftmost and rightmost parts before that merge.
        self.next_rank, self.leftmost, self.rightmost = np.array(
            steps, np.int32
        ).T.copy()
        self.first_steps = np.array(first_steps)
        self.reachable = np.array(reachable)
        pair_ranks = sorted(
            (left * self.n_ids + right, rank)
            for (left, right), (rank, _) in merges.items()
        )
        self.pairs, self.ranks = np.array(
            [*pair_ranks, (self.n_ids**2, NO_MERGE_RANK)]
        ).T.copy()
        self._memo = FixedSizeCache(20)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can follow its ``left`` piece. The last piece id + 1 means no piece."""
        return (
            self._memo.get(left.astype(np.int64) * self.n_ids + right, self._stay_apart)
            == 1
        )

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in BPE order. Return 0 where a cross-boundary merge comes first, otherwise 1."""
        is_valid = np.ones(len(pairs), np.int64)
        active_idx = np.arange(len(pairs))
        left = self.first_steps[pairs // self.n_ids]
        right = self.first_steps[pairs % self.n_ids]
        while len(active_idx):
            boundary_pairs = (
                self.rightmost[left].astype(np.int64) * self.n_ids
                + self.leftmost[right]
            )
            idx = np.searchsorted(self.pairs, boundary_pairs)
            boundary_rank = np.where(
                self.pairs[idx] == boundary_pairs, self.ranks[idx], NO_MERGE_RANK
            )
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[active_idx[is_merged]] = 0
            is_active = ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            left_is_next = left_rank <= right_rank
            active_idx = active_idx[is_active]
            left = (left + left_is_next)[is_active]
            right = (right + ~left_is_next)[is_active]
        return is_valid
