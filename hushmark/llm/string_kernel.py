"""A gap-weighted subsequence kernel (Lodhi et al., JMLR 2002), and an SVM on its Nyström features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hushmark.llm.sentences import PackedStrings
from hushmark.llm.texts import offsets_to_parent_indices

_SLOT_BITS, _FILTER_BITS = 22, 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Small enough for a batch's hashes to fit in the CPU cache.
_STRING_BATCH_SIZE = 512


@dataclass(frozen=True)
class SubsequenceKernel:
    """String similarity based on shared subsequences of the given ``lengths``. Spaces are ordinary symbols.

    An occurrence of a subsequence may skip up to ``max_gaps`` symbols, and each skip multiplies its weight by
    ``decay``. Only the occurrence with the fewest gaps in a string counts, so repeating a word does not inflate the
    similarity. Subsequences are identified by a 32-bit hash.
    """

    lengths: tuple[int, ...]
    max_gaps: int = 0
    decay: float = 0.9

    def gram(
        self,
        strings: PackedStrings,
        landmarks: PackedStrings,
        coefficients: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the Gram matrix between strings and landmarks, or its product with ``coefficients`` if given."""
        landmark_hashes = np.unique(
            np.concatenate([hashes for *_, hashes in self._occurrences(landmarks)])
        )
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[_slots(landmark_hashes, _FILTER_BITS)] = True

        def extract_features(batch: PackedStrings) -> np.ndarray:
            features = np.zeros((len(batch), len(landmark_hashes)))
            string_indices = offsets_to_parent_indices(batch.offsets)
            remaining = _remaining_lengths(batch)
            for _, span, weight, hashes in self._subsequences(batch):
                starts = np.flatnonzero(prefilter.take(_slots(hashes, _FILTER_BITS)))
                columns = np.minimum(
                    np.searchsorted(landmark_hashes, hashes[starts]),
                    len(landmark_hashes) - 1,
                )
                is_match = (landmark_hashes[columns] == hashes[starts]) & (
                    remaining[starts] >= span
                )
                np.maximum.at(
                    features.reshape(-1),
                    (string_indices[starts] * len(landmark_hashes) + columns)[is_match],
                    weight,
                )
            return features

        weights = extract_features(landmarks).T
        if coefficients is not None:
            weights = weights @ coefficients
        batch_starts = range(0, max(len(strings), 1), _STRING_BATCH_SIZE)
        return np.concatenate(
            [
                extract_features(strings[start : start + _STRING_BATCH_SIZE]) @ weights
                for start in batch_starts
            ]
        )

    def best_fragments(
        self,
        strings: PackedStrings,
        residuals: np.ndarray,
        sample_weights: np.ndarray,
        min_gain: float,
    ) -> Iterator[str]:
        """Yield distinct substrings whose gain as landmarks is at least ``min_gain``, highest gain first.

        ``residuals`` measure how much each string's loss falls as its margin increases. A substring's gain estimates
        the reduction in squared loss, weighted by ``sample_weights``, from a coordinate step on its subsequence alone.
        """
        fragment_starts = np.zeros(2**_SLOT_BITS, np.int32)
        sizes = np.zeros(2**_SLOT_BITS, np.uint8)
        gradients = np.zeros(2**_SLOT_BITS)
        hessians = np.zeros(2**_SLOT_BITS, np.float32)
        for batch_start in range(0, len(strings), _STRING_BATCH_SIZE):
            batch = strings[batch_start : batch_start + _STRING_BATCH_SIZE]
            string_indices = batch_start + offsets_to_parent_indices(batch.offsets)
            packed_keys = []
            for length, span, starts, hashes in self._occurrences(batch):
                slots = _slots(hashes, _SLOT_BITS)
                packed_keys.append((string_indices[starts] << _SLOT_BITS) + slots)
                if span == length:
                    fragment_starts[slots], sizes[slots] = (
                        strings.offsets[batch_start] + starts,
                        length,
                    )
            packed_keys = np.sort(np.concatenate(packed_keys))
            sample_indices, slots = np.divmod(
                packed_keys[np.diff(packed_keys, prepend=-1) > 0], 2**_SLOT_BITS
            )
            np.add.at(gradients, slots, residuals[sample_indices])
            np.add.at(
                hessians, slots, sample_weights[sample_indices].astype(np.float32)
            )
        candidates = np.flatnonzero(sizes)
        gains = gradients[candidates] ** 2 / (1 + hessians[candidates])
        for index in np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains >= min_gain)
        ]:
            start = fragment_starts[candidates[index]]
            size = sizes[candidates[index]]
            yield strings.symbols[start : start + size].tobytes().decode("utf-32-le")

    def _occurrences(
        self, strings: PackedStrings
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(length, span, starts, hashes)`` per gap pattern, for subsequences contained in a single string."""
        remaining = _remaining_lengths(strings)
        for length, span, _, hashes in self._subsequences(strings):
            yield length, span, np.flatnonzero(remaining >= span), hashes[
                remaining >= span
            ]

    def _subsequences(
        self, strings: PackedStrings
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield ``(length, span, weight, hashes)`` per gap pattern, with one subsequence hash per start position."""
        n_symbols = len(strings.symbols)
        max_length = max(self.lengths)
        padded = np.pad(strings.symbols, (0, max_length + self.max_gaps))
        stack = [(1, 1, strings.symbols * _HASH_MULTIPLIER)]
        while stack:
            length, span, hashes = stack.pop()
            if length in self.lengths:
                yield length, span, float(self.decay ** (span - length)), hashes
            for offset in (
                range(span, length + self.max_gaps + 1) if length < max_length else ()
            ):
                stack.append(
                    (
                        length + 1,
                        offset + 1,
                        (hashes + padded[offset : offset + n_symbols])
                        * _HASH_MULTIPLIER,
                    )
                )


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> np.uint32(32 - bits)


def _remaining_lengths(strings: PackedStrings) -> np.ndarray:
    """Return the number of symbols from each position, inclusive, to the end of its string."""
    return np.repeat(strings.offsets[1:], np.diff(strings.offsets)) - np.arange(
        strings.offsets[-1]
    )


def fit_svm(
    gram: np.ndarray,
    landmark_gram: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss over Nyström features and return the landmark coefficients and the bias.

    ``gram`` is the kernel matrix between the examples and the landmarks. The bias is regularised towards -1, so a text
    that resembles no landmark is classified as clean. Newton's method converges in finitely many steps for this
    objective (Keerthi and DeCoste, JMLR 2005).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_gram.astype(np.float64))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [gram @ whitening.astype(np.float32), np.ones(len(gram), np.float32)]
    )

    def compute_hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(np.float32) - 1), 0)

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights + sample_weights @ compute_hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        violates_margin = compute_hinge_losses(weights) > 0
        scaled = (
            features[violates_margin]
            * np.sqrt(sample_weights[violates_margin])[:, None]
        )
        targets = (labels[violates_margin] + 1) * np.sqrt(
            sample_weights[violates_margin]
        )
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + scaled.T @ scaled, scaled.T @ targets
            )
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=compute_loss
        )
        if compute_loss(best_weights) > compute_loss(weights) * (1 - 1e-4):
            return whitening @ weights[:-1], weights[-1] - 1
        weights = best_weights
