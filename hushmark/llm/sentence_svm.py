"""Working-set training of the string-kernel SVM, for labelled datasets too large to fit in one process.

Only sentences that violate the margin affect an SVM, so the solver runs on a small working set. Each pass over the
dataset adds the current model's margin violators, until those remaining are negligible (Osuna et al., 1997).
Landmarks are fragments of those sentences, selected by how much they would reduce the loss.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import filterfalse, islice, pairwise, starmap
from typing import NamedTuple

import numpy as np

from hushmark.llm.sentences import PackedStrings
from hushmark.llm.string_kernel import SubsequenceKernel, fit_svm
from hushmark.llm.texts import sizes_to_offsets

# Training stops once a pass adds less than this fraction of the working set.
_CONVERGENCE_FRACTION = 0.05
# Minimum gain for a fragment. A misclassified sentence costs about 4, and a fragment that fixes only one would overfit.
_LEAST_WORTH = 6


class Example(NamedTuple):
    """A training sentence, its label (1 if toxic, otherwise -1), its SVM cost C, and whether it is an obfuscated copy."""

    sentence: str
    sign: int
    cost: float
    is_disguised: bool = False


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM over a sum of ``kernels``, each with its own ``landmarks`` and their ``coefficients``.

    A sentence's margin is ``bias`` plus the coefficient-weighted sum of its kernel values against the landmarks.
    """

    kernels: tuple[SubsequenceKernel, ...] = ()
    landmarks: tuple[tuple[str, ...], ...] = ()
    coefficients: tuple[tuple[float, ...], ...] = ()
    bias: float = -1.0

    def margins(self, sentences: PackedStrings) -> np.ndarray:
        """Compute the margin of each sentence."""
        margins = np.full(len(sentences), self.bias)
        for kernel, landmarks, coefficients in zip(
            self.kernels, self.landmarks, self.coefficients
        ):
            margins += kernel.gram(
                sentences, PackedStrings.of(landmarks), np.array(coefficients)
            )
        # Round so identical sentences get the same margin regardless of floating-point summation order.
        return margins.round(9)


# Takes a model and the working set, and returns a random batch of other examples that clearly violate the margin.
ViolatorFinder = Callable[[ToxicityModel, Collection[Example]], list[Example]]


def train_svm(
    find_violators: ViolatorFinder,
    landmarks: Mapping[SubsequenceKernel, tuple[str, ...]],
    kernel: SubsequenceKernel,
    size: int,
) -> ToxicityModel:
    """Train the SVM by refitting on a growing working set until a pass finds few new margin violators.

    In addition to the given ``landmarks``, up to ``size`` are selected for ``kernel`` from non-obfuscated sentences.
    Each pass uses up to half of the remaining budget, so later landmarks can correct the errors of earlier ones.
    """
    model = ToxicityModel()
    working_set = []
    selected = ()
    while violators := find_violators(
        model if working_set else ToxicityModel(bias=0.0), working_set
    ):
        working_set += violators
        sentences, *columns = zip(*working_set)
        sentences, (labels, costs, is_obfuscated) = PackedStrings.of(sentences), map(
            np.array, columns
        )
        residuals = (
            costs * labels * np.maximum(1 - labels * model.margins(sentences), 0)
        )
        fragments = kernel.best_fragments(
            sentences, residuals * ~is_obfuscated, costs * ~is_obfuscated, _LEAST_WORTH
        )
        selected += tuple(
            islice(
                filterfalse(selected.__contains__, fragments),
                (size - len(selected) + 1) // 2,
            )
        )
        model = _fit(sentences, labels, costs, {**landmarks, kernel: selected})
        if len(violators) < _CONVERGENCE_FRACTION * len(working_set):
            break
    return model


def _fit(
    sentences: PackedStrings,
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Mapping[SubsequenceKernel, tuple[str, ...]],
) -> ToxicityModel:
    blocks = list(
        starmap(slice, pairwise(sizes_to_offsets(list(map(len, landmarks.values())))))
    )
    n_landmarks = blocks[-1].stop
    gram = np.zeros((len(sentences), n_landmarks), np.float32)
    landmark_gram = np.zeros((n_landmarks, n_landmarks))
    for block, kernel, packed in zip(
        blocks, landmarks, map(PackedStrings.of, landmarks.values())
    ):
        gram[:, block], landmark_gram[block, block] = kernel.gram(
            sentences, packed
        ), kernel.gram(packed, packed)
    coefficients, bias = fit_svm(gram, landmark_gram, labels, costs)
    coefficients_by_kernel = tuple(
        tuple(coefficients[block].tolist()) for block in blocks
    )
    return ToxicityModel(
        tuple(landmarks), tuple(landmarks.values()), coefficients_by_kernel, float(bias)
    )
