"""Deterministic bootstrap resamples that any task can compute from the seed and case numbers alone.

Conditional on their total, independent Poisson counts are equivalent to sampling that many cases with replacement.
Each case first gets a hash-based Poisson count, at a rate that leaves the total slightly below the sample size. The
remaining draws are uniform: every task generates all of them and keeps those that match its own cases. Together, the
two steps produce an exact resample.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Expected shortfall of the Poisson total, in standard deviations. Under one resample in a billion still overshoots.
SHORTFALL = 6
_CELLS_AT_ONCE = 2**18
# SplitMix64 constants: the increment and two (shift, multiplier) pairs.
_INCREMENT = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


@dataclass(frozen=True)
class Resamples:
    """``n_resamples`` samples of size ``n_cases``, drawn with replacement from cases numbered 1 to ``n_cases``."""

    n_cases: int
    n_resamples: int
    seed: int

    def first_draws(self, case_ids: np.ndarray) -> np.ndarray:
        """Sum these cases' Poisson counts per resample. The shortfall is ``n_cases`` minus the sum over all cases."""
        return np.concatenate(
            [
                self._poisson(case_ids, batch).sum(axis=1)
                for batch in self._turns(case_ids)
            ]
        )

    def draws(
        self, case_ids: np.ndarray, missing: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of resample IDs, each with a resample-by-case matrix of draw counts."""
        order = np.argsort(case_ids)
        sorted_ids = np.append(case_ids[order], self.n_cases + 1)
        for resample_ids in self._turns(case_ids):
            counts = self._poisson(case_ids, resample_ids)
            for case_counts, resample in zip(counts, resample_ids):
                drawn = np.random.default_rng([self.seed, resample]).integers(
                    1, self.n_cases + 1, missing[resample]
                )
                positions = np.searchsorted(sorted_ids, drawn)
                np.add.at(
                    case_counts, order[positions[sorted_ids[positions] == drawn]], 1
                )
            yield resample_ids, counts

    def _turns(self, case_ids: np.ndarray) -> list[np.ndarray]:
        batch_size = max(_CELLS_AT_ONCE // len(case_ids), 1)
        return np.split(
            np.arange(self.n_resamples), range(batch_size, self.n_resamples, batch_size)
        )

    def _poisson(self, case_ids: np.ndarray, resample_ids: np.ndarray) -> np.ndarray:
        rate = max(1 - SHORTFALL / math.sqrt(self.n_cases), 0)
        cdf = np.cumsum(
            [
                math.exp(-rate) * rate**count / math.factorial(count)
                for count in range(20)
            ]
        )
        initial_states = np.random.SeedSequence(self.seed).generate_state(
            self.n_resamples, np.uint64
        )[resample_ids]
        bits = initial_states[:, None] + case_ids.astype(np.uint64) * np.uint64(
            _INCREMENT
        )
        for shift, multiplier in _MIXERS:
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
        return np.searchsorted(cdf, (bits >> np.uint64(11)) * 2.0**-53, "right")
