"""Merge the token boundaries of two tokenizations in equal, independent partitions (Odeh et al., "Merge Path", 2012).

A tokenization is represented by its byte offsets: token ``i`` covers ``offsets[i]:offsets[i + 1]``. Each merge step
consumes the token that ends first, preferring A on ties, so after ``d`` steps the path is on diagonal ``i + j = d``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANE_STEPS = 128


class Overlaps(NamedTuple):
    """The indices of overlapping A and B tokens, and each side's token count before every shared boundary."""

    a_tokens: np.ndarray
    b_tokens: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def find_diagonal_intersections(
    a_offsets: np.ndarray, b_offsets: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Return the number of A tokens consumed at each diagonal, using binary search instead of running the merge."""
    low = np.maximum(diagonals - (len(b_offsets) - 1), 0)
    high = np.minimum(diagonals, len(a_offsets) - 1)
    while len(active_idx := np.flatnonzero(low < high)):
        mid = (low[active_idx] + high[active_idx]) // 2
        is_consumed = a_offsets[mid + 1] <= b_offsets[diagonals[active_idx] - mid]
        low[active_idx[is_consumed]], high[active_idx[~is_consumed]] = (
            mid[is_consumed] + 1,
            mid[~is_consumed],
        )
    return low


def find_overlaps(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    n_steps: int,
    lane_steps: int = LANE_STEPS,
) -> Overlaps:
    """Find the overlaps in the first ``n_steps`` merge steps, vectorized across lanes of ``lane_steps`` steps.

    The two current tokens at each step overlap, unless the previous step consumed A's side of a shared boundary.
    """
    diagonals = np.arange(0, n_steps, lane_steps)
    a_idx = find_diagonal_intersections(a_offsets, b_offsets, diagonals)
    sentinels = np.full(lane_steps + 1, np.iinfo(np.int64).max)
    a_stops = np.append(a_offsets[1:], sentinels)
    b_stops = np.append(b_offsets[1:], sentinels)
    paths = np.empty((lane_steps, len(diagonals)), np.int32)
    for step in range(lane_steps):
        paths[step] = a_idx
        a_idx += a_stops[a_idx] <= b_stops[diagonals + step - a_idx]

    a_idx = paths.T.ravel()[:n_steps]
    b_idx = np.arange(n_steps, dtype=np.int32) - a_idx
    is_shared_boundary = a_offsets[a_idx] == b_stops[b_idx]
    overlap_steps = np.flatnonzero(~is_shared_boundary)
    boundary_steps = np.flatnonzero(is_shared_boundary)
    return Overlaps(
        a_idx[overlap_steps],
        b_idx[overlap_steps],
        a_idx[boundary_steps],
        b_idx[boundary_steps] + 1,
    )
