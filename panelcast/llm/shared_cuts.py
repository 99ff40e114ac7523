"""Find the token boundaries shared by two tokenizations of the same bytes, by divide and conquer.

Boundary i of a tokenization is the byte offset after its first i tokens. Each interval is split
recursively at the shared boundary nearest its midpoint, until it contains no shared boundary. All
intervals at the same recursion depth are processed together with vectorized operations.
"""

from __future__ import annotations

import numpy as np

_NONE = -1


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of all boundaries in A that also occur in B.

    ``anchors`` holds indices already known to be shared, such as document boundaries, and must
    include the first and last boundary.
    """
    is_shared = np.zeros(len(a_ends), bool)
    is_shared[anchors] = True

    def split_intervals(low: np.ndarray, high: np.ndarray) -> None:
        splittable = np.flatnonzero(high - low > 1)
        low, high = low[splittable], high[splittable]
        middle = _find_middle_boundaries(a_ends, b_ends, low, high)
        splits = np.stack([low, middle, high], axis=1).compress(middle != _NONE, axis=0)
        if len(splits):
            is_shared[splits[:, 1]] = True
            split_intervals(splits[:, :2].ravel(), splits[:, 1:].ravel())

    split_intervals(anchors[:-1], anchors[1:])
    return np.flatnonzero(is_shared)


def _find_middle_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Binary-search B for A's interior boundaries, middle outwards, doubling probes each round."""

    def is_in_b(indices: np.ndarray) -> np.ndarray:
        offsets = a_ends[indices]
        return b_ends[np.searchsorted(b_ends, offsets)] == offsets

    middle = (low + high) // 2
    n_interior = high - low - 1
    n_probed = 1
    matches = np.where(is_in_b(middle), middle, _NONE)
    pending = np.flatnonzero((matches == _NONE) & (n_interior > n_probed))
    while len(pending):
        probe_ranks = np.arange(n_probed, 2 * n_probed + 1)
        deltas = np.where(probe_ranks % 2, (probe_ranks + 1) // 2, -probe_ranks // 2)
        probes = middle[pending, None] + deltas
        probes = probes.clip(low[pending, None] + 1, high[pending, None] - 1)
        hits = is_in_b(probes)
        nearest = np.arange(len(hits)), hits.argmax(axis=1)
        matches[pending] = np.where(hits[nearest], probes[nearest], _NONE)
        n_probed += len(probe_ranks)
        pending = pending[~hits[nearest] & (n_interior[pending] > n_probed)]
    return matches
