"""Split two tokenizations of the same bytes at their shared token boundaries.

Each interval is split at the shared boundary nearest its midpoint, found by binary search, and both halves are
split recursively. An interval with no shared boundary is a leaf and forms one group. The recursion runs
breadth-first, so that each NumPy call is vectorized over all intervals of all texts in a batch.
"""

from __future__ import annotations

import numpy as np

_NO_BOUNDARY = -1


def _find_boundaries_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each interval, find the A token before ``last`` and nearest the midpoint that ends on a B token boundary.

    Searches outward from the midpoint, doubling the number of probes each round, so that a long interval with no
    shared boundary takes few iterations.
    """
    boundaries = np.full(len(first), _NO_BOUNDARY)
    pending = np.arange(len(first))
    num_probed = 0
    while len(pending):
        steps = np.arange(num_probed, 2 * num_probed + 1)[:, None]
        offsets = np.where(steps % 2, -1, 1) * ((steps + 1) // 2)
        probes = np.clip((first + last) // 2 + offsets, first, last - 1)
        ends = a_ends[probes]
        is_shared = b_ends[np.searchsorted(b_ends, ends)] == ends
        found = is_shared.any(axis=0)
        nearest = is_shared[:, found].argmax(axis=0) if num_probed else 0
        boundaries[pending[found]] = probes[nearest, np.flatnonzero(found)]
        num_probed += len(steps)
        remaining = np.flatnonzero(~found & (last - first > num_probed))
        pending = pending[remaining]
        first = first[remaining]
        last = last[remaining]
    return boundaries


def find_group_bounds(
    a_ends: np.ndarray, b_ends: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group boundaries as token offsets into tokenizations A and B.

    ``a_ends`` and ``b_ends`` are the ascending byte offsets at which tokens end in the concatenated texts.
    ``text_bounds`` holds the A token offset of each text, followed by the total number of A tokens.
    """
    first = text_bounds[:-1]
    last = text_bounds[1:] - 1
    is_group_end = np.zeros(len(a_ends), bool)
    is_group_end[last[first <= last]] = True
    while len(splittable := np.flatnonzero(first < last)):
        first, last = first[splittable], last[splittable]
        boundaries = _find_boundaries_near_midpoint(a_ends, b_ends, first, last)
        to_split = np.flatnonzero(boundaries != _NO_BOUNDARY)
        first = first[to_split]
        boundaries = boundaries[to_split]
        last = last[to_split]
        is_group_end[boundaries] = True
        first = np.column_stack([first, boundaries + 1]).ravel()
        last = np.column_stack([boundaries, last]).ravel()
    group_ends = np.flatnonzero(is_group_end)
    return np.append(0, group_ends + 1), np.append(
        0, np.searchsorted(b_ends, a_ends[group_ends]) + 1
    )
