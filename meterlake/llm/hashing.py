"""Integer hash mixing and stateless pseudorandom permutations."""

from __future__ import annotations

import numpy as np

_FEISTEL_ROUNDS = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permute(indexes: np.ndarray, size: int, *seed: int) -> np.ndarray:
    """Map ``indexes`` through the pseudorandom permutation of ``range(size)`` determined by ``seed``.

    Uses a Feistel network over the next power of four, with cycle walking for results that are out of range.
    No lookup table is needed, so any task can evaluate any part of the permutation independently.
    """
    half_bits = np.uint64(max(2, (int(size).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.random.SeedSequence(seed).generate_state(_FEISTEL_ROUNDS, np.uint64)
    positions = indexes.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        positions[pending] = (left << half_bits) | right
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)
