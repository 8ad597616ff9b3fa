"""The multi-pattern search of Wu and Manber (1994), with words as its alphabet, vectorized over many cursors."""

from __future__ import annotations

import numpy as np

from meterlake.llm.hashing import mix64

_BLOCK_WORDS = 2
# Each cursor scans this many positions, so that one NumPy operation advances many cursors.
_LANE_SIZE = 256


def _hash_blocks(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash the block of ``length`` words ending at each index in ``ends`` (inclusive)."""
    hashes = np.zeros(ends.shape, np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + words[ends - offset].astype(np.uint64))
    return hashes


class WuManber:
    """Finds every occurrence of distinct, equal-length ``patterns``, given as the rows of a matrix of word ids.

    The shift table maps the last block of words in the search window to how far the window can advance without
    skipping a match. Where the shift is zero, the hashes of the window's suffix and prefix blocks select a
    bucket of candidate patterns, which are verified word by word.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(_BLOCK_WORDS, self.length)
        self._mask = np.uint64((1 << (2 * patterns.size).bit_length()) - 1)
        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(int(self._mask) + 1, max_shift, np.uint8)
        words = patterns.ravel()
        ends = self.length * np.arange(1, len(patterns) + 1) - 1
        for shift in reversed(range(max_shift)):
            self._shifts[
                _hash_blocks(words, ends - shift, self._block) & self._mask
            ] = shift
        buckets = self._buckets_at(words, ends)
        self._order = np.argsort(buckets)
        self._buckets = buckets[self._order]

    def _buckets_at(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        suffixes = _hash_blocks(words, ends, self._block)
        prefixes = _hash_blocks(words, ends - (self.length - self._block), self._block)
        return (suffixes << np.uint64(32)) | (prefixes >> np.uint64(32))

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the window end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(words), _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                _hash_blocks(words, cursors, self._block) & self._mask
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and the pattern index of each match."""
        ends = self.stops(words)
        buckets = self._buckets_at(words, ends)
        cursors = np.searchsorted(self._buckets, buckets)
        limits = np.searchsorted(self._buckets, buckets, "right")
        starts = ends - (self.length - 1)
        matched_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(cursors < limits)
        while len(pending):
            pattern_ids = self._order[cursors[pending]]
            windows = words[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self._patterns[pattern_ids]).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < limits[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]
