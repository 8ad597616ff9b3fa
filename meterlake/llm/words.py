"""Vectorized word splitting and shingling for batches of texts, using flat arrays with per-text bounds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from meterlake.llm.batches import counts_to_offsets, concat_ranges, iter_text_slices
from meterlake.llm.hashing import mix64

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


class WordSpans(NamedTuple):
    """Word ``starts`` and ``lengths`` in ``data``. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def find_word_spans(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Locate the UTF-8 words between ASCII ``separators``, lowercasing ASCII only. A null text has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes().lower()
    offsets = offsets - offsets[0]

    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return WordSpans(data, starts, lengths, np.searchsorted(starts, offsets))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the per-text bounds."""
    data, starts, lengths, bounds = find_word_spans(texts, separators)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths)),
        pa.py_buffer(data.translate(None, separators)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), bounds


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash and the per-text bounds. Short words are hashed in bulk, 8 bytes at a time."""
    data, starts, lengths, bounds = find_word_spans(texts)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    hashes = mix64(
        lengths.view(np.uint64) * _HASH_MULTIPLIER
        + (uint64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(0, 8)])
    )
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        pending = np.flatnonzero(lengths > offset)
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[(lengths[pending] - offset).clip(0, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + next_bytes)
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, bounds


def hash_shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``width``-word shingle, in order. A shorter text yields one shingle, or none if it has no words."""
    word_counts = np.diff(bounds)
    # Zero-pad each text so that a short one still forms a full shingle.
    starts = bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        shingle_hashes[concat_ranges(starts, shingle_counts)]
    ), counts_to_offsets(shingle_counts)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes as signed integers in ascending order."""
    for chunk in iter_text_slices(texts):
        hashes, bounds = hash_shingles(*hash_words(texts[chunk]), width)
        for start, end in pairwise(bounds.tolist()):
            sorted_hashes = np.sort(hashes[start:end].view(np.int64))
            is_new = np.ones(len(sorted_hashes), bool)
            is_new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
            yield sorted_hashes[is_new]
