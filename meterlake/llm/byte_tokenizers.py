"""Tokenizers whose tokens reproduce the input byte for byte, so that two tokenizations can be aligned.

Both implementations encode text with a prefix space, and neither produces tokens that cross word boundaries. Each
distinct word in a batch is therefore encoded once, and each text's tokens are assembled by lookup.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.batches import (
    binary_array,
    unpack_binary_array,
    counts_to_offsets,
    list_array,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE_MARK = "▁"

_SPACE = ord(" ")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LONG_WORD_THRESHOLD = 1024
_WORD_BATCH_SIZE = 4096


class ByteTokenizer(Protocol):
    """Tokenizer interface for alignment. Instances are sent to executors, so they hold the vocabulary, not a path."""

    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word, including its leading space. Special tokens are treated as plain text."""


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level vocabulary code points above 255 to their bytes. Visible characters need no mapping."""
    remapped_bytes = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Token ids must follow merge order."""

    def __init__(self, path: str) -> None:
        self._json = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                f"{path} is not a plain byte-level vocabulary, so its tokens do not spell a text"
            )
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        byte_decoder = _byte_alphabet()
        added_ids = {token["id"] for token in config["added_tokens"]}
        entries = (
            (token, token_id)
            for token, token_id in model["vocab"].items()
            if token_id not in added_ids
        )
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in entries
        }

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        id_to_token = {token_id: token for token, token_id in self._ranks.items()}
        return pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _by_ranks(self):
        import tiktoken

        return tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _by_merges(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words with ``tiktoken``, falling back to ``tokenizers`` for long words.

        ``tiktoken`` gives the same ids several times faster, but its pre-tokenizer fails on very long character runs.
        """
        encode = self._by_ranks.encode_ordinary
        return [
            (
                encode(word)
                if len(word) < _LONG_WORD_THRESHOLD
                else self._by_merges.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]


class SentencePieces:
    """A ``sentencepiece`` model that adds a prefix space and whose pieces do not cross word boundaries."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces = [self._bytes_of(token_id) for token_id in range(len(self._model))]
        if any(re.search(b"[^ ] ", piece) for piece in pieces):
            raise ValueError(f"some pieces of {path} reach from one word into the next")
        self.token_bytes = pa.array(pieces, pa.large_binary())

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode each word without its leading space, which the model adds back."""
        return (
            self._model.encode([word[1:] for word in words], num_threads=1)
            if words
            else []
        )


def byte_tokenizer(path: str) -> ByteTokenizer:
    """Load a tokenizer from a byte-level BPE ``.json`` file or a ``sentencepiece`` model."""
    return ByteLevelBpe(path) if path.endswith(".json") else SentencePieces(path)


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token crosses: text boundaries and single spaces before a visible character."""
    space_indices = np.flatnonzero(data[1:-1] == _SPACE) + 1
    next_bytes = data[space_indices + 1]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[space_indices] = (
        (data[space_indices - 1] != _SPACE)
        & (next_bytes > _SPACE)
        & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
    )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _encode_words(words: pa.Array, tokenizer: ByteTokenizer) -> pa.ListArray:
    """Return the token ids of each word, encoding in batches to limit the number of Python objects in memory."""
    words = words.cast(pa.large_string())
    batches = (
        words[start : start + _WORD_BATCH_SIZE].to_pylist()
        for start in range(0, len(words) or 1, _WORD_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [
            pa.array(tokenizer.encode_words(batch), pa.list_(pa.int32()))
            for batch in batches
        ]
    )


def encode_with_tokenizers(
    texts: pa.Array, *tokenizers: ByteTokenizer
) -> list[pa.ListArray]:
    """Encode each text with a prefix space and return one array of token id lists per tokenizer.

    A text gets no tokens at all if it is null or empty, or if any of the tokenizers fails to round-trip it.
    """
    prefixed_texts = pa.array(
        [f" {text}" if text else "" for text in texts.to_pylist()], pa.large_binary()
    )
    data, text_offsets = unpack_binary_array(prefixed_texts)
    word_starts = _word_starts(data, text_offsets)
    words, text_word_offsets = binary_array(
        data, word_starts
    ).dictionary_encode(), np.searchsorted(word_starts, text_offsets)
    encodings = [_encode_words(words.dictionary, tokenizer) for tokenizer in tokenizers]

    has_mismatch = np.zeros(len(words.dictionary), bool)
    for tokenizer, ids in zip(tokenizers, encodings):
        decoded_bytes, token_starts = unpack_binary_array(
            tokenizer.token_bytes.take(ids.values)
        )
        decoded_words = binary_array(
            decoded_bytes, token_starts[ids.offsets.to_numpy()]
        )
        has_mismatch |= pc.not_equal(decoded_words, words.dictionary).to_numpy(
            zero_copy_only=False
        )
    word_indices, word_counts = words.indices.to_numpy(), np.diff(text_word_offsets)
    is_lossless = (
        np.diff(counts_to_offsets(has_mismatch[word_indices])[text_word_offsets]) == 0
    )
    word_indices, text_word_offsets = word_indices[
        np.repeat(is_lossless, word_counts)
    ], counts_to_offsets(word_counts * is_lossless)
    ids_by_word = (ids.take(word_indices) for ids in encodings)
    return [
        list_array(ids.values, ids.offsets.to_numpy()[text_word_offsets])
        for ids in ids_by_word
    ]
