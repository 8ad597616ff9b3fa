"""Tokenizers with offset mappings. Each marker is a special token, so no token crosses a turn boundary."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np

from meterlake.llm.chat_template import ChatTemplate

# GPT-2 pre-tokenization pattern. Whitespace matches are capped at 4,096 characters because
# a lookahead after a longer run can overflow the regex engine's stack.
GPT2_SPLIT = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s{1,4096}(?!\S)|\s"
)


class JsonTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer loaded from a JSON file."""

    def __init__(self, path: str, markers: Sequence[str]) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.add_special_tokens(list(markers))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable post-processing, which can trim whitespace from offsets or insert extra tokens.
        self._tokenizer.post_processor = None

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their ``(start, end)`` offsets in code points."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(
            encoding.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, keeping special tokens."""
        return self._tokenizer.decode(ids, skip_special_tokens=False)


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


class RankTokenizer:
    """Byte-level BPE from a ``tiktoken`` rank file. Tokens are contiguous, so offsets are cumulative sums."""

    def __init__(
        self, path: str, markers: Sequence[str], pattern: str = GPT2_SPLIT
    ) -> None:
        import tiktoken

        fields = Path(path).read_bytes().split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        marker_ranks = {
            marker: rank for rank, marker in enumerate(markers, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=marker_ranks
        )
        self._new_characters, self._starts_inside = np.zeros(
            (2, self._encoding.n_vocab), np.int64
        )
        for token, rank in [
            *ranks.items(),
            *((marker.encode(), rank) for marker, rank in marker_ranks.items()),
        ]:
            self._new_characters[rank] = len(token) - sum(
                map(_is_continuation_byte, token)
            )
            self._starts_inside[rank] = any(map(_is_continuation_byte, token[:1]))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`JsonTokenizer.encode`. A character split across tokens is included in each token's span."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        char_counts = self._new_characters[ids]
        ends = np.cumsum(char_counts)
        return ids, np.column_stack(
            [ends - char_counts - self._starts_inside[ids], ends]
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, keeping special tokens."""
        return self._encoding.decode(ids)


type ChatTokenizer = JsonTokenizer | RankTokenizer


def chat_tokenizer(path: str, template: ChatTemplate = ChatTemplate()) -> ChatTokenizer:
    """Load a tokenizer from a ``.json`` file, or from a rank file with GPT-2 pre-tokenization (several times faster).

    Markers missing from the vocabulary are assigned ids after the last existing one.
    """
    return (JsonTokenizer if path.endswith(".json") else RankTokenizer)(
        path, template.markers
    )
