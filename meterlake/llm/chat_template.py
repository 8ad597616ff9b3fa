"""A chat template that escapes its markers to prevent special token injection."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

# Markers used by common chat formats. These are also escaped so that text cannot inject a turn in those formats.
COMMON_MARKERS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    every marker or ``reserved`` string. Removing the leading backslash of each escape sequence restores the original.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = COMMON_MARKERS

    def __post_init__(self) -> None:
        special_tokens = (*self.markers, *self.reserved)
        if len(set(self.markers)) < 3 or any(
            len(token) < 2 or "\\" in token for token in special_tokens
        ):
            raise ValueError(
                "markers must differ, have two or more characters and hold no backslash"
            )
        if any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError(
                "a marker's first character may not recur in a marker: a text's end could complete it"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three markers that delimit a turn."""
        return self.turn_start, self.text_start, self.turn_end

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*self.markers, *self.reserved)
        ]
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape backslashes, markers and reserved strings in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns as one string and return it with each text's ``(start, end)`` offsets."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.turn_start}{self.escape(role)}{self.text_start}"
            body = self.escape(text)
            parts += header, body, self.turn_end
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(self.turn_end)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a string produced by :meth:`render` into ``(role, text)`` turns."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, flags=re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]
