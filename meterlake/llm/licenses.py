"""Detect license text using conditional compression. The scan is map-only and needs no shuffle.

A block of text that contains a template compresses much better with that template as the Zstandard dictionary.
Templates are ranked by bytes saved, and the top candidates are aligned with the block word by word to get the
exact span and differences. The differences determine whether the match is the unmodified license, a modified
version of it, or a different license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import apply_text_udf
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.license_templates import (
    LICENSE_KEYWORDS,
    DEFAULT_TEMPLATES,
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
)

UNKNOWN = "Unknown"

# A version number such as 2.1 is one word. Matching ignores case, punctuation, comment markers and line breaks.
_WORD_SPLIT_PATTERN = re.compile(r"(\d+(?:\.\d+)+|[^\W_]+)")
_COMPRESSION_LEVEL = 3
# A template is a candidate if it saves at least this fraction of the bytes it saves on its own text.
_WINNING_SHARE = 0.25
# Zstandard requires a dictionary of at least 8 bytes and does not search the last 8 input bytes for matches.
_PADDING = bytes(range(1, 9))
_TEMPLATE_MARKUP_PATTERN = re.compile(r"(<<.*?>>|\[\[.*?\]\])", re.DOTALL)
# The token for a template placeholder, and the maximum number of words it can match.
_BLANK, _BLANK_WORDS = "_", 10
# "All rights reserved" within _COPYRIGHT_REACH words of a notice of at least _NOTICE_WORDS words is treated as
# part of that notice's copyright line.
_COPYRIGHT_REACH, _NOTICE_WORDS = 100, 25
_RESULT_SCHEMA = (
    "licenses array<string>, findings array<struct<license string, start int, end int, saved_bytes int, "
    "differences array<struct<expected string, found string>>>>"
)


class _ParsedTemplate(NamedTuple):
    """A template's ``words``, with one token per placeholder. ``names`` flags the license name and version words."""

    words: list[str]
    names: list[bool]

    @classmethod
    def of(cls, template: LicenseTemplate) -> _ParsedTemplate:
        words, name_mask = [], []
        for part in _TEMPLATE_MARKUP_PATTERN.split(template.text.lower()):
            words += (
                [_BLANK] if part.startswith("<<") else _WORD_SPLIT_PATTERN.findall(part)
            )
            name_mask += [part.startswith("[[")] * (len(words) - len(name_mask))
        return cls(words, name_mask)

    def compare(self, found: Sequence[str]) -> tuple[list[tuple[str, str]], bool]:
        """Return how ``found`` differs, ignoring placeholder values, and whether the name or version changed."""
        differences, is_renamed = [], False
        opcodes = SequenceMatcher(None, self.words, found, autojunk=False).get_opcodes()
        for tag, start, end, found_start, found_end in opcodes:
            fills_placeholder = (
                self.words[start:end] == [_BLANK]
                and found_end - found_start <= _BLANK_WORDS
            )
            if tag != "equal" and not fills_placeholder:
                differences.append(
                    (
                        " ".join(self.words[start:end]),
                        " ".join(found[found_start:found_end]),
                    )
                )
                is_insertion_in_name = 0 < start == end and all(
                    self.names[start - 1 : start + 1]
                )
                is_renamed |= is_insertion_in_name or any(self.names[start:end])
        return differences, is_renamed


class _Match(NamedTuple):
    """An alignment of a template to the word range ``[start, end)``."""

    agreement: int
    saved_bytes: int
    start: int
    end: int
    template: int
    edits: int


def _words_to_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _align(template: Sequence[str], block: Sequence[str]) -> tuple[int, int, int]:
    """Return the word-level edit distance, start and end of the span of ``block`` closest to ``template``."""
    words = np.array(block, object)
    # Pack each cell as edits * stride + start, so a single minimum tracks both values.
    stride = len(block) + 1
    row = np.arange(stride)
    insertion_costs = np.arange(stride) * stride
    for word in template:
        if word == _BLANK:
            for _ in range(_BLANK_WORDS):
                row[1:] = np.minimum(row[1:], row[:-1])
            continue
        next_row = row + stride
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + stride * (words != word))
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), stride), end


class _LicenseScanner:
    """Matches texts against tokenized templates, using each template as the raw dictionary of its own compressor."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        max_changed_share: float,
    ) -> None:
        self._licenses = [template.license for template in templates]
        self._wordings = [_ParsedTemplate.of(template) for template in templates]
        self._words = [parsed.words for parsed in self._wordings]
        self._allowed = [int(max_changed_share * len(words)) for words in self._words]
        self.cue = re.compile("|".join(re.escape(keyword.lower()) for keyword in cues))
        self._reach = max(map(self._longest_without_cue, self._words, self._allowed))
        self._longest = max(
            len(words) + max_edits
            for words, max_edits in zip(self._words, self._allowed)
        )
        self._plain = self._compressor(b"")
        self._primed = [
            self._compressor(_words_to_bytes(words)) for words in self._words
        ]
        self._own_savings = [
            self._savings(words, [compressor])[0]
            for words, compressor in zip(self._words, self._primed)
        ]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content + _PADDING[::-1], zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)

    def _cue_places(self, words: Sequence[str]) -> list[int]:
        return [
            position for position, word in enumerate(words) if self.cue.search(word)
        ]

    def _longest_without_cue(self, words: Sequence[str], max_edits: int) -> int:
        positions = self._cue_places(words)
        if not positions:
            raise ValueError(
                f"no cue occurs in the template '{' '.join(words)}', so it could never be found"
            )
        return (
            int(
                max(
                    positions[0],
                    len(words) - positions[-1],
                    *(np.diff(positions) + 1) // 2,
                )
            )
            + max_edits
        )

    def _savings(
        self, block: Sequence[str], compressors: Sequence[zstandard.ZstdCompressor]
    ) -> list[int]:
        """Return the bytes each compressor saves on ``block`` compared with compressing it without a template."""
        data = _words_to_bytes(block) + _PADDING
        baseline_size = len(self._plain.compress(data))
        return [
            baseline_size - len(compressor.compress(data)) for compressor in compressors
        ]

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield spans near keywords, splitting long ones into windows that overlap by the longest template."""
        near_keyword = np.zeros(len(words), bool)
        for position in self._cue_places(words):
            near_keyword[
                max(0, position - self._reach) : position + self._reach + 1
            ] = True
        for start, end in (
            np.flatnonzero(np.diff(near_keyword, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            for block_start in range(
                start, max(start + 1, end - self._longest), self._longest
            ):
                yield block_start, min(end, block_start + 2 * self._longest)

    def _may_fit(self, template_index: int, block_vocab: set[str]) -> bool:
        return (
            sum(word not in block_vocab for word in self._words[template_index])
            <= self._allowed[template_index]
        )

    def _matches(
        self, words: Sequence[str], block_start: int, block_end: int
    ) -> Iterator[_Match]:
        """Yield the best verified match in a block, then recurse on the words before and after it."""
        block, verified = words[block_start:block_end], []
        if not self._cue_places(block):
            return
        block_vocab = {_BLANK, *block}
        for index, savings in sorted(
            enumerate(self._savings(block, self._primed)), key=lambda pair: -pair[1]
        ):
            size = len(self._words[index])
            is_candidate = savings >= _WINNING_SHARE * self._own_savings[index]
            if (
                is_candidate
                and (not verified or size > max(verified).agreement)
                and self._may_fit(index, block_vocab)
            ):
                edits, start, end = _align(self._words[index], block)
                if edits <= self._allowed[index]:
                    verified.append(
                        _Match(
                            size - 2 * edits,
                            savings,
                            block_start + start,
                            block_start + end,
                            index,
                            edits,
                        )
                    )
        if verified:
            yield (best := max(verified))
            yield from self._matches(words, block_start, best.start)
            yield from self._matches(words, best.end, block_end)

    def _separate_matches(
        self, words: Sequence[str], separators: Sequence[str]
    ) -> list[_Match]:
        """Return non-overlapping matches in text order, resolving overlaps in favor of the higher score."""
        covered, selected = np.zeros(len(words), bool), []
        matches = (
            match
            for block in self._blocks(words)
            for match in self._matches(words, *block)
        )
        for match in sorted(matches, reverse=True):
            # A name with a hyphenated suffix, such as MIT-0, refers to a different license.
            has_suffix = (
                self._wordings[match.template].names[-1]
                and separators[match.end] == "-"
                and match.end < len(words)
            )
            if not (has_suffix or covered[match.start : match.end].any()):
                covered[match.start : match.end] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def scan(self, text: str) -> tuple[list[str], list[tuple]]:
        """Return the license names and findings for one text."""
        parts = _WORD_SPLIT_PATTERN.split(text)
        words = [word.lower() for word in parts[1::2]]
        offsets = np.cumsum(list(map(len, parts)))
        matches = self._separate_matches(words, parts[::2])
        near_notice = np.zeros(len(words), bool)
        for match in matches:
            if match.end - match.start >= _NOTICE_WORDS:
                near_notice[
                    max(0, match.start - _COPYRIGHT_REACH) : match.end
                    + _COPYRIGHT_REACH
                ] = True
        licenses, findings = set(), []
        for _, savings, start, end, template_index, edits in matches:
            differences, is_renamed = (
                self._wordings[template_index].compare(words[start:end])
                if edits
                else ([], False)
            )
            name = UNKNOWN if is_renamed else self._licenses[template_index]
            findings.append(
                (name, offsets[2 * start], offsets[2 * end - 1], savings, differences)
            )
            if name != ALL_RIGHTS_RESERVED or not near_notice[start]:
                licenses.add(
                    f"{name}-modified" if differences and not is_renamed else name
                )
        return sorted(licenses), findings


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    max_changed_share: float = 0.1,
) -> DataFrame:
    """Add the sorted, distinct ``licenses`` detected in each row's text, and the supporting ``findings``.

    Each finding has the ``license``, its ``start`` and ``end`` offsets in code points, ``saved_bytes``, and
    ``differences`` as pairs of ``expected`` and ``found`` words, empty if only placeholder values differ. Up to
    ``max_changed_share`` of the other template words may differ, so a one-line notice must match exactly. An inexact
    match is listed as ``<name>-modified``, or as ``Unknown`` if the name or version differs. "All rights reserved"
    near a full notice appears in ``findings`` but not in ``licenses``. Templates that match the same span are ranked
    by word agreement, then by bytes saved. Each template must contain one of the keywords in ``cues``.

    Null or empty texts have no findings, long texts are scanned in full, and duplicate rows get identical results.
    Empty input gives empty output, and result columns overwrite input columns of the same name.
    """
    if not 0 <= max_changed_share < 0.5:
        raise ValueError("max_changed_share must be at least 0 and under a half")
    scanner_args = tuple(templates), tuple(cues), max_changed_share
    keyword_pattern = _LicenseScanner(*scanner_args).cue.pattern
    # Compressors are not serializable, so each task lazily creates and caches its own scanner.
    scanner_cache: list[_LicenseScanner] = []

    def find_licenses(texts: pa.Array) -> list[tuple]:
        if not scanner_cache:
            scanner_cache.append(_LicenseScanner(*scanner_args))
        has_keyword = pc.match_substring_regex(
            texts, keyword_pattern, ignore_case=True
        ).to_pylist()
        return [
            scanner_cache[0].scan(text.as_py()) if should_scan else ([], [])
            for text, should_scan in zip(texts, has_keyword)
        ]

    aliased = AliasedFrame(docs)
    scanned = aliased.rows.withColumn(
        "found", apply_text_udf(find_licenses, _RESULT_SCHEMA, aliased.text)
    )
    return aliased.restore(
        scanned, licenses=F.col("found.licenses"), findings=F.col("found.findings")
    )
