"""Substring deduplication: remove long spans of text that already appear in an earlier document."""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import apply_text_udf
from meterlake.llm.columns import WORD_PATTERN, AliasedFrame
from meterlake.llm.lines import remove_lines
from meterlake.llm.paragraphs import find_duplicate_paragraphs
from meterlake.llm.passages import find_duplicate_passages
from meterlake.llm.scratch import materialize_for_application
from meterlake.llm.sieve import bloom_left_join
from meterlake.operators.projection import with_columns_no_pushdown

_WORD_SPLIT_PATTERN = re.compile(f"({WORD_PATTERN})")


def _remove_spans(
    text: str, paragraphs: list[int], passages: list[dict]
) -> tuple[str, list[tuple[int, int]], int]:
    """Return the cleaned text, the removed character spans and the number of words removed."""
    offsets = np.cumsum(list(map(len, _WORD_SPLIT_PATTERN.split(text))))
    starts, ends = offsets[:-1:2], offsets[1::2]
    is_removed = np.zeros(len(starts), bool)
    line_bounds = np.searchsorted(
        starts, [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
    )
    for line_number in paragraphs:
        is_removed[line_bounds[line_number] : line_bounds[line_number + 1]] = True
    remaining = np.flatnonzero(~is_removed)
    for passage in passages:
        is_removed[remaining[passage["start"] : passage["end"]]] = True
    transitions = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    spans = list(
        zip(starts[transitions[::2]].tolist(), ends[transitions[1::2] - 1].tolist())
    )
    kept_bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
        ),
        spans,
        int(is_removed.sum()),
    )


def _cut_repeats(
    texts: pa.Array, paragraphs: pa.Array, passages: pa.Array
) -> list[tuple]:
    rows = zip(texts, paragraphs.to_pylist(), passages.to_pylist())
    return [
        (
            _remove_spans(text.as_py(), line_numbers or [], spans or [])
            if line_numbers or spans
            else (None, [], 0)
        )
        for text, line_numbers, spans in rows
    ]


def dedupe_substrings(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """Remove paragraphs and passages of at least ``min_words`` words that duplicate those of an earlier document.

    Paragraphs (lines) are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``similarity``. MinHash LSH finds a pair at that threshold with probability ``recall``, and more similar
    pairs with higher probability; every candidate pair is verified exactly. In each connected component, the
    earliest document keeps its paragraphs. Paragraph similarity misses passages that cover only part of a paragraph
    or span several, so these are then found by exact word matching on the remaining paragraphs. A passage is thus
    never removed in favour of a copy whose paragraph was itself removed. Word comparison lowercases ASCII only.

    Returns every row with cleaned ``text``, the ``removed_spans`` as ``start`` and ``end`` code point offsets into
    the original text, the count of ``removed_words``, and the line numbers of the ``removed_paragraphs``. Whitespace
    around a span is preserved. Documents are ordered by ``doc_id`` (nulls last), with a hash breaking ties between
    texts that share an id. Null and empty texts are unchanged, and duplicate rows count as one document. Empty input
    gives empty output, and result columns overwrite input columns of the same name.
    """
    if min_words < 1 or shingle_words < 1:
        raise ValueError("min_words and shingle_words must be positive")
    aliased = AliasedFrame(docs)
    paragraphs = find_duplicate_paragraphs(
        aliased, min_words, shingle_words, similarity, recall
    )
    texts = aliased.keyed().select(
        aliased["doc_id"].alias("doc_id"), "doc_key", aliased.text.alias("text")
    )
    projection = {"remaining": remove_lines(F.col("text"), F.col("removed_paragraphs"))}
    deduped = with_columns_no_pushdown(
        bloom_left_join(texts, paragraphs, "doc_key"), projection
    )
    passages = find_duplicate_passages(
        deduped.select("doc_id", "doc_key", F.col("remaining").alias("text")), min_words
    )
    duplicates = materialize_for_application(
        paragraphs.join(passages, "doc_key", "full")
    )
    result_type = "text string, spans array<struct<start int, end int>>, words long"
    cleaned = apply_text_udf(
        _cut_repeats,
        result_type,
        aliased.text,
        F.col("removed_paragraphs"),
        F.col("passages"),
    )
    return aliased.restore(
        bloom_left_join(aliased.keyed(), duplicates, "doc_key").withColumn(
            "cut", cleaned
        ),
        text=F.coalesce("cut.text", aliased["text"]),
        removed_words=F.col("cut.words"),
        removed_spans=F.col("cut.spans"),
        removed_paragraphs=F.coalesce("removed_paragraphs", F.array()),
    )
