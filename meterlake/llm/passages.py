"""Exact duplicate passage detection across documents, regardless of where in a paragraph a passage starts or ends.

Each window of ``min_words`` words has a single-value MinHash, its *anchor*: the minimum hash of its half-length
shingles. Identical windows have the same anchor, and adjacent windows usually share one, so each text splits into a
few *segments* and only those are shuffled. If all segments with an anchor are identical they are matched whole;
otherwise their windows are matched individually. There are no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    counts_to_offsets,
    list_array,
    apply_text_udf,
    concat_ranges,
    struct_array,
)
from meterlake.llm.columns import document_sort_key
from meterlake.llm.hashing import mix64
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.sieve import bloom_lookup, split_by_bloom_filter
from meterlake.llm.words import hash_shingles, hash_words


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values, computed by doubling the window width."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _hash_windows(
    texts: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and anchor of every window, and the offsets delimiting each text's windows."""
    word_hashes, word_offsets = hash_words(texts)
    shingle_words = (min_words + 1) // 2
    shingle_hashes, shingle_offsets = hash_shingles(
        word_hashes, word_offsets, shingle_words
    )
    window_counts = np.maximum(np.diff(word_offsets) - min_words + 1, 0)
    starts = concat_ranges(shingle_offsets[:-1], window_counts)
    hashes = mix64(
        mix64(shingle_hashes[starts])
        + shingle_hashes[starts + (min_words - shingle_words)]
    )
    anchors = _sliding_minimum(shingle_hashes, min_words - shingle_words + 1)[starts]
    return (
        hashes.view(np.int64),
        anchors.view(np.int64),
        counts_to_offsets(window_counts),
    )


def _split_into_segments(texts: pa.Array, min_words: int) -> pa.ListArray:
    hashes, anchors, window_offsets = _hash_windows(texts, min_words)
    is_segment_start = np.ones(len(anchors) + 1, bool)
    is_segment_start[1:-1] = anchors[1:] != anchors[:-1]
    is_segment_start[window_offsets] = True
    segment_starts = np.flatnonzero(is_segment_start[:-1])
    segment_offsets = np.searchsorted(segment_starts, window_offsets)
    segments = struct_array(
        anchor=anchors[segment_starts],
        content=np.add.reduceat(hashes, segment_starts),
        start=segment_starts - np.repeat(window_offsets[:-1], np.diff(segment_offsets)),
        windows=np.diff(segment_starts, append=len(anchors)),
    )
    return list_array(segments, segment_offsets)


def _expand_to_windows(
    texts: pa.Array, segments: pa.ListArray, min_words: int
) -> pa.ListArray:
    hashes, _, window_offsets = _hash_windows(texts, min_words)
    starts, window_counts = (field.to_numpy() for field in segments.flatten().flatten())
    output_offsets = counts_to_offsets(window_counts)[
        counts_to_offsets(segments.value_lengths().to_numpy())
    ]
    starts = concat_ranges(starts, window_counts)
    content_hashes = hashes[
        starts + np.repeat(window_offsets[:-1], np.diff(output_offsets))
    ]
    return list_array(
        struct_array(
            content=content_hashes, start=starts, windows=np.ones_like(starts)
        ),
        output_offsets,
    )


def find_duplicate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the ``passages`` of at least ``min_words`` words seen in an earlier document, per affected ``doc_key``.

    ``texts`` must have ``doc_id``, ``doc_key`` and ``text`` columns. Each passage is a zero-based word range from
    ``start`` (inclusive) to ``end`` (exclusive). Passages may overlap.
    """

    def segment_texts(texts: pa.Array) -> pa.ListArray:
        return _split_into_segments(texts, min_words)

    def expand_segments(texts: pa.Array, segments: pa.ListArray) -> pa.ListArray:
        return _expand_to_windows(texts, segments, min_words)

    span_schema = "content long, start int, windows int"
    with ScratchSpace() as scratch:
        segments_col = apply_text_udf(
            segment_texts, f"array<struct<anchor long, {span_schema}>>", F.col("text")
        )
        segments = scratch.table(
            texts.select("doc_id", "doc_key", segments_col.alias("pieces"))
        )
        segments = segments.select("doc_id", "doc_key", F.inline("pieces"))
        content_differs = (F.min("content") != F.max("content")).alias("differ")
        anchors = segments.groupBy("anchor").agg(
            F.count("*").alias("times"), content_differs
        )
        anchors = scratch.table(anchors.filter(F.col("times") > 1).drop("times"))
        candidates = scratch.table(
            split_by_bloom_filter(segments, anchors, "anchor")[0]
            .join(anchors, "anchor")
            .drop("anchor")
        )

        segments_to_expand = F.collect_set(F.struct("start", "windows")).alias("wanted")
        docs_to_expand = bloom_lookup(
            texts,
            scratch.table(
                candidates.filter("differ").groupBy("doc_key").agg(segments_to_expand)
            ),
            "doc_key",
        )
        windows = apply_text_udf(
            expand_segments,
            f"array<struct<{span_schema}>>",
            F.col("text"),
            F.col("wanted"),
        )
        spans = docs_to_expand.select("doc_id", "doc_key", F.inline(windows))
        spans = scratch.table(spans).unionByName(
            candidates.filter(~F.col("differ")).drop("differ")
        )

        first_docs = spans.groupBy("content").agg(
            F.min(document_sort_key()).alias("first"), F.count("*").alias("times")
        )
        first_docs = first_docs.filter(F.col("times") > 1).select(
            "content", F.col("first.doc_key").alias("first")
        )
        duplicates = spans.join(scratch.table(first_docs), "content").filter(
            F.col("doc_key") != F.col("first")
        )
        passage = F.struct(
            "start", (F.col("start") + F.col("windows") + (min_words - 1)).alias("end")
        )
        return materialize_for_application(
            duplicates.groupBy("doc_key").agg(F.collect_set(passage).alias("passages"))
        )
