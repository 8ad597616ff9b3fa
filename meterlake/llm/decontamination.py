"""Detect benchmark contamination by n-gram overlap, in a single scan without shuffling or copying the corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    load_broadcast_uncached,
    counts_to_offsets,
    apply_text_udf,
    concat_ranges,
    broadcast_by_value,
    iter_text_slices,
)
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from meterlake.llm.wu_manber import WuManber

# Bytes of benchmark text per index shard. A task keeps one shard in memory while the rest stay on disk.
PART_BYTES = 16 << 20
# Bytes of corpus text to scan before loading the next shard.
_TEXT_BYTES = 64 << 20
_ITEM_BYTES = 32
_HITS_SCHEMA = (
    "n_words long, spans array<struct<start int, end int>>, item_ids array<string>"
)


class _WindowSet:
    """A matcher for n-grams of one length, with an inverted index from n-gram to benchmark items."""

    def __init__(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ) -> None:
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        patterns, pattern_ids = np.unique(
            ngrams.view(f"V{ngrams.strides[0]}").ravel(), return_inverse=True
        )
        self.matcher = WuManber(patterns.view(word_ids.dtype).reshape(-1, length))
        self._items = item_indices[np.argsort(pattern_ids)]
        self._bounds = counts_to_offsets(np.bincount(pattern_ids))

    def items_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the benchmark items that contain any of the given patterns."""
        unique_ids = np.unique(pattern_ids)
        starts = self._bounds[unique_ids]
        return self._items[concat_ranges(starts, self._bounds[unique_ids + 1] - starts)]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


class _BenchmarkIndex:
    """Items encoded as word ids, with one matcher per n-gram length so short items do not limit Wu-Manber shifts."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        self._item_ids = items["item_id"].to_pylist()
        words, offsets = split_words(
            items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC
        )
        encoded = words.dictionary_encode()
        self._numbers = {
            word: word_id
            for word_id, word in enumerate(encoded.dictionary.to_pylist(), 1)
        }
        word_ids = encoded.indices.to_numpy() + 1
        sizes = np.diff(offsets)
        lengths = np.minimum(sizes, ngram_size)
        self._window_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            counts = sizes[item_indices] - length + 1
            self._window_sets.append(
                _WindowSet(
                    word_ids,
                    concat_ranges(offsets[item_indices], counts),
                    np.repeat(item_indices, counts),
                    length,
                )
            )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids and per-text offsets. Out-of-vocabulary words get id 0."""
        words, offsets = split_words(texts, ASCII_NON_ALPHANUMERIC)
        encoded = words.dictionary_encode()
        vocab_ids = [
            self._numbers.get(word, 0)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return np.array(vocab_ids, np.int32)[encoded.indices.to_numpy()], offsets

    def scan(self, texts: pa.Array, prior_hits: Sequence[tuple]) -> list[tuple]:
        """Return each text's word count, matched spans and item ids, merged with ``prior_hits`` from other shards."""
        word_ids, offsets = self._encode(texts)
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for row, (_, prior_spans, prior_ids) in enumerate(prior_hits):
            spans[row], item_ids[row] = prior_spans, set(prior_ids)
        for window_set in self._window_sets:
            length = window_set.matcher.length
            starts, pattern_ids = window_set.matcher.search(word_ids)
            order = np.argsort(starts)
            starts, pattern_ids = starts[order], pattern_ids[order]
            # Exclude matches that cross a document boundary.
            lo = np.searchsorted(starts, offsets[:-1])
            hi = np.searchsorted(starts, offsets[1:] - length, "right")
            for row in np.flatnonzero(lo < hi).tolist():
                row_slice = slice(lo[row], hi[row])
                spans[row] += [
                    (start, start + length)
                    for start in (starts[row_slice] - offsets[row]).tolist()
                ]
                item_ids[row].update(
                    self._item_ids[item]
                    for item in window_set.items_of(pattern_ids[row_slice])
                )
        sizes = np.diff(offsets).tolist()
        return [
            (size, _merge_spans(spans[row]), sorted(item_ids[row] - {None}))
            for row, size in enumerate(sizes)
        ]


def _scan_for_matches(
    text: Column, shards: Sequence[DataFrame], ngram_size: int
) -> Column:
    indexes = [
        broadcast_by_value(
            shard.sparkSession, _BenchmarkIndex(shard.toArrow(), ngram_size)
        )
        for shard in shards
    ]

    def scan(
        index: _BenchmarkIndex, texts: pa.Array, prior_hits: list[tuple]
    ) -> list[tuple]:
        return [
            hits
            for chunk in iter_text_slices(texts)
            for hits in index.scan(texts[chunk], prior_hits[chunk])
        ]

    def find_benchmark_windows(texts: pa.Array) -> list[tuple]:
        hits = []
        for index in indexes:
            hits = scan(
                load_broadcast_uncached(index) if len(indexes) > 1 else index.value,
                texts,
                hits,
            )
        return hits

    return apply_text_udf(
        find_benchmark_windows, _HITS_SCHEMA, text, slice_bytes=_TEXT_BYTES
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag the word spans in each document that match an n-gram of a ``benchmark`` item (``item_id``, ``text``).

    Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. An n-gram is ``ngram_size``
    consecutive words of an item, or the whole item if it is shorter. Every row is returned with ``n_words``,
    ``n_hit``, ``hit_spans`` (zero-based word offsets, ``end`` exclusive), the distinct ``item_ids`` as sorted
    strings, and ``contaminated``, which is true if there are matches covering at least ``min_hit_percent`` percent
    of the words. The benchmark's size is computed eagerly, and it is broadcast in shards of about ``part_bytes``.

    Null texts have no words, and items with no words never match. Items with a null id match but are omitted from
    ``item_ids``. Duplicate item ids are listed once, and duplicate documents get identical results. Empty input
    returns no rows. Result columns overwrite input columns of the same name.
    """
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_BYTES)
        ).first()[0]
        or 0
    )
    n_shards = total_bytes // part_bytes + 1
    aliased = AliasedFrame(docs)
    shards = [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard)
        for shard in range(n_shards)
    ]
    hits_df = aliased.rows.withColumn(
        "hits", _scan_for_matches(aliased.text, shards, ngram_size)
    )
    n_hit = F.aggregate(
        "hits.spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return aliased.restore(
        hits_df,
        n_words=F.col("hits.n_words"),
        n_hit=n_hit,
        hit_spans=F.col("hits.spans"),
        item_ids=F.col("hits.item_ids"),
        contaminated=(n_hit > 0)
        & (100 * n_hit >= min_hit_percent * F.col("hits.n_words")),
    )
