"""Token co-occurrence counts between two vocabularies, computed over a corpus of aligned texts.

Every A token in a group is *linked* to every B token in it. The counts of all id pairs are stored in a table that
grows with the corpus. A bounded head of the most frequent pairs is broadcast, and only the long tail is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    counts_to_offsets,
    list_array,
    apply_text_udf,
    concat_ranges,
    broadcast_by_value,
    struct_array,
    iter_text_slices,
)
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.token_alignment import AlignmentGroups
from meterlake.operators.skew import join_dimension

# Maximum number of id pairs to broadcast, at 17 bytes each. Does not affect results.
HEAD_PAIRS = 1 << 18
# Bits per field when an A id, a B id and the index of a text within its slice are packed into one integer.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
# A group with more links is first reduced to its distinct ids, since its link count is quadratic in its length.
_MAX_ENUMERATED_LINKS = 256


class _LinkIndex(NamedTuple):
    """Inverted index of sorted id ``pairs``. Pair ``i`` has the next ``holders[i]`` of ``texts`` and ``times``."""

    pairs: np.ndarray
    holders: np.ndarray
    texts: np.ndarray
    times: np.ndarray


def _pack_keys(
    a_ids: np.ndarray, b_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    return (a_ids.astype(np.int64) << _ID_BITS | b_ids) << _ID_BITS | text_indices


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values)
    return totals


def _count_long_group_links(
    a_ids: np.ndarray, b_ids: np.ndarray, text_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (a_ids, a_counts), (b_ids, b_counts) = _run_length_encode(
        np.sort(a_ids)
    ), _run_length_encode(np.sort(b_ids))
    return (
        _pack_keys(a_ids[:, None], b_ids, text_index).ravel(),
        np.outer(a_counts, b_counts).ravel(),
    )


def _build_link_index(groups: AlignmentGroups) -> _LinkIndex:
    ids, runs, bounds = groups
    if max(ids.max(initial=0), len(bounds)) > _ID_MASK:
        raise ValueError(
            f"token ids, and the rows of an Arrow batch, must stay below {_ID_MASK:,}"
        )
    a_starts = runs[:-1:2]
    b_starts = runs[1::2]
    ends = runs[2::2]
    a_sizes = b_starts - a_starts
    b_sizes = ends - b_starts
    text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    long_groups = np.flatnonzero(a_sizes * b_sizes > _MAX_ENUMERATED_LINKS)
    a_sizes[long_groups] = 0

    group_indices = np.repeat(np.arange(len(a_sizes)), a_sizes)
    a_keys = _pack_keys(
        ids[concat_ranges(a_starts, a_sizes)], 0, text_indices[group_indices]
    )
    fanout = b_sizes[group_indices]
    b_ids = ids[concat_ranges(b_starts[group_indices], fanout)].astype(np.int64)
    keys, link_counts = _run_length_encode(
        np.sort(np.repeat(a_keys, fanout) | b_ids << _ID_BITS)
    )
    if len(long_groups):
        long_group_links = [
            _count_long_group_links(
                ids[a_starts[i] : b_starts[i]],
                ids[b_starts[i] : ends[i]],
                text_indices[i],
            )
            for i in long_groups
        ]
        keys, link_counts = map(
            np.concatenate, zip((keys, link_counts), *long_group_links)
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        link_counts = _sum_by_index(inverse, link_counts, len(keys))
    return _LinkIndex(
        *_run_length_encode(keys >> _ID_BITS), keys & _ID_MASK, link_counts
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = [
            _build_link_index(AlignmentGroups.unpack(batch[0][chunk]))[:2]
            for chunk in iter_text_slices(batch[0])
        ]
        pairs, partial_counts = map(np.concatenate, zip(*chunk_counts))
        encoded_pairs = pa.array(pairs).dictionary_encode()
        doc_counts = _sum_by_index(
            encoded_pairs.indices.to_numpy(),
            partial_counts,
            len(encoded_pairs.dictionary),
        )
        yield pa.record_batch(
            {"pair": encoded_pairs.dictionary, "documents": doc_counts}
        )


def count_links(aligned: DataFrame) -> DataFrame:
    """Build the mapping between two vocabularies from a DataFrame with an ``alignment`` column.

    Returns each linked ``a_id`` and ``b_id`` with its document frequency (``documents``) and a ``best`` flag, set if
    no B id has a higher frequency for that A id, including ties. Duplicate rows count separately, and null or empty
    alignments are ignored. Counts are pre-aggregated in each task, so frequent pairs do not become hot keys.
    """
    partial_counts = aligned.select("alignment").mapInArrow(
        _count_document_frequencies, "pair long, documents long"
    )
    a_id = F.shiftright("pair", _ID_BITS).cast("int")
    b_id = F.col("pair").bitwiseAND(_ID_MASK).cast("int")
    with ScratchSpace() as scratch:
        by_pair = partial_counts.groupBy(a_id.alias("a_id"), b_id.alias("b_id"))
        counts = scratch.table(by_pair.agg(F.sum("documents").alias("documents")))
        max_counts = scratch.table(
            counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
        )
        is_best = (F.col("documents") == F.col("highest")).alias("best")
        return materialize_for_application(
            join_dimension(counts, max_counts, ["a_id"]).select(
                *counts.columns, is_best
            )
        )


def _collect_head_pairs(counts: DataFrame, head_pairs: int) -> list[np.ndarray]:
    """Collect up to ``head_pairs`` pairs by frequency cutoff, as columns ending in a sentinel that matches no pair."""
    window = Window.partitionBy(F.lit(0)).orderBy(F.desc("documents"))
    histogram = (
        counts.groupBy("documents")
        .count()
        .withColumn("so_far", F.sum("count").over(window))
    )
    min_doc_count = (
        histogram.filter(F.col("so_far") <= head_pairs)
        .agg(F.min("documents"))
        .first()[0]
    )
    head = (
        counts.filter(F.col("documents") >= F.lit(min_doc_count).cast("long"))
        .toArrow()
        .sort_by("pair")
    )
    return [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(head.columns, (1 << 2 * _ID_BITS, 0, False))
    ]


def _sum_head_pairs(alignment: Column, counts: DataFrame, head_pairs: int) -> Column:
    """Compute each text's map-side sums, and list the ``tail`` pairs whose counts require a join."""
    head_broadcast = broadcast_by_value(
        counts.sparkSession, _collect_head_pairs(counts, head_pairs)
    )

    def score_links(alignments: pa.Array) -> pa.StructArray:
        head_keys, doc_counts, is_best = head_broadcast.value
        groups = AlignmentGroups.unpack(alignments)
        n_texts = len(alignments)
        pairs, texts_per_pair, text_indices, link_counts = _build_link_index(groups)
        head_indices = np.searchsorted(head_keys, pairs)
        head_indices = np.repeat(
            np.where(head_keys[head_indices] == pairs, head_indices, -1), texts_per_pair
        )
        tail = np.flatnonzero(head_indices < 0)
        tail = tail[np.argsort(text_indices[tail])]
        n_a, n_b = (
            np.diff(counts_to_offsets(np.diff(groups.runs)[side::2])[groups.bounds])
            for side in (0, 1)
        )
        return struct_array(
            n_a=n_a,
            n_b=n_b,
            n_groups=np.diff(groups.bounds),
            n_links=_sum_by_index(text_indices, link_counts, n_texts),
            n_best=_sum_by_index(
                text_indices, link_counts * is_best[head_indices], n_texts
            ),
            count_sum=_sum_by_index(
                text_indices, link_counts * doc_counts[head_indices], n_texts
            ),
            tail=list_array(
                struct_array(
                    pair=np.repeat(pairs, texts_per_pair)[tail], times=link_counts[tail]
                ),
                counts_to_offsets(np.bincount(text_indices[tail], minlength=n_texts)),
            ),
        )

    size_fields = "n_a long, n_b long, n_groups long, n_links long"
    result_type = f"{size_fields}, n_best long, count_sum long, tail array<struct<pair long, times long>>"
    return apply_text_udf(score_links, result_type, alignment)


def score_alignments(
    aligned: DataFrame, links: DataFrame, head_pairs: int = HEAD_PAIRS
) -> DataFrame:
    """Replace each row's ``alignment`` with metrics of how typical it is, given the ``links`` of a corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``n_best`` counts the links
    whose pair :func:`count_links` flags as best, and ``count_sum`` sums the document frequency of each link's pair,
    using 0 for pairs missing from ``links``. Null or empty alignments get zeros, and duplicate rows get identical
    results. Empty input gives empty output, and result columns overwrite input columns of the same name.
    """
    pair = F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
    aliased = AliasedFrame(aligned)
    counts = links.select(pair.alias("pair"), "documents", "best")
    with ScratchSpace() as scratch:
        sums = aliased.rows.withColumn(
            "sums", _sum_head_pairs(aliased["alignment"], counts, head_pairs)
        )
        with_row_id = sums.withColumn("row_id", F.monotonically_increasing_id())
        sums = scratch.table(with_row_id.drop(aliased.alias("alignment")))
        # Every tail pair is rarer than all head pairs, so none can skew the join.
        tail_sums = (
            sums.select("row_id", F.inline("sums.tail"))
            .join(counts, "pair")
            .groupBy("row_id")
        )
        tail_sums = tail_sums.agg(
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
        metrics = {
            name: F.col("sums")[name] for name in ("n_a", "n_b", "n_groups", "n_links")
        }
        metrics |= {
            name: F.col("sums")[name] + F.coalesce(name, F.lit(0))
            for name in ("n_best", "count_sum")
        }
        scored = materialize_for_application(
            sums.join(tail_sums, "row_id", "left").withColumns(metrics).drop("sums")
        )
    return aliased.restore(scored, **{name: F.col(name) for name in metrics})
