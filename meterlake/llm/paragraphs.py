"""Near-duplicate paragraph detection across documents, using MinHash LSH with exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    counts_to_offsets,
    list_array,
    map_to_rows,
    apply_text_udf,
)
from meterlake.llm.columns import AliasedFrame, document_sort_key
from meterlake.llm.families import Family
from meterlake.llm.hashing import mix64
from meterlake.llm.lines import explode_lines
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.set_join import (
    connect_within_buckets,
    to_exact_threshold,
    min_required_overlap,
)
from meterlake.llm.sieve import bloom_lookup, split_by_bloom_filter
from meterlake.llm.words import iter_shingle_sets, hash_shingles, hash_words
from meterlake.operators.components import connected_components

# Buckets with more distinct paragraphs than this are verified by a join instead of in one task. Results are the same.
BUCKET_PARAGRAPHS = 64


class Banding(NamedTuple):
    """An LSH scheme with ``bands`` bands of ``rows`` MinHash values. Paragraphs collide if any whole band matches."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set, given the concatenated ``tokens`` and positive ``sizes`` of the sets."""
        hashes = tokens.astype(np.uint32)
        starts = counts_to_offsets(sizes)[:-1]
        # The shingles are already hashed, so an odd multiplier is enough to permute them.
        multipliers = mix64(np.arange(1, math.prod(self) + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        keys = np.empty((len(starts), self.bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers.reshape(self)):
            key = np.full(len(starts), band << 32, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(key + np.minimum.reduceat(hashes * multiplier, starts))
            keys[:, band] = key
        return keys


def tune_banding(similarity: float, recall: float, max_hashes: int = 128) -> Banding:
    """Return the banding with the most rows per band, and thus the fewest false positives, that achieves ``recall``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(similarity) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


def band_keys(
    paragraphs: pa.Array, shingle_words: int, min_words: int, banding: Banding
) -> pa.ListArray:
    """Return one key per band for each paragraph, or an empty list if it has fewer than ``min_words`` words."""
    word_hashes, word_offsets = hash_words(paragraphs)
    shingle_hashes, shingle_offsets = hash_shingles(
        word_hashes, word_offsets, shingle_words
    )
    shingle_counts = np.diff(shingle_offsets)
    has_min_words = np.diff(word_offsets) >= min_words
    keys = banding.keys(
        shingle_hashes[np.repeat(has_min_words, shingle_counts)],
        shingle_counts[has_min_words],
    )
    return list_array(
        keys.ravel().view(np.int64), counts_to_offsets(has_min_words * banding.bands)
    )


def _spanning_edges(
    members: Iterable[tuple[bytes, frozenset]], threshold: Fraction
) -> Iterator[tuple[bytes, bytes]]:
    """Yield edges spanning each connected component in a bucket. Comparisons with a cluster stop at the first match."""
    clusters: list[list[tuple[bytes, frozenset]]] = []
    for key, tokens in members:
        merged, unmatched = [(key, tokens)], []
        for cluster in clusters:
            if any(
                len(tokens & other)
                >= min_required_overlap(len(tokens) + len(other), threshold)
                for _, other in cluster
            ):
                merged += cluster
            else:
                unmatched.append(cluster)
        clusters = [*unmatched, merged]
    for cluster in clusters:
        root, *others = sorted(key for key, _ in cluster)
        yield from ((key, root) for key in others)


def _find_band_collisions(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``band``, ``line_key`` and bucket ``size`` for collisions, deduplicating buckets with the same members."""
    postings = signatures.select("line_key", F.explode("bands").alias("band"))
    line_hash = F.xxhash64("line_key")
    band_stats = postings.groupBy("band").agg(
        (F.min(line_hash) != F.max(line_hash)).alias("shared")
    )
    shared_bands = scratch.table(band_stats.filter("shared").select("band"))
    members = scratch.table(
        split_by_bloom_filter(postings, shared_bands, "band")[0].distinct()
    )
    buckets = members.groupBy("band").agg(
        F.count("*").alias("size"), F.bit_xor(line_hash).alias("owners")
    )
    buckets = (
        buckets.filter(F.col("size") > 1)
        .groupBy("size", "owners")
        .agg(F.min("band").alias("band"))
    )
    return scratch.table(members.join(scratch.table(buckets.drop("owners")), "band"))


def _build_similarity_edges(
    lines: DataFrame,
    collisions: DataFrame,
    shingle_words: int,
    banding: Banding,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges from ``line_key`` to ``root`` that connect the LSH candidates meeting the similarity threshold."""

    def verify_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, bytes]]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["band"].to_pylist(),
                batch["line_key"].to_pylist(),
                iter_shingle_sets(batch["line"], shingle_words),
            )
        )
        for _, bucket in groupby(rows, itemgetter(0)):
            yield from _spanning_edges(
                ((key, frozenset(tokens.tolist())) for _, key, tokens in bucket),
                threshold,
            )

    def compute_bucket_keys(family: Family) -> np.ndarray:
        return banding.keys(np.concatenate(family.members()), family.sizes)

    is_large_bucket = F.col("size") > BUCKET_PARAGRAPHS
    candidates = scratch.table(
        collisions.groupBy("line_key").agg(F.max(is_large_bucket).alias("in_crowd"))
    )
    texts = scratch.table(
        bloom_lookup(lines.select("line_key", "line"), candidates, "line_key")
    )
    small_buckets = (
        collisions.filter(~is_large_bucket)
        .join(texts, "line_key")
        .select("band", "line_key", "line")
    )
    small_buckets = small_buckets.repartition("band").sortWithinPartitions("band")
    edges = map_to_rows(small_buckets, verify_buckets, "line_key binary, root binary")
    large_bucket_texts = (
        texts.filter("in_crowd")
        .select("line_key", "line", F.lit(1))
        .toDF("set_id", "text", "weight")
    )
    if large_bucket_texts.isEmpty():
        return edges
    return edges.union(
        connect_within_buckets(
            large_bucket_texts, compute_bucket_keys, shingle_words, threshold, scratch
        )
    )


def find_duplicate_paragraphs(
    docs: AliasedFrame,
    min_words: int,
    shingle_words: int,
    similarity: float,
    recall: float,
) -> DataFrame:
    """Return the line numbers of duplicate paragraphs (``removed_paragraphs``) for each ``doc_key`` that has any.

    A paragraph is a line of at least ``min_words`` words. It is a duplicate if its cluster, a connected component of
    the similarity graph, also appears in an earlier document.
    """
    threshold = to_exact_threshold(similarity)
    banding = tune_banding(similarity, recall)

    def compute_band_keys(paragraphs: pa.Array) -> pa.ListArray:
        return band_keys(paragraphs, shingle_words, min_words, banding)

    lines = explode_lines(docs).filter(F.octet_length("line") >= 2 * min_words - 1)
    with ScratchSpace() as scratch:
        bands = apply_text_udf(compute_band_keys, "array<long>", F.col("line"))
        signatures = scratch.table(
            lines.select(
                "doc_id", "doc_key", "line_no", "line_key", bands.alias("bands")
            )
        )
        edges = _build_similarity_edges(
            lines,
            _find_band_collisions(signatures, scratch),
            shingle_words,
            banding,
            threshold,
            scratch,
        )
        components = connected_components(edges, "line_key", "root").withColumnRenamed(
            "node", "line_key"
        )

        clustered = signatures.filter(F.size("bands") > 0).join(
            components, "line_key", "left"
        )
        cluster = F.coalesce("component", "line_key").alias("cluster")
        clustered = scratch.table(
            clustered.select("doc_id", "doc_key", "line_no", cluster)
        )
        first_docs = clustered.groupBy("cluster").agg(
            F.min(document_sort_key()).alias("first"), F.count("*").alias("times")
        )
        first_docs = scratch.table(first_docs.filter(F.col("times") > 1))
        duplicates = clustered.join(first_docs, "cluster").filter(
            F.col("doc_key") != F.col("first.doc_key")
        )
        line_numbers = F.sort_array(F.collect_set("line_no")).alias(
            "removed_paragraphs"
        )
        return materialize_for_application(
            duplicates.groupBy("doc_key").agg(line_numbers)
        )
