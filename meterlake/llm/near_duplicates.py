"""Near-duplicate document detection using the exact Jaccard similarity of word shingles."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import apply_text_udf
from meterlake.llm.columns import AliasedFrame, document_sort_key
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.set_join import to_exact_threshold, link_similar_sets
from meterlake.llm.sieve import bloom_lookup, split_by_bloom_filter
from meterlake.llm.words import iter_shingle_sets
from meterlake.operators.components import connected_components
from meterlake.operators.skew import join_dimension

# The prefilter samples this multiple of (1 - threshold) of the hash range, where (1 - threshold) is the largest
# fraction of a set's shingles that can be exclusive to it if it has a match.
_PREFILTER_MARGIN = Fraction(8, 5)


def _summarise_shingle_sets(
    docs: AliasedFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``set_id``, set ``size`` and the shingles at the low end of the hash range (``screened``)."""
    sample_fraction = min(1, _PREFILTER_MARGIN * (1 - threshold))
    hash_cutoff = np.int64(int(sample_fraction * (2**64 - 1)) - 2**63)

    def summarise_sets(texts: pa.Array) -> list[tuple]:
        return [
            (
                xxhash.xxh3_128_digest(tokens.tobytes()),
                len(tokens),
                tokens[: tokens.searchsorted(hash_cutoff)],
            )
            for tokens in iter_shingle_sets(texts, shingle_words)
        ]

    summary = apply_text_udf(
        summarise_sets, "set_id binary, size long, screened array<long>", docs.text
    )
    doc_sets = docs.keyed().select(
        docs["doc_id"].alias("doc_id"), "doc_key", summary.alias("set")
    )
    return doc_sets.select("doc_id", "doc_key", "set.*")


def _distinct_sets(doc_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``set_id`` with its row count (``weight``), ``first`` document and candidate flag (``may_link``).

    To match another set, a set must share at least a ``threshold`` fraction of its shingles. If its exclusive
    shingles in the prefilter sample alone exceed the remaining fraction, it cannot match and is safe to prune.
    """
    postings = doc_sets.select(F.xxhash64("set_id").alias("owner"), "screened")
    postings = postings.select("owner", F.explode("screened").alias("token"))
    owners = postings.groupBy("token").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    exclusive = (
        owners.filter(F.col("owner") == F.col("last_owner"))
        .groupBy("owner")
        .agg(F.count("*").alias("alone"))
    )
    sets = doc_sets.groupBy("set_id", "size").agg(
        F.count("*").alias("weight"), F.min(document_sort_key()).alias("first")
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.coalesce("alone", F.lit(0))
    is_candidate = (size > 0) & (
        max_overlap * threshold.denominator >= size * threshold.numerator
    )
    set_stats = sets.join(exclusive, F.xxhash64("set_id") == F.col("owner"), "left")
    return set_stats.select("set_id", "weight", "first", is_candidate.alias("may_link"))


def _cluster_documents(
    docs: AliasedFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key``, ``n_shingles``, ``n_links`` and canonical document (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    threshold = to_exact_threshold(similarity)
    with ScratchSpace() as scratch:
        doc_sets = scratch.table(
            _summarise_shingle_sets(docs, shingle_words, threshold)
        )
        sets = scratch.table(_distinct_sets(doc_sets, threshold))
        candidates = sets.filter("may_link").select("first.doc_key", "set_id", "weight")
        texts = bloom_lookup(
            docs.keyed().select("doc_key", docs.text.alias("text")),
            candidates,
            "doc_key",
        )
        links = link_similar_sets(texts, shingle_words, threshold, scratch)

        components = connected_components(links, "set_id", "root").withColumnRenamed(
            "node", "set_id"
        )
        link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
        clustered = sets.join(components, "set_id", "left").join(
            link_counts, "set_id", "left"
        )
        clustered = scratch.table(
            clustered.withColumn("component", F.coalesce("component", "set_id"))
        )
        canonical_docs = clustered.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        n_links = F.col("weight") - 1 + F.coalesce("links", F.lit(0))
        assignments = join_dimension(clustered, canonical_docs, ["component"]).select(
            "set_id", "leader", n_links.alias("n_links")
        )
        has_words = F.col("size") > 0
        return materialize_for_application(
            doc_sets.join(scratch.table(assignments), "set_id").select(
                "doc_id",
                "doc_key",
                F.col("size").alias("n_shingles"),
                F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
                F.when(has_words, F.col("leader"))
                .otherwise(document_sort_key())
                .alias("leader"),
            )
        )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """For every row its ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``; other columns are ignored.

    A document's set holds its distinct runs of ``shingle_words`` words, with A to Z in lower case; a shorter
    text is one run. Two rows are linked if the Jaccard similarity of their sets is ``similarity`` or more.
    No link is missed; shingles are compared by 64-bit hashes. ``n_links`` counts the other rows that a row is
    linked to, copies and repeated rows included, and ``component_id`` is the least id that links lead to.

    A null text, or one without words, has an empty set and no links. Rows that share an id are linked only by their
    texts. A null id names a component only if that has no other. No rows give no rows.
    """
    clustered = _cluster_documents(AliasedFrame(docs), shingle_words, similarity)
    return clustered.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` component, preserving all columns.

    Ties between texts with the same id are broken by hash, and duplicate rows are reduced to one. Documents without
    words form their own components and are retained.
    """
    aliased_docs = AliasedFrame(docs)
    clustered = _cluster_documents(aliased_docs, shingle_words, similarity)
    is_canonical = (F.col("doc_key") == F.col("leader.doc_key")).alias("stays")
    duplicates = materialize_for_application(
        clustered.groupBy("doc_key", is_canonical)
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    candidates, unaffected = split_by_bloom_filter(
        aliased_docs.keyed(), duplicates, "doc_key"
    )
    deduped = candidates.join(
        duplicates.filter(~F.col("stays")), "doc_key", "left_anti"
    ).dropDuplicates(["doc_key"])
    return aliased_docs.restore(unaffected.unionByName(deduped))
