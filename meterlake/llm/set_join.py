"""Exact Jaccard similarity self-join of shingle sets that uses relations between the sets to skip work.

Implements the two skipping techniques of Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017), as a series of shuffles:

1. Group highly similar sets into *families* of bounded size. Grouping quality affects only performance.
   Families whose sets are so close to one pivot that every pair must match form a *clique*, of any size. A clique
   is indexed as one *unit*, like a standalone family, and its internal links are counted without comparisons.
2. Sort tokens by ascending frequency and build an inverted index on the prefix tokens of each family's members.
3. Split each posting list into blocks by set size, each sorted by token position. Once an entry fails the
   positional filter, skip the rest of its block. A pair of units is emitted as a candidate only if it also
   passes a token bitmap filter, so shared boilerplate alone produces no candidates.
4. For each candidate pair of families, intersect only the pivots and derive the members' overlaps from the result.

Links (matching pairs) are counted in the task that finds them and emitted as a spanning forest, never as pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import map_to_rows, lists_to_numpy, apply_text_udf, iter_rows
from meterlake.llm.families import (
    FAMILY_FIELDS,
    MAX_MEMBERS,
    Family,
    group_into_families,
    read_families,
)
from meterlake.llm.scratch import ScratchSpace
from meterlake.llm.words import iter_shingle_sets
from meterlake.operators.skew import join_dimension

# Longer posting lists are split into parts of about this length, and each pair of parts is compared independently.
LIST_ENTRIES = 2048
_VOTING_TOKENS = 8
_BITMAP_BITS = 2048


class _IndexEntry(NamedTuple):
    """A unit's posting for a token: the minimum ``size`` and maximum suffix length (``rest``) of its indexed members.

    ``pivot`` is the bitmap of the pivot's tokens, and ``unused`` has the bits not set by any member's tokens.
    """

    part: int
    unit: bytes
    size: int
    rest: int
    room: int
    pivot: int
    unused: int

    @classmethod
    def of(cls, row: Sequence) -> _IndexEntry:
        *fields, pivot, added = row
        return cls(
            *fields,
            int.from_bytes(pivot),
            ~(int.from_bytes(pivot) | int.from_bytes(added)),
        )

    def is_close_to(self, other: _IndexEntry) -> bool:
        """Return whether the pivot tokens definitely absent from the other unit fit the combined budget (``room``)."""
        mismatches = (self.pivot & other.unused).bit_count() + (
            other.pivot & self.unused
        ).bit_count()
        return mismatches <= self.room + other.room


def to_exact_threshold(similarity: float) -> Fraction:
    """Convert a similarity to an exact fraction, so that rounding never drops a pair exactly at the threshold."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(1_000_000)


def min_required_overlap(total_size, threshold: Fraction):
    """Return the minimum intersection size for two sets of combined size ``total_size`` to meet the threshold."""
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _build_bitmap(tokens: np.ndarray) -> bytes:
    bits = np.zeros(_BITMAP_BITS if len(tokens) else 0, bool)
    bits[tokens % _BITMAP_BITS] = True
    return np.packbits(bits).tobytes()


def _build_group_signature(
    clique: bytes | None, family: Family, threshold: Fraction
) -> tuple[int, bytes, bytes]:
    """Return a family's mismatch budget (``room``) and bitmaps of its ``pivot`` and its members' ``added`` tokens.

    Matching sets differ by at most ``(1 - t) / (1 + t)`` of their combined size, and using the pivot in place of a
    member adds at most the pivot tokens that the member lacks. All families in a clique must have the same bitmaps,
    so their added tokens are included in the budget as well.
    """
    adds_to_budget = np.isin(family.changes, family.pivot) | (clique is not None)
    allowed_mismatches = family.sizes * float((1 - threshold) / (1 + threshold))
    budgets = allowed_mismatches + np.bincount(
        family.owners[adds_to_budget], minlength=len(family.sizes)
    )
    return (
        int(budgets.max()) + 1,
        _build_bitmap(family.pivot),
        _build_bitmap(family.changes[~adds_to_budget]),
    )


def _group_similar_sets(
    sets: DataFrame, shingle_words: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Group similar sets into families.

    Similar sets share most of their smallest token hashes. Each of those tokens votes for a leader, and sets are
    partitioned by the leader with the most votes.
    """

    def get_smallest_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [
            tokens[:_VOTING_TOKENS]
            for tokens in iter_shingle_sets(texts, shingle_words)
        ]

    def build_families(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["set_id"].to_pylist(),
                batch["weight"].to_pylist(),
                iter_shingle_sets(batch["text"], shingle_words),
            )
        )
        return (
            (*group, _build_group_signature(*group, threshold))
            for group in group_into_families(rows, threshold)
        )

    sets = scratch.table(
        sets.withColumn(
            "low", apply_text_udf(get_smallest_tokens, "array<long>", F.col("text"))
        )
    )
    votes = sets.select("set_id", "low", F.explode("low").alias("token"))
    leaders = votes.groupBy("token").agg(
        F.min(F.xxhash64("set_id")).alias("leader"), F.count("*").alias("crowd")
    )
    grouped_votes = (
        join_dimension(votes, leaders, ["token"])
        .repartition("set_id")
        .groupBy("set_id", "low", "leader")
    )
    vote_counts = grouped_votes.agg(
        F.count("*").alias("votes"), F.min("crowd").alias("crowd")
    )
    top_leaders = vote_counts.groupBy("set_id").agg(
        F.max(F.struct("votes", "leader", "crowd")).alias("choice")
    )
    salt = F.pmod(
        F.xxhash64("set_id"), F.ceil(F.col("choice.crowd") / (4 * MAX_MEMBERS))
    )
    partitioned = sets.join(top_leaders, "set_id").repartition("choice.leader", salt)
    # Leave sets with a majority leader in random order, so that every family finds the same consensus.
    similarity_key = F.when(F.col("choice.votes") <= _VOTING_TOKENS // 2, F.col("low"))
    partitioned = partitioned.sortWithinPartitions(
        "choice.leader", similarity_key, "set_id"
    ).select("set_id", "weight", "text")
    schema = f"clique binary, family struct<{FAMILY_FIELDS}>, signature struct<room long, pivot binary, added binary>"
    families = map_to_rows(partitioned, build_families, schema, batch_rows=128)
    family_id = F.col("family.set_ids")[0]
    return families.withColumns(
        {"family_id": family_id, "unit": F.coalesce("clique", family_id)}
    )


def _build_prefix_index(
    families: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Index each unit by its prefix tokens. Tokens unique to one unit sort first and need no posting list."""

    def iter_prefix_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = (
                batch["unit"].to_pylist(),
                read_families(batch["family"]),
                lists_to_numpy(batch["shared"]),
            )
            for unit, family, shared_tokens in zip(*columns):
                has_token = family.holds(shared_tokens)
                suffix_lengths = np.cumsum(has_token[::-1], axis=0)[::-1]
                in_prefix = has_token & (
                    suffix_lengths * threshold.denominator
                    >= family.sizes * threshold.numerator
                )
                for row in np.flatnonzero(in_prefix.any(axis=1)):
                    members = in_prefix[row]
                    yield shared_tokens[row], unit, family.sizes[
                        members
                    ].min(), suffix_lengths[row, members].max()

    token = F.explode(F.array_union("family.pivot", "family.changes"))
    unit_hash = F.xxhash64("unit")
    tokens = families.select("family_id", "unit", token.alias("token"))
    counts = tokens.groupBy("token").agg(
        F.count("*").alias("count"),
        (F.min(unit_hash) != F.max(unit_hash)).alias("spread"),
    )
    frequencies = scratch.table(counts.filter("spread").drop("spread"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    shared_tokens = (
        tokens.join(frequencies, "token")
        .groupBy("family_id")
        .agg(rarest_first.alias("shared"))
    )
    can_meet_threshold = (
        F.size("shared").cast("long") * threshold.denominator
        >= F.array_min("family.sizes") * threshold.numerator
    )
    indexed = families.join(shared_tokens, "family_id").filter(can_meet_threshold)
    entries = map_to_rows(
        indexed, iter_prefix_entries, "token long, unit binary, size long, rest long"
    )
    return entries.groupBy("token", "unit").agg(
        F.min("size").alias("size"), F.max("rest").alias("rest")
    )


def _probe_index(
    probes: Sequence[_IndexEntry], entries: Sequence[_IndexEntry], threshold: Fraction
) -> Iterator[tuple[bytes, bytes]]:
    """Pair each probe with candidates of equal or greater size. ``entries`` must be sorted by size and position."""
    blocks = [list(block) for _, block in groupby(entries, attrgetter("size"))]
    sizes = [block[0].size for block in blocks]
    for probe in probes:
        for block_index in range(bisect_left(sizes, probe.size), len(blocks)):
            min_overlap = min_required_overlap(
                probe.size + sizes[block_index], threshold
            )
            if probe.rest < min_overlap:
                break
            for entry in blocks[block_index]:
                if entry.rest < min_overlap:
                    break
                if (probe.size, probe.unit) < (
                    entry.size,
                    entry.unit,
                ) and probe.is_close_to(entry):
                    yield min(probe.unit, entry.unit), max(probe.unit, entry.unit)


def _candidates(
    entries: DataFrame, families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of ``left`` and ``right`` units whose members may match."""

    def probe_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, bytes]]:
        for (_, low, high), rows in groupby(iter_rows(batches), itemgetter(0, 1, 2)):
            postings = [_IndexEntry.of(row[3:]) for row in rows]
            parts = {
                part: [entry for entry in postings if entry.part == part]
                for part in (low, high)
            }
            for probe_part, index_part in {(low, high), (high, low)}:
                yield from _probe_index(parts[probe_part], parts[index_part], threshold)

    list_lengths = entries.groupBy("token").count().filter(F.col("count") > 1)
    num_parts = F.ceil(F.col("count") / LIST_ENTRIES)
    salted = join_dimension(entries, list_lengths, ["token"]).withColumn(
        "part", F.pmod(F.xxhash64("unit"), num_parts)
    )
    units = families.groupBy("unit", "signature.pivot", "signature.added")
    salted = salted.join(units.agg(F.max("signature.room").alias("room")), "unit")
    salted = salted.withColumn("met", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    low = F.least("part", "met").alias("low")
    high = F.greatest("part", "met").alias("high")
    salted = salted.select(
        "token", low, high, "part", "unit", "size", "rest", "room", "pivot", "added"
    )
    partition_keys = ("token", "low", "high")
    posting_lists = salted.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "size", F.desc("rest")
    )
    return map_to_rows(
        posting_lists, probe_posting_lists, "left binary, right binary"
    ).distinct()


def _find_component_roots(
    ids: Sequence[bytes], left: np.ndarray, right: np.ndarray
) -> list[bytes]:
    """Return the minimum id in each id's connected component. ``left`` and ``right`` hold edge endpoint indices."""
    order = np.array(sorted(range(len(ids)), key=ids.__getitem__))
    ranks = np.argsort(order)
    while (ranks[left] != ranks[right]).any():
        np.minimum.at(ranks, left, ranks[right])
        np.minimum.at(ranks, right, ranks[left])
        ranks = ranks[order[ranks]]
    return [ids[i] for i in order[ranks]]


def _find_links_between(
    left: Family, right: Family, adjacency: np.ndarray
) -> Iterator[tuple[bytes, bytes, int]]:
    if left.set_ids[0] == right.set_ids[0]:
        np.fill_diagonal(adjacency, False)
        ids, link_weights, offset = list(left.set_ids), adjacency @ right.weights, 0
    else:
        ids, offset = [*left.set_ids, *right.set_ids], len(left.sizes)
        link_weights = np.concatenate(
            [adjacency @ right.weights, left.weights @ adjacency]
        )
    rows, columns = np.nonzero(adjacency)
    roots = _find_component_roots(ids, rows, columns + offset)
    return ((ids[i], roots[i], link_weights[i]) for i in np.flatnonzero(link_weights))


def _meets_jaccard_threshold(
    left: Family, right: Family, threshold: Fraction
) -> np.ndarray:
    return left.overlaps(right) >= min_required_overlap(
        left.sizes[:, None] + right.sizes, threshold
    )


def _find_links_outside_cliques(
    families: DataFrame,
    match_fn: Callable[[Family, Family], np.ndarray],
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Verify each candidate pair of families with ``match_fn`` and return the links between their members."""

    def verify_families(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for left, right in zip(*map(read_families, batch.columns)):
                yield from _find_links_between(left, right, match_fn(left, right))

    pairs = _candidates(
        scratch.table(_build_prefix_index(families, threshold, scratch)),
        families,
        threshold,
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            families.select("unit", "family").toDF(side, f"{side}_family"), side
        )
    self_pairs = families.filter(
        F.col("clique").isNull() & (F.size("family.sizes") > 1)
    ).select("family", "family")
    all_pairs = pairs.select("left_family", "right_family").union(self_pairs)
    return map_to_rows(
        all_pairs, verify_families, "set_id binary, root binary, links long"
    )


def _get_clique_members(families: DataFrame) -> DataFrame:
    members = F.inline(F.arrays_zip("family.set_ids", "family.weights")).alias(
        "set_id", "own"
    )
    return families.dropna(subset=["clique"]).select("clique", members)


def link_similar_sets(
    sets: DataFrame, shingle_words: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Find all links among rows with a ``set_id``, a ``text`` of at least one word, and a positive ``weight``.

    Two rows are linked if their sets of ``shingle_words``-word shingles meet the Jaccard ``threshold``. Returns one
    or more rows of ``set_id``, ``root`` and ``links`` per linked set. A set's ``links`` sum to the total weight of
    its matches, and the set-to-root edges form the same connected components as the links themselves.
    """
    families = scratch.table(
        _group_similar_sets(sets, shingle_words, threshold, scratch)
    )
    verified = _find_links_outside_cliques(
        families,
        partial(_meets_jaccard_threshold, threshold=threshold),
        threshold,
        scratch,
    )
    # Each set in a clique matches all the others and uses the clique id as its root.
    members = _get_clique_members(families)
    totals = members.groupBy("clique").agg(F.sum("own").alias("total"))
    clique_links = join_dimension(members, totals, ["clique"]).select(
        "set_id", "clique", F.col("total") - F.col("own")
    )
    return scratch.table(verified.union(clique_links))


def connect_within_buckets(
    sets: DataFrame,
    get_buckets: Callable[[Family], np.ndarray],
    shingle_words: int,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``set_id``-to-``root`` edges spanning the links of :func:`link_similar_sets` whose sets share a bucket.

    ``get_buckets`` returns a row of bucket ids per family member; a given bucket must always be in the same column.
    Sets in a clique only need to share a bucket, so they are never compared pairwise: each of the clique's buckets
    becomes an extra graph node that connects its families.
    """

    def is_similar_and_shares_bucket(left: Family, right: Family) -> np.ndarray:
        similar = _meets_jaccard_threshold(left, right, threshold)
        return (
            similar & (get_buckets(left)[:, None] == get_buckets(right)).any(axis=2)
            if similar.any()
            else similar
        )

    def iter_clique_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, bytes]]:
        for batch in batches:
            for clique, family in zip(
                batch["clique"].to_pylist(), read_families(batch["family"])
            ):
                buckets, bucket_indices = np.unique(
                    get_buckets(family), return_inverse=True
                )
                nodes = [
                    *family.set_ids,
                    *(clique + bucket.tobytes() for bucket in buckets),
                ]
                members = np.arange(len(family.sizes)).repeat(
                    bucket_indices.size // len(family.sizes)
                )
                yield from zip(
                    nodes,
                    _find_component_roots(
                        nodes, members, len(family.sizes) + bucket_indices.ravel()
                    ),
                )

    families = scratch.table(
        _group_similar_sets(sets, shingle_words, threshold, scratch)
    )
    verified = _find_links_outside_cliques(
        families, is_similar_and_shares_bucket, threshold, scratch
    )
    cliques = families.dropna(subset=["clique"]).select("clique", "family")
    clique_edges = map_to_rows(cliques, iter_clique_edges, "set_id binary, root binary")
    return scratch.table(verified.drop("links").union(clique_edges))
