"""Remove exact and near-duplicate lines using only built-in Spark functions.

The edit distance join uses the partition method of Li, Deng, Wang and Feng, "Pass-Join" (2011). If a line is split
into ``max_edits + 1`` segments, at least one appears unchanged in any near duplicate, at one of a few possible
offsets. Segments and candidate substrings are joined on hashes that include the line length and segment index, so
text is only shuffled for lines with a matching key. One earlier match is enough to remove a line, so a semi join
stops at the first verified match and never enumerates pairs.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import AliasedFrame, document_sort_key
from meterlake.llm.edit_distance import (
    alphabet_projections,
    character_parity,
    edit_distance_within,
    encode_utf32,
    utf32_length,
    utf32_substring,
)
from meterlake.llm.lines import explode_lines, remove_lines
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.sieve import bloom_left_join, bloom_lookup, split_by_bloom_filter
from meterlake.operators.skew import join_dimension

# A segment in more lines than this, such as a boilerplate prefix, is a hot key and is split by a secondary key.
CROWDED_SEGMENT = 16
# Keys that are still skewed are salted into chunks of about this many lines to spread them across tasks.
CHUNK_LINES = 4096


def _with_segment_keys(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Add ``keys``: the line's segment hashes, then probe hashes for segments of lines of equal or shorter length.

    Segments have equal size, except that the last includes the remainder. Lengths and sizes are separate columns
    because inlining them in every key makes the generated code too large for the JVM to compile.
    """
    edit_range = range(max_edits + 1)
    lines = lines.withColumn(
        "characters", F.coalesce(encode_utf32(F.col("line")), F.lit(b""))
    )
    lines = lines.withColumns(
        {
            f"length_{delta}": utf32_length(F.col("characters")) - delta
            for delta in edit_range
        }
    )
    lines = lines.withColumns(
        {
            f"size_{delta}": F.expr(
                f"int(nvl(length_{delta} div {len(edit_range)}, 0))"
            )
            for delta in edit_range
        }
    )
    segment_keys, probe_keys = [], []
    for delta, index in product(edit_range, edit_range):
        length = F.col(f"length_{delta}")
        size = F.col(f"size_{delta}")
        remaining = max_edits - index
        # At least one unchanged segment has at most ``index`` edits before it and ``remaining`` edits after it.
        for shift in range(
            max(-index, delta - remaining), min(index, delta + remaining) + 1
        ):
            segment = utf32_substring(
                F.col("characters"),
                size * index + shift,
                size if remaining else length - size * index,
            )
            (probe_keys if delta or shift else segment_keys).append(
                F.xxhash64(length, F.lit(index), segment)
            )
    return lines.withColumn(
        "keys",
        F.when(F.col("length_0") >= min_length, F.array(*segment_keys, *probe_keys)),
    )


def _shared_postings(
    seen: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``key``, ``line_key``, ``is_segment`` and ``crowded`` for keys where a segment matches another line."""
    postings = seen.select("line_key", F.posexplode("keys").alias("place", "key"))
    postings = postings.select(
        "key", "line_key", (F.col("place") <= max_edits).alias("is_segment")
    )
    line_hash = F.xxhash64("line_key")
    key_stats = postings.groupBy("key").agg(
        (F.min(line_hash) != F.max(line_hash)).alias("shared"),
        F.count_if("is_segment").alias("segments"),
    )
    key_stats = key_stats.filter(F.col("shared") & (F.col("segments") > 0))
    shared_keys = scratch.table(
        key_stats.select("key", (F.col("segments") > CROWDED_SEGMENT).alias("crowded"))
    )
    return scratch.table(
        split_by_bloom_filter(postings, shared_keys, "key")[0]
        .distinct()
        .join(shared_keys, "key")
    )


def _index_entries(postings: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Join postings to their line text, replacing each hot key with one key per alphabet projection."""
    line = F.col("line")
    projections = F.when(F.col("in_crowd"), alphabet_projections(line, max_edits))
    line_features = texts.withColumns(
        {"parity": character_parity(line), "projections": projections}
    )
    refined_keys = F.transform(
        "projections",
        lambda projection, index: F.xxhash64(F.col("key"), index, projection),
    )
    key = F.explode(
        F.when(F.col("crowded"), refined_keys).otherwise(F.array("key"))
    ).alias("key")
    return postings.join(line_features, "line_key").select(
        key, "is_segment", "line_key", "first", "parity", "line"
    )


def _find_near_duplicate_lines(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``line_key`` of every line within ``max_edits`` edits of a different, earlier line."""
    counts = entries.groupBy("key").agg(
        F.ceil(F.count("*") / CHUNK_LINES).alias("chunks")
    )
    entries = join_dimension(
        entries, counts.filter(F.col("chunks") > 1), ["key"], "left"
    )
    n_chunks = F.nvl("chunks", F.lit(1))
    earlier = entries.withColumn(
        "chunk", F.pmod(F.xxhash64("line_key"), n_chunks)
    ).alias("earlier")
    later = entries.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    ).alias("later")
    is_candidate = (
        (
            F.bit_count(F.col("later.parity").bitwiseXOR(F.col("earlier.parity")))
            <= 2 * max_edits
        )
        & (F.col("later.is_segment") | F.col("earlier.is_segment"))
        & (F.col("earlier.first") < F.col("later.first"))
    )
    distance = F.when(
        is_candidate,
        edit_distance_within(F.col("later.line"), F.col("earlier.line"), max_edits),
    )
    same_chunk = [
        F.col(f"later.{name}") == F.col(f"earlier.{name}") for name in ("key", "chunk")
    ]
    near_duplicates = later.join(
        earlier.hint("merge"), [*same_chunk, distance <= max_edits], "left_semi"
    )
    return near_duplicates.select("line_key").distinct()


def _find_lines_to_remove(
    lines: DataFrame, seen: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Find exact and near duplicates of earlier lines per ``doc_key``, pruning lines with no candidate match early."""
    postings = _shared_postings(seen, max_edits, scratch)
    exact_duplicates = (
        seen.groupBy("line_key").count().filter(F.col("count") > 1).drop("count")
    )
    near_candidates = postings.groupBy("line_key").agg(
        F.max("crowded").alias("in_crowd")
    )
    candidates = scratch.table(
        exact_duplicates.join(near_candidates, "line_key", "full")
    )
    occurrences = split_by_bloom_filter(seen.drop("keys"), candidates, "line_key")[0]
    first_seen = scratch.table(
        occurrences.groupBy("line_key")
        .agg(F.min("at").alias("first"))
        .join(candidates, "line_key")
    )

    texts = bloom_lookup(
        lines.select("line_key", "line"),
        first_seen.dropna(subset=["in_crowd"]),
        "line_key",
    )
    near_duplicates = _find_near_duplicate_lines(
        scratch.table(_index_entries(postings, texts, max_edits)), max_edits
    )
    flagged = scratch.table(
        first_seen.join(
            near_duplicates.withColumn("near", F.lit(True)), "line_key", "left"
        )
    )
    is_first = F.col("at") == F.col("first")
    return (
        occurrences.join(flagged, "line_key")
        .filter(F.col("near") | ~is_first)
        .groupBy(F.col("at.doc_key").alias("doc_key"))
        .agg(
            F.sort_array(F.collect_set("at.line_no")).alias("removed_lines"),
            F.size(F.collect_set(F.when(is_first, F.col("at.line_no"))))
            .cast("long")
            .alias("n_near"),
        )
    )


def dedupe_lines(
    docs: DataFrame, max_edits: int = 2, min_near_length: int = 20
) -> DataFrame:
    """Remove every line that equals an earlier line in the corpus or is within ``max_edits`` edits of one.

    Lines are split on line feeds and compared exactly, by code point. They are ordered by ``doc_id`` (nulls last),
    then line number, with a hash breaking ties between texts that share an ID. The earlier line may itself be
    removed. Lines under ``min_near_length`` characters only match exactly, since any two short lines are just a
    few edits apart. Blank lines are always kept.

    Returns every row with the cleaned ``text``, the zero-based ``removed_lines``, and ``n_near``, the number of
    removed lines with no earlier exact match. Null or empty texts are unchanged. Duplicate rows count as one
    document, so they are not deduplicated against each other. Empty input gives empty output, and result columns
    overwrite input columns of the same name.
    """
    if min_near_length <= 2 * max_edits:
        raise ValueError("min_near_length must be more than twice max_edits")
    aliased = AliasedFrame(docs)
    lines = explode_lines(aliased)
    keyed_lines = _with_segment_keys(lines, max_edits, min_near_length)
    with ScratchSpace() as scratch:
        occurrences = scratch.table(
            keyed_lines.select(
                "line_key", document_sort_key("line_no").alias("at"), "keys"
            )
        )
        removals = materialize_for_application(
            _find_lines_to_remove(lines, occurrences, max_edits, scratch)
        )
    return aliased.restore(
        bloom_left_join(aliased.keyed(), removals, "doc_key"),
        text=remove_lines(aliased["text"], F.col("removed_lines")),
        removed_lines=F.coalesce("removed_lines", F.array()),
        n_near=F.coalesce("n_near", F.lit(0)),
    )
