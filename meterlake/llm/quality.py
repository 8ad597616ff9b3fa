"""Quality filters: per-document text metrics, and removal of boilerplate lines repeated across a host's documents.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import SPACE_PATTERN, AliasedFrame, let, split_words
from meterlake.llm.lines import explode_lines, has_word, remove_lines
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.sieve import bloom_left_join
from meterlake.operators.skew import join_dimension

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of its words are in repeated n-grams. A line is boilerplate for a host if it appears in more than
    ``max_line_documents`` of the host's documents and also in more than ``max_line_share`` of them; the first
    threshold prevents false positives on small hosts and the second on large ones. A document is flagged as
    ``depleted`` if boilerplate makes up more than ``max_removed_share`` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.01
    max_removed_share: float = 0.5


def normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse whitespace and replace numbers with 0, so templates match despite dates and counters."""
    # Match only whitespace that is not already a single space, which is far cheaper than matching all of it.
    collapsed = F.regexp_replace(
        line, f"{SPACE_PATTERN}(?:{SPACE_PATTERN}+|(?<! ))", " "
    )
    return F.lower(F.trim(F.regexp_replace(collapsed, "[0-9]+", "0")))


def _find_duplicate_starts(
    entries: Column,
    get_key: Callable[[Column], Column],
    get_start: Callable[[Column], Column],
) -> Column:
    """Return the start position of every entry with a duplicate key. Sorting makes duplicates adjacent."""

    def find_in_sorted(sorted_entries: Column) -> Column:
        def collect_pair_starts(indices: Column) -> Column:
            previous_starts = F.transform(
                indices, lambda i: get_start(sorted_entries[i - 1])
            )
            return F.array_union(
                previous_starts,
                F.transform(indices, lambda i: get_start(sorted_entries[i])),
            )

        def matches_previous(i: Column) -> Column:
            return get_key(F.get(sorted_entries, i)) == get_key(
                F.get(sorted_entries, i - 1)
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), matches_previous),
            collect_pair_starts,
        )

    return let(F.sort_array(entries), find_in_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is first packed into a long, with its hash in the upper 32 bits and its start position in the
    lower 32. Only the few n-grams with matching hashes are then compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def count_covered_words(starts: Column) -> Column:
        # The first n-gram has no predecessor; ``least`` ignores the resulting null, so it counts in full.
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    all_starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    packed = F.transform(
        all_starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidate_starts = _find_duplicate_starts(
        packed,
        lambda entry: F.shiftright(entry, 32),
        lambda entry: F.pmod(entry, 2**32).cast("int"),
    )
    ngrams = F.transform(
        candidate_starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    repeated_starts = _find_duplicate_starts(
        ngrams, itemgetter("words"), itemgetter("start")
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        let(F.sort_array(repeated_starts), count_covered_words),
    ).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""

    def build_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), has_word)
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(split_words(text), build_metrics)


def _find_boilerplate_lines(
    docs: AliasedFrame, host: str, rules: QualityRules
) -> DataFrame:
    """Return ``removed_lines`` and ``removed_chars`` for each ``doc_key`` that contains boilerplate."""
    with ScratchSpace() as scratch:
        lines = scratch.table(
            explode_lines(docs, host, content=F.xxhash64(docs.text)).select(
                "doc_key",
                "content",
                "line_no",
                F.xxhash64(docs[host]).alias("host"),
                F.xxhash64(normalise_line(F.col("line"))).alias("line_hash"),
                F.length("line").alias("chars"),
            )
        )
        host_counts = lines.groupBy("host").agg(
            F.count_distinct("content").alias("host_documents")
        )
        line_counts = lines.groupBy("host", "line_hash").agg(
            F.count_distinct("content").alias("documents")
        )
        candidates = scratch.table(
            line_counts.filter(F.col("documents") > rules.max_line_documents)
        )
        boilerplate = join_dimension(candidates, scratch.table(host_counts), ["host"])
        boilerplate = boilerplate.filter(
            F.col("documents") > rules.max_line_share * F.col("host_documents")
        )
        removed = join_dimension(
            lines,
            boilerplate.select("host", "line_hash"),
            ["host", "line_hash"],
            "left_semi",
        )
        return materialize_for_application(
            removed.select("doc_key", "line_no", "chars")
            .distinct()
            .groupBy("doc_key")
            .agg(
                F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
                F.sum("chars").alias("removed_chars"),
            )
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate lines from its documents and add quality metrics and flags.

    Returns every row with the cleaned ``text``, the :func:`compute_text_metrics` of the original text,
    ``base_failed``, ``removed_lines`` (zero-based), ``removed_chars``, ``depleted``, and ``kept``, which is true
    if the document is neither ``base_failed`` nor ``depleted``.

    Documents with identical text count once towards a line's frequency, so duplicates are not stripped as
    boilerplate before deduplication can keep one; duplicate rows likewise have no effect. Rows with a null host
    are grouped as one host. Null or empty text has no words, is left unchanged and fails the base rules. Lines
    without words are never removed. A value exactly at a threshold passes. Empty input gives empty output, and
    output columns overwrite input columns of the same name.
    """
    aliased = AliasedFrame(docs)
    joined = bloom_left_join(
        aliased.keyed(host), _find_boilerplate_lines(aliased, host, rules), "doc_key"
    )
    with_metrics = joined.select(
        "*", F.inline(F.array(compute_text_metrics(aliased.text)))
    )
    n_words = F.col("n_words")
    removed_chars = F.coalesce("removed_chars", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = removed_chars > rules.max_removed_share * F.length(aliased.text)
    return aliased.restore(
        with_metrics,
        text=remove_lines(aliased["text"], F.col("removed_lines")),
        **{
            name: F.col(name)
            for name in with_metrics.columns
            if name not in joined.columns
        },
        base_failed=base_failed,
        removed_lines=F.coalesce("removed_lines", F.array()),
        removed_chars=removed_chars,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )
