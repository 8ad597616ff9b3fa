"""Bloom filter joins that avoid shuffling unmatched rows, for cases where most rows have no match.

Spark automatically adds a Bloom filter to some inner joins, but never to the outer joins used to attach results to
their documents. The filter here is an ordinary table of 64-bit words. It is only an optimization: rows that pass
are still joined exactly, and if there are enough keys to saturate the filter, all rows go through a regular join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows (two longs each) in the broadcast filter, regardless of the number of keys.
MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4
# Above this many keys per word, the false positive rate exceeds 50% and the filter is not worth a second scan.
FULL_KEYS_PER_WORD = 34


def _bloom_word_index(key: str, num_words: int) -> Column:
    return F.pmod(F.shiftrightunsigned(F.xxhash64(key), 18), F.lit(num_words))


def _bloom_bit_mask(key: str) -> Column:
    bit_positions = [
        F.shiftrightunsigned(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    ]
    return reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the materialized table ``lookup`` and definite non-matches."""
    num_keys = lookup.count()
    if num_keys > FULL_KEYS_PER_WORD * MAX_WORDS:
        return rows, rows.limit(0)
    num_words = min(MAX_WORDS, num_keys // _KEYS_PER_WORD + 1)
    bloom = lookup.groupBy(_bloom_word_index(key, num_words).alias("bloom_word")).agg(
        F.bit_or(_bloom_bit_mask(key)).alias("bloom_bits")
    )
    joined = rows.join(
        F.broadcast(bloom),
        _bloom_word_index(key, num_words) == F.col("bloom_word"),
        "left",
    )
    might_match = (
        F.col("bloom_bits")
        .bitwiseAND(_bloom_bit_mask(key))
        .eqNullSafe(_bloom_bit_mask(key))
    )
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def bloom_left_join(rows: DataFrame, findings: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to the materialized table ``findings``, which must have at most one row per key."""
    candidates, unmatched = split_by_bloom_filter(rows, findings, key)
    return candidates.join(findings, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def bloom_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join the materialized table ``lookup`` to deduplicated ``rows``. Rows sharing a key must be identical."""
    return (
        split_by_bloom_filter(rows, lookup, key)[0]
        .dropDuplicates([key])
        .join(lookup, key)
    )
