"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest

from meterlake.llm.decontamination import PART_BYTES, find_contamination
from meterlake.llm.wu_manber import WuManber
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    lower,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, physical_plan, collect_dicts, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(text, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        ngram_size = min(13, len(item_tokens))
        ngrams = {
            item_tokens[start : start + ngram_size]
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(tokens))
            if tokens[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        len(tokens),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 3000)
    patterns = np.unique(rng.integers(1, 3, (40, length)), axis=0)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = [tuple(text[start : start + length]) for start in range(len(text))]
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert expected and sorted(zip(*WuManber(patterns).search(text))) == expected


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(1, 5000, (300, 13))).stops(
                rng.integers(1, 5000, 100_000)
            )
        )
        < 1000
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 400])
def test_hits_match_brute_force_search(spark, part_bytes):
    rng = random.Random(7)
    question = generate_text("question", 40).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[20:])),
        (9, "Short, ITEM!"),
        (None, generate_text("unnamed", 14)),
    ]
    items += [(3, None), (4, "?!"), (5, "solo"), (5, "solo"), (6, "x " * 20)]
    texts = [
        f"{generate_text(n, rng.randrange(400))} {'-'.join(question[n : n + 11 + n % 5])}"
        for n in range(28)
    ]
    texts += [
        f"{generate_text(1, size)} {' '.join(question[:13])}" for size in (247, 248)
    ]
    texts += [
        " ".join(question[:7]),
        " ".join(question[7:14]),
        "short",
        "item",
        "SHORT_item",
        "solos",
        "x " * 90,
    ]
    rows = [
        *enumerate(texts),
        (99, generate_text("unnamed", 14)),
        (98, f"{generate_text(1, 30_000)} solo"),
        *edge_case_rows(),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        part_bytes=part_bytes,
    )
    assert_same_multiset(
        collect_tuples(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        [(row[0], *reference_contamination(row[1], items)) for row in rows],
    )
    assert "Exchange" not in physical_plan(result_df) and result_df.inputFiles() == []


def test_hit_spans_use_word_offsets_and_empty_benchmark_has_no_hits(spark):
    docs = documents(spark, [(1, "a b, c d a b")])
    (row,) = collect_dicts(
        find_contamination(
            docs, create_df(spark, ITEMS_SCHEMA, [(1, "a b"), (2, "b c")])
        )
    )
    assert row["hit_spans"] == [{"start": 0, "end": 3}, {"start": 4, "end": 6}]
    assert collect_tuples(
        find_contamination(docs, create_df(spark, ITEMS_SCHEMA, [])),
        "n_words",
        "contaminated",
    ) == [(6, False)]
