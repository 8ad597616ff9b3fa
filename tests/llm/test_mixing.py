"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched

import numpy as np
import pytest

from meterlake.llm import mixing
from meterlake.llm.hashing import permute
from meterlake.llm.mixing import draw_source_counts, mix_sources, allocate_budget
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import collect_dicts, collect_tuples

WEIGHTS = {"books": 6, "web": 1, None: 1}
SMALL_BLOCK_OPTIONS = {"block_words": 16, "shard_blocks": 10}


def numbered_rows():
    """Return document rows in which each word encodes its document ID and position."""
    sources = ["books"] * 5 + ["web"] * 30 + [None] * 10 + ["unweighted"] * 2
    return [
        (n, " ".join(f"{n}:{pos}" for pos in range(5 + 7 * n % 60)), source)
        for n, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_from_capped_sources():
    assert allocate_budget([10, 40, 950], [3, 1, 2], Fraction(600), Fraction(2)) == [
        20,
        80,
        500,
    ]
    assert allocate_budget(
        [10, 400, 500, 9], [3, 1, 2, 0], Fraction(320), Fraction(2)
    ) == [20, 100, 200, 0]
    assert allocate_budget([10, 0], [1, 1], Fraction(50), Fraction(2)) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_is_bijective_and_depends_on_seed(size):
    order = permute(np.arange(size), size, 3, 1)
    assert sorted(order) == list(range(size))
    assert permute(np.array([size - 1]), size, 3, 1) == order[-1]
    assert size < 64 or (order != permute(np.arange(size), size, 3, 2)).mean() > 0.9


def test_source_counts_are_multinomial_and_capped_at_remaining_counts():
    rng = np.random.default_rng(0)
    draws = np.array(
        [
            draw_source_counts(100, np.array([6000, 3000, 1000]), rng)
            for _ in range(2000)
        ]
    )
    assert draws.mean(axis=0) == pytest.approx([60, 30, 10], rel=0.03)
    assert draws.var(axis=0) == pytest.approx([24, 21, 9], rel=0.15)
    assert draw_source_counts(6, np.array([1, 0, 5]), rng).tolist() == [1, 0, 5]


def test_word_counts_match_across_blocks_documents_and_report(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SHARD_GROUPS", 4)
    rows = numbered_rows()
    mixture = mix_sources(
        documents(spark, rows), WEIGHTS, total_share=0.7, **SMALL_BLOCK_OPTIONS
    )
    report = collect_dicts(mixture.taken())
    blocks = collect_dicts(mixture.blocks().orderBy("shard", "slot"))
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    mixed_docs = collect_dicts(mixture.documents())

    assert (
        Counter(word for row in mixed_docs for word in words(row["text"]))
        == token_counts
    )
    assert +Counter({str(row["doc_id"]): row["taken"] for row in report}) == Counter(
        token.split(":")[0] for token in token_counts.elements()
    )
    assert [(block["shard"], block["slot"]) for block in blocks] == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(len(block["tokens"]) != 16 for block in blocks) <= 5
    assert all(
        row["text"] == rows[row["doc_id"]][1]
        for row in mixed_docs
        if row["source"] == "books"
    )
    assert {
        (row["is_cut"], row["text"] == rows[row["doc_id"]][1]) for row in mixed_docs
    } == {(True, False), (False, True)}
    for source, expected_counts in {
        "books": {2},
        None: {1, 2},
        "web": {0, 1},
        "unweighted": {0},
    }.items():
        source_report = [row for row in report if row["source"] == source]
        assert sum(row["taken"] for row in source_report) == int(
            source_report[0]["target"]
        )
        assert {
            token_counts[word]
            for row in rows
            if row[2] == source
            for word in words(row[1])
        } == expected_counts


def test_each_epoch_is_a_permutation_of_sequentially_packed_blocks(spark):
    rows = numbered_rows()
    mixture = mix_sources(
        documents(spark, rows), WEIGHTS, total_share=2, **SMALL_BLOCK_OPTIONS
    )
    doc_order = sorted({*collect_tuples(mixture.placements, "offset", "doc_id")})
    blocks_df = mixture.blocks().orderBy("shard", "slot")
    epochs = {
        (shard, slot): epoch
        for shard, slot, epoch in collect_tuples(
            mixture.placements, "shard", "slot", "epoch"
        )
    }
    blocks_by_source_epoch = defaultdict(list)
    for shard, slot, source, tokens in collect_tuples(
        blocks_df, "shard", "slot", "source", "tokens"
    ):
        blocks_by_source_epoch[source, epochs[shard, slot]].append(tokens)
    for source in WEIGHTS:
        texts = (
            rows[doc_id][1] for _, doc_id in doc_order if rows[doc_id][2] == source
        )
        packed = list(
            map(
                list,
                batched(words(" ".join(texts)), SMALL_BLOCK_OPTIONS["block_words"]),
            )
        )
        first_epoch = blocks_by_source_epoch[source, 0]
        second_epoch = blocks_by_source_epoch[source, 1]
        assert (
            sorted(first_epoch) == sorted(second_epoch) == sorted(packed)
            and packed != first_epoch != second_epoch
        )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def collect_sampled_counts(df, seed):
        return sorted(
            collect_tuples(
                mix_sources(df, WEIGHTS, 0.7, seed=seed, **SMALL_BLOCK_OPTIONS).taken(),
                "doc_id",
                "taken",
            )
        )

    baseline = collect_sampled_counts(documents(spark, numbered_rows()), 0)
    assert (
        collect_sampled_counts(
            documents(spark, numbered_rows()[::-1]).repartition(5), 0
        )
        == baseline
    )
    assert collect_sampled_counts(documents(spark, numbered_rows()), 1) != baseline


def test_handles_edge_case_rows_and_heavily_duplicated_row(spark, crowded, monkeypatch):
    monkeypatch.setattr(mixing, "_COPIES_AT_ONCE", 7)
    rows = [*edge_case_rows(), *[(1, generate_text(1, 9), "odd")] * 40]
    mixture = mix_sources(documents(spark, rows), {"odd": 1, None: 1}, total_share=2)
    expected_sizes = [
        (row[0], len(words(row[1])), 2 * len(words(row[1]))) for row in rows
    ]
    assert_same_multiset(
        collect_tuples(mixture.taken(), "doc_id", "size", "taken"), expected_sizes
    )
    expected_docs = [
        (*row, epoch, False) for row in rows if words(row[1]) for epoch in (0, 1)
    ]
    assert_same_multiset(collect_tuples(mixture.documents()), expected_docs)


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mix_sources(documents(spark, numbered_rows()), WEIGHTS)
