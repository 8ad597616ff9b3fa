"""Tests for uniform random shuffling of rows into shards."""

import math
from collections import Counter

import numpy as np
import pytest

from meterlake.llm.sharding import (
    CommunicationMatrix,
    CellAssigner,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import assert_same_multiset, documents, edge_case_rows
from tests.support import physical_plan, collect_tuples


def test_draws_are_hypergeometric_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    category_sizes = np.array([2, 0, 3, 4])
    draw_counts = Counter(
        tuple(draw_hypergeometric(category_sizes, 4, rng)) for _ in range(10_000)
    )
    for draw, count in draw_counts.items():
        assert count / 10_000 == pytest.approx(
            math.prod(map(math.comb, category_sizes, draw)) / math.comb(9, 4), abs=0.015
        )
    large_draw = draw_hypergeometric(np.array([3 * 10**10, 10**10]), 2 * 10**10, rng)
    assert large_draw.sum() == 2 * 10**10 and large_draw[0] == pytest.approx(
        1.5e10, rel=1e-4
    )


def test_separately_sampled_matrix_rows_have_exact_marginals():
    matrix = CommunicationMatrix(
        np.array([40, 0, 1, 300, 59]), np.array([134, 133, 133, 0]), seed=1
    )
    rows = np.array([matrix.row(partition) for partition in range(5)])
    assert rows.min() >= 0
    assert (rows.sum(axis=1) == matrix.partition_sizes).all() and (
        rows.sum(axis=0) == matrix.cell_sizes
    ).all()


def test_cell_assignments_are_uniformly_distributed():
    row_ids = np.array([0, 1, 2, 1 << 33, (1 << 33) + 1])
    sizes = np.array([3, 2])
    assignment_counts = Counter(
        tuple(CellAssigner(CommunicationMatrix(sizes, sizes, seed)).cells(row_ids))
        for seed in range(1500)
    )
    assert len(assignment_counts) == 10 and all(
        105 < count < 195 for count in assignment_counts.values()
    )


def test_task_samples_each_matrix_row_once_regardless_of_batching(monkeypatch):
    matrix = CommunicationMatrix(np.array([70, 30]), np.array([50, 50]), 1)
    calls = []
    original_row = CommunicationMatrix.row
    row_ids = np.concatenate([(1 << 33) + np.arange(30), np.arange(70)])
    unbatched_cells = CellAssigner(matrix).cells(row_ids)
    monkeypatch.setattr(
        CommunicationMatrix,
        "row",
        lambda self, partition: calls.append(partition)
        or original_row(self, partition),
    )
    batched_cells = np.concatenate(
        list(map(CellAssigner(matrix).cells, np.array_split(row_ids, 12)))
    )
    assert calls == [1, 0] and (batched_cells == unbatched_cells).all()


def test_shards_are_balanced_and_randomized_with_one_exchange(spark):
    sharded_df = shuffle_into_shards(spark.range(5003, numPartitions=4), 7)
    assert physical_plan(sharded_df).count("Exchange") == 1
    rows = sorted(collect_tuples(sharded_df, "shard", "slot", "id"))
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(7) for slot in range(715 - (shard > 4))
    ]
    order = np.array([row[2] for row in rows])
    assert sorted(order) == list(range(5003))
    assert (
        abs(np.corrcoef(order, np.arange(5003))[0, 1]) < 0.05
        and 0.47 < (np.diff(order) > 0).mean() < 0.53
    )
    for seed, should_match in ((0, True), (1, False)):
        rerun_df = shuffle_into_shards(spark.range(5003, numPartitions=4), 7, seed)
        assert (
            sorted(collect_tuples(rerun_df, "shard", "slot", "id")) == rows
        ) == should_match


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    write_shards(
        shuffle_into_shards(documents(spark, edge_case_rows()), 16),
        str(tmp_path / "shards"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_multiset(
        collect_tuples(stored_df, "doc_id", "text", "source"), edge_case_rows()
    )
    assert sorted(collect_tuples(stored_df, "shard", "slot")) == [
        (shard, 0) for shard in range(len(edge_case_rows()))
    ]
