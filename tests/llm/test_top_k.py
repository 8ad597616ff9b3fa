"""Tests for the threshold algorithm and top-k inner product search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import runs
from meterlake.llm.threshold_search import TopKRankings, SortedLists
from meterlake.llm.top_k import PART_BYTES, top_k_by_inner_product
from meterlake.session import setting
from tests.llm.corpus import assert_same_multiset
from tests.llm.embeddings import (
    create_embeddings_df,
    random_rows,
    invalid_rows,
    quantize_rows,
)
from tests.support import read_sample_rows, collect_tuples


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    for query_id, query in queries:
        eligible = (
            row for row in candidates if not (skip_own_id and row[0] == query_id)
        )
        ranked = sorted(
            (-sum(q * x for q, x in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def _run_search(queries, vectors, k, block_size):
    ids = np.random.default_rng(1).permutation(len(vectors)) - 5
    rankings = TopKRankings(queries, k, np.arange(len(queries)))
    for start in range(0, len(vectors), block_size):
        rankings.search(
            SortedLists(
                ids[start : start + block_size], vectors[start : start + block_size]
            )
        )
    expected = brute_force_top_k(
        enumerate(queries.tolist()), list(zip(ids.tolist(), vectors.tolist())), k
    )
    actual = zip(*(values.tolist() for values in rankings.found()))
    assert list(actual) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    return rankings


@pytest.mark.parametrize("spread", [1, 3, 1000, 300_000_000])
@pytest.mark.parametrize(
    ("width", "team", "k", "block"),
    [(1, 1, 1, 400), (2, 1, 3, 50), (3, 30, 10, 7), (9, 4, 500, 99)],
)
def test_threshold_algorithm_is_exact_with_ties_zeros_and_large_values(
    spread, width, team, k, block
):
    for seed in range(8):
        rng = np.random.default_rng(seed)
        queries, vectors = (
            rng.integers(-spread, spread + 1, (count, width)) for count in (team, 400)
        )
        _run_search(queries * (rng.random(queries.shape) < 0.7), vectors, k, block)


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    rng = np.random.default_rng(0)
    queries, vectors = (
        np.round(rng.normal(0, 100, (count, 4))).astype(np.int64)
        for count in (5, 20_000)
    )
    assert all(
        _run_search(query[None], vectors, 10, 5000).scored < 0.25 * len(vectors)
        for query in queries
    )
    assert _run_search(queries, vectors, 10, 5000).scored < 0.5 * len(queries) * len(
        vectors
    )


@pytest.mark.parametrize(
    ("part_bytes", "skip_own_id"), [(PART_BYTES, True), (20_000, False)]
)
def test_search_matches_brute_force_regardless_of_partitioning(
    spark, part_bytes, skip_own_id
):
    duplicates = [(n, [0.5, -0.25, 1.0]) for n in range(200, 300)]
    edge_cases = [
        (-1, [0.0] * 3),
        (-2, []),
        (-3, [9.0]),
        (-4, [0.1] * 5),
        (5, [-3.0, 0.0, 0.0]),
        *duplicates[:2],
    ]
    rows = [*random_rows(200, 3), *duplicates, *edge_cases, *invalid_rows(3)]
    df = create_embeddings_df(spark, [*rows, (None, [5.0] * 3)])
    df = df.withColumns(
        dict.fromkeys(["score", "rank", "vector", "query_id", "a.b"], F.lit("mine"))
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        result = top_k_by_inner_product(
            df, df, 4, skip_own_id=skip_own_id, part_bytes=part_bytes
        )
    candidates = quantize_rows(rows)
    queries = {(vec_id, tuple(vector)) for vec_id, vector in candidates}
    assert_same_multiset(
        collect_tuples(result), brute_force_top_k(queries, candidates, 4, skip_own_id)
    )


@pytest.mark.parametrize(
    ("queries", "candidates", "results"), [(0, 3, 0), (3, 0, 0), (1, 1, 0), (2, 3, 4)]
)
def test_returns_all_matches_when_fewer_than_k_candidates(
    spark, queries, candidates, results
):
    input_dfs = (
        create_embeddings_df(spark, random_rows(count, 2))
        for count in (queries, candidates)
    )
    top_k_df = top_k_by_inner_product(*input_dfs)
    assert top_k_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert top_k_df.count() == results


def test_nearest_embeddings_run_matches_brute_force(spark, sample):
    rows = quantize_rows(
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(sample, "embeddings")
    )
    queries = [row for row in rows if row[0] % 100 == 0]
    assert_same_multiset(
        collect_tuples(runs.nearest_embeddings(spark, sample)),
        brute_force_top_k(queries, rows, 10),
    )
