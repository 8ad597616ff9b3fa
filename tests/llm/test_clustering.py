"""Test lookup-table k-means against a pure-Python integer implementation of Lloyd's algorithm."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from meterlake.llm import runs
from meterlake.llm.clustering import assign_clusters, fit_centroids, nearest_centroids
from tests.llm.corpus import assert_same_multiset
from tests.llm.embeddings import (
    EMBEDDINGS_SCHEMA,
    create_embeddings_df,
    random_rows,
    invalid_rows,
    quantize_rows,
)
from tests.support import collect_dicts, read_sample_rows, collect_tuples, write_table


def reference_nearest_centroid(vector, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )[::-1]


def reference_kmeans(rows, num_clusters, dimensions, num_iterations, seed):
    valid_rows = [row for row in quantize_rows(rows) if len(row[1]) == dimensions]
    vectors_by_hash = sorted(
        (
            sha256(f"{seed}:{'' if vec_id is None else vec_id}".encode()).hexdigest(),
            vector,
        )
        for vec_id, vector in valid_rows
    )
    centroids = [vector for _, vector in vectors_by_hash[:num_clusters]]
    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for _, vector in valid_rows:
            clusters[reference_nearest_centroid(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(values) // len(members) for values in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, *reference_nearest_centroid(vector, centroids))
        for vec_id, vector in valid_rows
    ]


def test_nearest_centroids_returns_distances_and_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (300, 3))
    centroids = rng.integers(-2, 3, (150, 3))
    actual = zip(*(values.tolist() for values in nearest_centroids(vectors, centroids)))
    assert list(actual) == [
        reference_nearest_centroid(vector, centroids.tolist())
        for vector in vectors.tolist()
    ]


CASES = {
    "odd rows": [
        *random_rows(90, 4),
        *invalid_rows(4),
        (-7, [1.0] * 5),
        (-8, []),
        (None, [-0.0001] * 4),
    ],
    "a third are copies": [
        *random_rows(60, 4),
        *[(60, [0.25] * 4)] * 10,
        *((n, [0.25] * 4) for n in range(61, 81)),
    ],
    "all alike, so clusters stay empty": [(n, [-1.5, 0.0, 1.0, 2.0]) for n in range(9)],
    "fewer vectors than clusters": random_rows(3, 4),
    "inertia beyond 64 bits": [
        (n, [1e5 * value for value in vector]) for n, vector in random_rows(900, 4)
    ],
    "nothing usable": invalid_rows(4),
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_reference_kmeans(spark, case):
    embeddings_df = create_embeddings_df(spark, CASES[case])
    clustering = fit_centroids(
        embeddings_df, clusters=5, dimensions=4, rounds=3, seed=1
    )
    centroids, assignments = reference_kmeans(CASES[case], 5, 4, 3, 1)
    assert clustering.centroids.tolist() == centroids
    assert clustering.inertias == [
        sum(row[2] for row in assignments if row[1] == n) for n in range(len(centroids))
    ]
    assert_same_multiset(
        collect_tuples(
            assign_clusters(embeddings_df, clustering), "vec_id", "cluster", "distance"
        ),
        assignments,
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    extra_columns = dict.fromkeys(
        ["CLUSTER", "distance", "vector", "nearest", "lot", "a.b"], F.lit("mine")
    )
    embeddings_df = create_embeddings_df(spark, [(1, [0.5])]).withColumns(extra_columns)
    (row,) = collect_dicts(
        assign_clusters(embeddings_df, fit_centroids(embeddings_df, 2, 1))
    )
    assert (row["cluster"], row["distance"]) == (0, 0) and {
        row[name] for name in list(extra_columns)[2:]
    } == {"mine"}


def test_raises_on_distance_overflow(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        fit_centroids(create_embeddings_df(spark, [(1, [1e30]), (2, [0.0])]), 1, 1)


def test_standard_run_matches_reference(spark, sample, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(sample, "embeddings")
    ]
    centroids, assignments = reference_kmeans(rows, 8, 64, 10, 3)
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    result_df = runs.centroid_clusters(spark, sample)
    assert_same_multiset(
        collect_tuples(result_df),
        [
            (*row, inertias[row[1]], sum(inertias), digests[row[1]])
            for row in assignments
        ],
    )
    write_table(tmp_path / "embeddings.parquet", EMBEDDINGS_SCHEMA, [])
    empty_df = runs.centroid_clusters(spark, str(tmp_path))
    assert collect_tuples(empty_df) == [] and empty_df.dtypes == result_df.dtypes
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
