"""Exact k-means on quantised embeddings, using per-dimension distance lookup tables.

Quantised components have low cardinality, so each batch and iteration precomputes the squared difference between
every distinct value in a dimension and every centroid. A distance is then a sum of table lookups.
Vectors are never shuffled: each task emits only partial sums per centroid, regardless of cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import broadcast_by_value, struct_array
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.scratch import ScratchSpace
from meterlake.llm.vectors import SCALE, as_matrix, is_valid_vector, quantise

# Maximum number of centroids per lookup table, to bound memory use per batch.
_CENTROID_BATCH_SIZE = 64


class Clustering(NamedTuple):
    """A fitted k-means model: ``centroids`` (rows in units of ``1 / scale``) and each cluster's size and inertia."""

    centroids: np.ndarray
    scale: int
    sizes: list[int]
    inertias: list[int]


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and squared distance, breaking ties by lowest index."""
    encoded = (
        pa.array(values).dictionary_encode()
        for values in np.ascontiguousarray(vectors.T)
    )
    dimensions = [
        (column.dictionary.to_numpy(), column.indices.to_numpy()) for column in encoded
    ]
    labels = np.zeros(len(vectors), np.int32)
    min_dist = np.full(len(vectors), np.iinfo(np.int64).max)
    for start in range(0, len(centroids), _CENTROID_BATCH_SIZE):
        centroid_batch = centroids[start : start + _CENTROID_BATCH_SIZE]
        distances = np.zeros((len(vectors), len(centroid_batch)), np.int64)
        for (distinct_values, codes), components in zip(dimensions, centroid_batch.T):
            lookup_table = np.square(distinct_values[:, None] - components)
            distances += lookup_table.take(codes, axis=0)
        closer = distances.min(axis=1) < min_dist
        labels[closer], min_dist[closer] = start + distances[closer].argmin(
            axis=1
        ), distances[closer].min(axis=1)
    return labels, min_dist


def _cluster_sums(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's size, inertia and component sums as exact Python integers."""
    n_clusters, n_dims = centroids.shape
    centroids_bc = broadcast_by_value(vectors.sparkSession, centroids)

    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_clusters, 3 + n_dims), np.int64)
        for batch in batches:
            matrix = as_matrix(batch["vector"], n_dims)
            labels, distances = nearest_centroids(matrix, centroids_bc.value)
            # Sum the high and low 32 bits of the distances separately to avoid overflow.
            np.add.at(
                sums,
                labels,
                np.column_stack(
                    [np.ones_like(distances), *divmod(distances, 1 << 32), matrix]
                ),
            )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_clusters, "cell long, value long"
    )
    sums = np.zeros((n_clusters, 3 + n_dims), object)
    for cell, value in (
        partial_sums.groupBy("cell")
        .agg(F.sum(F.col("value").cast("decimal(38,0)")))
        .collect()
    ):
        sums.flat[cell] = int(value)
    centroids_bc.unpersist()
    return sums[:, 0], (sums[:, 1] << 32) + sums[:, 2], sums[:, 3:]


def _quantise_valid_embeddings(
    aliased: AliasedFrame, dimensions: int, scale: int
) -> DataFrame:
    embedding = aliased["embedding"]
    valid_df = aliased.rows.filter(
        is_valid_vector(embedding) & (F.size(embedding) == dimensions)
    )
    return valid_df.withColumn("vector", quantise(embedding, scale))


def fit_centroids(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    seed: int = 0,
    scale: int = SCALE,
) -> Clustering:
    """Fit k-means (Lloyd's algorithm) on the rows whose ``embedding`` has exactly ``dimensions`` finite components.

    The initial centroids are the first vectors in ascending order of the SHA-256 of ``<seed>:<vec_id>``. Null ids are
    treated as empty and ties are broken by vector. Each iteration updates a centroid to its cluster mean, rounded
    down; empty clusters keep their centroid. Training stops early only if no centroid changes. Rows are not
    deduplicated. With fewer vectors than ``clusters`` there is one centroid per vector, so empty input returns none.
    """
    if min(clusters, dimensions, scale) < 1 or rounds < 0:
        raise ValueError(
            "clusters, dimensions and scale must be positive, and rounds not negative"
        )
    aliased = AliasedFrame(embeddings)
    sample_key = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    with ScratchSpace() as scratch:
        vectors = scratch.table(
            _quantise_valid_embeddings(aliased, dimensions, scale).select(
                aliased["vec_id"].alias("vec_id"), "vector"
            )
        )
        sampled_rows = (
            vectors.withColumn("lot", sample_key)
            .orderBy("lot", "vector")
            .take(clusters)
        )
        centroids = np.array([row.vector for row in sampled_rows], np.int64).reshape(
            -1, dimensions
        )
        sizes, inertias, sums = _cluster_sums(vectors, centroids)
        for _ in range(rounds):
            new_centroids, non_empty = centroids.copy(), sizes > 0
            new_centroids[non_empty] = sums[non_empty] // sizes[non_empty, None]
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
            sizes, inertias, sums = _cluster_sums(vectors, centroids)
    return Clustering(centroids, scale, sizes.tolist(), inertias.tolist())


def assign_clusters(embeddings: DataFrame, clustering: Clustering) -> DataFrame:
    """Add the nearest ``cluster`` and squared ``distance``, dropping invalid rows as :func:`fit_centroids` does.

    Ties are broken by lowest cluster index, and duplicate rows get identical results. The output is empty if there
    are no rows or no centroids. Other columns pass through; result columns overwrite input columns of the same name.
    """
    n_clusters, n_dims = clustering.centroids.shape
    aliased = AliasedFrame(embeddings)
    centroids_bc = broadcast_by_value(embeddings.sparkSession, clustering.centroids)

    def find_nearest(vectors: pa.Array) -> pa.Array:
        labels, distances = nearest_centroids(
            as_matrix(vectors, n_dims), centroids_bc.value
        )
        return struct_array(cluster=labels, distance=distances)

    valid_df = _quantise_valid_embeddings(aliased, n_dims, clustering.scale).filter(
        F.lit(n_clusters > 0)
    )
    assigned_df = valid_df.withColumn(
        "nearest", F.arrow_udf(find_nearest, "cluster int, distance long")("vector")
    )
    return aliased.restore(
        assigned_df,
        cluster=F.col("nearest.cluster"),
        distance=F.col("nearest.distance"),
    )
