"""Cluster meters by daily load shape, independent of scale and unit."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import LOCAL_ZONE, hour_of
from meterlake.operators.skew import join_dimension
from meterlake.session import run_concurrently
from meterlake.storage import materialize

HOURS_PER_DAY = 24


def compute_load_shapes(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the ``shape`` of each meter with readings in every local hour: 24 hourly means normalized to sum to 1."""
    hourly_means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        readings.groupBy("meter_id", hour_of(F.col("datetime"), zone).alias("hour"))
        .agg(F.avg("consumption").alias("mean"))
        .groupBy("meter_id")
        .agg(hourly_means.alias("means"), F.sum("mean").alias("total"))
        .filter((F.size("means") == HOURS_PER_DAY) & (F.col("total") > 0))
        .select(
            "meter_id",
            F.transform("means", lambda mean: mean / F.col("total")).alias("shape"),
        )
    )


def _assign_clusters(shapes: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    # Spark's k-means fails if initialized with fewer than k centroids. Cap k at the number of distinct shapes,
    # and use enough initialization steps to find k centroids even when one outlier dominates the sampling weights.
    k = shapes.select("shape").distinct().limit(num_clusters).count()
    if k < 2:
        return shapes.withColumn("cluster", F.lit(0))
    points = shapes.withColumn("features", array_to_vector(F.col("shape")))
    estimators = (
        KMeans(predictionCol="cluster", k=k, initSteps=k - 1, maxIter=50, seed=seed)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        shapes.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def cluster_load_shapes(
    readings: DataFrame,
    num_clusters: int = 6,
    num_runs: int = 3,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return each meter's load shape, its k-means ``cluster`` and its ``distance`` to the cluster centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model from ``num_runs`` runs is used.
    """
    assignments = _assign_clusters(
        materialize(compute_load_shapes(readings, zone)), num_clusters, num_runs
    )
    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY))).alias(
            "centre"
        )
    )
    squared_diffs = F.zip_with(
        "shape", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return join_dimension(assignments, centroids, ["cluster"]).select(
        "meter_id", "shape", "cluster", distance.alias("distance")
    )
