"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with the length of the longest chain, and no step needs all neighbours of a node in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.skew import join_dimension
from meterlake.storage import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_dimension(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = _get_min_parents(edges)
    parent_edges = (
        join_dimension(edges, min_parents, ["node"])
        .filter(F.col("parent") != F.col("least"))
        .select("parent", "least")
    )
    return min_parents.union(parent_edges).toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either one parent and no children, or no parent."""
    endpoints = edges.select("node", F.lit(1).alias("parents")).union(
        edges.select("parent", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("edges") > 1)).isEmpty()


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return each non-root ``node`` and its ``component``, identified by its root: the minimum connected node."""
    pairs = df.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("parent"),
    )
    edges = materialize(pairs.filter(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
