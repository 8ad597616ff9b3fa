"""Exact quantiles per group, without holding a group in memory or sorting a heavy group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.ordered import SliceSpec, with_exclusive_running_total
from meterlake.operators.skew import (
    detect_heavy_keys,
    join_dimension,
    estimate_task_count,
)
from meterlake.storage import materialize

MEDIAN = Fraction(1, 2)
GROUP_ROWS_COLUMN = "group_rows"
_SHUFFLE_KEY_COLUMN = "_lot"


class Quantile(NamedTuple):
    """The k-th smallest ``value`` in a group of n rows, where ``k = ceil(fraction * n)`` (nearest-rank method)."""

    name: str
    value: Column
    fraction: Fraction = MEDIAN

    def reached(self, rank: Column) -> Column:
        """Return whether the 1-based ``rank`` is at or above the quantile's rank."""
        return (
            rank.cast("long") * self.fraction.denominator
            >= F.col(GROUP_ROWS_COLUMN) * self.fraction.numerator
        )


def _build_shuffle_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the first key, since groups sharing it compress well together. Where it is heavy, hash all keys."""
    is_heavy = detect_heavy_keys(df, keys[:1]) if keys[1:] else None
    first_key_hash = F.xxhash64(keys[0])
    return (
        first_key_hash
        if is_heavy is None
        else F.when(is_heavy, F.xxhash64(*keys)).otherwise(first_key_hash)
    )


def _with_quantile_by_sorting(
    df: DataFrame, keys: Sequence[str], quantile: Quantile
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("_value")
    group_size = F.count("*").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.withColumn("_value", quantile.value)
        .withColumns(
            {
                GROUP_ROWS_COLUMN: group_size,
                "_place": F.row_number().over(ordered_window),
            }
        )
        .withColumn(
            quantile.name,
            F.min(F.when(quantile.reached(F.col("_place")), F.col("_value"))).over(
                group_window
            ),
        )
        .drop("_value", "_place")
    )


def _with_quantile_by_counting(
    df: DataFrame, keys: Sequence[str], quantile: Quantile
) -> DataFrame:
    counts_df = materialize(
        df.groupBy(*keys, quantile.value.alias("_value")).agg(
            F.count("*").alias("_rows")
        )
    )
    slice_spec = SliceSpec.of(counts_df, keys, [F.col("_value")], heavy=F.lit(True))
    cumulative_df = with_exclusive_running_total(
        counts_df, slice_spec, ["_value"], F.col("_rows"), "_before"
    )
    group_sizes_df = counts_df.groupBy(*keys).agg(
        F.sum("_rows").alias(GROUP_ROWS_COLUMN)
    )
    quantiles_df = (
        join_dimension(cumulative_df, group_sizes_df, keys)
        .filter(quantile.reached(F.col("_before") + F.col("_rows")))
        .groupBy(*keys, GROUP_ROWS_COLUMN)
        .agg(F.min("_value").alias(quantile.name))
    )
    return join_dimension(df.drop(GROUP_ROWS_COLUMN), materialize(quantiles_df), keys)


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    *quantiles: Quantile,
    shuffle_key_col: str = _SHUFFLE_KEY_COLUMN,
) -> DataFrame:
    """Add exact per-group quantiles to each row, along with the group size as ``group_rows``.

    Values must be non-null, and a quantile's value may reference earlier quantiles. Non-heavy groups share
    one shuffle for all quantiles. Heavy groups are aggregated to value counts and ranked in slices, so
    their input rows are not shuffled. Pass a custom ``shuffle_key_col`` to keep the shuffle key in the output;
    grouping by that column and the keys then avoids another shuffle.
    """
    is_heavy = detect_heavy_keys(df.dropna(subset=list(keys)), keys)
    shuffle_columns = {shuffle_key_col: _build_shuffle_key(df, keys)}
    non_heavy_df = (
        (df if is_heavy is None else df.filter(~is_heavy))
        .withColumns(shuffle_columns)
        .repartition(estimate_task_count(df), shuffle_key_col)
    )
    for quantile in quantiles:
        non_heavy_df = _with_quantile_by_sorting(
            non_heavy_df, [shuffle_key_col, *keys], quantile
        )
    if is_heavy is None:
        return non_heavy_df.drop(_SHUFFLE_KEY_COLUMN)
    heavy_df = df.filter(is_heavy)
    for quantile in quantiles:
        heavy_df = _with_quantile_by_counting(heavy_df, keys, quantile)
    return non_heavy_df.unionByName(heavy_df.withColumns(shuffle_columns)).drop(
        _SHUFFLE_KEY_COLUMN
    )
