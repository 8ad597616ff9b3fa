"""Deduplicate rows by key, since Parquet does not enforce uniqueness."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.skew import detect_heavy_keys, estimate_task_count


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    grouped = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("_winner"), *aggregates
    )
    output_columns = [
        name if name in keys else F.col("_winner")[name].alias(name)
        for name in rows.columns
    ]
    return grouped.select(*output_columns, *grouped.columns[len(keys) + 1 :])


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key, with any per-key ``aggregates`` appended as columns.

    Nulls sort first and the remaining columns break ties. This is an aggregation, so any number of duplicates
    are combined map-side and only one row per key and task is shuffled.
    """
    return _deduplicate_by_key(rows, keys, order, F.min, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row for each key."""
    return _deduplicate_by_key(rows, keys, order, F.max, aggregates)


def partition_for_dedup(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: int = 1
) -> DataFrame:
    """Repartition by key into bounded-size partitions so that :func:`first_per_key` needs no further shuffle.

    Use this for mostly unique keys, where rows would otherwise be sorted both before and after the shuffle.
    Only heavy keys are deduplicated up front. The input is evaluated to size it, so cache it if it is expensive.
    """
    num_partitions = estimate_task_count(rows, weight)
    is_heavy_key = detect_heavy_keys(rows, keys)
    if is_heavy_key is not None:
        rows = rows.filter(~is_heavy_key).unionByName(
            first_per_key(rows.filter(is_heavy_key), keys, order)
        )
    return rows.repartition(num_partitions, *keys)
