"""Estimate each meter's baseline and normal range by sigma clipping.

Each iteration discards values too far from the mean of those remaining, until nothing more is discarded. Readings
are first aggregated to a count per value. Nearly all meters then fit in memory and are clipped in a single task;
the few that do not are clipped with one distributed aggregation per iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.skew import join_dimension
from meterlake.storage import materialize

_CLIP_RESULT_FIELDS = {
    "rounds": "int",
    "kept": "bigint",
    "discarded": "bigint",
    "baseline": "double",
    "low": "double",
    "high": "double",
}


@dataclass(frozen=True)
class ClippingRule:
    """Discard values more than ``deviations`` standard deviations plus ``slack`` from the mean."""

    deviations: float = 3
    slack: float = 1e-6
    most_passes: int = 10

    def reach[Spread: (float, Column)](self, standard_deviation: Spread) -> Spread:
        """Return the maximum allowed distance from the mean."""
        return self.deviations * standard_deviation + self.slack


def _sigma_clip(values: np.ndarray, counts: np.ndarray, rule: ClippingRule) -> tuple:
    total = counts.sum()
    for iteration in range(rule.most_passes + 1):
        n_kept = counts.sum()
        mean = np.average(values, weights=counts)
        variance = (counts * (values - mean) ** 2).sum() / max(n_kept - 1, 1)
        is_inlier = np.abs(values - mean) <= rule.reach(np.sqrt(variance))
        if is_inlier.all() or iteration == rule.most_passes:
            break
        values = values[is_inlier]
        counts = counts[is_inlier]
    return iteration, n_kept, total - n_kept, mean, values.min(), values.max()


def _make_clip_udf(rule: ClippingRule) -> Callable[[Column, Column], Column]:
    def clip_meters(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(*meter, rule) for meter in zip(values, counts)],
            columns=list(_CLIP_RESULT_FIELDS),
        )

    return F.pandas_udf(
        clip_meters,
        ", ".join(f"{name} {dtype}" for name, dtype in _CLIP_RESULT_FIELDS.items()),
    )


def _clip_in_tasks(histogram: DataFrame, rule: ClippingRule) -> DataFrame:
    bins = F.sort_array(F.collect_list(F.struct("consumption", "count")))
    clip_result = _make_clip_udf(rule)(F.col("bars.consumption"), F.col("bars.count"))
    meter_histograms = histogram.groupBy("meter_id").agg(bins.alias("bars"))
    return meter_histograms.select("meter_id", clip_result.alias("outcome")).select(
        "meter_id", "outcome.*"
    )


def _clip_by_aggregation(histogram: DataFrame, rule: ClippingRule) -> DataFrame:
    value = F.col("consumption")
    count = F.col("count")
    # Compute moments about the previous mean to keep the variance numerically stable for large readings.
    deviation = value - F.col("baseline")
    n_kept = F.sum(count)
    mean_shift = F.sum(count * deviation) / F.sum(count)
    sum_of_squares = F.greatest(
        F.sum(count * deviation * deviation) - n_kept * mean_shift * mean_shift,
        F.lit(0.0),
    )
    variance = sum_of_squares / F.greatest(n_kept - 1, F.lit(1))
    has_outliers = F.greatest(
        F.col("high") - F.col("baseline"), F.col("baseline") - F.col("low")
    ) > F.col("reach")

    active_meters = histogram.groupBy("meter_id").agg(
        n_kept.alias("total"),
        (F.sum(count * value) / n_kept).alias("baseline"),
        F.lit(float("inf")).alias("reach"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    results = []
    for iteration in range(rule.most_passes + 1):
        state = materialize(
            join_dimension(histogram, active_meters, ["meter_id"])
            .where(
                value.between(F.col("low"), F.col("high"))
                & (F.abs(deviation) <= F.col("reach"))
            )
            .groupBy("meter_id", "total")
            .agg(
                n_kept.alias("kept"),
                (F.min("baseline") + mean_shift).alias("baseline"),
                rule.reach(F.sqrt(variance)).alias("reach"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        should_continue = has_outliers & F.lit(iteration < rule.most_passes)
        result_columns = {
            "rounds": F.lit(iteration),
            "discarded": F.col("total") - F.col("kept"),
        }
        results.append(
            state.where(~should_continue)
            .withColumns(result_columns)
            .select("meter_id", *_CLIP_RESULT_FIELDS)
        )
        active_meters = state.where(should_continue)
        if active_meters.isEmpty():
            break
    return reduce(DataFrame.unionByName, results)


def clipped_meter_baseline(
    readings: DataFrame,
    rule: ClippingRule = ClippingRule(),
    values_per_task: int = 100_000,
) -> DataFrame:
    """Return each meter's mean and range after sigma clipping, and the number of iterations that discarded values.

    A meter with more than about ``values_per_task`` distinct values is never collected into a single task.
    """
    cardinality = readings.groupBy("meter_id").agg(
        F.approx_count_distinct("consumption", 0.1).alias("values")
    )
    large_meters = materialize(
        cardinality.where(F.col("values") > values_per_task).select("meter_id")
    )
    histogram = readings.groupBy("meter_id", "consumption").count()
    if large_meters.isEmpty():
        return _clip_in_tasks(histogram, rule)
    return _clip_in_tasks(
        join_dimension(histogram, large_meters, ["meter_id"], "left_anti"), rule
    ).unionByName(
        _clip_by_aggregation(
            materialize(
                join_dimension(histogram, large_meters, ["meter_id"], "left_semi")
            ),
            rule,
        )
    )
