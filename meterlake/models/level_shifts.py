"""Detect periods of steady consumption by binary segmentation of each meter's daily means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import date_of

# Minimum absolute gain for a split, so that floating-point error never splits a constant series.
MIN_GAIN = 1e-9

# Gains this close to the maximum, relative to the segment's cost, are treated as ties to allow for rounding error.
_TIE_TOLERANCE = 1e-12


def _find_best_split(
    values: np.ndarray, min_days: int, min_relative_gain: float
) -> int | None:
    size = len(values)
    splits = np.arange(min_days, size - min_days + 1)
    if not len(splits):
        return None
    centred = values - values.mean()
    cost = centred @ centred
    # The cost reduction from fitting a separate mean to each side needs only a cumulative sum.
    gains = centred.cumsum()[splits - 1] ** 2 * size / (splits * (size - splits))
    best_index = np.argmax(gains >= gains.max() - _TIE_TOLERANCE * cost)
    return (
        int(splits[best_index])
        if gains[best_index] > max(min_relative_gain * cost, MIN_GAIN)
        else None
    )


def _segment_series(
    values: np.ndarray, min_days: int, min_relative_gain: float
) -> list[dict[str, float]]:
    segments, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(values[start:end], min_days, min_relative_gain)
        if split is None:
            segments.append(
                {
                    "start": start,
                    "day_count": end - start,
                    "level": values[start:end].mean(),
                }
            )
        else:
            pending += [(start, start + split), (start + split, end)]
    return segments


def consumption_level_shifts(
    readings: DataFrame, min_days: int = 7, min_relative_gain: float = 0.3
) -> DataFrame:
    """Split each meter's UTC days into segments of at least ``min_days``, each with its own mean level.

    A segment is split where its squared error drops most, if the relative reduction exceeds ``min_relative_gain``.
    """

    @F.pandas_udf("array<struct<start: int, day_count: int, level: double>>")
    def segment_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: _segment_series(values, min_days, min_relative_gain)
        )

    days, start = F.col("series.day"), F.col("start")
    return (
        readings.groupBy("meter_id", date_of(F.col("datetime")).alias("day"))
        .agg(F.avg("consumption").alias("mean"))
        .groupBy("meter_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "mean"))).alias("series"))
        .select("meter_id", "series", F.inline(segment_udf("series.mean")))
        .select(
            "meter_id",
            F.get(days, start).alias("first_day"),
            F.get(days, start + F.col("day_count") - 1).alias("last_day"),
            "day_count",
            "level",
        )
    )
