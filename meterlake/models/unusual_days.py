"""Detect anomalies in a site's daily consumption, adjusting for day of the week and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics.quality import MIN_PLAUSIBLE_TIME
from meterlake.analytics.weather import with_degree_days
from meterlake.functions.times import LOCAL_ZONE
from meterlake.functions.units import standard_factor, standard_unit
from meterlake.ingest.readings import dedupe_keep_last_load
from meterlake.ingest.register import get_register_entries
from meterlake.models.robust import (
    MAD_SCALE_FACTOR,
    MIN_COVERAGE,
    aggregate_daily_with_coverage,
)

# Noise floor as a fraction of mean usage, so that small fluctuations on a stable meter are not flagged.
# Meters with a short history get a higher floor because their noise estimates are less reliable.
_MIN_NOISE_RATIO = 0.05
_MIN_NOISE_RATIO_FOR_NEW = 0.25

# Scales the extra uncertainty in a partial day's expected usage, since usage is not uniform over the day.
_UNEVENNESS = 0.5

# Days whose absolute standardized residual in the first fit exceeds this are trimmed from the second fit.
_TRIM = 3


def _compute_daily_usage(
    readings: DataFrame, meters: DataFrame, min_days: int, zone: str
) -> DataFrame:
    """Compute measured daily ``use`` in standard units, plus a full-day estimate, ``whole``, for training days."""
    entries = get_register_entries(
        meters, "record_number", "postal_code", "sensor_type", "unit", "multiplier"
    )
    is_valid = (F.col("coverage") >= MIN_COVERAGE) & ~F.col("clock_reset")
    valid_day_count = F.col("sound_days")
    return (
        aggregate_daily_with_coverage(dedupe_keep_last_load(readings, zone), zone=zone)
        .withColumn("clock_reset", F.col("day") < MIN_PLAUSIBLE_TIME.date())
        .withColumn(
            "sound_days", F.count_if(is_valid).over(Window.partitionBy("meter_id"))
        )
        .join(entries.dropna(subset=["record_number"]), "meter_id")
        .withColumn(
            "use", F.col("total") * standard_factor(F.col("unit"), F.col("multiplier"))
        )
        .withColumn(
            "whole",
            F.when(is_valid | (valid_day_count == 0), F.col("use") / F.col("coverage")),
        )
        .withColumn("is_new", valid_day_count < min_days)
    )


def _fit_expected_usage(days: DataFrame, is_inlier: Column) -> DataFrame:
    """Add ``expected`` usage (a weekday level plus a degree-day term) and the standardized ``deviation`` from it."""
    by_meter = Window.partitionBy("meter_id")
    by_weekday = Window.partitionBy("meter_id", "weekday")
    full_day_usage = F.col("whole")
    degree_days = F.col("cold")
    baseline = F.col("usual")
    coverage = F.col("coverage")
    inlier_usage = F.when(is_inlier, full_day_usage)
    inlier_degree_days = F.when(is_inlier & full_day_usage.isNotNull(), degree_days)
    slope = F.regr_slope("extra_use", "extra_cold").over(by_meter)
    min_noise_ratio = F.when(F.col("is_new"), _MIN_NOISE_RATIO_FOR_NEW).otherwise(
        _MIN_NOISE_RATIO
    )
    daily_noise = F.greatest(
        MAD_SCALE_FACTOR * F.median(F.abs(full_day_usage - baseline)).over(by_meter),
        min_noise_ratio
        * F.coalesce(
            F.nullifzero(F.avg(F.abs(inlier_usage)).over(by_meter)),
            F.avg(F.abs("use")).over(by_meter),
        ),
    )
    noise = F.hypot(
        daily_noise, _UNEVENNESS * baseline * F.sqrt(coverage * (1 - coverage))
    )
    return (
        days.withColumns(
            {
                "extra_use": inlier_usage - F.avg(inlier_usage).over(by_weekday),
                "extra_cold": inlier_degree_days
                - F.avg(inlier_degree_days).over(by_weekday),
            }
        )
        .withColumn("heating", F.greatest(slope, F.lit(0.0)) * degree_days)
        .withColumn(
            "usual",
            F.col("heating")
            + F.median(full_day_usage - F.col("heating")).over(by_weekday),
        )
        .withColumn(
            "usual", F.coalesce(baseline, F.median(full_day_usage).over(by_meter))
        )
        .withColumn("expected", baseline * coverage)
        .withColumn(
            "deviation",
            F.coalesce(
                F.try_divide(F.col("use") - F.col("expected"), noise), F.lit(0.0)
            ),
        )
    )


def score_unusual_days(
    readings: DataFrame,
    meters: DataFrame,
    documents: DataFrame,
    threshold: float = 4,
    min_days: int = 21,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Score every local day on which a site has a reading, rank the site's days, and flag those to ``inspect``.

    A robust model of daily usage is fitted to each meter's days with sufficient coverage. It uses weekday and
    weather given at least ``min_days`` such days, and otherwise just the median. A site's ``score`` is the root mean
    square of its meters' residuals, each standardized by the meter's own noise, so it is about 1 on a normal day.
    The meter with the largest deviation is reported with its ``actual`` usage, its ``coverage`` of the day, and
    the ``expected`` usage for the covered time. ``clock_reset`` flags an implausible date.
    """
    is_new = F.col("is_new")
    mean_degree_days = F.avg("degree_days").over(Window.partitionBy("meter_id"))
    days = with_degree_days(
        _compute_daily_usage(readings, meters, min_days, zone), documents, zone
    ).withColumns(
        {
            "cold": F.when(is_new, 0.0).otherwise(
                F.coalesce("degree_days", mean_degree_days, F.lit(0.0))
            ),
            "weekday": F.when(~is_new, F.weekday("day")),
        }
    )
    fitted = _fit_expected_usage(
        _fit_expected_usage(days, F.lit(True)), F.abs("deviation") <= _TRIM
    )
    unit = standard_unit(F.col("unit")).alias("unit")
    meter_details = F.struct(
        "meter_id",
        "sensor_type",
        unit,
        F.col("use").alias("actual"),
        "expected",
        "coverage",
    )
    scored = fitted.groupBy("record_number", "day", "clock_reset").agg(
        F.sqrt(F.avg(F.col("deviation") ** 2)).alias("score"),
        F.count("*").alias("meter_count"),
        F.avg("degree_days").alias("degree_days"),
        F.max_by(meter_details, F.struct(F.abs("deviation"), "meter_id")).alias(
            "evidence"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy("record_number").orderBy(F.desc("score"), "day")
    )
    return scored.select(
        "record_number",
        "day",
        "score",
        rank.alias("rank"),
        (F.col("score") >= threshold).alias("inspect"),
        "meter_count",
        "degree_days",
        "evidence.*",
        "clock_reset",
    )
