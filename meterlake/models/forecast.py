"""Forecast next week's daily consumption as a level, blended with the seasonal trend, times a weekday factor.

Daily totals often contain outages, spikes and duplicate loads. Training therefore deduplicates readings, drops
days with spikes, scales the remaining days by their coverage, and estimates levels and factors with trimeans.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import date_of, dates_until, timestamp_at_hour
from meterlake.models.robust import (
    MAD_SCALE_FACTOR,
    aggregate_daily_with_coverage,
    clip_to_tukey_fences,
    trimean,
    scale_to_full_days,
    drop_spike_days,
)
from meterlake.storage import materialize

DAYS_PER_WEEK = 7

# The level is estimated from the last ten days. The trend is fitted to the last ten weeks and has a weight of 1/3.
LEVEL_DAYS = 10
TREND_DAYS = 70
TREND_WEIGHT = 1 / 3

# A weekday effect of this many standard errors is shrunk by half.
_SHRINKAGE_STRENGTH = 2


def _with_weekday_factor(days: DataFrame) -> DataFrame:
    by_weekday = Window.partitionBy("meter_id", "weekday")
    ratio = F.col("ratio")
    effect = F.col("effect")
    week_level = F.col("week_level")
    noise = MAD_SCALE_FACTOR * F.median(F.abs(ratio - 1 - effect)).over(
        Window.partitionBy("meter_id")
    )
    scaled_variance = F.try_divide(
        (_SHRINKAGE_STRENGTH * F.col("noise")) ** 2, F.col("samples")
    )
    shrinkage_factor = F.try_divide(effect**2, effect**2 + scaled_variance)
    return (
        days.withColumns(
            {"week": F.ceil(F.col("age") / DAYS_PER_WEEK), "weekday": F.weekday("day")}
        )
        .withColumn(
            "week_level", F.median("total").over(Window.partitionBy("meter_id", "week"))
        )
        .withColumn("ratio", F.when(week_level > 0, F.col("total") / week_level))
        .withColumns(
            {
                "effect": trimean(ratio, by_weekday) - 1,
                "samples": F.count(ratio).over(by_weekday),
            }
        )
        .withColumn("noise", noise)
        .withColumn("factor", 1 + F.coalesce(effect * shrinkage_factor, F.lit(0.0)))
    )


def fit_weekly_pattern(history: DataFrame, start_date: date) -> DataFrame:
    """Fit each meter's weekday ``factors``, ``level`` on ``start_date`` and daily ``drift`` from days with coverage."""
    age, deseasonalized = F.col("age"), F.col("plain")
    valid_days = drop_spike_days(scale_to_full_days(history))
    days = _with_weekday_factor(
        valid_days.withColumn("age", F.datediff(F.lit(start_date), "day"))
    )
    recent_level = F.coalesce(
        trimean(F.when(age <= LEVEL_DAYS, deseasonalized)), F.avg("calm")
    )
    trend_level = F.coalesce(F.regr_intercept("calm", -age), recent_level)
    return (
        days.withColumn(
            "plain", F.when(F.col("factor") > 0, F.col("total") / F.col("factor"))
        )
        .withColumn(
            "calm",
            F.when(
                age <= TREND_DAYS,
                clip_to_tukey_fences(deseasonalized, Window.partitionBy("meter_id")),
            ),
        )
        .groupBy("meter_id")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("weekday", "factor"))).alias(
                "factors"
            ),
            (recent_level + TREND_WEIGHT * (trend_level - recent_level)).alias("level"),
            (TREND_WEIGHT * F.coalesce(F.regr_slope("calm", -age), F.lit(0.0))).alias(
                "drift"
            ),
        )
    )


def _forecast_expr(start_date: date) -> Column:
    level = F.col("level") + F.col("drift") * F.datediff("day", F.lit(start_date))
    factor = F.coalesce(F.try_element_at("factors", F.weekday("day")), F.lit(1.0))
    return F.greatest(F.coalesce(level, "history_mean"), F.lit(0.0)) * F.greatest(
        factor, F.lit(0.0)
    )


def forecast_daily_consumption(
    readings: DataFrame,
    start_date: date,
    horizon: int = DAYS_PER_WEEK,
    min_days: int = 14,
) -> DataFrame:
    """Forecast ``horizon`` UTC days from ``start_date``, training only on earlier days; ``actual`` is for evaluation.

    A meter is eligible if it has at least ``min_days`` of history, a positive mean, and a reading in the prior week.
    """
    timestamp = F.col("datetime")
    end_date = start_date + timedelta(days=horizon)
    start, end = (timestamp_at_hour(F.lit(day)) for day in (start_date, end_date))
    deduped = readings.filter(timestamp < start).groupBy("meter_id", "datetime")
    deduped = deduped.agg(
        F.avg("consumption").alias("consumption"), F.sum("consumption").alias("stored")
    )
    history = materialize(
        aggregate_daily_with_coverage(
            deduped, F.max("consumption").alias("peak"), F.sum("stored").alias("stored")
        )
    )
    actuals = readings.filter((timestamp >= start) & (timestamp < end)).groupBy(
        "meter_id", date_of(timestamp).alias("day")
    )
    eligible_meters = (
        history.groupBy("meter_id")
        .agg(
            F.count("*").alias("days"),
            F.max("day").alias("last_day"),
            F.avg("stored").alias("history_mean"),
        )
        .filter(F.col("days") >= min_days)
        .filter(
            (F.col("last_day") >= start_date - timedelta(days=DAYS_PER_WEEK))
            & (F.col("history_mean") > 0)
        )
    )
    return (
        eligible_meters.join(
            fit_weekly_pattern(history, start_date), "meter_id", "left"
        )
        .withColumn("day", F.explode(dates_until(start_date, end_date)))
        .join(
            actuals.agg(F.sum("consumption").alias("actual")),
            ["meter_id", "day"],
            "left",
        )
        .select(
            "meter_id",
            "day",
            "history_mean",
            "actual",
            _forecast_expr(start_date).alias("forecast"),
        )
    )
