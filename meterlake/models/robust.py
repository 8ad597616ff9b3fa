"""Robust statistics shared by the models to limit the influence of faulty readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.times import (
    QUARTER_HOUR,
    date_of,
    period_number,
    timestamp_at_hour,
)

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed noise.
MAD_SCALE_FACTOR = 1.4826

# Below this coverage, a daily total reflects the meter's connectivity more than its usage.
MIN_COVERAGE = 0.75

# A reading above this multiple of a meter's typical daily peak is a spike.
SPIKE_FACTOR = 5


def trimean(value: Column, window: WindowSpec | None = None) -> Column:
    """Return Tukey's trimean, ``(Q1 + 2 * median + Q3) / 4``, over a group or window."""
    quartiles = F.percentile(value, [0.25, 0.5, 0.75])
    if window is not None:
        quartiles = quartiles.over(window)
    return (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4


def clip_to_tukey_fences(value: Column, window: WindowSpec) -> Column:
    """Clip ``value`` to Tukey's fences, 1.5 interquartile ranges beyond the window's quartiles."""
    quartiles = F.percentile(value, [0.25, 0.75]).over(window)
    margin = 1.5 * (quartiles[1] - quartiles[0])
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(value, quartiles[0] - margin), quartiles[1] + margin),
    )


def _lower_median(values: Column) -> Column:
    return F.sort_array(values)[F.shiftright(F.size(values) - 1, 1)]


def aggregate_daily_with_coverage(
    readings: DataFrame, *aggregates: Column, zone: str | None = None
) -> DataFrame:
    """Compute the ``total``, any ``aggregates`` and the fraction of the day covered, per meter and ``day``.

    A reading measures usage over the interval starting at its timestamp, so it covers the time until the next
    reading, capped at the meter's ``interval``: the typical gap between readings in the surrounding week, in
    quarter hours. An outage therefore lowers ``coverage``, while a change in reporting frequency does not.
    """
    timestamp = F.col("datetime")
    day = F.col("day")
    quarters = F.col("quarters")
    day_bounds = [
        period_number(timestamp_at_hour(start, zone), QUARTER_HOUR)
        for start in (day, F.date_add(day, 1))
    ]
    # The gap after a day's last reading wraps around to its first, assuming the same schedule the next day.
    gaps = F.transform(
        quarters,
        lambda quarter, i: F.coalesce(
            F.get(quarters, i + 1), quarters[0] + F.col("length")
        )
        - quarter,
    )
    by_day = Window.partitionBy("meter_id").orderBy("day")
    covered_quarters = F.aggregate(
        "gaps", F.lit(0.0), lambda acc, gap: acc + F.least(gap, F.col("interval"))
    )
    return (
        readings.groupBy("meter_id", date_of(timestamp, zone).alias("day"))
        .agg(
            F.sum("consumption").alias("total"),
            *aggregates,
            F.sort_array(F.collect_set(period_number(timestamp, QUARTER_HOUR))).alias(
                "quarters"
            ),
        )
        .withColumn("length", day_bounds[1] - day_bounds[0])
        .withColumn("gaps", gaps)
        .withColumn(
            "rhythms",
            F.collect_list(_lower_median(F.col("gaps"))).over(
                by_day.rowsBetween(-3, 3)
            ),
        )
        # On the day the reporting interval changes, use the longer of the two intervals.
        .withColumn(
            "interval",
            F.max(_lower_median(F.col("rhythms"))).over(by_day.rowsBetween(-1, 1)),
        )
        .withColumn("coverage", covered_quarters / F.col("length"))
        .drop("quarters", "length", "gaps", "rhythms")
    )


def scale_to_full_days(days: DataFrame) -> DataFrame:
    """Drop low-coverage days from :func:`aggregate_daily_with_coverage` output and scale ``total`` to a full day."""
    valid_days = days.filter(F.col("coverage") >= MIN_COVERAGE)
    return valid_days.withColumn("total", F.col("total") / F.col("coverage"))


def drop_spike_days(days: DataFrame) -> DataFrame:
    """Drop days from :func:`aggregate_daily_with_coverage` output whose interval-normalized ``peak`` is a spike."""
    peak_rate = F.col("peak") / F.col("interval")
    median_peak_rate = F.col("usual_peak")
    peaks = days.withColumn(
        "usual_peak", F.median(peak_rate).over(Window.partitionBy("meter_id"))
    )
    return peaks.filter(
        (median_peak_rate <= 0) | (peak_rate <= SPIKE_FACTOR * median_peak_rate)
    ).drop("usual_peak")
