"""Data quality checks and anomaly detection for meter faults, connection outages and leaks."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import (
    HOUR,
    LOCAL_ZONE,
    QUARTER_HOUR,
    date_of,
    epoch_seconds,
    hour_of,
    timestamp_literal,
    is_weekend,
    period_number,
    add_seconds,
)
from meterlake.ingest.readings import repartition_by_meter_day, dedupe_keep_first_load
from meterlake.ingest.register import get_register_entries
from meterlake.operators.filters import filter_time_range
from meterlake.operators.ordered import SliceSpec, collapse_consecutive_runs
from meterlake.operators.quantiles import Quantile, with_quantiles
from meterlake.operators.skew import join_dimension, estimate_task_count
from meterlake.schemas import DRINKING_WATER

# No meter was installed before this date; an earlier timestamp means the meter's clock was reset.
MIN_PLAUSIBLE_TIME = datetime(2015, 1, 1, tzinfo=UTC)

_BUCKETS_PER_CHUNK = 96


def meter_quality_scorecard(readings: DataFrame, late_hours: int = 48) -> DataFrame:
    """Report duplicates, conflicting and negative values, late arrivals, clock resets and day coverage per meter."""
    time = F.col("datetime")
    per_timestamp = (
        repartition_by_meter_day(readings)
        .groupBy("meter_id", "day", "datetime")
        .agg(
            F.count("*").alias("copies"),
            (F.min("consumption") != F.max("consumption")).alias("conflicting"),
            F.count_if(F.col("consumption") < 0).alias("negatives"),
            F.min("loaded_at").alias("first_load"),
        )
    )
    metrics = {
        "row_count": F.sum("copies"),
        "reading_count": F.count("*"),
        "conflicts": F.count_if("conflicting"),
        "negatives": F.sum("negatives"),
        "late_readings": F.count_if(
            F.col("first_load") > add_seconds(time, late_hours * HOUR)
        ),
        "clock_resets": F.count_if(time < timestamp_literal(MIN_PLAUSIBLE_TIME)),
    }
    per_day = per_timestamp.groupBy("meter_id", "day").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    per_day = per_day.withColumn(
        "day", F.when(F.col("day") >= MIN_PLAUSIBLE_TIME.date(), F.col("day"))
    )
    return per_day.groupBy("meter_id").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.count("day").alias("active_days"),
        (F.count("day") / (F.datediff(F.max("day"), F.min("day")) + 1)).alias(
            "coverage"
        ),
    )


def _count_distinct_below(value: Column, limit: int) -> Column:
    """Count distinct integers in ``[0, limit)`` with a bitmap aggregate, avoiding an extra shuffle."""
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), value % 64)
    word_index = F.shiftright(value, 6)
    bitmap = (
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(math.ceil(limit / 64))
    )
    return sum(map(F.bit_count, bitmap))


def find_reading_gaps(
    readings: DataFrame, min_interval: int = QUARTER_HOUR
) -> DataFrame:
    """Find gaps of at least twice a meter's usual interval: its median interval, or ``min_interval`` if larger.

    Readings are first aggregated into buckets of ``min_interval`` seconds. Intervals within a bucket are too short
    to be gaps or to raise the median, so they are only counted, leaving at most one row per meter and bucket. Most
    buckets hold one reading, so aggregation runs after the shuffle, which co-locates chunks of adjacent buckets.
    """
    timestamp_count = _count_distinct_below(F.col("offset"), min_interval)
    num_partitions = estimate_task_count(readings)
    buckets = (
        filter_time_range(readings, start=MIN_PLAUSIBLE_TIME)
        .select("meter_id", epoch_seconds(F.col("datetime")).alias("second"))
        .withColumn(
            "stretch", F.floor(F.col("second") / (min_interval * _BUCKETS_PER_CHUNK))
        )
        .repartition(num_partitions, "meter_id", "stretch")
        .withColumn("offset", (F.col("second") % min_interval).cast("int"))
        .groupBy(
            "meter_id", "stretch", F.floor(F.col("second") / min_interval).alias("cell")
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            timestamp_count.alias("times"),
        )
        .repartition(num_partitions, "meter_id")
    )
    meter_window = Window.partitionBy("meter_id")
    interval = F.col("step")
    longest_first = meter_window.orderBy(interval.desc())
    unbounded_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_rank = F.floor((F.sum("times").over(unbounded_window) - 1) / 2) + 1
    return (
        buckets.withColumn(
            "step", F.lead("first").over(meter_window.orderBy("first")) - F.col("last")
        )
        .withColumn(
            "median",
            F.when(F.row_number().over(longest_first) == median_rank, interval),
        )
        .withColumn(
            "usual_step",
            F.greatest(F.max("median").over(meter_window), F.lit(min_interval)),
        )
        .filter(interval >= 2 * F.col("usual_step"))
        .select(
            "meter_id",
            F.timestamp_seconds("last").alias("gap_start"),
            F.timestamp_seconds(F.col("last") + interval).alias("gap_end"),
            "usual_step",
            (F.floor(interval / F.col("usual_step")) - 1).alias("missing_readings"),
        )
    )


def find_site_outages(
    readings: DataFrame, meters: DataFrame, hours: int = 24
) -> DataFrame:
    """Find periods longer than ``hours`` in which no meter at a site reported, and count the meters that resumed.

    An outage cannot fit within a bucket of ``hours``, so only each bucket's first and last timestamps are
    needed. Affected meters are counted with a running sum of those that have started and not yet stopped reporting.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("cell")
    is_first_bucket = F.lag("cell").over(meter_window).isNull().cast("int")
    is_last_bucket = F.lead("cell").over(meter_window).isNull().cast("int")
    buckets = (
        filter_time_range(readings, start=MIN_PLAUSIBLE_TIME)
        .groupBy(
            "meter_id", period_number(F.col("datetime"), hours * HOUR).alias("cell")
        )
        .agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
        .withColumn("change", is_first_bucket - is_last_bucket)
        .join(get_register_entries(meters, "record_number").dropna(), "meter_id")
        .groupBy("record_number", "cell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("change").alias("change"),
        )
    )
    site_window = Window.partitionBy("record_number").orderBy("cell")
    return buckets.select(
        "record_number",
        F.col("last").alias("outage_start"),
        F.lead("first").over(site_window).alias("outage_end"),
        F.sum("change").over(site_window).alias("meters_affected"),
    ).filter(F.col("outage_end") > add_seconds(F.col("outage_start"), hours * HOUR))


def find_stuck_meter_runs(
    readings: DataFrame, min_readings: int = 12, min_hours: int = 6
) -> DataFrame:
    """Find long runs in which a meter reported the same non-zero value."""
    slice_spec = SliceSpec.measure(readings, ["meter_id"], F.unix_micros("datetime"))
    runs = collapse_consecutive_runs(
        dedupe_keep_first_load(readings),
        slice_spec,
        "datetime",
        ["consumption"],
        singles=False,
    )
    return runs.filter(
        (F.col("consumption") != 0)
        & (F.col("run_rows") >= min_readings)
        & (F.col("run_end") >= add_seconds(F.col("run_start"), min_hours * HOUR))
    ).select(
        "meter_id",
        "run_start",
        "run_end",
        F.col("run_rows").alias("reading_count"),
        "consumption",
    )


def find_consumption_outliers(
    readings: DataFrame,
    mad_threshold: float = 8,
    min_rows: int = 10,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Find outliers by median absolute deviation (MAD) per meter, hour of day and day type (weekday or weekend)."""
    with_time_features = readings.select(
        "meter_id",
        "datetime",
        "consumption",
        hour_of(F.col("datetime"), zone).alias("hour"),
        is_weekend(date_of(F.col("datetime"), zone)).alias("weekend"),
    )
    deviation = F.abs(F.col("consumption") - F.col("typical"))
    with_stats = with_quantiles(
        with_time_features,
        ["meter_id", "hour", "weekend"],
        Quantile("typical", F.col("consumption")),
        Quantile("spread", deviation),
    )
    return with_stats.filter(
        (F.col("group_rows") >= min_rows)
        & (F.col("spread") > 0)
        & (deviation > mad_threshold * F.col("spread"))
    ).select("meter_id", "datetime", "consumption", "typical", "spread")


def find_water_leak_periods(
    readings: DataFrame,
    meters: DataFrame,
    night_hours: range = range(1, 5),
    min_readings: int = 3,
    min_nights: int = 3,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Find runs of consecutive nights on which a water meter recorded continuous flow."""
    water_meters = get_register_entries(
        meters, "sensor_type", "record_name", "unit"
    ).filter(F.col("sensor_type") == DRINKING_WATER)
    night_readings = readings.filter(
        hour_of(F.col("datetime"), zone).isin(*night_hours)
    )
    continuous_flow_nights = (
        join_dimension(
            night_readings, water_meters.select("meter_id"), ["meter_id"], "left_semi"
        )
        .groupBy("meter_id", date_of(F.col("datetime"), zone).alias("night"))
        .agg(
            F.min("consumption").alias("flow"),
            F.count_distinct("datetime").alias("times"),
        )
        .filter((F.col("flow") > 0) & (F.col("times") >= min_readings))
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = F.unix_date("night") - F.row_number().over(
        Window.partitionBy("meter_id").orderBy("night")
    )
    return (
        continuous_flow_nights.withColumn("streak", streak_id)
        .groupBy("meter_id", "streak")
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.count("*").cast("int").alias("nights"),
            F.min("flow").alias("least_flow"),
        )
        .filter(F.col("nights") >= min_nights)
        .join(water_meters, "meter_id")
        .drop("streak", "sensor_type")
    )
