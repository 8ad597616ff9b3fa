"""Single-pass approximate aggregations using mergeable, fixed-size sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import date_of
from meterlake.ingest.messages import get_valid_messages

# 2^14 HyperLogLog registers: at most 16 kB per day, with a standard error of 0.8 percent.
LOG_REGISTERS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
_SENDER_COUNTERS_PER_SHARE = 16


def daily_meter_sketches(readings: DataFrame) -> DataFrame:
    """Return the ``row_count`` and a HyperLogLog ``sketch`` of reporting meters for each UTC date."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("meter_id"), LOG_REGISTERS)
    return readings.groupBy(date_of(F.col("datetime")).alias("day")).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct_meters(sketches: DataFrame) -> DataFrame:
    """Return one row with the estimated number of distinct ``meters`` across all the given days."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("meters")
    )


def estimate_active_meters(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active meter counts using only the daily sketches."""
    weekly = (
        sketches.select(
            F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), "sketch"
        )
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_meters"))
    )
    return sketches.select(
        "day", "row_count", F.hll_sketch_estimate("sketch").alias("daily_meters")
    ).join(weekly, "day")


def consumption_quantiles(wide: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily consumption quantiles per sensor type and unit; the count, minimum and maximum are exact."""
    estimates = F.percentile_approx(
        "consumption", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return wide.groupBy(
        "sensor_type", "unit", date_of(F.col("datetime")).alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("consumption").alias("min_consumption"),
        F.max("consumption").alias("max_consumption"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def find_heavy_senders(messages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find heavy hitters: meters that sent at least ``min_share`` of a day's valid messages.

    The sketch is sized to keep the error below a quarter of ``min_share``, and the reporting threshold is
    three quarters of it, so no meter below half of ``min_share`` is returned.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(_SENDER_COUNTERS_PER_SHARE / min_share)
    top_senders = F.call_function(
        "approx_top_k", F.col("meter_id"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        get_valid_messages(messages)
        .groupBy(date_of(F.col("publish_time")).alias("day"))
        .agg(F.count("*").alias("day_total"), top_senders.alias("leaders"))
        .select(
            "day", "day_total", F.inline("leaders").alias("meter_id", "estimated_count")
        )
        .filter(F.col("estimated_count") >= 0.75 * min_share * F.col("day_total"))
        .select("day", "meter_id", "day_total", "estimated_count")
    )
