"""Disaggregate a meter's consumption into end uses.

The register determines which end uses a meter's fuel can serve at its site, and the readings determine the amounts:

- *heating* is the component that increases with degree days, fitted separately for each hour of the day;
- *cooking* and *hot water* are the remaining excess during meal hours and washing hours;
- *base load* is the remainder, so the four always sum to the meter's total.

Days with too few readings to resolve meal times are split using shares estimated from days with hourly readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics.quality import MIN_PLAUSIBLE_TIME
from meterlake.analytics.weather import with_degree_days
from meterlake.functions.fields import first_matching_label
from meterlake.functions.times import LOCAL_ZONE, hour_of
from meterlake.functions.units import standard_factor, standard_unit
from meterlake.ingest.readings import dedupe_keep_last_load
from meterlake.ingest.register import get_register_entries
from meterlake.models.robust import SPIKE_FACTOR
from meterlake.operators.skew import join_dimension, get_shuffle_partitions
from meterlake.schemas import ELECTRICITY, HEAT
from meterlake.storage import materialize

# Typical local hours for cooking and for hot water use.
MEAL_HOURS = (11, 12, 13, 17, 18, 19)
WASHING_HOURS = (6, 7, 8, 20, 21, 22)

# Minimum number of hours with readings needed to split a day by time of day.
_MIN_HOURS = 20

# Quantiles of a meter's hourly usage that define its standing load and its spike threshold.
_STANDING, _SPIKE = 0.1, 0.99

# Maps each activity to the column flagging whether a meter's fuel serves it, and to its default share of
# non-heating usage, applied when there is no hourly meter to estimate the share from.
_ACTIVITIES = {"hot_water": ("heats_water", 0.25), "cooking": ("cooks", 0.1)}

# Relative tolerance for floating-point error when summing a day's hourly values.
_ROUNDING_TOLERANCE = 1e-9


def _get_meter_end_uses(meters: DataFrame) -> DataFrame:
    fuel_columns = ("heating_on", "auxiliary_heating_on", "cooking_on", "hot_water_on")
    entries = get_register_entries(
        meters, "sensor_type", "unit", "multiplier", "postal_code", *fuel_columns
    )

    def matches_meter_fuel(*columns: Column) -> Column:
        return F.coalesce(F.col("sensor_type").isin(*columns), F.lit(False))

    return entries.select(
        "meter_id",
        "sensor_type",
        "postal_code",
        standard_unit(F.col("unit")).alias("unit"),
        standard_factor(F.col("unit"), F.col("multiplier")).alias("factor"),
        matches_meter_fuel(
            F.lit(HEAT), F.col("heating_on"), F.col("auxiliary_heating_on")
        ).alias("heats"),
        matches_meter_fuel(F.col("cooking_on")).alias("cooks"),
        matches_meter_fuel(F.col("hot_water_on")).alias("heats_water"),
    )


def _with_heating(hours: DataFrame) -> DataFrame:
    usage = F.col("use")
    quantiles = F.percentile(usage, [0.5, _SPIKE]).over(Window.partitionBy("meter_id"))
    # For a meter with only a few daily readings, the upper quantile alone would treat the coldest day as a spike.
    capped_usage = F.least(usage, F.greatest(SPIKE_FACTOR * quantiles[0], quantiles[1]))
    slope = F.regr_slope("calm_use", "degree_days").over(
        Window.partitionBy("meter_id", "hour")
    )
    demand = F.coalesce(
        F.when(F.col("heats"), slope * F.col("degree_days")), F.lit(0.0)
    )
    return hours.withColumn(
        "calm_use", F.greatest(capped_usage, F.lit(0.0))
    ).withColumn("heating", F.greatest(F.least(demand, usage), F.lit(0.0)))


def _with_activities(hours: DataFrame) -> DataFrame:
    non_heating = F.col("use") - F.col("heating")
    hour = F.col("hour")
    by_day = Window.partitionBy("meter_id", "day")
    # Electricity also powers lights and appliances, so only usage above the day's hourly median is attributed.
    # Other fuels have no further end uses, so all usage above the standing load is attributed, at any hour.
    is_electric = F.col("sensor_type") == ELECTRICITY
    baseline = F.greatest(
        F.when(is_electric, F.col("ordinary")).otherwise(F.col("standing")), F.lit(0.0)
    )
    excess = F.when(
        F.col("hourly"), F.greatest(non_heating - baseline, F.lit(0.0))
    ).otherwise(0.0)
    is_cooking = F.col("cooks") & hour.isin(*MEAL_HOURS)
    is_hot_water = (
        F.col("heats_water") & ~is_cooking & (hour.isin(*WASHING_HOURS) | ~is_electric)
    )
    return (
        hours.withColumn(
            "standing",
            F.percentile(non_heating, _STANDING).over(Window.partitionBy("meter_id")),
        )
        .withColumns(
            {
                "ordinary": F.median(non_heating).over(by_day),
                "hourly": F.count("*").over(by_day) >= _MIN_HOURS,
            }
        )
        .withColumn("cooking", F.when(is_cooking, excess).otherwise(0.0))
        .withColumn("hot_water", F.when(is_hot_water, excess).otherwise(0.0))
    )


def _disaggregate_coarse_days(days: DataFrame) -> DataFrame:
    """Split days that are not ``hourly`` using the first available shares, and record their source in ``split_by``.

    Shares come from the meter's own hourly days, falling back to the mean of peers with the same fuel and
    end uses. If there are no such peers, the heating flag is dropped from the join keys.
    """
    non_heating = F.greatest(F.col("total") - F.col("heating"), F.lit(0.0))
    peer_keys = ["fuel", "cooks", "heats_water", "heats"]
    days = days.withColumn("fuel", F.xxhash64("sensor_type"))
    # Use medians so that a day with a spike cannot dominate a meter's shares.
    meter_shares = days.filter(
        F.col("hourly")
        & (non_heating > 0)
        & (sum(map(F.col, _ACTIVITIES)) <= non_heating * (1 + _ROUNDING_TOLERANCE))
    )
    meter_shares = meter_shares.groupBy("meter_id", *peer_keys).agg(
        *(F.median(F.col(name) / non_heating).alias(name) for name in _ACTIVITIES)
    )
    meter_shares = materialize(meter_shares)
    mean_shares = F.struct(*(F.avg(name).alias(name) for name in _ACTIVITIES))
    for name, join_keys in {
        "own": ["meter_id"],
        "peers": peer_keys,
        "wider_peers": peer_keys[:-1],
    }.items():
        days = join_dimension(
            days,
            meter_shares.groupBy(*join_keys).agg(mean_shares.alias(name)),
            join_keys,
            "left",
        )

    estimated_shares = F.coalesce("own", "peers", "wider_peers")
    shares = {
        name: F.when(
            F.col(flag_column), F.coalesce(estimated_shares[name], F.lit(default_share))
        ).otherwise(0.0)
        for name, (flag_column, default_share) in _ACTIVITIES.items()
    }
    usage_per_share = non_heating / F.greatest(sum(shares.values()), F.lit(1.0))
    sources = {
        "hours": F.col("hourly"),
        "own_days": F.col("own").isNotNull(),
        "peers": estimated_shares.isNotNull(),
    }
    return days.withColumns(
        {
            name: F.when(F.col("hourly"), F.col(name)).otherwise(
                share * usage_per_share
            )
            for name, share in shares.items()
        }
    ).withColumn("split_by", first_matching_label(sources, otherwise="assumption"))


def disaggregate_end_uses(
    readings: DataFrame, meters: DataFrame, documents: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the ``total`` in standard units and its four end uses for each registered meter and local day.

    ``split_by`` records how cooking and hot water were estimated: from the day's ``hours``, from the meter's
    ``own_days``, from its ``peers``, or by ``assumption``. ``suspect`` flags days with invalid readings:
    ``clock_reset`` for an implausible date, ``negative_use`` when negative readings result in a negative
    base load.
    """
    timestamp, hour = F.col("datetime"), F.col("hour")
    # Pack each day's hourly sums into one array for the joins, then explode it in the per-meter window stage.
    days = (
        dedupe_keep_last_load(readings, zone, "day")
        .withColumn("hour", hour_of(timestamp, zone))
        .groupBy("meter_id", "day")
        .agg(
            F.array(
                *(F.sum(F.when(hour == h, F.col("consumption"))) for h in range(24))
            ).alias("sums")
        )
        .join(_get_meter_end_uses(meters), "meter_id")
    )
    hours = (
        with_degree_days(days, documents, zone)
        .repartition(get_shuffle_partitions(readings.sparkSession), "meter_id")
        .select("*", F.posexplode("sums").alias("hour", "raw"))
        .filter(F.col("raw").isNotNull())
        .withColumn("use", F.col("raw") * F.col("factor"))
    )
    end_uses = ("heating", "hot_water", "cooking")
    breakdown = _with_activities(_with_heating(hours)).groupBy(
        "meter_id",
        "day",
        "sensor_type",
        "unit",
        "hourly",
        "heats",
        "cooks",
        "heats_water",
    )
    breakdown = materialize(
        breakdown.agg(
            F.sum("use").alias("total"), *(F.sum(name).alias(name) for name in end_uses)
        )
    )
    suspect_conditions = {
        "clock_reset": F.col("day") < MIN_PLAUSIBLE_TIME.date(),
        "negative_use": F.col("base_load") < -_ROUNDING_TOLERANCE * F.abs("total"),
    }
    return (
        _disaggregate_coarse_days(breakdown)
        .withColumn("base_load", F.col("total") - sum(map(F.col, end_uses)))
        .withColumn("suspect", first_matching_label(suspect_conditions))
        .select(
            "meter_id",
            "day",
            "sensor_type",
            "unit",
            "hourly",
            "total",
            *end_uses,
            "base_load",
            "split_by",
            "suspect",
        )
    )
