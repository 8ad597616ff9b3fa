"""Weather request planning, daily temperature aggregation and weather enrichment of readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import (
    HOUR,
    LOCAL_ZONE,
    date_of,
    dates_until,
    epoch_seconds,
    period_number,
    timestamp_at_hour,
)
from meterlake.functions.units import degree_days
from meterlake.ingest.weather import latest_observations, observations
from meterlake.operators.asof import asof_join
from meterlake.operators.skew import join_dimension
from meterlake.storage import materialize

_DOUBLE_DIGITS = 17


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest fixed-point string that round-trips, with at least one decimal place."""
    leading_zeros = F.greatest(F.ceil(-F.log10(F.abs(number))), F.lit(0))
    candidates = F.transform(
        F.sequence(F.lit(1), leading_zeros + _DOUBLE_DIGITS),
        lambda decimals: F.printf(
            F.concat(F.lit("%."), decimals.cast("string"), F.lit("f")), number
        ),
    )
    return F.get(F.filter(candidates, lambda text: text.cast("double") == number), 0)


def _drop_missing_coordinates(locations: DataFrame) -> DataFrame:
    return locations.dropna(subset=["latitude", "longitude"])


def weather_request_plan(
    locations: DataFrame,
    base_url: str,
    start: date,
    today: date,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build a request URL for each location and date in ``[start, today)``, using local midnight as the timestamp."""
    coordinates = F.concat_ws(
        ",", plain_decimal(F.col("latitude")), plain_decimal(F.col("longitude"))
    )
    return (
        _drop_missing_coordinates(locations)
        .select("postal_code", coordinates.alias("position"))
        .withColumn("day", F.explode(dates_until(start, today)))
        .withColumn("epoch", epoch_seconds(timestamp_at_hour(F.col("day"), zone)))
        .withColumn(
            "url",
            F.concat(
                F.lit(base_url), "position", F.lit(","), F.col("epoch").cast("string")
            ),
        )
        .drop("position")
    )


def missing_weather_days(
    locations: DataFrame,
    documents: DataFrame,
    start: date,
    today: date,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the location-days in ``[start, today)`` with fewer observed hours than the length of the local day."""
    day = F.col("day")
    observed_at = F.col("observed_at")
    hours_in_day = (
        epoch_seconds(timestamp_at_hour(F.date_add(day, 1), zone))
        - epoch_seconds(timestamp_at_hour(day, zone))
    ) / HOUR
    expected_df = (
        _drop_missing_coordinates(locations)
        .select("postal_code", F.explode(dates_until(start, today)).alias("day"))
        .withColumn("expected_hours", hours_in_day.cast("int"))
    )
    observed_df = (
        observations(documents)
        .groupBy("postal_code", date_of(observed_at, zone).alias("day"))
        .agg(
            F.count_distinct(period_number(observed_at, HOUR))
            .cast("int")
            .alias("observed_hours")
        )
    )
    return (
        expected_df.join(observed_df, ["postal_code", "day"], "left")
        .fillna({"observed_hours": 0})
        .filter(F.col("observed_hours") < F.col("expected_hours"))
    )


def daily_temperatures(observations_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the observation count, min, max and mean temperature, and degree days per postal code and local date."""
    return observations_df.groupBy(
        "postal_code", date_of(F.col("observed_at"), zone).alias("day")
    ).agg(
        F.count("*").cast("int").alias("observations"),
        F.min("celsius").alias("min_celsius"),
        F.max("celsius").alias("max_celsius"),
        F.avg("celsius").alias("mean_celsius"),
        degree_days(F.avg("celsius")).alias("degree_days"),
    )


def heating_degree_days(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute :func:`daily_temperatures` from deduplicated hourly observations, rounded for publication."""
    metric_columns = ("min_celsius", "max_celsius", "mean_celsius", "degree_days")
    daily_df = daily_temperatures(latest_observations(documents), zone)
    return daily_df.withColumns({name: F.round(name, 6) for name in metric_columns})


def with_degree_days(
    meter_days: DataFrame, documents: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add ``degree_days`` by ``postal_code`` and ``day``, falling back to that day's mean across all locations."""
    daily_df = daily_temperatures(latest_observations(documents), zone)
    local_df = materialize(
        daily_df.select("postal_code", "day", F.col("degree_days").alias("_local"))
    )
    regional_df = local_df.groupBy("day").agg(F.avg("_local").alias("_regional"))
    joined_df = join_dimension(
        join_dimension(
            materialize(meter_days), local_df, ["postal_code", "day"], "left"
        ),
        regional_df,
        ["day"],
        "left",
    )
    return joined_df.withColumn("degree_days", F.coalesce("_local", "_regional")).drop(
        "_local", "_regional"
    )


def readings_with_weather(
    wide_readings: DataFrame, documents: DataFrame, tolerance_hours: int = 3
) -> DataFrame:
    """As-of join each reading to the latest temperature for its postal code, if any is within ``tolerance_hours``."""
    readings = wide_readings.select(
        "meter_id", "datetime", "consumption", "postal_code"
    )
    return asof_join(
        readings,
        latest_observations(documents),
        ["postal_code"],
        "datetime",
        "observed_at",
        tolerance_hours * HOUR,
    )
