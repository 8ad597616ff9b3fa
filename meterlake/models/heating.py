"""Regress gas and heat consumption on heating degree days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.weather import daily_temperatures
from meterlake.functions.times import LOCAL_ZONE, date_of
from meterlake.ingest.register import get_register_entries
from meterlake.ingest.weather import observations
from meterlake.operators.skew import join_dimension
from meterlake.schemas import HEAT, NATURAL_GAS
from meterlake.storage import materialize

# The slope is unreliable unless degree days vary by at least this much, as is R-squared for a constant series.
MIN_DEGREE_DAY_RANGE = 1
MIN_CONSUMPTION_RANGE = 1e-6


def _column_range(column: str) -> Column:
    return F.max(column) - F.min(column)


def heating_signature(
    readings: DataFrame,
    meters: DataFrame,
    documents: DataFrame,
    min_days: int = 14,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Fit ``mean reading = base + slope * degree days`` by least squares over each meter's local days."""
    heating_meters = get_register_entries(meters, "sensor_type", "postal_code").filter(
        F.col("sensor_type").isin(NATURAL_GAS, HEAT)
    )
    degree_days = materialize(
        daily_temperatures(observations(documents), zone).select(
            "postal_code", "day", "degree_days"
        )
    )
    daily_usage = materialize(
        readings.groupBy("meter_id", date_of(F.col("datetime"), zone).alias("day"))
        .agg(F.avg("consumption").alias("use"))
        .join(heating_meters, "meter_id")
    )
    return (
        join_dimension(daily_usage, degree_days, ["postal_code", "day"])
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("day_count"),
            F.regr_intercept("use", "degree_days").alias("base"),
            F.regr_slope("use", "degree_days").alias("slope"),
            F.when(
                _column_range("use") >= MIN_CONSUMPTION_RANGE,
                F.regr_r2("use", "degree_days"),
            ).alias("r_squared"),
            _column_range("degree_days").alias("weather_span"),
        )
        .filter(
            (F.col("day_count") >= min_days)
            & (F.col("weather_span") >= MIN_DEGREE_DAY_RANGE)
        )
        .drop("weather_span")
    )
