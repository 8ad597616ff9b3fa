"""Standard runs that fit models to the narrow readings table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import (
    baseline,
    end_uses,
    forecast,
    heating,
    level_shifts,
    load_shapes,
    sensor_types,
    unusual_days,
)
from meterlake.sources.tables import read_table

FIRST_FORECAST_DAY = date(2017, 5, 25)


def _read_model_inputs(spark: SparkSession, data_folder: str) -> list[DataFrame]:
    return [
        read_table(spark, data_folder, name)
        for name in ("readings", "meters", "weather_files")
    ]


def clipped_meter_baseline(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each meter's baseline level and range, excluding outliers."""
    return baseline.clipped_meter_baseline(read_table(spark, data_folder, "readings"))


def consumption_level_shifts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Segment each meter's time series into periods of steady consumption."""
    return level_shifts.consumption_level_shifts(
        read_table(spark, data_folder, "readings")
    )


def heating_signature(spark: SparkSession, data_folder: str) -> DataFrame:
    """Model how each gas or heat meter's consumption responds to cold weather."""
    return heating.heating_signature(*_read_model_inputs(spark, data_folder))


def forecast_daily_consumption(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast the last week of May from the preceding weeks and return forecasts with actuals."""
    return forecast.forecast_daily_consumption(
        read_table(spark, data_folder, "readings"), FIRST_FORECAST_DAY
    )


def cluster_load_shapes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster meters by daily load shape."""
    return load_shapes.cluster_load_shapes(read_table(spark, data_folder, "readings"))


def classify_sensor_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each meter's sensor type and return it with the registered type."""
    readings, meters = (
        read_table(spark, data_folder, name) for name in ("readings", "meters")
    )
    return sensor_types.classify_sensor_type(readings, meters)


def score_unusual_days(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank each site's days by anomaly score."""
    return unusual_days.score_unusual_days(*_read_model_inputs(spark, data_folder))


def disaggregate_end_uses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Disaggregate each meter's daily consumption into heating, hot water, cooking and base load."""
    return end_uses.disaggregate_end_uses(*_read_model_inputs(spark, data_folder))
