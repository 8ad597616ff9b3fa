"""Dashboard pages and reports as of the morning of 1 June 2017."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import charts, customers, dashboard
from meterlake.functions.times import lookback
from meterlake.sources.tables import read_table, read_tables

AS_OF = datetime(2017, 6, 1, 6, tzinfo=UTC)
CHART_ANCHOR = datetime(2017, 5, 29, 13, tzinfo=UTC)
CHARTED_METER = "7E57A11E-0C0D-4B1D-8F00-5EED0000A001"
FIRST_REPLAYED_REPORT = date(2017, 4, 1)

BUSINESS_SEARCH = """
    SELECT record_name, sensor_type, unit,
           count(*) AS row_count, sum(consumption) AS total_consumption, max(datetime) AS last_reading
    FROM wide_readings
    WHERE contains(record_name, :name_part) AND datetime >= :range_start AND datetime <= :range_end
    GROUP BY record_name, sensor_type, unit
"""


def meter_overview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the last reading time per business and meter, flagged as stale after seven days."""
    return dashboard.meter_overview(
        read_table(spark, data_folder, "wide_readings"), AS_OF
    )


def stale_meter_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return meters whose last reading is more than seven days old."""
    return dashboard.stale_meters(
        read_table(spark, data_folder, "wide_readings"), AS_OF
    )


def stale_report_backfill(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backfill the daily stale-meter report since April, using only the data loaded as of each morning."""
    readings_df = read_table(spark, data_folder, "readings")
    return dashboard.stale_report_backfill(
        readings_df, FIRST_REPLAYED_REPORT, AS_OF.date()
    )


def meter_directory(spark: SparkSession, data_folder: str) -> DataFrame:
    """List each business with the meters and sensor types it has readings for."""
    return dashboard.meter_directory(read_table(spark, data_folder, "wide_readings"))


def business_names(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the businesses that a client can sign up for."""
    return dashboard.business_names(read_table(spark, data_folder, "wide_readings"))


def sensors_per_business(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the serialized sensor list for each business."""
    return dashboard.sensors_per_business(
        read_table(spark, data_folder, "wide_readings")
    )


def meter_series(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one meter's readings, starting a week before the chart's anchor time."""
    return dashboard.meter_series(
        read_table(spark, data_folder, "wide_readings"), CHARTED_METER, CHART_ANCHOR
    )


def last_reading_per_meter(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the latest reading per meter in the narrow table."""
    return dashboard.last_reading_per_meter(read_table(spark, data_folder, "readings"))


def last_reading_per_sensor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the latest reading per business, meter and sensor type in the wide table."""
    return dashboard.last_reading_per_sensor(
        read_table(spark, data_folder, "wide_readings")
    )


def run_parameterized_sql(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run a parameterized query that aggregates a week of readings for businesses with an apostrophe in their name."""
    parameters = {
        "name_part": "'t ",
        "range_start": lookback(CHART_ANCHOR),
        "range_end": CHART_ANCHOR,
    }
    return dashboard.run_sql(
        spark, BUSINESS_SEARCH, parameters, read_tables(spark, data_folder)
    )


def chart_series(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each meter's recent readings as paginated line-chart payloads."""
    return charts.chart_series(
        read_table(spark, data_folder, "wide_readings"), CHART_ANCHOR
    )


def chart_table_json(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each meter's daily summary as a typed chart table."""
    return charts.daily_chart_tables(read_table(spark, data_folder, "wide_readings"))


def chart_downsample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Downsample each meter's full history for the range slider."""
    return charts.chart_downsample(read_table(spark, data_folder, "readings"))


def client_stale_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the clients to alert about stale meters on their account."""
    accounts_df, wide_df = (
        read_table(spark, data_folder, name) for name in ("accounts", "wide_readings")
    )
    return customers.client_stale_alerts(accounts_df, wide_df, AS_OF)


def account_sensor_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find mismatches between each account's sensor list and its business's sensors."""
    accounts_df, wide_df = (
        read_table(spark, data_folder, name) for name in ("accounts", "wide_readings")
    )
    return customers.account_sensor_drift(accounts_df, wide_df)


def link_customer_sites(spark: SparkSession, data_folder: str) -> DataFrame:
    """Link sites that belong to the same customer by matching emails and addresses."""
    return customers.link_customer_sites(read_table(spark, data_folder, "meters"))


def meter_attribute_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the change history of each meter's business name, category and contact."""
    return customers.meter_attribute_history(
        read_table(spark, data_folder, "wide_readings")
    )
