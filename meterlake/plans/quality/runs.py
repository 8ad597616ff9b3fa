"""Data quality reports on stored readings and audits of the ingestion pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import audits, quality, sketches
from meterlake.ingest.register import parse_meter_file
from meterlake.plans.raw_files import DELIVERY_PATTERN, SOURCE_URL
from meterlake.sources.tables import read_table


def meter_quality_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report coverage, duplicates, conflicts, negative values and late loads for each meter."""
    return quality.meter_quality_scorecard(read_table(spark, data_folder, "readings"))


def reading_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find gaps in each meter's time series, relative to its usual reporting interval."""
    return quality.find_reading_gaps(read_table(spark, data_folder, "readings"))


def site_outages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find periods in which none of a site's meters reported."""
    return quality.find_site_outages(
        read_table(spark, data_folder, "readings"),
        read_table(spark, data_folder, "meters"),
    )


def stuck_meter_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find periods in which a meter kept reporting the same value."""
    return quality.find_stuck_meter_runs(read_table(spark, data_folder, "readings"))


def consumption_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find readings that are outliers for their meter and hour."""
    return quality.find_consumption_outliers(read_table(spark, data_folder, "readings"))


def water_leak_periods(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find consecutive nights on which a water meter recorded continuous flow."""
    readings, meters = (
        read_table(spark, data_folder, name) for name in ("readings", "meters")
    )
    return quality.find_water_leak_periods(readings, meters)


def ingest_file_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the loaded, rejected and unknown-meter lines in each delivered file."""
    register_entries = parse_meter_file(read_table(spark, data_folder, "meter_lines"))
    return audits.ingest_file_audit(
        read_table(spark, data_folder, "reading_lines"),
        register_entries,
        DELIVERY_PATTERN,
    )


def reconcile_stream_with_store(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconcile each meter's streamed readings with its stored readings."""
    messages, readings = (
        read_table(spark, data_folder, name) for name in ("meter_messages", "readings")
    )
    return audits.reconcile_stream_with_store(messages, readings)


def verify_file_transfer(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check that each listed file was delivered with the expected size and checksum."""
    pages, lines = (
        read_table(spark, data_folder, name)
        for name in ("listing_pages", "reading_lines")
    )
    return audits.verify_file_transfer(pages, lines, SOURCE_URL)


def listing_storage_usage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate source file counts and bytes by site folder and resolution."""
    return audits.listing_storage_usage(
        read_table(spark, data_folder, "listing_pages"), SOURCE_URL
    )


def approx_heavy_senders(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find daily heavy hitters: meters that send a disproportionate share of the topic's messages."""
    return sketches.find_heavy_senders(read_table(spark, data_folder, "meter_messages"))
