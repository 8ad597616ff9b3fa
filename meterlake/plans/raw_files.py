"""Restore the jobs' raw input files from a data folder's archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterlake.session import run_concurrently
from meterlake.sinks.restore import restore_documents, restore_line_files, restore_parts
from meterlake.sources.tables import read_table
from meterlake.sources.text import delivery_pattern
from meterlake.storage import create_scratch_folder

# Glob for the delivery files to ingest, and their base URL in the source listing.
DELIVERY_PATTERN = delivery_pattern("RN-")
SOURCE_URL = "https://files.example.com/meterdata/"


def new_target_path(spark: SparkSession, name: str) -> str:
    """Return a path in a new scratch folder where a run can create its table."""
    return f"{create_scratch_folder(spark, 'run')}/{name}"


def meter_file(spark: SparkSession, data_folder: str) -> str:
    """Restore the meter file and return its path."""
    path = new_target_path(spark, "meter_file")
    restore_parts(read_table(spark, data_folder, "meter_lines"), path)
    return path


def delivery(spark: SparkSession, data_folder: str) -> str:
    """Restore the delivery and return a glob matching the reading files to ingest."""
    folder = create_scratch_folder(spark, "delivery")
    restore_line_files(read_table(spark, data_folder, "reading_lines"), folder)
    return f"{folder}/{DELIVERY_PATTERN}"


def restore_ingest_inputs(spark: SparkSession, data_folder: str) -> list[str]:
    """Restore both batch ingest inputs concurrently and return the delivery glob and meter file path."""
    return run_concurrently(
        spark,
        [partial(restore, spark, data_folder) for restore in (delivery, meter_file)],
    )


def restore_dataset_file(spark: SparkSession, data_folder: str, dataset: str) -> str:
    """Restore one dataset file and return its path."""
    path = new_target_path(spark, dataset)
    restore_parts(
        read_table(spark, data_folder, "dataset_lines").filter(
            F.col("dataset") == dataset
        ),
        path,
    )
    return path


def restore_weather_folder(spark: SparkSession, data_folder: str) -> str:
    """Restore the weather documents and return their folder."""
    folder = create_scratch_folder(spark, "weather")
    restore_documents(read_table(spark, data_folder, "weather_files"), folder)
    return folder


def restore_listing_folder(spark: SparkSession, data_folder: str) -> str:
    """Restore the listing pages and return their folder."""
    folder = create_scratch_folder(spark, "listing")
    pages = read_table(spark, data_folder, "listing_pages")
    restore_documents(
        pages.withColumn("file_path", F.format_string("page_%d.xml", "page_no")), folder
    )
    return folder
