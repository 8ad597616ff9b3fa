"""Read the Parquet tables in a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import MESSAGE_SCHEMA, REGISTER_SCHEMA, WIDE_SCHEMA
from meterlake.storage import listing

TABLE_SCHEMAS = {
    "readings": "meter_id string, datetime timestamp_ltz, consumption double, loaded_at timestamp_ltz",
    "wide_readings": WIDE_SCHEMA,
    "meters": REGISTER_SCHEMA,
    "accounts": (
        "account_id bigint, email string, full_name string, account_role string, business string, "
        "sensors string, confirmed_email boolean"
    ),
    "weather_places": "postal_code string, place_name string, latitude double, longitude double",
    # Raw input archive: files and messages exactly as received.
    "reading_lines": "file_path string, line_no bigint, line string",
    "meter_lines": "line_no bigint, line string",
    "dataset_lines": "line_no bigint, dataset string, line string",
    "meter_messages": MESSAGE_SCHEMA,
    "weather_files": "file_path string, postal_code string, body string",
    "listing_pages": "page_no bigint, body string",
}


def table_path(data_folder: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{data_folder}/{name}.parquet"


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_folder, name))


def read_tables(spark: SparkSession, data_folder: str) -> dict[str, DataFrame]:
    """Read all known tables present in a data folder, keyed by name."""
    existing_names = {item.name for item in listing(spark, data_folder)}
    return {
        name: read_table(spark, data_folder, name)
        for name in TABLE_SCHEMAS
        if f"{name}.parquet" in existing_names
    }
