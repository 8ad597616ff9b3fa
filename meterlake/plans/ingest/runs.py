"""File-based jobs, run against the archived delivery, meter file, datasets and listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analytics.audits import files_to_fetch
from meterlake.ingest import register
from meterlake.ingest.datasets import generate_readings, header_line
from meterlake.ingest.messages import parse_messages
from meterlake.jobs import datasets, deliveries, transfer
from meterlake.jobs import register as register_jobs
from meterlake.plans import raw_files
from meterlake.plans.raw_files import new_target_path
from meterlake.schemas import WIDE_COLUMNS
from meterlake.sinks.jdbc import DatabaseTable, embedded_database
from meterlake.sources.meter_file import read_meter_table
from meterlake.sources.tables import read_table
from meterlake.sources.text import read_lines

NARROW_DATASET = "large_narrow"
WIDE_DATASET = "large_wide"
DATASET_SEED = 42


def ingest_batch(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest the delivery into a wide table and return the table."""
    table_path = new_target_path(spark, "wide")
    reading_files, meter_file = raw_files.restore_ingest_inputs(spark, data_folder)
    deliveries.ingest_batch(spark, reading_files, meter_file, table_path)
    return spark.read.parquet(table_path)


def rejected_reading_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Quarantine the delivered lines that ingest rejects and return the quarantine table."""
    table_path = new_target_path(spark, "quarantine")
    deliveries.quarantine_lines(
        read_table(spark, data_folder, "reading_lines"), table_path
    )
    return spark.read.parquet(table_path)


def validate_meter_file(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ingest validation outcome for each line of the meter file."""
    return register.validate_meter_file(read_table(spark, data_folder, "meter_lines"))


def meter_file_entries(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the meter file into the meters and attribute values that ingest uses."""
    return register.parse_meter_file(read_table(spark, data_folder, "meter_lines"))


def snapshot_metadata(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write a snapshot of the meter file and read it back using its header."""
    snapshot_path = new_target_path(spark, "meters.csv")
    register_jobs.snapshot_metadata(
        spark, raw_files.meter_file(spark, data_folder), snapshot_path
    )
    return read_meter_table(spark, snapshot_path)


def enrich_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backfill a wide table from historical narrow readings and return its main columns."""
    readings_df, meters_df = (
        read_table(spark, data_folder, name) for name in ("readings", "meters")
    )
    table_path = new_target_path(spark, "wide")
    deliveries.backfill_wide_table(readings_df, meters_df, table_path)
    return spark.read.parquet(table_path).select(
        "datetime",
        "consumption",
        "meter_id",
        "sensor_type",
        "unit",
        "record_name",
        "street_address",
        "multiplier",
    )


def unknown_meter_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write stored readings with no matching meter in the register to a separate table and return them."""
    readings_df, meters_df = (
        read_table(spark, data_folder, name) for name in ("readings", "meters")
    )
    table_path = new_target_path(spark, "unknown_meters")
    deliveries.park_unknown_readings(readings_df, meters_df, table_path)
    return spark.read.parquet(table_path).select("meter_id", "datetime", "consumption")


def encode_replay_messages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write historical readings as wire messages and return each payload with its decoded fields."""
    replay_path = new_target_path(spark, "replay")
    deliveries.write_replay_messages(
        read_table(spark, data_folder, "readings"), replay_path
    )
    decoded_df = parse_messages(
        read_lines(spark, replay_path).select(F.col("line").alias("payload"))
    )
    return decoded_df.select(
        "meter_id",
        F.substring_index("payload", ";", 1).alias("time_text"),
        "consumption",
        "payload",
    )


def load_dataset(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the narrow and wide tables from their dataset files and return their union."""

    def load_table(dataset: str) -> DataFrame:
        table_path = new_target_path(spark, dataset)
        datasets.load_dataset(
            spark,
            raw_files.restore_dataset_file(spark, data_folder, dataset),
            dataset,
            table_path,
        )
        return spark.read.parquet(table_path).select(
            F.lit(dataset).alias("dataset"), "*"
        )

    return load_table(WIDE_DATASET).unionByName(
        load_table(NARROW_DATASET), allowMissingColumns=True
    )


def load_keyed_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Insert the wide dataset into a typed, keyed table and return the table."""
    table_path = new_target_path(spark, "keyed")
    datasets.load_keyed_table(
        spark,
        raw_files.restore_dataset_file(spark, data_folder, WIDE_DATASET),
        table_path,
    )
    return spark.read.parquet(table_path)


def load_relational_database(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the narrow dataset into an embedded database and read it back. Tasks can only connect in local mode."""
    table = DatabaseTable(embedded_database(spark), "readings")
    datasets.load_relational_database(
        spark, raw_files.restore_dataset_file(spark, data_folder, NARROW_DATASET), table
    )
    return table.read(spark)


def export_readings_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the wide table to CSV and return its data lines split into time, consumption and other attributes."""
    export_path = new_target_path(spark, "export")
    datasets.export_readings_csv(
        read_table(spark, data_folder, "wide_readings"), export_path
    )
    parts = F.split("line", ",", 3)
    return (
        read_lines(spark, export_path)
        .filter(F.col("line") != header_line(WIDE_COLUMNS))
        .select(
            parts[0].alias("time_text"),
            parts[1].cast("double").alias("consumption"),
            parts[2].alias("attributes"),
        )
    )


def generate_benchmark_dataset(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write narrow and wide benchmark datasets with the narrow table's row count and return the generated rows."""
    meters_df = read_table(spark, data_folder, "meters")
    row_count = read_table(spark, data_folder, "readings").count()
    for name, is_wide in (("generated_narrow", False), ("generated_wide", True)):
        datasets.generate_dataset(
            meters_df,
            new_target_path(spark, name),
            row_count,
            is_wide,
            seed=DATASET_SEED,
        )
    generated_df = generate_readings(
        meters_df, row_count, datasets.DATASET_START, DATASET_SEED
    )
    return generated_df.select(
        "datetime", "consumption", "meter_id", "sensor_type", "unit", "record_name"
    )


def build_transfer_manifest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a transfer manifest from the saved listing pages and read it back."""
    manifest_path = new_target_path(spark, "manifest")
    transfer.build_transfer_manifest(
        spark, raw_files.restore_listing_folder(spark, data_folder), manifest_path
    )
    return transfer.read_manifest(spark, manifest_path)


def build_refetch_manifest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build and read back a manifest of listed files that are missing from the delivery or differ in version."""
    pages_df, lines_df = (
        read_table(spark, data_folder, name)
        for name in ("listing_pages", "reading_lines")
    )
    manifest_path = new_target_path(spark, "manifest")
    transfer.write_manifest(
        files_to_fetch(pages_df, lines_df, raw_files.SOURCE_URL), manifest_path
    )
    return transfer.read_manifest(spark, manifest_path)
