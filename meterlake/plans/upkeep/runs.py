"""Table maintenance runs. Each uses a working copy, leaving the data folder unchanged."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analytics.consumption import table_summary
from meterlake.functions.times import day_key
from meterlake.ingest import readings as reading_rules
from meterlake.ingest.enrich import outdated_attributes, unknown_meter_readings
from meterlake.ingest.messages import ENRICHED, get_valid_messages
from meterlake.ingest.register import get_register_entries
from meterlake.jobs import deliveries, history, layout, register
from meterlake.plans import raw_files
from meterlake.plans.raw_files import new_target_path
from meterlake.schemas import NARROW_COLUMNS
from meterlake.sinks.parquet import write_new_table
from meterlake.sinks.partitioned import PartitionedTable
from meterlake.sources.tables import read_table, table_path
from meterlake.streaming import ingest as stream_ingest
from meterlake.streaming.message_log import VALID_MESSAGE_SCHEMA

MORNING_AFTER_DELIVERY = datetime(2017, 6, 3, 6, tzinfo=UTC)
FIRST_TOTALS_BUILD = datetime(2017, 5, 25, tzinfo=UTC)


def nightly_ingest_and_overview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Append the delivery to the wide table and show which meters have stopped reporting."""
    wide_path = new_target_path(spark, "wide")
    layout.copy_table(spark, table_path(data_folder, "wide_readings"), wide_path)
    delivery_glob, meter_file = raw_files.restore_ingest_inputs(spark, data_folder)
    return deliveries.nightly_run(
        spark, delivery_glob, meter_file, wide_path, MORNING_AFTER_DELIVERY
    )


def dedupe_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate readings by meter and timestamp, keeping the first loaded and reporting duplicates and conflicts."""
    return reading_rules.dedupe_readings(read_table(spark, data_folder, "readings"))


def insert_new_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Insert the delivery's new readings into the history table and return them."""
    history_path = new_target_path(spark, "history")
    write_new_table(
        read_table(spark, data_folder, "readings").select(*NARROW_COLUMNS), history_path
    )
    return history.insert_new_readings(
        read_table(spark, data_folder, "reading_lines"), history_path
    )


def upsert_corrected_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the delivery into the keyed history table and return the inserted or updated readings."""
    history_path = new_target_path(spark, "history")
    history.build_keyed_history(
        read_table(spark, data_folder, "readings"), history_path
    )
    return history.upsert_corrected_readings(
        read_table(spark, data_folder, "reading_lines"), history_path
    )


def incremental_daily_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build daily totals from the earlier loads, then update them incrementally with the last week's loads."""
    readings = read_table(spark, data_folder, "readings")
    totals = history.DailyTotals(spark, new_target_path(spark, "daily_totals"))
    totals.update(readings, loaded_before=FIRST_TOTALS_BUILD)
    totals.update(readings)
    return totals.read()


def upsert_meter_register(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the newer meter file into the register and return the changes."""
    register_path = table_path(data_folder, "meters")
    meter_file = raw_files.meter_file(spark, data_folder)
    return register.upsert_meter_register(
        spark, register_path, meter_file, new_target_path(spark, "register")
    )


def refresh_wide_attributes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Refresh the wide table from the register and return the number of changed rows per meter."""
    entries = get_register_entries(read_table(spark, data_folder, "meters"))
    layout.refresh_wide_table(
        spark,
        table_path(data_folder, "wide_readings"),
        entries,
        new_target_path(spark, "wide"),
    )
    return outdated_attributes(read_table(spark, data_folder, "wide_readings"), entries)


def copy_and_cluster_by_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write a copy of the wide table clustered by time and return its daily summary."""
    clustered_path = new_target_path(spark, "wide_by_time")
    layout.cluster_by_time(
        spark, table_path(data_folder, "wide_readings"), clustered_path
    )
    return table_summary(spark.read.parquet(clustered_path))


def refile_by_reading_day(spark: SparkSession, data_folder: str) -> DataFrame:
    """Repartition messages from publish day to reading day and report the moves between partitions."""
    messages = get_valid_messages(read_table(spark, data_folder, "meter_messages"))
    by_publish_day = PartitionedTable(
        spark, new_target_path(spark, "by_publish_day"), VALID_MESSAGE_SCHEMA
    )
    by_publish_day.append_once(
        messages.withColumn("day", day_key(F.col("publish_time"))), "archive"
    )
    by_reading_day = layout.refile_by_reading_day(
        by_publish_day, new_target_path(spark, "by_reading_day")
    )
    return layout.moves_between_days(by_reading_day.read())


def reprocess_unknown_meters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reprocess messages from unregistered meters against the newer meter file and return each one's status."""
    messages, meters = (
        read_table(spark, data_folder, name) for name in ("meter_messages", "meters")
    )
    tables = stream_ingest.RouteTables(
        spark, new_target_path(spark, "wide"), keep_envelope=True
    )
    unmatched_readings = tables.with_day(
        unknown_meter_readings(get_valid_messages(messages), meters)
    )
    tables.unknown_meter.append_once(unmatched_readings, "archive")
    stream_ingest.reprocess_unknown_meters(
        tables, raw_files.meter_file(spark, data_folder)
    )
    status = F.when(F.col("route") == ENRICHED, "recovered").otherwise("still_unknown")
    return tables.read().select(
        "message_id",
        "datetime",
        "consumption",
        "meter_id",
        status.alias("status"),
        "day",
        "record_name",
        "sensor_type",
    )
