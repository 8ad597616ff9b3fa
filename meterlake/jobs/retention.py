"""Enforce retention on an append-only store by rolling up expired readings into an hourly archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.functions.times import (
    HOUR,
    as_utc,
    day_key,
    timestamp_literal,
    period_start,
)
from meterlake.ingest.readings import repartition_by_meter_day
from meterlake.operators.projection import with_native_names
from meterlake.schemas import READING_KEY
from meterlake.sinks.parquet import (
    append_table,
    rebalance_for_write,
    require_appendable,
)
from meterlake.sinks.partitioned import PartitionedTable
from meterlake.sinks.rewrite import DeletionLedger, ParquetTable, turn


def hourly_archive(spark: SparkSession, archive: str) -> PartitionedTable:
    """Return the archive table of total consumption and reading count per meter and UTC hour, partitioned by day."""
    schema_ddl = (
        "meter_id string, datetime timestamp, consumption double, reading_count bigint"
    )
    return PartitionedTable(spark, archive, StructType.fromDDL(schema_ddl))


def append_by_reading_day(readings: DataFrame, table: str) -> None:
    """Append a load to a table partitioned by UTC reading day, the layout that makes expiry cheapest."""
    spark = readings.sparkSession
    with turn(spark, table):
        require_appendable(spark, table, readings.columns, ["day"])
        append_table(
            rebalance_for_write(
                readings.withColumn("day", day_key(F.col("datetime"))), "day"
            ),
            table,
            ["day"],
        )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    hourly_groups = repartition_by_meter_day(readings).groupBy(
        "meter_id", "day", period_start(F.col("datetime"), HOUR).alias("datetime")
    )
    totals = hourly_groups.agg(
        F.sum("consumption").alias("consumption"), F.count("*").alias("reading_count")
    )
    return totals.withColumn("day", day_key(F.col("datetime")))


def _list_partitions_through(
    spark: SparkSession, table: str, cutoff: datetime
) -> list[str]:
    cutoff_partition = "day=" + as_utc(cutoff).date().isoformat().replace("-", "")
    return [
        f"/{entry.name}"
        for entry in storage.listing(spark, table)
        if "day=" < entry.name <= cutoff_partition
    ]


def expire_readings(
    spark: SparkSession,
    table: str,
    archive: str,
    cutoff: datetime,
    by_reading_day: bool = False,
) -> None:
    """Delete readings older than ``cutoff`` from a table and add them to the hourly totals in the archive.

    The table may be narrow or wide, with any partitioning. Only partitions containing expired readings are
    rewritten; an unpartitioned table is rewritten in full. Set ``by_reading_day`` if the ``day`` partition is the
    reading day, so that later partitions are pruned. A catalog table keeps its bucketing but does not track expired
    keys, so a reading that is reinserted after expiry is treated as late-arriving.

    Late-arriving readings are added to their archived hour on the next run. Deletion and archiving are one
    recoverable operation: after an interruption, a rerun completes it, preserves rows loaded in the meantime, and
    does not double count.
    """
    storage.require_disjoint_paths(spark, table, archive)
    archive_table = hourly_archive(spark, archive)
    agg_exprs = [
        F.sum(column).alias(column) for column in ("consumption", "reading_count")
    ]
    ledger = DeletionLedger(
        archive,
        lambda totals, name: archive_table.accumulate(
            totals, READING_KEY, agg_exprs, name
        ),
    )
    source_table = ParquetTable(spark, table, ledger)
    is_expired = F.col("datetime") < timestamp_literal(cutoff)
    archive_table.create()
    if not source_table.has_files:
        return
    if by_reading_day and source_table.partition_by[:1] != ["day"]:
        raise ValueError(f"{table} is not filed by day")
    scan_dirs = (
        _list_partitions_through(spark, table, cutoff) if by_reading_day else [""]
    )
    if partition_dirs := scan_dirs and source_table.folders_of(
        source_table.search(scan_dirs).filter(is_expired)
    ):
        df = source_table.read(partition_dirs)
        retained_df = df.filter(~is_expired | F.col("datetime").isNull())
        source_table.replace(
            partition_dirs,
            df,
            retained_df,
            _aggregate_hourly(with_native_names(df.filter(is_expired))),
        )


def union_tiers(readings: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Union archived totals (tier ``hourly``) and stored readings (tier ``raw``) into the full history."""
    columns = ("meter_id", "datetime", "consumption")
    raw_df = with_native_names(readings).select(
        F.lit("raw"), *columns, F.lit(1).cast("long")
    )
    return archived_df.select(
        F.lit("hourly").alias("tier"), *columns, "reading_count"
    ).union(raw_df)
