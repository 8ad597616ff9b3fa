"""Incrementally update the reading history and its aggregates as overlapping batches arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from meterlake import storage
from meterlake.analytics.consumption import daily_totals
from meterlake.analytics.sketches import daily_meter_sketches
from meterlake.functions.times import LOCAL_ZONE, date_of, day_key, is_on_dates
from meterlake.ingest.readings import (
    dedupe_keep_last_load,
    filter_new_readings,
    parse_readings,
)
from meterlake.operators.filters import filter_time_range
from meterlake.operators.keyed import first_per_key, last_per_key
from meterlake.operators.projection import conform_to_schema, with_native_names
from meterlake.schemas import (
    NARROW_COLUMNS,
    NARROW_SCHEMA,
    READING_KEY,
    apply_naming_profile,
)
from meterlake.session import cached
from meterlake.sinks.parquet import (
    append_table,
    create_table,
    rebalance_for_write,
    write_new_table,
    overwrite_table,
    require_appendable,
)
from meterlake.sinks.partitioned import STORED_ALIAS, PartitionedTable

_DELIVERY_ORDER = ("file_path", "line_no")

_TOTALS_SCHEMA = StructType(
    [
        StructField("meter_id", StringType()),
        StructField("reading_count", LongType()),
        StructField("total", DoubleType()),
        StructField("peak", DoubleType()),
    ]
)


def insert_ignore(
    incoming_df: DataFrame,
    table: str,
    schema: StructType,
    order_by: Sequence[str],
    profile: str = "native",
) -> DataFrame:
    """Append and return the readings whose key (time and meter) is not yet in the table.

    Duplicate keys are resolved by keeping the first row by ``order_by``. Existing rows are never updated. After an
    interruption, a rerun inserts only the keys that are still missing.
    """
    spark = incoming_df.sparkSession
    stored_schema = apply_naming_profile(schema, profile)
    require_appendable(spark, table, stored_schema.names)
    create_table(spark, table, schema, profile)
    existing_df = with_native_names(spark.read.schema(stored_schema).parquet(table))
    with cached(first_per_key(incoming_df, READING_KEY, order_by)) as deduped_df:
        new_readings = storage.materialize(filter_new_readings(deduped_df, existing_df))
    if not new_readings.isEmpty():
        append_table(conform_to_schema(new_readings, schema, profile), table)
    return new_readings


def insert_new_readings(lines: DataFrame, table: str) -> DataFrame:
    """Insert a batch's new keys into a narrow table, and return the inserted rows with their source file and line."""
    new_readings = insert_ignore(
        parse_readings(lines).accepted, table, NARROW_SCHEMA, _DELIVERY_ORDER
    )
    return new_readings.select(*READING_KEY, "consumption", *_DELIVERY_ORDER)


def keyed_history(spark: SparkSession, table: str) -> PartitionedTable:
    """Return the narrow table with one row per meter and time, partitioned by the UTC day of the reading."""
    return PartitionedTable(spark, table, NARROW_SCHEMA)


def _with_day_partition(readings: DataFrame) -> DataFrame:
    return readings.select(*NARROW_COLUMNS, day_key(F.col("datetime")).alias("day"))


def build_keyed_history(readings: DataFrame, table: str) -> None:
    """Create a :func:`keyed_history` from the append-only readings, with their corrections applied."""
    write_new_table(
        rebalance_for_write(
            _with_day_partition(dedupe_keep_last_load(readings)), "day"
        ),
        table,
        ["day"],
    )


def upsert_corrected_readings(lines: DataFrame, table: str) -> DataFrame:
    """Upsert a batch into a :func:`keyed_history`, keeping the last line per key, and return the changed rows."""
    history = keyed_history(lines.sparkSession, table)
    latest_df = last_per_key(
        parse_readings(lines).accepted, READING_KEY, _DELIVERY_ORDER
    )
    with cached(_with_day_partition(latest_df)) as incoming_df:
        changes = storage.materialize(
            history.changes(incoming_df, READING_KEY, time="datetime")
        )
    history.apply(changes, READING_KEY)
    return changes.select(
        *READING_KEY,
        F.when(F.col(STORED_ALIAS).isNull(), "inserted")
        .otherwise("updated")
        .alias("action"),
        "consumption",
        F.col(STORED_ALIAS)["consumption"].alias("old_consumption"),
    )


class DailyTotals:
    """A table of consumption per meter and local day, updated incrementally from the append-only readings.

    An update recomputes the days affected by new loads before advancing the watermark. Updates are therefore
    idempotent: rerunning a completed or interrupted update produces the same table.
    """

    def __init__(self, spark: SparkSession, table: str, zone: str = LOCAL_ZONE) -> None:
        self._spark = spark
        self._table = PartitionedTable(spark, table, _TOTALS_SCHEMA)
        self._progress = f"{table}/_loads_applied"
        self._zone = zone

    def read(self) -> DataFrame:
        """Return the stored totals."""
        return self._table.read().select(
            "meter_id", F.col("day").cast("date"), "reading_count", "total", "peak"
        )

    def update(
        self, readings: DataFrame, loaded_before: datetime | None = None
    ) -> list[date]:
        """Apply pending loads, up to ``loaded_before`` (exclusive) if given, and return the rewritten days."""
        eligible_df = filter_time_range(
            readings, end=loaded_before, inclusive=False, column="loaded_at"
        )
        day = date_of(F.col("datetime"), self._zone)
        latest_load_by_day = dict(
            self._unapplied(eligible_df)
            .groupBy(day)
            .agg(F.unix_micros(F.max("loaded_at")))
            .collect()
        )
        if not latest_load_by_day:
            return []
        days = sorted(latest_load_by_day)
        watermark = max(latest_load_by_day.values())
        affected_df = eligible_df.filter(
            is_on_dates(F.col("datetime"), days, self._zone)
        )
        totals = daily_totals(
            dedupe_keep_last_load(affected_df, self._zone), self._zone
        )
        self._table.overwrite(totals.withColumn("day", F.col("day").cast("string")))
        storage.write_marker(self._spark, f"{self._progress}/{watermark}")
        return days

    def _unapplied(self, readings: DataFrame) -> DataFrame:
        watermarks = [
            int(entry.name) for entry in storage.listing(self._spark, self._progress)
        ]
        return (
            readings.filter(
                F.col("loaded_at") > F.timestamp_micros(F.lit(max(watermarks)))
            )
            if watermarks
            else readings
        )


def store_meter_sketches(readings: DataFrame, table: str) -> None:
    """Write one sketch per day for estimating the number of distinct active meters over any date range."""
    overwrite_table(daily_meter_sketches(readings), table)
