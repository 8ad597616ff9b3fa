"""Dashboard queries: data freshness, meter listings and per-meter readings.

Input tables may use any naming profile.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.times import (
    DAY,
    LOCAL_ZONE,
    age_days,
    as_utc,
    date_of,
    timestamp_literal,
    lookback,
    add_seconds,
    timestamp_at_hour,
    truncate_to_seconds,
)
from meterlake.operators.filters import filter_meter, filter_time_range
from meterlake.operators.projection import with_native_names

STALE_DAYS = 7

_SENSOR_KEY = ("record_name", "sensor_type", "meter_id")
_REPORT_ORDER = ("record_name", "meter_id", "sensor_type")


def sensor_slug(sensor_type: Column) -> Column:
    """Convert a sensor type to a URL slug by removing its spaces."""
    return F.replace(sensor_type, F.lit(" "), F.lit(""))


def last_reading_per_meter(readings: DataFrame) -> DataFrame:
    """Return the latest reading time for each meter, ordered by meter id."""
    by_meter = with_native_names(readings).groupBy("meter_id")
    return by_meter.agg(F.max("datetime").alias("last_reading")).orderBy("meter_id")


def last_reading_per_sensor(wide: DataFrame) -> DataFrame:
    """Return the latest reading time per business, meter and sensor type."""
    by_sensor = with_native_names(wide).groupBy(*_REPORT_ORDER)
    return by_sensor.agg(F.max("datetime").alias("last_reading")).orderBy(*_SENSOR_KEY)


def _aggregate_sensor_activity(wide: DataFrame) -> DataFrame:
    return (
        with_native_names(wide)
        .groupBy(*_SENSOR_KEY)
        .agg(
            F.count("*").alias("row_count"),
            truncate_to_seconds(F.max("datetime")).alias("last_reading"),
        )
    )


def meter_status(wide: DataFrame, as_of: datetime, days: int = STALE_DAYS) -> DataFrame:
    """Return the row count, last reading and its age per business and meter, flagging ages of ``days`` or more."""
    age = age_days(F.col("last_reading"), timestamp_literal(as_of))
    return (
        _aggregate_sensor_activity(wide)
        .withColumns({"age_days": age, "flagged": age >= days})
        .orderBy(*_REPORT_ORDER)
    )


def meter_overview(
    wide: DataFrame, as_of: datetime, days: int = STALE_DAYS
) -> DataFrame:
    """Return :func:`meter_status` with a link to each meter's analysis, for the analyst landing page."""
    link = F.concat_ws(
        "/", F.lit("/analysis"), sensor_slug(F.col("sensor_type")), "meter_id"
    )
    return meter_status(wide, as_of, days).drop("row_count").withColumn("link", link)


def stale_meters(wide: DataFrame, as_of: datetime, days: int = STALE_DAYS) -> DataFrame:
    """Build the daily error report of meters whose last reading is strictly more than ``days`` old."""
    stale = _aggregate_sensor_activity(wide).filter(
        F.col("last_reading") < timestamp_literal(lookback(as_of, days))
    )
    return stale.drop("row_count").orderBy(*_REPORT_ORDER)


def stale_report_backfill(
    readings: DataFrame,
    first_day: date,
    last_day: date,
    hour: int = 8,
    days: int = STALE_DAYS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Backfill the daily error report, using only the data loaded as of each day's run time.

    All days are computed in one pass: readings are aggregated to the latest per meter and first report day
    that includes them, and the running maximum is forward-filled until the meter's next load.
    """
    load_day = date_of(F.col("loaded_at"), zone)
    visible_from = F.date_add(
        load_day,
        (F.col("loaded_at") > timestamp_at_hour(load_day, zone, hour)).cast("int"),
    )
    loads = (
        readings.filter(
            F.col("loaded_at") <= timestamp_at_hour(F.lit(last_day), zone, hour)
        )
        .groupBy("meter_id", F.greatest(visible_from, F.lit(first_day)).alias("since"))
        .agg(F.max("datetime").alias("newest"))
    )
    meter_window = Window.partitionBy("meter_id").orderBy("since")
    validity_periods = loads.withColumns(
        {
            "last_reading": truncate_to_seconds(F.max("newest").over(meter_window)),
            "until": F.coalesce(
                F.date_sub(F.lead("since").over(meter_window), 1), F.lit(last_day)
            ),
        }
    )
    run_time = timestamp_at_hour(F.col("report_day"), zone, hour)
    return (
        validity_periods.filter(F.col("since") <= F.col("until"))
        .select(
            F.explode(F.sequence("since", "until")).alias("report_day"),
            "meter_id",
            "last_reading",
        )
        .filter(F.col("last_reading") < add_seconds(run_time, -days * DAY))
        .withColumn("age_days", age_days(F.col("last_reading"), run_time))
    )


def _distinct_sensors(wide: DataFrame) -> DataFrame:
    return with_native_names(wide).select(*_REPORT_ORDER).distinct()


def meter_directory(wide: DataFrame) -> DataFrame:
    """List each business with the meters and sensor types it has readings for."""
    return _distinct_sensors(wide).orderBy(*_REPORT_ORDER)


def business_names(wide: DataFrame) -> DataFrame:
    """List the business names a client can choose from at sign-up, in ascending order."""
    return (
        with_native_names(wide).select("record_name").distinct().orderBy("record_name")
    )


def sensors_per_business(wide: DataFrame) -> DataFrame:
    """Serialize each business's meters to the delimited ``meter_id;sensor_type|`` list stored on accounts.

    Readings are reduced to distinct sensors first, so group size is bounded by the output string.
    """
    pairs = F.sort_array(F.collect_list(F.struct("meter_id", "sensor_type")))
    encoded = F.transform(
        pairs,
        lambda pair: F.concat(
            pair["meter_id"], F.lit(";"), pair["sensor_type"], F.lit("|")
        ),
    )
    return (
        _distinct_sensors(wide)
        .groupBy("record_name")
        .agg(
            F.count("*").alias("sensor_count"),
            F.array_join(encoded, "").alias("sensors"),
        )
        .orderBy("record_name")
    )


def meter_series(
    readings: DataFrame, meter_id: str, anchor: datetime, days: int = 7
) -> DataFrame:
    """Return one meter's readings since ``days`` before ``anchor``, in time order, regardless of sensor type."""
    recent = filter_time_range(
        filter_meter(with_native_names(readings), meter_id),
        start=lookback(anchor, days),
    )
    # The partition id salts the sort key, so large numbers of identical rows can be split across tasks.
    return recent.select("datetime", "consumption").orderBy(
        "datetime", "consumption", F.spark_partition_id()
    )


def meter_history(readings: DataFrame, meter_id: str) -> DataFrame:
    """Return all of a meter's readings in time order. The id filter is pushed down to the scan for data skipping."""
    meter_readings = filter_meter(with_native_names(readings), meter_id).select(
        "meter_id", "datetime", "consumption"
    )
    return meter_readings.orderBy("datetime", "consumption", F.spark_partition_id())


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object],
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL statement against catalog tables and ``tables``. ``:name`` parameters are bound, never interpolated.

    ``tables`` are registered as temp views only while the statement is resolved; shadowed views are then restored.
    """
    values = {
        name: as_utc(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    with ExitStack() as cleanup:
        for name, table in (tables or {}).items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                cleanup.callback(spark.table(name).createOrReplaceTempView, name)
            else:
                cleanup.callback(spark.catalog.dropTempView, name)
            table.createOrReplaceTempView(name)
        return spark.sql(statement, args=values)
