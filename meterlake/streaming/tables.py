"""Tables maintained by streaming jobs: keyed readings, latest readings and windowed aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.analytics.consumption import electricity_meters
from meterlake.functions.times import (
    HOUR,
    QUARTER_HOUR,
    day_key,
    epoch_seconds,
    hour_key,
    period_start,
    add_seconds,
)
from meterlake.ingest.messages import (
    ROUTES,
    minute_window,
    partition_day,
    route_messages,
    get_valid_messages,
)
from meterlake.operators.keyed import first_per_key
from meterlake.schemas import READING_KEY
from meterlake.sinks.partitioned import PartitionedTable, hash_shard
from meterlake.sources.meter_file import MeterFileWatcher
from meterlake.storage import held
from meterlake.streaming.message_log import start_deduplicated_stream
from meterlake.streaming.runner import start

_ORDER_COLUMNS = ("publish_time", "message_id")


def keyed_readings(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_keyed_insert`, partitioned by reading day."""
    ddl = "meter_id string, datetime timestamp, consumption double, message_id bigint, publish_time timestamp"
    return PartitionedTable(spark, table_path, StructType.fromDDL(ddl))


def _is_published_earlier(incoming: Column, stored: Column) -> Column:
    incoming_key, stored_key = (
        F.struct(*(row[name].alias(name) for name in _ORDER_COLUMNS))
        for row in (incoming, stored)
    )
    return incoming_key < stored_key


def start_keyed_insert(
    messages: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Store the earliest published message for each meter and reading time, regardless of arrival order.

    New keys are appended. A daily partition is rewritten only when an earlier message arrives after a later one.
    """
    table = keyed_readings(messages.sparkSession, table_path)

    def write_batch(batch_df: DataFrame, _batch_name: str) -> None:
        earliest_df = first_per_key(batch_df, READING_KEY, _ORDER_COLUMNS).withColumn(
            "day", day_key(F.col("datetime"))
        )
        table.upsert(earliest_df, READING_KEY, _is_published_earlier, time="datetime")

    return start(get_valid_messages(messages), write_batch, checkpoint_dir, interval)


def _start_upserts(
    aggregated_df: DataFrame,
    stored: PartitionedTable,
    key_column: str,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into a table.

    Spark keeps the aggregates in its state store and emits only the keys that received input. Each emitted row is
    the full result for its key, so replaying a batch after a restart is idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_name: str) -> None:
        # Materialize the batch once, since each evaluation would update the state store again.
        with held(batch_df) as updates_df:
            stored.upsert(updates_df, [key_column])

    stored.create()
    return start(aggregated_df, write_batch, checkpoint_dir, interval, "update")


def last_readings(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_last_reading`, sharded by a hash of the meter ID."""
    ddl = "meter_id string, last_reading timestamp, last_consumption double, last_heard timestamp"
    return PartitionedTable(spark, table_path, StructType.fromDDL(ddl), "shard")


def start_last_reading(
    messages: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
    num_shards: int = 16,
) -> StreamingQuery:
    """Maintain a plain Parquet table with each meter's latest reading and latest publish time.

    A micro-batch reads and rewrites only the shards for its meters. An older reading that arrives late can only
    change ``last_heard``. A table must always use the same checkpoint directory and ``num_shards``.
    """
    latest_reading = F.max(F.struct("datetime", *_ORDER_COLUMNS, "consumption")).alias(
        "newest"
    )
    per_meter_df = (
        get_valid_messages(messages)
        .groupBy("meter_id")
        .agg(latest_reading, F.max("publish_time").alias("last_heard"))
    )
    output_df = per_meter_df.select(
        "meter_id",
        F.col("newest.datetime").alias("last_reading"),
        F.col("newest.consumption").alias("last_consumption"),
        "last_heard",
        hash_shard("meter_id", num_shards).alias("shard"),
    )
    return _start_upserts(
        output_df,
        last_readings(messages.sparkSession, table_path),
        "meter_id",
        checkpoint_dir,
        interval,
    )


def minute_delays(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_minute_delays`, partitioned by day."""
    ddl = "message_count bigint, mean_delay double, longest_delay bigint, last_reading timestamp"
    return PartitionedTable(
        spark, table_path, StructType.fromDDL(f"window_start timestamp, {ddl}")
    )


def start_minute_delays(
    messages: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track feed latency, in seconds from reading time to publish time, for each publish minute.

    All valid messages are counted, including redeliveries. State grows by one row per minute regardless of the
    number of meters, so no watermark is needed and late messages always count toward their publish minute.
    """
    delay = epoch_seconds(F.col("publish_time")) - epoch_seconds(F.col("datetime"))
    per_minute_df = (
        get_valid_messages(messages)
        .groupBy(minute_window(F.col("publish_time")))
        .agg(
            F.count("*").alias("message_count"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("longest_delay"),
            F.max("datetime").alias("last_reading"),
        )
    )
    output_df = per_minute_df.withColumns(
        {"window_start": F.col("window.start"), "day": partition_day(F.col("window"))}
    )
    table = minute_delays(messages.sparkSession, table_path)
    return _start_upserts(
        output_df.drop("window"), table, "window_start", checkpoint_dir, interval
    )


def _with_window_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", hour_key(F.col("window_start")))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def minute_route_counts(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_minute_route_counts`, partitioned by day."""
    ddl = "window_start timestamp, enriched bigint, unknown_meter bigint, malformed bigint, late bigint"
    return PartitionedTable(spark, table_path, StructType.fromDDL(ddl))


def start_minute_route_counts(
    messages: DataFrame,
    meter_file: str,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
    late_seconds: int = HOUR,
) -> StreamingQuery:
    """For each publish minute, count messages by route and those published over ``late_seconds`` after their reading.

    Uses the same routing as ingest: a replaced meter file takes effect from the next micro-batch.
    """
    meter_watcher = MeterFileWatcher(meter_file)
    table = minute_route_counts(messages.sparkSession, table_path)
    is_late = F.col("publish_time") > add_seconds(F.col("datetime"), late_seconds)
    agg_exprs = [
        *(F.count_if(F.col("route") == route).alias(route) for route in ROUTES),
        F.count_if(is_late).alias("late"),
    ]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        known_meters = meter_watcher.entries(batch_df.sparkSession).select("meter_id")
        counts_df = (
            route_messages(
                batch_df, known_meters, meter_watcher.fits(batch_df.sparkSession)
            )
            .groupBy(minute_window(F.col("publish_time")))
            .agg(*agg_exprs)
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "day": partition_day(F.col("window")),
                }
            )
        )
        table.accumulate(
            counts_df.drop("window"),
            ["window_start"],
            _sum_columns(*ROUTES, "late"),
            batch_name,
        )

    return start(messages, write_batch, checkpoint_dir, interval)


def quarter_hour_totals(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_quarter_hour_totals`, partitioned by window start hour."""
    ddl = "meter_id string, window_start timestamp, message_count bigint, total double, peak double"
    return PartitionedTable(spark, table_path, StructType.fromDDL(ddl), "hour")


def _aggregate_by_quarter_hour(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "meter_id", period_start(F.col("datetime"), QUARTER_HOUR).alias("window_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.sum("consumption").alias("total"),
        F.max("consumption").alias("peak"),
    )


def start_quarter_hour_totals(
    messages: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each meter's consumption into 15-minute windows. Late messages update their reading's window."""
    table = quarter_hour_totals(messages.sparkSession, table_path)
    agg_exprs = [*_sum_columns("message_count", "total"), F.max("peak").alias("peak")]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.accumulate(
            _with_window_hour(_aggregate_by_quarter_hour(batch_df)),
            ["meter_id", "window_start"],
            agg_exprs,
            batch_name,
        )

    return start_deduplicated_stream(messages, write_batch, checkpoint_dir, interval)


def sliding_site_load(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_sliding_site_load`, partitioned by window start hour."""
    ddl = (
        "record_number string, window_start timestamp, kwh double, message_count bigint"
    )
    return PartitionedTable(spark, table_path, StructType.fromDDL(ddl), "hour")


def start_sliding_site_load(
    messages: DataFrame,
    meter_file: str,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each site's electricity consumption over one-hour windows that slide every 15 minutes."""
    spark = messages.sparkSession
    meter_watcher = MeterFileWatcher(meter_file)
    table = sliding_site_load(spark, table_path)
    agg_exprs = _sum_columns("kwh", "message_count")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        site_load_df = (
            _aggregate_by_quarter_hour(batch_df)
            .join(electricity_meters(meter_watcher.entries(spark)), "meter_id")
            .groupBy("record_number", F.window("window_start", "1 hour", "15 minutes"))
            .agg(
                F.sum(F.col("total") * F.col("kwh_factor")).alias("kwh"),
                *_sum_columns("message_count"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        table.accumulate(
            _with_window_hour(site_load_df),
            ["record_number", "window_start"],
            agg_exprs,
            batch_name,
        )

    return start_deduplicated_stream(messages, write_batch, checkpoint_dir, interval)
