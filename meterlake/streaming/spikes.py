"""Alerts for consumption spikes relative to a meter's recent peak."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from meterlake.functions.times import day_key
from meterlake.operators.ordered import SliceSpec, with_lookback
from meterlake.operators.skew import join_dimension
from meterlake.sinks.partitioned import DEFAULT_NUM_SHARDS, PartitionedTable, hash_shard
from meterlake.storage import held
from meterlake.streaming.message_log import (
    VALID_MESSAGE_SCHEMA,
    message_log,
    start_deduplicated_stream,
)

_ORDER_COLUMNS = ("publish_time", "message_id")
_RECENT_SCHEMA = StructType(
    [*VALID_MESSAGE_SCHEMA, StructField("first_heard", TimestampType())]
)


def find_spikes(messages: DataFrame, lookback: int, factor: float) -> DataFrame:
    """Return messages whose consumption exceeds ``factor`` times a positive ``recent_peak``.

    ``recent_peak`` is the maximum consumption over the meter's previous ``lookback`` messages.
    """

    def compute_recent_peak(window: WindowSpec) -> dict[str, Column]:
        has_full_window = F.lag("consumption", lookback).over(window).isNotNull()
        return {
            "recent_peak": F.when(
                has_full_window,
                F.max("consumption").over(window.rowsBetween(-lookback, -1)),
            )
        }

    # Messages in a backlog share one publish time, so slice them by ID as well. Null IDs sort first.
    tiebreaker = F.coalesce("message_id", F.lit(-math.inf))
    slice_spec = SliceSpec.measure(
        messages, ["meter_id"], F.unix_micros("publish_time"), tiebreaker
    )
    is_spike = (F.col("recent_peak") > 0) & (
        F.col("consumption") > factor * F.col("recent_peak")
    )
    return with_lookback(
        messages, slice_spec, _ORDER_COLUMNS, lookback, compute_recent_peak
    ).filter(is_spike)


def _get_latest_messages(messages: DataFrame, lookback: int) -> DataFrame:
    """Return each meter's latest ``lookback`` distinct messages, along with its earliest ``first_heard``."""
    # Spark also applies the row_number limit before the shuffle, so high-volume meters stay cheap.
    row_num = F.row_number().over(
        Window.partitionBy("meter_id").orderBy(*map(F.desc, _ORDER_COLUMNS))
    )
    latest_df = (
        messages.drop("first_heard")
        .distinct()
        .withColumn("place", row_num)
        .filter(F.col("place") <= lookback)
    )
    first_heard_df = messages.groupBy("meter_id").agg(
        F.min("first_heard").alias("first_heard")
    )
    return latest_df.drop("place").join(first_heard_df, "meter_id")


def _read_history_from_log(
    log: PartitionedTable, late_meters: DataFrame, lookback: int
) -> DataFrame:
    """Read the log for ``late_meters``, starting at least ``lookback`` messages before each meter's ``first_new``.

    The number of days scanned doubles until every meter has enough history or has no earlier messages.
    """
    first_day = late_meters.agg(day_key(F.min("first_new.publish_time"))).first()[0]
    if first_day is None:
        return log.read([])
    days, num_prior_days = log.partitions(), 1
    while True:
        scan_days = days[max(0, days.index(first_day) - num_prior_days) :]
        history_df = join_dimension(log.read(scan_days), late_meters, ["meter_id"])
        prior_counts = (
            history_df.filter(F.struct(*_ORDER_COLUMNS) < F.col("first_new"))
            .groupBy("meter_id")
            .count()
        )
        incomplete_meters = late_meters.join(
            prior_counts.filter(F.col("count") >= lookback), "meter_id", "left_anti"
        )
        if (
            scan_days == days
            or incomplete_meters.filter(
                day_key(F.col("first_heard")) < scan_days[0]
            ).isEmpty()
        ):
            return history_df
        num_prior_days *= 2


def spike_alerts(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_spike_alerts`, partitioned by publish day."""
    ddl = "message_id bigint, meter_id string, datetime timestamp, consumption double, recent_peak double"
    return PartitionedTable(
        spark, table_path, StructType.fromDDL(f"{ddl}, publish_time timestamp")
    )


def start_spike_alerts(
    messages: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
    lookback: int = 24,
    factor: float = 4,
    num_shards: int = DEFAULT_NUM_SHARDS,
) -> StreamingQuery:
    """Maintain a table of :func:`find_spikes` results, evaluated in publish order regardless of arrival order.

    New messages are compared with each meter's latest ``lookback`` messages, which are stored in ``num_shards``
    shards. A micro-batch reads only the shards for its meters. A late message changes the lookback window of
    messages published after it, so only that meter is recomputed from the log. ``num_shards`` must stay the same
    for a given checkpoint directory.
    """
    spark = messages.sparkSession
    columns = VALID_MESSAGE_SCHEMA.names
    log = message_log(spark, checkpoint_dir)
    alerts = spike_alerts(spark, table_path)
    state_table = PartitionedTable(
        spark, f"{checkpoint_dir}/recent", _RECENT_SCHEMA, "shard"
    )
    sort_key = F.struct(*_ORDER_COLUMNS)

    def write_batch(batch_df: DataFrame, _batch_name: str) -> None:
        batch_days = log.partitions_of(batch_df)
        if not batch_days:
            return
        for table in (state_table, alerts):
            table.recover()
        shard = hash_shard("meter_id", num_shards).alias("shard")
        state_df = state_table.read(state_table.partitions_of(batch_df.select(shard)))
        first_new_df = batch_df.groupBy("meter_id").agg(
            F.min(sort_key).alias("first_new")
        )
        # Messages with null IDs may have been wrongly deduplicated in the state, so read those meters from the log too.
        needs_recompute = (sort_key >= F.col("first_new")) | (
            F.col("message_id").isNull() & F.col("first_heard").isNotNull()
        )
        grouped_state = first_new_df.join(state_df, "meter_id", "left").groupBy(
            "meter_id", "first_new"
        )
        with held(
            grouped_state.agg(
                F.bool_or(needs_recompute).alias("late"),
                F.min("first_heard").alias("first_heard"),
            )
        ) as meters:
            history_df = (
                state_df.join(meters, "meter_id", "left_semi")
                .select(*columns)
                .distinct()
            )
            combined_df = history_df.unionByName(batch_df.select(*columns))
            in_order_df = join_dimension(
                combined_df, meters.filter(~F.col("late")), ["meter_id"], "left_semi"
            )
            input_df = in_order_df.unionByName(
                _read_history_from_log(log, meters.filter("late"), lookback).select(
                    *columns
                )
            )
            existing_alerts = alerts.read(
                day for day in alerts.partitions() if day >= batch_days[0]
            )
            new_alerts = find_spikes(input_df, lookback, factor).withColumn(
                "day", day_key(F.col("publish_time"))
            )
            alerts.exchange(
                *(
                    df.join(meters, "meter_id").filter(sort_key >= F.col("first_new"))
                    for df in (existing_alerts, new_alerts)
                )
            )
        latest_df = _get_latest_messages(
            batch_df.withColumn("first_heard", F.col("publish_time")), lookback
        )
        state_table.fold_in(
            latest_df.select("*", shard), lambda df: _get_latest_messages(df, lookback)
        )

    return start_deduplicated_stream(messages, write_batch, checkpoint_dir, interval)
