"""Meter reporting sessions and inactivity alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.analytics.dashboard import STALE_DAYS
from meterlake.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    day_key,
    hour_key,
    timestamp_literal,
    add_seconds,
)
from meterlake.ingest.messages import parse_messages
from meterlake.operators.filters import filter_time_range, get_time_span
from meterlake.operators.sessions import merge_sessions, build_partial_sessions
from meterlake.session import cached
from meterlake.sinks.parquet import require_appendable
from meterlake.sinks.partitioned import PartitionedTable
from meterlake.streaming.message_log import start_deduplicated_stream
from meterlake.streaming.runner import start

_OPEN_PARTITION_PREFIX = "open-"
# Maximum number of meter IDs in an IN filter; larger sets use a join. Does not affect results.
MAX_LISTED_METERS = 1000


def reporting_sessions(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the table of per-meter sessions, partitioned by the hour of their current end time.

    Each message extends an open session, so all open sessions are in the last few hourly partitions.
    """
    ddl = "meter_id string, session_start timestamp, session_end timestamp, message_count bigint"
    return PartitionedTable(spark, table_path, StructType.fromDDL(ddl), "hour")


def _merge_sessions(
    sessions: PartitionedTable, messages: DataFrame, gap_seconds: int, batch_name: str
) -> None:
    """Merge messages into per-meter sessions, pruning hours that ended more than ``gap_seconds`` before the batch."""
    with cached(
        build_partial_sessions(messages, ["meter_id"], "publish_time", gap_seconds)
    ) as partial_sessions:
        time_span = get_time_span(partial_sessions, "session_start")
        if time_span is None:
            return
        sessions.recover()
        first_hour = f"{time_span[0] - timedelta(seconds=gap_seconds):%Y%m%d%H}"
        candidates_df = sessions.read(
            hour for hour in sessions.partitions() if hour >= first_hour
        )
        outdated_df = candidates_df.join(partial_sessions, "meter_id", "left_semi")
        merged_df = merge_sessions(
            outdated_df.drop("hour").unionByName(partial_sessions),
            ["meter_id"],
            gap_seconds,
        )
        sessions.exchange_once(
            outdated_df,
            merged_df.withColumn("hour", hour_key(F.col("session_end"))),
            batch_name,
        )


def start_reporting_sessions(
    messages: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
    gap_minutes: int = 90,
) -> StreamingQuery:
    """Sessionize each meter's messages, including open sessions. A late message may merge two sessions.

    Each micro-batch rewrites only the hourly partitions with changed sessions. An existing table with an
    incompatible layout is rejected.
    """
    sessions = reporting_sessions(messages.sparkSession, table_path)
    require_appendable(
        messages.sparkSession, table_path, sessions.data_schema.names, [sessions.column]
    )
    return start_deduplicated_stream(
        messages,
        lambda df, name: _merge_sessions(sessions, df, gap_minutes * MINUTE, name),
        checkpoint_dir,
        interval,
    )


def silence_alerts(spark: SparkSession, table_path: str) -> PartitionedTable:
    """Return the output table of :func:`start_silence_alerts`, partitioned by the day each alert was cleared.

    Open alerts are stored in separate ``open-<day raised>`` partitions, so reads can skip old cleared alerts.
    """
    ddl = "meter_id string, last_heard timestamp, raised_at timestamp, cleared_at timestamp"
    return PartitionedTable(spark, table_path, StructType.fromDDL(ddl))


def _aggregate_daily_activity(heard: DataFrame) -> DataFrame:
    return heard.groupBy("meter_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _compute_silence_alerts(
    heard: DataFrame, stream_time: datetime, days: int
) -> DataFrame:
    """Compute alerts from each meter's daily ``first`` and ``last`` message times, assuming ``heard`` is complete."""
    gaps_df = heard.select(
        "meter_id",
        F.col("last").alias("last_heard"),
        add_seconds(F.col("last"), days * DAY).alias("raised_at"),
        F.lead("first")
        .over(Window.partitionBy("meter_id").orderBy("first"))
        .alias("cleared_at"),
    )
    return gaps_df.filter(
        F.col("raised_at") < F.coalesce("cleared_at", timestamp_literal(stream_time))
    )


def _read_alerts_active_since(alerts: PartitionedTable, since: datetime) -> DataFrame:
    """Read alerts that are still open or were cleared at or after ``since``."""
    alerts_df = alerts.read(
        day
        for day in alerts.partitions()
        if day.startswith(_OPEN_PARTITION_PREFIX) or day >= f"{since:%Y%m%d}"
    )
    return alerts_df.filter(
        F.col("cleared_at").isNull() | (F.col("cleared_at") >= timestamp_literal(since))
    )


def _find_overdue_meters(
    heard: PartitionedTable, prev_time: datetime, stream_time: datetime, days: int
) -> DataFrame:
    """Find meters whose inactivity timeout may have expired between ``prev_time`` and ``stream_time``.

    Reads only the days on which those timeouts started, plus the next day to rule out meters that reported again.
    """
    start = prev_time - timedelta(days=days)
    end = stream_time - timedelta(days=days)
    first_day = f"{start:%Y%m%d}"
    last_day = f"{end + timedelta(days=1):%Y%m%d}"
    daily_df = _aggregate_daily_activity(
        heard.read(day for day in heard.partitions() if first_day <= day <= last_day)
    )
    return filter_time_range(
        _compute_silence_alerts(daily_df, stream_time, days), start, column="last_heard"
    ).select("meter_id")


def _find_resumed_meters(
    batch_activity: DataFrame, active_alerts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Find meters with a message that may fall in a known gap, or is so late that its timeout has already expired."""
    alert_status = active_alerts.groupBy("meter_id").agg(
        F.bool_or(F.isnull("cleared_at")), F.max("cleared_at")
    )
    joined_df = batch_activity.join(
        alert_status.toDF("meter_id", "is_open", "cleared_at"), "meter_id", "left"
    )
    may_overlap_gap = F.col("is_open") | (F.col("first") < F.col("cleared_at"))
    return joined_df.filter(
        may_overlap_gap | (F.col("last") < timestamp_literal(cutoff))
    ).select("meter_id")


def _recompute_alerts(
    alerts: PartitionedTable,
    heard: DataFrame,
    since: datetime,
    stream_time: datetime,
    days: int,
) -> None:
    """Recompute alerts for the meters in ``heard``, which must contain all their daily activity from ``since`` on.

    Before ``since``, only a meter's last message matters, and only if it raised an alert.
    """
    outdated_df = _read_alerts_active_since(alerts, since).join(
        heard, "meter_id", "left_semi"
    )
    prior_activity = outdated_df.filter(
        F.col("last_heard") < timestamp_literal(since)
    ).select("meter_id", "last_heard", "last_heard")
    recomputed_df = _compute_silence_alerts(
        heard.select("meter_id", "first", "last").union(prior_activity.distinct()),
        stream_time,
        days,
    )
    day = F.coalesce(
        day_key(F.col("cleared_at")),
        F.concat(F.lit(_OPEN_PARTITION_PREFIX), day_key(F.col("raised_at"))),
    )
    alerts.exchange(outdated_df, recomputed_df.withColumn("day", day))


def start_silence_alerts(
    messages: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
    days: int = STALE_DAYS,
) -> StreamingQuery:
    """Raise an alert when a meter is inactive for more than ``days``, and clear it when the meter reports again.

    State is an append-only table of each meter's first and last publish time per day. Timeouts use stream time,
    the latest publish time across all messages, so other traffic (even malformed) can trigger an inactive
    meter's alert. A late message that fills a gap retracts the corresponding alert.

    Each micro-batch reads the latest day, the open alerts and the days around the start of any timeouts that
    expire as stream time advances. The days in between are read only for meters that may have stopped or
    resumed reporting.
    """
    if days < 1:
        raise ValueError("a silence lasts at least one day")
    spark = messages.sparkSession
    timeout = timedelta(days=days)
    stream_time_path = f"{checkpoint_dir}/clock"
    schema = StructType.fromDDL("meter_id string, first timestamp, last timestamp")
    activity = PartitionedTable(spark, f"{checkpoint_dir}/heard", schema)
    alerts = silence_alerts(spark, table_path)
    alerts.create()

    def write_batch(batch_df: DataFrame, _batch_name: str) -> None:
        with cached(_aggregate_daily_activity(batch_df)) as batch_activity:
            time_span = get_time_span(batch_activity, "first")
            if time_span is None:
                return
            activity.fold_in(batch_activity, _aggregate_daily_activity)
            stored_days = activity.partitions()
            stream_time = get_time_span(activity.read(stored_days[-1:]), "last")[1]
            # A missing or truncated marker parses as an earlier stream time, which only causes extra recomputation.
            marker = (
                storage.read_bytes(spark, stream_time_path)
                if storage.exists(spark, stream_time_path)
                else b""
            )
            prev_time = EPOCH + timedelta(seconds=int(marker or 0))
            since = (min(time_span[0], prev_time) - timeout).replace(
                hour=0, minute=0, second=0, microsecond=0
            )
            alerts.recover()
            resumed_df = _find_resumed_meters(
                batch_activity,
                _read_alerts_active_since(alerts, time_span[0]),
                stream_time - timeout,
            )
            candidates_df = (
                resumed_df.union(
                    _find_overdue_meters(activity, prev_time, stream_time, days)
                )
                .dropna()
                .distinct()
            )
            if meter_ids := [
                meter_id for (meter_id,) in candidates_df.take(MAX_LISTED_METERS + 1)
            ]:
                activity_df = activity.read(
                    day for day in stored_days if day >= f"{since:%Y%m%d}"
                )
                use_isin = len(meter_ids) <= MAX_LISTED_METERS
                filtered_df = (
                    activity_df.filter(F.col("meter_id").isin(meter_ids))
                    if use_isin
                    else activity_df.join(candidates_df, "meter_id")
                )
                _recompute_alerts(
                    alerts,
                    _aggregate_daily_activity(filtered_df),
                    since,
                    stream_time,
                    days,
                )
            storage.write_marker(
                spark, stream_time_path, str(int(stream_time.timestamp()))
            )

    publish_time = F.col("publish_time")
    events_df = (
        parse_messages(messages)
        .select("meter_id", publish_time, publish_time, day_key(publish_time))
        .toDF(*activity.schema.names)
    )
    return start(
        events_df.filter(F.col("day").isNotNull()),
        write_batch,
        checkpoint_dir,
        interval,
    )
