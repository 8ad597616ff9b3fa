"""Incremental sessionization that supports late-arriving events.

A session consists of its key columns, ``session_start``, ``session_end`` and ``message_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import period_number, add_seconds


def build_partial_sessions(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events into one partial session per key and time bucket of ``gap_seconds``.

    No gap within a bucket is long enough to end a session. The output row count per key is bounded by the
    time range, regardless of the event rate.
    """
    return (
        events_df.groupBy(
            *keys, period_number(F.col(time_col), gap_seconds).alias("_period")
        )
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("message_count"),
        )
        .drop("_period")
    )


def merge_sessions(
    partial_sessions_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "_opens", F.col("session_start") > add_seconds(max_prev_end, gap_seconds)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("_session")
    )
