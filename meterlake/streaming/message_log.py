"""Deduplicate redelivered messages, however late they arrive, without keeping message IDs in memory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.functions.times import day_key
from meterlake.ingest.messages import get_valid_messages
from meterlake.operators.filters import filter_time_range, get_time_span
from meterlake.schemas import ENVELOPE_SCHEMA, NARROW_SCHEMA
from meterlake.session import cached
from meterlake.sinks.parquet import rebalance_for_write
from meterlake.sinks.partitioned import BATCH_COLUMN, PartitionedTable
from meterlake.streaming.runner import start

VALID_MESSAGE_SCHEMA = StructType(ENVELOPE_SCHEMA.fields + NARROW_SCHEMA.fields)


def message_log(spark: SparkSession, checkpoint_dir: str) -> PartitionedTable:
    """Return the log of valid, deduplicated messages in a stream's checkpoint, partitioned by publish day."""
    return PartitionedTable(spark, f"{checkpoint_dir}/messages", VALID_MESSAGE_SCHEMA)


def _deduplicate_and_log(
    log: PartitionedTable, batch_df: DataFrame, batch_name: str
) -> DataFrame | None:
    """Append a batch's unseen messages to the log and return them, or ``None`` if it has no valid messages.

    Redeliveries keep their original publish time, so the log is only searched within the batch's time range.
    """
    with cached(
        get_valid_messages(batch_df).withColumn("day", day_key(F.col("publish_time")))
    ) as valid_df:
        time_span = get_time_span(valid_df, "publish_time")
        if time_span is None:
            return None
        days = log.partitions_of(valid_df)
        logged_df = log.read(days, with_batch=True).filter(
            F.col(BATCH_COLUMN) != batch_name
        )
        seen_ids = filter_time_range(
            logged_df, *time_span, column="publish_time"
        ).select("message_id")
        has_id = F.col("message_id").isNotNull()
        new_df = (
            valid_df.filter(has_id).distinct().join(seen_ids, "message_id", "left_anti")
        )
        log.append_once(
            rebalance_for_write(new_df.unionByName(valid_df.filter(~has_id)), "day"),
            batch_name,
        )
    return (
        log.read(days, with_batch=True)
        .filter(F.col(BATCH_COLUMN) == batch_name)
        .drop(BATCH_COLUMN)
    )


def start_deduplicated_stream(
    messages: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each valid message to ``write_fn`` once. Replayed batches get the same messages."""
    log = message_log(messages.sparkSession, checkpoint_dir)

    def deduplicate_and_write(batch_df: DataFrame, batch_name: str) -> None:
        new_df = _deduplicate_and_log(log, batch_df, batch_name)
        if new_df is not None:
            write_fn(new_df, batch_name)

    return start(messages, deduplicate_and_write, checkpoint_dir, interval)
