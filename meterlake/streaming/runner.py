"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake import storage


def _read_query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    return json.loads(storage.read_bytes(spark, f"{checkpoint_dir}/metadata"))["id"]


def start(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with each micro-batch and its name.

    The query triggers every ``interval``. Without an interval, it processes all available input and stops.

    Batch names are stable across replays and unique across checkpoint directories, so a stream with a new
    checkpoint cannot overwrite an earlier stream's output. In ``update`` output mode, each batch of an
    aggregation contains the full current row for only those keys that received input.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(
            batch_df,
            f"{_read_query_id(batch_df.sparkSession, checkpoint_dir)}-{batch_id}",
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # Call twice: a poll that started before the latest input arrived can unblock the first call, but not the second.
    query.processAllAvailable()
    query.processAllAvailable()


def is_batch_committed(
    spark: SparkSession, checkpoint_dir: str, batch_name: Column
) -> Column:
    """Return a column that is true when the stream using ``checkpoint_dir`` can no longer replay the named batch."""
    committed_ids = [
        int(entry.name)
        for entry in storage.listing(spark, f"{checkpoint_dir}/commits")
        if entry.name.isdigit()
    ]
    batch_id = F.substring_index(batch_name, "-", -1).try_cast("long")
    return ~batch_name.startswith(f"{_read_query_id(spark, checkpoint_dir)}-") | (
        batch_id <= max(committed_ids, default=-1)
    )
