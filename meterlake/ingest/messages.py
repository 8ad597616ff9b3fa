"""Parsing, routing and encoding of stream messages in the ``time;consumption;meter id`` wire format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.fields import needs_quoting, first_matching_label
from meterlake.functions.times import day_key, format_timestamp_micros
from meterlake.ingest.enrich import with_entry
from meterlake.ingest.readings import with_reading_fields
from meterlake.schemas import NARROW_COLUMNS

SEPARATOR = ";"

ENRICHED = "enriched"
UNKNOWN_METER = "unknown_meter"
MALFORMED = "malformed"
ROUTES = (ENRICHED, UNKNOWN_METER, MALFORMED)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the three reading columns. All three are null if any part of it is invalid."""
    is_valid = (
        (F.size("fields") == len(NARROW_COLUMNS))
        & F.col("datetime").isNotNull()
        & F.col("consumption").isNotNull()
    )
    parsed_df = with_reading_fields(messages, "payload", SEPARATOR)
    return parsed_df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in NARROW_COLUMNS}
    ).drop("fields")


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages, with the payload replaced by the parsed reading columns."""
    return (
        parse_messages(messages).filter(F.col("meter_id").isNotNull()).drop("payload")
    )


def route_messages(
    messages: DataFrame, entries: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Assign each message exactly one ``route``, adding its parsed reading and register entry where available."""
    route = first_matching_label(
        {MALFORMED: F.col("meter_id").isNull(), ENRICHED: F.col("registered")},
        otherwise=UNKNOWN_METER,
    )
    return (
        with_entry(parse_messages(messages), entries, can_broadcast)
        .withColumn("route", route)
        .drop("registered")
    )


def minute_window(ts: Column) -> Column:
    """Return the one-minute tumbling window containing ``ts``."""
    return F.window(ts, "1 minute")


def partition_day(window: Column) -> Column:
    """Return the daily partition key of a window's last microsecond, since the 23:59 window ends on the next day."""
    return day_key(F.timestamp_micros(F.unix_micros(window["end"]) - 1))


def encode_messages(readings: DataFrame) -> DataFrame:
    """Encode readings as payloads that round-trip exactly.

    Readings whose meter ID is empty or contains the separator or a line break cannot be encoded and are dropped.
    """
    meter_id = F.col("meter_id")
    valid_df = readings.filter((meter_id != "") & ~needs_quoting(meter_id, SEPARATOR))
    formatted_df = valid_df.select(
        "meter_id",
        format_timestamp_micros(F.col("datetime")).alias("time_text"),
        "consumption",
    )
    return formatted_df.withColumn(
        "payload",
        F.concat_ws(
            SEPARATOR, "time_text", F.col("consumption").cast("string"), "meter_id"
        ),
    )
