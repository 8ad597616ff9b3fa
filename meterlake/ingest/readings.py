"""Parsing, validation and deduplication of delivered reading lines (``time,consumption,meter id``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.fields import (
    first_matching_label,
    parse_number,
    parse_timestamp,
    split_fields,
)
from meterlake.functions.times import date_of
from meterlake.operators.filters import filter_time_spans, get_time_spans
from meterlake.operators.keyed import first_per_key, last_per_key
from meterlake.operators.projection import ValidationResult, with_columns_no_pushdown
from meterlake.operators.skew import estimate_task_count
from meterlake.schemas import NARROW_COLUMNS, READING_KEY

# A line with one of these field values is a header, regardless of its position in the file.
HEADER_WORDS = ("MeterId", "consumption")

_DAY_COLUMN = "_day"


def with_reading_fields(df: DataFrame, text_column: str, separator: str) -> DataFrame:
    """Split ``text_column`` into ``fields`` and parse the first three as a reading. Invalid values become null."""
    fields = F.col("_fields")
    return with_columns_no_pushdown(
        df.withColumn("_fields", split_fields(F.col(text_column), separator)),
        {
            "fields": fields,
            "datetime": parse_timestamp(F.get(fields, 0)),
            "consumption": parse_number(F.get(fields, 1)),
            "meter_id": F.get(fields, 2),
        },
    ).drop("_fields")


def validate_reading_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add a rejection ``reason``. For valid rows, both ``reason`` and ``line`` are null."""
    fields = F.col("fields")
    reason = first_matching_label(
        {
            "field_count": F.size(fields) != len(NARROW_COLUMNS),
            "empty_field": F.array_contains(fields, ""),
            "header": F.arrays_overlap(fields, F.lit(list(HEADER_WORDS))),
            "bad_time": F.col("datetime").isNull(),
            "bad_number": F.col("consumption").isNull(),
        }
    )
    validated_df = (
        with_reading_fields(lines, "line", ",")
        .withColumn("reason", reason)
        .drop("fields")
    )
    return validated_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def split_valid_and_rejected(validated_df: DataFrame) -> ValidationResult:
    """Split validated lines into valid readings and rejected lines, preserving source metadata columns."""
    is_valid = F.col("reason").isNull()
    return ValidationResult(
        validated_df.filter(is_valid).drop("line", "reason"),
        validated_df.filter(~is_valid).drop(*NARROW_COLUMNS),
    )


def parse_readings(lines: DataFrame) -> ValidationResult:
    """Validate and split lines in one step, for callers that need only the valid or only the rejected rows."""
    return split_valid_and_rejected(validate_reading_lines(lines))


def repartition_by_meter_day(
    readings: DataFrame, zone: str | None = None, day: str = "day"
) -> DataFrame:
    """Add each reading's date as the ``day`` column and repartition by meter and day.

    Later aggregations whose grouping keys include both columns need no further shuffle. Use this before aggregations
    that barely reduce the row count, where map-side partial aggregation only wastes memory. A day's readings also
    compress much better when co-located than when partitioned by timestamp, and a high-volume meter is still spread
    across partitions by day, which limits skew.
    """
    dated_df = readings.withColumn(day, date_of(F.col("datetime"), zone))
    return dated_df.repartition(estimate_task_count(readings), "meter_id", day)


def _dedupe_by_meter_time(
    dedupe_fn: Callable[..., DataFrame],
    readings: DataFrame,
    *aggregates: Column,
    zone: str | None = None,
    day: str = _DAY_COLUMN,
) -> DataFrame:
    repartitioned_df = repartition_by_meter_day(readings, zone, day)
    return dedupe_fn(
        repartitioned_df,
        ["meter_id", day, "datetime"],
        ["loaded_at", "consumption"],
        *aggregates,
    ).drop(_DAY_COLUMN)


def dedupe_keep_first_load(
    readings: DataFrame, zone: str | None = None, day: str = _DAY_COLUMN
) -> DataFrame:
    """Deduplicate by meter and timestamp, keeping the earliest load and breaking ties by lowest consumption.

    The result is partitioned by :func:`repartition_by_meter_day` in ``zone``. Pass a column name as ``day`` to keep
    the date column for downstream grouping.
    """
    return _dedupe_by_meter_time(first_per_key, readings, zone=zone, day=day)


def dedupe_keep_last_load(
    readings: DataFrame, zone: str | None = None, day: str = _DAY_COLUMN
) -> DataFrame:
    """Deduplicate by meter and timestamp, keeping the latest load and breaking ties by highest consumption.

    Like :func:`dedupe_keep_first_load`, except that later corrections replace earlier values.
    """
    return _dedupe_by_meter_time(last_per_key, readings, zone=zone, day=day)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedupe_keep_first_load`, counting ``copies`` and flagging ``conflicting`` values."""
    return _dedupe_by_meter_time(
        first_per_key,
        readings,
        F.count("*").alias("copies"),
        (F.min("consumption") != F.max("consumption")).alias("conflicting"),
    )


def filter_new_readings(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming readings whose key is not in ``existing_df``. Only keys for the incoming days are scanned."""
    existing_keys = (
        filter_time_spans(existing_df, get_time_spans(incoming_df))
        .select(*READING_KEY)
        .distinct()
    )
    return incoming_df.join(existing_keys, list(READING_KEY), "left_anti").select(
        *incoming_df.columns
    )
