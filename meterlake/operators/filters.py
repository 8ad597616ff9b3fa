"""Row filters for readings. Time and meter predicates are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import DAY, EPOCH, timestamp_literal, period_number

# Maximum number of spans in a pushed-down filter. Beyond this, spans are merged across the smallest gaps.
MAX_SPANS = 16

type Span = tuple[datetime, datetime]


def filter_time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    inclusive: bool = True,
    column: str = "datetime",
) -> DataFrame:
    """Return the rows between two timestamps. Either bound may be omitted; ``inclusive`` applies to both."""
    timestamp = F.col(column)
    if start is not None:
        df = df.filter(
            timestamp >= timestamp_literal(start)
            if inclusive
            else timestamp > timestamp_literal(start)
        )
    if end is not None:
        df = df.filter(
            timestamp <= timestamp_literal(end)
            if inclusive
            else timestamp < timestamp_literal(end)
        )
    return df


def filter_meter(df: DataFrame, meter_id: str) -> DataFrame:
    """Return the rows for one meter. Matching is case- and whitespace-sensitive."""
    return df.filter(F.col("meter_id") == meter_id)


def filter_address(df: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose street address matches a case-insensitive SQL ``LIKE`` pattern."""
    return df.filter(F.col("street_address").ilike(pattern))


def get_time_span(df: DataFrame, column: str = "datetime") -> Span | None:
    """Return a column's min and max timestamps for pruning a scan of another table, or ``None`` if it has none."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    if min_micros is None:
        return None
    return EPOCH + timedelta(microseconds=min_micros), EPOCH + timedelta(
        microseconds=max_micros
    )


def get_time_spans(df: DataFrame, column: str = "datetime") -> list[Span]:
    """Like :func:`get_time_span`, but split at days with no data, so one bad timestamp cannot inflate the range."""
    micros = F.unix_micros(column)
    by_day = Window.partitionBy(F.lit(0)).orderBy("day")
    days = df.dropna(subset=[column]).groupBy(
        period_number(F.col(column), DAY).alias("day")
    )
    days = days.agg(F.min(micros).alias("first"), F.max(micros).alias("last")).select(
        "first",
        F.lag("last").over(by_day).alias("last_before"),
        F.max("last")
        .over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("end"),
        (F.col("day") - F.lag("day").over(by_day)).alias("gap"),
    )
    candidate_starts = days.filter(F.col("gap").isNull() | (F.col("gap") > 1))
    starts = sorted(
        candidate_starts.orderBy(F.desc_nulls_first("gap"), "first").take(MAX_SPANS)
    )
    ends = [start.last_before for start in starts[1:]] + [
        start.end for start in starts[-1:]
    ]
    return [
        (
            EPOCH + timedelta(microseconds=start.first),
            EPOCH + timedelta(microseconds=end),
        )
        for start, end in zip(starts, ends)
    ]


def filter_time_spans(
    df: DataFrame, spans: Sequence[Span], column: str = "datetime"
) -> DataFrame:
    """Return the rows within any of the given time spans. Both bounds are inclusive."""
    predicates = (
        F.col(column).between(timestamp_literal(start), timestamp_literal(end))
        for start, end in spans
    )
    return df.filter(reduce(or_, predicates, F.lit(False)))
