"""Date and timestamp utilities.

All functions are independent of the session time zone: dates and hours are in UTC unless a zone is passed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Brussels"

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a literal that supports predicate pushdown and stays exact even for extreme years."""
    return F.timestamp_micros(F.lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def lookback(anchor: datetime, days: int = 7) -> datetime:
    """Subtract ``days`` 24-hour periods from ``anchor``."""
    return as_utc(anchor) - timedelta(days=days)


def epoch_seconds(ts: Column) -> Column:
    """Return whole seconds since the Unix epoch, dropping any fraction."""
    return F.unix_seconds(ts)


def truncate_to_seconds(ts: Column) -> Column:
    """Truncate ``ts`` to whole seconds."""
    return F.timestamp_seconds(epoch_seconds(ts))


def period_number(ts: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return F.floor(epoch_seconds(ts) / period_seconds)


def period_start(ts: Column, period_seconds: int) -> Column:
    """Return the start of the fixed-length period containing ``ts``."""
    return F.timestamp_seconds(period_number(ts, period_seconds) * period_seconds)


def add_seconds(ts: Column, seconds: int) -> Column:
    """Add an exact number of elapsed seconds to ``ts``, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS)


def age_days(ts: Column, as_of: Column) -> Column:
    """Return the number of 24-hour periods from ``ts`` to ``as_of``, rounded down."""
    return F.floor((epoch_seconds(as_of) - epoch_seconds(ts)) / DAY)


def _to_local_time(ts: Column, zone: str | None) -> Column:
    return F.from_utc_timestamp(ts, zone) if zone else ts


def date_of(ts: Column, zone: str | None = None) -> Column:
    """Return the date of ``ts`` in ``zone``."""
    return F.date_from_unix_date(
        period_number(_to_local_time(ts, zone), DAY).cast("int")
    )


def hour_of(ts: Column, zone: str | None = None) -> Column:
    """Return the hour (0-23) of ``ts`` in ``zone``."""
    return F.pmod(period_number(_to_local_time(ts, zone), HOUR), F.lit(24)).cast("int")


def to_local_timestamp_ntz(ts: Column, zone: str | None = None) -> Column:
    """Convert ``ts`` to local time in ``zone`` as a ``timestamp_ntz``, truncated to whole seconds."""
    epoch_ntz = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", epoch_seconds(_to_local_time(ts, zone)), epoch_ntz)


def timestamp_at_hour(day: Column, zone: str | None = None, hour: int = 0) -> Column:
    """Return the timestamp for ``hour`` on ``day`` in ``zone``; midnight by default."""
    local_ts = F.timestamp_seconds(F.unix_date(day).cast("long") * DAY + hour * HOUR)
    return F.to_utc_timestamp(local_ts, zone) if zone else local_ts


def format_timestamp(ts: Column, zone: str | None = None) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss``."""
    return to_local_timestamp_ntz(ts, zone).cast("string")


def format_timestamp_micros(ts: Column) -> Column:
    """Format ``ts`` in UTC with :func:`format_timestamp`, appending six-digit microseconds if nonzero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS))
    return F.concat_ws(
        ".",
        format_timestamp(ts),
        F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0")),
    )


def format_epoch(seconds: Column, zone: str | None = None) -> Column:
    """Format Unix epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return format_timestamp(F.timestamp_seconds(seconds), zone)


def day_key(ts: Column) -> Column:
    """Return the daily partition key for ``ts``: ``yyyyMMdd`` in UTC."""
    return F.replace(date_of(ts).cast("string"), F.lit("-"), F.lit(""))


def hour_key(ts: Column) -> Column:
    """Return the hourly partition key for ``ts``: ``yyyyMMddHH`` in UTC."""
    return F.concat(day_key(ts), F.lpad(hour_of(ts).cast("string"), 2, "0"))


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def dates_until(start: date, end: date) -> Column:
    """Return an array of the dates in ``[start, end)``, which is empty if ``start >= end``."""
    if start >= end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))


def is_on_dates(
    ts: Column, dates: Sequence[date], zone: str | None = None, max_ranges: int = 16
) -> Column:
    """Check whether ``ts`` falls on one of ``dates``, which must be sorted in ascending order.

    Only range predicates allow file skipping, so the exact date check is combined with up to ``max_ranges``
    timestamp ranges, split at the largest gaps between the dates.
    """
    gaps = [
        (prev_date, next_date)
        for prev_date, next_date in pairwise(dates)
        if (next_date - prev_date).days > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [dates[0], *chain.from_iterable(largest_gaps), dates[-1]]
    range_predicates = [
        (ts >= timestamp_at_hour(F.lit(first), zone))
        & (ts < timestamp_at_hour(F.date_add(F.lit(last), 1), zone))
        for first, last in batched(bounds, 2)
    ]
    return reduce(or_, range_predicates) & date_of(ts, zone).isin(*dates)
