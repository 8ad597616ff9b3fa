"""Tests for column functions. The malformed timestamps, numbers and documents are synthetic."""

import random
from datetime import date, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.analytics.weather import plain_decimal
from meterlake.functions import fields, times, units
from meterlake.schemas import WIDE_COLUMNS, get_profile_column_name
from meterlake.session import setting
from tests.support import utc_timestamp, create_df, collect_tuples


@pytest.fixture
def applied(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in values])
        return dict(
            collect_tuples(
                df.select("value", column_fn(F.col("value")).alias("result"))
            )
        )

    return apply


def test_split_fields_ignores_quotes_and_drops_only_trailing_empty_fields(applied):
    cases = {
        "a,b,c": ["a", "b", "c"],
        "a,b,,": ["a", "b"],
        ",,c": ["", "", "c"],
        'a,"1,5"': ["a", '"1', '5"'],
        "a, ": ["a", " "],
        ",,,": [],
        "": [],
        None: [],
    }
    assert applied(lambda text: fields.split_fields(text, ","), cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_only_exact_formats(spark, applied, ansi):
    valid_times = {
        "2017-03-12 02:30:00": utc_timestamp("2017-03-12 02:30"),
        "2016-02-29 23:59:59.5 UTC": utc_timestamp("2016-02-29 23:59:59.5"),
        "1969-12-31 23:59:59.999999": utc_timestamp("1970-01-01", microseconds=-1),
        "9999-12-31 23:59:59.999999": utc_timestamp("9999-12-31 23:59:59.999999"),
        "2017-01-01 00:00:00.000001": utc_timestamp("2017-01-01", microseconds=1),
    }
    invalid_times = [
        "2017-02-29 00:00:00",
        "2017-01-01 24:00:00",
        "2017-01-01 00:00:60",
        "2017-01-01T00:00:00",
        "2017",
    ]
    invalid_times += [
        "2017-01-01 00:00:00.1234567",
        "2017-01-01 00:00:00Z",
        "2017-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
    ]
    invalid_times += [
        "2017-01-01 00:60:00",
        "2017-13-01 00:00:00",
        "２017-01-01 00:00:00",
        " 2017-01-01 00:00:00",
        None,
    ]
    numbers = {"+1.5e-3": 0.0015, "007": 7.0, "1e-999": 0.0}
    numbers |= dict.fromkeys(
        ["1e999", "NaN", "inf", " 1", "1d", ".5", "5.", "１", "1\n", "", None]
    )
    integers = {"+007": 7, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "120.0", " 5", "", None], -1
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert applied(
            fields.parse_timestamp, [*valid_times, *invalid_times]
        ) == valid_times | dict.fromkeys(invalid_times)
        assert applied(fields.parse_number, numbers) == numbers
        assert applied(fields.int_or_default, integers) == integers


def test_strips_only_trailing_ascii_whitespace(applied):
    cases = {" a \t\v\f\r\n": " a", "a ": "a ", " ": "", "": ""}
    assert applied(fields.strip_trailing_space, cases) == cases


def test_name_token(applied):
    cases = {"wx_full_007_x": "007", "wx_full_": None, "wx-full_1": None}
    assert applied(lambda name: fields.name_token(name, "_"), cases) == cases


def test_glob_wildcard_does_not_match_path_separator(applied):
    cases = {
        "RN-/m/a.csv": True,
        "RN-1/m/old/a.csv": False,
        "xRN-1/m/a.csv": False,
        "RN-1/m/axcsv": False,
    }
    assert (
        applied(lambda path: fields.matches_glob(path, "RN-*/*/*.csv"), cases) == cases
    )


@pytest.mark.parametrize("zone", [None, "Europe/Brussels", "Asia/Kolkata"])
def test_datetime_functions_handle_dst_transitions(applied, zone):
    days = ("2017-03-12", "2017-03-25", "2016-10-29", "1969-12-31")
    timestamps = [
        utc_timestamp(day, minutes=45 * step, microseconds=7)
        for day in days
        for step in range(64)
    ]
    local_times = {ts: ts.astimezone(ZoneInfo(zone or "UTC")) for ts in timestamps}

    def extract_parts(time):
        day = times.date_of(time, zone)
        hour = times.hour_of(time, zone)
        text = times.format_timestamp(time, zone)
        return F.struct(day.alias("day"), hour.alias("hour"), text.alias("text"))

    assert applied(extract_parts, timestamps, "timestamp") == {
        ts: {
            "day": local_time.date(),
            "hour": local_time.hour,
            "text": f"{local_time:%Y-%m-%d %H:%M:%S}",
        }
        for ts, local_time in local_times.items()
    }


def test_age_is_rounded_down(applied):
    cases = {
        utc_timestamp(days=-7): 7,
        utc_timestamp(days=-7, seconds=1): 6,
        utc_timestamp(): 0,
        utc_timestamp(hours=1): -1,
    }
    assert (
        applied(
            lambda time: times.age_days(time, times.timestamp_literal(utc_timestamp())),
            cases,
            "timestamp",
        )
        == cases
    )


@pytest.mark.parametrize("most_ranges", [1, 2, 16])
def test_is_on_dates_is_exact_regardless_of_range_limit(applied, most_ranges):
    days = [date(2017, 3, 20), date(2017, 3, 25), date(2017, 3, 26), date(2017, 3, 28)]
    timestamps = [
        utc_timestamp("2017-03-18") + timedelta(hours=hour) for hour in range(300)
    ]
    expected = {
        ts: ts.astimezone(ZoneInfo(times.LOCAL_ZONE)).date() in days
        for ts in timestamps
    }
    assert (
        applied(
            lambda time: times.is_on_dates(time, days, times.LOCAL_ZONE, most_ranges),
            timestamps,
            "timestamp",
        )
        == expected
    )


def test_unit_conversions(applied):
    assert applied(units.fahrenheit_to_celsius, [41.56], "double") == {
        41.56: ((41.56 - 32) * 5.0) / 9.0
    }
    assert applied(units.degree_days, [10.0, 20.0, None], "double") == {
        10.0: 6.5,
        20.0: 0.0,
        None: None,
    }
    assert applied(units.standard_unit, ["WH", "l", "KWH", None]) == {
        "WH": "kwh",
        "l": "cbm",
        "KWH": "kwh",
        None: None,
    }
    assert applied(lambda unit: units.kwh_factor(unit, F.lit("n/a")), ["Wh", "l"]) == {
        "Wh": 0.001,
        "l": 1.0,
    }


def test_formats_coordinates_as_shortest_plain_decimal(applied):
    rng = random.Random(1)
    numbers = [0.0, 50.0, -4.25, 0.0001, -1.5e-12, 1e7, 0.1 + 0.2] + [
        rng.uniform(-180, 180) for _ in range(200)
    ]
    expected = {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
    assert applied(plain_decimal, numbers, "double") == expected


def test_naming_profiles():
    def get_column_names(profile):
        return [get_profile_column_name(name, profile) for name in WIDE_COLUMNS[:5]]

    assert get_column_names("batch") == [
        "datetime",
        "consumption",
        "meterID",
        "meterName",
        "sensorType",
    ]
    assert get_column_names("loader") == [
        "Datetime",
        "Consumption",
        "MeterId",
        "MeterName",
        "SensorType",
    ]
    assert get_column_names("stream") == [
        "Datetime",
        "Consumption",
        "MeterId",
        "MeterName",
        "Type",
    ]
    with pytest.raises(ValueError, match="naming profile"):
        get_column_names("other")
