"""A small synthetic dataset packed with edge cases that break queries.

It covers values exactly on the boundaries of the standard runs, a DST transition, ties, nulls, deliberately malformed
lines, IDs that differ only in case or whitespace, and one reading duplicated until it makes up a third of its table.
"""

import random
from datetime import timedelta

from meterlake.plans.dashboard.runs import AS_OF, CHART_ANCHOR, CHARTED_METER
from meterlake.schemas import METER_ATTRIBUTES, REQUIRED_ATTRIBUTES
from tests.support import (
    METER_HEADER,
    utc_timestamp,
    make_message,
    make_meter,
    make_meter_line,
    make_reading,
    make_register_rows,
    make_wide_row,
)

MICROSECOND = timedelta(microseconds=1)
METER_IDS = (
    CHARTED_METER,
    "power",
    "POWER",
    "power ",
    "small",
    "gas",
    "heat",
    "water",
    "bare",
    "new",
    "",
    "é;茶",
)
VALID_TIMESTAMPS = (
    "2017-05-30 10:00:00",
    "2017-05-30 10:00:00.0 UTC",
    "2017-05-31 23:59:59.999999",
    "2017-03-12 02:30:00",
)
INVALID_TIMESTAMPS = (
    "2017-02-30 10:00:00",
    "2017-05-30 24:00:00",
    "2017-05-30T10:00:00",
    "2017",
    "",
    "Datetime",
)
VALID_NUMBERS = ("1", "1.0", "+2.5e-3", "-0", "007")
INVALID_NUMBERS = ("1e999", "NaN", " 5", "1d", ".5", "１２", "", "consumption")


def _boundary_timestamps(boundary):
    return [boundary - MICROSECOND, boundary, boundary + MICROSECOND]


def _random_line(rng, separator):
    fields = [
        rng.choice(VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS),
        rng.choice(VALID_NUMBERS * 4 + INVALID_NUMBERS),
        rng.choice((*METER_IDS, "MeterId")),
    ]
    return separator.join(fields) + rng.choice(
        ["", "", "", separator * 2, f"{separator}x"]
    )


def meters():
    shop_attributes = {
        "category": "Shop",
        "floor_surface": "+0100",
        "postal_code": "1000",
    }
    return make_register_rows(
        make_meter(None, record_number="ghost"),
        make_meter(
            CHARTED_METER,
            record_number="S1",
            street_address="ZWARTweg 1",
            email="a@example.com",
            **shop_attributes,
        ),
        make_meter(
            "power",
            record_number="S2",
            unit="WH",
            multiplier="+007",
            email=" A@example.com",
            **shop_attributes,
        ),
        make_meter("power", record_number="later", street_address="zwart"),
        make_meter(
            "POWER",
            record_number="S3",
            unit="WH",
            multiplier="7",
            email="É@example.com",
            **shop_attributes,
        ),
        make_meter(
            "small",
            record_number="S4",
            unit="l",
            multiplier="1.0",
            email="é@example.com",
            category=None,
        ),
        make_meter(
            "gas",
            record_number="S5",
            sensor_type="natural gas",
            unit="CBM",
            postal_code="1000",
            email=" ",
        ),
        make_meter(
            "heat",
            record_number="S5",
            sensor_type="heat",
            postal_code="9",
            record_name="a;b",
            meter_name="",
        ),
        make_meter(
            "water",
            record_number="S6",
            sensor_type="drinking water",
            unit="l",
            street_address=None,
            email="",
        ),
        {"meter_id": "bare"} | dict.fromkeys(METER_ATTRIBUTES),
    )


def readings(rng):
    rows = []
    for meter_id in METER_IDS:
        for start, hours in (
            (utc_timestamp("2017-03-25"), 48),
            (utc_timestamp("2017-05-10"), 22 * 24),
        ):
            value, event_time = 1.0, start
            while event_time < start + timedelta(hours=hours):
                if rng.random() < (0.05 if meter_id in ("small", "water") else 0.9):
                    value = rng.choice([0, 1, 1.5, 2, 2, 3, 3.25, 4] * 4 + [-1, 90])
                rows.append(
                    make_reading(
                        meter_id,
                        event_time,
                        value,
                        event_time + timedelta(hours=rng.choice([6, 48, 49, 200])),
                    )
                )
                event_time += timedelta(
                    minutes=rng.choice(
                        [60] * 150 + [1, 15, 15, 120, 240, 300, 1440, 1441]
                    )
                )
    rows += [
        (meter_id, time, value + 1, loaded_at)
        for meter_id, time, value, loaded_at in rng.sample(rows, 60)
    ]
    rows += [
        make_reading(meter_id, time, value - 1, utc_timestamp("2017-05-25"))
        for meter_id, time, value, _ in rng.sample(rows, 60)
    ]
    boundaries = (
        utc_timestamp("2017-05-22"),
        utc_timestamp("2017-05-29"),
        utc_timestamp("2015-01-01"),
        utc_timestamp("2000-01-01"),
        utc_timestamp(VALID_TIMESTAMPS[0]),
    )
    rows += [
        make_reading(CHARTED_METER, time, 1, utc_timestamp("2017-05-20 06:00"))
        for boundary in boundaries
        for time in _boundary_timestamps(boundary)
    ]
    rows += [
        make_reading("reset", utc_timestamp("2000-01-01"), 1, loaded_at)
        for loaded_at in _boundary_timestamps(utc_timestamp("2017-04-10 06:00"))[1:]
    ]
    return rows + [make_reading("power", utc_timestamp("2017-05-15 12:00"), 2)] * (
        len(rows) // 2
    )


def wide_readings(rng):
    null_attributes = dict.fromkeys(set(METER_ATTRIBUTES) - set(REQUIRED_ATTRIBUTES))
    variants = [
        {
            "record_name": "In 't Hof",
            "street_address": "Zwartweg 1",
            "postal_code": "1000",
        },
        {
            "record_name": "in 't hof",
            "street_address": "ZWARTWEG 1 ",
            "postal_code": "1000",
            "category": None,
        },
        {"record_name": "", "sensor_type": "natural gas"} | null_attributes,
    ]
    boundaries = (
        utc_timestamp("2015-01-01"),
        utc_timestamp("2015-01-08"),
        CHART_ANCHOR,
        CHART_ANCHOR - timedelta(days=7),
        utc_timestamp("2017-05-28 02:00"),
    )
    times = [
        time for boundary in boundaries for time in _boundary_timestamps(boundary)
    ] + [utc_timestamp("2017-05-27", minutes=50 * n) for n in range(40)]
    rows = [
        make_wide_row(meter_id, time, rng.randint(-1, 3), **rng.choice(variants))
        for meter_id in METER_IDS[:3]
        for time in times * 2
    ]
    last_seen_times = [
        *_boundary_timestamps(AS_OF - timedelta(days=7)),
        AS_OF + timedelta(hours=1),
        utc_timestamp("2017-05-01"),
    ]
    return rows + [
        make_wide_row(meter_id, time, record_name="Quiet")
        for meter_id, time in zip(METER_IDS[4:], last_seen_times)
    ]


def meter_messages(rng):
    rows = []
    for meter_id in METER_IDS[:-2:2] + ("new",):
        arrival_time = utc_timestamp("2017-05-25 23:00")
        for _ in range(120):
            arrival_time += rng.choice(
                [timedelta(minutes=n) for n in (0, 1, 1, 15, 90)]
                + [timedelta(minutes=90, seconds=1)]
            )
            event_time = arrival_time - timedelta(
                minutes=rng.choice([0, 0, 0, 1, 60, 61])
            )
            rows.append(
                make_message(
                    len(rows),
                    arrival_time,
                    meter_id,
                    rng.choice([0, 1, 2] * 20 + [8, 8.5, 40]),
                    event_time,
                )
            )
    end = utc_timestamp("2017-06-03")
    gaps = (timedelta(days=7), timedelta(days=7) + MICROSECOND)
    for meter_id, gap in zip(("edge", "over"), gaps):
        rows += [
            make_message(len(rows) + step, end - (step + 1) * gap, meter_id)
            for step in range(2)
        ]
    rows += [
        (
            len(rows) + n,
            utc_timestamp("2017-05-25 23:58", seconds=n),
            _random_line(rng, ";"),
        )
        for n in range(240)
    ]
    rows += [(len(rows), end, None), (len(rows) + 1, end, "")]
    rows += rng.sample(rows, 80) + [rows[30]] * 300
    return rng.sample(rows, len(rows))


def reading_lines(rng):
    paths = (
        "RN-1/a/15min/1.csv",
        "RN-1/a/15min/R&D +%41 [2].csv",
        "RN-/b/15min/x.csv",
        "RN-2/a/15min/1.CSV",
    )
    paths += ("RN-2/a/15min/old/1.csv", "rn-3/a/15min/1.csv", "RN-3/a/hour/1.csv")
    return [
        (path, 7 * n, _random_line(rng, ",") if n % 20 else "")
        for path in paths
        for n in range(160)
    ]


def meter_lines():
    lines = [
        METER_HEADER,
        "",
        make_meter_line("power", floor_surface="120.0", postal_code="+007", category="")
        + ";;",
    ]
    lines += [
        make_meter_line("power", unit="l"),
        METER_HEADER,
        make_meter_line("gas", reading_type=""),
        make_meter_line("heat") + ";x",
    ]
    lines += [
        make_meter_line("water", separator=","),
        make_meter_line(""),
        make_meter_line("new", multiplier="2147483648"),
        "MeterId",
    ]
    lines += [make_meter_line(CHARTED_METER, record_name='"Quoted, too" ')]
    lines += [";".join(value or "" for value in list(meters()[5].values())[1:])]
    return [(3 * index, line) for index, line in enumerate(lines)]


def dataset_lines(rng):
    variants = (
        {},
        {"street_address": "Lane 1 \t"},
        {"floor_surface": "1 "},
        {"category": ""},
        {"email": "a,b"},
    )
    rows = []
    for line_no in range(400):
        suffix = rng.choice(["", make_meter_line("", ",", **rng.choice(variants))])
        rows.append(
            (
                line_no,
                rng.choice(["large_narrow", "large_wide"]),
                _random_line(rng, ",") + suffix,
            )
        )
    return rows


def accounts():
    sensor_lists = [
        "small;electricity|small;x|gas;electricity|bare;y",
        "|;a|a;|a;b;c|power;electricity|",
        None,
        "",
    ]
    owners = [
        ("Client", "Quiet", True),
        ("Client", "In 't Hof", False),
        ("client", "quiet", True),
        ("Client", None, True),
    ]
    combinations = [(owner, sensors) for owner in owners for sensors in sensor_lists]
    return [
        (account_id, "user@example.com", "A User", role, business, sensors, confirmed)
        for account_id, ((role, business, confirmed), sensors) in enumerate(
            combinations
        )
    ]
