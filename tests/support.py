"""Test data builders and result comparison helpers. All names, addresses and emails here are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.ingest.register import HEADER_NAMES
from meterlake.operators.skew import HEAVY_ROWS_SETTING
from meterlake.schemas import INTEGER_ATTRIBUTES, METER_COLUMNS
from meterlake.sources.tables import TABLE_SCHEMAS

METER_HEADER = ";".join(HEADER_NAMES)

# Force small inputs through the large-scale code paths: disable broadcast joins and lower the skewed-key threshold.
SKEW_JOIN_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HEAVY_ROWS_SETTING: "1"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_once(monkeypatch, target, name):
    """Patch a function or method so that its next call raises :class:`SimulatedCrash` instead of running."""
    original = getattr(target, name)

    def crash(*_args, **_kwargs):
        monkeypatch.setattr(target, name, original)
        raise SimulatedCrash

    monkeypatch.setattr(target, name, crash)


def crash_at_marker(monkeypatch, path_fragment):
    """Raise :class:`SimulatedCrash` just before the first write of a marker whose path contains ``path_fragment``."""
    original = storage.write_marker

    def write_or_crash(spark, path, text=""):
        if path_fragment in path:
            monkeypatch.setattr(storage, "write_marker", original)
            raise SimulatedCrash
        original(spark, path, text)

    monkeypatch.setattr(storage, "write_marker", write_or_crash)


def utc_timestamp(text="2017-05-01", **offset):
    """Parse an ISO string as a UTC timestamp and offset it by the given ``timedelta`` arguments."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC) + timedelta(**offset)


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts; ``schema`` is a table name, DDL string or ``StructType``."""
    schema = TABLE_SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def data_files(directory):
    """Map each non-hidden file under a directory to its modification time."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(files)
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(directory).parts
        )
    }


def collect_dicts(result):
    """Collect a DataFrame or Arrow table as dicts, preserving row order and converting timestamps to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def read_sample_rows(data_dir, table_name):
    return collect_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_tuples(result, *columns):
    return [
        tuple(row[name] for name in columns or row) for row in collect_dicts(result)
    ]


def _sort_key(row):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        # Floating-point sums depend on summation order, so rounding to six decimals can differ in the last digit.
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.1e-6)
    return left == right


def assert_same_rows(actual, expected):
    """Compare two lists of tuples as multisets."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query_duckdb(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df):
    """Return the output row count of a DataFrame's only scan. The DataFrame must already have been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def make_meter(meter_id, **attributes):
    """Build a 28-field meter record. Defaults identify their column, so misaligned values are easy to spot."""
    defaults = {
        name: str(index) if name in INTEGER_ATTRIBUTES else name
        for index, name in enumerate(METER_COLUMNS)
    }
    return (
        defaults
        | {
            "meter_id": meter_id,
            "sensor_type": "electricity",
            "unit": "kwh",
            "multiplier": "1",
        }
        | attributes
    )


def make_meter_line(meter_id, separator=";", **attributes):
    return separator.join(make_meter(meter_id, **attributes).values())


def make_register_rows(*meters):
    return [{"line_no": 2 * index} | row for index, row in enumerate(meters)]


def make_wide_row(meter_id, time, consumption=1.0, **attributes):
    return {"datetime": time, "consumption": consumption} | make_meter(
        meter_id, **attributes
    )


def make_reading(meter_id, time, consumption=1.0, loaded_at=None):
    return meter_id, time, float(consumption), loaded_at or time + timedelta(hours=12)


def make_message(message_id, published_at, meter_id, consumption=1.0, time=None):
    return (
        message_id,
        published_at,
        f"{time or published_at:%Y-%m-%d %H:%M:%S.%f};{consumption};{meter_id}",
    )


def _make_weather_element(field_types, time, overrides):
    defaults = {"bigint": 1_493_600_000, "int": 180, "double": 50.0, "string": "Mild"}
    element = (
        {key: defaults[data_type] for key, data_type in field_types.items()}
        | {"time": int(time.timestamp())}
        | overrides
    )
    return {key: value for key, value in element.items() if value is not ...}


def make_blob_xml(url, size, md5):
    return f"<Blob><N/><U>{url}</U><P><a/><b/><Size>{size}</Size><d/><e/><f/><Sum>{md5}</Sum></P></Blob>"


def make_listing_page(*blobs):
    return f'<?xml version="1.0" encoding="utf-8"?><Listing><Blobs>{"".join(blobs)}</Blobs></Listing>'
