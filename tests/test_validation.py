"""Tests for validating tables against declared schemas. The invalid values are synthetic test data."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, IntegerType, StructType

from meterlake.jobs.report import JobReport
from meterlake.jobs.screening import screen_table
from meterlake.operators.validation import enforce_schema, format_violations
from meterlake.schemas import RELATIONAL_SCHEMA, TYPED_WIDE_SCHEMA, WIDE_SCHEMA
from tests.support import (
    utc_timestamp,
    data_files,
    create_df,
    physical_plan,
    collect_dicts,
    collect_tuples,
    make_wide_row,
    write_table,
)

# Each case is (source type, declared type, {valid input: expected output}, invalid inputs).
CAST_CASES = [
    (
        "string",
        "int",
        {"+007": 7, "-2147483648": -(2**31)},
        ["", " 5", "1.0", "2147483648", "１", "5\n"],
    ),
    ("string", "tinyint", {"127": 127}, ["128"]),
    ("string", "float", {"-1.5e1": -15.0}, ["1e39", "NaN", "1f", ".5"]),
    (
        "string",
        "decimal(4,2)",
        {"12.5": Decimal("12.50"), "1.2500": Decimal("1.25")},
        ["1.255", "100", "1."],
    ),
    ("string", "boolean", {"TRUE": True, "false": False}, ["yes", "1"]),
    (
        "string",
        "date",
        {"2016-02-29": date(2016, 2, 29)},
        ["2017-02-29", "2017", "2017-05-01 00:00:00"],
    ),
    (
        "string",
        "timestamp",
        {"2017-05-01 00:00:00 UTC": utc_timestamp()},
        ["2017-05-01", "2017-05-01T00:00:00"],
    ),
    ("double", "int", {7.0: 7}, [7.5, 1e10, float("inf")]),
    ("bigint", "double", {2**53: 2.0**53}, [2**53 + 1]),
    (
        "timestamp",
        "string",
        {utc_timestamp(microseconds=5): "2017-05-01 00:00:00.000005"},
        [],
    ),
    ("binary", "string", {"é".encode(): "é"}, [b"\xff"]),
    ("array<int>", "int", {}, [[1]]),
]


@pytest.mark.parametrize(("found", "declared", "fitting", "unfit"), CAST_CASES)
def test_enforce_schema_allows_only_lossless_casts(
    spark, found, declared, fitting, unfit
):
    df = create_df(spark, f"value {found}", zip([*fitting, None, *unfit]))
    valid_df, rejected_df = enforce_schema(df, StructType.fromDDL(f"value {declared}"))
    assert valid_df.dtypes == [("value", declared)] and collect_tuples(
        valid_df
    ) == list(zip([*fitting.values(), None]))
    assert collect_tuples(rejected_df) == [
        (value, [{"column": "value", "reason": "bad_type"}]) for value in unfit
    ]


def test_nested_missing_and_dotted_columns_are_validated_per_field(spark):
    source_ddl = "`A.b` string, site struct<zip string, tags array<string>>, rates map<string, string>, peaks array<string>"
    declared_ddl = "`a.b` varchar(2) not null, site struct<zip int not null, tags array<char(1)>, floor int>"
    schema = StructType.fromDDL(f"{declared_ddl}, rates map<int, double>, note string")
    schema.add("peaks", ArrayType(IntegerType(), containsNull=False))
    rows = [
        ("😀😀", {"zip": "1", "tags": ["a", None]}, [("1", "0.5")], ["3"]),
        ("", None, None, None),
        ("ab ", {"zip": None, "tags": ["ab"]}, [("x", "1"), ("2", "y")], [None, "z"]),
        (None, None, [("1", "1"), ("01", "2")], []),
    ]
    valid_df, rejected_df = enforce_schema(create_df(spark, source_ddl, rows), schema)
    assert collect_tuples(valid_df) == [
        ("😀😀", {"zip": 1, "tags": ["a", None], "floor": None}, [(1, 0.5)], None, [3]),
        ("", None, None, None, None),
    ]
    assert [
        violations.split(",")
        for (violations,) in collect_tuples(
            rejected_df.select(format_violations(rejected_df["faults"]))
        )
    ] == [
        [
            "a.b:too_long",
            "site.zip:missing",
            "site.tags[]:too_long",
            "rates.key:bad_type",
            "rates.value:bad_type",
            "peaks[]:missing",
            "peaks[]:bad_type",
        ],
        ["a.b:missing", "rates:bad_type"],
    ]


@pytest.mark.parametrize(
    ("declared", "sides"),
    [("id long", [3, 0]), ("id long, other int not null", [0, 3])],
)
def test_enforce_schema_can_accept_or_reject_all_rows(spark, declared, sides):
    assert [
        len(df.collect())
        for df in enforce_schema(spark.range(3), StructType.fromDDL(declared))
    ] == sides


def test_screen_table_splits_source_into_valid_and_quarantine_tables(spark, tmp_path):
    valid_row = make_wide_row(
        "a", utc_timestamp(), floor_surface="+007", category="", street_address="é" * 45
    )
    invalid_row = make_wide_row(
        "b", utc_timestamp(), country=None, multiplier="", email="x" * 45 + " "
    )
    source_path = write_table(
        tmp_path / "wide.parquet", WIDE_SCHEMA, [valid_row, invalid_row] * 2
    )
    target_path = str(tmp_path / "typed")
    assert screen_table(
        spark, source_path, RELATIONAL_SCHEMA, target_path
    ) == JobReport(written=2, rejected=2)
    valid_df = spark.read.parquet(target_path)
    quarantine_df = spark.read.parquet(f"{target_path}_rejected")
    assert (
        valid_df.schema == TYPED_WIDE_SCHEMA.toNullable()
        and collect_tuples(valid_df, "floor_surface") == [(7,)] * 2
    )
    assert not any(
        field.nullable
        for path in data_files(target_path)
        for field in pq.read_schema(path)
    )
    assert collect_dicts(
        quarantine_df.withColumn("faults", format_violations(quarantine_df["faults"]))
    ) == 2 * [
        invalid_row | {"faults": "country:missing,email:too_long,multiplier:bad_type"}
    ]
    plans = [
        physical_plan(df)
        for df in enforce_schema(spark.read.parquet(source_path), RELATIONAL_SCHEMA)
    ]
    assert not any(node in plan for plan in plans for node in ("Exchange", "Python"))
