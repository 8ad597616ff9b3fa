"""Test that jobs limit memory usage, shuffles and file sizes as their tables grow."""

import gzip
import re
import uuid
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from meterlake.analytics import quality
from meterlake.jobs import erasure, history, retention
from meterlake.models import end_uses, unusual_days
from meterlake.operators.skew import TASK_ROWS_SETTING
from meterlake.schemas import WIDE_SCHEMA
from meterlake.session import setting
from meterlake.sinks import catalog
from meterlake.sinks.restore import restore_parts
from tests.support import (
    SimulatedCrash,
    utc_timestamp,
    data_files,
    create_df,
    make_meter,
    physical_plan,
    make_reading,
    make_register_rows,
    collect_tuples,
    make_wide_row,
    write_table,
)


class CapturedWrite(NamedTuple):
    path: str
    plan: str
    sorts_by_partition: bool


@pytest.fixture
def writes(monkeypatch):
    """Capture every DataFrameWriter Parquet, CSV and JSON write during a test."""
    captured_writes = []

    def make_spy(original):
        def write(writer, path, *args, **kwargs):
            max_concurrent_writers = int(
                writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            )
            captured_writes.append(
                CapturedWrite(
                    path, physical_plan(writer._df), max_concurrent_writers == 0
                )
            )
            return original(writer, path, *args, **kwargs)

        return write

    for name in ("parquet", "csv", "json"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return captured_writes


@pytest.fixture
def readings(spark, tmp_path):
    """Return five hours of readings for one meter, with the fourth missing and the first corrected by a later load."""
    rows = [
        *(make_reading("a", utc_timestamp(hours=hour), hour) for hour in (0, 1, 2, 4)),
        make_reading("a", utc_timestamp(), 9, utc_timestamp(days=1)),
    ]
    return spark.read.parquet(
        write_table(tmp_path / "readings.parquet", "readings", rows)
    )


def shuffle_keys(plan):
    """Return the keys and partition count of each hash shuffle in the plan, starting from the scan."""
    return re.findall(
        r"Exchange hashpartitioning\((.*?)\), [A-Z]", re.sub(r"#\d+L?", "", plan)
    )[::-1]


def assert_no_partial_aggregation(plan):
    assert shuffle_keys(plan) and not re.search(
        "Sort|Aggregate", plan.rpartition("Exchange")[2]
    )


def test_gap_detection_scales_shuffle_partitions_with_row_count(spark, readings):
    with setting(spark, TASK_ROWS_SETTING, "1"), setting(
        spark, "spark.sql.shuffle.partitions", "2"
    ):
        gaps_df = quality.find_reading_gaps(readings)
        plan = physical_plan(gaps_df)
    assert_no_partial_aggregation(plan)
    assert shuffle_keys(plan) == ["meter_id, stretch, 5", "meter_id, 5"]
    assert collect_tuples(gaps_df) == [
        ("a", utc_timestamp(hours=2), utc_timestamp(hours=4), 3600, 1)
    ]


def test_insert_shuffles_only_for_bucketing(spark, readings, writes, monkeypatch):
    table_name = f"keyed_{uuid.uuid4().hex}"
    plans = []
    original_insert = catalog.insert

    def insert_spy(df, table):
        plans.append(physical_plan(df))
        original_insert(df, table)

    monkeypatch.setattr(catalog, "insert", insert_spy)
    catalog.declare_table(spark, table_name, buckets=2)
    catalog.insert_into(readings, table_name, ["loaded_at", "consumption"])
    assert shuffle_keys("".join([*plans, *(write.plan for write in writes)])) == [
        "meter_id, datetime, 2"
    ]
    assert sorted(collect_tuples(spark.table(table_name), "consumption")) == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


def test_keyed_history_is_built_without_map_side_sort(
    spark, tmp_path, readings, writes
):
    history.build_keyed_history(readings, str(tmp_path / "history"))
    assert_no_partial_aggregation(writes[0].plan)
    assert sorted(
        collect_tuples(spark.read.parquet(writes[0].path), "consumption")
    ) == [(1,), (2,), (4,), (9,)]


def test_erasure_rewrites_table_without_sorting(spark, tmp_path, writes):
    table_path = tmp_path / "wide"
    write_table(
        table_path / "day=20170501/part-0.parquet",
        WIDE_SCHEMA,
        [make_wide_row("a", utc_timestamp()), make_wide_row("b", utc_timestamp())],
    )
    erasure.erase_meters(
        spark,
        {"wide": str(table_path)},
        create_df(spark, "meter_id string", [("a",)]),
        str(tmp_path / "log"),
    )
    assert {
        write.sorts_by_partition for write in writes if str(table_path) in write.path
    } == {False}
    assert collect_tuples(spark.read.parquet(str(table_path)), "meter_id") == [("b",)]


def test_expiry_shuffles_hourly_rollup_by_meter_and_day(
    spark, tmp_path, readings, writes
):
    table_path = str(tmp_path / "table")
    archive_path = str(tmp_path / "hourly")
    retention.append_by_reading_day(readings, table_path)
    retention.expire_readings(
        spark, table_path, archive_path, utc_timestamp(hours=1), by_reading_day=True
    )
    partition_keys = {
        keys.rpartition(", ")[0]
        for write in writes
        for keys in shuffle_keys(write.plan)
    }
    assert partition_keys == {"day", "meter_id, day"}
    assert collect_tuples(retention.hourly_archive(spark, archive_path).read()) == [
        ("a", utc_timestamp(), 9, 2, "20170501")
    ]


def test_scorecard_shuffles_readings_once_then_only_meter_aggregates(readings):
    scorecard_df = quality.meter_quality_scorecard(readings)
    assert_no_partial_aggregation(physical_plan(scorecard_df))
    assert len(shuffle_keys(physical_plan(scorecard_df))) == 2
    assert collect_tuples(scorecard_df) == [("a", 5, 4, 1, 0, 0, 0, 1, 1.0)]


def test_daily_totals_shuffle_readings_by_local_day(spark, tmp_path, readings, writes):
    totals = history.DailyTotals(spark, str(tmp_path / "totals"))
    totals.update(readings)
    assert_no_partial_aggregation(writes[0].plan)
    assert re.search(r"Europe/Brussels.* AS _day#", writes[0].plan)
    assert collect_tuples(totals.read(), "reading_count", "total", "peak") == [
        (4, 16, 9)
    ]


def test_unusual_days_shuffle_readings_by_local_day(spark, readings):
    daily_usage_df = unusual_days._compute_daily_usage(
        readings,
        create_df(spark, "meters", make_register_rows(make_meter("a"))),
        21,
        "Europe/Brussels",
    )
    assert re.search(r"Europe/Brussels.* AS _day#", physical_plan(daily_usage_df))
    assert collect_tuples(daily_usage_df, "meter_id", "use") == [("a", 16)]


def test_end_uses_share_one_shuffle_for_corrections_and_daily_aggregation(
    spark, readings, monkeypatch
):
    def crash_with_plan(daily_df, *_args):
        raise SimulatedCrash(physical_plan(daily_df))

    monkeypatch.setattr(end_uses, "with_degree_days", crash_with_plan)
    with pytest.raises(SimulatedCrash) as exc_info:
        end_uses.disaggregate_end_uses(
            readings,
            create_df(spark, "meters", make_register_rows(make_meter("a"))),
            None,
        )
    partition_keys = [
        keys.rpartition(", ")[0] for keys in shuffle_keys(str(exc_info.value))
    ]
    assert [keys for keys in partition_keys if keys != "meter_id"] == ["meter_id, day"]


def test_restore_parts_splits_lines_into_small_ordered_files(spark, tmp_path):
    lines_df = create_df(
        spark,
        "meter_lines",
        [(line_no, str(line_no)) for line_no in reversed(range(12))],
    )
    with setting(spark, TASK_ROWS_SETTING, "24"):
        restore_parts(lines_df, str(tmp_path / "file"))
    parts = [path.read_text().split() for path in data_files(tmp_path / "file")]
    assert parts == [
        [str(line_no) for line_no in range(start, start + 4)] for start in (0, 4, 8)
    ]


def test_erasure_avoids_shuffle_join_when_erased_messages_exceed_broadcast_threshold(
    spark, tmp_path, writes
):
    # The malformed payloads are synthetic test data.
    retained_payloads = [None, "", "t;1;b", "t;1;b", "t;1;b;x;ab"]
    erased_payloads = [
        *(f"t;{number};a" for number in range(200)),
        " A ",
        "t,a",
        "t;1;b;x;a",
        "t;t;t;t;a",
    ]
    table_path = tmp_path / "messages"
    audit_path = str(tmp_path / "record")
    write_table(
        table_path / "part-0.parquet",
        "payload string",
        list(zip(retained_payloads + erased_payloads)),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        erasure.erase_meters(
            spark,
            {"messages": str(table_path)},
            create_df(spark, "meter_id string", [("a",)]),
            audit_path,
        )
    (staging_write,) = (write for write in writes if "/lot-" in write.path)
    assert (
        "SortMergeJoin" not in staging_write.plan
        and "ShuffledHashJoin" not in staging_write.plan
    )
    assert sorted(
        collect_tuples(spark.read.parquet(str(table_path))), key=str
    ) == sorted(zip(retained_payloads), key=str)
    assert collect_tuples(erasure.erasure_audit_table(spark, audit_path).read()) == [
        ("A", len(erased_payloads), "messages")
    ]


@pytest.mark.parametrize("codec", ["zstd", "snappy"])
def test_erasure_preserves_compression_codec(spark, tmp_path, codec):
    table_path = str(tmp_path / "narrow")
    df = create_df(spark, "meter_id string, day string", [("a", "x"), ("b", "x")])
    df.write.parquet(table_path, partitionBy="day", compression=codec)
    erasure.erase_meters(
        spark,
        {"narrow": table_path},
        create_df(spark, "meter_id string", [("a",)]),
        str(tmp_path / "record"),
    )
    assert [path.suffixes[-2] for path in data_files(table_path)] == [f".{codec}"]
    assert collect_tuples(spark.read.parquet(table_path)) == [("b", "x")]
