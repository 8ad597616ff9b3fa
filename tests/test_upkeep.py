"""Tests for table maintenance jobs: which partitions they modify and whether reruns are idempotent."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from meterlake import storage
from meterlake.jobs import history
from meterlake.schemas import NARROW_SCHEMA
from meterlake.sinks.partitioned import PartitionedTable
from tests.support import (
    SimulatedCrash,
    utc_timestamp,
    data_files,
    create_df,
    make_reading,
    crash_once,
    collect_tuples,
    write_table,
)


def create_delivery_df(spark, *lines):
    return create_df(
        spark,
        "reading_lines",
        [("a.csv", line_no, line) for line_no, line in enumerate(lines)],
    )


def test_insert_new_readings_is_idempotent(spark, tmp_path):
    write_table(
        tmp_path / "part.parquet", NARROW_SCHEMA, [(utc_timestamp(), 1.0, "a")] * 2
    )
    delivery_df = create_delivery_df(
        spark,
        "2017-05-01 00:00:00 UTC,5,a",
        "2017-05-02 00:00:00,7,a",
        "2017-05-02 00:00:00.0,6,a",
    )
    assert collect_tuples(history.insert_new_readings(delivery_df, str(tmp_path))) == [
        ("a", utc_timestamp(days=1), 7.0, "a.csv", 1)
    ]
    assert history.insert_new_readings(delivery_df, str(tmp_path)).isEmpty()
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path)), "consumption")) == [
        (1,),
        (1,),
        (7,),
    ]


def test_insert_skips_existing_readings_with_min_and_max_timestamps(spark, tmp_path):
    delivery_df = create_delivery_df(
        spark, "0001-01-01 00:00:00,1,a", "9999-12-31 23:59:59.999999,1,a"
    )
    assert [
        history.insert_new_readings(delivery_df, str(tmp_path)).count()
        for _ in range(2)
    ] == [2, 0]


def test_corrections_skip_unaffected_partitions_and_recover_from_crash(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "history")
    history.build_keyed_history(
        create_df(
            spark,
            "readings",
            [
                make_reading(meter_id, utc_timestamp(days=day))
                for meter_id in "ab"
                for day in (0, 1)
            ],
        ),
        table_path,
    )
    first_day_files = data_files(f"{table_path}/day=20170501")
    delivery_df = create_delivery_df(
        spark,
        "2017-05-02 00:00:00,9,a",
        "2017-05-02 00:00:00,8,a",
        "2017-05-03 00:00:00,3,a",
    )

    crash_once(monkeypatch, PartitionedTable, "_put")
    with pytest.raises(SimulatedCrash):
        history.upsert_corrected_readings(delivery_df, table_path)
    assert history.upsert_corrected_readings(delivery_df, table_path).isEmpty()
    assert data_files(f"{table_path}/day=20170501") == first_day_files
    assert sorted(
        collect_tuples(
            history.keyed_history(spark, table_path).read(),
            "day",
            "meter_id",
            "consumption",
        )
    ) == [
        ("20170501", "a", 1),
        ("20170501", "b", 1),
        ("20170502", "a", 8),
        ("20170502", "b", 1),
        ("20170503", "a", 3),
    ]


def test_daily_totals_rewrite_only_partitions_affected_by_new_loads(
    spark, tmp_path, monkeypatch
):
    first_load_time = utc_timestamp(days=5)
    second_load_time = utc_timestamp(days=6)
    rows = [
        make_reading("a", utc_timestamp(days=day, hours=hour), 1, first_load_time)
        for day in range(3)
        for hour in (1, 2)
    ]
    rows += [
        make_reading("a", utc_timestamp(hours=1), 5, second_load_time),
        make_reading("b", utc_timestamp(days=2, hours=22), 2, second_load_time),
    ]
    readings_df = create_df(spark, "readings", rows)
    totals = history.DailyTotals(spark, str(tmp_path))

    assert len(totals.update(readings_df, loaded_before=second_load_time)) == 3
    unaffected_files = data_files(tmp_path / "day=2017-05-02")
    crash_once(monkeypatch, storage, "write_marker")
    with pytest.raises(SimulatedCrash):
        totals.update(readings_df)
    assert totals.update(readings_df) == [date(2017, 5, 1), date(2017, 5, 4)]
    assert (
        totals.update(readings_df)
        == totals.update(readings_df, loaded_before=second_load_time)
        == []
    )
    assert data_files(tmp_path / "day=2017-05-02") == unaffected_files
    assert sorted(collect_tuples(totals.read())) == [
        ("a", date(2017, 5, 1), 2, 6, 5),
        ("a", date(2017, 5, 2), 2, 2, 1),
        ("a", date(2017, 5, 3), 2, 2, 1),
        ("b", date(2017, 5, 4), 1, 2, 2),
    ]
