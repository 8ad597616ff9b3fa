"""Tests for session catalog tables bucketed by key."""

import shutil
import uuid
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlake.analytics.dashboard import meter_overview, run_sql
from meterlake.jobs.erasure import erase_meters, erasure_audit_table
from meterlake.jobs.retention import expire_readings, hourly_archive
from meterlake.schemas import NARROW_SCHEMA, WIDE_SCHEMA
from meterlake.session import run_concurrently
from meterlake.sinks.buckets import bucket_of
from meterlake.sinks.catalog import (
    find_new_readings,
    compact_table,
    declare_table,
    duplicate_table,
    insert_into,
    open_database,
    get_table_location,
)
from meterlake.sinks.rewrite import ParquetTable
from tests.support import (
    SimulatedCrash,
    utc_timestamp,
    data_files,
    create_df,
    physical_plan,
    make_reading,
    rows_scanned,
    crash_at_marker,
    collect_tuples,
    make_wide_row,
    write_table,
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "analyst's tables"


@pytest.fixture
def name(spark, folder):
    database = f"test_{uuid.uuid4().hex}"
    open_database(spark, database, str(folder))
    return f"{database}.readings"


def read_table_rows(spark, name):
    return sorted(
        collect_tuples(
            run_sql(
                spark,
                "SELECT meter_id, consumption FROM IDENTIFIER(:name)",
                {"name": name},
            )
        )
    )


def test_redeclare_preserves_rows_and_copy_stays_independent_across_sessions(
    spark, name, folder
):
    first_batch = [
        make_reading("a", utc_timestamp(), 5, utc_timestamp(days=1)),
        make_reading("a", utc_timestamp(), 1, utc_timestamp(days=2)),
        make_reading("a", utc_timestamp(), 3, utc_timestamp(days=1)),
    ]
    second_batch = [
        make_reading("a", utc_timestamp(), 0),
        make_reading("a ", utc_timestamp(), 6),
        make_reading("a", utc_timestamp(microseconds=1), 7),
    ]
    declare_table(spark, name, buckets=3)
    assert read_table_rows(spark, name) == []
    insert_into(create_df(spark, "readings", first_batch), name, ["loaded_at"])
    duplicate_table(spark, name, f"{name}_copy")
    files_before = data_files(folder)
    declare_table(spark, name, buckets=5)
    for _ in range(2):
        insert_into(create_df(spark, "readings", second_batch), name)
    assert (
        read_table_rows(spark, name) == [("a", 3), ("a", 7), ("a ", 6)]
        and files_before.items() < data_files(folder).items()
    )

    # Simulate a new session by opening the directory under a new database name, which has no catalog metadata.
    table, copy = open_database(spark, f"later_{uuid.uuid4().hex}", str(folder))
    insert_into(create_df(spark, "readings", first_batch + second_batch), table)
    assert read_table_rows(spark, table) == read_table_rows(
        spark, name
    ) and read_table_rows(spark, copy) == [("a", 3)]
    assert not {*spark.table(copy).inputFiles()} & {*spark.table(table).inputFiles()}


def test_anti_join_does_not_shuffle_target_and_meter_lookup_skips_data(
    spark, name, folder
):
    meter_id = F.when(F.col("id") % 3 == 0, "busy").otherwise(
        F.concat(F.lit("m"), F.col("id") % 100)
    )
    df = (
        spark.range(60_000)
        .select(F.timestamp_seconds("id"), F.lit(1.0), meter_id)
        .toDF(*NARROW_SCHEMA.names)
    )
    declare_table(spark, name, buckets=4)
    insert_into(df, name)

    source_plan, target_plan = physical_plan(find_new_readings(df, name)).split(
        "Range (0, 60000"
    )
    assert (
        "LeftAnti" in source_plan
        and "Bucketed: true" in target_plan
        and "Exchange" not in target_plan
    )
    single_meter_df = spark.sql(f"SELECT * FROM {name} WHERE meter_id = 'm50'")
    assert (
        len(single_meter_df.collect()) == 400 and rows_scanned(single_meter_df) <= 8000
    )
    rows_per_file = [
        count
        for _, count in spark.table(name)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert len(rows_per_file) == 4 and max(rows_per_file) < 1.1 * min(rows_per_file)


def test_retry_completes_interrupted_insert_without_duplicate_keys(spark, name, folder):
    df = create_df(
        spark,
        "readings",
        [make_reading(str(number), utc_timestamp()) for number in range(9)],
    )
    declare_table(spark, name, buckets=3)
    insert_into(df, name)
    # Simulate the job being killed while committing its output files.
    uncommitted_dir = folder / "readings/_temporary/0/task_201701010000_0001_m_000000"
    uncommitted_dir.mkdir(parents=True)
    (file := min(data_files(folder))).rename(uncommitted_dir / file.name)
    insert_into(df, name)
    assert read_table_rows(spark, name) == [(str(number), 1) for number in range(9)]

    write_table(
        folder / "readings_copy/_temporary/0/task_1/part-0.parquet",
        NARROW_SCHEMA,
        [(utc_timestamp(), 1.0, "0")],
    )
    duplicate_table(spark, name, f"{name}_copy")
    assert read_table_rows(spark, f"{name}_copy") == read_table_rows(spark, name)


def test_wide_table_applies_naming_profile_and_rejects_unsafe_operations(
    spark, name, folder
):
    declare_table(spark, name, wide=True, profile="stream", buckets=2)
    insert_into(
        create_df(spark, WIDE_SCHEMA, [make_wide_row("a", utc_timestamp())] * 2), name
    )
    assert collect_tuples(spark.sql(f"SELECT MeterId, Type FROM {name}")) == [
        ("a", "electricity")
    ]
    assert meter_overview(spark.table(name), utc_timestamp()).count() == 1
    unrelated_file = write_table(
        folder / "readings_old/data.parquet", NARROW_SCHEMA, []
    )
    error_cases = {
        "other columns": lambda: declare_table(spark, name),
        "already in use": lambda: duplicate_table(spark, name, f"{name}_old"),
        "has been declared": lambda: insert_into(spark.table(name), f"{name}_new"),
        "not a plain": lambda: declare_table(spark, "a; DROP TABLE b"),
        "not filed by day": lambda: expire_readings(
            spark, f"{folder}/readings", f"{folder}/hourly", utc_timestamp(), True
        ),
        "reserved": lambda: declare_table(spark, f"{name}_upkeep"),
    }
    for message, action in error_cases.items():
        with pytest.raises(ValueError, match=message):
            action()
    assert Path(unrelated_file).exists()


def insert_hours(spark, name, hours):
    """Insert one reading per hour, using the hour offset as its consumption."""
    insert_into(
        create_df(
            spark,
            "readings",
            [make_reading("a", utc_timestamp(hours=hour), hour) for hour in hours],
        ),
        name,
    )


def list_bucket_ids(spark, name):
    return sorted(map(bucket_of, spark.table(name).inputFiles()))


def test_compaction_leaves_one_file_per_bucket_without_a_shuffle(spark, name):
    declare_table(spark, name, buckets=3)
    assert not compact_table(spark, name)
    for start_hour in (0, 30):
        insert_hours(spark, name, range(start_hour, start_hour + 30))
    assert len(list_bucket_ids(spark, name)) == 6 and not compact_table(
        spark, name, most_files=2
    )

    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    assert compact_table(spark, name)
    sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(name)
    )
    assert {len(job.stageIds) for job in jobs} == {1}
    assert list_bucket_ids(spark, name) == [0, 1, 2] and not compact_table(spark, name)
    insert_hours(spark, name, range(61))
    assert read_table_rows(spark, name) == [("a", hour) for hour in range(61)]


def test_concurrent_inserts_during_rewrite_do_not_duplicate_or_lose_keys(spark, name):
    declare_table(spark, name, buckets=3)
    insert_hours(spark, name, range(10))
    table = ParquetTable(spark, get_table_location(spark, name))
    snapshot_df = table.read([""])
    run_concurrently(spark, [partial(insert_hours, spark, name, range(5, 30))] * 2)
    table.replace([""], snapshot_df, snapshot_df.filter("consumption > 0"))
    assert read_table_rows(spark, name) == [
        ("a", hour) for hour in range(1, 30)
    ] and list_bucket_ids(spark, name) == [0, 1, 2]


@pytest.mark.parametrize("next_step", ["expire", "declare", "open"])
def test_recovers_bucketed_table_after_crash_during_expiry(
    spark, name, folder, monkeypatch, next_step
):
    archive_path = str(folder.parent / "hourly")
    expire = partial(
        expire_readings,
        spark,
        get_table_location(spark, name),
        archive_path,
        utc_timestamp(hours=2),
    )
    declare_table(spark, name, buckets=3)
    insert_hours(spark, name, range(30))
    crash_at_marker(monkeypatch, "/swapped")
    with pytest.raises(SimulatedCrash):
        expire()
    shutil.rmtree(folder / "readings")

    steps = {
        "expire": expire,
        "declare": partial(declare_table, spark, name, buckets=5),
        "open": partial(open_database, spark, f"later_{uuid.uuid4().hex}", str(folder)),
    }
    steps[next_step]()
    assert list_bucket_ids(spark, name) == [0, 1, 2]
    insert_hours(spark, name, range(2, 31))
    expire()
    assert read_table_rows(spark, name) == [("a", hour) for hour in range(2, 31)]
    assert sorted(
        collect_tuples(
            hourly_archive(spark, archive_path).read(), "consumption", "reading_count"
        )
    ) == [(0, 1), (1, 1)]


def test_erasure_preserves_wide_table_key_and_can_delete_all_rows(
    spark, name, tmp_path, either_scale
):
    def erase(meter_id):
        ids_df = create_df(spark, "meter_id string", [(meter_id,)])
        erase_meters(
            spark, {"keyed": get_table_location(spark, name)}, ids_df, audit_path
        )

    retained_rows = [
        make_wide_row("stays", utc_timestamp(hours=hour)) for hour in range(20)
    ]
    audit_path = str(tmp_path / "record")
    declare_table(spark, name, wide=True, profile="stream", buckets=2)
    insert_into(
        create_df(
            spark,
            WIDE_SCHEMA,
            [
                *retained_rows,
                make_wide_row("Leaver ", utc_timestamp()),
                make_wide_row("leaver", utc_timestamp()),
            ],
        ),
        name,
    )
    erase("LEAVER")
    insert_into(create_df(spark, WIDE_SCHEMA, retained_rows), name)
    assert sorted(collect_tuples(spark.table(name))) == [
        tuple(row.values()) for row in retained_rows
    ]
    assert list_bucket_ids(spark, name) == [0, 1]
    erase("stays")
    declare_table(spark, name, wide=True, profile="stream")
    assert spark.table(name).isEmpty()
    assert sorted(collect_tuples(erasure_audit_table(spark, audit_path).read())) == [
        ("LEAVER", 2, "keyed"),
        ("STAYS", 20, "keyed"),
    ]
