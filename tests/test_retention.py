"""Tests for expiring readings into the hourly archive and for the underlying restartable table rewrite."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep, time

import pytest

from meterlake.jobs.history import keyed_history
from meterlake.jobs.retention import (
    append_by_reading_day,
    union_tiers,
    expire_readings,
    hourly_archive,
)
from meterlake.operators.projection import project_wide
from meterlake.schemas import READING_KEY, WIDE_SCHEMA
from meterlake.sinks import rewrite
from meterlake.sinks.lease import LEASE_SECONDS, lease
from meterlake.sinks.parquet import append_table
from meterlake.sinks.rewrite import (
    ConcurrentModificationError,
    ParquetTable,
    maintenance_path,
)
from tests.support import (
    SimulatedCrash,
    utc_timestamp,
    data_files,
    create_df,
    make_reading,
    crash_at_marker,
    crash_once,
    collect_tuples,
    make_wide_row,
    write_file,
)

CUTOFF = utc_timestamp(hours=12, minutes=30)
FIRST_LOAD = [
    *[make_reading("a", utc_timestamp(days=-1, minutes=59), 2)] * 2,
    make_reading("A", utc_timestamp("2000-01-01"), -1),
    make_reading("a", utc_timestamp(hours=12, minutes=30, microseconds=-1), 8),
    make_reading("a", CUTOFF, 16),
    make_reading("a", utc_timestamp(days=1), 32),
]
LATE_LOAD = [
    make_reading("a", utc_timestamp(days=-1), 64),
    make_reading("a", utc_timestamp(hours=13), 128),
]
EXPECTED = [
    ("hourly", "A", utc_timestamp("2000-01-01"), -1, 1),
    ("hourly", "a", utc_timestamp(days=-1), 68, 3),
    ("hourly", "a", utc_timestamp(hours=12), 8, 1),
    ("raw", "a", CUTOFF, 16, 1),
    ("raw", "a", utc_timestamp(hours=13), 128, 1),
    ("raw", "a", utc_timestamp(days=1), 32, 1),
]


class RetentionHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.table = str(base_dir / "my [readings]")
        self.archive = str(base_dir / "hourly")

    def load(self, rows):
        """Append rows directly, simulating a writer that is unaware of the retention job."""
        schema = "meter_id string, datetime timestamp, consumption double, day string"
        df = create_df(
            self.spark, schema, [(*row[:3], f"{row[1]:%Y%m%d}") for row in rows]
        )
        append_table(df.coalesce(1), self.table, ["day"])

    def expire(self):
        expire_readings(
            self.spark, self.table, self.archive, CUTOFF, by_reading_day=True
        )

    def tiers(self):
        retained_df = ParquetTable(self.spark, self.table).search()
        return sorted(
            collect_tuples(
                union_tiers(
                    retained_df, hourly_archive(self.spark, self.archive).read()
                )
            )
        )


@pytest.fixture
def store(spark, tmp_path):
    return RetentionHarness(spark, tmp_path)


def test_expiry_merges_late_rows_into_archive_without_rewriting_later_partitions(
    spark, store, tmp_path
):
    append_by_reading_day(create_df(spark, "readings", FIRST_LOAD), store.table)
    next_day_files = data_files(f"{store.table}/day=20170502")
    store.expire()
    append_by_reading_day(create_df(spark, "readings", LATE_LOAD), store.table)
    store.expire()
    files_before_rerun = data_files(tmp_path)
    store.expire()
    assert store.tiers() == EXPECTED
    assert (
        next_day_files.items() < files_before_rerun.items()
        and data_files(tmp_path) == files_before_rerun
    )
    assert os.listdir(maintenance_path(store.table)) == []


@pytest.mark.parametrize(
    "marker", ["/begun", "/swapped", "/change.json", "/applied/", "/booked"]
)
def test_load_after_crash_at_any_step_causes_no_data_loss_or_duplicates(
    store, monkeypatch, marker
):
    store.load(FIRST_LOAD)
    crash_at_marker(monkeypatch, marker)
    with pytest.raises(SimulatedCrash):
        store.expire()
    store.load(LATE_LOAD)
    store.expire()
    assert store.tiers() == EXPECTED


def test_unpartitioned_wide_table_is_restored_after_crash_during_swap(
    spark, store, monkeypatch
):
    def delete_table_and_crash(*_args):
        shutil.rmtree(store.table)
        raise SimulatedCrash

    def load(rows):
        wide_df = create_df(
            spark, WIDE_SCHEMA, [make_wide_row(*row[:3]) for row in rows]
        )
        append_table(project_wide(wide_df, "stream"), store.table)

    load(FIRST_LOAD)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(rewrite, "overwrite_table", delete_table_and_crash)
        expire_readings(spark, store.table, store.archive, CUTOFF)
    load(LATE_LOAD)
    expire_readings(spark, store.table, store.archive, CUTOFF)
    assert store.tiers() == EXPECTED
    assert set(collect_tuples(ParquetTable(spark, store.table).search(), "Type")) == {
        ("electricity",)
    }


def test_expiry_and_upserts_do_not_overwrite_each_other_after_crash(
    spark, store, monkeypatch
):
    def upsert_correction(value):
        correction_df = create_df(
            spark, history.schema, [(CUTOFF, value, "a", "20170501")]
        )
        history.upsert(correction_df, READING_KEY)

    history = keyed_history(spark, store.table)
    store.load(FIRST_LOAD + LATE_LOAD)
    crash_once(monkeypatch, rewrite, "overwrite_partitions")
    with pytest.raises(SimulatedCrash):
        store.expire()
    crash_at_marker(monkeypatch, "/applied/")
    with pytest.raises(SimulatedCrash):
        upsert_correction(17.0)
    with pytest.raises(ValueError, match="rerun it first"):
        store.expire()
    upsert_correction(16.0)
    store.expire()
    assert store.tiers() == EXPECTED


def test_rewrite_detects_concurrent_modification_and_leaves_table_unchanged(
    spark, store
):
    store.load(FIRST_LOAD)
    table = ParquetTable(spark, store.table)
    partition_dirs = ["/day=20170501"]
    stale_df = table.read(partition_dirs)
    replacement_df = spark.createDataFrame(stale_df.toArrow())
    store.expire()
    files_before = data_files(store.table)
    with pytest.raises(ConcurrentModificationError):
        table.replace(partition_dirs, stale_df, replacement_df)
    assert data_files(store.table) == files_before and table.leftovers() == []


def test_expiry_rejects_missing_table_or_directory_with_unmanaged_files(spark, store):
    with pytest.raises(ValueError, match="no table"):
        store.expire()
    append_table(create_df(spark, "readings", FIRST_LOAD).coalesce(1), store.table)
    (part_file,) = data_files(store.table)
    shutil.copy(part_file, Path(store.table, "kept by hand.parquet"))
    with pytest.raises(ValueError, match="cannot be replaced"):
        expire_readings(spark, store.table, store.archive, CUTOFF)
    assert len(data_files(store.table)) == 2


def test_lease_is_exclusive_and_ignores_expired_claims(spark, tmp_path):
    stale_heartbeat = write_file(tmp_path / "claim-killed/alive")
    holders = []
    os.utime(stale_heartbeat, (time() - 2 * LEASE_SECONDS,) * 2)

    def hold_lease(worker_id):
        with lease(spark, str(tmp_path)):
            holders.append(worker_id)
            sleep(0.2)
            holders.append(worker_id)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(hold_lease, range(3)))
    assert (
        holders[::2] == holders[1::2]
        and len(holders) == 6
        and os.listdir(tmp_path) == ["claim-killed"]
    )
