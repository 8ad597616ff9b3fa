"""Tests for the command-line interface."""

import pytest

from meterlake.cli import main
from tests.support import (
    utc_timestamp,
    make_message,
    make_meter,
    make_meter_line,
    make_reading,
    make_register_rows,
    collect_tuples,
    write_file,
    write_table,
)


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run


def test_generates_loads_and_reports_on_dataset(spark, command, tmp_path):
    register_path = write_table(
        tmp_path / "meters.parquet", "meters", make_register_rows(make_meter("a"))
    )
    assert "written=500," in command(
        "generate-dataset", register_path, tmp_path / "csv", "small", "--seed", 3
    )
    assert "written=500," in command(
        "load-dataset", tmp_path / "csv", "small_wide", tmp_path / "wide"
    )
    command(
        "stale-meters",
        tmp_path / "wide",
        "2015-01-03",
        "--days",
        1,
        "--output",
        tmp_path / "report",
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "report")), "last_reading"
    ) == [(utc_timestamp("2015-01-01 00:08:19"),)]
    assert "kwh" in command(
        "sql",
        "SELECT unit FROM meters WHERE meter_id = :id",
        tmp_path,
        "--parameter",
        "id=a",
    )


def test_overview_includes_streamed_and_reprocessed_messages(command, tmp_path):
    write_table(
        tmp_path / "topic/1.parquet",
        "meter_messages",
        [make_message(1, utc_timestamp(), "a"), make_message(2, utc_timestamp(), "b")],
    )
    meter_file = write_file(
        tmp_path / "meters.csv", make_meter_line("a", sensor_type="natural gas")
    )
    stream_args = (
        meter_file,
        tmp_path / "wide",
        tmp_path / "progress",
        "--keep-envelope",
    )
    command("ingest-stream", tmp_path / "topic", *stream_args)
    write_file(tmp_path / "meters.csv", make_meter_line("b"))
    command("reprocess-unknown-meters", *stream_args)
    overview = command("overview", tmp_path / "wide", "2017-05-02T06:00")
    assert (
        "/analysis/naturalgas/a" in overview and "/analysis/electricity/b" in overview
    )


def test_validated_readings_load_into_queryable_catalog_table(command, tmp_path):
    source_path = write_table(
        tmp_path / "in.parquet",
        "readings",
        [make_reading(meter_id, utc_timestamp()) for meter_id in ("ok", "too long")],
    )
    schema = "datetime timestamp, consumption double, meter_id varchar(2) not null"
    tables_dir = tmp_path / "tables"
    assert "written=1, rejected=1" in command(
        "screen-table", source_path, tmp_path / "fit", "--schema", schema
    )
    command("declare-table", tables_dir, "history", "--buckets", 2)
    command("insert-into", tables_dir, "history", tmp_path / "fit")
    assert "nothing to merge" in command("compact-table", tables_dir, "history")
    command("duplicate-table", tables_dir, "history", "backup")
    assert " ok|" in command("query-tables", "SELECT meter_id FROM backup", tables_dir)
