"""Tests for sources, sinks and scratch storage, including recovery from interrupted writes."""

import bz2
import gzip
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.operators.projection import conform_to_schema
from meterlake.schemas import NARROW_SCHEMA, TYPED_WIDE_SCHEMA
from meterlake.sinks import partitioned
from meterlake.sinks.parquet import append_table, create_table, overwrite_table
from meterlake.sinks.partitioned import PartitionedTable
from meterlake.sinks.restore import restore_documents, restore_line_files
from meterlake.sinks.text import write_lines
from tests.support import (
    SimulatedCrash,
    utc_timestamp,
    data_files,
    create_df,
    collect_tuples,
    write_file,
    write_table,
)

ROW_SCHEMA = "key string, value long, day string"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), StructType.fromDDL("key string, value long")
    )
    table.upsert(
        create_df(spark, ROW_SCHEMA, [("a", 1, "01"), ("b", 2, "01"), ("c", 3, "02")]),
        ["key"],
    )
    return table


def test_materialize_writes_to_shared_folder(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert storage.qualify_path(spark, file).startswith(
        storage.qualify_path(spark, storage.shared_folder(spark))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_create_table_marks_required_columns_non_nullable(spark, tmp_path):
    create_table(spark, str(tmp_path), TYPED_WIDE_SCHEMA)
    create_table(spark, str(tmp_path), TYPED_WIDE_SCHEMA)
    (file,) = data_files(tmp_path)
    assert [(field.name, field.nullable) for field in pq.read_schema(file)] == [
        (n, False) for n in TYPED_WIDE_SCHEMA.names
    ]


def test_null_in_required_column_is_rejected(spark):
    with pytest.raises(PySparkException, match="required column meter_id"):
        conform_to_schema(
            create_df(spark, NARROW_SCHEMA, [(utc_timestamp(), 1.0, None)]),
            NARROW_SCHEMA,
        ).collect()


def test_append_does_not_commit_temporary_files_from_killed_job(spark, tmp_path):
    write_table(
        tmp_path / "_temporary/0/task_201701010000_0001_m_000000/part-0.parquet",
        "id long",
        [(7,)],
    )
    append_table(spark.range(1), str(tmp_path))
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [(0,)]


def test_overwrite_rejects_paths_with_unmanaged_files(spark, tmp_path):
    notes_path = write_file(tmp_path / "notes.txt", "keep me")
    for path in (notes_path, str(tmp_path)):
        with pytest.raises(ValueError, match="cannot be replaced"):
            overwrite_table(spark.range(1), path)
        with pytest.raises(ValueError, match="cannot be replaced"):
            write_lines(spark.range(1), F.lit("line"), path)
    assert Path(notes_path).exists()


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, table):
    second_day_files = data_files(f"{table.path}/day=02")
    table.upsert(
        create_df(spark, ROW_SCHEMA, [("a", 9, "01"), ("c", 3, "02"), ("d", 4, "02")]),
        ["key"],
    )
    assert sorted(collect_tuples(table.read())) == [
        ("a", 9, "01"),
        ("b", 2, "01"),
        ("c", 3, "02"),
        ("d", 4, "02"),
    ]
    assert second_day_files.items() < data_files(f"{table.path}/day=02").items()


def test_upsert_is_correct_after_cache_eviction(spark, table, monkeypatch):
    incoming_df = create_df(
        spark, ROW_SCHEMA, [("a", 9, "01"), ("e", 5, "01"), ("d", 4, "02")]
    )
    monkeypatch.setattr(type(incoming_df), "persist", lambda df: df)
    table.upsert(incoming_df, ["key"])
    assert sorted(collect_tuples(table.read(), "key", "value")) == [
        ("a", 9),
        ("b", 2),
        ("c", 3),
        ("d", 4),
        ("e", 5),
    ]


def test_partition_values_round_trip_unchanged(spark, table):
    edge_case_rows = [("x", 1, "a/b=%41 [*]}"), ("y", 1, "007")]
    table.upsert(create_df(spark, ROW_SCHEMA, edge_case_rows), ["key"])
    assert (
        sorted(collect_tuples(table.read(day for *_, day in edge_case_rows)))
        == edge_case_rows
    )


def test_rewrite_interrupted_between_delete_and_move_is_applied_exactly_once(
    spark, table, monkeypatch
):
    def delete_partition_and_crash(*_args):
        shutil.rmtree(f"{table.path}/day=01")
        raise SimulatedCrash

    def accumulate_batch():
        table.accumulate(
            create_df(spark, ROW_SCHEMA, [("a", 10, "01")]),
            ["key"],
            [F.sum("value").alias("value")],
            "batch-1",
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(partitioned, "overwrite_partitions", delete_partition_and_crash)
        accumulate_batch()
    accumulate_batch()
    table.upsert(create_df(spark, ROW_SCHEMA, [("b", 5, "01")]), ["key"])
    accumulate_batch()
    assert sorted(collect_tuples(table.read())) == [
        ("a", 11, "01"),
        ("b", 5, "01"),
        ("c", 3, "02"),
    ]


def test_rewrite_clears_partition_with_no_replacement_rows(spark, table):
    table.rewrite(
        ["01", "03"],
        lambda _existing_df: create_df(spark, ROW_SCHEMA, [("z", 0, "03")]),
    )
    assert sorted(collect_tuples(table.read())) == [("c", 3, "02"), ("z", 0, "03")]


def test_replayed_batch_replaces_its_previous_output_in_all_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), StructType.fromDDL("key string, value long")
    )
    table.append_once(create_df(spark, ROW_SCHEMA, [("a", 1, "01")]), "first")
    table.append_once(
        create_df(spark, ROW_SCHEMA, [("b", 1, "01"), ("c", 1, "02")]), "second"
    )
    table.append_once(create_df(spark, ROW_SCHEMA, [("b", 2, "01")]), "second")
    assert sorted(collect_tuples(table.read())) == [("a", 1, "01"), ("b", 2, "01")]


def test_lines_are_written_verbatim_after_header(spark, tmp_path):
    lines = ['#a,"b" \\ c ', '"x",\t y\0z', " ", "é,,茶", "x" * 100_000]
    write_lines(
        create_df(spark, "line string", zip(lines)),
        F.col("line"),
        str(tmp_path),
        "A,B.c",
        lines_per_file=2,
    )
    parts = [path.read_text("utf-8").split("\n")[:-1] for path in data_files(tmp_path)]
    assert all(part[0] == "A,B.c" and len(part) <= 3 for part in parts)
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines)


def test_hadoop_file_listing_matches_local_listing(spark, tmp_path, mounted):
    for name in ("a", "_b/.c", "d/e; length=7; é"):
        write_file(tmp_path / "in" / name, name)
    (tmp_path / "in/none").mkdir()
    local_files = {
        path.split("/in/")[1]: size
        for path, size in storage.list_files_recursive(spark, f"file:{tmp_path}/in")
    }
    assert {
        path.split("/in/")[1]: size
        for path, size in storage.list_files_recursive(spark, f"{mounted}/in")
    } == local_files
    assert (
        len(local_files) == 3
        and list(storage.list_files_recursive(spark, f"{mounted}/in/none")) == []
    )


def test_appended_rows_are_compacted_when_small_file_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    def aggregate_max(df):
        return df.groupBy("key", "day").agg(F.max("value").alias("value"))

    monkeypatch.setattr(partitioned, "MOST_SMALL_FILES", 2)
    table = PartitionedTable(
        spark, str(tmp_path), StructType.fromDDL("key string, value long")
    )
    row_counts = []
    for value in (1, 3, 2, 0):
        table.fold_in(create_df(spark, ROW_SCHEMA, [("a", value, "01")]), aggregate_max)
        row_counts.append(table.read().count())
    assert row_counts == [1, 2, 1, 2] and collect_tuples(
        aggregate_max(table.read())
    ) == [("a", "01", 3)]


def test_restore_preserves_line_order(spark, tmp_path):
    lines_df = spark.range(-5, 3000).select(
        F.lit("a/b.csv").alias("file_path"), F.col("id").alias("line_no")
    )
    restore_line_files(
        lines_df.withColumn("line", F.col("line_no").cast("string")).repartition(5),
        str(tmp_path),
    )
    assert (tmp_path / "a/b.csv").read_text() == "".join(
        f"{line_no}\n" for line_no in range(-5, 3000)
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a path within"):
        restore_documents(
            create_df(spark, "file_path string, body string", [("../out", "x")]),
            str(tmp_path / "in"),
        )
    assert not (tmp_path / "out").exists()
