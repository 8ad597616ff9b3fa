"""Tests for consolidating stores and running dashboard queries across naming profiles."""

from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from meterlake.analytics import charts, customers, dashboard
from meterlake.jobs.consolidation import consolidate_stores
from meterlake.operators.projection import conform_to_schema, project_wide
from meterlake.schemas import NARROW_SCHEMA, TYPED_WIDE_SCHEMA, WIDE_SCHEMA
from meterlake.sinks.parquet import append_table
from tests.support import (
    utc_timestamp,
    data_files,
    create_df,
    collect_dicts,
    collect_tuples,
    make_wide_row,
)


def _bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_consolidation_preserves_all_rows_and_leaves_sources_unchanged(spark, tmp_path):
    rows = [make_wide_row("a", utc_timestamp(), floor_surface="+007", category="")] * 2
    wide_df = create_df(spark, WIDE_SCHEMA, rows)
    stores = {name: str(tmp_path / "in" / name) for name in "bkse"}
    append_table(project_wide(wide_df, "batch"), stores["b"])
    append_table(conform_to_schema(wide_df, TYPED_WIDE_SCHEMA, "loader"), stores["k"])
    append_table(
        project_wide(wide_df, "stream").withColumn("day", F.lit("20170501")),
        stores["s"],
        ["day"],
    )
    (tmp_path / "in/e").mkdir()
    files_before = data_files(tmp_path / "in")
    target_path = str(tmp_path / "merged")
    for _ in range(2):
        column_mappings = consolidate_stores(spark, stores, target_path)
    assert collect_dicts(spark.read.parquet(target_path).orderBy("store")) == [
        {"store": store} | row | ({"floor_surface": "7"} if store == "k" else {})
        for store in "bks"
        for row in rows
    ]
    assert [mapping["sensor_type"] for mapping in column_mappings.values()] == [
        "sensorType",
        "SensorType",
        "Type",
    ]
    assert data_files(tmp_path / "in") == files_before
    append_table(conform_to_schema(wide_df, NARROW_SCHEMA), stores["e"])
    with pytest.raises(ValueError, match="no wide table"):
        consolidate_stores(spark, stores, target_path)


DASHBOARD_QUERIES = {
    "stale": lambda wide_df: dashboard.stale_meters(wide_df, utc_timestamp(days=9)),
    "sensors": dashboard.sensors_per_business,
    "series": lambda wide_df: dashboard.meter_series(wide_df, "a", utc_timestamp()),
    "chart": lambda wide_df: charts.chart_series(wide_df, utc_timestamp()),
    "thinned chart": charts.chart_downsample,
    "chart tables": charts.daily_chart_tables,
    "attributes": customers.meter_attribute_history,
}


@pytest.mark.parametrize("name", DASHBOARD_QUERIES)
def test_dashboard_query_returns_same_rows_across_naming_profiles(spark, name):
    wide_df = create_df(
        spark,
        WIDE_SCHEMA,
        [
            make_wide_row("a", utc_timestamp() + timedelta(hours=hours), hours)
            for hours in range(2)
        ],
    )
    query = DASHBOARD_QUERIES[name]
    native_result, *other_results = (
        collect_dicts(query(project_wide(wide_df, profile)))
        for profile in ("native", "batch", "stream")
    )
    assert native_result and other_results == [native_result, native_result]
