"""Consolidate wide tables with different column naming profiles into a single table for the dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import storage
from meterlake.operators.projection import (
    project_wide,
    get_stored_column_names,
    with_native_names,
)
from meterlake.schemas import WIDE_COLUMNS, WIDE_SCHEMA
from meterlake.sinks.parquet import empty_dataframe, overwrite_table


def consolidate_stores(
    spark: SparkSession, stores: Mapping[str, str], target: str
) -> dict[str, dict[str, str]]:
    """Overwrite ``target`` with the union of the wide tables in ``stores``, a mapping of store name to path.

    Each output row has a ``store`` column and the 30 wide columns under their native names, with integers as decimal
    strings. The sources are not modified, and no rows are dropped, deduplicated or shuffled. Each output file holds
    a single store, so a read that filters on one store skips the others.

    Returns the mapping of native to stored column names for each store that has data files.
    """
    if not stores:
        raise ValueError("name at least one store")
    dfs = [empty_dataframe(spark, WIDE_SCHEMA).select(F.lit("").alias("store"), "*")]
    column_mappings = {}
    for store, path in stores.items():
        storage.require_disjoint_paths(spark, path, target)
        # A streaming table has no data files until its first row is written.
        if storage.exists(spark, path) and not storage.find_first_data_file(
            spark, path
        ):
            continue
        df = spark.read.parquet(storage.literal_glob(path))
        stored_names = get_stored_column_names(df)
        if missing_columns := [
            name for name in WIDE_COLUMNS if name not in stored_names
        ]:
            raise ValueError(
                f"{path} is no wide table under any naming profile: it lacks {missing_columns[0]}"
            )
        column_mappings[store] = {name: stored_names[name] for name in WIDE_COLUMNS}
        dfs.append(
            project_wide(with_native_names(df), enforce_required=False).select(
                F.lit(store), "*"
            )
        )
    overwrite_table(reduce(DataFrame.union, dfs), target)
    return column_mappings


def summarise_stores(consolidated_df: DataFrame) -> DataFrame:
    """Return the row count and latest reading time per store, business, sensor type and meter."""
    return consolidated_df.groupBy(
        "store", "record_name", "sensor_type", "meter_id"
    ).agg(F.count("*").alias("row_count"), F.max("datetime").alias("last_reading"))
