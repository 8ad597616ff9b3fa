"""Writers for plain Parquet tables, stored as folders that any Parquet reader can open."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators.projection import conform_to_schema
from meterlake.session import setting
from meterlake.storage import (
    find_first_data_file,
    is_file,
    listing,
    literal_glob,
    require_safe_to_overwrite,
)

type Options = Mapping[str, object] | None

_MAX_OPEN_FILES = 24

# When a file has too many meters for dictionary encoding, Snappy compresses the repeated IDs and names poorly.
ZSTD_OPTIONS = {"compression": "zstd"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given columns that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def new_attempt_options() -> dict[str, str]:
    """Return write options with a random attempt ID, so a killed job's leftover output is not committed.

    Hadoop's output committer commits all completed tasks under its attempt ID. With the default ID, a rerun would
    duplicate those rows.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(30))}


def enable_timestamp_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write timestamps with statistics. Spark's default encoding prevents data skipping on time filters."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let write tasks keep one file open per partition instead of sorting their rows first.

    After :func:`rebalance_for_write`, a task writes few partitions, but its rows may decompress to gigabytes.
    Tasks that write many partitions still fall back to sorting.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )


def _write(
    rows: DataFrame,
    table: str,
    mode: str,
    partition_by: Sequence[str],
    options: Options,
) -> None:
    write_options = {
        "partitionOverwriteMode": "static",
        **new_attempt_options(),
        **(options or {}),
    }
    with (
        enable_timestamp_statistics(rows.sparkSession),
        enable_concurrent_writers(rows.sparkSession),
    ):
        rows.write.mode(mode).partitionBy(*partition_by).options(
            **write_options
        ).parquet(table)


def write_new_table(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    options: Options = None,
) -> None:
    """Write rows to a new table, failing if it already exists."""
    _write(rows, table, "errorifexists", partition_by, options)


def get_table_layout(spark: SparkSession, table: str) -> tuple[list[str], str | None]:
    """Return a table's partition columns and a sample data file path, which is ``None`` if it has no files."""
    path_parts = find_first_data_file(spark, table)
    if not path_parts:
        return [], None
    sample_file = table if is_file(spark, table) else "/".join([table, *path_parts])
    return [part.partition("=")[0] for part in path_parts[:-1]], sample_file


def require_appendable(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Raise if the table is partitioned differently or lacks a column, as readers would miss the appended data."""
    partition_columns, sample_file = get_table_layout(spark, table)
    if sample_file and partition_columns != list(partition_by):
        raise ValueError(
            f"{table} is partitioned by {partition_columns}, but these rows by {list(partition_by)}"
        )
    if sample_file and (
        missing_columns := set(columns)
        - set(spark.read.parquet(literal_glob(sample_file)).columns)
    ):
        raise ValueError(
            f"{table} has no column {min(missing_columns)}; was it written under another naming profile?"
        )


def append_table(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if it does not exist."""
    _write(rows, table, "append", partition_by, None)


def overwrite_table(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    options: Options = None,
) -> None:
    """Overwrite an entire table, creating it if it does not exist."""
    require_safe_to_overwrite(rows.sparkSession, table)
    _write(rows, table, "overwrite", partition_by, options)


def overwrite_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str], options: Options = None
) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    _write(
        rows,
        table,
        "overwrite",
        partition_by,
        {"partitionOverwriteMode": "dynamic", **(options or {})},
    )


def create_table(
    spark: SparkSession, table: str, schema: StructType, profile: str = "native"
) -> None:
    """Create an empty table with the given schema, unless the folder already contains one."""
    if all(entry.name.startswith(("_", ".")) for entry in listing(spark, table)):
        output_schema = conform_to_schema(
            empty_dataframe(spark, schema), schema, profile
        ).schema
        append_table(spark.createDataFrame([], output_schema).limit(0), table)


def rebalance_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by the partition ``columns``, if any, to write fewer files. Skewed partitions are split."""
    return rows.hint("rebalance", *columns)


def get_rejects_path(target: str) -> str:
    """Return the path for records rejected while writing ``target``."""
    return f"{target.rstrip('/')}_rejected"
