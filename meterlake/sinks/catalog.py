"""Catalog tables of readings, bucketed by meter and timestamp and queryable by name in SQL.

Tables are bucketed Parquet folders registered in the session catalog, so no metastore is needed. Each folder also
stores its table definition, which later sessions use to register it again. Expiry and erasure jobs take the path
from :func:`get_table_location` and preserve the table's layout.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake import storage
from meterlake.operators.filters import filter_time_spans, get_time_spans
from meterlake.operators.keyed import first_per_key
from meterlake.operators.projection import conform_to_schema, with_native_names
from meterlake.operators.skew import get_shuffle_partitions
from meterlake.schemas import NARROW_SCHEMA, READING_KEY, apply_naming_profile
from meterlake.session import setting
from meterlake.sinks.buckets import (
    DEFINITION_FILE,
    TableDefinition,
    force_bucketed_scan,
    bucket_of,
    get_database_location,
    insert,
    quote_sql_literal,
)
from meterlake.sinks.parquet import enable_timestamp_statistics
from meterlake.sinks.rewrite import (
    MAINTENANCE_FOLDER,
    ParquetTable,
    recover_rewrites,
    turn,
)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"(?:[A-Za-z]\w*\.)?[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain database or table name")
    return name.lower()


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the location of table ``name`` or ``database.name``, a subfolder of its database's location."""
    database, _, table = _validate_name(name).rpartition(".")
    if table.endswith(MAINTENANCE_FOLDER):
        raise ValueError(f"the name {name} is reserved for the upkeep of another table")
    return f"{get_database_location(spark, spark.catalog.getDatabase(database or spark.catalog.currentDatabase()))}/{table}"


def _recover_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's location after recovering its data and definition from any interrupted rewrite."""
    folder = get_table_location(spark, name)
    recover_rewrites(spark, folder)
    return folder


def _require_unused_location(spark: SparkSession, name: str) -> str:
    folder = _recover_table_location(spark, name)
    if (
        spark.catalog.tableExists(name)
        or TableDefinition.load(spark, folder)
        or storage.find_first_data_file(spark, folder)
    ):
        raise ValueError(f"the name {name}, or its folder {folder}, is already in use")
    return folder


def _ensure_registered(spark: SparkSession, name: str) -> TableDefinition:
    """Register a declared table if needed, refresh its file listing and return its definition."""
    folder = _recover_table_location(spark, name)
    definition = TableDefinition.load(spark, folder)
    if definition is None:
        raise ValueError(f"no table {name} has been declared")
    definition.enter(spark, name, folder)
    spark.catalog.refreshTable(name)
    return definition


def open_database(spark: SparkSession, database: str, folder: str) -> list[str]:
    """Create ``database`` at ``folder`` if needed, register the tables already there and return their names."""
    folder = storage.qualify_path(spark, folder)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_validate_name(database)} LOCATION {quote_sql_literal(folder)}"
    )
    if get_database_location(spark, spark.catalog.getDatabase(database)) != folder:
        raise ValueError(f"the database {database} already stands for another folder")
    for maintenance_dir in storage.glob_status(
        spark, f"{storage.literal_glob(folder)}/*{MAINTENANCE_FOLDER}"
    ):
        recover_rewrites(spark, maintenance_dir.path.removesuffix(MAINTENANCE_FOLDER))
    definition_files = storage.glob_status(
        spark, f"{storage.literal_glob(folder)}/*/{DEFINITION_FILE}"
    )
    table_names = [
        f"{database}.{file.path.split('/')[-2]}"
        for file in definition_files
        if file.size
    ]
    for name in table_names:
        _ensure_registered(spark, name)
    return table_names


def declare_table(
    spark: SparkSession,
    name: str,
    wide: bool = False,
    profile: str = "native",
    buckets: int | None = None,
) -> None:
    """Create an empty narrow or wide table if it does not exist.

    An existing table, including one from an earlier session, keeps its rows and bucket count. Inserts run one task
    per bucket; ``buckets`` defaults to the session's shuffle partition count.
    """
    requested = TableDefinition(wide, profile, buckets or get_shuffle_partitions(spark))
    schema = apply_naming_profile(requested.schema, profile)
    existing = TableDefinition.load(spark, _recover_table_location(spark, name))
    if existing is None:
        requested.save(spark, _require_unused_location(spark, name))
    elif apply_naming_profile(existing.schema, existing.profile) != schema:
        raise ValueError(f"the table {name} exists with other columns")
    _ensure_registered(spark, name)


def _anti_join_stored_keys(incoming: DataFrame, name: str, buckets: int) -> DataFrame:
    stored_rows = with_native_names(incoming.sparkSession.table(name))
    stored_keys = filter_time_spans(stored_rows, get_time_spans(incoming)).select(
        *READING_KEY
    )
    return incoming.repartition(buckets, *READING_KEY).join(
        stored_keys.hint("merge"), list(READING_KEY), "left_anti"
    )


def find_new_readings(incoming: DataFrame, name: str) -> DataFrame:
    """Return the incoming readings whose key is not in the table.

    Only the incoming rows are shuffled, to match the buckets. Stored keys are scanned only for the incoming days.
    """
    return _anti_join_stored_keys(
        incoming, name, _ensure_registered(incoming.sparkSession, name).buckets
    )


def insert_into(rows: DataFrame, name: str, order: Sequence[str] = ()) -> None:
    """Insert readings with new keys, keeping the first row per key by ``order`` and the smallest values on ties.

    Existing files are neither moved nor rewritten. After an interruption, a rerun inserts only the missing keys.
    Inserts are serialized with each other and with rewrites, so concurrent inserts cannot create duplicate keys.
    """
    spark = rows.sparkSession
    definition = _ensure_registered(spark, name)
    projected = with_native_names(rows).select(
        *dict.fromkeys([*definition.schema.names, *order])
    )
    typed_rows = projected.withColumns(
        {key: projected[key].cast(NARROW_SCHEMA[key].dataType) for key in READING_KEY}
    )
    with storage.held(typed_rows) as incoming, turn(
        spark, get_table_location(spark, name)
    ):
        spark.catalog.refreshTable(name)
        # The join output is already bucketed and sorted, so deduplication needs no extra shuffle.
        new_rows = first_per_key(
            _anti_join_stored_keys(incoming, name, definition.buckets),
            READING_KEY,
            order,
        )
        insert(conform_to_schema(new_rows, definition.schema, definition.profile), name)


def duplicate_table(spark: SparkSession, source: str, target: str) -> None:
    """Copy the data and layout of ``source`` to a new table ``target``, one file per bucket, without a shuffle."""
    definition = _ensure_registered(spark, source)
    folder = _require_unused_location(spark, target)
    with (
        enable_timestamp_statistics(spark),
        force_bucketed_scan(spark),
        # The folder has no data, but an interrupted copy may have left uncommitted files there.
        setting(spark, "spark.sql.legacy.allowNonEmptyLocationInCTAS", "true"),
    ):
        spark.sql(
            f"CREATE TABLE {target} {definition.storage_clause(folder)} AS SELECT * FROM {source}"
        )
    definition.save(spark, folder)


def compact_table(spark: SparkSession, name: str, most_files: int = 1) -> bool:
    """Compact each bucket into one sorted file if buckets average more than ``most_files`` files.

    Every insert adds a file to each bucket, and later reads must open them all. Compaction needs no shuffle and
    preserves concurrently inserted rows. If interrupted, it is completed by the next job to open or write the table.

    Returns whether the table was compacted.
    """
    _ensure_registered(spark, name)
    table = ParquetTable(spark, get_table_location(spark, name))
    rows = table.read([""])
    bucket_ids = [bucket_of(file) for file in rows.inputFiles()]
    needs_compaction = len(bucket_ids) > most_files * len(set(bucket_ids))
    if needs_compaction:
        table.replace([""], rows, rows)
    return needs_compaction
