"""Parquet tables of readings, bucketed and sorted by meter and timestamp.

Bucketing on the full key avoids skew by spreading the busiest meter across all buckets, and lets inserts join
against the stored keys without shuffling them. Each file is sorted by meter and uses small pages, so single-meter
reads can skip data using page statistics. Spark gets bucketing metadata only from its catalog, so all reads and
writes go through a catalog entry.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Database
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.schemas import (
    NARROW_SCHEMA,
    READING_KEY,
    WIDE_SCHEMA,
    get_profile_column_name,
    apply_naming_profile,
)
from meterlake.session import setting
from meterlake.sinks.parquet import new_attempt_options, enable_timestamp_statistics

DEFINITION_FILE = "_table.json"
_PAGE_ROWS = 1000


def quote_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def force_bucketed_scan(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily force one scan task per bucket, so a write with the same layout produces one file per bucket."""
    return setting(
        spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    )


def bucket_of(file: str) -> int:
    """Parse the bucket ID that Spark appends to a data file's name."""
    return int(file.rpartition("_")[2].partition(".")[0])


def get_database_location(spark: SparkSession, database: Database) -> str:
    """Return the fully qualified path of the folder containing a database's tables."""
    return storage.qualify_path(spark, unquote(database.locationUri))


def insert(
    rows: DataFrame,
    name: str,
    overwrite: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Insert ``rows`` into the catalog table ``name``. Columns must be in the table's order."""
    spark = rows.sparkSession
    write_options = {**new_attempt_options(), **(options or {})}
    options_sql = ", ".join(
        f"{quote_sql_literal(k)} = {quote_sql_literal(v)}"
        for k, v in write_options.items()
    )
    mode = "OVERWRITE" if overwrite else "INTO"
    with enable_timestamp_statistics(spark):
        spark.sql(
            f"INSERT {mode} {name} WITH ({options_sql}) SELECT * FROM {{rows}}",
            rows=rows,
        )


def refresh_catalog_entries(spark: SparkSession, folder: str) -> None:
    """Refresh the cached file listing of the table in ``folder`` under each of its catalog names."""
    parent, _, table = folder.rpartition("/")
    for database in spark.catalog.listDatabases():
        name = f"`{database.name}`.`{table}`"
        if get_database_location(
            spark, database
        ) == parent and spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


class TableDefinition(NamedTuple):
    """A table's schema and bucket count, persisted in the table's folder."""

    wide: bool
    profile: str
    buckets: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TableDefinition | None:
        """Load the definition from ``folder``, or return ``None`` if it contains no bucketed table."""
        path = f"{folder}/{DEFINITION_FILE}"
        content = storage.exists(spark, path) and storage.read_bytes(spark, path)
        return cls(**json.loads(content)) if content else None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this definition to ``folder`` as JSON."""
        storage.write_marker(
            spark, f"{folder}/{DEFINITION_FILE}", json.dumps(self._asdict())
        )

    @property
    def schema(self) -> StructType:
        """The table's schema with native column names."""
        return WIDE_SCHEMA if self.wide else NARROW_SCHEMA

    @property
    def key(self) -> list[str]:
        """The key column names as stored in the data files."""
        return [get_profile_column_name(name, self.profile) for name in READING_KEY]

    def storage_clause(self, folder: str) -> str:
        """Build the ``CREATE TABLE`` storage clause. The table is external, so dropping it keeps the files."""
        key = ", ".join(self.key)
        return (
            f"USING parquet OPTIONS ('parquet.page.row.count.limit' = '{_PAGE_ROWS}') "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets:d} BUCKETS LOCATION {quote_sql_literal(folder)}"
        )

    def enter(self, spark: SparkSession, name: str, folder: str) -> None:
        """Register ``folder`` in the session catalog as ``name``, unless that table already exists."""
        columns_ddl = (
            apply_naming_profile(self.schema, self.profile).toNullable().toDDL()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) {self.storage_clause(folder)}"
        )

    @contextmanager
    def _passing_entry(self, spark: SparkSession, folder: str) -> Iterator[str]:
        temp_table = f"default.buckets_{uuid.uuid4().hex}"
        self.enter(spark, temp_table, folder)
        try:
            yield temp_table
        finally:
            spark.sql(f"DROP TABLE {temp_table}")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the current contents of ``folder`` as a bucketed table."""
        with self._passing_entry(spark, folder) as temp_table:
            return spark.table(temp_table)

    def overwrite(
        self, rows: DataFrame, folder: str, options: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite ``folder`` with ``rows``, one sorted file per bucket, and save this definition there.

        Rows from :meth:`read` that are still partitioned by bucket are not shuffled.
        """
        spark = rows.sparkSession
        storage.require_safe_to_overwrite(spark, folder)
        with self._passing_entry(spark, folder) as temp_table, force_bucketed_scan(
            spark
        ):
            insert(
                rows.repartition(self.buckets, *self.key),
                temp_table,
                overwrite=True,
                options=options,
            )
        self.save(spark, folder)

    def merge(
        self,
        spark: SparkSession,
        sources: Sequence[str],
        folder: str,
        options: Mapping[str, str],
    ) -> None:
        """Union source folders that share this layout and :meth:`overwrite` ``folder`` with the result."""
        rows = reduce(DataFrame.union, (self.read(spark, source) for source in sources))
        # Spark co-locates a union's matching buckets in one task only with row-based reads, not columnar batches.
        disable_vectorized_reader = setting(
            spark, "spark.sql.parquet.enableVectorizedReader", "false"
        )
        with disable_vectorized_reader if len(sources) > 1 else nullcontext():
            self.overwrite(rows, folder, options)
