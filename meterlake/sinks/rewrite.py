"""Rewrite folders of any Parquet table with rows derived from them. Shared by expiry, erasure and compaction.

The new rows are first staged next to the table, with a manifest of the source files they replace. Other writers can
run during staging. Only the swap, in which Spark overwrites the folders, needs the table lock (:func:`turn`). Files
not in the manifest are carried over, even if added after a failure, and the next lock holder completes an
interrupted swap. Bucketed tables keep their bucketing through staging and the swap. Other tables are staged with
Zstandard compression, and written back with it if the table already used it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.schemas import with_text_columns
from meterlake.session import run_concurrently
from meterlake.sinks.buckets import TableDefinition, refresh_catalog_entries
from meterlake.sinks.journal import has_pending_change
from meterlake.sinks.lease import lease
from meterlake.sinks.parquet import (
    ZSTD_OPTIONS,
    write_new_table,
    empty_dataframe,
    overwrite_partitions,
    overwrite_table,
    get_table_layout,
)
from meterlake.sources.text import small_files

SOURCE_FILE_COLUMN = "_stored_in"
TARGET_FILE_BYTES = 128 << 20
MAINTENANCE_FOLDER = "_upkeep"


class ConcurrentModificationError(RuntimeError):
    """Another job replaced source files of a rewrite. The rewrite changed nothing and should be retried."""


class DeletionLedger(NamedTuple):
    """An audit table of deleted rows at ``path``. ``book`` records a summary in it, once per transaction name."""

    path: str
    book: Callable[[DataFrame, str], None]


def maintenance_path(table: str) -> str:
    """Return the folder that holds coordination state for the writers of ``table``."""
    return table.rstrip("/") + MAINTENANCE_FOLDER


def _read_paths(
    spark: SparkSession, root: str, schema: StructType, parts: Iterable[str] = ("",)
) -> DataFrame:
    """Read files or folders of a table, given as paths relative to ``root``."""
    with small_files(spark):
        reader = spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(storage.literal_glob(root + part) for part in parts))


def _relative_path(uri: str, depth: int) -> str:
    return "".join(
        f"/{segment}" for segment in unquote(urlsplit(uri).path).split("/")[-depth:]
    )


class _RewriteTransaction:
    """A staged rewrite: its plan, its staged batches (``lot-*`` folders), and marker files for completed steps."""

    def __init__(self, spark: SparkSession, table: str, folder: str) -> None:
        self._spark = spark
        self._table = table
        self._folder = folder
        self._plan = json.loads(storage.read_bytes(spark, f"{folder}/plan.json"))
        self._schema, self._partition_by = (
            StructType.fromJson(self._plan["schema"]),
            self._plan["partition_by"],
        )
        self._name = folder.rsplit("/", 1)[-1]
        self._bucketed = (
            TableDefinition(**self._plan["bucketed"])
            if self._plan.get("bucketed")
            else None
        )

    def _files(self, rows: DataFrame) -> set[str]:
        return {
            _relative_path(uri, len(self._partition_by) + 1)
            for uri in rows.inputFiles()
        }

    def _lots(self) -> list[str]:
        markers = storage.glob_status(
            self._spark, f"{storage.literal_glob(self._folder)}/lot-*/ready"
        )
        return [marker.path.removesuffix("/ready") for marker in markers]

    def _saved_files(self) -> set[str]:
        return {
            name
            for batch_path in self._lots()
            for name in json.loads(
                storage.read_bytes(self._spark, f"{batch_path}/files")
            )
        }

    def _present_files(self) -> set[str]:
        folders = [
            folder
            for folder in self._plan["folders"]
            if storage.exists(self._spark, self._table + folder)
        ]
        return (
            self._files(_read_paths(self._spark, self._table, self._schema, folders))
            if folders
            else set()
        )

    def save_lot(self, old: DataFrame, new: DataFrame) -> None:
        """Stage ``new`` as the replacement for the input files of ``old``."""
        batch_path = storage.ManagedFolder(self._spark, self._folder, "lot").path
        if self._bucketed:
            self._bucketed.overwrite(
                new.select(*self._schema.names), f"{batch_path}/rows"
            )
        else:
            write_new_table(
                new.drop(SOURCE_FILE_COLUMN),
                f"{batch_path}/rows",
                self._partition_by,
                ZSTD_OPTIONS,
            )
        storage.write_marker(
            self._spark, f"{batch_path}/files", json.dumps(sorted(self._files(old)))
        )
        storage.write_marker(self._spark, f"{batch_path}/ready")

    def begin(self) -> None:
        """Check that all source files still exist, then mark the rewrite as committed."""
        if not self._saved_files() <= self._present_files():
            raise ConcurrentModificationError(
                f"{self._table} was rewritten by another job"
            )
        storage.write_marker(self._spark, f"{self._folder}/begun")

    def finish(self, ledger: DeletionLedger | None) -> None:
        """Run the remaining steps. Recording the summary is deferred until a job passes the matching ledger."""
        self._once("swapped", self._swap)
        if (
            ledger
            and storage.qualify_path(self._spark, ledger.path) == self._plan["ledger"]
        ):
            summary_path = storage.literal_glob(f"{self._folder}/summary")
            self._once(
                "booked",
                lambda: ledger.book(self._spark.read.parquet(summary_path), self._name),
            )

    def _once(self, marker: str, step: Callable[[], None]) -> None:
        if not storage.exists(self._spark, f"{self._folder}/{marker}"):
            step()
            storage.write_marker(self._spark, f"{self._folder}/{marker}")

    def _swap(self) -> None:
        # Name output files after the transaction so that a retry does not mistake them for another writer's.
        basename_options = {"mapreduce.output.basename": f"part-{self._name}"}
        if added_files := [
            name
            for name in self._present_files() - self._saved_files()
            if self._name not in name
        ]:
            added_rows = _read_paths(
                self._spark, self._table, self._schema, added_files
            )
            self.save_lot(added_rows, added_rows)
        folders, staged_paths = self._plan["folders"], [
            f"{batch_path}/rows" for batch_path in self._lots()
        ]
        if self._bucketed:
            self._bucketed.merge(
                self._spark, staged_paths, self._table, basename_options
            )
            refresh_catalog_entries(self._spark, self._table)
            return
        options = (
            basename_options | ZSTD_OPTIONS
            if any(name.endswith(".zstd.parquet") for name in self._saved_files())
            else basename_options
        )
        if folders[0].count("/") == len(self._partition_by) > 0:
            # One dynamic overwrite replaces all partitions that still have rows. Those it skips are truncated below.
            rows = reduce(
                DataFrame.union,
                (_read_paths(self._spark, path, self._schema) for path in staged_paths),
            )
            overwrite_partitions(rows, self._table, self._partition_by, options)
            folders, staged_paths = {
                name.rpartition("/")[0]
                for name in self._present_files()
                if self._name not in name
            }, []
        run_concurrently(
            self._spark,
            [
                partial(self._put_folder, folder, staged_paths, options)
                for folder in folders
            ],
        )

    def _put_folder(
        self, folder: str, staged_paths: Sequence[str], options: dict[str, str]
    ) -> None:
        spark, depth = self._spark, folder.count("/")
        staged_paths = [
            path for path in staged_paths if storage.exists(spark, path + folder)
        ]
        rows = reduce(
            DataFrame.union,
            (_read_paths(spark, path, self._schema, [folder]) for path in staged_paths),
            empty_dataframe(spark, self._schema),
        )
        num_files = math.ceil(
            sum(storage.total_bytes(spark, path + folder) for path in staged_paths)
            / self._plan["file_bytes"]
        )
        coalesced = rows.drop(*self._partition_by[:depth]).coalesce(num_files or 1)
        overwrite_table(
            coalesced, self._table + folder, self._partition_by[depth:], options
        )


def _list_pending_rewrites(spark: SparkSession, table: str) -> list[str]:
    markers = storage.glob_status(
        spark, f"{storage.literal_glob(maintenance_path(table))}/rewrite-*/begun"
    )
    return [marker.path.removesuffix("/begun") for marker in markers]


@contextmanager
def turn(
    spark: SparkSession, table: str, ledger: DeletionLedger | None = None
) -> Iterator[None]:
    """Hold the exclusive write lock on ``table`` for a ``with`` block, completing interrupted rewrites first."""
    with lease(spark, maintenance_path(table)):
        for folder in _list_pending_rewrites(spark, table):
            _RewriteTransaction(
                spark, storage.qualify_path(spark, table), folder
            ).finish(ledger)
        yield


def recover_rewrites(spark: SparkSession, table: str) -> None:
    """Complete interrupted rewrites of a single-writer table, whose writer does not otherwise need the lock."""
    if _list_pending_rewrites(spark, table):
        with turn(spark, table):
            pass


class ParquetTable:
    """A partitioned, bucketed or plain Parquet table written by Spark. Opening it completes interrupted rewrites.

    Folders are given relative to the table path, such as ``/day=20170501``; ``""`` means the whole table.
    """

    def __init__(
        self, spark: SparkSession, path: str, ledger: DeletionLedger | None = None
    ) -> None:
        self._spark = spark
        self._ledger = ledger
        self.path = storage.qualify_path(spark, path)
        if not (
            storage.exists(spark, path) or storage.exists(spark, maintenance_path(path))
        ):
            raise ValueError(f"there is no table at {path}")
        if has_pending_change(spark, path):
            raise ValueError(
                f"a job was stopped while it changed {path}; rerun it first, or it would undo this one"
            )
        with turn(spark, path, ledger):
            self.partition_by, self._any_file = get_table_layout(spark, path)
            self._bucketed = TableDefinition.load(spark, path)

    @property
    def has_files(self) -> bool:
        """Whether the table has any data files. Without them it has no schema and cannot be read."""
        return self._any_file is not None

    def _rows(self, columns: StructType, folders: Iterable[str]) -> DataFrame:
        data_schema = StructType(
            [field for field in columns if field.name not in self.partition_by]
        )
        rows = _read_paths(
            self._spark,
            self.path,
            with_text_columns(data_schema, *self.partition_by),
            folders,
        )
        return rows.withColumn(SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))

    def search(self, folders: Iterable[str] = ("",)) -> DataFrame:
        """Scan ``folders`` so that :meth:`folders_of` can identify the ones that need rewriting."""
        return self._rows(
            self._spark.read.parquet(storage.literal_glob(self._any_file)).schema,
            folders,
        )

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Return the leaf folders that contain ``rows``, a subset of the result of :meth:`search`."""
        parents = (
            rows.select(SOURCE_FILE_COLUMN)
            .distinct()
            .select(F.regexp_replace(SOURCE_FILE_COLUMN, r"[^/]+\z", ""))
            .distinct()
        )
        return sorted(
            _relative_path(uri, len(self.partition_by) + 1).removesuffix("/")
            for (uri,) in parents.collect()
        )

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read the current rows of ``folders`` with the merged schema of their files, for :meth:`replace`."""
        if self._bucketed:
            return self._bucketed.read(self._spark, self.path).withColumn(
                SOURCE_FILE_COLUMN, F.col("_metadata.file_path")
            )
        with small_files(self._spark):
            reader = self._spark.read.options(
                mergeSchema=True, recursiveFileLookup=True
            )
            merged_schema = reader.parquet(
                *(storage.literal_glob(self.path + folder) for folder in folders)
            ).schema
        return self._rows(merged_schema, folders)

    def replace(
        self,
        folders: Sequence[str],
        old: DataFrame,
        new: DataFrame,
        summary: DataFrame | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Replace ``old`` with ``new``. ``old`` must come from :meth:`read`, within ``folders`` of equal depth.

        The ``summary`` is recorded in the table's ledger exactly once, and only if the rows are replaced.
        """
        spark = self._spark
        for folder in folders:
            storage.require_safe_to_overwrite(spark, self.path + folder)
        plan = {
            "folders": list(folders),
            "partition_by": self.partition_by,
            "bucketed": self._bucketed and self._bucketed._asdict(),
            "schema": old.drop(SOURCE_FILE_COLUMN).schema.jsonValue(),
            "file_bytes": file_bytes,
            "ledger": (
                None
                if summary is None
                else storage.qualify_path(spark, self._ledger.path)
            ),
        }
        staging = storage.ManagedFolder(spark, maintenance_path(self.path), "rewrite")
        with ExitStack() as rollback:
            rollback.callback(staging.remove)
            storage.write_marker(spark, f"{staging.path}/plan.json", json.dumps(plan))
            transaction = _RewriteTransaction(spark, self.path, staging.path)
            transaction.save_lot(old, new)
            if summary is not None:
                write_new_table(summary, f"{staging.path}/summary")
            with turn(spark, self.path, self._ledger):
                transaction.begin()
                rollback.pop_all()
                transaction.finish(self._ledger)
                staging.remove_file("begun")
        staging.remove()

    def leftovers(self) -> list[str]:
        """List orphaned data folders left by interrupted jobs. Readers ignore them and no job cleans them up."""
        table_glob = storage.literal_glob(self.path)
        maintenance_glob = storage.literal_glob(maintenance_path(self.path))
        patterns = [
            f"{table_glob}/{name}"
            for name in (
                "_temporary",
                "*=*/_temporary",
                ".spark-staging-*",
                "_*/pending/*",
            )
        ]
        return [
            item.path
            for pattern in (*patterns, f"{maintenance_glob}/rewrite-*")
            for item in storage.glob_status(self._spark, pattern)
        ]
