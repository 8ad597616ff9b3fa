"""A partitioned Parquet table whose writes are all safe to retry after a failure.

Each write reads and rewrites only the affected partitions. A table supports one writer at a time, except that
any number of writers may call :meth:`PartitionedTable.append_once` concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.operators.filters import filter_time_spans, get_time_spans
from meterlake.operators.projection import with_native_names, with_profile_names
from meterlake.operators.skew import estimate_task_count
from meterlake.schemas import apply_naming_profile, with_text_columns
from meterlake.session import cached
from meterlake.sinks.journal import Journal
from meterlake.sinks.parquet import (
    append_table,
    rebalance_for_write,
    empty_dataframe,
    overwrite_partitions,
    overwrite_table,
)
from meterlake.sinks.rewrite import recover_rewrites

BATCH_COLUMN = "batch"
STORED_ALIAS = "stored"
DEFAULT_NUM_SHARDS = 4

# After an append, a partition is compacted if it has more small files than this.
MOST_SMALL_FILES = 32
_SMALL_FILE_BYTES = 8 << 20

SupersedesPredicate = Callable[[Column, Column], Column]


def differs(incoming: Column, stored: Column) -> Column:
    """Return the default upsert condition: update a stored row when the incoming row differs from it."""
    return incoming != stored


def hash_shard(key: str, num_shards: int = DEFAULT_NUM_SHARDS) -> Column:
    """Derive a partition value from the hash of ``key``, for tables with no time column to partition by."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("string")


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path`` with file schema ``data_schema``, partitioned by the string column ``column``.

    Stored column names follow the naming ``profile``; input and output DataFrames use the native names.
    """

    spark: SparkSession
    path: str
    data_schema: StructType
    column: str = "day"
    profile: str = "native"

    @property
    def schema(self) -> StructType:
        """The data columns followed by the partition column."""
        return with_text_columns(self.data_schema, self.column)

    @property
    def _journal(self) -> Journal:
        return Journal(
            self.spark,
            f"{self.path}/_journal",
            lambda change: self._put(change.rows, change.partitions),
        )

    def _folders(self) -> dict[str, str]:
        prefix = f"{self.column}="
        items = storage.listing(self.spark, self.path)
        return {
            unquote(item.name.removeprefix(prefix)): item.path
            for item in items
            if item.name.startswith(prefix)
        }

    def create(self) -> None:
        """Create the table folder if it does not exist."""
        storage.make_folder(self.spark, self.path)

    def partitions(self) -> list[str]:
        """Return the table's partition values, sorted."""
        return sorted(self._folders())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``, sorted."""
        return sorted(row[0] for row in rows.select(self.column).distinct().collect())

    def read(
        self, partitions: Iterable[str] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        schema = (
            with_text_columns(self.schema, BATCH_COLUMN) if with_batch else self.schema
        )
        folders = self._folders()
        selected = [
            folders[name]
            for name in folders.keys()
            & set(folders if partitions is None else partitions)
        ]
        if not selected:
            return empty_dataframe(self.spark, schema)
        paths = [self.path] if len(selected) == len(folders) else selected
        reader = self.spark.read.schema(
            apply_naming_profile(schema, self.profile)
        ).option("basePath", self.path)
        return with_native_names(
            reader.parquet(*map(storage.literal_glob, paths))
        ).select(*schema.names)

    def _as_stored(self, rows: DataFrame, *extra_columns: str | Column) -> DataFrame:
        return with_profile_names(
            rows.select(*self.data_schema.names, *extra_columns), self.profile
        )

    def append_once(self, rows: DataFrame, batch: str) -> None:
        """Append rows idempotently under a batch ID. Rerunning a batch replaces its previous output."""
        for previous in storage.glob_status(
            self.spark, f"{storage.literal_glob(self.path)}/*=*/{BATCH_COLUMN}={batch}"
        ):
            self._empty(previous.path)
        batch_rows = self._as_stored(
            rows, self.column, F.lit(batch).alias(BATCH_COLUMN)
        )
        overwrite_partitions(batch_rows, self.path, [self.column, BATCH_COLUMN])

    def replace_batches(self, rows: DataFrame, predicate: Column) -> None:
        """Overwrite batch folders with only the rows that match ``predicate``.

        ``rows`` must be a copy of complete batch folders, including the ``batch`` column.
        """
        overwrite_partitions(
            self._as_stored(rows.filter(predicate), self.column, BATCH_COLUMN),
            self.path,
            [self.column, BATCH_COLUMN],
        )
        empty_batches = (
            rows.groupBy(self.column, BATCH_COLUMN)
            .agg(F.bool_or(predicate).alias("kept"))
            .filter(~F.col("kept"))
        )
        folders = self._folders()
        for partition, batch, _ in empty_batches.toLocalIterator():
            self._empty(f"{folders[partition]}/{BATCH_COLUMN}={batch}")

    def put_partition(self, rows: DataFrame, name: str) -> None:
        """Overwrite a single partition with ``rows``. The partition ``name`` must not require escaping."""
        overwrite_table(self._as_stored(rows), f"{self.path}/{self.column}={name}")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which must be derived from other tables."""
        self._put(rebalance_for_write(rows, self.column), ())

    def rewrite(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        idempotency_key: str | None = None,
    ) -> None:
        """Atomically replace the rows of ``partitions`` with the result of applying ``transform`` to them.

        Pass an ``idempotency_key`` if the transform must not be applied twice, such as when incrementing totals.
        """
        self.recover()
        if partitions and not (
            idempotency_key and self._journal.is_applied(idempotency_key)
        ):
            transformed = transform(self.read(partitions)).select(*self.schema.names)
            self._journal.commit(
                rebalance_for_write(transformed, self.column),
                partitions,
                idempotency_key,
            )

    def recover(self) -> None:
        """Complete any rewrite left unfinished by an interrupted run."""
        recover_rewrites(self.spark, self.path)
        self._journal.recover()

    def accumulate(
        self,
        increments: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        idempotency_key: str,
    ) -> None:
        """Merge partial aggregates into the stored ones exactly once, combining rows per key with ``agg_exprs``.

        Few rows share a key, so aggregation happens only after the shuffle on the first key and partition column.
        """

        def merge_aggregates(stored: DataFrame) -> DataFrame:
            unioned = stored.unionByName(increments)
            return (
                unioned.repartition(
                    estimate_task_count(unioned), *keys[:1], self.column
                )
                .groupBy(*keys, self.column)
                .agg(*agg_exprs)
            )

        with cached(increments):
            self.rewrite(
                self.partitions_of(increments), merge_aggregates, idempotency_key
            )

    def fold_in(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Append rows for merge-on-read. Readers apply ``merge``, which must tolerate duplicate appends.

        The cost is proportional to the appended rows. Partitions are only occasionally compacted with ``merge``.
        """
        self.recover()
        with cached(rows):
            affected_partitions = self.partitions_of(rows)
            self._append(rows)
        folders = self._folders()

        def count_small_files(name: str) -> int:
            parts = storage.glob_status(
                self.spark, f"{storage.literal_glob(folders[name])}/part-*"
            )
            return sum(part.size < _SMALL_FILE_BYTES for part in parts)

        self.rewrite(
            [
                name
                for name in affected_partitions
                if count_small_files(name) > MOST_SMALL_FILES
            ],
            merge,
        )

    def _differences(self, outdated: DataFrame, current: DataFrame) -> DataFrame:
        """Return the multiset symmetric difference of the inputs, with ``is_new`` true for added rows."""
        outdated, current = (
            rows.select(*self.schema.names) for rows in (outdated, current)
        )
        signed = outdated.withColumn("gain", F.lit(-1)).union(
            current.withColumn("gain", F.lit(1))
        )
        deltas = (
            signed.groupBy(*self.schema.names)
            .agg(F.sum("gain").cast("int").alias("gain"))
            .filter("gain != 0")
        )
        return deltas.withColumn(
            "is_new", F.explode(F.array_repeat(F.col("gain") > 0, F.abs("gain")))
        ).drop("gain")

    def exchange(self, outdated: DataFrame, current: DataFrame) -> None:
        """Replace ``outdated``, a subset of the stored rows read after :meth:`recover`, with ``current``.

        Rows present in both are left in place, and only partitions with deletes are rewritten.
        """
        with storage.held(self._differences(outdated, current)) as changes:
            self._append(changes.filter("is_new"))
            deletes = changes.filter(~F.col("is_new")).drop("is_new")
            self.rewrite(
                self.partitions_of(deletes), lambda stored: stored.exceptAll(deletes)
            )

    def exchange_once(
        self, outdated: DataFrame, current: DataFrame, idempotency_key: str
    ) -> None:
        """Replace rows like :meth:`exchange`, but atomically and exactly once, for additive updates.

        Only partitions with inserts or deletes are rewritten.
        """
        if self._journal.is_applied(idempotency_key):
            return
        with cached(self._differences(outdated, current)) as changes:
            inserts, deletes = (
                changes.filter(F.col("is_new") == is_new).drop("is_new")
                for is_new in (True, False)
            )
            self.rewrite(
                self.partitions_of(changes),
                lambda stored: stored.exceptAll(deletes).union(inserts),
                idempotency_key,
            )

    def changes(
        self,
        incoming: DataFrame,
        keys: Sequence[str],
        supersedes: SupersedesPredicate = differs,
        time: str | None = None,
    ) -> DataFrame:
        """Return the inserts and updates in ``incoming``, with the matching stored values (or null) as ``stored``.

        ``incoming`` must have one row per key, and a key must always map to the same partition. If ``time`` names
        a key column, only stored rows in time ranges around its incoming values are read.
        """
        self.recover()
        stored = self.read(self.partitions_of(incoming))
        if time:
            stored = filter_time_spans(stored, get_time_spans(incoming, time), time)
        values = F.struct(
            *(name for name in self.data_schema.names if name not in keys)
        )
        joined = incoming.join(
            stored.select(*keys, values.alias(STORED_ALIAS)), list(keys), "left"
        )
        return joined.filter(
            F.col(STORED_ALIAS).isNull() | supersedes(values, F.col(STORED_ALIAS))
        )

    def apply(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Write the result of :meth:`changes`. Only partitions with updates are rewritten."""
        update_flags = dict(
            changes.groupBy(self.column)
            .agg(F.bool_or(F.col(STORED_ALIAS).isNotNull()))
            .collect()
        )
        to_rewrite = [name for name, has_updates in update_flags.items() if has_updates]
        rows = changes.select(*self.schema.names)
        needs_rewrite = F.col(self.column).isin(to_rewrite)
        # Append first: unlike a rewrite, it deletes no files that Spark may need to recompute lost blocks of `changes`.
        if len(to_rewrite) < len(update_flags):
            self._append(rows.filter(~needs_rewrite))
        upserts = rows.filter(needs_rewrite)
        self.rewrite(
            to_rewrite,
            lambda stored: stored.join(upserts, list(keys), "left_anti").unionByName(
                upserts
            ),
        )

    def upsert(
        self,
        incoming: DataFrame,
        keys: Sequence[str],
        supersedes: SupersedesPredicate = differs,
        time: str | None = None,
    ) -> None:
        """Upsert ``incoming`` by computing its :meth:`changes` and passing them to :meth:`apply`."""
        with cached(incoming), cached(
            self.changes(incoming, keys, supersedes, time)
        ) as changes:
            self.apply(changes, keys)

    def _append(self, rows: DataFrame) -> None:
        append_table(
            rebalance_for_write(self._as_stored(rows, self.column), self.column),
            self.path,
            [self.column],
        )

    def _put(self, rows: DataFrame, partitions: Iterable[str]) -> None:
        folders = self._folders()
        replaced = folders.keys() & set(partitions)
        overwrite_partitions(
            self._as_stored(rows, self.column), self.path, [self.column]
        )
        if replaced:
            for name in replaced.difference(self.partitions_of(rows)):
                self._empty(folders[name])

    def _empty(self, folder: str) -> None:
        overwrite_table(
            self._as_stored(empty_dataframe(self.spark, self.data_schema)), folder
        )
