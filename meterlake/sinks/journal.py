"""A write-ahead journal that makes table changes recoverable if a job is interrupted.

Parquet has no transactions: to overwrite a partition, Spark deletes it and then moves the new files in. If
the new rows were derived from the old ones, a crash between those steps would lose data permanently. The new
rows are therefore staged alongside the table first, and the next job to use the table replays any pending change.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake import storage


class PartitionChange(NamedTuple):
    """Staged ``rows`` that replace the given ``partitions`` of a table."""

    name: str
    rows: DataFrame
    partitions: Sequence[str]


class Journal:
    """A journal of one table's pending changes. The ``apply`` callback applies a change and must be idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, apply: Callable[[PartitionChange], None]
    ) -> None:
        self._spark = spark
        self._pending = f"{folder}/pending"
        self._applied = f"{folder}/applied"
        self._apply = apply

    def is_applied(self, name: str) -> bool:
        """Return whether the named change has been fully applied."""
        return storage.exists(self._spark, f"{self._applied}/{name}")

    def commit(
        self, rows: DataFrame, partitions: Sequence[str] = (), name: str | None = None
    ) -> None:
        """Stage a change, then apply it. Pass ``name`` as an idempotency key to detect duplicate commits."""
        staging_dir = storage.ManagedFolder(self._spark, self._pending, "change")
        name = name or staging_dir.path.rsplit("/", 1)[-1]
        rows.write.parquet(f"{staging_dir.path}/rows")
        metadata = {
            "name": name,
            "partitions": list(partitions),
            "schema": rows.schema.toDDL(),
        }
        storage.write_marker(
            self._spark, f"{staging_dir.path}/change.json", json.dumps(metadata)
        )
        storage.write_marker(self._spark, f"{staging_dir.path}/ready")
        self._finish(staging_dir.path)
        staging_dir.remove_file("ready")
        staging_dir.remove()

    def recover(self) -> None:
        """Replay any pending change from an interrupted run. Call this before reading rows to modify them."""
        for marker in storage.glob_status(
            self._spark, f"{storage.literal_glob(self._pending)}/*/ready"
        ):
            self._finish(marker.path.rsplit("/", 1)[0])

    def _finish(self, folder: str) -> None:
        metadata = json.loads(storage.read_bytes(self._spark, f"{folder}/change.json"))
        name = metadata["name"]
        if not self.is_applied(name):
            rows = self._spark.read.schema(metadata["schema"]).parquet(
                storage.literal_glob(f"{folder}/rows")
            )
            self._apply(PartitionChange(name, rows, metadata["partitions"]))
            storage.write_marker(self._spark, f"{self._applied}/{name}")


def has_pending_change(spark: SparkSession, table: str) -> bool:
    """Return whether any journal under ``table`` has an unapplied change from an interrupted run."""
    for marker in storage.glob_status(
        spark, f"{storage.literal_glob(table)}/_*/pending/*/ready"
    ):
        journal_path, _, staging_name, _ = marker.path.rsplit("/", 3)
        name = json.loads(
            storage.read_bytes(
                spark, f"{journal_path}/pending/{staging_name}/change.json"
            )
        )["name"]
        if not storage.exists(spark, f"{journal_path}/applied/{name}"):
            return True
    return False
