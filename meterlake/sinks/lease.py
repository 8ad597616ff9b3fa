"""A file-based lease that serializes writes to a table, within and across Spark applications."""

from __future__ import annotations

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

from meterlake import storage

# A claim with no heartbeat for this long is assumed to belong to a killed job and expires.
LEASE_SECONDS = 60


def _acquire_lease(spark: SparkSession, folder: str) -> storage.ManagedFolder:
    """Block until the lease is acquired.

    Each job writes its claim before checking for others, so if two jobs race, at least one backs off.
    """
    while True:
        claim = storage.ManagedFolder(spark, folder, "claim")
        storage.write_marker(spark, f"{claim.path}/alive")
        markers = storage.glob_status(
            spark, f"{storage.literal_glob(folder)}/claim-*/alive"
        )
        heartbeats = {
            marker.path.split("/")[-2]: marker.modified / 1000 for marker in markers
        }
        now = heartbeats.pop(claim.name)
        if all(
            now - last_heartbeat > LEASE_SECONDS
            for last_heartbeat in heartbeats.values()
        ):
            return claim
        claim.remove()
        time.sleep(random.uniform(0.1, 1))


@contextmanager
def lease(spark: SparkSession, folder: str) -> Iterator[None]:
    """Block until the lease in ``folder`` is available, then hold it for the duration of a ``with`` block."""
    claim = _acquire_lease(spark, folder)
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            storage.write_marker(spark, f"{claim.path}/alive")

    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        claim.remove()
