"""SparkSession helpers. The library runs on any session and restores any settings it overrides."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Recommended Spark settings. None is required for correctness.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Deliveries consist of a large number of small files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.sql.files.openCostInBytes": "128k",
    # Let micro-batches and successive streams reuse generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep per-meter state off-heap, and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression slows down building 30-column plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 16

_conf_overrides: dict[tuple[SparkSession, str, str], tuple[int, str | None]] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("meterlake").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block.

    Overrides are reference-counted: threads may set the same value concurrently, and the last to exit restores
    the original value.
    """
    override_key = (spark, key, value)
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get(override_key) or (
            0,
            spark.conf.get(key, None),
        )
        _conf_overrides[override_key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop(override_key)
            if ref_count > 1:
                _conf_overrides[override_key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce partitions, or a small micro-batch would be cached with as many as the largest shuffle has.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Result](
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to improve executor utilization.

    All steps finish before this returns or raises. Their Spark jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
