"""Job result reporting, with helpers for counting written rows and quarantining rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.sinks.parquet import (
    append_table,
    rebalance_for_write,
    overwrite_table,
    get_rejects_path,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """Counts of the rows a run wrote to its target and quarantined in ``<target>_rejected``."""

    written: int
    rejected: int


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write ``df`` and return its row count, using an ``Observation`` to avoid a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def write_rejected(rejected_df: DataFrame, target: str, append: bool = False) -> int:
    """Write rejected rows to the quarantine table next to ``target`` and return their count.

    Jobs that append to their target should set ``append`` to preserve earlier rejects too.
    """
    rejects_path = get_rejects_path(target)
    write_fn = append_table if append else overwrite_table
    count = write_and_count(
        rebalance_for_write(rejected_df), lambda df: write_fn(df, rejects_path)
    )
    if count:
        log.info("set %d rows aside in %s", count, rejects_path)
    return count
