"""Temporary tables whose disk space is released as soon as a step finishes.

Materializing both sides of a join also protects it against skew: adaptive query execution splits a hot key
across tasks only if neither side is aggregated in the same stage as the join.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from meterlake.session import setting
from meterlake.storage import held, materialize

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder for the lifetime of the application."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df)


class ScratchSpace(ExitStack):
    """Context manager for temporary tables in the shared folder, which are deleted on exit."""

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, truncating its lineage. The result survives executor loss."""
        with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
            return self.enter_context(held(df))
