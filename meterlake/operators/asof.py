"""As-of join: match each row to the latest observation with the same key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import HOUR, period_number, add_seconds
from meterlake.operators.skew import join_dimension
from meterlake.storage import materialize


def asof_join(
    df: DataFrame,
    observations: DataFrame,
    join_keys: Sequence[str],
    time_column: str,
    observation_time_column: str,
    tolerance_seconds: int,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Left join each row to the latest observation at or before it and within the tolerance.

    ``observations`` is the sparse side, with one row per key and timestamp. Each is converted to a validity
    interval and exploded into the time buckets that interval spans. Intervals never overlap, so an equi-join on
    key and bucket with a range check finds at most one match, and ``df`` needs no sorting. Set
    ``bucket_seconds`` close to the typical gap between observations.
    """
    valid_from = F.col(observation_time_column)
    next_time = F.lead(valid_from).over(
        Window.partitionBy(*join_keys).orderBy(valid_from)
    )
    valid_to = F.least(
        add_seconds(valid_from, tolerance_seconds),
        F.timestamp_micros(F.unix_micros(next_time) - 1),
    )
    buckets = F.sequence(
        period_number(valid_from, bucket_seconds),
        period_number(F.col("_until"), bucket_seconds),
    )
    intervals = materialize(
        observations.withColumn("_until", valid_to).withColumn(
            "_bucket", F.explode(buckets)
        )
    )
    bucketed = df.withColumn(
        "_bucket", period_number(F.col(time_column), bucket_seconds)
    )
    in_interval = F.col(time_column).between(valid_from, F.col("_until"))
    return join_dimension(
        bucketed, intervals, [*join_keys, "_bucket"], "left", in_interval
    ).drop("_bucket", "_until")
