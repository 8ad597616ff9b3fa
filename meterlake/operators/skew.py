"""Heavy-key detection and skew-tolerant joins that avoid straggler tasks."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

HEAVY_ROWS_SETTING = "spark.meterlake.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 30_000
_SAMPLES_PER_HEAVY_KEY = 300

TASK_ROWS_SETTING = "spark.meterlake.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000
# Approximate memory footprint of a wide row relative to a narrow row.
WIDE_ROW_WEIGHT = 6

# Broadcast hash table overhead per row and per column, excluding variable-length data.
_ROW_BYTES = 32
_COLUMN_BYTES = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` narrow rows, with at most ``spark.meterlake.rowsPerTask`` per task."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def _min_task_count(spark: SparkSession) -> int:
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_task_count(df: DataFrame, row_weight: int = 1) -> int:
    """Estimate the task count for a sort or aggregation that buffers all of ``df``. Triggers a count.

    Spark sizes tasks by compressed bytes, and readings compress so well that such tasks exceed their memory.
    ``row_weight`` is the memory footprint of a row relative to a narrow row.
    """
    spark = df.sparkSession
    return max(
        task_count_for_rows(spark, df.count() * row_weight), _min_task_count(spark)
    )


def _heavy_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_HEAVY_KEY / _heavy_key_threshold(spark))


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough of ``df`` to detect heavy keys and estimate the distribution of their rows."""
    return df.sample(_sample_fraction(df.sparkSession), seed=0)


def detect_heavy_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with heavy (skewed) keys, or ``None`` if there are none.

    A key is heavy if its row count exceeds both half the average rows per shuffle partition and
    ``spark.meterlake.heavyKeyRows``. There are thus at most two heavy keys per shuffle partition. Counts are
    estimated in one pass over the key columns. They only affect partitioning, never results.
    """
    return _estimate_key_stats(df, keys)[0]


def _estimate_key_stats(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, int]:
    """Return the :func:`detect_heavy_keys` predicate and the total row count, estimated in the same pass."""
    max_heavy_keys = 2 * get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    counts_df = sample_for_skew(df).select(key_hash.alias("key")).rollup("key").count()
    counts_df = counts_df.filter(
        F.col("count")
        > min(_heavy_key_threshold(df.sparkSession), _SAMPLES_PER_HEAVY_KEY)
    )
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), F.asc_nulls_first("key")).take(
            max_heavy_keys + 1
        )
    )
    sample_size = top_counts.pop(None, 0)
    heavy_hashes = [
        key for key, count in top_counts.items() if count * max_heavy_keys > sample_size
    ]
    return key_hash.isin(heavy_hashes) if heavy_hashes else None, round(
        sample_size / _sample_fraction(df.sparkSession)
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    raw_threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_threshold).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    string_cols = [
        F.col(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + (
        _ROW_BYTES + _COLUMN_BYTES * len(df.columns)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _salt_join_inputs(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], row_weight: int
) -> tuple[DataFrame, DataFrame]:
    spark, (is_heavy, row_count) = fact_df.sparkSession, _estimate_key_stats(
        fact_df, keys
    )
    num_salts = (
        F.lit(1)
        if is_heavy is None
        else F.when(is_heavy, get_shuffle_partitions(spark)).otherwise(1)
    )
    # Salt by input partition ID: it spreads duplicate rows and is stable across task retries.
    fact_df = fact_df.withColumn("_salt", F.spark_partition_id() % num_salts)
    num_tasks = task_count_for_rows(spark, row_count * row_weight)
    return (
        (
            fact_df.repartition(num_tasks, *keys, "_salt")
            if num_tasks > _min_task_count(spark)
            else fact_df
        ),
        dimension_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    fits: bool | None = None,
    use_shuffle_hash: bool = False,
    row_weight: int = 0,
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key. Join key types must match on both sides.

    If the dimension fits the broadcast threshold, it is broadcast and the facts are not shuffled.
    Otherwise a salted join spreads the facts of each heavy key across all tasks and replicates only that key's
    dimension rows. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``condition`` is an
    additional join predicate. Sizing an input requires an extra scan, so materialize or cache inputs that are
    expensive to compute. When joining the same dimension repeatedly, pass the result of
    :func:`fits_broadcast` as ``fits``.

    With ``use_shuffle_hash``, the salted join uses a shuffle hash join, which avoids sorting the facts. Its hash
    table cannot spill, so use it only for a dimension far smaller than the facts, such as the meter register.
    With a ``row_weight`` (see :func:`estimate_task_count`), the shuffle's task count scales with the fact row count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(dimension_df) if fits is None else fits:
        strategy = "broadcast"
    else:
        fact_df, dimension_df = _salt_join_inputs(
            fact_df, dimension_df, keys, row_weight
        )
        keys, strategy = [*keys, "_salt"], (
            "shuffle_hash" if use_shuffle_hash else "merge"
        )
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined_df = fact_df.join(
        dimension_df.withColumnsRenamed(key_aliases).hint(strategy),
        join_conditions,
        how,
    )
    return joined_df.drop("_salt", *key_aliases.values())


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], chunk_rows: int = 1000
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each key's right rows are hashed into chunks of about ``chunk_rows``, and every left row is replicated to
    each chunk of its key. This leaves few right rows per join key, as :func:`join_dimension` requires.
    """
    chunk_counts_df = right_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / chunk_rows).alias("_chunks")
    )
    chunked_df = join_dimension(right_df, chunk_counts_df, keys).withColumn(
        "_chunk", F.pmod(F.xxhash64(*right_df.columns), F.col("_chunks"))
    )
    replicated_df = join_dimension(left_df, chunk_counts_df, keys).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    )
    repartitioned_df = replicated_df.drop("_chunks").repartition(
        get_shuffle_partitions(left_df.sparkSession), *left_df.columns, "_chunk"
    )
    return join_dimension(
        repartitioned_df, chunked_df.drop("_chunks"), [*keys, "_chunk"]
    ).drop("_chunk")
