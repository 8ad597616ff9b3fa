"""Validate a table against the target schema before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.jobs.report import JobReport, write_and_count
from meterlake.operators.validation import enforce_schema
from meterlake.session import run_concurrently
from meterlake.sinks.parquet import overwrite_table, get_rejects_path
from meterlake.storage import require_disjoint_paths


def screen_table(
    spark: SparkSession, source: str, schema: StructType, target: str
) -> JobReport:
    """Overwrite ``target`` with the ``source`` rows that conform to ``schema``, and its quarantine with the rest.

    Both writes read the same files, so together they account for every source row. Any fraction of the rows may be
    rejected, so rejected rows are written without a shuffle, like the valid ones.
    """
    for table in (target, get_rejects_path(target)):
        require_disjoint_paths(spark, source, table)
    valid_df, rejected_df = enforce_schema(spark.read.parquet(source), schema)
    writes = [
        lambda: write_and_count(valid_df, lambda df: overwrite_table(df, target)),
        lambda: write_and_count(
            rejected_df, lambda df: overwrite_table(df, get_rejects_path(target))
        ),
    ]
    return JobReport(*run_concurrently(spark, writes))


def summarise_rejections(rejected_df: DataFrame) -> DataFrame:
    """Count the failing rows per column and reason, and those with no other error, to help prioritise fixes."""
    errors_df = rejected_df.select(
        F.inline("faults"), (F.size("faults") == 1).alias("is_alone")
    )
    return errors_df.groupBy(F.col("column").alias("column_name"), "reason").agg(
        F.count("*").alias("row_count"), F.count_if("is_alone").alias("only_fault_rows")
    )
