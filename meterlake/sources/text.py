"""Read a text file, or a folder of its part files, as lines. Externally named files are read by ``files.py``.

Delimited files are read as plain text, not through the CSV reader, because their format has no quoting.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.session import setting


def delivery_pattern(record_prefix: str = "", resolution: str = "15min") -> str:
    """Return the glob for a delivery's reading files, for sites whose number starts with ``record_prefix``."""
    return f"{record_prefix}*/*/{resolution}/*.csv"


def decode_uri(uri: Column) -> Column:
    """Percent-decode a URI, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def _source_path() -> Column:
    return decode_uri(F.col("_metadata.file_path"))


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read hundreds of small files per task.

    By default Spark lists each path in a separate task and reads a few dozen files per task. For meter
    files that overhead exceeds the cost of the read itself, and each task writes a tiny output file.
    """
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with (
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ),
        setting(spark, "spark.sql.files.openCostInBytes", "128k"),
    ):
        yield


def read_lines(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Read a file, folder, glob, or list of those into ``file_path`` and ``line`` columns."""
    with small_files(spark):
        return spark.read.text(pattern).select(
            _source_path().alias("file_path"), F.col("value").alias("line")
        )


def read_ordered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding ``line_no``, a sort key of file name and position in the file.

    It is not a sequential line number: that would need another pass, and keep-first deduplication only needs
    an ordering. Large files are still read in parallel blocks.
    """
    sort_key = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    with small_files(spark):
        raw_lines = spark.read.text(pattern)
    return raw_lines.select(
        _source_path().alias("file_path"),
        sort_key.alias("line_no"),
        F.col("value").alias("line"),
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to the output of :func:`read_ordered_lines`, numbering file blocks in parallel.

    Only the cumulative sum of line counts, one row per block, runs in a single partition.
    """
    with_block = lines.withColumn("_block", F.col("line_no").dropFields("row"))
    offset_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_block.groupBy("_block")
        .count()
        .select("_block", F.sum("count").over(offset_window).alias("_offset"))
    )
    position_in_block = F.row_number().over(
        Window.partitionBy("_block").orderBy("line_no.row")
    )
    numbered = with_block.withColumn("position", position_in_block).join(
        offsets, "_block"
    )
    return numbered.select(
        *lines.columns,
        (F.col("position") + F.coalesce("_offset", F.lit(0))).alias("position"),
    )
