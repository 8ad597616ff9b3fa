"""UTF-8 text writers. Each overwrites the existing output at its path."""

from __future__ import annotations

from collections.abc import Iterator
from shutil import copyfileobj

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameWriter

from meterlake.sinks.parquet import enable_concurrent_writers
from meterlake.storage import (
    ManagedFolder,
    arrow_file_system,
    qualify_path,
    require_safe_to_overwrite,
)

# Only the CSV writer adds a header to every file. These options make it write a single column verbatim:
# the separator and comment marker are a character that never occurs in a line, so nothing is ever quoted.
_RAW_TEXT_OPTIONS = {
    "sep": "\r",
    "comment": "\r",
    "quote": "",
    "escape": "",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _overwrite_writer(
    rows: DataFrame, folder: str, rows_per_file: int
) -> DataFrameWriter:
    require_safe_to_overwrite(rows.sparkSession, folder)
    return rows.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)


def write_lines(
    rows: DataFrame,
    line: Column,
    folder: str,
    header: str | None = None,
    lines_per_file: int = 0,
    gzip: bool = False,
) -> None:
    """Write ``line`` for each row, with an optional per-file ``header``, per-file line limit and gzip compression."""
    writer = _overwrite_writer(
        rows.select(line.alias(header or "value")), folder, lines_per_file
    )
    if gzip:
        writer = writer.options(**_GZIP_OPTIONS)
    if header is None:
        writer.text(folder)
    else:
        writer.options(**_RAW_TEXT_OPTIONS).csv(folder, header=True)


def write_json_chunks(rows: DataFrame, folder: str, rows_per_file: int) -> None:
    """Write rows as JSON Lines, with at most ``rows_per_file`` in each file."""
    _overwrite_writer(rows, folder, rows_per_file).json(folder)


def write_json_partitions(
    rows: DataFrame, folder: str, rows_per_file: int, partition_column: str
) -> None:
    """Write partitioned JSON Lines like :func:`write_json_chunks`, overwriting only the partitions in ``rows``."""
    writer = _overwrite_writer(rows, folder, rows_per_file).option(
        "partitionOverwriteMode", "dynamic"
    )
    with enable_concurrent_writers(rows.sparkSession):
        writer.partitionBy(partition_column).json(folder)


def write_single_file(lines: DataFrame, target_path: str, header: str) -> None:
    """Atomically overwrite the file ``target_path`` with ``header`` and the ``line`` values in ``line_no`` order.

    Lines are sorted and written as part files in parallel. Only the final concatenation runs in a single task.
    """
    spark = lines.sparkSession
    staging = ManagedFolder(
        spark, qualify_path(spark, target_path).rsplit("/", 1)[0], "_draft"
    )
    file_system, folder = arrow_file_system(spark, staging.path)

    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = file_system.get_file_info(FileSelector(folder))
        part_paths = {
            int(item.base_name.split("-")[1]): item.path
            for item in items
            if item.base_name.startswith("part-")
        }
        with file_system.open_output_stream(f"{folder}/whole") as output_stream:
            output_stream.write(f"{header}\n".encode())
            for part_number in sorted(part_paths):
                with file_system.open_input_stream(
                    part_paths[part_number]
                ) as input_stream:
                    copyfileobj(input_stream, output_stream)
        return batches

    try:
        writer = lines.orderBy("line_no").select("line").write.mode("append")
        writer.option("maxRecordsPerFile", 0).text(staging.path)
        spark.range(1, numPartitions=1).mapInArrow(
            concatenate_parts, "id long"
        ).collect()
        staging.publish("whole", target_path)
    finally:
        staging.remove()
