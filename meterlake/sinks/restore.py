"""Restore archived raw input to its original files so that it can be reprocessed.

Spark's writers generate their own file names, but deliveries are selected and organized by name. Tasks
therefore write named files directly through the PyArrow filesystem API.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.fields import empty_if_null
from meterlake.operators.file_contents import for_each_file, text_blocks
from meterlake.operators.skew import WIDE_ROW_WEIGHT, task_count_for_rows
from meterlake.sinks.text import write_lines
from meterlake.storage import DRAFT_PREFIX, arrow_file_system, make_folder


def _write_file(
    file_system: FileSystem, root: str, path: str, pieces: Iterator[bytes]
) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a path within the folder")
    target_path = f"{root}/{path}"
    folder = target_path.rsplit("/", 1)[0]
    temp_path = f"{folder}/{DRAFT_PREFIX}{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in pieces:
            stream.write(chunk)
    # The rename publishes the file atomically; a retried task simply overwrites it.
    file_system.move(temp_path, target_path)
    return target_path


def _restore_files(blocks: DataFrame, folder: str) -> None:
    spark = blocks.sparkSession
    make_folder(spark, folder)
    written_paths = for_each_file(
        blocks, partial(_write_file, *arrow_file_system(spark, folder)), "target"
    )
    written_paths.write.format("noop").mode("append").save()


def restore_line_files(lines: DataFrame, folder: str) -> None:
    """Write each ``file_path`` under ``folder``, with its ``line`` values ordered by ``line_no``."""
    _restore_files(text_blocks(lines), folder)


def restore_documents(documents: DataFrame, folder: str) -> None:
    """Write each ``body`` to its ``file_path`` under ``folder``; a null body produces an empty file."""
    content = empty_if_null(F.col("body")).alias("text")
    _restore_files(
        documents.select("file_path", F.lit(0).alias("block"), content), folder
    )


def restore_parts(lines: DataFrame, folder: str) -> None:
    """Write the lines of one large file as a folder of part files whose names sort in ``line_no`` order."""
    num_partitions = (
        task_count_for_rows(lines.sparkSession, lines.count() * WIDE_ROW_WEIGHT) or 1
    )
    write_lines(
        lines.repartitionByRange(num_partitions, "line_no").sortWithinPartitions(
            "line_no"
        ),
        F.col("line"),
        folder,
    )
