"""Publish the meter file and merge it into the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.ingest.register import (
    HEADER_NAMES,
    SEPARATOR,
    merge_register,
    normalise_meter_file,
)
from meterlake.jobs.report import JobReport, write_rejected
from meterlake.schemas import METER_COLUMNS
from meterlake.sinks.journal import Journal
from meterlake.sinks.parquet import overwrite_table
from meterlake.sinks.text import write_single_file
from meterlake.sources.meter_file import read_meter_entries
from meterlake.sources.text import read_ordered_lines
from meterlake.storage import materialize, require_safe_to_overwrite

# Setting this bit in line_no sorts a retired meter after every line of any file.
_AFTER_ALL_LINES = 1 << 48


def snapshot_metadata(
    spark: SparkSession, source: str, target: str, separator: str = SEPARATOR
) -> JobReport:
    """Republish a meter export as a single semicolon-separated file for ingestion, preserving source order.

    The previous snapshot is replaced atomically, so a running stream never reads a partial file.
    """
    lines, rejected_df = normalise_meter_file(
        read_ordered_lines(spark, source), separator
    )
    report = JobReport(
        lines.count(), write_rejected(rejected_df.drop("line_no"), target)
    )
    write_single_file(lines, target, SEPARATOR.join(HEADER_NAMES))
    return report


def upsert_meter_register(
    spark: SparkSession, register: str, meter_file: str, target: str | None = None
) -> DataFrame:
    """Upsert a newer meter file into a register, in place or into ``target``, and return the changes per meter.

    The stored register has one row per meter, numbered in file order. Meters missing from the file are soft-deleted
    by marking them ``retired``: historical reports still find them, but ingestion treats them as unknown.
    A register written by another tool is never overwritten, so its first merge requires a ``target``.
    """
    target = (target or register).rstrip("/")
    require_safe_to_overwrite(spark, target)
    journal = Journal(
        spark, f"{target}_journal", lambda change: overwrite_table(change.rows, target)
    )
    journal.recover()
    existing_df, incoming_df = (
        read_meter_entries(spark, path, to_merge=True)
        for path in (register, meter_file)
    )
    merged_df = materialize(merge_register(existing_df, incoming_df))
    is_retired = F.col("action") == "retired"
    line_no = F.col("line_no")
    line_no = (
        F.when(is_retired, line_no.bitwiseOR(_AFTER_ALL_LINES))
        .otherwise(line_no)
        .alias("line_no")
    )
    journal.commit(
        merged_df.select(line_no, *METER_COLUMNS, is_retired.alias("retired"))
    )
    return merged_df.drop("line_no")
