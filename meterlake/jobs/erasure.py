"""Erase meters that have left the platform from every store, and record the deletions in an audit table.

Other modules match ids exactly. For erasure, a misspelt id is still personal data, so ids are compared after trimming
spaces and uppercasing ASCII letters. Raw text, valid or not, is deleted if it references the meter in any field.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators.projection import (
    get_stored_column_names,
    with_columns_no_pushdown,
    with_native_names,
)
from meterlake.operators.skew import fits_broadcast, join_dimension
from meterlake.schemas import NARROW_COLUMNS
from meterlake.sinks.partitioned import PartitionedTable
from meterlake.sinks.rewrite import SOURCE_FILE_COLUMN, DeletionLedger, ParquetTable
from meterlake.storage import held, require_disjoint_paths

log = logging.getLogger(__name__)

# Columns that hold the raw text of messages, malformed payloads and rejected lines.
RAW_TEXT_COLUMNS = ("payload", "data", "line")


def compared_id(text: Column) -> Column:
    """Normalise an id for erasure matching by trimming spaces and uppercasing ASCII letters."""
    trimmed = F.trim(text)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.upper(trimmed)).otherwise(
        F.translate(trimmed, ascii_lowercase, ascii_uppercase)
    )


def _normalised_meter_ids(df: DataFrame) -> DataFrame:
    raw_ids = with_native_names(df).select("meter_id").distinct()
    return (
        raw_ids.select(compared_id(F.col("meter_id")).alias("meter_id"))
        .filter(F.col("meter_id") != "")
        .distinct()
    )


def find_removed_meters(meter_lines: DataFrame, *known_dfs: DataFrame) -> DataFrame:
    """Return each ``meter_id`` in ``known_dfs`` that is not the first field of any line in the meter file.

    Meters on malformed lines still count as listed, so a formatting error in the file does not trigger an erasure.
    """
    listed_ids = _normalised_meter_ids(
        meter_lines.select(F.substring_index("line", ";", 1).alias("meter_id"))
    )
    known_ids = reduce(
        DataFrame.union, (with_native_names(df).select("meter_id") for df in known_dfs)
    )
    return _normalised_meter_ids(known_ids).join(listed_ids, "meter_id", "left_anti")


def erasure_audit_table(spark: SparkSession, audit_path: str) -> PartitionedTable:
    """Return the audit table of ``erased_rows`` per ``store`` and ``meter_id``, accumulated over all runs."""
    return PartitionedTable(
        spark,
        audit_path,
        StructType.fromDDL("meter_id string, erased_rows bigint"),
        "store",
    )


def _find_meter_id_column(df: DataFrame) -> str:
    stored_names = get_stored_column_names(df)
    for name in ("meter_id", *RAW_TEXT_COLUMNS):
        if name in stored_names:
            return stored_names[name]
    raise ValueError(
        f"a store needs a meter id or one of the columns {', '.join(RAW_TEXT_COLUMNS)}"
    )


def _extract_candidate_ids(text: Column) -> Column:
    return F.array_distinct(F.transform(F.split(text, "[;,]"), compared_id))


def _find_meter_references(
    df: DataFrame, ids: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return one row per input row and matching id, with the source file, stored ``_text`` and ``meter_id``."""
    id_column = _find_meter_id_column(df)
    text = F.col(id_column)
    candidate_id = (
        F.explode(_extract_candidate_ids(text))
        if id_column in RAW_TEXT_COLUMNS
        else compared_id(text)
    )
    return join_dimension(
        df.select(
            SOURCE_FILE_COLUMN, text.alias("_text"), candidate_id.alias("meter_id")
        ),
        ids,
        ["meter_id"],
        fits=can_broadcast,
    )


def _filter_retained_rows(
    df: DataFrame, matched_texts: DataFrame, ids: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the rows whose value is not in ``matched_texts``, the set of all values that reference one of ``ids``.

    Raw text is nearly unique per row, so joining on it would shuffle the whole store. Instead, texts with no more
    fields than a reading are checked field by field against the broadcast ids. Only longer ones are joined on text.
    """
    id_column = _find_meter_id_column(df)
    num_fields = len(NARROW_COLUMNS)
    retained_df = df.withColumn("_text", F.col(id_column))
    if can_broadcast and id_column in RAW_TEXT_COLUMNS:
        fields = _extract_candidate_ids(F.col("_text"))
        retained_df = with_columns_no_pushdown(retained_df, {"_pieces": fields})
        matched_texts = matched_texts.filter(F.size(fields) > num_fields)
        for index in range(num_fields):
            retained_df = retained_df.withColumn("_piece", F.get("_pieces", index))
            retained_df = join_dimension(
                retained_df, ids.toDF("_piece"), ["_piece"], "left_anti", fits=True
            )
    return join_dimension(retained_df, matched_texts, ["_text"], "left_anti").drop(
        "_text", "_pieces", "_piece"
    )


def _erase_from_store(
    table: ParquetTable, store: str, ids: DataFrame, can_broadcast: bool
) -> None:
    partition_dirs = table.has_files and table.folders_of(
        _find_meter_references(table.search(), ids, can_broadcast)
    )
    if not partition_dirs:
        return
    df = table.read(partition_dirs)
    with held(
        _find_meter_references(df, ids, can_broadcast)
        .groupBy("_text", "meter_id")
        .count()
    ) as matches:
        retained_df = _filter_retained_rows(
            df, matches.select("_text").distinct(), ids, can_broadcast
        )
        erased_counts = matches.groupBy("meter_id").agg(
            F.sum("count").alias("erased_rows")
        )
        table.replace(
            partition_dirs,
            df,
            retained_df,
            erased_counts.withColumn("store", F.lit(store)),
        )


def erase_meters(
    spark: SparkSession, stores: Mapping[str, str], ids: DataFrame, audit_path: str
) -> list[str]:
    """Delete all rows for the meters in ``ids`` from ``stores`` (name to path), recording counts at ``audit_path``.

    Stores with a meter id column are matched on that column. In raw text stores, a row matches if the id is one of
    its semicolon- or comma-delimited fields; a row that references several meters is counted for each. Only
    partitions with a match are rewritten, and all other rows are preserved. After an interruption, rerunning with
    the same ids completes the erasure without double counting. A catalog table is specified by its directory and is
    rewritten in full, preserving its bucketing.

    Returns the directories in which previously interrupted jobs left hidden copies of rows. These do not belong to
    any table and must be cleaned up by an operator.
    """
    audit_table = erasure_audit_table(spark, audit_path)
    agg_exprs = [F.sum("erased_rows").alias("erased_rows")]
    ledger = DeletionLedger(
        audit_path,
        lambda counts, name: audit_table.accumulate(
            counts, ["meter_id"], agg_exprs, name
        ),
    )
    for path in stores.values():
        require_disjoint_paths(spark, path, audit_path)
    with held(_normalised_meter_ids(ids)) as ids_to_erase:
        tables = {
            store: ParquetTable(spark, path, ledger) for store, path in stores.items()
        }
        audit_table.create()
        store_col = F.explode(F.lit(list(stores)).cast("array<string>")).alias("store")
        ledger.book(
            ids_to_erase.select(
                "*", F.lit(0).cast("long").alias("erased_rows"), store_col
            ),
            uuid.uuid4().hex,
        )
        can_broadcast = fits_broadcast(ids_to_erase)
        for store, table in tables.items():
            _erase_from_store(table, store, ids_to_erase, can_broadcast)
    orphaned_dirs = [
        directory for table in tables.values() for directory in table.leftovers()
    ]
    for directory in orphaned_dirs:
        log.warning(
            "a stopped job left %s, which may hold rows of erased meters", directory
        )
    return orphaned_dirs
