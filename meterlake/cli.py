"""Command-line interface. Each command takes a SparkSession first; its other parameters become CLI arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.analytics import consumption, dashboard
from meterlake.jobs import (
    datasets,
    deliveries,
    erasure,
    layout,
    register,
    retention,
    screening,
    transfer,
    weather,
)
from meterlake.jobs.consolidation import consolidate_stores
from meterlake.jobs.history import DailyTotals
from meterlake.jobs.report import JobReport
from meterlake.plans.catalogue import standard_runs
from meterlake.schemas import RELATIONAL_SCHEMA
from meterlake.session import build_session
from meterlake.sinks import catalog
from meterlake.sinks.jdbc import DatabaseTable
from meterlake.sinks.parquet import write_new_table
from meterlake.sources.messages import read_message_stream
from meterlake.sources.tables import read_tables
from meterlake.streaming import compaction, ingest


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def run(spark: SparkSession, name: str, data_folder: str) -> DataFrame:
    """Execute a standard run on a folder of tables; use 'list' to see the available runs."""
    runs = standard_runs()
    if name not in runs:
        raise SystemExit(f"there is no standard run called {name}")
    return runs[name](spark, data_folder)


def sql(
    spark: SparkSession, statement: str, data_folder: str, parameter: Sequence[str] = ()
) -> DataFrame:
    """Run SQL against the tables in a folder, binding each --parameter NAME=VALUE to :NAME."""
    return dashboard.run_sql(
        spark,
        statement,
        _parse_key_value_pairs(parameter),
        read_tables(spark, data_folder),
    )


def ingest_stream(
    spark: SparkSession,
    source: str,
    meter_file: str,
    table: str,
    progress: str,
    kind: str = "parquet",
    every: str | None = None,
    day_of: str = "publish_time",
    keep_envelope: bool = False,
    profile: str = "native",
    option: Sequence[str] = (),
    compact_every: int | None = None,
) -> None:
    """Enrich and route meter messages at the --every trigger interval, or until all available data is processed."""
    messages = read_message_stream(spark, source, kind, _parse_key_value_pairs(option))
    tables = ingest.RouteTables(spark, table, day_of, keep_envelope, profile)
    ingest.start_message_ingest(
        messages, meter_file, tables, progress, every, compact_every
    ).awaitTermination()


def reprocess_unknown_meters(
    spark: SparkSession,
    meter_file: str,
    table: str,
    progress: str,
    day_of: str = "publish_time",
    keep_envelope: bool = False,
    profile: str = "native",
) -> None:
    """Move quarantined messages for newly registered meters into the main table; use the same options as the stream."""
    tables = ingest.RouteTables(spark, table, day_of, keep_envelope, profile)
    ingest.reprocess_unknown_meters(tables, meter_file, progress)


def ingest_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    meter_file: str,
    table: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Ingest reading files from a landing folder, processing each file once."""
    ingest.start_file_ingest(
        spark, folder, pattern, meter_file, table, progress, every
    ).awaitTermination()


def load_database(
    spark: SparkSession,
    file: str,
    url: str,
    table: str,
    wide: bool = False,
    rejects: str | None = None,
    profile: str = "native",
) -> JobReport:
    """Load a dataset file into a relational table at a JDBC URL, skipping existing keys."""
    return datasets.load_relational_database(
        spark, file, DatabaseTable(url, table, profile=profile), wide, rejects
    )


def generate_dataset(
    spark: SparkSession,
    register_table: str,
    folder: str,
    size: str,
    wide: bool = True,
    start: datetime = datasets.DATASET_START,
    seed: int = 0,
    gzip: bool = True,
) -> JobReport:
    """Generate a dataset for storage benchmarks; size is small, medium, large or a row count."""
    num_rows = datasets.DATASET_SIZES.get(size) or int(size)
    return datasets.generate_dataset(
        spark.read.parquet(register_table), folder, num_rows, wide, start, seed, gzip
    )


def export_csv(
    spark: SparkSession, table: str, folder: str, wide: bool = True, header: bool = True
) -> JobReport:
    """Export a readings table as unquoted CSV files."""
    return datasets.export_readings_csv(spark.read.parquet(table), folder, wide, header)


def update_daily_totals(
    spark: SparkSession, readings_table: str, totals_table: str
) -> str:
    """Incrementally update a daily totals table with the latest loads."""
    updated_days = DailyTotals(spark, totals_table).update(
        spark.read.parquet(readings_table)
    )
    return f"rewrote {len(updated_days)} days"


def _database(spark: SparkSession, folder: str) -> str:
    name = f"folder_{uuid.uuid4().hex}"
    catalog.open_database(spark, name, folder)
    return name


def declare_table(
    spark: SparkSession,
    folder: str,
    name: str,
    wide: bool = False,
    profile: str = "native",
    buckets: int | None = None,
) -> None:
    """Create a catalog table keyed on meter and timestamp in a database folder, preserving any existing rows."""
    catalog.declare_table(
        spark, f"{_database(spark, folder)}.{name}", wide, profile, buckets
    )


def insert_into(
    spark: SparkSession, folder: str, name: str, source: str, order: Sequence[str] = ()
) -> None:
    """Insert Parquet data into a catalog table, skipping existing keys and keeping the first row per key by --order."""
    catalog.insert_into(
        spark.read.parquet(source), f"{_database(spark, folder)}.{name}", order
    )


def duplicate_table(spark: SparkSession, folder: str, name: str, copy: str) -> None:
    """Copy a catalog table under a new name, preserving its layout."""
    database = _database(spark, folder)
    catalog.duplicate_table(spark, f"{database}.{name}", f"{database}.{copy}")


def compact_table(
    spark: SparkSession, folder: str, name: str, most_files: int = 1
) -> str:
    """Compact a catalog table to one file per bucket if the average file count per bucket exceeds --most-files."""
    was_compacted = catalog.compact_table(
        spark, f"{_database(spark, folder)}.{name}", most_files
    )
    return "merged" if was_compacted else "nothing to merge"


def query_tables(
    spark: SparkSession, statement: str, folder: str, parameter: Sequence[str] = ()
) -> DataFrame:
    """Run SQL against the catalog tables in a database folder, binding each --parameter NAME=VALUE to :NAME."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_database(spark, folder))
    try:
        return dashboard.run_sql(spark, statement, _parse_key_value_pairs(parameter))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def screen_table(
    spark: SparkSession, source: str, target: str, schema: str | None = None
) -> JobReport:
    """Cast rows to a --schema such as 'id varchar(45) not null' and quarantine those that fail validation.

    Defaults to the relational schema of the wide table.
    """
    return screening.screen_table(
        spark,
        source,
        StructType.fromDDL(schema) if schema else RELATIONAL_SCHEMA,
        target,
    )


def consolidate(spark: SparkSession, target: str, store: Sequence[str] = ()) -> None:
    """Merge wide tables with any naming convention into one; pass each as --store NAME=PATH."""
    consolidate_stores(spark, _parse_key_value_pairs(store), target)


def erase_meters(
    spark: SparkSession, ids_table: str, record: str, store: Sequence[str] = ()
) -> None:
    """Delete the meters listed in an ID table from each --store NAME=PATH, and record the deleted row counts."""
    erasure.erase_meters(
        spark, _parse_key_value_pairs(store), spark.read.parquet(ids_table), record
    )


def overview(spark: SparkSession, table: str, as_of: datetime) -> DataFrame:
    """Show when each meter in a wide table last reported."""
    return dashboard.meter_overview(spark.read.parquet(table), as_of)


def stale_meters(
    spark: SparkSession, table: str, as_of: datetime, days: int = dashboard.STALE_DAYS
) -> DataFrame:
    """Show the meters in a wide table that have stopped reporting."""
    return dashboard.stale_meters(spark.read.parquet(table), as_of, days)


def series(
    spark: SparkSession, table: str, meter_id: str, anchor: datetime, days: int = 7
) -> DataFrame:
    """Show one meter's readings, starting --days days before the anchor timestamp."""
    return dashboard.meter_series(spark.read.parquet(table), meter_id, anchor, days)


def consumption_by_address(
    spark: SparkSession, table: str, pattern: str, start: datetime, end: datetime
) -> DataFrame:
    """Show consumption over a time range for addresses matching a LIKE pattern."""
    return consumption.consumption_by_address(
        spark.read.parquet(table), pattern, start, end
    )


COMMANDS = (
    run,
    sql,
    deliveries.ingest_batch,
    deliveries.nightly_run,
    ingest_stream,
    reprocess_unknown_meters,
    ingest_files,
    compaction.compact_closed_days,
    register.snapshot_metadata,
    register.upsert_meter_register,
    datasets.load_dataset,
    datasets.load_keyed_table,
    load_database,
    generate_dataset,
    export_csv,
    layout.copy_table,
    layout.cluster_by_time,
    update_daily_totals,
    retention.expire_readings,
    erase_meters,
    screen_table,
    consolidate,
    declare_table,
    insert_into,
    duplicate_table,
    compact_table,
    query_tables,
    weather.prepare_weather,
    weather.archive_documents,
    weather.archive_flattened,
    weather.compact_documents,
    transfer.build_transfer_manifest,
    overview,
    stale_meters,
    series,
    consumption_by_address,
)


def _get_argparse_options(kind: object) -> dict[str, object]:
    """Return the ``add_argument`` options for a parameter type."""
    if isinstance(kind, UnionType):
        (kind,) = set(get_args(kind)) - {NoneType}
    options_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        datetime: {"type": datetime.fromisoformat},
        Sequence[str]: {"action": "append"},
    }
    return options_by_type.get(kind, {"type": kind})


def _configure_command_parser(
    parser: argparse.ArgumentParser, command: Callable
) -> None:
    type_hints = get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(name, **_get_argparse_options(type_hints[name]))
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_get_argparse_options(type_hints[name]),
            )
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--output",
            help="write all rows to this new Parquet table instead of showing the first",
        )
    parser.set_defaults(command=command)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Jobs and reports for utility-meter data."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the standard runs.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        doc = inspect.getdoc(command).replace("``", "")
        _configure_command_parser(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            command,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command on the given SparkSession, or on one built with the recommended settings."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output", None)
    settings = _parse_key_value_pairs(arguments.pop("conf"))
    if command is None:
        for name, run_fn in standard_runs().items():
            print(f"{name:32}{run_fn.__doc__}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    result = command(spark or build_session(settings=settings), **arguments)
    if output:
        write_new_table(result, output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
