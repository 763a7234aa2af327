"""Commands for trip ingestion, table maintenance and export."""

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from cabcart.cli.declare import FAMILY, OUTPUT, TABLE, Commands, option
from cabcart.cli.explore import read_path
from cabcart.families import FAMILIES, RUN_IDS
from cabcart.functions.text import path_month
from cabcart.jobs import mart_export
from cabcart.jobs.daily_tips import merge_delivery
from cabcart.jobs.incremental_load import load_new_files
from cabcart.jobs.trip_backfill import audit_loads, load_by_month
from cabcart.jobs.trip_database import deliver_trips
from cabcart.jobs.trip_ingest import commit_pending_runs, ingest_month
from cabcart.jobs.trip_maintenance import compact_table, reload_run
from cabcart.jobs.trip_purge import purge_and_export
from cabcart.jobs.trip_quarantine import load_with_quarantine, replay_and_export
from cabcart.jobs.trip_screening import validate_trips
from cabcart.sinks.trip_table import TARGET_FILE_BYTES, TripTable
from cabcart.sources.database import Database, read_query
from cabcart.sources.deliveries import open_delivery, read_trip_files

commands = Commands()

SOURCE = option("--source", "a stored trip table, or Parquet files of trips")
PAGES = option("--pages", "Parquet table of fetched listing pages")
DELIVERY = option("--delivery", "landing folder or Parquet table of trip files")
CONNECTION = option(
    "--connection", "JSON file with url, properties and connections", type=Path
)


def _load_database_config(args: Namespace) -> Database:
    return Database(**json.loads(args.connection.read_text(encoding="utf-8")))


def _table(spark: SparkSession, args: Namespace) -> TripTable:
    return TripTable(spark, args.table, FAMILIES[args.family])


@commands.add(
    PAGES,
    DELIVERY,
    FAMILY,
    option("--month", "as in the files' names, such as 2025-01"),
    TABLE,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the files linked from the listing pages for a family and month."""
    pages_df = spark.read.parquet(args.pages)
    delivery = open_delivery(spark, args.delivery)
    ingest_month(pages_df, delivery, FAMILIES[args.family], args.month, args.table)


@commands.add(SOURCE, FAMILY, TABLE)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load trips, quarantining rows without a parseable pickup time."""
    report = load_with_quarantine(read_path(spark, args.source), _table(spark, args))
    print(
        f"{sum(report.rows_per_run.values())} rows loaded, {report.rows_invalid} quarantined"
    )


@commands.add(FAMILY, TABLE, OUTPUT)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Load the quarantined trips that a --time-format makes readable, and export the marts."""
    report = replay_and_export(_table(spark, args), args.output)
    print(f"{report.recovered} rows recovered, {report.quarantined} still quarantined")


@commands.add(PAGES, FAMILY, TABLE, OUTPUT)
def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete trips whose source file is not linked from any listing page, and export the marts."""
    files_df = purge_and_export(
        spark.read.parquet(args.pages), _table(spark, args), args.output
    )
    for row in files_df.filter("withdrawn").toLocalIterator():
        print(f"{row.source_url}: {row.rows_before} rows removed")


@commands.add(
    SOURCE, FAMILY, TABLE, option("--name", "the same for every attempt at one load")
)
def load_runs(spark: SparkSession, args: Namespace) -> None:
    """Load trips one weekday run at a time, resuming where a previous attempt stopped."""
    raw_df = read_path(spark, args.source)
    for run_id in commit_pending_runs(raw_df, _table(spark, args), load=args.name):
        print(f"committed run {run_id}")


@commands.add(DELIVERY, FAMILY, TABLE)
def load_new(spark: SparkSession, args: Namespace) -> None:
    """Load the delivered files that are not in the table's ledger yet."""
    load_new_files(open_delivery(spark, args.delivery), _table(spark, args))


@commands.add(option("files", "paths of Parquet files", nargs="+"), OUTPUT)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the given trip files into one table per family and month."""
    for family, raw_df in read_trip_files(spark, args.files).items():
        load_by_month(raw_df, family, args.output, month_of=path_month)


@commands.add(
    FAMILY, TABLE, option("--name", "by which SQL is to know it"), uses_metastore=True
)
def register(spark: SparkSession, args: Namespace) -> None:
    """Register a trip table in the metastore so other tools can query it by name."""
    _table(spark, args).register(args.name)


@commands.add(SOURCE, OUTPUT)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Split out raw trips that fail basic validation, and count them per file."""
    validate_trips(read_path(spark, args.source), args.output).show(truncate=False)


@commands.add(SOURCE, FAMILY, TABLE, OUTPUT)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile each weekday run of a table with its source, and fail on a mismatch."""
    audit_loads(
        [(read_path(spark, args.source), _table(spark, args))], args.output
    ).show()


@commands.add(
    SOURCE,
    FAMILY,
    TABLE,
    option("--run", "Monday 1 to Sunday 7", type=int, choices=RUN_IDS),
)
def repair_run(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one weekday run of a table with the source trips for that weekday."""
    reload_run(read_path(spark, args.source), _table(spark, args), args.run)


@commands.add(
    FAMILY,
    TABLE,
    option("--file-bytes", "size to aim at", type=int, default=TARGET_FILE_BYTES),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a fragmented trip table into large, sorted files."""
    compact_table(_table(spark, args), args.file_bytes).show()


@commands.add(SOURCE, OUTPUT)
def export_marts(spark: SparkSession, args: Namespace) -> None:
    """Export the three trip marts as CSV, overwriting previous exports."""
    mart_export.export_marts(read_path(spark, args.source), args.output)


@commands.add(
    SOURCE, TABLE, option("--name", "of the delivery; a name is merged only once")
)
def merge_tips(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of trips into the daily tips mart."""
    merged = merge_delivery(read_path(spark, args.source), args.name, args.table)
    print(f"{args.name} is merged" if merged else f"{args.name} had been merged before")


@commands.add(
    SOURCE, FAMILY, CONNECTION, option("--into", "name of the database table")
)
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Append cleaned trips to a relational database table."""
    deliver_trips(
        read_path(spark, args.source),
        FAMILIES[args.family],
        _load_database_config(args),
        args.into,
    )


@commands.add(
    CONNECTION,
    option("--query", "selects the trips, in the database's own SQL"),
    option(
        "--split-by",
        "integer column by which the read is divided",
        default="pulocationid",
    ),
    OUTPUT,
)
def export_database_marts(spark: SparkSession, args: Namespace) -> None:
    """Read trips from a relational database and export the three trip marts."""
    trips_df = read_query(spark, _load_database_config(args), args.query, args.split_by)
    mart_export.export_marts(trips_df, args.output)
