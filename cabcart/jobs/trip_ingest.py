"""Ingest listed trip files into a table partitioned by weekday run, in one commit or one per run."""

import logging
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart.errors import CountMismatch, NoInputFound
from cabcart.families import RUN_IDS, YELLOW, Family
from cabcart.jobs.trip_maintenance import run_totals
from cabcart.operators.cleaning import Clock, assign_runs, clean_trips
from cabcart.sinks import catalog
from cabcart.sinks.trip_table import TripTable
from cabcart.sinks.versioned import Batch
from cabcart.sources.deliveries import Delivery, open_delivery
from cabcart.sources.listings import find_linked_files
from cabcart.sources.tables import read_table, table_path
from cabcart.workspace import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: invalid rows, and valid rows per run."""

    rows_invalid: int
    rows_per_run: dict[int, int]


def stage_trips(
    raw_df: DataFrame,
    table: TripTable,
    clock: Clock = datetime.now,
    extraction_time: datetime | None = None,
) -> tuple[Batch, LoadReport]:
    """Clean and stage raw trips without committing, dropping rows with no valid pickup time.

    Raises ``CountMismatch`` if the staged and source row counts differ for any run.
    """
    with_run_id = assign_runs(raw_df, table.family)
    observation = Observation()
    runs = [*RUN_IDS, None]
    count_exprs = (
        F.count_if(F.col("run_id").eqNullSafe(run)).alias(str(run)) for run in runs
    )
    observed_df = with_run_id.observe(observation, *count_exprs)
    batch = table.stage(clean_trips(observed_df, table.family, clock, extraction_time))
    staged_counts = _count_rows_per_run(table.read_batch(batch))
    source_counts = (
        {run: n for run, n in zip(runs, observation.get.values()) if n}
        if staged_counts
        else {}
    )
    if not staged_counts or staged_counts != {
        run: n for run, n in source_counts.items() if run
    }:
        # Observed metrics double-count re-executed tasks, so rescan to confirm a mismatch.
        source_counts = _count_rows_per_run(with_run_id)
    report = LoadReport(
        rows_invalid=source_counts.pop(None, 0),
        rows_per_run=dict(sorted(source_counts.items())),
    )
    if staged_counts != source_counts:
        raise CountMismatch(
            f"rows per run: read {source_counts}, but wrote {staged_counts}"
        )
    return batch, report


def load_trips(
    raw_df: DataFrame,
    table: TripTable,
    clock: Clock = datetime.now,
    extraction_time: datetime | None = None,
    replace: bool = False,
    inspect: Callable[[DataFrame], None] | None = None,
) -> LoadReport:
    """Clean raw trips and append them to a table, creating it if it does not exist.

    Only rows without a valid pickup time are dropped. With ``replace``, the table is overwritten,
    unless the input is empty, which raises ``NoInputFound``. The ``inspect`` callback receives the
    staged rows before the commit and can abort the load by raising.
    """
    batch, report = stage_trips(raw_df, table, clock, extraction_time)
    if replace and not (report.rows_per_run or report.rows_invalid):
        raise NoInputFound(f"no trips were found for {table.path}")
    if inspect:
        inspect(table.read_batch(batch))
    table.commit(batch, replacing=None if replace else ())
    log.info("rows loaded per run into %s: %s", table.path, report.rows_per_run)
    if report.rows_invalid:
        log.warning(
            "%d rows were dropped for lack of a usable pickup", report.rows_invalid
        )
    return report


def load_named_trips(
    raw_df: DataFrame,
    table: TripTable,
    table_name: str,
    clock: Clock = datetime.now,
    inspect: Callable[[DataFrame], None] | None = None,
) -> LoadReport:
    """Run ``load_trips`` and register the table in the catalog as ``table_name``.

    SQL readers see only committed rows. A name conflict is rejected before anything is written.
    """
    catalog.require_name_available(table, table_name)
    report = load_trips(raw_df, table, clock, inspect=inspect)
    if table.catalog_name != table_name or not table.spark.catalog.tableExists(
        table_name
    ):
        table.register(table_name)
    return report


def load_files(
    delivery: Delivery,
    files: DataFrame,
    table: TripTable,
    clock: Clock = datetime.now,
    replace: bool = False,
) -> LoadReport:
    """Atomically load the given ``files`` from a delivery, identified by ``source_url``.

    Schema drift is supported: column names match case-insensitively, missing columns are filled
    with nulls, and numeric columns are cast to the table's types. Raises ``UnreadableFile`` for a
    corrupt file and ``BatchRejected`` for a value that does not fit its column type. Both errors
    identify the offending input.
    """
    extraction_time = clock()
    raw_df = delivery.read(
        files, table.family, StructType() if replace else table.content.schema
    )
    return load_trips(raw_df, table, clock, extraction_time, replace)


def ingest_month(
    pages: DataFrame,
    delivery: Delivery,
    family: Family,
    month: str,
    target: str,
    clock: Clock = datetime.now,
    replace: bool = False,
) -> LoadReport:
    """Load each distinct file listed in ``pages`` for a family and month into ``target``."""
    table = TripTable(pages.sparkSession, target, family)
    return load_files(
        delivery, find_linked_files(pages, family, month), table, clock, replace
    )


def commit_pending_runs(
    raw_df: DataFrame,
    table: TripTable,
    clock: Clock = datetime.now,
    load: str = "load",
    inspect: Callable[[int, DataFrame], None] | None = None,
) -> Iterator[int]:
    """Stage and commit the pending runs of the named ``load`` one at a time, yielding each run ID.

    Each commit checkpoints its attempt number in the table, so a failed attempt loses only the run
    in progress. The ``inspect`` callback receives each run's staged rows before the commit and can
    abort the attempt by raising. ``raw_df`` is scanned once per run.
    """
    committed = committed_runs(table, load)
    attempt = max(committed.values(), default=0) + 1
    trips = clean_trips(raw_df, table.family, clock)
    for run_id in (run_id for run_id in RUN_IDS if run_id not in committed):
        batch = table.stage(trips.filter(F.col("run_id") == run_id))
        if inspect:
            inspect(run_id, table.read_batch(batch))
        table.commit(batch, marks={_run_marker(load, run_id): attempt})
        log.info("attempt %d committed run %d of %s", attempt, run_id, table.path)
        yield run_id


def committed_runs(table: TripTable, load: str = "load") -> dict[int, int]:
    """Map each committed run ID of a load to the attempt that committed it."""
    attempts = {
        run_id: table.marks.get(_run_marker(load, run_id)) for run_id in RUN_IDS
    }
    return {run_id: attempt for run_id, attempt in attempts.items() if attempt}


def _run_marker(load: str, run_id: int) -> str:
    return f"{load}/run {run_id}"


def _count_rows_per_run(trips: DataFrame) -> dict[int | None, int]:
    return dict(trips.groupBy("run_id").count().collect())


def trip_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed yellow trip files for January 2025 and return the stored trips."""
    target = new_scratch_path(spark, "yellow_2025_01")
    pages = read_table(spark, data_dir, "listing_pages")
    delivery = open_delivery(spark, table_path(data_dir, "yellow_trips"))
    ingest_month(pages, delivery, YELLOW, "2025-01", target)
    stored_df = TripTable(spark, target, YELLOW).read()
    return stored_df.select(
        "source_url",
        "vendorid",
        YELLOW.pickup,
        "pulocationid",
        "payment_type",
        "tip_amount",
        "total_amount",
        "run_id",
        "extraction_time",
        "load_time",
    )


def trip_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during run 4, restart the load twice, and return per-run totals."""
    raw_df = read_table(spark, data_dir, "yellow_trips")
    target = new_scratch_path(spark, "yellow")

    def start_attempt(**options) -> Iterator[int]:
        return commit_pending_runs(raw_df, TripTable(spark, target, YELLOW), **options)

    def inject_failure(run_id: int, _staged_df: DataFrame) -> None:
        if run_id == 4:
            raise InterruptedError

    with suppress(InterruptedError):
        list(start_attempt(inspect=inject_failure))
    for _ in range(2):
        log.info("a restart committed the runs %s", list(start_attempt()))

    table = TripTable(spark, target, YELLOW)
    attempts = F.lit([committed_runs(table)[run_id] for run_id in RUN_IDS])
    return run_totals(table).withColumn(
        "attempt", F.element_at(attempts, F.col("run_id"))
    )
