"""Quarantine trips with unparseable pickup times and replay them once the format is known.

The quarantine is stored under the table's directory, and a table marker lists its active segments.
A single commit updates both the table and the quarantine, so each row is in exactly one of them
even if a job fails partway through.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.errors import CountMismatch, refusals
from cabcart.families import GREEN, Family
from cabcart.functions import wallclock
from cabcart.jobs.mart_export import export_marts
from cabcart.jobs.trip_ingest import LoadReport, stage_trips
from cabcart.operators.cleaning import (
    Clock,
    assign_runs,
    coerce_pickup,
    lowercase_columns,
    align_numeric_types,
    to_storage_types,
)
from cabcart.sinks.trip_table import QUARANTINE_MARKER, TripTable
from cabcart.sinks.versioned import Markers
from cabcart.sources.tables import read_table
from cabcart.workspace import new_scratch_path, write_and_read

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayReport:
    """Row counts for a replay: rows recovered into the table, and rows still quarantined."""

    recovered: int
    quarantined: int


def load_with_quarantine(
    raw_df: DataFrame,
    table: TripTable,
    time_formats: Sequence[str] = (),
    clock: Clock = datetime.now,
) -> LoadReport:
    """Append raw trips to a table, quarantining rows with a null or unparseable pickup time.

    ``time_formats`` are Spark datetime patterns for parsing non-ISO pickup times.
    """
    family = _with_time_formats(table.family, time_formats)
    extraction_time = clock()
    batch, report = stage_trips(
        coerce_pickup(raw_df, family), table, clock, extraction_time
    )
    segments = _list_quarantine_segments(table)
    if report.rows_invalid:
        invalid_df = to_storage_types(
            _filter_invalid_pickups(lowercase_columns(raw_df), family)
        ).withColumns(
            {
                family.pickup: F.col(family.pickup).cast("string"),
                "extraction_time": wallclock.timestamp_literal(extraction_time),
            }
        )
        schema = table.content.schema if table.exists else batch.schema
        segment, invalid_count = _write_quarantine_segment(
            table, align_numeric_types(invalid_df, schema)
        )
        segments = [*segments, segment]
        report = replace(report, rows_invalid=invalid_count)
    table.commit(batch, marks={QUARANTINE_MARKER: segments})
    log.info(
        "loaded into %s, with the invalid rows quarantined: %s", table.path, report
    )
    return report


def read_quarantine(table: TripTable) -> DataFrame:
    """Read quarantined rows with all source columns (pickup as a string) and ``extraction_time``."""
    pickup_col = table.family.pickup
    empty_df = (
        table.read([])
        .drop("run_id", "load_time")
        .withColumn(pickup_col, F.lit(None).cast("string"))
    )
    if not (segments := _list_quarantine_segments(table)):
        return empty_df
    return table.spark.read.schema(empty_df.schema).parquet(
        *(f"{table.path}/{segment}" for segment in segments)
    )


def replay_quarantine(
    table: TripTable, time_formats: Sequence[str] = (), clock: Clock = datetime.now
) -> ReplayReport:
    """Move quarantined rows whose pickup time matches one of ``time_formats`` into the table.

    Only the quarantine is scanned. Recovered rows keep their ``extraction_time`` and get a new
    ``load_time``. Nothing is committed if no rows are recovered.
    """
    family = _with_time_formats(table.family, time_formats)
    quarantined_df = read_quarantine(table)
    valid_df = assign_runs(quarantined_df, family).filter(F.col("run_id").isNotNull())
    load_time = F.greatest("extraction_time", wallclock.timestamp_literal(clock()))
    batch = table.stage(valid_df.withColumn("load_time", load_time))
    initial_count = quarantined_df.count()
    report = ReplayReport(recovered=0, quarantined=initial_count)
    if batch.folders:
        segment, invalid_count = _write_quarantine_segment(
            table, _filter_invalid_pickups(quarantined_df, family)
        )
        report = ReplayReport(table.read_batch(batch).count(), invalid_count)
        if report.recovered + report.quarantined != initial_count:
            raise CountMismatch(
                f"a replay read {initial_count} rows, but wrote {report}"
            )
        table.commit(batch, marks={QUARANTINE_MARKER: [segment]})
    log.info("replayed the quarantine of %s: %s", table.path, report)
    return report


def replay_and_export(
    table: TripTable, output_dir: str, time_formats: Sequence[str] = ()
) -> ReplayReport:
    """Run ``replay_quarantine``, then rebuild the marts in ``output_dir`` from the full table."""
    report = replay_quarantine(table, time_formats)
    export_marts(table.read(), output_dir)
    return report


def stage_quarantine(table: TripTable, df: DataFrame) -> Markers:
    """Stage a new quarantine segment. Committing the returned markers drops all other segments."""
    segment, _ = _write_quarantine_segment(table, df)
    return {QUARANTINE_MARKER: [segment]}


def _with_time_formats(family: Family, time_formats: Sequence[str]) -> Family:
    return replace(family, time_formats=(*family.time_formats, *time_formats))


def _filter_invalid_pickups(trips: DataFrame, family: Family) -> DataFrame:
    pickup_time = wallclock.coerce_timestamp(trips, family.pickup, family.time_formats)
    return trips.filter(pickup_time.isNull())


def _list_quarantine_segments(table: TripTable) -> list[str]:
    return table.marks.get(QUARANTINE_MARKER, [])


def _write_quarantine_segment(table: TripTable, df: DataFrame) -> tuple[str, int]:
    """Write a new segment and return its relative path and row count.

    Each task has few quarantined rows, so the data is rebalanced to avoid small files.
    """
    segment = f"_quarantine/{uuid.uuid4().hex}"
    with refusals():
        return (
            segment,
            write_and_read(df.hint("rebalance"), f"{table.path}/{segment}").count(),
        )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    time_formats: Sequence[str] = ("MM/dd/yyyy HH:mm",),
) -> DataFrame:
    """Load the green trips, replay the quarantine twice, and return each row's outcome."""
    target = new_scratch_path(spark, "green")
    output_dir = new_scratch_path(spark, "marts")
    start_time = datetime.now()
    raw_df = read_table(spark, data_dir, "green_trips")
    load_with_quarantine(
        raw_df, TripTable(spark, target, GREEN), clock=lambda: start_time
    )
    replay_quarantine(TripTable(spark, target, GREEN), time_formats)
    replay_and_export(TripTable(spark, target, GREEN), output_dir, time_formats)

    table = TripTable(spark, target, GREEN)
    output_cols = "source_url", "vendorid", "pulocationid", "tip_amount"
    is_initial_load = F.col("load_time") == wallclock.timestamp_literal(start_time)
    stored_df = table.read().select(
        *output_cols,
        F.when(is_initial_load, "loaded").otherwise("recovered").alias("outcome"),
        F.col(GREEN.pickup).alias("pickup_time"),
        "run_id",
    )
    quarantined_df = read_quarantine(table).select(
        *output_cols, F.lit("quarantined").alias("outcome")
    )
    return stored_df.unionByName(quarantined_df, allowMissingColumns=True)
