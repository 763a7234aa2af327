"""Purge stored trips whose source files have been withdrawn by the publisher."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.errors import CountMismatch
from cabcart.families import YELLOW
from cabcart.jobs.mart_export import export_marts
from cabcart.jobs.trip_ingest import load_trips
from cabcart.jobs.trip_quarantine import read_quarantine, stage_quarantine
from cabcart.operators.joins import lookup_join
from cabcart.sinks.trip_table import TripTable
from cabcart.sinks.versioned import Batch
from cabcart.sources.listings import extract_linked_urls
from cabcart.sources.tables import read_tables
from cabcart.workspace import ScratchDir, materialize, new_scratch_path

log = logging.getLogger(__name__)

_QUARANTINE = "quarantine"


def purge_withdrawn(pages: DataFrame, table: TripTable) -> DataFrame:
    """Delete rows whose source file is not linked from any of the listing ``pages``.

    Duplicate trips from other files and rows with a null ``source_url`` are retained. Quarantined
    rows from withdrawn files are also deleted so that a replay cannot restore them. The purge is
    atomic and idempotent. Only directories with both withdrawn and retained rows are rewritten.

    Returns one row per file with its ``source_url``, a ``withdrawn`` flag, and its row count in the
    table before the purge (``rows_before``).
    """
    quarantine_counts = (
        read_quarantine(table).groupBy(F.lit(_QUARANTINE), "source_url").count()
    )
    listed_urls = extract_linked_urls(pages).withColumn("listed", F.lit(True))
    with ScratchDir(table.spark, "purge") as scratch:
        lineage = scratch.save(
            table.origins()
            .union(quarantine_counts)
            .join(listed_urls, "source_url", "left")
            .withColumn("withdrawn", F.isnull("listed") & F.isnotnull("source_url"))
        )
        stored_count = F.sum(
            F.when(F.col("folder") != _QUARANTINE, F.col("rows")).otherwise(0)
        )
        report = lineage.groupBy("source_url", "withdrawn").agg(
            stored_count.alias("rows_before")
        )
        report = materialize(report, "purge-report")
        _delete_withdrawn_rows(
            table, lineage, report.filter("withdrawn").select("source_url")
        )
    for file in report.filter("withdrawn").toLocalIterator():
        log.warning(
            "removed %d rows of the withdrawn %s", file.rows_before, file.source_url
        )
    return report


def purge_and_export(pages: DataFrame, table: TripTable, output_dir: str) -> DataFrame:
    """Run ``purge_withdrawn``, then rebuild the marts in ``output_dir`` from the remaining trips.

    The export runs even if no rows were deleted, since a previous attempt may have failed between
    its commit and its export.
    """
    report = purge_withdrawn(pages, table)
    export_marts(table.read(), output_dir)
    return report


def _delete_withdrawn_rows(
    table: TripTable, lineage: DataFrame, withdrawn_urls: DataFrame
) -> None:
    retained_sum = F.sum(F.when(F.col("withdrawn"), 0).otherwise(F.col("rows")))
    dir_stats = lineage.groupBy("folder").agg(
        retained_sum, F.bool_or("withdrawn").alias("touched")
    )
    # Safe to collect: at most one row per directory, and the table already holds that list.
    retained_counts = dict(dir_stats.filter("touched").drop("touched").collect())
    if not retained_counts:
        return

    def exclude_withdrawn(df: DataFrame) -> DataFrame:
        return lookup_join(df, withdrawn_urls, "source_url", "anti")

    markers, schema = {}, table.content.schema
    if retained_counts.pop(_QUARANTINE, None) is not None:
        markers = stage_quarantine(table, exclude_withdrawn(read_quarantine(table)))
    batch = to_rewrite = Batch(
        schema, tuple(path for path, n in retained_counts.items() if n)
    )
    if to_rewrite.folders:
        batch = table.stage(exclude_withdrawn(table.read_batch(to_rewrite)))
        expected = sum(retained_counts.values())
        actual = table.read_batch(batch).count()
        if actual != expected:
            raise CountMismatch(
                f"a purge should have kept {expected} rows, but wrote {actual}"
            )
    table.commit(batch, replacing=Batch(schema, tuple(retained_counts)), marks=markers)


def withdrawn_file_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow trips, purge withdrawn files twice, and count the remaining rows per file."""
    pages, raw_df = read_tables(spark, data_dir, "listing_pages", "yellow_trips")
    target = new_scratch_path(spark, "yellow")
    output_dir = new_scratch_path(spark, "marts")
    load_trips(raw_df, TripTable(spark, target, YELLOW))
    report = purge_and_export(pages, TripTable(spark, target, YELLOW), output_dir)
    purge_and_export(pages, TripTable(spark, target, YELLOW), output_dir)

    by_file = TripTable(spark, target, YELLOW).read().groupBy("source_url")
    totals = by_file.agg(
        F.count("*").alias("rows_after"), F.sum("total_amount").alias("total_sum")
    )
    return report.join(totals, "source_url", "left").fillna(0, "rows_after")
