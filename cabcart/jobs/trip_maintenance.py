"""Trip table maintenance: control totals, run reloads, and small-file compaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcart.operators.cleaning import Clock, clean_trips
from cabcart.sinks.trip_table import TARGET_FILE_BYTES, TripTable


def run_totals(table: TripTable) -> DataFrame:
    """Return the row count and sum of ``total_amount`` for each run."""
    by_run = table.read().groupBy("run_id")
    return by_run.agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("total_sum")
    )


def run_coverage(table: TripTable, column: str) -> DataFrame:
    """Return the row count, non-null count of an optional column, and tip total for each run."""
    by_run = table.read().groupBy("run_id")
    return by_run.agg(
        F.count("*").alias("trip_count"),
        F.count(column).alias(f"{column}_count"),
        F.sum("tip_amount").alias("tip_sum"),
    )


def reload_run(
    raw_df: DataFrame, table: TripTable, run_id: int, clock: Clock = datetime.now
) -> None:
    """Overwrite one run's partition from the source data. Idempotent."""
    trips = clean_trips(raw_df, table.family, clock)
    table.replace_run(run_id, trips.filter(F.col("run_id") == run_id))


def compact_table(table: TripTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact all runs and return ``run_totals`` with ``files_before`` and ``files_after``."""
    files_before = table.file_stats().select(
        "run_id", F.col("files").alias("files_before")
    )
    table.compact(target_bytes)
    files_after = table.file_stats().select(
        "run_id", F.col("files").alias("files_after")
    )
    return run_totals(table).join(files_before, "run_id").join(files_after, "run_id")
