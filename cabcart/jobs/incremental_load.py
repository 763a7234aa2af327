"""Incremental loading of files that have not yet been ingested into a table.

Each execution writes a ledger segment, then commits the trips together with a marker referencing
that segment. If it fails in between, neither becomes visible, so no file is loaded twice.
"""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart.errors import CountMismatch
from cabcart.operators.cleaning import Clock, assign_runs, clean_trips
from cabcart.sinks.trip_table import TripTable
from cabcart.sources.deliveries import Delivery
from cabcart.sources.tables import empty_frame
from cabcart.workspace import ScratchDir, write_and_read

log = logging.getLogger(__name__)

_LEDGER_MARKER = "ledger pages"
_LEDGER_SCHEMA = "source_url string, execution int, rows_read bigint, rows_invalid bigint, rows_loaded bigint"


def read_ledger(table: TripTable) -> DataFrame:
    """Return each loaded file with its execution number and read, invalid and loaded row counts."""
    schema = StructType.fromDDL(_LEDGER_SCHEMA)
    segment_paths = [
        f"{table.path}/{segment}" for segment in table.marks.get(_LEDGER_MARKER, [])
    ]
    if not segment_paths:
        return empty_frame(table.spark, schema)
    return table.spark.read.schema(schema).parquet(*segment_paths)


def load_new_files(
    delivery: Delivery,
    table: TripTable,
    execution: int | None = None,
    clock: Clock = datetime.now,
) -> int:
    """Append the delivered files that are not in the table's ledger, and return the file count.

    ``execution`` is a caller-assigned number. It defaults to a counter of executions that loaded files.
    """
    extraction_time = clock()
    with ScratchDir(table.spark, "new-files") as scratch:
        new_files_df = scratch.save(
            delivery.files().join(read_ledger(table), "source_url", "anti")
        )
        file_count = new_files_df.count()
        log.info("%d new files for %s", file_count, table.path)
        if not file_count:
            return 0

        raw_df = delivery.read(new_files_df, table.family, table.content.schema)
        batch = table.stage(clean_trips(raw_df, table.family, clock, extraction_time))
        segments = [*table.marks.get(_LEDGER_MARKER, []), f"_ledger/{uuid.uuid4().hex}"]
        entries_df = _build_ledger_entries(
            new_files_df, assign_runs(raw_df, table.family), table.read_batch(batch)
        )
        entries_df = entries_df.withColumn(
            "execution", F.lit(execution or len(segments))
        )
        entries_df = write_and_read(entries_df, f"{table.path}/{segments[-1]}")

    if mismatch := entries_df.filter("rows_read != rows_invalid + rows_loaded").first():
        raise CountMismatch(f"a file was not written as it was read: {mismatch}")
    table.commit(batch, marks={_LEDGER_MARKER: segments})
    return file_count


def _build_ledger_entries(
    files_df: DataFrame, source_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    read_counts_df = source_df.groupBy("source_url").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.isnull("run_id")).alias("rows_invalid"),
    )
    written_counts_df = written_df.groupBy("source_url").agg(
        F.count("*").alias("rows_loaded")
    )
    joined_df = files_df.join(read_counts_df, "source_url", "left")
    return joined_df.join(written_counts_df, "source_url", "left").fillna(0)
