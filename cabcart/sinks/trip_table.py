"""The trip table, partitioned by weekday run and clustered for data skipping.

Parquet has no indexes, but readers can skip files, row groups and pages using min/max statistics.
Rows are therefore sorted on write to keep those ranges narrow.
"""

import logging
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from enum import Enum
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart import filesystem
from cabcart.errors import BatchRejected, CountMismatch
from cabcart.families import RUN_IDS, Family
from cabcart.functions import wallclock
from cabcart.functions.text import quote_name
from cabcart.operators.cleaning import (
    coerce_pickup,
    align_numeric_types,
    run_id_for_weekday,
    to_storage_types,
)
from cabcart.session import fork_session, run_concurrently
from cabcart.sinks import catalog
from cabcart.sinks.versioned import Batch, Markers, VersionedTable
from cabcart.sources.tables import empty_frame
from cabcart.workspace import ScratchDir

log = logging.getLogger(__name__)

# Spark can't push timestamp_ntz filters down to Parquet, so the pickup is also stored as a number.
PICKUP_MINUTE = "pickup_minute"

# Key of the marker that lists the table's quarantine pages.
QUARANTINE_MARKER = "quarantine pages"

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Limit rows per sort task: while being sorted, a row takes over ten times its on-disk size.
SORTED_ROWS = 500_000
_SALT_BUCKETS = 4

# Use smaller row groups and pages than Parquet's defaults to improve data skipping.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.row.count.limit": 4096,
}


class Layout(Enum):
    """The query pattern a table is clustered for. The other pattern skips less data."""

    BY_TIME = "time"
    BY_ZONE = "zone"


def to_storage_format(trips: DataFrame, family: Family) -> DataFrame:
    """Convert trips that have a ``run_id`` to the on-disk schema."""
    df = to_storage_types(coerce_pickup(trips, family))
    return df.withColumns(
        {
            "run_id": F.col("run_id").cast("int"),
            PICKUP_MINUTE: wallclock.epoch_minute(F.col(family.pickup)),
        }
    )


def clustered_writer(
    df: DataFrame,
    layout: Layout,
    partition_cols: Sequence[str],
    num_files: int | None = None,
) -> DataFrameWriter:
    """Return a writer that partitions by ``partition_cols`` and sorts according to ``layout``.

    ``df`` must come from ``to_storage_format``. By default, a rebalance clusters rows by hour, or
    by payment type and zone. It scans the input once and lets AQE split skewed keys into even
    tasks. Setting ``num_files`` uses range partitioning instead, which costs a sampling pass.
    """
    zone_cols = [
        F.col(name) for name in ("payment_type", "pulocationid") if name in df.columns
    ]
    if layout is Layout.BY_TIME:
        cluster_cols = [F.expr(f"{PICKUP_MINUTE} div 60")]
        sort_cols = [F.expr(f"{PICKUP_MINUTE} div 1440"), *zone_cols]
        # A typical hour spans few input splits, so this salt only spreads out skewed hours.
        salt = [F.spark_partition_id() % _SALT_BUCKETS]
    else:
        cluster_cols = zone_cols
        sort_cols = zone_cols
        salt = []

    if num_files:
        tiebreaker = F.xxhash64(*map(quote_name, df.columns), F.spark_partition_id())
        keyed = df.withColumn("_key", tiebreaker)
        clustered = keyed.repartitionByRange(
            num_files, *partition_cols, *cluster_cols, "_key"
        )
    else:
        key = F.xxhash64(*partition_cols, *cluster_cols, *salt)
        clustered = df.withColumn("_key", key).hint("rebalance", "_key")
    ordered = clustered.drop("_key").sortWithinPartitions(
        *partition_cols, *sort_cols, PICKUP_MINUTE
    )
    return ordered.write.partitionBy(*partition_cols).options(**_PARQUET_OPTIONS)


def _read_ordered_chunks(
    spark: SparkSession, folder: str, schema: StructType, num_files: int
) -> DataFrame:
    """Read numbered part files into up to ``num_files`` partitions of consecutive chunks."""
    names = [
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith("part-")
    ]
    names.sort(key=lambda name: int(name.split("-")[1]))
    # Spark would otherwise collapse a union of single-partition inputs into one partition.
    session = fork_session(spark, {"spark.sql.unionOutputPartitioning": "false"})
    chunks = [session.read.schema(schema).parquet(f"{folder}/{name}") for name in names]
    bounds = sorted({len(chunks) * i // num_files for i in range(num_files + 1)})
    groups = (
        reduce(DataFrame.union, chunks[start:end]) for start, end in pairwise(bounds)
    )
    return reduce(DataFrame.union, (group.coalesce(1) for group in groups))


class TripTable(VersionedTable):
    """Cleaned trips for one family, with lowercase column names and the four storage types.

    ``layout`` defaults to the layout of the last write, or ``Layout.BY_TIME`` for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        family: Family,
        layout: Layout | None = None,
    ):
        super().__init__(spark, path, partition_by="run_id")
        self.family = family
        self.layout = layout or Layout(self.marks.get("layout", Layout.BY_TIME))

    @property
    def catalog_name(self) -> str | None:
        """The name under which the table was last registered."""
        return self.marks.get("catalog name")

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read trips from the given runs, or from all runs by default."""
        return super().read(partitions).drop(PICKUP_MINUTE)

    def read_weekday(self, weekday_index: int) -> DataFrame:
        """Read trips for one weekday (Monday=0, Sunday=6), scanning only its partition."""
        return self.read([run_id_for_weekday(weekday_index)])

    def read_pickups(self, start: datetime, end: datetime) -> DataFrame:
        """Read trips picked up in ``[start, end)``, using partition pruning and data skipping."""
        num_days = ((end - timedelta.resolution).date() - start.date()).days + 1
        run_ids = [
            (start + timedelta(days=day)).isoweekday()
            for day in range(min(num_days, 7))
        ]
        lower = wallclock.timestamp_literal(start)
        upper = wallclock.timestamp_literal(end)
        pushdown_filter = F.col(PICKUP_MINUTE).between(
            *map(wallclock.epoch_minute, (lower, upper))
        )
        pickup = F.col(self.family.pickup)
        trips = (
            super()
            .read(run_ids)
            .filter(pushdown_filter & (pickup >= lower) & (pickup < upper))
        )
        return trips.drop(PICKUP_MINUTE)

    def stage(self, df: DataFrame, num_files: int | None = None) -> Batch:
        """Write cleaned trips without committing them, optionally as ``num_files`` files."""
        df = self._fitted(df)
        writer = clustered_writer(df, self.layout, ["run_id"], num_files)
        return self.stage_with(df.schema, writer.parquet)

    def commit(
        self,
        batch: Batch,
        replacing: Batch | Iterable[int] | None = (),
        marks: Markers | None = None,
    ) -> None:
        """Commit a batch, or reject it if any ``run_id`` is outside 1 to 7.

        A full overwrite (``replacing=None``) also replaces the quarantined rows.
        """
        if batch.only(RUN_IDS) != batch:
            raise BatchRejected("the batch has rows whose run_id is not from 1 to 7")
        cleared = {QUARANTINE_MARKER: []} if replacing is None else {}
        super().commit(
            batch, replacing, {**cleared, **(marks or {}), "layout": self.layout.value}
        )
        if name := self.catalog_name:
            if self.spark.catalog.tableExists(name):
                catalog.register_table_view(self, name, hidden=[PICKUP_MINUTE])
            else:
                log.warning(
                    "%s is not in this session's catalog; register it again there", name
                )

    def register(self, name: str) -> None:
        """Register the committed trips as a catalog view that is refreshed on every commit."""
        catalog.register_table_view(self, name, hidden=[PICKUP_MINUTE])
        super().commit(Batch(self.content.schema), marks={"catalog name": name})

    def append(self, df: DataFrame, marks: Markers | None = None) -> None:
        """Append a batch atomically, matching columns by name regardless of case or order."""
        self._require_runs(df, RUN_IDS)
        batch = self.stage(df)
        if batch.folders or marks or not self.exists:
            self.commit(batch, marks=marks)

    def replace_run(self, run_id: int, df: DataFrame) -> None:
        """Atomically overwrite one run's partition with ``df``, leaving the others unchanged."""
        if run_id not in RUN_IDS:
            raise BatchRejected(f"run_id must be from 1 to 7, not {run_id!r}")
        self._require_runs(df, [run_id])
        self.commit(self.stage(df), replacing=[run_id])

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        run_ids: Iterable[int] = RUN_IDS,
        max_sort_rows: int = SORTED_ROWS,
    ) -> None:
        """Compact runs into files of about ``target_bytes``, restoring clustering after appends.

        Each task sorts at most about ``max_sort_rows`` rows, regardless of file size.
        """
        stats = self.file_stats().filter(F.col("run_id").isin(*run_ids)).collect()
        file_counts = {run.run_id: math.ceil(run.bytes / target_bytes) for run in stats}
        staged = run_concurrently(
            self.spark,
            lambda run_id: self._stage_run(run_id, file_counts[run_id], max_sort_rows),
            file_counts,
        )
        batch = Batch(self.content.schema, sum((run.folders for run in staged), ()))
        rows_before = self.read(file_counts).count()
        rows_after = self.read_batch(batch).count()
        if rows_before != rows_after:
            raise CountMismatch(
                f"compaction read {rows_before} rows but wrote {rows_after}"
            )
        self.commit(batch, replacing=file_counts)

    def file_stats(self) -> DataFrame:
        """Return the count of data ``files`` and total ``bytes`` per ``run_id``. Opens no files."""
        if not self.content.folders:
            return empty_frame(
                self.spark, StructType.fromDDL("run_id int, files long, bytes long")
            )
        reader = self.spark.read.format("binaryFile").option("basePath", self._data)
        return (
            reader.load(self._paths(self.content))
            .groupBy("run_id")
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def origins(self) -> DataFrame:
        """Return the number of ``rows`` per table ``folder`` and ``source_url``."""
        if not self.content.folders:
            schema = StructType.fromDDL("folder string, source_url string, rows long")
            return empty_frame(self.spark, schema)
        folder = F.regexp_extract("file_path", "/(_batch=[^/]+/[^/]+)/[^/]+$", 1)
        return (
            self.read_batch(self.content)
            .groupBy("_metadata.file_path", "source_url")
            .count()
            .groupBy(folder.alias("folder"), "source_url")
            .agg(F.sum("count").alias("rows"))
        )

    def _stage_run(self, run_id: int, num_files: int, max_sort_rows: int) -> Batch:
        """Stage a run as ``num_files`` files, concatenating sorted chunks to build large ones."""
        df = self.read([run_id])
        chunks_per_file = math.ceil(df.count() / num_files / max_sort_rows)
        if chunks_per_file <= 1:
            return self.stage(df, num_files)
        df, run_dir = self._fitted(df), f"run_id={run_id}"
        with ScratchDir(self.spark, "sorted-trips") as scratch:
            chunk_writer = clustered_writer(
                df, self.layout, ["run_id"], num_files * chunks_per_file
            )
            chunk_writer.parquet(scratch.folder)
            schema = df.drop("run_id").schema
            merged = _read_ordered_chunks(
                self.spark, f"{scratch.folder}/{run_dir}", schema, num_files
            )
            writer = merged.write.options(**_PARQUET_OPTIONS)
            return self.stage_with(
                df.schema, lambda folder: writer.parquet(f"{folder}/{run_dir}")
            )

    def _fitted(self, df: DataFrame) -> DataFrame:
        return align_numeric_types(
            to_storage_format(df, self.family), self.content.schema
        )

    def _require_runs(self, df: DataFrame, allowed: Iterable[int]) -> None:
        """Validate that every ``run_id`` is in ``allowed`` and matches the pickup weekday.

        Queries prune partitions by weekday, so they would miss a row in the wrong run.
        """
        df = coerce_pickup(df, self.family)
        if "run_id" not in df.columns:
            raise BatchRejected("the batch has no run_id column")
        run_id = F.col("run_id")
        is_valid = run_id.isin(*allowed) & (
            run_id == wallclock.weekday_run_id(self.family.pickup)
        )
        invalid_stats = (
            df.filter(~is_valid.eqNullSafe(True))
            .agg(F.count("*"), F.min(run_id))
            .first()
        )
        if invalid_stats[0]:
            raise BatchRejected(
                f"run_id must be the pickup's weekday and one of {list(allowed)}; "
                f"{invalid_stats[0]} rows have another, such as {invalid_stats[1]}"
            )
