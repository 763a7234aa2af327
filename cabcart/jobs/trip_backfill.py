"""Backfill multiple months of both taxi families and reconcile row counts with the source."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart import filesystem
from cabcart.errors import CountMismatch
from cabcart.families import FAMILIES, RUN_IDS, Family
from cabcart.functions.text import file_month
from cabcart.operators.cleaning import Clock, assign_runs, clean_trips
from cabcart.session import run_concurrently
from cabcart.sinks.trip_table import (
    Layout,
    TripTable,
    clustered_writer,
    to_storage_format,
)
from cabcart.sinks.versioned import publish
from cabcart.sources.tables import empty_frame, read_table
from cabcart.workspace import ScratchDir, new_scratch_path


def load_by_month(
    raw_df: DataFrame,
    family: Family,
    base_dir: str,
    clock: Clock = datetime.now,
    month_of: Callable[[str], Column] = file_month,
) -> dict[str, TripTable]:
    """Append trips to monthly tables such as ``yellow_2025_01``, routed by source file name.

    All months are written in a single pass, then each month's files are staged in its table.
    Nothing is committed unless the schema is compatible with every table. Returns the tables that
    received rows, keyed by month.
    """
    spark = raw_df.sparkSession
    trips = to_storage_format(clean_trips(raw_df, family, clock), family)
    with_month = trips.withColumn("_month", month_of("source_url"))
    tables, batches = {}, {}
    with ScratchDir(spark, "incoming", parent=base_dir) as staging:
        clustered_writer(with_month, Layout.BY_TIME, ["_month", "run_id"]).parquet(
            staging.folder
        )
        for name in filesystem.list_names(spark, staging.folder):
            if month := name.partition("_month=")[2]:
                path = f"{base_dir}/{family.name}_{month.replace('-', '_')}"
                table = TripTable(spark, path, family)
                move_files = partial(filesystem.move, spark, f"{staging.folder}/{name}")
                tables[month], batches[month] = table, table.stage_with(
                    trips.schema, move_files
                )
    for month, table in tables.items():
        table.commit(batches[month])
    return tables


def audit_loads(loads: Sequence[tuple[DataFrame, TripTable]], target: str) -> DataFrame:
    """Reconcile source and table row counts per run, and write the audit to ``target``.

    Rows without a valid pickup time have a null ``run_id`` and must not have been loaded. A
    mismatch raises ``CountMismatch`` only after the audit is written, so it can be investigated.
    """
    counts = reduce(
        DataFrame.union, (_run_counts(raw_df, table) for raw_df, table in loads)
    )
    audit_df = publish(counts, target)
    expected = F.when(F.col("run_id").isNull(), 0).otherwise(F.col("rows_read"))
    if mismatches := audit_df.filter(F.col("rows_loaded") != expected).collect():
        raise CountMismatch(
            f"the stored tables differ from their sources: {mismatches}"
        )
    return audit_df


def _run_counts(raw_df: DataFrame, table: TripTable) -> DataFrame:
    all_runs = raw_df.sparkSession.range(1).select(
        F.explode(F.lit([*RUN_IDS, None])), F.lit("none")
    )
    return (
        assign_runs(raw_df, table.family)
        .select("run_id", F.lit("read").alias("side"))
        .union(table.read().select("run_id", F.lit("loaded")))
        .union(all_runs)
        .groupBy(F.lit(table.family.name).alias("taxi_type"), "run_id")
        .agg(
            F.count_if(F.col("side") == "read").alias("rows_read"),
            F.count_if(F.col("side") == "loaded").alias("rows_loaded"),
        )
    )


def routed_family_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all files into one table per family and month, and summarize each stored run."""
    base_dir = new_scratch_path(spark, "trips")

    def load_family(family: Family) -> dict[str, TripTable]:
        return load_by_month(
            read_table(spark, data_dir, f"{family.name}_trips"), family, base_dir
        )

    schema = "taxi_type string, file_month string, run_id int, pickup timestamp_ntz"
    pickups = empty_frame(spark, StructType.fromDDL(schema))
    for tables in run_concurrently(spark, load_family, FAMILIES.values()):
        for month, table in tables.items():
            family = table.family
            stored_df = table.read().select(
                F.lit(family.name), F.lit(month), "run_id", family.pickup
            )
            pickups = pickups.union(stored_df)
    return pickups.groupBy("taxi_type", "file_month", "run_id").agg(
        F.count("*").alias("trip_count"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both families and reconcile source row counts with stored row counts."""
    base_dir = new_scratch_path(spark, "trips")

    def load_family(family: Family) -> tuple[DataFrame, TripTable]:
        raw_df = read_table(spark, data_dir, f"{family.name}_trips")
        table = TripTable(spark, f"{base_dir}/{family.name}", family)
        table.overwrite(clean_trips(raw_df, family))
        return raw_df, table

    return audit_loads(
        run_concurrently(spark, load_family, FAMILIES.values()), f"{base_dir}/audit"
    )
