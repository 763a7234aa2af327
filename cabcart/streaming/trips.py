"""Streaming jobs for trip files. Each takes a streaming DataFrame and returns the started query."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcart.families import Family
from cabcart.functions import wallclock
from cabcart.functions.numbers import non_negative_or_null, sum_or_zero
from cabcart.functions.text import quote_name
from cabcart.jobs.trip_screening import filter_invalid_pickups
from cabcart.operators.cleaning import (
    Clock,
    clean_trips,
    filter_dated_trips,
    trip_key_columns,
)
from cabcart.operators.joins import filter_by_keys
from cabcart.plans.trip_marts import (
    leading_payment_types,
    payment_type_counts,
    tip_stats,
)
from cabcart.sinks.trip_table import TripTable
from cabcart.sinks.versioned import VersionedTable
from cabcart.streaming.batches import (
    MicroBatch,
    StreamConfig,
    for_each_batch,
    merge_batches,
    publish_aggregate,
)
from cabcart.workspace import ScratchDir


def ingest(
    raw: DataFrame,
    family: Family,
    target: str,
    quarantine_path: str,
    schedule: StreamConfig,
    clock: Clock = datetime.now,
) -> StreamingQuery:
    """Append cleaned trips to a trip table and quarantine those with an invalid pickup time."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = TripTable(batch_df.sparkSession, target, family)
        if batch.is_due(table):
            table.commit(
                table.stage(clean_trips(batch_df, family, clock)), marks=batch.marks
            )
        quarantine_table = VersionedTable(batch_df.sparkSession, quarantine_path)
        if batch.is_due(quarantine_table):
            quarantine_table.append(
                filter_invalid_pickups(batch_df, family), batch.marks
            )

    return for_each_batch(raw, process_batch, schedule)


def track_tip_stats(
    trips: DataFrame, target: str, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain a table of tip statistics per vendor."""
    return publish_aggregate(
        tip_stats(trips, "vendorid"), lambda stats: stats, target, schedule
    )


def track_top_payment_types(
    trips: DataFrame, target: str, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain a table of top payment types per vendor, removing those that no longer qualify."""
    return publish_aggregate(
        payment_type_counts(trips), leading_payment_types, target, schedule
    )


def track_zone_hours(
    trips: DataFrame, target: str, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain hourly trip counts and tip totals per zone, partitioned by ``month``.

    Late-arriving trips update the aggregate for their pickup hour.
    """
    trip_metrics = filter_dated_trips(trips).select(
        "pulocationid",
        wallclock.hour_start("pickup").alias("hour_start"),
        F.lit(1).alias("trip_count"),
        non_negative_or_null("tip_amount").alias("sum_of_tips"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("pulocationid", "hour_start").agg(
            F.sum("trip_count").alias("trip_count"),
            sum_or_zero("sum_of_tips").alias("sum_of_tips"),
            wallclock.month_label("hour_start").alias("month"),
        )

    return merge_batches(
        trip_metrics, aggregate, aggregate, target, schedule, partition_by="month"
    )


def deduplicate(raw: DataFrame, target: str, schedule: StreamConfig) -> StreamingQuery:
    """Deduplicate dated trips and append them to a table partitioned by pickup ``month``.

    The target table serves as state, so duplicates are dropped however late they arrive. Only
    candidates matched on ``fingerprint`` are read in full and compared on every column.
    """
    key_columns = trip_key_columns(raw)
    trips = filter_dated_trips(raw).select(
        *key_columns,
        F.xxhash64(*key_columns).alias("fingerprint"),
        wallclock.date_of("pickup").alias("pickup_date"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = VersionedTable(
            batch_df.sparkSession, target, "month", sort_by=["pickup_date"]
        )
        if not batch.is_due(table):
            return
        with ScratchDir(batch_df.sparkSession, "batch") as scratch:
            combined = batch_df.withColumn("is_stored", F.lit(False))
            if table.exists:
                candidates = _find_duplicate_candidates(table, batch_df, scratch)
                combined = combined.unionByName(
                    candidates.withColumn("is_stored", F.lit(True))
                )
            new_trips = (
                combined.groupBy(*map(quote_name, batch_df.columns))
                .agg(F.bool_or("is_stored").alias("is_stored"))
                .filter(~F.col("is_stored"))
            )
            table.append(_with_month(new_trips.drop("is_stored")), batch.marks)

    return for_each_batch(trips, process_batch, schedule)


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month", wallclock.month_label("pickup_date"))


def _find_duplicate_candidates(
    table: VersionedTable, batch_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return existing trips whose fingerprint is in the batch, scanning only its pickup dates."""
    batch_keys = scratch.save(batch_df.select("pickup_date", "fingerprint"))
    batch_dates = batch_keys.select("pickup_date").distinct()
    existing = table.read(table.partitions_of(_with_month(batch_dates))).drop("month")
    existing_keys = filter_by_keys(existing, batch_dates, "pickup_date").select(
        *batch_keys.columns
    )
    matched_keys = scratch.save(existing_keys.intersect(batch_keys.distinct()))
    pruned = filter_by_keys(
        existing, matched_keys.select("pickup_date").distinct(), "pickup_date"
    )
    return pruned.join(matched_keys, batch_keys.columns, "semi")
