"""Pre-load checks for raw trips: pickup time validation, data quality rules, and deduplication."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.families import GREEN, YELLOW, Family
from cabcart.functions import wallclock
from cabcart.functions.numbers import non_negative_or_null
from cabcart.functions.text import quote_name
from cabcart.operators.cleaning import (
    has_plausible_duration,
    to_storage_types,
    trip_key_columns,
    with_times,
)
from cabcart.sinks.versioned import publish
from cabcart.sources.tables import read_table
from cabcart.workspace import new_scratch_path, write_and_read

log = logging.getLogger(__name__)


def with_pickup_status(raw_df: DataFrame, family: Family) -> DataFrame:
    """Add the parsed ``pickup_time`` and its ``status``: valid, missing or unreadable."""
    pickup_time = wallclock.coerce_timestamp(raw_df, family.pickup, family.time_formats)
    status = (
        F.when(F.col(family.pickup).isNull(), "missing")
        .when(F.col("pickup_time").isNull(), "unreadable")
        .otherwise("valid")
    )
    return raw_df.withColumn("pickup_time", pickup_time).withColumn("status", status)


def filter_invalid_pickups(raw_df: DataFrame, family: Family) -> DataFrame:
    """Return the rows a load would drop, with all source columns and their pickup ``status``."""
    return (
        with_pickup_status(raw_df, family)
        .filter(F.col("status") != "valid")
        .drop("pickup_time")
    )


def validate_pickups(
    raw_df: DataFrame, family: Family, quarantine_path: str
) -> DataFrame:
    """Quarantine rows with invalid pickup times and return the parse result for every row."""
    quarantined_df = publish(filter_invalid_pickups(raw_df, family), quarantine_path)
    if counts := dict(quarantined_df.groupBy("status").count().collect()):
        log.warning("pickups quarantined in %s: %s", quarantine_path, counts)
    return with_pickup_status(raw_df, family).select(
        "source_url",
        F.col(family.pickup).alias("pickup_text"),
        "status",
        "pickup_time",
        F.weekday("pickup_time").alias("weekday_index"),
        wallclock.weekday_run_id("pickup_time").alias("run_id"),
        wallclock.day_name("pickup_time").alias("day_name"),
    )


def trip_rules() -> dict[str, Column]:
    """Map each data quality rule name to a predicate that is true when a trip violates it."""
    return {
        "no_pickup": F.isnull("pickup"),
        "bad_duration": ~has_plausible_duration(),
        "bad_tip": non_negative_or_null("tip_amount").isNull(),
        "bad_distance": non_negative_or_null("trip_distance").isNull(),
        "no_key": F.isnull("vendorid")
        | F.isnull("pulocationid")
        | F.isnull("payment_type"),
    }


def validate_trips(raw_df: DataFrame, target: str) -> DataFrame:
    """Write trips to ``passed`` and ``quarantined`` partitions and return counts per source file.

    Both partitions are written in one pass without a shuffle. Each row lists its violations in
    ``broken_rules``.
    """
    rules = trip_rules()
    violations = F.array_compact(
        F.array(*[F.when(predicate, name) for name, predicate in rules.items()])
    )
    is_valid = F.size("broken_rules") == 0
    validated_df = (
        with_times(raw_df)
        .select(*map(quote_name, raw_df.columns), violations.alias("broken_rules"))
        .withColumn("verdict", F.when(is_valid, "passed").otherwise("quarantined"))
    )
    stored_df = publish(validated_df, target, partition_by="verdict")
    return stored_df.groupBy("source_url").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in rules
        ],
        F.count_if(is_valid).alias("passed"),
    )


def distinct_trips(raw_df: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the minimum ``source_url`` and adding ``copies`` and ``file_count``.

    Partial aggregation merges duplicates before the single shuffle, and the aggregation state per
    trip is bounded by the set of source file names.
    """
    return raw_df.groupBy(*trip_key_columns(raw_df)).agg(
        F.min("source_url").alias("source_url"),
        F.count("*").alias("copies"),
        F.size(F.collect_set("source_url")).cast("bigint").alias("file_count"),
    )


def pickup_time_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the green trips' pickup strings, quarantining rows without a valid timestamp."""
    raw_df = read_table(spark, data_dir, "green_trips")
    return validate_pickups(raw_df, GREEN, new_scratch_path(spark, "quarantine"))


def storage_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green trips using the four storage types and read back columns of each type."""
    trips = to_storage_types(read_table(spark, data_dir, "green_trips"))
    return write_and_read(trips, new_scratch_path(spark, "green")).select(
        "vendorid",
        GREEN.pickup,
        "store_and_fwd_flag",
        "rate_code",
        "passenger_count",
        "tip_amount",
        "ehail_fee",
    )


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine yellow trips that fail a data quality rule and count violations per file."""
    raw_df = read_table(spark, data_dir, "yellow_trips")
    return validate_trips(raw_df, new_scratch_path(spark, "screened"))


def trip_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated yellow trips and return them with occurrence and source file counts."""
    deduplicated_df = distinct_trips(read_table(spark, data_dir, "yellow_trips"))
    return write_and_read(
        deduplicated_df, new_scratch_path(spark, "distinct-trips")
    ).select(
        "vendorid",
        YELLOW.pickup,
        YELLOW.dropoff,
        "pulocationid",
        "dolocationid",
        "total_amount",
        "source_url",
        "copies",
        "file_count",
    )
