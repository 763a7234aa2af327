"""The three trip marts: tips per vendor, top payment types, and hours by weekday.

Trips are heavily skewed toward one vendor, so every mart aggregates before ranking.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.functions.numbers import is_non_negative
from cabcart.operators.cleaning import filter_dated_trips
from cabcart.operators.ranking import top_with_ties
from cabcart.sources.tables import read_table


def filter_valid_tips(trips: DataFrame) -> DataFrame:
    """Keep dated trips with a tip of zero or more, excluding refunds and NaN."""
    return filter_dated_trips(trips).filter(is_non_negative("tip_amount"))


def tip_measures(tip: Column) -> list[Column]:
    """Return aggregate expressions for the count, sum, max and min of non-null tips."""
    return [
        F.count(tip).alias("tip_count"),
        F.sum(tip).alias("sum_of_tips"),
        F.max(tip).alias("max"),
        F.min(tip).alias("min"),
    ]


def tip_stats(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``tip_measures`` per group for a batch or streaming DataFrame."""
    return (
        filter_valid_tips(trips).groupBy(*keys).agg(*tip_measures(F.col("tip_amount")))
    )


def combine_tip_stats(partial_stats: DataFrame, *keys: str) -> DataFrame:
    """Merge partial ``tip_measures`` aggregates into one row per group."""
    return partial_stats.groupBy(*keys).agg(
        F.sum("tip_count").alias("tip_count"),
        F.sum("sum_of_tips").alias("sum_of_tips"),
        F.max("max").alias("max"),
        F.min("min").alias("min"),
    )


def payment_type_counts(trips: DataFrame) -> DataFrame:
    """Count trips per vendor and payment type for a batch or streaming DataFrame."""
    groups = filter_dated_trips(trips).groupBy("vendorid", "payment_type")
    return groups.agg(F.count("*").alias("total_trips"))


def leading_payment_types(counts: DataFrame) -> DataFrame:
    """Return each vendor's most used payment types from ``payment_type_counts``, including ties."""
    return top_with_ties(counts, ["vendorid"], F.desc("total_trips"), rank="rn")


def hour_of_week() -> list[Column]:
    """Return the pickup's ``day_of_week`` (Sunday = 0) and ``pickup_hour`` columns."""
    return [
        wallclock.day_of_week("pickup").alias("day_of_week"),
        F.hour("pickup").alias("pickup_hour"),
    ]


def hourly_counts(trips: DataFrame, *keys: str) -> DataFrame:
    """Count trips per hour of the week, optionally also grouped by ``keys``."""
    return (
        filter_dated_trips(trips)
        .groupBy(*keys, *hour_of_week())
        .agg(F.count("*").alias("trip_count"))
    )


def extreme_hours(counts: DataFrame, busiest: bool) -> DataFrame:
    """Return each weekday's busiest or quietest hours from ``hourly_counts``, including ties."""
    sort_order = F.desc("trip_count") if busiest else F.asc("trip_count")
    return top_with_ties(counts, ["day_of_week"], sort_order, rank="rank_per_count")


def vendor_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tip statistics per vendor, sorted by total tips in descending order."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return tip_stats(trips, "vendorid").orderBy(F.desc("sum_of_tips"))


def vendor_top_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most used payment types per vendor."""
    return leading_payment_types(
        payment_type_counts(read_table(spark, data_dir, "yellow_trips"))
    )


def weekday_quietest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weekday's hours with the fewest pickups, ignoring hours with none."""
    return extreme_hours(
        hourly_counts(read_table(spark, data_dir, "yellow_trips")), busiest=False
    )


def weekday_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weekday's hours with the most pickups."""
    return extreme_hours(
        hourly_counts(read_table(spark, data_dir, "yellow_trips")), busiest=True
    )
