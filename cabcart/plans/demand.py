"""Trip demand reports: hour-of-week counts, daily trends and peak concurrency."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcart.families import detect_family
from cabcart.functions import wallclock
from cabcart.operators.cleaning import filter_dated_trips, has_plausible_duration
from cabcart.operators.ranking import top_with_ties
from cabcart.operators.running import running_totals
from cabcart.plans.trip_marts import hourly_counts
from cabcart.sources.tables import read_table, read_tables


def build_hour_of_week_grid(trip_dfs: Sequence[DataFrame]) -> DataFrame:
    """Count trips per family for all 168 hours of the week, with each hour's share of its day."""
    day_window = Window.partitionBy("taxi_type", "day_of_week")
    return (
        reduce(DataFrame.unionByName, map(_zero_filled_hourly_counts, trip_dfs))
        .groupBy("taxi_type", "day_of_week", "pickup_hour")
        .agg(F.sum("trip_count").alias("trip_count"))
        .withColumn(
            "share_of_day",
            F.try_divide("trip_count", F.sum("trip_count").over(day_window)),
        )
    )


def _zero_filled_hourly_counts(trips: DataFrame) -> DataFrame:
    zeros = trips.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.col("id") / 24).cast("int"), (F.col("id") % 24).cast("int"), F.lit(0)
    )
    return (
        hourly_counts(trips)
        .union(zeros)
        .withColumn("taxi_type", F.lit(detect_family(trips).name))
    )


def peak_hours_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the peak hours per zone and weekday, with their share of that day's trips."""
    keys = ["pulocationid", "day_of_week"]
    share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy(*keys))
    counts = hourly_counts(trips, "pulocationid").withColumn("share_of_day", share)
    return (
        top_with_ties(counts, keys, F.desc("trip_count"), rank="rank")
        .join(
            zones.withColumnRenamed("locationid", "pulocationid"),
            "pulocationid",
            "left",
        )
        .select(*keys, "pickup_hour", "zone_name", "trip_count", "share_of_day")
    )


def vendor_trend(trips: DataFrame) -> DataFrame:
    """Count daily trips per vendor, with a 7-day moving average, 7-day lag and running total.

    The window frames span calendar days rather than rows, so a day without trips counts as 0.
    """
    by_day = filter_dated_trips(trips).groupBy(
        "vendorid", wallclock.date_of("pickup").alias("pickup_date")
    )
    date_window = Window.partitionBy("vendorid").orderBy(F.unix_date("pickup_date"))
    total = F.sum("trip_count")
    return by_day.agg(F.count("*").alias("trip_count")).withColumns(
        {
            "mean_7d": total.over(date_window.rangeBetween(-6, 0)) / 7,
            "week_before_count": F.coalesce(
                total.over(date_window.rangeBetween(-7, -7)), F.lit(0)
            ),
            "running_count": total.over(date_window),
        }
    )


def concurrency_peaks(trips: DataFrame) -> DataFrame:
    """Find each vendor's daily peak concurrency, measured at pickups, and when it first occurred.

    A sweep line (+1 per pickup, -1 per dropoff) avoids an interval-overlap self-join. Hourly
    blocks run in parallel, each offset by the number of trips in progress when the hour starts.
    """
    events = F.stack(F.lit(2), "pickup", F.lit(True), "dropoff", F.lit(False))
    event_counts = (
        filter_dated_trips(trips)
        .filter(has_plausible_duration())
        .select("vendorid", events.alias("instant", "starts"))
        .groupBy("vendorid", "instant")
        .agg(
            F.count_if("starts").alias("pickups"),
            F.count_if(~F.col("starts")).alias("dropoffs"),
        )
    )
    concurrency = running_totals(
        event_counts,
        ["vendorid"],
        block=F.floor(wallclock.epoch_minute(F.col("instant")) / 60),
        order=["instant"],
        sums={"under_way": F.col("pickups") - F.col("dropoffs")},
    )
    keys = ["vendorid", "pickup_date"]
    concurrency_levels = (
        concurrency.filter(F.col("pickups") > 0)
        .withColumn("pickup_date", wallclock.date_of("instant"))
        .groupBy(*keys, "under_way")
        .agg(F.min("instant").alias("first_at"))
    )
    return concurrency_levels.groupBy(*keys).agg(
        F.max("under_way").alias("peak_trips"),
        F.max_by("first_at", "under_way").alias("peak_at"),
    )


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yellow and green taxi demand for every hour of the week."""
    return build_hour_of_week_grid(
        read_tables(spark, data_dir, "yellow_trips", "green_trips")
    )


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's peak hours by weekday."""
    return peak_hours_by_zone(
        *read_tables(spark, data_dir, "yellow_trips", "taxi_zones")
    )


def daily_vendor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trend in each vendor's daily trip count."""
    return vendor_trend(read_table(spark, data_dir, "yellow_trips"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent trips per vendor and day."""
    return concurrency_peaks(read_table(spark, data_dir, "yellow_trips"))
