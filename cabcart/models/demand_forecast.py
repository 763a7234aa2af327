"""Forecast one week of hourly pickups per zone from the preceding weeks.

Most zones have too few trips in a given hour of the week for a simple mean to be reliable. The
baseline is therefore the citywide weekly seasonality scaled to the zone's volume. Zone-level
adjustments, shrunk towards that baseline when counts are low, are applied first per hour of day
(weekdays and weekends separately), then per hour of the week.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.operators.cleaning import filter_dated_trips
from cabcart.sources.tables import read_tables

WEEK = timedelta(weeks=1)
_HOURS_PER_WEEK = 168

# Prior strengths: the trip count at which a zone's own data and the coarser estimate weigh equally.
_DAILY_SEASONALITY_PRIOR = 15
_WEEKLY_SEASONALITY_PRIOR = 200

_SPIKE_FACTOR = 4


def forecast_week(
    trips: DataFrame, zones: DataFrame, history_start: datetime, week_start: datetime
) -> DataFrame:
    """Return a ``forecast`` per ``locationid`` and ``hour_start`` for the week from ``week_start``.

    Both timestamps must be on the hour. Only pickups in ``[history_start, week_start)`` are used.
    """
    start = wallclock.timestamp_literal(week_start)
    hour_of_week = F.pmod(
        F.floor(wallclock.seconds_between(start, F.col("hour_start")) / 3600),
        _HOURS_PER_WEEK,
    )
    history_hours = (week_start - history_start) // timedelta(hours=1)
    num_weeks = F.floor((F.col("slot") + history_hours) / _HOURS_PER_WEEK)
    history = (
        count_hourly_pickups(trips, history_start, week_start)
        .withColumn("slot", hour_of_week)
        .groupBy("locationid", "slot")
        .agg(_sum_with_capped_max("trips", num_weeks).alias("seen"))
    )
    city_totals = history.groupBy("slot").agg(F.sum("seen").alias("city"))
    grid = (
        zones.select(
            "locationid",
            F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))).alias("slot"),
        )
        .join(city_totals, "slot", "left")
        .join(history, ["locationid", "slot"], "left")
        .fillna(0, ["seen", "city"])
        .withColumn("hour_start", start + wallclock.hours(F.col("slot")))
    )

    zone_window = Window.partitionBy("locationid")
    hour_window = Window.partitionBy(
        "locationid", F.weekday("hour_start") >= 5, F.hour("hour_start")
    )
    baseline = F.sum("seen").over(zone_window) * F.try_divide(
        "city", F.sum("city").over(zone_window)
    )
    daily_factor = _posterior_ratio(
        F.sum("seen").over(hour_window),
        F.sum("expected").over(hour_window),
        _DAILY_SEASONALITY_PRIOR,
    )
    weekly_factor = _posterior_ratio(
        F.col("seen"), F.col("expected"), _WEEKLY_SEASONALITY_PRIOR
    )
    return (
        grid.withColumn("expected", baseline)
        .withColumn("expected", F.col("expected") * daily_factor)
        .withColumn(
            "forecast", F.try_divide(F.col("expected") * weekly_factor, num_weeks)
        )
        .fillna(0, "forecast")
        .select("locationid", "hour_start", "forecast")
    )


def count_hourly_pickups(trips: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count ``trips`` per ``locationid`` and ``hour_start`` for pickups in ``[start, end)``."""
    pickup = F.col("pickup")
    return (
        filter_dated_trips(trips)
        .filter(
            (pickup >= wallclock.timestamp_literal(start))
            & (pickup < wallclock.timestamp_literal(end))
        )
        .groupBy("pulocationid", wallclock.hour_start("pickup"))
        .count()
        .toDF("locationid", "hour_start", "trips")
    )


def _sum_with_capped_max(count: str, num_weeks: Column) -> Column:
    """Sum counts across weeks, capping the largest relative to the mean of the others.

    One-off spikes, such as a concert or a file delivered many times, do not predict next week.
    """
    sum_without_max = F.sum(count) - F.max(count)
    cap = _SPIKE_FACTOR * (F.try_divide(sum_without_max, num_weeks - 1) + 1)
    return sum_without_max + F.least(F.max(count), cap)


def _posterior_ratio(observed: Column, expected: Column, prior: int) -> Column:
    """Return the posterior mean of the observed-to-expected ratio under a gamma-Poisson model."""
    return (observed + prior) / (expected + prior)


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: datetime = datetime(2025, 1, 1),
    week_start: datetime = datetime(2025, 3, 25),
) -> DataFrame:
    """Return a one-week forecast for every zone alongside the actual trip counts."""
    trips, zones = read_tables(spark, data_dir, "yellow_trips", "taxi_zones")
    join_keys = ["locationid", "hour_start"]
    return (
        forecast_week(trips, zones, history_start, week_start)
        .join(
            count_hourly_pickups(trips, week_start, week_start + WEEK),
            join_keys,
            "left",
        )
        .select(
            *join_keys, F.coalesce("trips", F.lit(0)).alias("actual_trips"), "forecast"
        )
    )
