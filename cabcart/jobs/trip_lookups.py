"""Query stored trips by weekday, by pickup time, or by zone and payment type."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.families import YELLOW
from cabcart.operators.cleaning import clean_trips
from cabcart.operators.joins import filter_by_keys, lookup_join
from cabcart.sinks.trip_table import Layout, TripTable
from cabcart.sources.tables import read_table
from cabcart.workspace import new_scratch_path

DISPUTE = 4
SUNDAY = 6

_OUTPUT_COLUMNS = [
    "vendorid",
    YELLOW.pickup,
    "pulocationid",
    "payment_type",
    "total_amount",
    "run_id",
]


def trips_from_service_zone(
    table: TripTable, zones: DataFrame, service_zone: str, payment_type: int
) -> DataFrame:
    """Return trips matching a pickup service zone and payment type, with ``zone_name`` added."""
    zone_lookup = zones.filter(F.col("service_zone") == service_zone).select(
        F.col("locationid").alias("pulocationid"), "zone_name"
    )
    trips = table.read().filter(F.col("payment_type") == payment_type)
    return lookup_join(
        filter_by_keys(trips, zone_lookup, "pulocationid"), zone_lookup, "pulocationid"
    )


def _create_trip_table(spark: SparkSession, data_dir: str, layout: Layout) -> TripTable:
    table = TripTable(spark, new_scratch_path(spark, "yellow"), YELLOW, layout)
    table.overwrite(clean_trips(read_table(spark, data_dir, "yellow_trips"), YELLOW))
    return table


def weekday_run_read(
    spark: SparkSession, data_dir: str, weekday_index: int = SUNDAY
) -> DataFrame:
    """Write the trips and read a single weekday partition without scanning the others."""
    table = _create_trip_table(spark, data_dir, Layout.BY_TIME)
    return table.read_weekday(weekday_index).select(*_OUTPUT_COLUMNS)


def pickup_time_lookup(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 8, 18),
    end: datetime = datetime(2025, 3, 9, 6),
) -> DataFrame:
    """Write trips clustered by pickup time and query a time range (one night by default)."""
    return (
        _create_trip_table(spark, data_dir, Layout.BY_TIME)
        .read_pickups(start, end)
        .select(*_OUTPUT_COLUMNS)
    )


def zone_payment_lookup(
    spark: SparkSession,
    data_dir: str,
    service_zone: str = "Airport",
    payment_type: int = DISPUTE,
) -> DataFrame:
    """Write trips clustered by payment type and zone, then query them (default: airport disputes)."""
    table = _create_trip_table(spark, data_dir, Layout.BY_ZONE)
    zones = read_table(spark, data_dir, "taxi_zones")
    matched_df = trips_from_service_zone(table, zones, service_zone, payment_type)
    return matched_df.select(*_OUTPUT_COLUMNS, "zone_name")
