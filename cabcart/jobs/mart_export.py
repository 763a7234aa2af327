"""Export the three trip marts as CSV, either standalone or after a load."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart.errors import NoInputFound
from cabcart.families import GREEN, Family
from cabcart.functions.numbers import non_negative_or_null
from cabcart.jobs.trip_ingest import ingest_month
from cabcart.operators.cleaning import Clock, filter_dated_trips
from cabcart.plans import trip_marts
from cabcart.session import run_concurrently
from cabcart.sinks.csv_export import export_csv
from cabcart.sinks.trip_table import TripTable
from cabcart.sources.deliveries import Delivery, open_delivery
from cabcart.sources.tables import empty_frame, read_table, table_path
from cabcart.workspace import ScratchDir, new_scratch_path

log = logging.getLogger(__name__)

_COMBINED_MARTS_SCHEMA = (
    "mart string, vendorid bigint, payment_type bigint, day_of_week int, pickup_hour int, n bigint,"
    " sum_of_tips double, max double, min double"
)


def export_marts(
    trips: DataFrame, output_dir: str, time_formats: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Overwrite each mart's CSV export in ``output_dir/<name>`` and return the exported data.

    All three marts are derived from a small aggregate built in a single scan of the trips. Existing
    exports are not modified until that scan succeeds. Trips with non-ISO pickup strings are
    included if the string matches one of ``time_formats``.
    """
    spark = trips.sparkSession
    summary = (
        filter_dated_trips(trips, time_formats)
        .groupBy("vendorid", "payment_type", *trip_marts.hour_of_week())
        .agg(
            F.count("*").alias("trips"),
            *trip_marts.tip_measures(non_negative_or_null("tip_amount")),
        )
    )
    with ScratchDir(spark, "marts") as scratch:
        marts = _build_marts(scratch.save(summary))
        exports = run_concurrently(
            spark,
            lambda name: export_csv(marts[name], f"{output_dir}/{name}", replace=True),
            marts,
        )
    return dict(zip(marts, exports, strict=True))


def ingest_and_export(
    pages: DataFrame,
    delivery: Delivery,
    family: Family,
    month: str,
    target: str,
    output_dir: str,
    clock: Clock = datetime.now,
) -> dict[str, DataFrame]:
    """Overwrite the ``target`` table with one month of trips and export its marts to ``output_dir``.

    Idempotent. The table and exports are left unchanged if the load fails, or if it raises
    ``NoInputFound`` because no file for the month is both listed and available.
    """
    ingest_month(pages, delivery, family, month, target, clock, replace=True)
    return export_marts(
        TripTable(pages.sparkSession, target, family).read(), output_dir
    )


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all marts, with each row's source mart in ``mart`` and its count in ``n``."""
    count_renames = {"tip_count": "n", "total_trips": "n", "trip_count": "n"}
    labeled_marts = (
        mart.withColumnsRenamed(count_renames).withColumn("mart", F.lit(name))
        for name, mart in marts.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_marts
    )
    return combined_df.select(*StructType.fromDDL(_COMBINED_MARTS_SCHEMA).names)


def _build_marts(summary: DataFrame) -> dict[str, DataFrame]:
    tip_stats = trip_marts.combine_tip_stats(
        summary.filter(F.col("tip_count") > 0), "vendorid"
    )
    payment_counts = summary.groupBy("vendorid", "payment_type").agg(
        F.sum("trips").alias("total_trips")
    )
    hourly_counts = summary.groupBy("day_of_week", "pickup_hour").agg(
        F.sum("trips").alias("trip_count")
    )
    return {
        "vendor_tip_stats": tip_stats.orderBy(F.desc("sum_of_tips")),
        "vendor_top_payment_type": trip_marts.leading_payment_types(payment_counts),
        "weekday_quietest_hour": trip_marts.extreme_hours(hourly_counts, busiest=False),
    }


def trip_mart_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yellow trip marts and return the exported data."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return union_marts(export_marts(trips, new_scratch_path(spark, "exports")))


def green_trips_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed green trip files for January 2025, then export and return their marts."""
    pages = read_table(spark, data_dir, "listing_pages")
    delivery = open_delivery(spark, table_path(data_dir, "green_trips"))
    target = new_scratch_path(spark, "green_2025_01")
    output_dir = new_scratch_path(spark, "exports")
    try:
        return union_marts(
            ingest_and_export(pages, delivery, GREEN, "2025-01", target, output_dir)
        )
    except NoInputFound as exc:
        log.warning("nothing was exported: %s", exc)
        return empty_frame(spark, StructType.fromDDL(_COMBINED_MARTS_SCHEMA))
