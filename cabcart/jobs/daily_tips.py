"""A data mart of tips per day and vendor, updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession

from cabcart.functions import wallclock
from cabcart.plans.trip_marts import combine_tip_stats, tip_stats
from cabcart.sinks.versioned import VersionedTable
from cabcart.workspace import ScratchDir


def merge_delivery(trips_df: DataFrame, delivery_name: str, mart_path: str) -> bool:
    """Idempotently merge a named delivery into the mart. Return False if it was already merged.

    Only the month partitions with pickups in this delivery are rewritten, no matter how late the
    data arrives. Earlier deliveries are never reprocessed.
    """
    spark = trips_df.sparkSession
    mart = VersionedTable(spark, mart_path, partition_by="month")
    marker = f"delivery {delivery_name}"
    if marker in mart.marks:
        return False
    daily_df = tip_stats(
        trips_df, wallclock.date_of("pickup").alias("pickup_date"), "vendorid"
    )
    with ScratchDir(spark, "daily-tips") as scratch:
        mart.merge(
            scratch.save(
                daily_df.withColumn("month", wallclock.month_label("pickup_date"))
            ),
            lambda partials_df: combine_tip_stats(
                partials_df, "month", "pickup_date", "vendorid"
            ),
            marks={marker: True},
        )
    return True


def read_daily_tips(spark: SparkSession, mart_path: str) -> DataFrame:
    """Read the mart's tip count, sum, max and min per ``pickup_date`` and ``vendorid``."""
    return VersionedTable(spark, mart_path).read().drop("month")
