"""Sessionization: split each user's orders into sessions at gaps longer than a threshold.

Merging the sessions of any two sets of orders gives the sessions of their union, so late-arriving
orders can extend and merge stored sessions without reprocessing earlier orders.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.functions.nulls import all_not_null
from cabcart.functions.numbers import sum_or_zero


def order_sessions(orders: DataFrame, gap: timedelta) -> DataFrame:
    """Group orders into sessions, skipping those with a null user or timestamp."""
    point_sessions = (
        orders.filter(all_not_null("user_id", "created_at"))
        .groupBy("user_id", F.col("created_at").alias("session_start"))
        .agg(
            F.count("*").alias("order_count"), sum_or_zero("total").alias("total_sales")
        )
    )
    return merge_sessions(
        point_sessions.withColumn("session_end", F.col("session_start")), gap
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a user's sessions that overlap or are at most ``gap`` apart.

    Sessions are merged within each day first. This limits the per-user merge, which runs in a
    single task, to one row per ``gap`` interval regardless of how many orders the user has.
    """
    by_day = sessions.withColumn("day", wallclock.date_of("session_start"))
    return _merge_within(
        _merge_within(by_day, ["user_id", "day"], gap), ["user_id"], gap
    )


def _merge_within(
    sessions: DataFrame, partition_cols: list[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("session_start")
    expiry = (
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    new_start = F.when(
        expiry.isNull() | (F.col("session_start") > expiry), F.col("session_start")
    )
    return (
        sessions.withColumn("opening", new_start)
        .withColumn("session_start", F.max("opening").over(window))
        .groupBy(*partition_cols, "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
