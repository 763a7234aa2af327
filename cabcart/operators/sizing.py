"""Broadcast and partitioning decisions based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame

from cabcart.session import shuffle_partitions

_BYTES_PER_HEAVY_TASK = 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for scans, an overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def num_heavy_tasks(df: DataFrame) -> int:
    """Return the task count for work that is compute-intensive or multiplies rows.

    Adaptive query execution only considers bytes, so it would run a small input on a single core.
    """
    spark = df.sparkSession
    by_size = min(
        estimate_size_bytes(df) // _BYTES_PER_HEAVY_TASK, shuffle_partitions(spark)
    )
    return max(by_size, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame into ``num_heavy_tasks(df)`` partitions."""
    return df.repartition(num_heavy_tasks(df), *keys)
