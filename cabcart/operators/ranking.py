"""Top-N rows per group, including ties. Aggregate before ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcart.functions.numbers import hash_bucket
from cabcart.operators.joins import lookup_join
from cabcart.workspace import materialize

_SALT_BUCKETS = 256


def top_with_ties(
    df: DataFrame, keys: Sequence[str], order: Column, rank: str, max_rank: int = 1
) -> DataFrame:
    """Return rows whose dense ``rank`` is at most ``max_rank``, for groups of bounded size."""
    ranked = df.withColumn(
        rank, F.dense_rank().over(Window.partitionBy(*keys).orderBy(order))
    )
    return ranked.filter(F.col(rank) <= max_rank)


def top_counts_with_ties(
    df: DataFrame, keys: Sequence[str], count: str, rank: str, max_rank: int
) -> DataFrame:
    """Apply ``top_with_ties`` by descending count, for groups of any size.

    A group's top rows also rank top in any subset, so ranking salt buckets leaves few candidates.
    Even if millions of them tie, only their distinct counts are shuffled to a single task.
    """
    salted = df.withColumn("_part", hash_bucket(_SALT_BUCKETS, *df.columns))
    candidates = top_with_ties(salted, [*keys, "_part"], F.desc(count), rank, max_rank)
    candidates = materialize(candidates.select(*df.columns), "contenders")
    counts = candidates.select(*keys, count).distinct()
    join_key = F.struct(*keys, count).alias("_level")
    top_counts = top_with_ties(counts, keys, F.desc(count), rank, max_rank).select(
        join_key, rank
    )
    return lookup_join(candidates.select("*", join_key), top_counts, "_level").drop(
        "_level"
    )
