"""Replicate rows by a count column, in two steps so that callers can repartition in between.

A row with a count of one billion is first exploded into a few million small chunk rows. Once these
are repartitioned, each task expands only its own chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_COPIES = 256
_COPIES_PER_CHUNK_GROUP = CHUNK_COPIES * 65_536


def split_into_chunks(df: DataFrame, count_col: str) -> DataFrame:
    """Return one row per ``CHUNK_COPIES`` copies, with ``first_copy``. Counts must be 1 or more."""
    last_copy = F.col(count_col).cast("bigint")
    group_starts = F.sequence(F.lit(1), last_copy, F.lit(_COPIES_PER_CHUNK_GROUP))
    group_end = F.least(F.col("_bundle") + (_COPIES_PER_CHUNK_GROUP - 1), last_copy)
    chunk_starts = F.sequence("_bundle", group_end, F.lit(CHUNK_COPIES))
    chunk_groups = df.withColumn("_bundle", F.explode(group_starts))
    return chunk_groups.withColumn("first_copy", F.explode(chunk_starts)).drop(
        "_bundle"
    )


def expand_chunks(chunks: DataFrame, count_col: str) -> DataFrame:
    """Return one row per copy, numbered from 1 in ``copy_no``, preserving chunk order."""
    chunk_end = F.least(F.col("first_copy") + (CHUNK_COPIES - 1), F.col(count_col))
    copy_numbers = F.explode(F.sequence("first_copy", chunk_end))
    return chunks.withColumn("copy_no", copy_numbers).drop("first_copy", count_col)
