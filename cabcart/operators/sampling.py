"""Exact-size stratified random sampling for strata of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcart.operators.joins import build_key_filter, lookup_join
from cabcart.workspace import materialize

# Number of histogram buckets below the sampling fraction. Keys above twice that fraction share one
# overflow bucket, which can only be the cutoff for strata of up to a few thousand rows.
_NUM_BUCKETS = 1024


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int, identity: str
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of size ``n`` and add a ``weight`` column.

    Each row gets a random key hashed from the seed and ``identity``, a column that is unique even
    across duplicate rows. The rows with the smallest keys are selected. The first scan builds a
    histogram of the keys to find the cutoff bucket, where a stratum reaches its sample size. The
    second scan keeps a candidate set only slightly larger than the sample.
    """
    key = F.xxhash64(F.lit(seed), identity) / 2.0**64 + 0.5
    bucket = F.least(F.floor(key * (one_in * _NUM_BUCKETS)), F.lit(2 * _NUM_BUCKETS))
    bucketed = df.withColumns(
        {"_stratum": F.struct(*strata), "_ticket": key, "_band": bucket}
    )
    cutoffs = materialize(_find_cutoff_buckets(bucketed, one_in), "sample-cutoffs")
    candidates = bucketed.withColumn("_hash", F.xxhash64("_stratum")).filter(
        _candidate_filter(cutoffs)
    )
    bucket_window = Window.partitionBy("_stratum", "_band").orderBy("_ticket", identity)
    return (
        lookup_join(candidates, cutoffs, "_stratum")
        .filter(F.col("_band") <= F.col("_cutoff"))
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter(
            (F.col("_band") < F.col("_cutoff"))
            | (F.col("_place") <= F.col("_places_left"))
        )
        .select(*df.columns, "weight")
    )


def file_row_id() -> Column:
    """Return an ID for rows read directly from Parquet that is stable if the directory moves."""
    return F.struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def _candidate_filter(cutoffs: DataFrame) -> Column:
    """Exclude the overflow bucket, which holds most rows, except for small strata that need it."""
    overflow_strata = cutoffs.filter(F.col("_cutoff") == 2 * _NUM_BUCKETS)
    key_filter = build_key_filter(
        overflow_strata.select(F.xxhash64("_stratum").alias("_hash")), "_hash"
    )
    return (
        F.lit(True)
        if key_filter is None
        else (F.col("_band") < 2 * _NUM_BUCKETS) | key_filter
    )


def _find_cutoff_buckets(bucketed: DataFrame, one_in: int) -> DataFrame:
    stratum_window = Window.partitionBy("_stratum")
    size = F.sum("count").over(stratum_window)
    quota = F.ceil(size / one_in)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    histogram = bucketed.groupBy("_stratum", "_band").count()
    return (
        histogram.withColumns(
            {"_places_left": quota - preceding_rows, "weight": size / quota}
        )
        .filter(F.col("_places_left").between(1, F.col("count")))
        .select("_stratum", F.col("_band").alias("_cutoff"), "_places_left", "weight")
    )
