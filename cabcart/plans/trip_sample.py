"""A small weighted sample of trips for notebooks and tools that cannot handle the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from cabcart.families import detect_family
from cabcart.functions.nulls import all_not_null
from cabcart.operators.cleaning import assign_runs
from cabcart.operators.sampling import file_row_id, stratified_sample
from cabcart.sources.tables import read_table


def sample_trips(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` trips per vendor and weekday, with at least one per stratum.

    ``trips`` must be a Parquet scan: trips have no id, so their file position is used instead.
    """
    family = detect_family(trips)
    strata = ["vendorid", "run_id"]
    with_row_id = trips.withColumn("place", file_row_id())
    dated_trips = assign_runs(with_row_id, family).filter(all_not_null(family.pickup))
    columns = [*strata, family.pickup, "pulocationid", "payment_type", "tip_amount"]
    sample = stratified_sample(
        dated_trips.select(*columns, "place"), strata, one_in, seed, "place"
    )
    return sample.drop("place")


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of trips, with weights that scale back to the totals."""
    return sample_trips(read_table(spark, data_dir, "yellow_trips"))
