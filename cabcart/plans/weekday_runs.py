"""Load previews that show how raw trips would be split into weekday runs, without writing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.families import detect_family
from cabcart.functions import wallclock
from cabcart.operators.cleaning import assign_runs, run_id_for_weekday
from cabcart.sources.tables import read_table, read_tables


def filter_trips_on_weekday(raw_df: DataFrame, weekday_index: int) -> DataFrame:
    """Return trips picked up on a weekday (Monday = 0, Sunday = 6), with pickup as a timestamp."""
    return assign_runs(raw_df, detect_family(raw_df)).filter(
        F.col("run_id") == run_id_for_weekday(weekday_index)
    )


def count_rows_per_run(raw_df: DataFrame) -> DataFrame:
    """Count rows per run. Rows that a load would drop are counted under a null ``run_id``."""
    family = detect_family(raw_df)
    runs = assign_runs(raw_df, family).groupBy(
        F.lit(family.name).alias("taxi_type"), "run_id"
    )
    day_name = wallclock.day_name(F.min(family.pickup))
    return runs.agg(day_name.alias("day_name"), F.count("*").alias("trip_count"))


def filter_by_weekday(
    spark: SparkSession, data_dir: str, weekday_index: int = 0
) -> DataFrame:
    """Return the raw green trips for one weekday (Monday by default)."""
    return filter_trips_on_weekday(
        read_table(spark, data_dir, "green_trips"), weekday_index
    )


def assign_weekday_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load of both taxi families, counting the rows per run and the dropped rows."""
    yellow, green = read_tables(spark, data_dir, "yellow_trips", "green_trips")
    return count_rows_per_run(yellow).union(count_rows_per_run(green))
