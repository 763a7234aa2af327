"""Data quality checks for raw trip files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from cabcart.functions import wallclock
from cabcart.functions.numbers import nan_to_null
from cabcart.functions.text import file_month, quote_name
from cabcart.operators.cleaning import filter_dated_trips, trip_key_columns
from cabcart.sources.tables import read_table


def find_out_of_month_pickups(trips: DataFrame) -> DataFrame:
    """Return pickup months that do not match the file name, with their share of that file."""
    # Pre-aggregate by date so that string operations run on only a few rows per file.
    day = wallclock.date_of("pickup").alias("day")
    daily = filter_dated_trips(trips).groupBy("source_url", day).count()
    monthly = daily.groupBy(
        "source_url", wallclock.month_label("day").alias("pickup_month")
    ).agg(
        file_month("source_url").alias("file_month"), F.sum("count").alias("trip_count")
    )
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("source_url")
    )
    return monthly.withColumn("share", share).filter(
        F.col("pickup_month") != F.col("file_month")
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute null, NaN, negative and distinct counts, plus min and max, per numeric column.

    A single scan builds a histogram of every column, from which all statistics are derived exactly.
    """
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    key_exprs = [
        expr
        for index, field in enumerate(fields)
        for expr in _histogram_key(index, field)
    ]
    unpivoted = F.stack(F.lit(len(fields)), *key_exprs)
    histogram = (
        df.select(unpivoted.alias("column_no", "whole", "fraction"))
        .groupBy("column_no", "whole", "fraction")
        .count()
    )

    value = F.coalesce(F.col("whole").cast("double"), "fraction")
    non_nan_value = nan_to_null(value)
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(value.isNull(), F.col("count"))),
        "nan_count": F.sum(F.when(F.isnan(value), F.col("count"))),
        "negative_count": F.sum(F.when(value < 0, F.col("count"))),
        "distinct_count": F.count(non_nan_value),
    }
    stats = histogram.groupBy("column_no").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.min(non_nan_value).alias("min_value"),
        F.max(non_nan_value).alias("max_value"),
    )
    names_df = df.sparkSession.range(1).select(
        F.posexplode(F.lit([field.name for field in fields])).alias(
            "column_no", "column_name"
        )
    )
    return (
        names_df.join(stats, "column_no", "left")
        .drop("column_no")
        .fillna(0, list(count_exprs))
    )


def _histogram_key(
    column_index: int, field: StructField
) -> tuple[Column, Column, Column]:
    """Build a histogram key. Integers stay bigint because large ones lose precision as doubles."""
    value = F.col(quote_name(field.name))
    null = F.lit(None)
    is_integral = isinstance(field.dataType, IntegralType)
    int_value, float_value = (value, null) if is_integral else (null, value)
    return F.lit(column_index), int_value.cast("bigint"), float_value.cast("double")


def find_file_overlaps(trips: DataFrame) -> DataFrame:
    """Count the distinct trips that each file duplicates from each ``original_url``.

    The overlap is also reported as a share of both files. Among the files containing a trip, the
    original is the one with the largest share of trips found in no other file, with ties broken by
    name. Trips are first counted by the set of files containing them, which avoids a self-join.
    """
    source_files = F.sort_array(F.collect_set("source_url")).alias("holders")
    file_sets = (
        trips.groupBy(*trip_key_columns(trips))
        .agg(source_files)
        .groupBy("holders")
        .count()
    )
    file_window = Window.partitionBy("source_url")
    total_count = F.sum("count").over(file_window)
    exclusive_count = F.sum(
        F.when(F.size("holders") == 1, F.col("count")).otherwise(0)
    ).over(file_window)
    file_set_window = Window.partitionBy("set").orderBy(
        F.desc("own_share"), "source_url"
    )
    return (
        file_sets.withColumns(
            {"set": F.xxhash64("holders"), "source_url": F.explode("holders")}
        )
        .withColumns({"size": total_count, "own_share": exclusive_count / total_count})
        .withColumn("original_url", F.first("source_url").over(file_set_window))
        .withColumn("original_size", F.first("size").over(file_set_window))
        .filter(F.col("source_url") != F.col("original_url"))
        .groupBy("source_url", "original_url")
        .agg(
            F.sum("count").alias("trip_count"),
            (F.sum("count") / F.max("size")).alias("share"),
            (F.sum("count") / F.max("original_size")).alias("original_share"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Summarize refunds per vendor, including how many match a recorded charge.

    A refund duplicates its trip with the total negated, and each charge matches at most one refund.
    Both are counted per trip and amount, which avoids joining duplicate rows to each other.
    """
    total = nan_to_null("total_amount")
    per_trip = (
        filter_dated_trips(trips)
        .filter(total != 0)
        .groupBy(
            "vendorid",
            "pickup",
            "dropoff",
            "pulocationid",
            "dolocationid",
            F.abs(total).alias("amount"),
        )
        .agg(
            F.count_if(total < 0).alias("refunds"),
            F.count_if(total > 0).alias("charges"),
        )
    )
    matched_count = F.least("refunds", "charges")
    return (
        per_trip.filter(F.col("refunds") > 0)
        .groupBy("vendorid")
        .agg(
            F.sum("refunds").alias("refund_count"),
            F.sum(matched_count).alias("matched_count"),
            F.sum(F.col("refunds") * F.col("amount")).alias("refunded_sum"),
            F.sum((F.col("refunds") - matched_count) * F.col("amount")).alias(
                "unmatched_sum"
            ),
        )
    )


def out_of_month_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickups that fall outside the month of their source file."""
    return find_out_of_month_pickups(read_table(spark, data_dir, "yellow_trips"))


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the raw trips."""
    return profile_numeric_columns(read_table(spark, data_dir, "yellow_trips"))


def resent_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that duplicate trips from other files, which a load would double-count."""
    return find_file_overlaps(read_table(spark, data_dir, "yellow_trips"))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vendor's refunds against the original charges."""
    return match_refunds(read_table(spark, data_dir, "yellow_trips"))
