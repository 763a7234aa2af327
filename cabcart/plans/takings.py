"""Trip revenue reports: totals with subtotals, and tip quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions.numbers import nan_to_null, non_negative_or_null
from cabcart.operators.cleaning import filter_dated_trips
from cabcart.operators.quantiles import exact_quantiles
from cabcart.plans.trip_marts import tip_measures, filter_valid_tips
from cabcart.sources.tables import read_table

CARD_PAYMENT_TYPE = 1
TIP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Indexed by the grouping id of a cube over vendor and payment type.
_GROUPING_LEVELS = ["vendor_payment", "vendor", "payment", "all"]


def totals_with_subtotals(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean tip over a cube of vendor and payment type.

    ``level`` distinguishes subtotal nulls from null keys. Trips are pre-aggregated because the
    cube would otherwise expand every trip into four rows.
    """
    keys = ["vendorid", "payment_type"]
    pre_aggregated = (
        filter_dated_trips(trips)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(nan_to_null("total_amount")).alias("total_sum"),
            *tip_measures(non_negative_or_null("tip_amount")),
        )
    )
    totals = pre_aggregated.cube(*keys).agg(
        F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_sum").alias("total_sum"),
        F.try_divide(F.sum("sum_of_tips"), F.sum("tip_count")).alias("mean_tip"),
    )
    return totals.select("level", *keys, "trip_count", "total_sum", "mean_tip")


def exact_tip_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and upper percentiles of tips per vendor and payment type."""
    keys = ["vendorid", "payment_type"]
    return exact_quantiles(
        filter_valid_tips(trips), keys, "tip_amount", TIP_QUANTILES, "tip_count"
    )


def card_tip_quantiles(trips: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Approximate card tip quantiles per pickup zone, within a relative ``rank_error``.

    Tasks exchange only bounded-size sketches, so this needs a single small shuffle.
    """
    quantiles = F.percentile_approx(
        "tip_amount", list(TIP_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        filter_valid_tips(trips)
        .filter(F.col("payment_type") == CARD_PAYMENT_TYPE)
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("tip_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(TIP_QUANTILES)],
        )
    )


def vendor_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by vendor and payment type, with all subtotals."""
    return totals_with_subtotals(read_table(spark, data_dir, "yellow_trips"))


def tip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact tip percentiles per vendor and payment type."""
    return exact_tip_quantiles(read_table(spark, data_dir, "yellow_trips"))


def approx_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate card tip percentiles per pickup zone."""
    return card_tip_quantiles(read_table(spark, data_dir, "yellow_trips"))
