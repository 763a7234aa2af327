"""Predict tips for trips paid by card.

Riders pick a percentage of the bill on the payment screen, so the model is the median tip rate per
rate code and bill size bucket. This small lookup table is fitted in one scan, is robust to outliers
from meter faults, and can be used for scoring in any SQL engine.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.families import YELLOW
from cabcart.functions import wallclock
from cabcart.functions.numbers import finite_or_null
from cabcart.operators.cleaning import filter_dated_trips
from cabcart.operators.joins import lookup_join
from cabcart.plans.takings import CARD_PAYMENT_TYPE
from cabcart.sinks.versioned import publish, read_published
from cabcart.sources.tables import read_table
from cabcart.workspace import new_scratch_path

_SURCHARGES = (
    "extra",
    "transit_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)

# Weight of the overall rate, in trips, when smoothing a segment's rate towards it.
_PRIOR_WEIGHT = 20

# The median is computed from a log-like (asinh) histogram. Bins are 0.001 wide for typical rates
# and 0.1% of the rate for very large ones.
_RATE_STEPS = 1000


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a known tip: dated, paid by card, and with a valid fare and tip."""
    tip = finite_or_null(F.col("tip_amount"))
    fare = finite_or_null(F.col("fare_amount"))
    return filter_dated_trips(trips).filter(
        (F.col("payment_type") == CARD_PAYMENT_TYPE) & (tip >= 0) & (fare > 0)
    )


def fit_tip_model(training_trips: DataFrame, model_path: str) -> None:
    """Fit on the output of ``filter_card_trips`` and publish the tip ``rate`` per ``segment``.

    The null segment holds the overall rate.
    """
    billed_trips = _with_bill(training_trips)
    rate_bin = F.rint(F.asinh(F.col("tip_amount") / F.col("bill")) * _RATE_STEPS)
    histogram = billed_trips.groupBy("segment", rate_bin.alias("steps")).count()
    rates = histogram.rollup("segment").agg(
        F.sinh(F.percentile("steps", 0.5, F.col("count")) / _RATE_STEPS).alias("rate"),
        F.sum("count").alias("trips"),
    )
    publish(rates, model_path)


def predict_tips(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_tip`` from a saved model, without using the actual tip or total amount."""
    segment_weight = (F.col("trips") / (F.col("trips") + _PRIOR_WEIGHT)).alias("trust")
    rates = read_published(trips.sparkSession, model_path).select(
        "segment", "rate", segment_weight
    )
    overall_rate = rates.filter(F.col("segment").isNull()).select("rate").scalar()
    smoothed_rate = F.coalesce(
        overall_rate + F.col("trust") * (F.col("rate") - overall_rate), overall_rate
    )
    tip = F.coalesce(finite_or_null(smoothed_rate * F.col("bill")), F.lit(0.0))
    trips_with_rates = lookup_join(_with_bill(trips), rates, "segment", "left")
    return trips_with_rates.select(*trips.columns, tip.alias("predicted_tip"))


def _with_bill(trips: DataFrame) -> DataFrame:
    def clean_amount(col_name: str) -> Column:
        return F.greatest(finite_or_null(F.col(col_name)), F.lit(0.0))

    surcharges = [clean_amount(name) for name in _SURCHARGES if name in trips.columns]
    bill = sum(surcharges, clean_amount("fare_amount"))
    segment = F.struct(
        F.col("rate_code").cast("bigint"), F.floor(F.log2("bill")).alias("size")
    )
    return trips.withColumn("bill", bill).withColumn("segment", segment)


def tip_amount_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Train on card trips before ``cutoff`` and predict tips for the remaining card trips."""
    trips = filter_card_trips(read_table(spark, data_dir, "yellow_trips"))
    model_path = new_scratch_path(spark, "tip-model")
    is_training = F.col("pickup") < wallclock.timestamp_literal(cutoff)
    fit_tip_model(trips.filter(is_training), model_path)
    return predict_tips(trips.filter(~is_training), model_path).select(
        "vendorid",
        YELLOW.pickup,
        "pulocationid",
        "fare_amount",
        "tip_amount",
        "predicted_tip",
    )
