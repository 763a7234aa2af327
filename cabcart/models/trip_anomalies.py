"""Detect meter faults by finding trips that are outliers for their route and hour.

Each measure is compared, on a log scale, with the other trips of the same route and pickup hour.
For small samples, the expected value shrinks toward the route baseline, which in turn shrinks
toward the citywide one. The baselines are plain sums, so one aggregation handles any number of
trips per route. Tips are measured as a fraction of the fare and centered on the median for their
payment type, since cash tips are not recorded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.families import YELLOW
from cabcart.functions import wallclock
from cabcart.functions.numbers import finite_or_null
from cabcart.operators.cleaning import with_times
from cabcart.operators.costly import evaluate_once
from cabcart.operators.joins import lookup_join
from cabcart.sources.tables import read_table
from cabcart.workspace import materialize

MEASURES = ("fare", "tip", "distance", "duration", "fare_per_mile", "speed")

# Approximate surcharges per trip. Prevents very small fares from inflating the tip rate.
_SURCHARGES = 5.0

# The distance from the 10th to the 90th percentile of a standard normal distribution.
_NORMAL_INTERDECILE_RANGE = 2.563


@dataclass(frozen=True)
class AnomalySettings:
    """Settings for estimating the baselines.

    ``city_weight`` and ``route_weight`` are the prior weights, in trips, of the coarser baseline
    when it is blended into a finer one. ``min_spread`` is a lower bound on the spread, so that
    differences of about 15% are never anomalous, even on a flat-fare route. Baselines, but not
    scores, clip values at ``clip_spreads`` from the city median, so outliers cannot mask others.
    """

    city_weight: float = 0.5
    route_weight: float = 10
    min_spread: float = 0.15
    clip_spreads: float = 4


@dataclass(frozen=True)
class _CityBaseline:
    """A measure's median and robust spread over all trips."""

    median: float
    spread: float
    settings: AnomalySettings

    def clip(self, deviation: Column) -> Column:
        limit = self.settings.clip_spreads * self.spread
        return F.when(F.abs(deviation) > limit, F.signum(deviation) * limit).otherwise(
            deviation
        )


def score_trips(
    trips: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Add ``duration_seconds``, ``anomaly_score`` and the ``main_factor`` behind that score.

    The score is the largest absolute z-score across all measures; scores of about 6 or more
    warrant review. It is null if all of a trip's measures are null.
    """
    measured = _center_tips(_with_measures(trips))
    baselines = _compute_city_baselines(measured, settings)
    centered = measured.withColumns(
        {name: F.col(name) - baselines[name].median for name in MEASURES}
    )
    route_hour_stats = materialize(
        _aggregate_by_route_hour(centered, baselines), "cell-sums"
    )
    route_stats = materialize(_aggregate_by_route(route_hour_stats), "route-sums")
    hourly_lookup = route_hour_stats.drop(*[f"{name}_squares" for name in MEASURES])
    skew_proxy = _with_measures(trips)
    joined = lookup_join(centered, hourly_lookup, "cell", skewed_like=skew_proxy)
    joined = lookup_join(joined, route_stats, "route", skewed_like=skew_proxy)
    for name in MEASURES:
        # One step per measure keeps each generated method small enough for the JIT compiler.
        joined = evaluate_once(
            joined, {f"{name}_deviation": _deviation(name, baselines[name])}
        )
    deviations = F.array(*[f"{name}_deviation" for name in MEASURES])
    max_position = F.array_position(deviations, F.array_max(deviations)).cast("int")
    return joined.select(
        *trips.columns,
        "duration_seconds",
        F.array_max(deviations).alias("anomaly_score"),
        F.element_at(F.lit(list(MEASURES)), max_position).alias("main_factor"),
    )


def _with_measures(trips: DataFrame) -> DataFrame:
    """Add join keys and measures, log-scaled with ``asinh`` to allow faulty zeros and negatives."""
    seconds = wallclock.seconds_between(F.col("pickup"), F.col("dropoff"))
    # A refund negates all amounts. It is not a fault, so it is measured like the trip it cancels.
    sign = F.when(
        (F.col("fare_amount") < 0) & (F.col("total_amount") < 0), -1
    ).otherwise(1)
    gross_fare = F.abs("fare_amount") + _SURCHARGES
    raw_measures = {
        "fare": F.col("fare_amount") * sign,
        "tip": F.col("tip_amount") * sign / gross_fare,
        "distance": F.col("trip_distance"),
        "duration": seconds / 60,
    }
    log_measures = {
        name: F.asinh(finite_or_null(value)) for name, value in raw_measures.items()
    }
    measured = evaluate_once(with_times(trips), log_measures)
    ratios = {
        "fare_per_mile": F.expr("fare - distance"),
        "speed": F.expr("distance - duration"),
    }
    route = F.struct("pulocationid", "dolocationid").alias("route")
    route_hour = F.struct(route, F.hour("pickup").alias("hour"))
    return measured.withColumns(
        {"duration_seconds": seconds, "route": route, "cell": route_hour, **ratios}
    )


def _center_tips(trips: DataFrame) -> DataFrame:
    keyed = trips.withColumn("payment", F.struct("payment_type"))
    histogram = keyed.groupBy("payment", F.round("tip", 2).alias("tip")).count()
    median = F.percentile("tip", 0.5, F.col("count"))
    median_tips = histogram.groupBy("payment").agg(median.alias("usual"))
    joined = lookup_join(keyed, materialize(median_tips, "usual-tips"), "payment")
    return joined.withColumn("tip", F.col("tip") - F.col("usual"))


def _compute_city_baselines(
    trips: DataFrame, settings: AnomalySettings
) -> dict[str, _CityBaseline]:
    """Compute citywide baselines from histograms with 1% bins, which stay small at any scale."""
    bins = F.posexplode(F.array(*[F.rint(F.col(name) * 100) for name in MEASURES]))
    histogram = (
        trips.select(bins.alias("measure", "steps")).groupBy("measure", "steps").count()
    )
    deciles = F.percentile(F.col("steps") / 100, [0.1, 0.5, 0.9], F.col("count"))
    deciles_by_measure = dict(histogram.groupBy("measure").agg(deciles).collect())
    baselines = {}
    for index, name in enumerate(MEASURES):
        p10, median, p90 = deciles_by_measure.get(index) or (0.0, 0.0, 0.0)
        spread = max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, settings.min_spread)
        baselines[name] = _CityBaseline(median, spread, settings)
    return baselines


def _aggregate_by_route_hour(
    centered: DataFrame, baselines: dict[str, _CityBaseline]
) -> DataFrame:
    """Compute each measure's count, sum and sum of squares per route and hour."""
    aggs = {}
    for name in MEASURES:
        clipped = baselines[name].clip(F.col(name))
        aggs[f"{name}_n"] = F.count(clipped)
        aggs[f"{name}_sum"] = F.sum(clipped)
        aggs[f"{name}_squares"] = F.sum(clipped * clipped)
    return centered.groupBy("cell").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def _aggregate_by_route(route_hour_stats: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(f"route_{name}")
        for name in route_hour_stats.columns
        if name != "cell"
    ]
    return route_hour_stats.groupBy("cell.route").agg(*sums)


def _deviation(name: str, baseline: _CityBaseline) -> Column:
    """Return a measure's absolute z-score against the leave-one-out expected value."""
    clipped = baseline.clip(F.col(name))
    settings = baseline.settings
    route_trips = F.col(f"route_{name}_n") - 1 + settings.city_weight
    route_mean = (F.col(f"route_{name}_sum") - clipped) / route_trips
    sum_squares = (
        F.col(f"route_{name}_squares")
        - clipped * clipped
        + settings.city_weight * baseline.spread**2
    )
    variance = sum_squares / route_trips - route_mean * route_mean
    variance = F.greatest(variance, F.lit(settings.min_spread**2))
    hour_trips = F.col(f"{name}_n") - 1 + settings.route_weight
    expected = (
        F.col(f"{name}_sum") - clipped + settings.route_weight * route_mean
    ) / hour_trips
    return F.abs(F.col(name) - expected) / F.sqrt(variance)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every yellow trip for the likelihood of a meter fault."""
    return score_trips(read_table(spark, data_dir, "yellow_trips")).select(
        "source_url",
        "vendorid",
        YELLOW.pickup,
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "trip_distance",
        "duration_seconds",
        "anomaly_score",
        "main_factor",
    )
