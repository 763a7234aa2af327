"""Origin-destination reports. Each first aggregates trips to one row per route (pair of zones)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions import wallclock
from cabcart.functions.nulls import all_not_null
from cabcart.functions.numbers import nan_to_null, non_negative_or_null, sum_or_zero
from cabcart.operators.cleaning import filter_dated_trips
from cabcart.operators.graphs import pagerank, shortest_paths
from cabcart.operators.ranking import top_with_ties
from cabcart.sources.tables import read_table, read_tables
from cabcart.workspace import materialize

ROUTE = ["pulocationid", "dolocationid"]


def top_destinations(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each pickup zone's most frequent routes, including ties, with mean total amounts."""
    routes = (
        filter_dated_trips(trips)
        .filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(nan_to_null("total_amount")).alias("mean_total"),
        )
    )
    top_routes = top_with_ties(
        routes, ["pulocationid"], F.desc("trip_count"), "route_rank", top_n
    )
    return top_routes.select(*ROUTE, "trip_count", "route_rank", "mean_total")


def frequent_routes(trips: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of trips.

    ``trip_estimate`` is an exact count: per-task aggregation state is bounded by the number of
    routes, so memory stays bounded as with a sketch, and no verification scan is needed.
    """
    routes = _route_counts(trips).withColumnRenamed("count", "trip_estimate")
    total_trips = routes.agg(F.sum("trip_estimate")).scalar()
    with_total = routes.withColumn("all_trips", total_trips)
    return with_total.filter(F.col("trip_estimate") * one_in >= F.col("all_trips"))


def aggregate_district_flows(
    yellow: DataFrame, green: DataFrame, zones: DataFrame
) -> DataFrame:
    """Aggregate trips per family and combined tips by district pair. Unknown districts are null."""

    def aggregate_routes(trips: DataFrame, count_col: str) -> DataFrame:
        tips = F.sum(non_negative_or_null("tip_amount")).alias("tips")
        return trips.groupBy(*ROUTE).agg(F.count("*").alias(count_col), tips)

    districts = zones.select("locationid", "district")
    return (
        aggregate_routes(yellow, "yellow_count")
        .unionByName(aggregate_routes(green, "green_count"), allowMissingColumns=True)
        .join(districts.toDF("pulocationid", "from_district"), "pulocationid", "left")
        .join(districts.toDF("dolocationid", "to_district"), "dolocationid", "left")
        .groupBy("from_district", "to_district")
        .agg(
            F.coalesce(F.sum("yellow_count"), F.lit(0)).alias("yellow_count"),
            F.coalesce(F.sum("green_count"), F.lit(0)).alias("green_count"),
            sum_or_zero("tips").alias("sum_of_tips"),
        )
    )


def compute_zone_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count, to show where cabs tend to end up."""
    edges = _route_counts(trips).toDF("source", "target", "weight")
    return pagerank(edges, damping).toDF("locationid", "score")


def typical_legs(
    trips: DataFrame, min_seconds: int = 60, max_seconds: int = 10_800
) -> DataFrame:
    """Compute the lower median ``cost`` in seconds between distinct ``source``/``target`` zones.

    The percentile keeps one counter per distinct duration, so the duration bounds limit its state.
    """
    duration = wallclock.seconds_between(F.col("pickup"), F.col("dropoff"))
    return (
        filter_dated_trips(trips)
        .select(*ROUTE, duration)
        .toDF("source", "target", "seconds")
        .filter(F.col("source") != F.col("target"))
        .filter(F.col("seconds").between(min_seconds, max_seconds))
        .groupBy("source", "target")
        .agg(
            F.expr(
                "percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)::bigint AS cost"
            )
        )
    )


def shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over ``typical_legs``, with direct times where available."""
    edges = materialize(typical_legs(trips), "legs")
    join_keys = ["from_zone", "to_zone"]
    shortest_times = shortest_paths(edges).toDF(*join_keys, "best_seconds")
    return shortest_times.join(
        edges.toDF(*join_keys, "direct_seconds"), join_keys, "left"
    )


def _route_counts(trips: DataFrame) -> DataFrame:
    return trips.filter(all_not_null(*ROUTE)).groupBy(*ROUTE).count()


def top_routes_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three destinations for each pickup zone."""
    return top_destinations(read_table(spark, data_dir, "yellow_trips"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes that account for at least 0.1% of trips."""
    return frequent_routes(read_table(spark, data_dir, "yellow_trips"))


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yellow and green taxi traffic between districts."""
    tables = read_tables(spark, data_dir, "yellow_trips", "green_trips", "taxi_zones")
    return aggregate_district_flows(*tables)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's PageRank in the trip graph."""
    return compute_zone_pagerank(read_table(spark, data_dir, "yellow_trips"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest typical travel time between each pair of connected zones."""
    return shortest_travel_times(read_table(spark, data_dir, "yellow_trips"))
