"""Cluster pickup zones by hourly demand, e.g. into commuter, nightlife and airport zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.errors import CabcartError
from cabcart.functions.nulls import all_not_null
from cabcart.operators.cleaning import filter_dated_trips
from cabcart.sinks.versioned import publish
from cabcart.sources.tables import read_table
from cabcart.workspace import materialize, new_scratch_path

_HOURS = range(24)
_RESTARTS = 20
_MIN_TASKS = 4
_PROFILES_PER_TASK = 100_000


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's ``trip_count`` and ``profile``, its fraction of trips per hour."""
    hourly_counts = (
        filter_dated_trips(trips)
        .filter(all_not_null("pulocationid"))
        .groupBy("pulocationid", F.hour("pickup").alias("hour"))
        .count()
    )
    shares = [
        F.expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in _HOURS
    ]
    return hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trip_count"), F.array(*shares).alias("profile")
    )


def cluster_zones(
    trips: DataFrame, output_path: str, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each zone's ``cluster`` and centroid ``distance``, and publish the centroids."""
    zones = _assign_clusters(
        materialize(build_hourly_profiles(trips), "profiles"), num_clusters, seed
    )
    centroids = zones.groupBy("cluster").agg(
        F.count("*").alias("zones"),
        F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias(
            "mean_profile"
        ),
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return zones.join(publish(centroids, output_path), "cluster").select(
        "pulocationid", "trip_count", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence, restarting if any cluster is empty."""
    distinct_count = profiles.select("profile").distinct().count()
    num_clusters = min(num_clusters, distinct_count)
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # K-means initialization samples per partition, so partitioning must not depend on the session.
    num_partitions = _MIN_TASKS + distinct_count // _PROFILES_PER_TASK
    partitioned = points.repartition(
        num_partitions, "pulocationid"
    ).sortWithinPartitions("pulocationid")
    kmeans = KMeans(predictionCol="cluster", k=num_clusters, tol=0, maxIter=200)
    for restart in range(_RESTARTS):
        model = (
            kmeans.setSeed(seed + restart).setInitSteps(2 + restart).fit(partitioned)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise CabcartError(f"found no grouping that uses all {num_clusters} clusters")


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pickup zones into five clusters by hourly demand profile."""
    return cluster_zones(
        read_table(spark, data_dir, "yellow_trips"), new_scratch_path(spark, "rhythms")
    )
