"""Cluster services by their hourly traffic distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import sum_if
from logtally.functions.utc import utc_hour
from logtally.operators.events import filter_valid_events

_HOURS = range(24)
_MAX_ATTEMPTS = 10
_MAX_ITERATIONS = 500


def daily_profiles(logs: DataFrame, min_events: int = 24) -> DataFrame:
    """Compute each service's ``profile``: the fraction of its events in each UTC hour of the day."""
    counts = (
        filter_valid_events(logs)
        .groupBy("service", utc_hour("event_time").alias("hour"))
        .count()
    )
    by_hour = F.array(*(sum_if(F.col("hour") == hour, "count") for hour in _HOURS))
    services = counts.groupBy("service").agg(
        F.sum("count").alias("events"), by_hour.alias("by_hour")
    )
    profile = F.transform("by_hour", lambda count: count / F.col("events")).alias(
        "profile"
    )
    return services.filter(F.col("events") >= min_events).select(
        "service", "events", profile
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 3, seed: int = 0
) -> DataFrame:
    """Return each service's ``cluster_no`` and Euclidean ``distance`` from the cluster centroid.

    Clusters are numbered in order of their minimum service name. Fewer than ``num_clusters`` are
    returned only if there are fewer distinct profiles.
    """
    assignments = _assign_clusters(
        materialize(profiles, "daily-profiles"), num_clusters, seed
    )
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centroids = (
        assignments.groupBy("cluster")
        .agg(F.min("service").alias("least_service"), centroid.alias("mean"))
        .withColumn("cluster_no", F.row_number().over(Window.orderBy("least_service")))
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # There is one centroid per cluster, so the table is small enough to broadcast.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "service", "events", "cluster_no", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster`` by running k-means to convergence, retrying if any cluster is empty."""
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )
