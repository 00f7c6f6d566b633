"""Cluster hosts by their daily activity profile."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    from_json,
    get,
    lit,
    posexplode,
    transform,
    zip_with,
)

from wiretally.functions.clock import HOURS_PER_DAY, hour_of_day
from wiretally.storage.versioned import VersionedTable

_HOURS = range(HOURS_PER_DAY)
_CENTROID_SCHEMA = "cluster_no int, profile array<double>"
_DISTANCE_EPSILON = 1e-24


def build_daily_profiles(history: DataFrame) -> DataFrame:
    """Return each host's number of `windows` and its `profile`, the fraction of them in each UTC hour."""
    hourly_fractions = array(
        *(count_if(col("hour") == hour) / count("*") for hour in _HOURS)
    )
    return (
        history.withColumn("hour", hour_of_day("instant_ms"))
        .groupBy("host_ip")
        .agg(count("*").alias("windows"), hourly_fractions.alias("profile"))
    )


def _centroids_literal(centroids: np.ndarray) -> Column:
    return from_json(lit(str(centroids.tolist())), "array<array<double>>")


def _squared_distance_to(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def assign(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the `cluster_no` of each profile's nearest centroid and the squared `distance` to it."""
    distances = col("distances")
    return (
        profiles.withColumn(
            "distances", transform(_centroids_literal(centroids), _squared_distance_to)
        )
        .withColumn("distance", array_min(distances))
        .withColumn(
            "cluster_no", (array_position(distances, col("distance")) - 1).cast("int")
        )
        .drop("distances")
    )


class Clustering(NamedTuple):
    """The centroids that define a set of non-empty clusters, and each cluster's mean profile.

    `spread_left` is the within-cluster sum of squares as a fraction of the total sum of squares.
    """

    centres: np.ndarray
    means: np.ndarray
    spread_left: float

    def members(self, profiles: DataFrame) -> DataFrame:
        """Add each profile's `cluster_no` and its squared `distance` to that cluster's mean."""
        cluster_mean = get(_centroids_literal(self.means), col("cluster_no"))
        return assign(profiles, self.centres).withColumn(
            "distance", _squared_distance_to(cluster_mean)
        )


def _evaluate_centroids(profiles: DataFrame, centroids: np.ndarray) -> Clustering:
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    summary = (
        assign(profiles, centroids)
        .groupBy("cluster_no")
        .agg(count("*"), mean_profile, F.sum("distance"))
    )
    cluster_ids, sizes, means, costs = map(np.array, zip(*sorted(summary.collect())))

    def weighted_sum_of_squares(points: np.ndarray) -> float:
        return sizes @ ((means - points) ** 2).sum(axis=1)

    within_ss = max(0.0, costs.sum() - weighted_sum_of_squares(centroids[cluster_ids]))
    between_ss = weighted_sum_of_squares(np.average(means, axis=0, weights=sizes))
    return Clustering(
        centroids[cluster_ids],
        means,
        within_ss / (within_ss + between_ss + _DISTANCE_EPSILON),
    )


def _reseed_empty_clusters(
    profiles: DataFrame, clustering: Clustering, num_clusters: int
) -> Clustering:
    """Reseed each empty cluster with the profile that is farthest from its nearest cluster mean."""
    while len(clustering.centres) < num_clusters:
        farthest = (
            assign(profiles, clustering.means)
            .orderBy(desc("distance"), "host_ip")
            .first()
        )
        if farthest.distance < _DISTANCE_EPSILON:
            break
        clustering = _evaluate_centroids(
            profiles, np.vstack([clustering.means, farthest.profile])
        )
    return clustering


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 5,
    target_ratio: float = 0.6,
    max_attempts: int = 12,
    seed: int = 0,
) -> Clustering:
    """Return the best of up to `max_attempts` k-means runs, stopping once `spread_left <= target_ratio`.

    A single run often wastes centroids on hosts that were seen only once or twice.
    `profiles` is scanned many times, so checkpoint or materialize it first.
    """
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        exact_centroids = np.array(sorted(row.profile for row in distinct_profiles))
        return Clustering(exact_centroids, exact_centroids, 0.0)

    features = profiles.select(array_to_vector(col("profile")).alias("features"))
    k_means = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=200, tol=1e-5)
    results = []
    for attempt in range(max_attempts):
        centroids = np.array(
            k_means.setSeed(seed + attempt).fit(features).clusterCenters()
        )
        results.append(
            _reseed_empty_clusters(
                profiles, _evaluate_centroids(profiles, centroids), num_clusters
            )
        )
        if results[-1].spread_left <= target_ratio:
            break
    return min(results, key=lambda clustering: clustering.spread_left)


def save_centroids(spark: SparkSession, centroids: np.ndarray, location: str) -> None:
    """Write one `cluster_no, profile` row per centroid."""
    indexed_centroids = posexplode(_centroids_literal(centroids)).alias(
        "cluster_no", "profile"
    )
    df = spark.range(1, numPartitions=1).select(indexed_centroids)
    VersionedTable(spark, location, _CENTROID_SCHEMA).overwrite(df)


def load_centroids(spark: SparkSession, location: str) -> np.ndarray:
    """Load saved centroids, which can be used to `assign` new hosts to clusters."""
    rows = sorted(VersionedTable(spark, location, _CENTROID_SCHEMA).read().collect())
    return np.array([row.profile for row in rows]).reshape(-1, HOURS_PER_DAY)
