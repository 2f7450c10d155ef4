"""K-means clustering of stations by hourly demand profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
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
    lit,
    max_by,
    sqrt,
    zip_with,
)

from ridetally.execution import run_concurrently
from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.codes import is_valid_code
from ridetally.sources.feed import load_hourly
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table

HOURS = range(24)
MAX_ITERATIONS = 200
# A centroid has converged once it moves less than this between iterations.
CONVERGENCE_TOLERANCE = 1e-7


def station_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_clusters: int = 4
) -> DataFrame:
    """Return the `cluster` and `distance` to its centroid for every station with rentals.

    The centroids (the mean profile of each cluster) are written to `cluster_centres`.
    """
    out_dir = out_dir or new_temp_path(spark, "clusters")
    profiles = write_table(
        build_hourly_profiles(load_hourly(spark, data_dir)), f"{out_dir}/profiles"
    )
    assignments = assign_clusters(profiles, n_clusters)
    centroids = write_table(
        compute_centroids(assignments), f"{out_dir}/cluster_centres"
    )
    return assignments.join(centroids, "cluster").select(
        "station_id",
        "total_rentals",
        "cluster",
        _euclidean_distance(col("centre")).alias("distance"),
    )


def build_hourly_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each station's `total_rentals` and `profile` (share of rentals by hour of day)."""
    shares = (sum_or_zero("cnt", col("hr") == hr) / F.sum("cnt") for hr in HOURS)
    return (
        hourly.filter(is_valid_code("hr") & (col("cnt") > 0))
        .groupBy("station_id")
        .agg(F.sum("cnt").alias("total_rentals"), array(*shares).alias("profile"))
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the size and mean profile of each cluster."""
    centroid = array(*(avg(col("profile")[hr]) for hr in HOURS))
    return assignments.groupBy("cluster").agg(
        count("*").alias("n_stations"), centroid.alias("centre")
    )


def assign_clusters(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add a `cluster` column using the lowest-cost result of `n_init` k-means runs.

    Fewer than `n_clusters` are used only if there are fewer distinct profiles.
    """
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features = profiles.select(array_to_vector("profile").alias("features"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
        ).fit(features)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit_kmeans, seed) for seed in range(n_init))
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return refine_clusters(
        profiles, [centroid.tolist() for centroid in best.clusterCenters()], n_clusters
    )


def refine_clusters(
    profiles: DataFrame, centroids: list[list[float]], n_clusters: int
) -> DataFrame:
    """Assign profiles to centroids, iterating until convergence with no empty clusters.

    Spark's k-means can leave clusters empty. These are reseeded with the profile farthest from its
    centroid. A converged fit with no empty clusters takes a single pass. Raises RuntimeError if
    the centroids do not converge.
    """
    for _ in range(MAX_ITERATIONS):
        distances = array(
            *(_euclidean_distance(lit(centroid)) for centroid in centroids)
        )
        nearest = array_position(distances, array_min(distances)) - 1
        assignments = profiles.withColumn("cluster", nearest.cast("int"))
        means = {
            row.cluster: row.centre for row in compute_centroids(assignments).collect()
        }
        max_shift = max(
            abs(a - b)
            for i in means
            for a, b in zip(means[i], centroids[i], strict=True)
        )
        centroids = [means[cluster] for cluster in sorted(means)]
        if len(centroids) < n_clusters:
            distance = array_min(distances)
            farthest, max_distance = profiles.agg(
                max_by("profile", distance), F.max(distance)
            ).first()
            if max_distance > 1e-12:
                centroids.append(farthest)
                continue
        if max_shift <= CONVERGENCE_TOLERANCE:
            return assignments
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} iterations")


def _euclidean_distance(centroid: Column) -> Column:
    squares = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return sqrt(aggregate(squares, lit(0.0), lambda acc, square: acc + square))
