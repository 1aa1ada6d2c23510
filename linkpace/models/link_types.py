"""Cluster links by their speed profile over a run."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr

from linkpace.schemas import RUN_SECONDS
from linkpace.traffic.readings import filter_valid_readings


def build_speed_profiles(
    log: DataFrame, links: DataFrame, width: int = 600, run_seconds: int = RUN_SECONDS
) -> DataFrame:
    """Return a `profile` for each observed link: its ratio of mean to free-flow speed in each window.

    Ratios are capped at 1 and default to 1 for windows without readings.
    """
    avg_exprs = [
        f"avg(v) FILTER (WHERE t >= {start} AND t < {start + width})"
        for start in range(0, run_seconds, width)
    ]
    return (
        filter_valid_readings(log)
        .filter(f"t >= 0 AND t < {run_seconds}")
        .groupBy("link")
        .agg(expr(f"array({', '.join(avg_exprs)}) AS speeds"))
        .join(links.filter("free_flow_speed > 0"), "link")
        .selectExpr(
            "link",
            "transform(speeds, speed -> least(speed / free_flow_speed, 1D)) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each profile's k-means `cluster` and its Euclidean `distance` from the cluster centroid.

    `profiles` is scanned many times, so pass a materialized DataFrame.
    """
    first_row = profiles.first()
    if first_row is None:
        return profiles.selectExpr("*", "0 AS cluster", "0D AS distance")
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster"
    )
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    clustered = k_means.fit(vectors).transform(vectors)
    centroid = array(
        *[expr(f"avg(profile[{index}])") for index in range(len(first_row.profile))]
    )
    # There is one row per cluster, so the centroids are always small enough to broadcast.
    centroids = broadcast(clustered.groupBy("cluster").agg(centroid.alias("mean")))
    squared_diffs_sql = (
        "zip_with(profile, mean, (own, typical) -> pow(own - typical, 2))"
    )
    distance_sql = f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance"
    return clustered.join(centroids, "cluster").selectExpr(
        *profiles.columns, "cluster", distance_sql
    )
