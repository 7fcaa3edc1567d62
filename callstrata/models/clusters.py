"""Cluster towers by their hourly traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from callstrata.functions import array_sum
from callstrata.functions.clock import HOURS_PER_DAY
from callstrata.layers.gold import build_hourly_profiles
from callstrata.sources.scratch import materialise_with_metrics


def tower_profile_clusters(
    gold: DataFrame, num_clusters: int = 4, min_calls: int = 100, num_runs: int = 3
) -> DataFrame:
    """Return the ``cluster`` and ``distance`` to its centroid for each tower with at least ``min_calls`` calls.

    A profile is the fraction of a tower's calls in each of the 24 hours of the day. K-means can converge to a poor
    local optimum, so it is run with ``num_runs`` seeds and the model with the lowest training cost is used.
    """
    towers = build_hourly_profiles(gold, "calls")
    hourly_shares = transform(
        "calls_by_hour", lambda calls: calls / col("calls")
    ).alias("profile")
    profiles, metrics = materialise_with_metrics(
        towers.filter(col("calls") >= min_calls).select(
            "tower_id", "calls", hourly_shares
        ),
        varied=F.min("profile") != F.max("profile"),
    )
    if metrics["varied"]:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", initSteps=3, tol=0, maxIter=100
        )
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs)]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    else:
        assignments = profiles.withColumn("cluster", lit(0))

    centroid = array(*[avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)])
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(array_sum(squared_diffs))
    # Broadcast the centroids, which have only one row per cluster.
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return with_centroids.select(
        "tower_id", "calls", "cluster", distance.alias("distance")
    )
