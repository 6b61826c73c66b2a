"""Cluster commit authors by their hourly activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total
from repotide.functions.times import hour_of_week
from repotide.models.fitting import MAX_ITERATIONS, warn_if_max_iter_reached
from repotide.sources.scratch import materialize

_HOURS = range(24)


def hourly_profiles(commits: DataFrame, min_commits: int) -> DataFrame:
    """Return commit shares by UTC hour and the earliest peak hour per author with enough commits."""
    hourly_counts = (
        total(F.when(F.col("hour") == hour, F.col("count"))) for hour in _HOURS
    )
    return (
        commits.groupBy("author", (hour_of_week("committed_at") % 24).alias("hour"))
        .count()
        .groupBy("author")
        .agg(
            F.sum("count").alias("commit_count"),
            F.array(*hourly_counts).alias("counts"),
        )
        .filter(F.col("commit_count") >= min_commits)
        .select(
            "author",
            "commit_count",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("commit_count")).alias(
                "profile"
            ),
        )
    )


def cluster_work_rhythms(
    commits: DataFrame,
    clusters_path: str,
    max_clusters: int = 6,
    min_commits: int = 20,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign a `cluster` to each author with at least `min_commits`, by k-means on hourly profiles.

    A peaked centroid indicates a time zone, and a flat one indicates automation. The `size` and
    `centre` of every cluster are written to the new directory `clusters_path`.
    """
    profiles = materialize(hourly_profiles(commits, min_commits), "hourly-profiles")
    k = min(max_clusters, profiles.select("profile").distinct().count())
    if k > 1:
        features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
        model = KMeans(
            k=k, predictionCol="cluster", maxIter=max_iterations, seed=0
        ).fit(features_df)
        warn_if_max_iter_reached(model)
        assigned = model.transform(features_df).drop("features")
    else:
        assigned = profiles.withColumn("cluster", F.lit(0))
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"), centroid.alias("centre")
    )
    clusters.write.parquet(clusters_path)
    return assigned.drop("profile")
