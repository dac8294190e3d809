"""Cluster groups with similar target preferences using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.analytics.targets import build_target_profiles
from tocsin.functions.literals import nested_literal
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize_with_count, resolve_output_path


def cluster_groups_by_targets(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 8,
    min_events: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the cluster and centroid distance for each group with at least ``min_events`` events.

    The centroids (mean target shares) are written to ``cluster_profiles``.
    """
    targets, profiles = build_target_profiles(open_star(spark, data_dir))
    groups, n_groups = materialize_with_count(
        profiles.where(F.col("n_events") >= min_events).selectExpr(
            "group_name", "n_events", "transform(counts, n -> n / n_events) AS shares"
        )
    )
    if n_groups:
        vectors = groups.withColumn("features", array_to_vector("shares"))
        kmeans = KMeans(predictionCol="cluster_id", k=n_clusters, seed=1, solver="row")
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = groups.withColumn("cluster_id", F.lit(0))

    mean_shares = F.array(
        *(F.avg(F.col("shares")[index]) for index in range(len(targets)))
    )
    target_names = nested_literal(targets, "array<string>")
    profile = F.map_from_arrays(target_names, mean_shares.cast("array<double>")).alias(
        "profile"
    )
    centroids = publish_table(
        clustered.groupBy("cluster_id").agg(F.count("*").alias("n_groups"), profile),
        resolve_output_path(spark, output_dir, "cluster_profiles"),
    )
    sq_diffs = "zip_with(shares, map_values(profile), (own, mean) -> (own - mean) * (own - mean))"
    # Safe to broadcast: there are at most n_clusters centroids.
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "group_name",
        "n_events",
        "cluster_id",
        f"sqrt(aggregate({sq_diffs}, 0d, (so_far, square) -> so_far + square)) AS distance",
    )
