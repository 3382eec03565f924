"""Cluster stores by their hourly sales profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, map_from_entries, struct

from tillhouse.functions.times import duration_hour
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint_rows, run_concurrently

_STORES_PER_TASK = 100_000
_SEEDS = (1, 2, 3)


def _hourly_array(template: str) -> Column:
    """Build an array column by evaluating a SQL template for each `hour` of the day."""
    return expr(f"array({', '.join(template.format(hour=hour) for hour in range(24))})")


def hourly_profiles(sales_df: DataFrame, min_lines: int) -> DataFrame:
    """Return each store's `line_count` and `profile`, the share of its sales lines in each hour of the day."""
    hourly_counts_df = (
        sales_df.dropna(subset=["store_id", "transaction_time"])
        .groupBy("store_id", duration_hour(col("transaction_time")).alias("hour"))
        .count()
    )
    stores_df = hourly_counts_df.groupBy("store_id").agg(
        F.sum("count").alias("line_count"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("lines"),
    )
    shares = _hourly_array("coalesce(lines[{hour}], 0) / line_count")
    return stores_df.filter(col("line_count") >= min_lines).select(
        "store_id", "line_count", shares.alias("profile")
    )


def _fit_kmeans(profiles: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Fit k-means until the cluster assignments converge."""
    return KMeans(k=clusters, seed=seed, initSteps=3, maxIter=300, tol=1e-9).fit(
        profiles
    )


def cluster_stores(
    sales_df: DataFrame, clusters: int = 4, min_lines: int = 20
) -> DataFrame:
    """Cluster stores with at least `min_lines` sales lines and compute each one's distance to its centroid.

    Runs k-means with several seeds and keeps the lowest-cost model. Initialization samples by partition,
    so the stores are first repartitioned and sorted by id to make the result deterministic.
    """
    profiles_df = checkpoint_rows(hourly_profiles(sales_df, min_lines))
    store_count = profiles_df.count()
    if store_count:
        num_partitions = store_count // _STORES_PER_TASK + 1
        partitioned_df = profiles_df.repartition(
            num_partitions, "store_id"
        ).sortWithinPartitions("store_id")
        features_df = checkpoint_rows(
            partitioned_df.withColumn("features", array_to_vector(col("profile")))
        )
        models = run_concurrently(
            sales_df.sparkSession,
            (partial(_fit_kmeans, features_df, clusters, seed) for seed in _SEEDS),
        )
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
        clustered_df = best_model.transform(features_df).withColumnRenamed(
            "prediction", "cluster_no"
        )
    else:
        clustered_df = profiles_df.withColumn("cluster_no", lit(0))
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        _hourly_array("avg(profile[{hour}])").alias("centre")
    )
    distance = expr(
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b))"
    )
    return lookup(clustered_df, centroids_df, ["cluster_no"], small=True).select(
        "store_id", "line_count", "cluster_no", distance.alias("centre_distance")
    )
