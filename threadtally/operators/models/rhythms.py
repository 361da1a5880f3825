"""Cluster users by time of day, using k-means on their hourly activity distributions.

Spark ML's k-means initialization depends on how the rows are partitioned. This version initializes
from the mean profile of each peak hour and uses integer sums, so results depend only on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero, integer_divide
from threadtally.functions.times import utc_hour
from threadtally.functions.values import nested_literal
from threadtally.sources.scratch import materialize

HOURS_PER_DAY = 24
# Convergence tolerance: the minimum relative gain in the between-cluster sum of squares.
MIN_GAIN = 0.002
# Shares are stored as integer parts per million.
_SHARE_SCALE = 1_000_000


def cluster_hourly_profiles(
    activity: DataFrame, n_clusters: int = 4, min_activities: int = 20
) -> DataFrame:
    """Return ``(actor_id, n_activities, peak_hour, cluster)`` for sufficiently active actors."""
    profiles = materialize(build_hourly_profiles(activity, min_activities))
    centroids = _init_centroids(
        *_compute_group_means(profiles, F.col("peak_hour")), n_clusters
    )
    between_ss = 0.0
    while len(centroids) > 1:
        centroids, sizes = _compute_group_means(profiles, _nearest_centroid(centroids))
        global_mean = np.average(centroids, axis=0, weights=sizes)
        previous_ss = between_ss
        between_ss = sizes @ _squared_distances(centroids, global_mean)
        if between_ss - previous_ss <= MIN_GAIN * between_ss:
            break
    return profiles.withColumn("cluster", _nearest_centroid(centroids)).drop("shares")


def build_hourly_profiles(activity: DataFrame, min_activities: int) -> DataFrame:
    """Compute each actor's activity ``shares`` by UTC hour and peak hour (earliest if tied)."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    counts = F.transform(hours, lambda hour: null_to_zero(F.col("by_hour")[hour]))
    shares = F.transform(
        "counts",
        lambda count: integer_divide(count * _SHARE_SCALE, F.col("n_activities")),
    )
    peak_hour = (F.array_position("counts", F.array_max("counts")) - 1).cast("int")
    return (
        activity.groupBy("actor_id", utc_hour("posted").alias("hour"))
        .count()
        .groupBy("actor_id")
        .agg(F.sum("count").alias("n_activities"), by_hour.alias("by_hour"))
        .where(F.col("n_activities") >= min_activities)
        .withColumn("counts", counts)
        .select(
            "actor_id",
            "n_activities",
            peak_hour.alias("peak_hour"),
            shares.alias("shares"),
        )
    )


def _compute_group_means(
    profiles: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the mean shares and size of each group. There are at most 24 groups."""
    sums = (F.expr(f"sum(shares[{hour}])") for hour in range(HOURS_PER_DAY))
    rows = sorted(profiles.groupBy(group_key).agg(F.count("*"), *sums).collect())
    group_stats = np.array(rows, dtype=float).reshape(-1, HOURS_PER_DAY + 2)
    sizes = group_stats[:, 1]
    return group_stats[:, 2:] / sizes[:, None], sizes


def _init_centroids(
    means: np.ndarray, sizes: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Initialize centroids by merging groups (Ward linkage) until at most ``n_clusters`` remain."""
    while len(sizes) > n_clusters:
        distances = _squared_distances(means[:, None], means[None, :])
        merge_costs = distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        np.fill_diagonal(merge_costs, np.inf)
        pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
        merged_mean = np.average(means[pair], axis=0, weights=sizes[pair])
        means = np.vstack([np.delete(means, pair, axis=0), merged_mean])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return means


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to a row's ``shares``."""
    if len(centroids) <= 1:
        return F.lit(0)

    def build_sort_key(centroid: Column, index: Column) -> Column:
        diffs = F.zip_with("shares", centroid, lambda share, mean: share - mean)
        squared_distance = F.aggregate(
            diffs, F.lit(0).cast("bigint"), lambda acc, diff: acc + diff * diff
        )
        return F.struct(squared_distance, index.alias("number"))

    centroid_array = nested_literal(
        centroids.round().astype(int).tolist(), "array<array<bigint>>"
    )
    return F.array_min(F.transform(centroid_array, build_sort_key)).number


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left - right) ** 2).sum(axis=-1)
