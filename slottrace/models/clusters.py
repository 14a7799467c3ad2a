"""Cluster centers by the time of day at which their patients book."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import array_literal, integer_divide
from slottrace.functions.times import to_local
from slottrace.workspace import materialize

BLOCK_HOURS = 3
BLOCKS_PER_DAY = 24 // BLOCK_HOURS

# K-means has converged once no centroid moves further than this.
CONVERGENCE_TOLERANCE = 0.0004
MAX_PASSES = 500

Profile = list[float]


def build_booking_profiles(first_bookings: DataFrame) -> DataFrame:
    """Count each center's first bookings per three-hour block (London time) as ``block_counts``."""
    block = integer_divide(F.hour(to_local("first_booking")), BLOCK_HOURS)
    counts = F.array(*(F.count_if(F.col("block") == i) for i in range(BLOCKS_PER_DAY)))
    return (
        first_bookings.where("first_booking IS NOT NULL")
        .withColumn("block", block)
        .groupBy("id")
        .agg(counts.alias("block_counts"))
    )


def with_clusters(profiles: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Add each center's ``cluster``, using k-means on ``block_counts`` normalized to proportions.

    Initialization is deterministic and sums are exact, so results don't depend on partitioning. A
    missing or empty cluster is seeded with the profile farthest from all centroids, so every
    cluster is used if there are enough distinct profiles. MLlib's k-means guarantees neither.
    """
    normalize_expr = "transform(block_counts, n -> n / aggregate(block_counts, 0L, (sum, m) -> sum + m))"
    points = materialize(profiles.withColumn("profile", F.expr(normalize_expr)))
    centroids: list[Profile] = []
    for _ in range(MAX_PASSES):
        centroids = _fill_missing_centroids(points, centroids, num_clusters)
        new_centroids = _compute_centroids(points, centroids)
        if len(new_centroids) == len(centroids) and all(
            math.dist(*pair) <= CONVERGENCE_TOLERANCE
            for pair in zip(centroids, new_centroids)
        ):
            break
        centroids = new_centroids
    else:
        raise RuntimeError(f"the clusters did not settle in {MAX_PASSES} passes")
    return points.select(
        *profiles.columns, _nearest_centroid(centroids).alias("cluster")
    )


def _fill_missing_centroids(
    points: DataFrame, centroids: list[Profile], num_clusters: int
) -> list[Profile]:
    while len(centroids) < num_clusters:
        distance = F.array_min(
            _squared_distances(centroids or [[0.0] * BLOCKS_PER_DAY])
        )
        farthest = points.where(distance > 0).orderBy(distance.desc(), "id").first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def _compute_centroids(points: DataFrame, centroids: list[Profile]) -> list[Profile]:
    averages = (
        f"double(avg(cast(profile[{n}] AS decimal(19, 18))))"
        for n in range(BLOCKS_PER_DAY)
    )
    rows = (
        points.groupBy(_nearest_centroid(centroids))
        .agg(F.array(*map(F.expr, averages)))
        .collect()
    )
    return [centroid for _, centroid in sorted(rows)]


def _squared_distances(centroids: list[Profile]) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(array_literal(centroids, "array<double>"), squared_distance_to)


def _nearest_centroid(centroids: list[Profile]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
