"""Deterministic k-means, initialised by splitting sorted rows into equal-sized buckets.

MLlib's ``KMeans`` picks its initial centroids at random, so its result depends on how the input is partitioned.
Initialising from a sort order gives the same clusters every time. Lloyd's algorithm never increases the
squared error, so the result is never worse than the initial split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.lookup import write_snapshot

Centroids = dict[int, list[float]]

# Squared distances below this are floating-point noise.
_DISTANCE_EPSILON = 1e-20


def k_means(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    start_order: Sequence[str],
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a ``cluster`` column, from 0 to ``k - 1``, using Euclidean distance over the standardised ``features``.

    Converges when the fraction of rows closer to another cluster's centroid than to their own is at most
    ``tolerance``. Each iteration is a single aggregation that returns ``k`` rows.
    """
    indexed = df.orderBy(*start_order).withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    snapshot = write_snapshot(
        indexed,
        "points",
        means=F.array(*map(F.avg, features)),
        deviations=F.array(*map(F.stddev_pop, features)),
    )
    if not snapshot.row_count:
        return snapshot.rows.select(*df.columns, F.lit(0).alias("cluster"))

    scaled_cols = [f"_axis_{index}" for index in range(len(features))]
    scaling_params = zip(
        scaled_cols, features, snapshot.metrics["means"], snapshot.metrics["deviations"]
    )
    points = snapshot.rows.withColumns(
        {
            scaled_col: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for scaled_col, name, mean, stddev in scaling_params
        }
    )

    assignment = _initial_clusters(points, snapshot.row_count, k)
    centroids, _ = _compute_centroids(points, scaled_cols, assignment, assignment)
    while True:
        new_centroid = (
            _farthest_point(points, scaled_cols, centroids)
            if len(centroids) < k
            else None
        )
        if new_centroid:
            centroids[min(set(range(k)) - set(centroids))] = new_centroid
        new_assignment = _nearest_centroid(scaled_cols, centroids)["cluster"]
        centroids, reassigned_count = _compute_centroids(
            points, scaled_cols, new_assignment, assignment
        )
        if not new_centroid and reassigned_count <= tolerance * snapshot.row_count:
            return points.select(*df.columns, assignment.alias("cluster"))
        assignment = new_assignment


def _initial_clusters(points: DataFrame, row_count: int, k: int) -> Column:
    """Return each row's bucket index when the sorted rows are split evenly into ``k`` buckets, larger ones first."""
    partition_stats = (
        points.groupBy("_slice")
        .agg(F.min("_serial"), F.count("*"))
        .drop("_slice")
        .collect()
    )
    bucket_starts = [
        bucket * (row_count // k) + min(bucket, row_count % k) for bucket in range(1, k)
    ]
    bucket, row_offset = F.lit(0), 0
    for first_id, size in sorted(partition_stats):
        for start in bucket_starts:
            if row_offset <= start < row_offset + size:
                bucket += (F.col("_serial") >= first_id + start - row_offset).cast(
                    "int"
                )
        row_offset += size
    return bucket


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the nearest centroid as a struct of squared ``distance`` and ``cluster``."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = " + ".join(
            f"pow({feature} - double('{value!r}'), 2)"
            for feature, value in zip(features, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _compute_centroids(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[Centroids, int]:
    """Return the centroids under ``assignment`` and the number of rows reassigned since ``previous_assignment``."""
    cluster_stats = (
        points.withColumns({"_cluster": assignment, "_earlier": previous_assignment})
        .groupBy("_cluster")
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.expr("count_if(_cluster != _earlier)").alias("moved"),
        )
        .collect()
    )
    return {row["_cluster"]: row["mean"] for row in cluster_stats}, sum(
        row["moved"] for row in cluster_stats
    )


def _farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or ``None`` if every point coincides with a centroid."""
    distance = _nearest_centroid(features, centroids)["distance"]
    farthest = (
        points.where(distance > _DISTANCE_EPSILON)
        .orderBy(distance.desc(), *features)
        .select(*features)
        .first()
    )
    return farthest and list(farthest)
