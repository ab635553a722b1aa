"""Tests for lookup joins, skew handling, deduplication and clustering."""

from __future__ import annotations

import random
from datetime import timedelta
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.operators.clustering import k_means
from weirhouse.operators.dedup import deduplicate_locally
from weirhouse.operators.lookup import BROADCAST_BYTES, lookup_join, write_snapshot
from weirhouse.operators.skew import find_hot_values, choose_time_block


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 0, a third are null and the rest are unique."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


def test_find_hot_values(skewed):
    assert find_hot_values(skewed, F.col("key")) == [0]
    assert find_hot_values(skewed.limit(0), F.col("key")) == []


@pytest.mark.parametrize(
    ("cores", "minutes"), [(8, 60), (1000, 20), (4000, 5), (10**6, 1)]
)
def test_time_block_shrinks_as_parallelism_increases(cores, minutes):
    assert choose_time_block(
        MagicMock(**{"sparkContext.defaultParallelism": cores})
    ) == timedelta(minutes=minutes)


def test_deduplicate_locally_keeps_latest_row_per_key_within_partition(skewed):
    df = skewed.withColumn("time", F.timestamp_seconds("id")).coalesce(1)
    expected = [(0, 5997), (None, 5999), *((key, key) for key in range(1, 6000, 3))]
    assert_same_rows(deduplicate_locally(df, ["key"], "time").drop("time"), expected)


def test_write_snapshot_uses_checkpoint_dir_and_reports_size(spark):
    snapshot = write_snapshot(
        spark.range(10).selectExpr("repeat('x', 1000) AS text", "array(id) AS ids"),
        "sample",
    )
    assert snapshot.row_count == 10 and 10_000 < snapshot.size_bytes < 11_000
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in snapshot.rows.inputFiles()
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_lookup_join_matches_left_join(spark, skewed, broadcast_bytes):
    lookup = write_snapshot(
        spark.range(3000).selectExpr("id AS key", "-id AS value"), "lookup"
    )
    expected_df = skewed.join(lookup.rows, "key", "left")
    assert_same_rows(
        lookup_join(skewed, lookup, "key", broadcast_bytes), expected_df.toArrow()
    )


def assign_clusters(spark, points):
    df = create_small_df(
        spark,
        [(index, *point) for index, point in enumerate(points)],
        "name int, x double, y double",
    )
    return [
        cluster
        for *_, cluster in sorted(
            collect_rows(k_means(df, ["x", "y"], 4, ["x", "name"], tolerance=0))
        )
    ]


def test_k_means_matches_lloyds_algorithm_with_quantile_initialization(spark):
    points = np.random.default_rng(4).normal(size=(103, 2)) * [1, 50]
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    labels, previous_labels = np.empty(len(points), int), None
    for cluster_id, indices in enumerate(np.array_split(np.argsort(points[:, 0]), 4)):
        labels[indices] = cluster_id
    while not np.array_equal(labels, previous_labels):
        centroids = np.array(
            [scaled[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        labels, previous_labels = ((scaled[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1), labels
    assert assign_clusters(spark, points.tolist()) == labels.tolist()


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(0.1, 5.0)] * 7,
        [(0.1, 5.0), (0.3, 5.0)] * 3,
        [(0.1, 0.0)] * 20 + [(0.1, y) for y in (1, 2, 9)],
    ],
)
def test_k_means_uses_one_cluster_per_distinct_point_up_to_k(spark, points):
    assert len(set(assign_clusters(spark, points))) == len(set(points))
