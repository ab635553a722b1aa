"""Exact Hamming-distance self-join of 64-bit fingerprints with vantage-point trees.

Each internal node splits its fingerprints at their median distance from a vantage point. By the triangle inequality,
a query needs the other subtree only if it lies within the search radius of that boundary. The top levels are fitted
on a sample and partition the fingerprints into shards: each has one home shard and is replicated to shards that its
search radius overlaps. Each shard builds the rest of the tree in its own task.

Distances over all 64 bits concentrate around 32, so at radius 4 two thirds of queries would search both subtrees.
However, a pair within that radius differs by at most 1 in some third of the bits. One tree is therefore built per
third, and its nodes can split on those bits with the smaller radius. Together, the trees find every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.components import union_sets
from weirhouse.llm.tasks import ship_library
from weirhouse.operators.lookup import Snapshot

TREES = 3
SHARD_SIZE = 250_000
MAX_SAMPLE = 4_000_000

_SAMPLE_PER_SHARD = 32
_LEAF_SIZE = 192
_PROBES, _VANTAGES = 128, 8
_QUERIES_PER_TILE = 4096


class HammingBound(NamedTuple):
    """A bit mask and the maximum Hamming distance of a matching pair over those bits."""

    mask: np.uint64
    radius: int

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the Hamming distance over the masked bits."""
        return np.bitwise_count((left ^ right) & self.mask)


class _SplitNode(NamedTuple):
    gauge: HammingBound
    vantage: np.uint64
    median: int
    inner: _SplitNode | int
    outer: _SplitNode | int


class VantageTree:
    """A vantage-point tree over distinct fingerprints. ``leaves`` holds the fingerprint indices of each leaf."""

    def __init__(
        self, points: np.ndarray, bounds: Sequence[HammingBound], leaf_size: int
    ) -> None:
        self.leaves: list[np.ndarray] = []
        rng = np.random.default_rng(0)

        def build_subtree(indices: np.ndarray) -> _SplitNode | int:
            if len(indices) <= leaf_size:
                self.leaves.append(indices)
                return len(self.leaves) - 1
            bound, vantage, median = _best_split(points[indices[:_PROBES]], bounds)
            is_inner = bound.distance(points[indices], vantage) <= median
            return _SplitNode(
                bound,
                vantage,
                median,
                build_subtree(indices[is_inner]),
                build_subtree(indices[~is_inner]),
            )

        self._root = build_subtree(rng.permutation(len(points)))

    def route(
        self, queries: np.ndarray, *, overlap: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of queries that fall in it or, with ``overlap``, may have a match in it."""
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if isinstance(node, int):
                yield node, query_indices
                continue
            distance = node.gauge.distance(queries[query_indices], node.vantage)
            margin = node.gauge.radius if overlap else 0
            children = (node.inner, distance <= node.median + margin), (
                node.outer,
                distance + margin > node.median,
            )
            stack += [
                (child, query_indices[mask]) for child, mask in children if mask.any()
            ]


def find_spanning_edges(
    fingerprints: Snapshot, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``left``, ``right``) spanning the connected components formed by pairs within ``radius`` bits.

    ``fingerprints`` must have distinct longs in ``fingerprint``. Each shard emits at most one edge per fingerprint,
    so a dense cluster yields no more rows than it has members. The routing trees are fitted on at most
    ``MAX_SAMPLE`` fingerprints; sampling affects only shard balance.
    """
    spark = fingerprints.rows.sparkSession
    df = fingerprints.rows.select("fingerprint")
    ship_library(spark)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(fingerprints.row_count / shard_size),
    )
    sample_size = min(num_shards * _SAMPLE_PER_SHARD, MAX_SAMPLE)
    sample_df = df.where(
        F.pmod(
            F.xxhash64("fingerprint"),
            math.ceil((fingerprints.row_count + 1) / sample_size),
        )
        == 0
    )
    sample = np.sort(
        sample_df.limit(MAX_SAMPLE).toArrow()["fingerprint"].to_numpy()
    ).view(np.uint64)
    leaf_size = max(1, 3 * len(sample) // (2 * num_shards))
    routing_trees = spark.sparkContext.broadcast(
        [
            VantageTree(sample, _hamming_bounds(n, radius), leaf_size)
            for n in range(TREES)
        ]
    )

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for tree_id, tree in enumerate(routing_trees.value):
                shard_ids, indices, is_home = _route_to_shards(tree, points)
                columns = [
                    shard_ids * TREES + tree_id,
                    batch["fingerprint"].take(indices),
                    is_home,
                ]
                yield pa.record_batch(
                    columns, names=["shard", "fingerprint", "is_home"]
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        points = shard["fingerprint"].to_numpy()
        bounds = _hamming_bounds(shard["shard"][0].as_py() % TREES, radius)
        roots = _label_components(
            points.view(np.uint64),
            np.flatnonzero(shard["is_home"].to_numpy()),
            bounds,
            radius,
        )
        is_non_root = roots != np.arange(len(roots))
        return pa.table(
            {"left": points[roots[is_non_root]], "right": points[is_non_root]}
        )

    sharded_df = df.mapInArrow(
        assign_shards, "shard long, fingerprint long, is_home boolean"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        find_shard_edges, "left long, right long"
    )


def _hamming_bounds(tree_id: int, radius: int) -> list[HammingBound]:
    """Return bounds for this tree's bits and for all bits, using the smallest radii that together cover every match."""
    tree_mask = sum(1 << bit for bit in range(tree_id, 64, TREES))
    return [
        HammingBound(np.uint64(tree_mask), max(0, (radius - tree_id) // TREES)),
        HammingBound(~np.uint64(0), radius),
    ]


def _best_split(
    sample: np.ndarray, bounds: Sequence[HammingBound]
) -> tuple[HammingBound, np.uint64, int]:
    """Choose the bound, vantage point and median that minimize the points scanned per query, based on ``sample``."""
    candidates = []
    for bound in bounds:
        distances = bound.distance(sample[-_VANTAGES:, None], sample)
        raw_medians = np.sort(distances, axis=1)[:, [len(sample) // 2]].astype(int)
        medians = (
            raw_medians
            - (
                (distances < raw_medians).mean(1) + (distances <= raw_medians).mean(1)
                > 1
            )[:, None]
        )
        inner_fraction = (distances <= medians).mean(1)
        scan_fraction = inner_fraction * (distances <= medians + bound.radius).mean(1)
        scan_fraction += (1 - inner_fraction) * (
            distances > medians - bound.radius
        ).mean(1)
        # Nothing can be pruned in a dense cluster, so prefer the most balanced split.
        costs = scan_fraction + (inner_fraction - 0.5) ** 2
        best = costs.argmin()
        candidates.append(
            (costs[best], bound, sample[-_VANTAGES:][best], int(medians[best, 0]))
        )
    return min(candidates)[1:]


def _route_to_shards(
    tree: VantageTree, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shard ids, point indices and home-shard flags. Of any two shards, only the higher id needs replicas."""
    home_shards = np.empty(len(points), np.int64)
    for shard, members in tree.route(points, overlap=False):
        home_shards[members] = shard
    indices_by_shard = {
        shard: query_indices[home_shards[query_indices] <= shard]
        for shard, query_indices in tree.route(points, overlap=True)
    }
    shard_ids = np.repeat(
        list(indices_by_shard), list(map(len, indices_by_shard.values()))
    )
    indices = np.concatenate([*indices_by_shard.values()])
    return shard_ids, indices, home_shards[indices] == shard_ids


def _label_components(
    points: np.ndarray,
    home_indices: np.ndarray,
    bounds: Sequence[HammingBound],
    radius: int,
) -> np.ndarray:
    """Query a tree of the shard's home points with all points; return the smallest index in each point's component."""
    tree = VantageTree(points[home_indices], bounds, _LEAF_SIZE)
    roots = np.arange(len(points))
    edge_buffer, num_buffered = [], 0
    for leaf, query_indices in tree.route(points, overlap=True):
        members = home_indices[tree.leaves[leaf]]
        for start in range(0, len(query_indices), _QUERIES_PER_TILE):
            tile = query_indices[start : start + _QUERIES_PER_TILE]
            is_match = np.bitwise_count(points[tile, None] ^ points[members]) <= radius
            row, column = np.divmod(np.flatnonzero(is_match), max(1, len(members)))
            pairs = np.stack([tile[row], members[column]])
            edge_buffer.append(pairs[:, roots[pairs[0]] != roots[pairs[1]]])
            num_buffered += edge_buffer[-1].shape[1]
            if num_buffered > len(points):
                union_sets(roots, *np.hstack(edge_buffer))
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        union_sets(roots, *np.hstack(edge_buffer))
    return roots
