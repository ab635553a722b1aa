"""Exact top-k inner-product search with two cover trees, based on Curtin and Ram, "Dual-tree fast exact max-kernel
search" (2014).

Queries and rows are both indexed, and the two trees are traversed together. For nodes with centres q and r and
covering radii a and b, ``q.r + a|r| + b|q| + ab`` is an upper bound on the score of any pair of their points. A node
pair is pruned when this bound is below the lowest k-th best score among the query node's members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.search import (
    BLOCK_ROWS,
    TopK,
    Block,
    search_in_blocks,
    filter_valid_vectors,
)

BASE = 1.3
LEAF_SIZE = 256

# Relative tolerance added to bounds, so that rounding error never prunes a tie.
_TOLERANCE = 1e-9


@dataclass
class Node:
    """A cover tree node. All ``members`` lie within ``radius`` of ``centre``, which is the first member."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @classmethod
    def around_first(cls, points: np.ndarray, members: np.ndarray) -> Node:
        """Create a leaf node centred on the first member."""
        centre = points[members[0]]
        return cls(
            members,
            centre,
            float(np.linalg.norm(points[members] - centre, axis=1).max()),
        )

    def best_case(self, other: Node) -> float:
        """Return an upper bound on the inner product of any point in this node with any point in ``other``."""
        self_norm = math.sqrt(self.centre @ self.centre)
        other_norm = math.sqrt(other.centre @ other.centre)
        max_norm_product = (self_norm + self.radius) * (other_norm + other.radius)
        return (
            self.centre @ other.centre
            + max_norm_product * (1 + _TOLERANCE)
            - self_norm * other_norm
        )


def build_cover_tree(points: np.ndarray, leaf_size: int = LEAF_SIZE) -> Node:
    """Build a cover tree over ``points`` and return its root.

    A node's children cover it at the next lower power of ``BASE``, and their centres are more than that distance
    apart. The first child keeps its parent's centre. Small children are merged into leaves to cut traversal overhead.
    """
    root = Node.around_first(points, np.arange(len(points)))
    stack = [root]
    while stack:
        node = stack.pop()
        if len(node.members) <= leaf_size:
            continue
        if node.radius:
            scale = BASE ** math.ceil(math.log(node.radius, BASE) - 1 - _TOLERANCE)
            groups = _merge_small_groups(
                _greedy_net(points, node.members, scale), leaf_size
            )
        else:
            groups = np.array_split(
                node.members, math.ceil(len(node.members) / leaf_size)
            )
        node.children = [Node.around_first(points, members) for members in groups]
        stack += node.children
    return root


def dual_tree_search(
    queries: Block, rows: Block, k: int, leaf_size: int = LEAF_SIZE
) -> TopK:
    """Find each query's top ``k`` rows by inner product, excluding its own id. Requires integer vectors."""
    query_vectors = queries.vectors.astype(float)
    row_vectors = rows.vectors.astype(float)
    max_norm_product = (
        np.linalg.norm(query_vectors, axis=1).max()
        * np.linalg.norm(row_vectors, axis=1).max()
    )
    if max_norm_product >= 2.0**62:
        raise OverflowError(
            "Inner products of these vectors may not fit a 64-bit integer"
        )
    # Doubles multiply much faster, and are exact as long as every partial sum is below 2^53.
    left, right = (
        (query_vectors, row_vectors)
        if max_norm_product < 2.0**52
        else (queries.vectors, rows.vectors)
    )

    top_k = TopK(len(query_vectors), k, np.int64(np.iinfo(np.int64).min))
    stack = [
        (
            math.inf,
            build_cover_tree(query_vectors, leaf_size),
            build_cover_tree(row_vectors, leaf_size),
        )
    ]
    while stack:
        upper_bound, query_node, row_node = stack.pop()
        if upper_bound < top_k.kth[query_node.members].min():
            continue
        if query_node.children or row_node.children:
            for query_child in query_node.children or [query_node]:
                # Visit the pair with the highest bound first, since its scores help prune the others.
                pairs = [
                    (query_child.best_case(child), query_child, child)
                    for child in row_node.children or [row_node]
                ]
                stack += sorted(pairs, key=lambda pair: pair[0])
        else:
            scores = (left[query_node.members] @ right[row_node.members].T).astype(
                np.int64
            )
            is_candidate = (
                queries.ids[query_node.members, None] != rows.ids[row_node.members]
            )
            is_candidate &= scores >= top_k.kth[query_node.members, None]
            query_indices, row_indices = np.nonzero(is_candidate)
            top_k.offer(
                query_node.members[query_indices],
                row_node.members[row_indices],
                scores[is_candidate],
            )
    return top_k


def exact_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to ``floor(scale * x)``, and the
    score is the integer inner product. Ties go to the smaller id, and self-matches are excluded. A query gets fewer
    than ``k`` rows only if there are too few candidates. Rows with a null id, a null vector or a null or non-finite
    component are dropped. For duplicate ids and mismatched dimensions see :func:`search_in_blocks`. Other columns
    are ignored.
    """

    def quantize(df: DataFrame) -> DataFrame:
        quantized = F.transform(
            "embedding", lambda component: F.floor(component.cast("double") * scale)
        )
        return filter_valid_vectors(df).withColumn("embedding", quantized)

    return search_in_blocks(
        quantize(queries),
        quantize(rows),
        partial(dual_tree_search, k=k),
        k,
        "long",
        block_rows,
    )


def _greedy_net(
    points: np.ndarray, members: np.ndarray, scale: float
) -> Iterator[np.ndarray]:
    """Greedily partition ``members`` into groups of radius at most ``scale``.

    Each group is centred on its first member, and the centres are more than ``scale`` apart.
    """
    offsets = points[members] - points[members[0]]
    sq_norms, uncovered = np.einsum("ij,ij->i", offsets, offsets), np.ones(
        len(members), bool
    )
    while len(members):
        centre = uncovered.argmax()
        covered = uncovered & (
            sq_norms + sq_norms[centre] - 2 * (offsets @ offsets[centre]) <= scale**2
        )
        covered[centre] = True
        yield members[covered]
        uncovered &= ~covered
        if 2 * uncovered.sum() < len(members):
            members, offsets, sq_norms, uncovered = (
                arr[uncovered] for arr in (members, offsets, sq_norms, uncovered)
            )


def _merge_small_groups(
    groups: Iterator[np.ndarray], leaf_size: int
) -> list[np.ndarray]:
    """Merge groups smaller than ``leaf_size / 16`` into groups of at most ``leaf_size``, keeping the rest as is."""
    buckets: list[list[np.ndarray]] = []
    current_bucket, remaining_capacity = [], 0
    for group in groups:
        if 16 * len(group) >= leaf_size:
            buckets.append([group])
            continue
        if len(group) > remaining_capacity:
            current_bucket, remaining_capacity = [], leaf_size
            buckets.append(current_bucket)
        current_bucket.append(group)
        remaining_capacity -= len(group)
    return [np.concatenate(bucket) for bucket in buckets]
