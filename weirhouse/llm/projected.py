"""Approximate maximum inner-product search using random projections, based on Sun et al., "SRS" (2014).

Vectors are mapped onto a sphere, where the largest inner product is the smallest distance, and projected onto a few
Gaussian directions. These are 2-stable: a projected squared distance is the true one times a chi-square variable.
A kd-tree retrieves each query's projected neighbours at increasing radii, and the candidates are scored on the
original vectors. A query terminates once any row closer than its k-th best would have been found with the
requested confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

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

_LEAF_SIZE = 128
_QUERIES_PER_TILE = 2048
_COMPONENTS_PER_PRODUCT = 2**16
_SHELLS = 14


class KdTree:
    """A kd-tree that splits at the median of the widest dimension and stores each node's bounding box."""

    def __init__(self, points: np.ndarray, indices: np.ndarray | None = None) -> None:
        indices = np.arange(len(points)) if indices is None else indices
        node_points = points[indices]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._halves: list[KdTree] = []
        if len(indices) > _LEAF_SIZE:
            sorted_indices = indices[
                np.argsort(
                    node_points[:, np.argmax(self._high - self._low)], kind="stable"
                )
            ]
            self._halves = [
                KdTree(points, child_indices)
                for child_indices in np.array_split(sorted_indices, 2)
            ]
        else:
            self._members, self._points = indices, node_points

    def within(
        self, queries: np.ndarray, sq_radii: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, point indices and their pairwise squared distances for each leaf in range.

        A query in ``query_indices`` is included if the leaf's bounding box is within its squared search radius.
        """
        query_points = queries[query_indices]
        box_deltas = query_points - np.clip(query_points, self._low, self._high)
        in_range = (
            np.einsum("ij,ij->i", box_deltas, box_deltas) <= sq_radii[query_indices]
        )
        if not in_range.any():
            return
        for child in self._halves:
            yield from child.within(queries, sq_radii, query_indices[in_range])
        if not self._halves:
            query_points = query_points[in_range]
            sq_distances = query_points @ (-2 * self._points.T)
            sq_distances += (query_points**2).sum(axis=1)[:, None]
            sq_distances += (self._points**2).sum(axis=1)
            yield query_indices[in_range], self._members, sq_distances


@dataclass(frozen=True)
class ProjectedSearch:
    """Finds each of a query's true ``k`` nearest neighbours with probability at least ``confidence``."""

    k: int
    dimensions: int = 16
    confidence: float = 0.95
    seed: int = 0

    def __call__(self, queries: Block, rows: Block) -> TopK:
        query_vectors = queries.vectors.astype(float)
        row_vectors = rows.vectors.astype(float)
        query_norms = np.linalg.norm(query_vectors, axis=1)
        row_norms = np.linalg.norm(row_vectors, axis=1)
        max_norm = row_norms.max()
        directions = np.random.default_rng(self.seed).normal(
            size=(1 + row_vectors.shape[1], self.dimensions)
        )
        extra_coords = np.sqrt(1 - (row_norms / max_norm) ** 2)
        projected_queries = _snap_to_grid(
            query_vectors @ directions[1:] / query_norms[:, None]
        )
        tree = KdTree(
            _snap_to_grid(
                row_vectors @ directions[1:] / max_norm
                + np.outer(extra_coords, directions[0])
            )
        )

        top_k = TopK(len(query_vectors), self.k, np.float64(-math.inf))
        quantile = chi_square_quantile(self.confidence, self.dimensions)

        def compute_stopping_distance() -> np.ndarray:
            """Return the projected squared distance beyond which each query passes the chi-square stopping test."""
            return quantile * np.maximum(
                2 - 2 * top_k.kth / (query_norms * max_norm), 1e-9
            )

        searched_sq_radii = np.full(len(query_vectors), -1.0)
        for max_sq_radius in [
            *(4 * quantile / 2.0 ** np.arange(_SHELLS, -1, -1)),
            math.inf,
        ]:
            sq_radii = np.minimum(max_sq_radius, compute_stopping_distance())
            active = np.flatnonzero(sq_radii > searched_sq_radii)
            for start in range(0, len(active), _QUERIES_PER_TILE):
                for query_indices, row_indices, sq_distances in tree.within(
                    projected_queries, sq_radii, active[start:][:_QUERIES_PER_TILE]
                ):
                    i, j = np.nonzero(
                        (sq_distances > searched_sq_radii[query_indices, None])
                        & (sq_distances <= sq_radii[query_indices, None])
                    )
                    _score_candidates(
                        query_indices[i],
                        row_indices[j],
                        Block(queries.ids, query_vectors),
                        Block(rows.ids, row_vectors),
                        top_k,
                    )
            searched_sq_radii = np.maximum(searched_sq_radii, sq_radii)
        return top_k


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    search: ProjectedSearch,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``, and every row is indexed. The score is the inner product of
    the original vectors in double precision. Ties go to the smaller id, a query never matches its own id, and it
    gets fewer than ``k`` results only if there are no more rows. Rows with a null id, a null or zero vector, or a
    null or non-finite component are excluded. See :func:`search_in_blocks` for duplicate ids and mismatched
    dimensions. Other columns are ignored.
    """

    def filter_nonzero(df: DataFrame) -> DataFrame:
        return filter_valid_vectors(df).where(
            F.exists("embedding", lambda component: component != 0)
        )

    return search_in_blocks(
        filter_nonzero(queries),
        filter_nonzero(rows),
        search,
        search.k,
        "double",
        block_rows,
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        # Series expansion of the regularised lower incomplete gamma function.
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 60))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _snap_to_grid(projections: np.ndarray) -> np.ndarray:
    """Quantise projections so that squared distances are exact and each pair falls in exactly one radius interval."""
    return np.rint(projections * 2**18) / 2**18


def _score_candidates(
    query_indices: np.ndarray,
    row_indices: np.ndarray,
    queries: Block,
    rows: Block,
    top_k: TopK,
) -> None:
    not_self_match = queries.ids[query_indices] != rows.ids[row_indices]
    query_indices = query_indices[not_self_match]
    row_indices = row_indices[not_self_match]
    scores = np.empty(not_self_match.sum())
    batch_size = max(1, _COMPONENTS_PER_PRODUCT // rows.vectors.shape[1])
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.vectors.take(query_indices[batch], 0),
            rows.vectors.take(row_indices[batch], 0),
        )
    top_k.offer(query_indices, row_indices, scores)
