"""Tests for exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_colliding_columns
from tests.support import assert_same_rows, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.llm.cover_tree import (
    BASE,
    build_cover_tree,
    dual_tree_search,
    exact_top_k,
)
from weirhouse.llm.projected import (
    ProjectedSearch,
    chi_square_quantile,
    nearest_neighbours,
)
from weirhouse.llm.search import TopK, Block

INVALID_VECTORS = [
    (None, [1.0] * 8),
    (900, None),
    (910, [1.0, None]),
    (920, [math.nan] * 8),
    (930, [-math.inf] * 8),
]


def embeddings(spark, rows):
    return with_colliding_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )


def generate_clustered_vectors(count, dimensions, spread):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(20, dimensions))
    return (
        centres[rng.integers(20, size=count)]
        + spread * rng.normal(size=(count, dimensions))
    ).astype("f4")


def reference_top_k(queries, rows, k):
    for query_id, query in dict(queries).items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def top_k_indices(vectors, num_queries, k):
    scores = vectors[:num_queries] @ vectors.T
    scores[np.arange(num_queries), np.arange(num_queries)] = scores.min() - 1
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def blocks(vectors, num_queries):
    return Block(np.arange(num_queries), vectors[:num_queries]), Block(
        np.arange(len(vectors)), vectors
    )


@pytest.fixture
def offers(monkeypatch):
    sizes, original_offer = [], TopK.offer
    monkeypatch.setattr(
        TopK,
        "offer",
        lambda self, *args: sizes.append(len(args[0])) or original_offer(self, *args),
    )
    return sizes


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(400, 3, 0.3).astype(float)
    nodes = [build_cover_tree(points, leaf_size=1)]
    for node in nodes:
        assert (
            np.linalg.norm(points[node.members] - node.centre, axis=1).max()
            <= node.radius
        )
        if node.children:
            assert (node.children[0].centre == node.centre).all()
            assert sorted(
                np.concatenate([child.members for child in node.children])
            ) == sorted(node.members)
            assert all(
                math.dist(a.centre, b.centre) > node.radius / BASE
                for a, b in combinations(node.children, 2)
            )
        nodes += node.children


@pytest.mark.parametrize(
    "dimensions, spread, scale",
    [(2, 1, 2), (8, 0.05, 100), (64, 5, 10), (4, 0.5, 2**27)],
)
def test_dual_tree_search_is_exact_with_ties_and_large_values(
    dimensions, spread, scale
):
    vectors = np.floor(
        generate_clustered_vectors(1500, dimensions, spread).astype(float) * scale
    ).astype(np.int64)
    vectors[::3] = vectors[0]
    assert (
        dual_tree_search(*blocks(vectors, 200), 5, leaf_size=32).rows
        == top_k_indices(vectors, 200, 5)
    ).all()


def test_dual_tree_search_prunes_most_leaf_pairs_in_clustered_data(offers):
    vectors = np.floor(generate_clustered_vectors(2000, 8, 0.02) * 256).astype(np.int64)
    dual_tree_search(*blocks(vectors, 2000), 5, leaf_size=150)
    assert len(offers) < 20 * 20 / 3


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 1, 3.841), (0.95, 16, 26.296), (0.5, 7, 6.346)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize(
    "spread, unit_length, most_verified",
    [(0.1, True, 0.1), (50, True, 0.85), (1, False, 1)],
)
def test_projected_search_stops_early_and_meets_recall_target(
    offers, spread, unit_length, most_verified
):
    vectors = generate_clustered_vectors(6000, 64, spread).astype(float)
    vectors /= (
        np.linalg.norm(vectors, axis=1, keepdims=True)
        if unit_length
        else np.linspace(1, 3, 6000)[:, None]
    )
    neighbours = ProjectedSearch(20)(*blocks(vectors, 100)).rows
    assert (
        np.mean(
            [
                len(set(a) & set(b))
                for a, b in zip(neighbours, top_k_indices(vectors, 100, 20))
            ]
        )
        >= 0.95 * 20
    )
    assert (
        all(len(set(indices)) == 20 for indices in neighbours)
        and sum(offers) < most_verified * 100 * 6000
    )


def test_exact_top_k_handles_multiple_blocks_and_edge_cases(spark):
    rows = [
        *enumerate(generate_clustered_vectors(300, 8, 0.3).tolist()),
        *((400 + n, [2.5] * 8) for n in range(100)),
    ]
    rows += [rows[10], (600, [0.0] * 8), (610, [3.0, -0.001]), (620, [])]
    df = embeddings(spark, rows + INVALID_VECTORS)
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    result_df = exact_top_k(
        df.where(F.col("vec_id") % 10 == 0), df, 5, 256, block_rows=30
    )
    assert_same_rows(
        result_df,
        list(
            reference_top_k(
                [row for row in quantized if row[0] % 10 == 0], quantized, 5
            )
        ),
    )


def test_projected_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.5, 0.25]),
        (4, [0.5, 0.25]),
        (4, [0.5, 0.25]),
        (5, [8.0]),
    ]
    df = embeddings(spark, [*rows, *INVALID_VECTORS, (6, [0.0, -0.0]), (7, [])])
    assert_same_rows(
        nearest_neighbours(df, df, ProjectedSearch(20)),
        list(reference_top_k(rows, rows, 20)),
    )


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    one_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        collect_rows(exact_top_k(empty_df, empty_df, 5, 256))
        == collect_rows(exact_top_k(one_row_df, one_row_df, 5, 256))
        == []
    )
    assert (
        collect_rows(nearest_neighbours(one_row_df, empty_df, ProjectedSearch(5))) == []
    )
