"""Connected components, using graph contraction in Spark and union-find within a task."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.keyed import left_join_lookup
from weirhouse.llm.tasks import ship_library
from weirhouse.operators.lookup import Snapshot, write_snapshot

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> Snapshot:
    """Assign a component ``label`` to each ``node`` in the edge list ``links`` (``left``, ``right``).

    Each iteration ranks the nodes in a new random order and merges each into its lowest-ranked neighbour, itself
    included, so the graph shrinks geometrically even along chains. High-degree nodes need no skew handling, since
    they only appear in partial aggregations and lookups. Once at most ``edges_per_task`` edges remain, a single task
    finishes with union-find.
    """
    ship_library(links.sparkSession)
    edges, merges = write_snapshot(links, "links"), []
    for seed in count():
        merges.append(write_snapshot(_min_rank_neighbours(edges.rows, seed), "merges"))
        merged = relabel(
            relabel(edges.rows, "left", merges[-1]), "right", merges[-1]
        ).where("left <> right")
        canonical = merged.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges, previous_edges = write_snapshot(canonical.distinct(), "links"), edges
        previous_edges.folder.discard()
        if edges.row_count <= edges_per_task:
            break

    labels = write_snapshot(
        edges.rows.groupBy().applyInArrow(_local_components, "node long, label long"),
        "labels",
    )
    for merge in reversed(merges):
        labels = write_snapshot(relabel(merge.rows, "label", labels), "labels")
    return labels


def relabel(df: DataFrame, column: str, labels: Snapshot) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one."""
    joined = left_join_lookup(
        df.select(F.struct("*").alias("row"), F.col(column).alias("node")),
        labels,
        "node",
    )
    return joined.select(
        F.col("row").withField(column, F.coalesce("label", "node")).alias("row")
    ).select("row.*")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _min_rank_neighbours(links: DataFrame, seed: int) -> DataFrame:
    def with_rank(name: str) -> Column:
        # The first iteration ranks by node id, so a star centred on its smallest node collapses in one step.
        return F.struct(
            (F.xxhash64(name, F.lit(seed)) if seed else F.col(name)).alias("rank"),
            F.col(name).alias("node"),
        )

    min_endpoint = F.least(with_rank("left"), with_rank("right"))
    endpoints = links.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first.node", "first.rank").alias("label")
    )


def _local_components(links: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        [links["left"].to_numpy(), links["right"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoint_indices.reshape(2, -1))
    return pa.table({"node": nodes, "label": nodes[roots]})
