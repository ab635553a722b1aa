"""Shared vector search utilities: pairing queries and rows in bounded-size blocks, and tracking the top k."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.tasks import arrow_schema, ship_library

BLOCK_ROWS = 32_768


class Block(NamedTuple):
    """A matrix with one vector per row, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray


class TopK:
    """Tracks the ``k`` highest scores and their row indices for each query. Ties go to the lower row index."""

    def __init__(self, num_queries: int, k: int, min_score: np.number) -> None:
        self.scores = np.full((num_queries, k), min_score)
        self.rows = np.full((num_queries, k), -1)

    @property
    def kth(self) -> np.ndarray:
        """The k-th highest score for each query, or ``min_score`` while it has fewer than ``k`` results."""
        return self.scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, row_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top ``k`` with scored (query, row) pairs. Each pair must be offered at most once."""
        is_candidate = scores >= self.kth[query_indices]
        if not is_candidate.any():
            return
        k = self.scores.shape[1]
        affected_queries = np.unique(query_indices[is_candidate])
        query_indices = np.concatenate(
            [query_indices[is_candidate], affected_queries.repeat(k)]
        )
        row_indices = np.concatenate(
            [row_indices[is_candidate], self.rows[affected_queries].ravel()]
        )
        scores = np.concatenate(
            [scores[is_candidate], self.scores[affected_queries].ravel()]
        )
        order = np.lexsort((-row_indices, scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries, side="right")[
                :, None
            ]
            - 1
            - np.arange(k)
        ]
        self.rows[affected_queries], self.scores[affected_queries] = (
            row_indices[top_indices],
            scores[top_indices],
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows where both are non-null and all components are finite."""
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id") & is_finite
    )


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    search: Callable[[Block, Block], TopK],
    k: int,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run ``search`` on every (query block, row block) pair and merge the results into each query's top ``k``.

    Vectors are hash-partitioned into blocks by id, so duplicate vectors spread evenly. Shorter vectors are
    zero-padded. Queries are deduplicated by id, keeping the minimum vector; rows that share an id rank separately.
    """
    spark = rows.sparkSession
    ship_library(spark)
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_row_blocks = math.ceil(
        max(
            rows.count() / block_rows,
            spark.sparkContext.defaultParallelism / num_query_blocks,
        )
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    schema_ddl = f"query_id long, vec_id long, score {score_type}"
    result_schema = arrow_schema(schema_ddl)

    def search_block_pair(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(row_table)):
            return result_schema.empty_table()
        dimensions = max(
            1,
            *(
                pc.max(pc.list_value_length(table["embedding"])).as_py()
                for table in (query_table, row_table)
            ),
        )
        query_block = _block(query_table, dimensions)
        row_block = _block(row_table, dimensions)
        top_k = search(query_block, row_block)
        hit_indices = np.nonzero(top_k.rows >= 0)
        hits = [
            query_block.ids[hit_indices[0]],
            row_block.ids[top_k.rows[hit_indices]],
            top_k.scores[hit_indices],
        ]
        return pa.table(hits, schema=result_schema)

    block_keys = ["query_block", "row_block"]
    blocked_queries = queries.withColumn(
        block_keys[0], hash_to_block(num_query_blocks)
    ).withColumn(block_keys[1], explode_blocks(num_row_blocks))
    blocked_rows = rows.withColumn(
        block_keys[0], explode_blocks(num_query_blocks)
    ).withColumn(block_keys[1], hash_to_block(num_row_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        blocked_queries.groupBy(*block_keys)
        .cogroup(blocked_rows.groupBy(*block_keys))
        .applyInArrow(search_block_pair, schema_ddl)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _block(table: pa.Table, dimensions: int) -> Block:
    table = table.sort_by("vec_id")
    components = pc.list_flatten(table["embedding"]).to_numpy()
    vectors = np.zeros((len(table), dimensions), components.dtype)
    vectors[
        np.arange(dimensions)
        < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    ] = components
    return Block(table["vec_id"].to_numpy(), vectors)
