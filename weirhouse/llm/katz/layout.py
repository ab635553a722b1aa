"""Hash partitioning of n-grams across the model's shards.

An n-gram is stored as a trie path in reverse word order, so its ancestors are the n-grams it backs off to. The
partition key is a hash of the path up to and including its first infrequent word. This spreads frequent words and
bigrams across all shards, and co-locates every other n-gram with all the n-grams that back off to it.

The exception is lower-order n-grams made up entirely of frequent words. These are *common* to all shards, and each
has an index (its *cell*) in a fixed-size dense array that is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from weirhouse.llm.arrays import lengths_to_offsets, concat_ranges, hash_uint64
from weirhouse.llm.katz.corpus import UNKNOWN_WORD_ID
from weirhouse.llm.katz.forest import TrieForest, unpack


@dataclass(frozen=True)
class ShardLayout:
    """Partitions n-grams of up to ``order`` words into ``shards`` shards. Word IDs below ``frequent`` are frequent."""

    order: int
    shards: int
    frequent: int

    def paths(self, block: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Return the block's tokens lagged by 0 to ``order - 1`` positions.

        Each document is left-padded with unknown words followed by an end token.
        """
        tokens = unpack(block["tokens"])
        lengths = block["lengths"][0].values.to_numpy()
        doc_starts = lengths_to_offsets(lengths)[:-1]
        paths = [tokens]
        for lag in range(1, self.order):
            paths.append(np.roll(tokens, lag))
            paths[lag][
                concat_ranges(doc_starts, np.minimum(lengths, lag - 1))
            ] = UNKNOWN_WORD_ID
        return paths

    def deal(self, paths: Sequence[np.ndarray]) -> tuple[TrieForest, np.ndarray]:
        """Hash-partition the distinct paths into one trie per shard. Return the forest and each path's leaf."""
        keys = hash_uint64(paths[0].view(np.uint64))
        pending = np.flatnonzero(paths[0] < self.frequent)
        for level_words in paths[1:]:
            words = level_words.take(pending)
            keys[pending] = hash_uint64(keys.take(pending) + words.view(np.uint64))
            pending = pending.compress(words < self.frequent)
        return TrieForest.grow((keys % self.shards).view(np.int64), paths)

    def cells(self, forest: TrieForest) -> list[np.ndarray]:
        """Return each node's cell index by level, or -1 for nodes that are not common n-grams."""
        cells: list[np.ndarray] = []
        for level, words in enumerate(forest.words):
            cells.append(np.full(len(words), -1))
            if level < self.order - 1:
                nodes = np.flatnonzero(words < self.frequent)
                parent_cells = (
                    cells[level - 1].take(forest.parents[level].take(nodes))
                    if level
                    else 0
                )
                cells[level][nodes] = np.maximum(
                    parent_cells * self.frequent + words.take(nodes), -1
                )
        return cells

    def dense(self, rows: pa.Table, column: str) -> list[np.ndarray]:
        """Convert sparse ``rows`` keyed by ``level`` and ``cell`` to a dense array for every level except the last."""
        levels, cells, values = (
            rows[name].to_numpy() for name in ("level", "cell", column)
        )
        arrays = [
            np.zeros(self.frequent ** (level + 1), np.int64)
            for level in range(self.order - 1)
        ]
        for level, array in enumerate(arrays):
            array[cells[levels == level]] = values[levels == level]
        return arrays


def with_common(
    values: np.ndarray, cells: np.ndarray, common: np.ndarray
) -> np.ndarray:
    """Return a copy of a level's per-node ``values`` with the entries for common n-grams taken from ``common``."""
    nodes = np.flatnonzero(cells >= 0)
    merged = values.copy()
    merged[nodes] = common.take(cells.take(nodes))
    return merged


def binary_columns_ddl(prefix: str, levels: range) -> str:
    """Return the DDL for one packed binary column per level."""
    return ", ".join(f"{prefix}_{level} binary" for level in levels)
