"""Fit a Katz back-off model in two shuffles: n-grams by shard for counting, then partial sums by context shard."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.katz.corpus import (
    UNKNOWN_WORD_ID,
    Corpus,
    CountOfCounts,
    BucketedTable,
)
from weirhouse.llm.katz.discounts import MAX_DISCOUNTED, Discounts, backoff_weights
from weirhouse.llm.katz.forest import TrieForest, pack, unpack
from weirhouse.llm.katz.layout import ShardLayout, binary_columns_ddl, with_common
from weirhouse.llm.katz.scoring import KatzModel, ModelSummary
from weirhouse.llm.tasks import map_rows

SHARD_TOKENS = 1_000_000
COMMON_CELLS = 2**20


def fit(
    corpus: Corpus,
    order: int,
    shard_tokens: int = SHARD_TOKENS,
    common_cells: int = COMMON_CELLS,
) -> KatzModel:
    """Fit a model on all n-grams of up to ``order`` words in the training documents, without pruning.

    The probability mass discounted from unigrams goes to a single unknown word, which gets all the mass if there
    is no training data. ``shard_tokens`` and ``common_cells`` control task and broadcast size and do not affect scores.
    """
    if order < 2:
        raise ValueError("A back-off model needs an order of 2 or more")
    sc = corpus.blocks.sparkSession.sparkContext
    frequencies = corpus.frequencies
    num_shards = max(
        sc.defaultParallelism, math.ceil(frequencies.tokens / shard_tokens)
    )
    layout = ShardLayout(order, num_shards, int(common_cells ** (1 / (order - 1))))
    ngrams_ddl = f"shard long, {binary_columns_ddl('words', range(order))}"
    counts_ddl = f"{ngrams_ddl}, {binary_columns_ddl('counts', range(1, order))}"

    stats_ddl = f"{_stats_column_ddl('spectrum', 'count', 'grams')}, {_stats_column_ddl('common', 'cell', 'count')}"
    partials_df = map_rows(
        corpus.blocks, partial(_count_in_block, layout), f"{ngrams_ddl}, counts binary"
    )
    merged_df = partials_df.groupBy("shard").applyInArrow(
        lambda rows: _merge_counts(layout, rows), f"{counts_ddl}, {stats_ddl}"
    )
    counts_table = BucketedTable.write(merged_df, "shard", "ngram_counts")
    global_counts = sc.broadcast(
        _GlobalCounts.of(counts_table.rows, layout, frequencies)
    )

    counts_df = counts_table.rows.drop("spectrum", "common")
    sums_ddl = f"shard long, {binary_columns_ddl('words', range(order - 1))}, freed binary, lower_kept binary"
    partials_df = map_rows(
        counts_df, lambda shard: global_counts.value.sum_by_context(shard), sums_ddl
    )
    weighted = counts_df.groupBy("shard").cogroup(partials_df.groupBy("shard"))
    weights_ddl = f"{binary_columns_ddl('backoffs', range(order - 1))}, {_stats_column_ddl('common', 'cell', 'freed', 'lower_kept')}"
    weighted = weighted.applyInArrow(
        lambda shard, rows: global_counts.value.weigh(shard, rows),
        f"{counts_ddl}, {weights_ddl}",
    )
    ngrams_df = BucketedTable.write(weighted, "shard", "ngrams").rows
    counts_table.folder.discard()

    summary = global_counts.value.summary(
        ngrams_df.select(F.inline("common")).toArrow()
    )
    return KatzModel(ngrams_df.drop("common"), sc.broadcast(summary))


def _stats_column_ddl(name: str, *fields: str) -> str:
    """Return the DDL for an array column that holds a shard's per-level statistics."""
    return f"{name} array<struct<{', '.join(f'{field}: long' for field in ('level', *fields))}>>"


def _build_stats_array(
    fields: Sequence[str], stats_by_level: dict[int, Sequence[np.ndarray]]
) -> pa.Array:
    columns = np.hstack(
        [
            [np.full(len(arrays[0]), level), *arrays]
            for level, arrays in stats_by_level.items()
        ]
    )
    return pa.ListArray.from_arrays(
        [0, columns.shape[1]], pa.StructArray.from_arrays(columns, ["level", *fields])
    )


def _count_in_block(layout: ShardLayout, block: pa.RecordBatch) -> dict:
    is_training = np.repeat(
        block["is_training"][0].as_py(), block["lengths"][0].as_py()
    )
    forest, leaves = layout.deal([words[is_training] for words in layout.paths(block)])
    counts = forest.per_tree(layout.order - 1, np.bincount(leaves))
    return {"shard": forest.trees(), **forest.columns(), "counts": counts}


def _merge_counts(layout: ShardLayout, partial_counts: pa.Table) -> pa.Table:
    """Merge a shard's partial n-gram counts.

    Counts of common n-grams go to the ``common`` column and are stored as zero in the trie. Padded paths, which
    extend past the start of a document, are also stored as zero.
    """
    forest, nodes = TrieForest.read(partial_counts, layout.order).merged()
    columns = {"shard": partial_counts["shard"][:1], **forest.columns()}
    count_of_counts = {}
    common = {}
    counts = unpack(partial_counts["counts"])
    cells = layout.cells(forest)
    for level in reversed(range(1, layout.order)):
        counts = forest.totals(level, nodes, counts)
        nodes = forest.parents[level]
        valid_counts = np.where(forest.words[level] == UNKNOWN_WORD_ID, 0, counts)
        is_common = cells[level] >= 0
        local_counts = np.where(is_common, 0, valid_counts)
        columns[f"counts_{level}"] = pack(local_counts)
        count_of_counts[level] = np.unique(
            local_counts[local_counts <= MAX_DISCOUNTED + 1], return_counts=True
        )
        common[level] = cells[level][is_common], valid_counts[is_common]
    stats = {
        "spectrum": _build_stats_array(["count", "grams"], count_of_counts),
        "common": _build_stats_array(["cell", "count"], common),
    }
    return pa.table(columns | stats)


@dataclass(frozen=True)
class _GlobalCounts:
    """Corpus-wide count statistics, with methods that derive the back-off weights from them."""

    layout: ShardLayout
    frequencies: CountOfCounts
    discounts: list[Discounts]
    common_counts: list[np.ndarray]

    @classmethod
    def of(
        cls, shards_df: DataFrame, layout: ShardLayout, frequencies: CountOfCounts
    ) -> _GlobalCounts:
        common_df = (
            shards_df.select(F.inline("common"))
            .groupBy("level", "cell")
            .agg(F.sum("count").alias("count"))
        )
        counts = [
            frequencies.of(np.arange(layout.frequent)),
            *layout.dense(common_df.toArrow(), "count")[1:],
        ]
        count_of_counts = [Counter(dict(zip(frequencies.counts, frequencies.words)))]
        count_of_counts += [
            *(Counter(level_counts.tolist()) for level_counts in counts[1:]),
            Counter(),
        ]
        for level, count, num_ngrams in (
            shards_df.select(F.inline("spectrum"))
            .groupBy("level", "count")
            .sum("grams")
            .collect()
        ):
            count_of_counts[level][count] += num_ngrams
        return cls(layout, frequencies, list(map(Discounts, count_of_counts)), counts)

    def sum_by_context(self, shard: pa.RecordBatch) -> dict:
        """Aggregate a shard's n-grams into partial sums per context. Shorter contexts are padded with unknown words."""
        order = self.layout.order
        forest, cells, counts = self._read(shard)
        parts = []
        for level in range(1, order):
            path_nodes = forest.lineage(
                level, np.flatnonzero((cells[level] < 0) & (counts[level] > 0))
            )
            words = [
                forest.words[depth][path_nodes[depth]] for depth in range(1, level + 1)
            ]
            padding = [np.full(len(path_nodes[0]), UNKNOWN_WORD_ID)] * (
                order - 1 - level
            )
            freed = self.discounts[level].freed(counts[level][path_nodes[level]])
            lower_kept = self.discounts[level - 1].kept(
                counts[level - 1][path_nodes[level - 1]]
            )
            parts.append([*words, *padding, freed, lower_kept])
        *paths, freed, lower_kept = map(np.concatenate, zip(*parts))
        contexts, leaves = self.layout.deal(paths)
        sums = {
            name: contexts.per_tree(
                order - 2, contexts.totals(order - 2, leaves, values)
            )
            for name, values in (("freed", freed), ("lower_kept", lower_kept))
        }
        return {"shard": contexts.trees(), **contexts.columns(), **sums}

    def weigh(self, shard: pa.Table, partial_sums: pa.Table) -> pa.Table:
        """Return the shard with back-off weights for its contexts and the sums it received for common contexts."""
        forest, _, counts = self._read(shard)
        contexts, nodes = TrieForest.read(partial_sums, self.layout.order - 1).merged()
        shard_nodes = forest.find(contexts)
        cells = self.layout.cells(contexts)
        columns = {
            name: shard[name] if len(shard) else [b""] for name in shard.column_names
        }
        columns["shard"] = (shard if len(shard) else partial_sums)["shard"][:1]
        sums, common = [
            unpack(partial_sums["freed"]),
            unpack(partial_sums["lower_kept"]),
        ], {}
        for level in reversed(range(self.layout.order - 1)):
            sums = [contexts.totals(level, nodes, values) for values in sums]
            is_padding = contexts.words[level] == UNKNOWN_WORD_ID
            is_context = (sums[0] > 0) & ~is_padding
            is_common, is_local = is_context & (cells[level] >= 0), is_context & (
                cells[level] < 0
            )
            freed, lower_kept = (
                forest.totals(level, shard_nodes[level][is_local], values[is_local])
                for values in sums
            )
            lower_counts = (
                counts[level - 1][forest.parents[level]]
                if level
                else np.full(len(freed), self.frequencies.tokens)
            )
            columns[f"backoffs_{level}"] = pack(
                backoff_weights(freed, counts[level], lower_kept, lower_counts)
            )
            common[level] = [array[is_common] for array in (cells[level], *sums)]
            nodes, sums = contexts.parents[level][is_padding], [
                values[is_padding] for values in sums
            ]
        return pa.table(
            columns
            | {"common": _build_stats_array(["cell", "freed", "lower_kept"], common)}
        )

    def summary(self, context_sums: pa.Table) -> ModelSummary:
        """Add the common n-grams to the shards' ``context_sums`` and compute back-off weights for common contexts."""
        num_frequent = self.layout.frequent
        counts = self.common_counts
        freed = self.layout.dense(context_sums, "freed")
        lower_kept = self.layout.dense(context_sums, "lower_kept")
        for level in range(1, len(counts)):
            counts_by_context = counts[level].reshape(num_frequent, -1)
            lower_discounted = (
                self.discounts[level - 1]
                .kept(counts[level - 1])
                .repeat(num_frequent)
                .reshape(num_frequent, -1)
            )
            freed[level - 1] += (
                self.discounts[level].freed(counts_by_context).sum(axis=0)
            )
            lower_kept[level - 1] += lower_discounted.sum(
                axis=0, where=counts_by_context > 0
            )
        lower_counts = [
            np.repeat(level_counts, num_frequent)
            for level_counts in (self.frequencies.tokens, *counts[:-1])
        ]
        weights = list(map(backoff_weights, freed, counts, lower_kept, lower_counts))
        return ModelSummary(
            self.layout, self.frequencies, self.discounts, counts, weights
        )

    def _read(
        self, shard: pa.Table | pa.RecordBatch
    ) -> tuple[TrieForest, list[np.ndarray], list[np.ndarray]]:
        """Decode a shard into its n-gram trie, cell indices and corpus-wide counts."""
        forest = TrieForest.read(shard, self.layout.order)
        cells = self.layout.cells(forest)
        counts = [self.frequencies.of(forest.words[0])]
        counts += [
            unpack(shard[f"counts_{level}"]) for level in range(1, self.layout.order)
        ]
        return (
            forest,
            cells,
            [*map(with_common, counts, cells, self.common_counts), counts[-1]],
        )
