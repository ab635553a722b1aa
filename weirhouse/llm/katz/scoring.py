"""Score documents with a Katz model: look up each block's distinct n-grams in the shards, then score each token."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from weirhouse.llm.arrays import lengths_to_offsets
from weirhouse.llm.katz.corpus import Corpus, CountOfCounts
from weirhouse.llm.katz.discounts import UNIT, Discounts, decode_log_weights
from weirhouse.llm.katz.forest import TrieForest, unpack
from weirhouse.llm.katz.layout import ShardLayout, binary_columns_ddl, with_common
from weirhouse.llm.tasks import map_rows

_SCORES_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class ModelSummary:
    """The part of a model that is broadcast to every task: discounts, and counts and weights of common n-grams."""

    layout: ShardLayout
    frequencies: CountOfCounts
    discounts: list[Discounts]
    common_counts: list[np.ndarray]
    common_backoffs: list[np.ndarray]

    def evaluate(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block's documents using the lookup responses from the shards."""
        nodes, counts, backoffs = self._look_up(block, responses.sort_by("shard"))
        num_tokens = self.frequencies.tokens
        words_per_count = self.frequencies.words
        unknown_prob = (
            self.discounts[0].freed(self.frequencies.counts)
            @ words_per_count
            / (UNIT * num_tokens)
            if num_tokens
            else 1
        )

        def log_probability(level: int, positions: np.ndarray) -> np.ndarray:
            """Return the log10 probability of the tokens at ``positions`` given the preceding ``level`` tokens.

            Each context is the n-gram already looked up for the previous token.
            """
            ngram_counts = counts[level].take(nodes[level].take(positions))
            result = np.empty(len(positions))
            seen = np.flatnonzero(ngram_counts > 0)
            unseen = np.flatnonzero(ngram_counts == 0)
            if level:
                contexts = nodes[level - 1].take(positions - 1)
                weights = decode_log_weights(backoffs[level - 1].take(contexts[unseen]))
                result[unseen] = log_probability(level - 1, positions[unseen]) + weights
                context_counts = counts[level - 1].take(contexts[seen])
            else:
                result[unseen], context_counts = math.log10(unknown_prob), num_tokens
            result[seen] = np.log10(
                self.discounts[level].kept(ngram_counts[seen]) / (UNIT * context_counts)
            )
            return result

        unigram_scores = np.log10(
            (counts[0] + 0.5) / (num_tokens + 0.5 * (words_per_count.sum() + 1))
        )
        lengths = block["lengths"][0].values
        sum_by_document = partial(
            np.add.reduceat, indices=lengths_to_offsets(lengths.to_numpy())[:-1]
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "is_training": block["is_training"][0].values,
                "n_tokens": lengths,
                "n_known": sum_by_document(np.sign(counts[0]).take(nodes[0])),
                "unigram_score": sum_by_document(unigram_scores.take(nodes[0])),
                "score": sum_by_document(
                    log_probability(self.layout.order - 1, np.arange(len(nodes[0])))
                ),
            }
        )

    def _look_up(
        self, block: pa.Table, responses: pa.Table
    ) -> tuple[list[np.ndarray], ...]:
        """Return, per level, the node of the n-gram ending at each token, plus node counts and back-off weights."""
        last_level = self.layout.order - 1
        forest, leaves = self.layout.deal(self.layout.paths(block))
        cells = self.layout.cells(forest)
        path_nodes = forest.lineage(last_level, leaves)
        counts = [
            self.frequencies.of(forest.words[0]),
            *(unpack(responses[f"counts_{n + 1}"]) for n in range(last_level)),
        ]
        counts = [
            *map(with_common, counts, cells, self.common_counts),
            counts[last_level],
        ]
        backoffs = [unpack(responses[f"backoffs_{n}"]) for n in range(last_level)]
        return (
            path_nodes,
            counts,
            list(map(with_common, backoffs, cells, self.common_backoffs)),
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. ``shards`` stores the n-grams, counts and back-off weights, partitioned by ``shard``."""

    shards: DataFrame
    summary: Broadcast[ModelSummary]

    def score(self, corpus: Corpus) -> DataFrame:
        """Return one row of scores per document. ``corpus`` must be the fitted corpus or one encoded by it.

        The columns are ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``unigram_score`` (a baseline log10 probability with add-half smoothing) and ``score`` (the model's log10
        probability of the full text, including the end token). Both scores are always finite. Only the n-gram
        lookup requests and responses are shuffled, not the model or the corpus.
        """
        summary = self.summary
        layout = self.summary.value.layout
        order = layout.order

        def build_requests(block: pa.RecordBatch) -> dict:
            forest, _ = layout.deal(layout.paths(block))
            shard_ids = forest.trees()
            return {
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "shard": shard_ids,
                **forest.columns(),
            }

        def look_up_ngrams(shard: pa.Table, requests: pa.Table) -> pa.Table:
            requested = TrieForest.read(requests, order)
            responses = requests.select(["block", "shard"])
            matches = TrieForest.read(shard, order).find(requested)
            for name, levels in (
                ("counts", range(1, order)),
                ("backoffs", range(order - 1)),
            ):
                for level in levels:
                    values = np.append(unpack(shard[f"{name}_{level}"]), 0)[
                        matches[level]
                    ]
                    responses = responses.append_column(
                        f"{name}_{level}", requested.per_tree(level, values)
                    )
            return responses

        requests_df = map_rows(
            corpus.blocks,
            build_requests,
            f"block long, shard long, {binary_columns_ddl('words', range(order))}",
        )
        values_ddl = f"{binary_columns_ddl('counts', range(1, order))}, {binary_columns_ddl('backoffs', range(order - 1))}"
        by_shard = self.shards.groupBy("shard").cogroup(requests_df.groupBy("shard"))
        responses_df = by_shard.applyInArrow(
            look_up_ngrams, f"block long, shard long, {values_ddl}"
        )
        by_block = corpus.blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
        return by_block.applyInArrow(
            lambda block, rows: summary.value.evaluate(block, rows), _SCORES_SCHEMA
        )
