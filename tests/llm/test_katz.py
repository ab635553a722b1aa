"""Tests for the partitioned Katz backoff model, checked against a dictionary-based textbook implementation."""

from __future__ import annotations

import cProfile
import functools
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import collect_rows
from weirhouse.llm.katz.corpus import Corpus
from weirhouse.llm.katz.discounts import UNIT, Discounts
from weirhouse.llm.katz.fitting import fit
from weirhouse.llm.katz.forest import TrieForest, pack, unpack

ROWS = [
    *edge_case_rows(),
    *((n, generate_text(n, n % 70, 3000)) for n in range(300)),
    *((400 + n, "Ta ko " * 40) for n in range(20)),
]
PATHS = st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**50)] * 3))


def tokens_of(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, token_counts in self.after.items():
            counts_of_counts[len(history)].update(token_counts.values())
        self.discounts = list(map(Discounts, counts_of_counts))
        self.totals = {
            history: token_counts.total()
            for history, token_counts in self.after.items()
        }
        self.weight = functools.cache(self.weight)

    def events(self, text):
        tokens = ["start", *tokens_of(text)]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if count := self.after[history][token]:
            return (
                self.discounts[len(history)].kept(count) / UNIT / self.totals[history]
            )
        return self.weight(history) * (
            self.probability(history[1:], token) if history else 1
        )

    def weight(self, history):
        leftover_mass = 1 - math.fsum(
            self.probability(history, token) for token in self.after[history]
        )
        return leftover_mass / (
            1
            - math.fsum(
                self.probability(history[1:], token)
                for token in self.after[history]
                if history
            )
        )

    def scores(self, text):
        unigram_counts = self.after[()]
        tokens = tokens_of(text)
        base_score = sum(
            math.log10(
                (unigram_counts[token] + 0.5)
                / (self.totals[()] + 0.5 * (len(unigram_counts) + 1))
            )
            for token in tokens
        )
        score = sum(math.log10(self.probability(*event)) for event in self.events(text))
        return (
            len(tokens),
            sum(token in unigram_counts for token in tokens),
            base_score,
            score,
        )


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 != 0


def assert_scores(result_df, reference_model, rows):
    expected = sorted(
        (-1 if doc_id is None else doc_id, *reference_model.scores(text))
        for doc_id, text in rows
    )
    assert np.array(
        sorted(collect_rows(result_df.drop("is_training").fillna(-1)))
    ) == pytest.approx(np.array(expected), 1e-7)


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus.of(documents(spark, ROWS), F.col("doc_id") % 4 != 0, block_bytes=8000)


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_packed_integers_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 3), st.sampled_from([0, 1, 2**35]))
    )
)
def test_forest_round_trips_through_columns(rows):
    tree_ids, *paths = np.array(rows, np.int64).reshape(-1, 3).T
    forest, leaves = TrieForest.grow(tree_ids, paths)
    restored = TrieForest.read(pa.table(forest.columns()), 2)
    parent_nodes, leaf_nodes = restored.lineage(1, leaves)
    assert (
        list(
            zip(
                forest.trees()[restored.parents[0][parent_nodes]],
                restored.words[0][parent_nodes],
                restored.words[1][leaf_nodes],
            )
        )
        == rows
    )


@given(
    st.lists(
        st.lists(
            st.integers(0, 63).flatmap(
                lambda bits: st.integers(2**bits // 2, 2**bits - 1)
            )
        )
    )
)
def test_each_segment_is_encoded_as_standard_varints(segments):
    def encode_varint(value):
        return (
            bytes([value & 127 | 128]) + encode_varint(value >> 7)
            if value > 127
            else bytes([value])
        )

    values = [value for segment in segments for value in segment]
    packed = pack(np.array(values, np.int64), np.cumsum([0, *map(len, segments)]))
    assert packed.to_pylist() == [
        b"".join(map(encode_varint, segment)) for segment in segments
    ]
    assert unpack(packed).tolist() == values


@given(PATHS, PATHS)
def test_forest_sorts_and_finds_paths_of_any_bit_width(stored_paths, query_paths):
    def build_forest(paths):
        return TrieForest.grow(
            np.zeros(len(paths), np.int64), np.array(paths, np.int64).reshape(-1, 3).T
        )

    (forest, leaves), (query_forest, _) = build_forest(stored_paths), build_forest(
        query_paths
    )
    assert [sorted(set(stored_paths))[leaf] for leaf in leaves] == stored_paths
    for depth, node_indices in enumerate(forest.find(query_forest), 1):
        stored_prefixes, query_prefixes = (
            sorted({path[:depth] for path in paths})
            for paths in (stored_paths, query_paths)
        )
        assert node_indices.tolist() == [
            stored_prefixes.index(path) if path in stored_prefixes else -1
            for path in query_prefixes
        ]


def test_large_vocabulary_trigrams_are_ordered_with_two_sorts():
    rng = np.random.default_rng(0)
    tree_ids = rng.integers(10_000, size=10**6)
    paths = rng.integers(10**8, size=(3, 10**6))
    with cProfile.Profile() as profile:
        _, leaves = TrieForest.grow(tree_ids, paths)
    assert (leaves[np.lexsort([*paths[::-1], tree_ids])] == np.arange(10**6)).all()
    assert (
        sum(
            call.callcount
            for call in profile.getstats()
            if "'sort' of 'numpy" in str(call.code)
        )
        == 2
    )


def test_discounts_follow_good_turing_and_reserve_singleton_mass():
    counts_of_counts = {1: 138_741, 2: 25_413, 3: 10_531, 4: 5997, 5: 3565, 6: 2486}
    counts = np.arange(1, 8)
    discounts = Discounts(counts_of_counts)
    assert discounts.kept(counts) / UNIT == pytest.approx(
        [0.290, 1.152, 2.191, 2.849, 4.086, 6, 7], abs=1e-3
    )
    assert discounts.freed(counts[:6]) @ list(
        counts_of_counts.values()
    ) / UNIT == pytest.approx(counts_of_counts[1], rel=1e-3)
    assert (Discounts({3: 1}).kept(counts) / UNIT == counts - 0.5).all()


@pytest.mark.parametrize("order, common_cells", [(2, 5), (3, 100), (4, 2**20)])
def test_scores_match_normalized_reference_model(corpus, order, common_cells):
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in ROWS if is_training_doc(doc_id)], order
    )
    for history, _ in reference_model.events("ta ko ta unheard ko mi"):
        assert math.fsum(
            reference_model.probability(history, word)
            for word in [*reference_model.after[()], "unknown"]
        ) == pytest.approx(1)
    assert_scores(
        fit(corpus, order, 3000, common_cells).score(corpus), reference_model, ROWS
    )


def test_tiny_model_scores_unseen_documents(spark):
    tiny_corpus = Corpus.of(documents(spark, [(1, "a b a")]), F.lit(True))
    unseen_rows = [(2, "A b c a"), (3, None)]
    assert_scores(
        fit(tiny_corpus, 3).score(tiny_corpus.encode(documents(spark, unseen_rows))),
        ReferenceKatzModel(["a b a"], 3),
        unseen_rows,
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a b")], [(1, False, 3, 0, 0.0, 0.0)])]
)
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, rows, expected):
    held_out_corpus = Corpus.of(documents(spark, rows), F.lit(False))
    assert collect_rows(fit(held_out_corpus, 3).score(held_out_corpus)) == expected
