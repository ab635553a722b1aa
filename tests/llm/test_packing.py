"""Tests for tokenization, chunking and packing, checked against the tokenizer and a naive best-fit decreasing packer."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.llm.packing import (
    best_fit_decreasing,
    pack,
    pack_in_order,
    reading_order,
    assemble_sequences,
)
from weirhouse.llm.tokens import tokenize_into_pieces
from weirhouse.session import overridden


def tokenizer_file(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def ordered_pieces(df, capacity):
    return tokenize_into_pieces(
        df,
        tokenizer_file("word_bpe_49k"),
        capacity,
        1,
        by_word=True,
        carry=reading_order(),
    )


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_load is None:
            bin_loads.append(length)
        else:
            bin_loads[bin_loads.index(best_load)] += length
    return sorted(bin_loads)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=120)
        )
    )
)
def test_batched_best_fit_matches_per_piece_reference(case):
    capacity, lengths = case
    bin_loads = Counter()
    for run in best_fit_decreasing(Counter(lengths), capacity):
        for bin_id in range(run.first_bin, run.first_bin + run.pieces // run.per_bin):
            assert bin_loads[bin_id] == run.filled
            bin_loads[bin_id] += run.per_bin * run.length
    assert sorted(bin_loads.values()) == reference_best_fit(lengths, capacity)
    assert sorted(bin_loads) == list(range(len(bin_loads)))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_piece_token_ids_match_full_text_tokenization(spark, name, by_word):
    rows = [*edge_case_rows(), (1, "one<|endoftext|>two \u0301x 2024's")]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 64)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start : start + 64]),
                    ids[start : start + 64].tobytes(),
                )
            )
    assert_same_rows(
        tokenize_into_pieces(
            documents(spark, rows), tokenizer_file(name), 64, 1, by_word=by_word
        ),
        expected,
    )


def test_packing_is_contiguous_lossless_and_matches_best_fit(spark):
    rows = [
        *edge_case_rows(),
        *((n, generate_text(n, n % 90)) for n in range(300)),
        *[(7, generate_text(7, 20))] * 200,
    ]
    pieces_df = with_colliding_columns(
        tokenize_into_pieces(
            documents(spark, rows), tokenizer_file("word_bpe_49k"), 256, 1, by_word=True
        )
    )
    packed_df = pack(pieces_df, 256).cache()
    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces_df.toArrow())

    sequences = {
        sequence_id: ids
        for sequence_id, ids, *_ in collect_rows(assemble_sequences(packed_df))
    }
    placements = collect_rows(
        packed_df.select("sequence_id", "offset", "length", "ids")
    )
    assert all(
        sequences[sequence_id][4 * offset :][: 4 * length] == ids
        for sequence_id, offset, length, ids in placements
    )
    assert len(
        {(sequence_id, offset) for sequence_id, offset, *_ in placements}
    ) == len(placements)
    assert sorted(len(ids) // 4 for ids in sequences.values()) == reference_best_fit(
        [row[2] for row in placements], 256
    )


def test_windows_preserve_write_order_and_use_best_fit(spark, tmp_path):
    # Later files are larger, so Spark reads them first, and each is split across several tasks.
    df = documents(spark, [(n, generate_text(n, n % 70 + n // 10)) for n in range(900)])
    writer = df.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write
    writer.option("parquet.block.row.count.limit", 40).parquet(str(tmp_path / "mix"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        packed_df = pack_in_order(
            ordered_pieces(spark.read.parquet(str(tmp_path / "mix")), 128), 128, 20
        )

    pieces = packed_df.toArrow().to_pandas().sort_values(["doc_id", "piece"])
    pieces["before"] = pieces["length"].cumsum() - pieces["length"]
    window_ids = pieces["before"] // (20 * 128)
    assert pieces["doc_id"].nunique() == 900 and window_ids.nunique() > 20
    assert list(pieces["sequence_id"]) == list(
        pieces.groupby("sequence_id")["before"].transform("min")
    )
    assert list(pieces["sequence_id"] // (20 * 128)) == list(window_ids)
    for _, window in pieces.groupby(window_ids):
        assert sorted(
            window.groupby("sequence_id")["length"].sum()
        ) == reference_best_fit(window["length"], 128)


def test_ordered_packing_is_contiguous_and_preserves_edge_cases_and_duplicates(spark):
    pieces_df = with_colliding_columns(
        ordered_pieces(
            documents(spark, [*edge_case_rows(), *[(7, generate_text(7, 20))] * 200]),
            256,
        )
    )
    packed = pack_in_order(pieces_df, 256, 16).toArrow()
    assert_same_rows(
        packed.drop_columns(["sequence_id", "offset"]),
        pieces_df.drop("stretch", "turn").toArrow(),
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id] <= 256 - length
        sequence_lengths[sequence_id] += length


def test_tiny_pieces_are_split_into_windows_by_piece_count(spark):
    packed_df = pack_in_order(
        ordered_pieces(documents(spark, [(1, "")] * 250), 256), 256, window_pieces=100
    )
    assert_same_rows(
        packed_df.groupBy("sequence_id").count(), [(0, 100), (100, 100), (200, 50)]
    )


def test_empty_input_yields_no_pieces(spark):
    assert pack_in_order(ordered_pieces(documents(spark, []), 64), 64).count() == 0
    assert (
        pack(
            tokenize_into_pieces(
                documents(spark, []), tokenizer_file("word_bpe_49k"), 64, 1
            ),
            64,
        ).count()
        == 0
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(create_small_df(spark, [(0,), (None,), (65,), (64,)], "length long"), 64)
