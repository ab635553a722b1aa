"""Tests for the quality classifier on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    edge_case_rows,
    measure_peak_memory,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.llm import quality
from weirhouse.llm.quality import BUCKETS, QualityModel, TrainingConfig

FAST_TRAINING_CONFIG = TrainingConfig(steps=3000)


def example(number):
    """Return a synthetic ``(doc_id, text)`` row. Even-numbered texts are corrupted in one of three ways."""
    words = generate_text(number, 30 + number % 100).split()
    if number % 2:
        return number, " ".join(words)
    corrupted_variants = [
        [f"{word}###" for word in words],
        [word.upper() for word in words],
        [f"rare{number}"] * len(words),
    ]
    return number, " ".join(corrupted_variants[number % 3])


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def scores(spark, model, rows):
    return [
        score
        for (score,) in collect_rows(
            documents(spark, rows).select(model.score(spark, F.col("text")))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        *((n, n % 2) for n in range(150)),
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (9001, 1),
        (9008, 1),
        (7777, 0),
    ]
    return QualityModel.fit(
        documents(spark, [*map(example, range(150)), *edge_case_rows()]),
        labels(spark, label_rows),
        FAST_TRAINING_CONFIG,
    )


def test_classifies_held_out_texts_and_leaves_retained_rows_unchanged(spark, model):
    rows = [*map(example, range(1000, 1200)), example(1001)]
    assert_same_rows(
        model.keep(documents(spark, rows), 0.3),
        documents(spark, [row for row in rows if row[0] % 2]).toArrow(),
    )


def test_score_depends_only_on_full_text(spark, model):
    rows = [*edge_case_rows(), (1, generate_text(1, 2000) + " junk###" * 20_000)]
    batch_scores = scores(spark, model, rows)
    assert all(0 <= score <= 1 for score in batch_scores)
    assert batch_scores[0] == batch_scores[1] == batch_scores[2]
    assert batch_scores[4] > 0.9 > 0.1 > batch_scores[-1]
    assert scores(spark, model, rows[::-1])[::-1] == pytest.approx(batch_scores)


def test_scores_are_one_half_without_training_data(spark):
    untrained_model = QualityModel.fit(
        documents(spark, []), labels(spark, []), FAST_TRAINING_CONFIG
    )
    assert scores(spark, untrained_model, [example(1), example(2)]) == [0.5, 0.5]
    assert scores(spark, untrained_model, []) == []


def test_training_sample_respects_max_bytes(spark):
    documents_df = documents(spark, [(1, "word " * 100), (2, "word")])
    labels_df = labels(spark, [(1, 1), (2, 0)])
    short_doc_model = QualityModel.fit(
        documents_df, labels_df, TrainingConfig(max_bytes=50, steps=500)
    )
    assert scores(spark, short_doc_model, [(1, "word " * 100)])[0] < 0.1


@pytest.mark.parametrize("step", [1, 2, 3, 7])
def test_character_ngrams_are_not_dropped_or_duplicated_at_chunk_boundaries(
    monkeypatch, step
):
    features = quality._Features.of(
        pa.array([f"a é😀 {generate_text(0, 40)} {'long' * 9} z"])
    )
    buckets, weights = features.bag()
    monkeypatch.setattr(quality, "_CHARACTERS_PER_STEP", step)
    assert all(map(np.array_equal, features.bag(), (buckets, weights)))
    assert features.means(np.arange(float(BUCKETS)))[0] == pytest.approx(
        buckets @ weights
    )


def test_peak_memory_for_very_long_word_is_small_multiple_of_input_size():
    text = pa.array(["blob" * 2_000_000])
    values = np.ones(BUCKETS)
    assert (
        measure_peak_memory(lambda: quality._Features.of(text).means(values))
        < 5 * text.nbytes
    )
