"""A fastText-style supervised classifier on subword embeddings, based on Joulin et al., "Bag of Tricks" (2016).

Words, word bigrams and the character n-grams of words are hashed into an embedding table. A document is
represented by the mean of its embeddings, and a softmax layer converts that into the probability of good quality.
The model is fitted by stochastic gradient descent on a bounded sample, and scores a corpus in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    segment_sums,
    hash_uint64,
)
from weirhouse.llm.tasks import (
    configure_arrow_batch_size,
    ship_library,
    text_slices,
    select_texts,
    sanitize_text,
)
from weirhouse.operators.lookup import write_snapshot

BUCKETS = 2**18
CHAR_NGRAM_SIZES = (2, 3, 4)

# Two buckets are reserved. The first represents all repeated-word bigrams, so that repetition is learned
# independently of the word, and has as much weight as a word's n-grams. The second is an end-of-text marker that
# smooths the mean for short texts.
_STUTTER, _END, _RESERVED = 0, 1, 2
_STUTTER_WEIGHT, _END_WEIGHT = 16, 64

_CHARACTERS_PER_STEP = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at both ``max_examples`` untruncated texts and ``max_bytes``."""

    max_examples: int = 5000
    max_bytes: int = 16 * 2**20
    dimensions: int = 8
    steps: int = 15_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket and a softmax layer over the labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``), using only their text.

        Other labels, null ids and labels without a document are ignored. Ids are deduplicated by taking the minimum
        label and minimum text. Null text is treated as empty. With no training examples, every score is 0.5.
        """
        sample = _sample_examples(documents, labels, training)
        examples = [
            _Features.of(sample["text"][row : row + 1].combine_chunks()).bag()
            for row in range(len(sample))
        ]
        return cls(*_train_sgd(examples, sample["label"].to_pylist(), training))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the full text has label 1. Null text is treated as empty."""
        ship_library(spark)
        configure_arrow_batch_size(spark)
        # The layers are linear, so each bucket's contribution to the log odds can be precomputed.
        contrast = np.array([-1.0, 1.0])
        log_odds = spark.sparkContext.broadcast(
            self.embeddings @ self.output @ contrast
        )
        intercept = float(self.bias @ contrast)

        def predict_proba(texts: pa.Array) -> pa.Array:
            means = [
                _Features.of(texts[batch]).means(log_odds.value)
                for batch in text_slices(texts)
            ]
            return pa.array(
                0.5 + 0.5 * np.tanh((np.concatenate([[], *means]) + intercept) / 2)
            )

        return F.arrow_udf(predict_proba, "double")(sanitize_text(text))

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose ``text`` scores at least ``threshold``, unchanged and including duplicates."""
        return documents.where(
            self.score(documents.sparkSession, F.col("text")) >= threshold
        )


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch of texts.

    ``hashes`` holds the hash of each distinct word, and ``pairs`` the bucket of the bigram ending at each word.
    """

    words: EncodedWords
    hashes: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Features:
        words = EncodedWords.of(texts)
        hashes = words.hashes()
        current = hashes[words.codes]
        previous = np.roll(current, 1)
        previous[lengths_to_offsets(words.lengths)[:-1][words.lengths > 0]] = 0
        bigram_buckets = np.where(
            previous == current, _STUTTER, _bucket(hash_uint64(previous) + current)
        )
        return cls(words, hashes, bigram_buckets)

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (buckets, word indices) for the distinct words and their character n-grams."""
        yield _bucket(self.hashes), np.arange(len(self.hashes))
        for ngram_hashes, word_indices in _hash_char_ngrams(self.words.distinct):
            yield _bucket(ngram_hashes), word_indices

    def pair_weights(self) -> np.ndarray:
        """Return the averaging weight of each bigram in ``pairs``."""
        return np.where(self.pairs == _STUTTER, _STUTTER_WEIGHT, 1)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of ``values`` over each text's buckets."""
        word_sums, feature_counts = np.zeros((2, len(self.hashes)))
        for buckets, word_indices in self.subwords():
            np.add.at(word_sums, word_indices, values[buckets].astype(word_sums.dtype))
            np.add.at(feature_counts, word_indices, 1.0)
        codes = self.words.codes
        lengths = self.words.lengths
        weights = self.pair_weights()
        totals = segment_sums(word_sums[codes] + weights * values[self.pairs], lengths)
        counts = segment_sums(feature_counts[codes] + weights, lengths)
        return (totals + _END_WEIGHT * values[_END]) / (counts + _END_WEIGHT)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a single text's sparse feature vector as distinct buckets and their normalised weights."""
        counts = np.bincount(self.pairs, self.pair_weights(), BUCKETS)
        word_counts = np.bincount(self.words.codes)
        counts[_END] = _END_WEIGHT
        for buckets, word_indices in self.subwords():
            np.add.at(counts, buckets, word_counts[word_indices].astype(counts.dtype))
        nonzero = np.flatnonzero(counts > 0)
        return nonzero.astype(np.int32), (
            counts[nonzero] / counts[nonzero].sum()
        ).astype(np.float32)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys % (BUCKETS - _RESERVED)).astype(np.int64) + _RESERVED


def _hash_char_ngrams(
    words: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield character n-gram hashes and their word indices. Each word is padded with a space on both sides.

    Characters are processed in chunks to limit memory use on very long words, such as encoded images.
    """
    padded = b"".join(b" %b " % word for word in words).decode()
    max_ngram_size = max(CHAR_NGRAM_SIZES)
    spaces_seen = 0
    for start in range(0, len(padded), _CHARACTERS_PER_STEP):
        stop = start + _CHARACTERS_PER_STEP
        characters = np.frombuffer(
            padded[start : stop + max_ngram_size - 1].encode("utf-32-le"), "<u4"
        )
        word_indices = (spaces_seen + np.cumsum(characters == ord(" ")) - 1) // 2
        spaces_seen += padded.count(" ", start, stop)
        hashes = np.ones(min(len(characters), _CHARACTERS_PER_STEP), np.uint64)
        for length in range(1, max_ngram_size + 1):
            last_chars = characters[length - 1 :][: len(hashes)]
            hashes = hash_uint64(hashes[: len(last_chars)] + last_chars)
            if length in CHAR_NGRAM_SIZES:
                within_word = np.flatnonzero(
                    word_indices[: len(last_chars)]
                    == word_indices[length - 1 :][: len(last_chars)]
                )
                yield hashes[within_word], word_indices[within_word]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Sample labelled texts within ``max_examples`` and ``max_bytes``, ordered by a seeded hash of their ids."""
    texts = select_texts(documents)
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(training.seed)))
        .orderBy("draw")
        .limit(training.max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    snapshot = write_snapshot(examples, "examples")
    sizes = (
        snapshot.rows.select("draw", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    selected_keys = []
    remaining_bytes = training.max_bytes
    for sample_key, size in zip(sizes["draw"].to_pylist(), sizes["bytes"].to_pylist()):
        if size <= remaining_bytes:
            selected_keys.append(sample_key)
            remaining_bytes -= size
    keys_df = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    sample = snapshot.rows.join(F.broadcast(keys_df), "draw").toArrow().sort_by("draw")
    snapshot.folder.discard()
    return sample


def _train_sgd(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy with single-example SGD and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((BUCKETS, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if not examples:
        return embeddings, output, bias

    lr_schedule = np.linspace(
        training.learning_rate, 0, training.steps, dtype=np.float32
    )
    for lr, index in zip(lr_schedule, rng.integers(len(examples), size=training.steps)):
        buckets, weights = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        # Each embedding contributes little to the mean, so scale up its update to move the mean by a full step.
        embeddings[buckets] = vectors - np.outer(
            weights, lr / (weights @ weights) * (output @ error)
        )
        output -= lr * np.outer(hidden, error)
        bias -= lr * error
    return embeddings, output, bias
