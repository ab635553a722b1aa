"""Tokenize documents and split their token ids into pieces that fit the training sequence length."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from weirhouse.llm.arrays import EncodedWords, lengths_to_offsets, concat_ranges
from weirhouse.llm.tasks import map_slices, select_texts
from weirhouse.storage import read_text

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 500_000
_TEXTS_PER_CALL = 512


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    *,
    by_word: bool = False,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into pieces of at most ``max_length`` tokens.

    The output has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). ``tokenizer_path`` points to a ``tokenizers`` JSON file.

    Set ``by_word`` only if the tokenizer discards whitespace and encodes each word independently. Each distinct word
    is then tokenized once and cached, which produces the same ids several times faster.

    A null or empty text produces one piece containing ``eos_id``. Rows are split independently, even if their ids are
    null or duplicated. The named columns in ``carry`` are copied to each piece; other columns are ignored.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_path))
    texts_df = select_texts(documents, *carry)
    passthrough_types = dict(texts_df.dtypes[2:])

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        encoder = _get_encoder(definition.value)
        ids, offsets = (
            encoder.by_word(batch["text"]) if by_word else encoder.whole(batch["text"])
        )
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE, copy=False),
            np.diff(offsets) + 1,
        )
        num_pieces = -(-doc_lengths // max_length)
        row_idx = np.repeat(np.arange(len(batch)), num_pieces)
        piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
        starts = piece_idx * max_length
        lengths = np.minimum(doc_lengths[row_idx] - starts, max_length)
        batch_offsets = lengths_to_offsets(doc_lengths)[row_idx] + starts
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": starts,
            "length": lengths,
            "ids": [
                ids[begin:end].tobytes()
                for begin, end in zip(batch_offsets, batch_offsets + lengths)
            ],
            **{name: batch[name].take(row_idx) for name in passthrough_types},
        }

    passthrough_ddl = "".join(
        f", {name} {data_type}" for name, data_type in passthrough_types.items()
    )
    return map_slices(
        texts_df,
        tokenize_batch,
        f"doc_id long, piece int, start long, length long, ids binary{passthrough_ddl}",
    )


class _Encoder:
    """Encodes a batch of texts into a flat array of token ids with per-text offsets."""

    def __init__(self, definition: str) -> None:
        # Each Spark task has one core, so tokenizer threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _concat_token_ids(self._encode(texts.to_pylist()))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.of(texts)
        encoded = list(map(self._remembered.get, words.distinct))
        cache_misses = [index for index, cached in enumerate(encoded) if cached is None]
        for index, encoded_word in zip(
            cache_misses,
            self._encode([words.distinct[index].decode() for index in cache_misses]),
        ):
            encoded[index] = encoded_word
        # Frequent words appear early, so filling the cache once works about as well as an eviction policy.
        if len(self._remembered) < _WORD_CACHE_SIZE:
            self._remembered.update(
                (words.distinct[i], encoded[i])
                for i in cache_misses
                if len(words.distinct[i]) <= 32
            )
        ids, word_offsets = _concat_token_ids(encoded)
        lengths = np.diff(word_offsets)[words.codes]
        return (
            ids[concat_ranges(word_offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[lengths_to_offsets(words.lengths)],
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        results = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for result in results
            for encoding in result
        ]


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one shared encoder per worker process, so its word cache is reused across tasks."""
    return _Encoder(definition)


def _concat_token_ids(encoded: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(encoded), np.uintc)
    return ids, lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
    )
