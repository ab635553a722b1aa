"""Encode documents as blocks of word ids, with no limit on vocabulary size.

Word ids start at 1 and follow descending frequency, so frequent words take fewer bytes and any task can derive a
word's count from its id. The vocabulary remains a distributed table, joined with each block's distinct words.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import EncodedWords, lengths_to_offsets
from weirhouse.llm.katz.forest import pack, unpack
from weirhouse.llm.keyed import with_prefix_sum
from weirhouse.llm.tasks import map_slices, select_texts
from weirhouse.session import SHUFFLE_PARTITIONS, overridden
from weirhouse.storage import ScratchDir

BLOCK_BYTES = 6 * 2**20
UNKNOWN_WORD_ID = 0

_BLOCK_SCHEMA = "doc_ids array<long>, is_training array<boolean>, lengths array<long>, tokens binary"
# Rows are several megabytes each, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}


@dataclass(frozen=True)
class BucketedTable:
    """A table in the shared scratch directory, bucketed so that grouping by its key needs no shuffle."""

    rows: DataFrame
    folder: ScratchDir

    @classmethod
    def write(cls, df: DataFrame, key: str, label: str) -> BucketedTable:
        """Write ``df`` bucketed by ``key`` and clean up its upstream shuffle files."""
        spark = df.sparkSession
        name = f"{label}_{uuid.uuid4().hex}"
        folder = ScratchDir(spark, label)
        with overridden(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            writer = df.write.bucketBy(int(spark.conf.get(SHUFFLE_PARTITIONS)), key)
            writer.saveAsTable(
                name,
                "parquet",
                path=folder.storage.qualified(folder.path),
                **_LARGE_ROW_WRITE_OPTIONS,
            )
        bucketed = spark.table(name)
        # The query plan retains the bucketing metadata, so the catalog entry can be dropped.
        spark.sql(f"DROP TABLE {name}")
        return cls(bucketed, folder)


@dataclass(frozen=True)
class CountOfCounts:
    """Frequency of frequencies: ``words[i]`` distinct training words each occur ``counts[i]`` times.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts.
    """

    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.words)

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the training count for each word id, or 0 for an out-of-vocabulary word."""
        return np.concatenate([[0], self.counts, [0]])[
            np.searchsorted(lengths_to_offsets(self.words), word_ids)
        ]


@dataclass(frozen=True)
class Corpus:
    """An encoded corpus. ``blocks`` holds whole documents, and ``vocabulary`` maps 64-bit word hashes to word ids."""

    blocks: DataFrame
    vocabulary: DataFrame
    frequencies: CountOfCounts

    @classmethod
    def of(
        cls, documents: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
    ) -> Corpus:
        """Build a vocabulary from the rows where ``is_training`` is true and encode all ``documents`` with it.

        Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. Null text is treated as
        empty. Every row is a separate document, even if its id is null or duplicated.
        """
        spark = documents.sparkSession
        local_blocks = _build_local_vocab_blocks(documents, is_training, block_bytes)
        block_counts = local_blocks.rows.select(
            F.inline(F.arrays_zip("word", "count"))
        ).where("count > 0")
        counts = BucketedTable.write(
            block_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word",
            "words",
        )

        spectrum = (
            counts.rows.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        )
        spectrum = spectrum.sort_by([("count", "descending")])
        frequencies = CountOfCounts(
            spectrum["count"].to_numpy(), spectrum["words"].to_numpy()
        )
        start_ids = pa.table(
            {
                "count": frequencies.counts,
                "first": 1 + lengths_to_offsets(frequencies.words)[:-1],
            }
        )
        ranked = with_prefix_sum(
            counts.rows,
            "count",
            F.lit(1),
            F.col("word"),
            spark.createDataFrame(start_ids),
        )
        word_ids = ranked.select(
            "word", (F.col("first") + F.col("before")).alias("number")
        ).repartition("word")
        vocabulary = BucketedTable.write(word_ids, "word", "vocabulary").rows
        counts.folder.discard()
        return cls(_encode(local_blocks, vocabulary), vocabulary, frequencies)

    def encode(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> Corpus:
        """Encode new documents with this corpus's vocabulary, marking them all as non-training."""
        return replace(
            self,
            blocks=_encode(
                _build_local_vocab_blocks(documents, F.lit(False), block_bytes),
                self.vocabulary,
            ),
        )


def _build_local_vocab_blocks(
    documents: DataFrame, is_training: Column, block_bytes: int
) -> BucketedTable:
    """Build blocks whose tokens index a block-local vocabulary, stored with its word counts in training documents."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        words = EncodedWords.of(pc.ascii_lower(batch["text"]))
        # Use the empty string as the end token, since it cannot collide with a real word.
        codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.distinct))
        words = EncodedWords([*words.distinct, b""], codes, words.lengths + 1)
        training_mask = batch["is_training"].to_numpy(zero_copy_only=False)
        return {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "is_training": [training_mask],
            "lengths": [words.lengths],
            "tokens": pack(codes),
            "word": [words.hashes().view(np.int64)],
            "count": [
                np.bincount(
                    codes[training_mask.repeat(words.lengths)],
                    minlength=len(words.distinct),
                )
            ],
        }

    texts = select_texts(
        documents, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    blocks = map_slices(
        texts,
        encode_batch,
        f"{_BLOCK_SCHEMA}, word array<long>, count array<long>",
        block_bytes,
    )
    return BucketedTable.write(
        blocks.withColumn("block", F.monotonically_increasing_id()), "block", "drafts"
    )


def _encode(local_blocks: BucketedTable, vocabulary: DataFrame) -> DataFrame:
    def remap_ids(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        codes = unpack(block["tokens"])
        word_ids = np.full(codes.max() + 1, UNKNOWN_WORD_ID)
        word_ids[id_mapping["code"].to_numpy()] = id_mapping["number"].to_numpy()
        return block.drop_columns("tokens").append_column(
            "tokens", pack(word_ids[codes])
        )

    block_words = local_blocks.rows.select(
        F.col("block").alias("asker"), F.posexplode("word").alias("code", "word")
    )
    id_mappings = block_words.join(vocabulary, "word").drop("word")
    cogrouped = (
        local_blocks.rows.drop("word", "count")
        .groupBy("block")
        .cogroup(id_mappings.groupBy("asker"))
    )
    encoded = BucketedTable.write(
        cogrouped.applyInArrow(remap_ids, f"block long, {_BLOCK_SCHEMA}"),
        "block",
        "corpus",
    )
    local_blocks.folder.discard()
    return encoded.rows
