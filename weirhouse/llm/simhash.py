"""Near-duplicate detection with SimHash: group documents by the Hamming distance between their fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from weirhouse.llm.components import connected_components, relabel
from weirhouse.llm.keyed import left_join_lookup
from weirhouse.llm.tasks import map_slices, select_texts
from weirhouse.llm.vantage import SHARD_SIZE, find_spanning_edges
from weirhouse.operators.lookup import Snapshot, write_snapshot

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Chunks end on a word boundary and are small enough that the 16-bit counters cannot overflow.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are space-joined word n-grams
    with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle; a text with no words hashes to 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components, with an edge between fingerprints that differ in at most ``max_distance`` bits.
    Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows and rows with a null id
    are preserved; a group containing only null ids has a null ``component_id``. Other columns are ignored, and
    empty input produces an empty result.
    """
    fingerprints_df = _fingerprints(documents, shingle_words)
    members_df, representatives = _group_fingerprints(
        fingerprints_df, max_distance, shard_size
    )
    components_df = left_join_lookup(members_df, representatives, "group").select(
        "fingerprint", F.col("doc_id").alias("component_id")
    )
    grouped_df = left_join_lookup(
        fingerprints_df, write_snapshot(components_df, "groups"), "fingerprint"
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Rows that share an id but belong to different groups
    are handled independently, and rows with the same id and text are deduplicated. ``documents`` is scanned twice.
    """
    _, representatives = _group_fingerprints(
        _fingerprints(documents, shingle_words), max_distance, shard_size
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"), _document_key(F.xxhash64("text"))
    )
    dedup_window = Window.partitionBy("identity").orderBy("identity")
    return (
        keyed_df.withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
        .join(
            representatives.rows.select(_document_key(F.col("text_hash"))),
            "identity",
            "left_semi",
        )
        .select("row.*")
    )


def _shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one chunk at a time to avoid materializing the full word list of a long text."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def _document_key(text_hash: Column) -> Column:
    return F.concat_ws(":", F.col("doc_id").cast("long"), text_hash).alias("identity")


def _fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": fingerprints,
        }

    texts_df = select_texts(documents, F.xxhash64("text").alias("text_hash"))
    return write_snapshot(
        map_slices(
            texts_df, fingerprint_batch, "doc_id long, text_hash long, fingerprint long"
        ),
        "fingerprints",
    ).rows


def _group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int
) -> tuple[DataFrame, Snapshot]:
    """Return the ``group`` of each distinct fingerprint and the representative document of each group."""
    distinct = write_snapshot(
        _first_documents(fingerprints_df, "fingerprint"), "distinct"
    )
    labels = connected_components(
        find_spanning_edges(distinct, max_distance, shard_size)
    )
    members_df = relabel(
        distinct.rows.withColumn("group", F.col("fingerprint")), "group", labels
    )
    return members_df.select("fingerprint", "group"), write_snapshot(
        _first_documents(members_df, "group"), "leaders"
    )


def _first_documents(df: DataFrame, key: str) -> DataFrame:
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    return (
        df.groupBy(key)
        .agg(first_doc.alias("first"))
        .select(key, "first.doc_id", "first.text_hash")
    )
