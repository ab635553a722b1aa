"""Helpers for building small document DataFrames, including edge cases that every operator must handle."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.frames import create_small_df

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = "row key size label score draw before length group identity copy position shard host _range a.b".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate deterministic synthetic text with Zipf-distributed word frequencies."""
    word_ids = random.Random(seed).choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=num_words
    )
    return " ".join(
        "".join(
            "ta ko mi ren su la por ne di gü".split()[int(digit)] for digit in str(n)
        )
        for n in word_ids
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, null IDs, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "ÉCOLE École  Straße\u00a0nbsp İ 😀 e\u0301 ΟΔΟΣ it's\x1cA\x00B"),
        (9005, generate_text(9005, 70_000)),
        (None, generate_text(9006, 30)),
        (None, None),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9007, 40)),
        (9008, generate_text(9008, 50)),
        (9008, generate_text(9009, 60)),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_colliding_columns(
        create_small_df(spark, padded_rows, "doc_id long, text string, source string")
    )


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
