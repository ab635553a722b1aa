"""Tests for the size of Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from weirhouse.llm.tasks import (
    ARROW_BATCH_BYTES,
    SLICE_BYTES,
    configure_arrow_batch_size,
)


def test_arrow_batches_fit_within_slice_bytes(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    session = spark.newSession()
    configure_arrow_batch_size(session)
    text_df = session.range(0, 1000, 1, 1).select(
        F.lpad("id", 10_000, "x").alias("text")
    )
    sizes = (
        text_df.select(F.arrow_udf(get_batch_bytes, "long")("text"))
        .toArrow()[0]
        .to_pylist()
    )
    assert len(sizes) == 1000 and SLICE_BYTES / 2 < max(sizes) <= SLICE_BYTES


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES, "1234567")
    configure_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "1234567"
