"""Helpers for shipping Python code to executors and processing text in size-bounded Arrow slices."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import weirhouse
from weirhouse.storage import ScratchDir

SLICE_BYTES = 2 * 2**20
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a record batch to a dict of output columns keyed by name.
BatchConverter = Callable[[pa.RecordBatch], dict]


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers so they can import it without having it installed."""
    package_dir = Path(weirhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    scratch_dir = ScratchDir(spark, "code")
    zip_path = f"{scratch_dir.path}/{scratch_dir.path.rpartition('/')[2]}.zip"
    scratch_dir.storage.write_bytes(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir.storage.qualified(zip_path))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one slice of text, unless the user has configured a size.

    The JVM and the Python worker both hold each batch in memory, and a filter also buffers rows until results return.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        # A batch includes the row that crosses the limit, so leave headroom for it in the slice.
        spark.conf.set(ARROW_BATCH_BYTES, str(SLICE_BYTES * 7 // 8))


def sanitize_text(text: Column) -> Column:
    """Convert ``text`` to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long and the sanitized ``text``, followed by ``extra_cols``."""
    return documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text(F.col("text")).alias("text"),
        *extra_cols,
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into non-empty slices of roughly ``slice_bytes`` each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points, len(texts)])
        if start < stop
    ]


def map_slices(
    df: DataFrame, convert: BatchConverter, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``convert`` to batch slices containing roughly ``slice_bytes`` of ``text``.

    Memory usage depends on the slice size and the longest text, regardless of partition size.
    """
    return _map_batch_slices(
        df, lambda batch: text_slices(batch["text"], slice_bytes), convert, schema
    )


def map_rows(df: DataFrame, convert: BatchConverter, schema: str) -> DataFrame:
    """Apply ``convert`` to one row at a time. Use this when each row is a large unit of work."""
    return _map_batch_slices(
        df, lambda batch: [slice(i, i + 1) for i in range(len(batch))], convert, schema
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _map_batch_slices(
    df: DataFrame,
    get_slices: Callable[[pa.RecordBatch], list],
    convert: BatchConverter,
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in get_slices(batch):
                yield pa.RecordBatch.from_pydict(
                    convert(batch[row_slice]), output_schema
                )

    return df.mapInArrow(convert_batches, schema)
