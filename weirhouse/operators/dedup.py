"""Deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.quoting import identifier

# How far a row may lag the maximum event time before it counts as late.
DEFAULT_WATERMARK_DELAY = "3 days"


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Mapping[str, bool]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, which maps SQL expressions to an ascending flag.

    Nulls sort first when ascending and last when descending; null keys form one group. Spark keeps only the
    top row per key in each input partition before the shuffle, so hot keys do not cause skew.
    """
    sort_cols = [
        F.expr(expr).asc() if ascending else F.expr(expr).desc()
        for expr, ascending in order_by.items()
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*map(identifier, keys)).orderBy(*sort_cols)
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def drop_repeats(
    df: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    delay: str = DEFAULT_WATERMARK_DELAY,
    expire_keys: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first arrival. Streams also drop late rows, using a watermark of ``delay``.

    If ``event_time_col`` is one of the keys, a key's state is evicted once the watermark passes it; otherwise it
    is retained indefinitely. With ``expire_keys``, state is evicted in either case, but no sooner than ``delay``.
    """
    if not df.isStreaming:
        return df.dropDuplicates(list(keys))
    watermarked = deduplicate_locally(df, keys, event_time_col).withWatermark(
        event_time_col, delay
    )
    deduplicate = (
        watermarked.dropDuplicatesWithinWatermark
        if expire_keys
        else watermarked.dropDuplicates
    )
    # Spark does not drop late rows unless a downstream operator uses the event time, as this observed metric does.
    return deduplicate(list(keys)).observe(
        "first_arrivals", F.max(event_time_col).alias("newest")
    )


def deduplicate_locally(
    df: DataFrame, keys: Sequence[str], event_time_col: str
) -> DataFrame:
    """Deduplicate by key within each Arrow batch of a few thousand rows, with no shuffle and no state.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to a single task. The
    latest row is kept, so the watermark is unaffected and the row is late only if all its duplicates are.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_indices = pc.array_sort_indices(
                batch["_time"], order="descending"
            ).to_numpy()
            key_codes = (
                batch["_key"].dictionary_encode().indices.to_numpy()[sort_indices]
            )
            latest_indices = np.sort(
                sort_indices[np.unique(key_codes, return_index=True)[1]]
            )
            yield batch.drop_columns(["_key", "_time"]).take(latest_indices)

    timestamp_options = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    key = F.to_json(
        F.struct(*map(identifier, keys)), {**timestamp_options, "timeZone": "UTC"}
    )
    keyed = df.withColumns({"_key": key, "_time": F.col(identifier(event_time_col))})
    return keyed.mapInArrow(deduplicate_batches, df.schema)
