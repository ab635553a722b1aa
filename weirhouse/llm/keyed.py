"""Joins and prefix sums over skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.operators.lookup import Snapshot, lookup_join
from weirhouse.session import SHUFFLE_PARTITIONS

BROADCAST_BYTES = 4 * 2**20


def left_join_lookup(df: DataFrame, lookup: Snapshot, join_key: str) -> DataFrame:
    """Left-join a lookup table with unique keys. Above ``BROADCAST_BYTES``, only its hot keys are broadcast."""
    return lookup_join(df, lookup, join_key, BROADCAST_BYTES)


def with_prefix_sum(
    df: DataFrame,
    key: str,
    amount: Column,
    sort_hash: Column,
    per_key_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per key, and join the columns of ``per_key_df``.

    Rows are ordered by ``sort_hash``, a 64-bit hash. To avoid skew, its leading bits split each key into more ranges
    than there are shuffle partitions, and only the range totals are partitioned by key alone. ``df`` is read twice
    and must not change between reads. The key must not be null; wrap a nullable key in a struct.
    """
    range_bits = (4 * int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))).bit_length()
    bucketed_df = df.withColumns(
        {
            "_draw": sort_hash,
            "_amount": amount,
            "_range": F.shiftright(sort_hash, 64 - range_bits),
        }
    )

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    totals_df = bucketed_df.groupBy(key, "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = totals_df.select(
        key, "_range", sum_preceding("_range", key).alias("_start")
    )
    if per_key_df is not None:
        offsets_df = offsets_df.join(per_key_df, key)
    return (
        bucketed_df.join(offsets_df, [key, "_range"])
        .withColumn("before", F.col("_start") + sum_preceding("_draw", key, "_range"))
        .drop("_draw", "_amount", "_range", "_start")
    )
