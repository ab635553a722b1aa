"""Hot key detection and time block sizing for skewed data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_HOT_VALUES = 1000
# A value with fewer rows than this will not overload a task, regardless of its share of the data.
MIN_HOT_ROWS = 1000

# Durations that evenly divide an hour, longest first.
_TIME_BLOCKS = [timedelta(minutes=minutes) for minutes in (60, 20, 5, 1)]


def find_hot_values(df: DataFrame, column: Column) -> list:
    """Return the non-null values found in roughly 0.1% of the rows or more, using a single-pass top-k sketch."""
    sketch = F.expr(f"approx_top_k(value, {MAX_HOT_VALUES}, {10 * MAX_HOT_VALUES})")
    row_count, top_k = (
        df.select(column.alias("value")).dropna().agg(F.count("*"), sketch).first()
    )
    return [
        value
        for value, count in top_k
        if count >= max(MIN_HOT_ROWS, row_count / MAX_HOT_VALUES)
    ]


def choose_time_block(
    spark: SparkSession, span: timedelta = timedelta(weeks=2)
) -> timedelta:
    """Return the longest block duration that splits a key's rows over ``span`` into at least one block per core.

    Shorter blocks spread a hot key over more tasks, but produce more summary rows to shuffle for low-volume keys.
    """
    cores = spark.sparkContext.defaultParallelism
    return next(
        (block for block in _TIME_BLOCKS if span / block >= cores), _TIME_BLOCKS[-1]
    )
