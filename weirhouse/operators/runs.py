"""Run-length encoding and sessionisation of time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.clock import floor_timestamp
from weirhouse.operators.skew import choose_time_block


def collapse_runs(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: timedelta | None = None,
    block_duration: timedelta | None = None,
) -> DataFrame:
    """Return one row per run of consecutive points with equal ``value_col`` (null-safe) and no gap over ``max_gap``.

    Each key must have at most one point per non-null timestamp. The result contains the keys, the value,
    ``run_start``, ``run_end``, ``points`` and ``next_start``, the start of the key's next run.

    Runs are first computed within time blocks. Only the first and last run of a block can cross a block
    boundary, so only those two are then merged per key.
    """
    partial_runs = points.select(
        *keys,
        value_col,
        F.col(time_col).alias("run_start"),
        F.col(time_col).alias("run_end"),
        F.lit(1).alias("points"),
        F.lit(None).cast("timestamp").alias("next_start"),
        F.lit(True).alias("_lacks_previous"),
        floor_timestamp(
            time_col, block_duration or choose_time_block(points.sparkSession)
        ).alias("_block"),
    )
    block_runs = _merge_adjacent_runs(
        partial_runs, [*keys, "_block"], value_col, max_gap
    )
    is_interior = ~F.col("_lacks_previous") & F.col("next_start").isNotNull()
    regrouped_runs = block_runs.withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return _merge_adjacent_runs(
        regrouped_runs, [*keys, "_block"], value_col, max_gap
    ).drop("_block", "_lacks_previous")


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate events into at most one partial session per key and tumbling window of length ``max_gap``.

    Events in the same window always belong to the same session, so a plain aggregation is enough.
    """
    return (
        events.groupBy(*keys, floor_timestamp(time_col, max_gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("row_count"),
        )
        .drop("_slot")
    )


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") > max_previous_end + F.lit(max_gap), F.lit(True)
    )
    return (
        partial_sessions.withColumn(
            "_opening", F.when(is_new_session, F.col("session_start"))
        )
        .withColumn("_opening", F.max("_opening").over(window))
        .groupBy(*keys, F.col("_opening").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
        )
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_gap: timedelta | None,
) -> DataFrame:
    """Merge each partial run into its predecessor if they form one run and have not already been compared."""
    window = Window.partitionBy(*group_cols).orderBy("run_start")
    previous_end = F.lag("run_end").over(window)
    same_value = F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
    continues_run = F.col("_lacks_previous") & previous_end.isNotNull() & same_value
    if max_gap is not None:
        continues_run &= F.col("run_start") <= previous_end + F.lit(max_gap)
    flagged = partial_runs.withColumns(
        {
            "_opens": (~continues_run).cast("int"),
            "_lacks_previous": previous_end.isNull(),
            "next_start": F.coalesce("next_start", F.lead("run_start").over(window)),
        }
    )
    return (
        flagged.withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*group_cols, "_run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("points").alias("points"),
            F.max_by("next_start", "run_end").alias("next_start"),
            F.max("_lacks_previous").alias("_lacks_previous"),
        )
        .drop("_run")
    )
