"""Skew-resistant running and rolling aggregates that avoid processing a whole key in one task.

A plain window sorts all rows of a key together. Here each key's ordering column (time, offset, value) is split
into fixed-width blocks. Blocks are pre-aggregated, a window over these few summaries computes the totals of
the preceding blocks, and rows are then sorted only within their own block.

A rolling window consists of a suffix of its oldest block, the full blocks after it, and a prefix of the current
block. Each part is a cumulative aggregate, so the cost does not grow with the number of rows in the window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.clock import floor_to_multiple, to_micros
from weirhouse.operators.skew import find_hot_values, choose_time_block


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the current and preceding rows. Null values are ignored."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    reach: int | None = None
    includes_far_end: bool = True

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        """Create a running sum."""
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def min(cls, value: Column) -> RunningAggregate:
        """Create a running minimum."""
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column) -> RunningAggregate:
        """Create a running maximum. For a struct whose first field is the position, this is the latest value."""
        return cls(value, F.max, F.greatest)

    def before_row(self) -> RunningAggregate:
        """Exclude the current row from the window frame."""
        return replace(self, includes_own_row=False)

    def within(
        self, lookback: int, *, includes_far_end: bool = True
    ) -> RunningAggregate:
        """Limit the window frame to ``lookback`` positions, which must be two or more whole blocks."""
        return replace(self, reach=lookback, includes_far_end=includes_far_end)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_width: int,
    aggregates: Mapping[str, RunningAggregate],
    ties: Sequence[str] = (),
    *,
    drop_ties: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed per key in ascending order of the integer ``position``, then ``ties``.

    Negate the position to aggregate over following rows instead. Rows with the same position share a task, so
    pre-aggregate exact duplicates if there can be very many. ``df`` is scanned more than once.

    With ``drop_ties``, only the first of any rows that still tie is returned, but the aggregates include them all.
    """
    lookbacks = {agg.reach for agg in aggregates.values() if agg.reach is not None}
    if any(
        lookback % block_width or lookback < 2 * block_width for lookback in lookbacks
    ):
        raise ValueError("A reach must be a whole number of blocks, and at least two")

    positioned = df.withColumns(
        {
            "_position": position.cast("bigint"),
            **{name: agg.value for name, agg in aggregates.items()},
        }
    )
    positioned = positioned.withColumn(
        "_block", floor_to_multiple(F.col("_position"), block_width)
    )

    combined = positioned.withColumn("_is_input", F.lit(True))
    for helper_df in [
        _preceding_block_totals(positioned, keys, block_width, aggregates),
        *(
            _shift_to_range_end(positioned, keys, lookback, aggregates)
            for lookback in lookbacks
        ),
    ]:
        combined = combined.unionByName(helper_df, allowMissingColumns=True)

    block_window = Window.partitionBy(*keys, "_block")
    asc_window = block_window.orderBy(F.asc_nulls_first("_position"), *ties)
    desc_window = block_window.orderBy(F.desc("_position"))

    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        prefix_frame = asc_window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.includes_own_row else -1
        )
        if agg.reach is None:
            return agg.aggregate(name).over(prefix_frame)
        suffix_frame = desc_window.rangeBetween(
            Window.unboundedPreceding, 0 if agg.includes_far_end else -1
        )
        return agg.combine(
            agg.aggregate(name).over(prefix_frame),
            agg.aggregate(f"_far_{name}").over(suffix_frame),
        )

    aggregated = combined.withColumns(
        {name: build_window_expr(name, agg) for name, agg in aggregates.items()}
    )
    if drop_ties:
        aggregated = aggregated.withColumn(
            "_is_first", F.rank().over(asc_window) == F.row_number().over(asc_window)
        )
        aggregated = aggregated.where("_is_first")
    return aggregated.where("_is_input").select(
        *(name for name in df.columns if name not in aggregates), *aggregates
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    block_duration: timedelta | None = None,
    *,
    rank_only: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with its key at or before its time, as the struct ``output_col``.

    Ties on time are broken by the remaining right columns in order, descending; columns in ``rank_only`` are
    then excluded from the struct. Null keys and null times never match. No intermediate row pairs are generated.

    With ``distinct``, left rows are deduplicated during the join's own sort, which avoids the extra shuffle
    of ``left.distinct()``. The key and time columns of ``left`` are scanned more than once.
    """
    block_width = to_micros(block_duration or choose_time_block(left.sparkSession))
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    top_row = F.max(F.struct(time_col, *value_cols))
    match_struct = F.struct(
        *(
            top_row[column].alias(column)
            for column in (time_col, *value_cols)
            if column not in rank_only
        )
    )
    candidates = (
        right.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(match_struct.alias(output_col))
    )

    sort_cols = [time_col, "_is_left"]
    if distinct:
        left = _deduplicate_hot_keys(left, [*keys, time_col])
        sort_cols += [
            column for column in left.columns if column not in (*keys, time_col)
        ]
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    # The time column already orders each block, so use the block start as the position to avoid shuffling it twice.
    block_start = floor_to_multiple(F.unix_micros(time_col), block_width)
    matched = with_running_aggregates(
        combined,
        keys,
        block_start,
        block_width,
        {output_col: RunningAggregate.max(F.col(output_col))},
        sort_cols,
        drop_ties=distinct,
    )
    return matched.where("_is_left").drop("_is_left")


def _deduplicate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates only for values of ``keys`` that are frequent enough to overload a task."""
    key_hash = F.xxhash64(*keys)
    if not (hot_hashes := find_hot_values(df, key_hash)):
        return df
    return df.where(~key_hash.isin(hot_hashes)).union(
        df.where(key_hash.isin(hot_hashes)).distinct()
    )


def _preceding_block_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_width: int,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per block with the totals of the preceding full blocks. It has no position, so it sorts first."""
    block_totals = df.groupBy(*keys, "_block").agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    window = Window.partitionBy(*keys).orderBy("_block")

    def aggregate_preceding(name: str, agg: RunningAggregate) -> Column:
        frame_start = (
            Window.unboundedPreceding if agg.reach is None else block_width - agg.reach
        )
        return agg.aggregate(name).over(window.rangeBetween(frame_start, -block_width))

    return block_totals.withColumns(
        {name: aggregate_preceding(name, agg) for name, agg in aggregates.items()}
    )


def _shift_to_range_end(
    df: DataFrame,
    keys: Sequence[str],
    lookback: int,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return a copy of the values, shifted forward to the last position whose window still includes them."""
    return df.select(
        *keys,
        (F.col("_block") + lookback).alias("_block"),
        (F.col("_position") + lookback).alias("_position"),
        *(
            F.col(name).alias(f"_far_{name}")
            for name, agg in aggregates.items()
            if agg.reach == lookback
        ),
    )
