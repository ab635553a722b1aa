"""Exact percentiles for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.clock import floor_to_multiple


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int = 4096,
) -> DataFrame:
    """Return ``row_count`` and the nearest-rank percentiles of the non-null integers in ``value_col``, per key.

    ``percentiles`` maps output column names to percentiles from 1 to 100. A histogram locates the bin containing
    each target rank, and only the distinct values in those bins are sorted.
    """
    binned = df.where(F.col(value_col).isNotNull()).select(
        F.struct(*keys).alias("_group"),
        floor_to_multiple(F.col(value_col), bin_width).alias("_bin"),
        value_col,
    )

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= F.col("row_count") * percentile

    group_window = Window.partitionBy("_group")
    histogram = (
        binned.groupBy("_group", "_bin")
        .agg(F.count("*").alias("_inside"))
        .withColumns(
            {
                "row_count": F.sum("_inside").over(group_window),
                "_below": F.sum("_inside").over(group_window.orderBy("_bin"))
                - F.col("_inside"),
            }
        )
    )
    preceding_count = F.col("_below")
    cumulative_count = F.col("_below") + F.col("_inside")
    is_target_bin = reduce(
        or_,
        (
            reaches_percentile(cumulative_count, p)
            & ~reaches_percentile(preceding_count, p)
            for p in percentiles.values()
        ),
    )

    rank = preceding_count + F.sum("count").over(
        Window.partitionBy("_group", "_bin").orderBy(value_col)
    )
    return (
        binned.groupBy("_group", "_bin", value_col)
        .count()
        .join(histogram.where(is_target_bin), ["_group", "_bin"])
        .withColumn("_rank", rank)
        .groupBy("_group", "row_count")
        .agg(
            *(
                F.min(
                    F.when(reaches_percentile(F.col("_rank"), p), F.col(value_col))
                ).alias(name)
                for name, p in percentiles.items()
            )
        )
        .select("_group.*", "row_count", *percentiles)
    )
