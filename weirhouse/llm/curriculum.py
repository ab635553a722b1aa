"""Source mixing with target weights that change during training, using only DataFrame functions.

A source's schedule gives its weight at evenly spaced knots from the start of training (position 0) to its end
(position 1), with linear interpolation in between. The area under it is the source's overall weight, which determines
its target. The area up to a position, scaled to that target, is the source's cumulative demand. A document is
scheduled where demand reaches its midpoint, found by inverting that curve. Sorting by position gives the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.keyed import with_prefix_sum
from weirhouse.operators.lookup import write_snapshot

_ADDED_COLUMNS = ("size", "source_size", "target", "taken", "positions")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def allocate_documents(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, and at which training positions.

    ``schedules`` has one row per ``source``, with two or more non-negative numbers in ``weights``. The sources share
    ``budget`` times the sum of ``size``. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed by weight. A source's documents are sampled whole, without replacement within an epoch,
    in a pseudo-random order derived from ``doc_id`` and ``seed``. The sampled total is therefore within half a
    document of the target, and the result is deterministic.

    Adds ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` (one entry per sample), replacing existing
    columns with those names. A null source is treated like any other. Documents with a null or zero size and sources
    without a schedule are never sampled. Duplicate rows count as separate documents, and empty input gives empty
    output. ``documents`` is scanned three times, so materialise it first if ``size`` is expensive to compute.
    """
    keyed = documents.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    source_sizes = keyed.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = schedules.select(
        F.struct("source").alias("key"), F.col("weights").cast("array<double>")
    )
    sources = source_sizes.join(source_weights, "key", "left").withColumn(
        "areas", _cumulative_areas(F.col("weights"))
    )
    targets = write_snapshot(_with_targets(sources, budget, max_epochs), "targets").rows

    sort_key = F.xxhash64("row.doc_id", "size", F.lit(seed))
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    allocated = with_prefix_sum(
        keyed, "key", F.col("size"), sort_key, targets
    ).withColumns(
        {
            "positions": F.transform(
                sampled_midpoints,
                lambda midpoint: _position(midpoint / F.col("target")),
            ),
            "taken": F.size(sampled_midpoints) * F.col("size"),
        }
    )
    return allocated.select(
        *(
            F.col("row")[name].alias(name)
            for name in documents.drop(*_ADDED_COLUMNS).columns
        ),
        *_ADDED_COLUMNS,
    )


def mix(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, as often as :func:`allocate_documents` samples it, globally sorted by position."""
    wrapped = documents.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("document")
    )
    allocated = allocate_documents(
        wrapped, schedules, F.col("size"), budget, max_epochs, seed
    )
    samples = allocated.select(
        "doc_id", "document", F.explode("positions").alias("position")
    )
    return samples.orderBy("position", "doc_id").select("document.*")


def _cumulative_areas(weights: Column) -> Column:
    """Compute the cumulative area under a schedule at each knot, using the trapezoidal rule."""
    num_segments = F.size(weights) - 1

    def area_up_to(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(weights, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (prefix_sum - (weights[0] + weight) / 2) / num_segments

    return F.transform(weights, area_up_to)


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to each source's row by water-filling: its weight times a shared level, limited to its cap.

    Sources reach their caps in order of cap / weight. Each source gives a candidate level by assuming that only the
    preceding sources are capped. No candidate exceeds the true level, and that of the first uncapped source equals
    it, so the maximum is used.
    """
    weight = F.coalesce(F.element_at("areas", -1), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0.0)
    window = Window.orderBy(F.try_divide(cap, weight), "key")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_budget = F.sum("source_size").over(full_window) * budget - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    return levels.withColumn(
        "target", F.least(cap, weight * F.max("level").over(full_window))
    ).drop("level")


def _position(fraction: Column) -> Column:
    """Find the position where a source's cumulative demand reaches ``fraction`` of its target.

    Locates segment ``i`` among the schedule's ``n`` segments and solves a quadratic within it.
    """
    areas = F.col("areas")
    weights = F.col("weights")
    n = F.size("weights") - 1
    target_area = fraction * F.element_at(areas, -1)
    i = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = (target_area - areas[i]) * n
    intercept = weights[i]
    slope = weights[i + 1] - weights[i]
    return (
        i
        + 2
        * residual
        / (
            intercept
            + F.sqrt(
                F.greatest(intercept * intercept + 2 * slope * residual, F.lit(0.0))
            )
        )
    ) / n
