"""Offset-based metrics for ingested messages: progress, consumer lag, gaps and out-of-order events.

Topic partitions can be heavily skewed, so nothing here sorts or joins by partition alone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.clock import elapsed, floor_to_multiple, to_micros
from weirhouse.operators.lookup import lookup_join, write_snapshot
from weirhouse.operators.ordered import RunningAggregate, with_running_aggregates
from weirhouse.sources.broker import consumer_group
from weirhouse.sources.envelope import MESSAGE_ID_COLS, TOPIC_PARTITION_COLS

# Offsets are unique within a partition, so this is also the maximum number of messages per block.
OFFSET_BLOCK = 8192

LATENESS_LIMITS = {
    "out_of_order": timedelta(0),
    "over_hour": timedelta(hours=1),
    "over_day": timedelta(days=1),
    "over_three_days": timedelta(days=3),
}


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ingested offset range and the ``end_offset`` its consumer group should commit."""
    return messages.groupBy(*TOPIC_PARTITION_COLS).agg(
        consumer_group(),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count("*").alias("row_count"),
    )


def find_gaps(messages: DataFrame) -> DataFrame:
    """Return each missing offset range, with the timestamps of the messages before and after it."""
    aggregates = {
        "previous": RunningAggregate.max(F.struct("offset", "timestamp")).before_row()
    }
    deduplicated = messages.select(*MESSAGE_ID_COLS, "timestamp").distinct()
    with_previous = with_running_aggregates(
        deduplicated, TOPIC_PARTITION_COLS, F.col("offset"), OFFSET_BLOCK, aggregates
    )
    return with_previous.where("offset - previous.offset > 1").selectExpr(
        *TOPIC_PARTITION_COLS,
        "previous.offset + 1 AS gap_start",
        "offset - 1 AS gap_end",
        "offset - previous.offset - 1 AS missing",
        "previous.timestamp AS before_timestamp",
        "timestamp AS after_timestamp",
    )


def measure_out_of_order(messages: DataFrame) -> DataFrame:
    """Count, per partition, the messages that lag the running maximum timestamp by more than each lateness limit."""
    deduplicated = messages.select(*MESSAGE_ID_COLS, "timestamp").distinct()
    aggregates = {"newest": RunningAggregate.max(F.col("timestamp"))}
    with_running_max = with_running_aggregates(
        deduplicated, TOPIC_PARTITION_COLS, F.col("offset"), OFFSET_BLOCK, aggregates
    )
    lateness = F.col("lateness_ms")
    return (
        with_running_max.withColumn("lateness_ms", elapsed("timestamp", "newest"))
        .groupBy(*TOPIC_PARTITION_COLS)
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(lateness * 1000 > to_micros(limit)).alias(name)
                for name, limit in LATENESS_LIMITS.items()
            ),
            F.max(lateness).alias("max_lateness_ms"),
        )
    )


def measure_lag(messages: DataFrame, commits: DataFrame, arrival_col: str) -> DataFrame:
    """Count messages at or above the latest committed offset, per consumer group and partition of its topics.

    Messages are pre-aggregated into offset ranges split at the committed offsets, then summed in descending
    offset order. The messages are therefore scanned once and not shuffled, regardless of the number of groups.
    """
    latest_commits = commits.groupBy("consumer_group", *TOPIC_PARTITION_COLS).agg(
        F.max(F.struct("committed_at", "next_offset"))["next_offset"].alias("offset")
    )
    offset_ranges = write_snapshot(
        _count_by_offset_range(messages, latest_commits, arrival_col), "stretches"
    ).rows
    aggregates = {
        "unread": RunningAggregate.sum(F.col("messages")),
        "oldest": RunningAggregate.min(F.col("first_arrival")),
    }
    combined = offset_ranges.drop("last_offset").unionByName(
        latest_commits, allowMissingColumns=True
    )
    # Each range summarises up to OFFSET_BLOCK messages, so a block of ranges is wider by that factor.
    running_totals = with_running_aggregates(
        combined,
        TOPIC_PARTITION_COLS,
        -F.col("offset"),
        OFFSET_BLOCK**2,
        aggregates,
        ["consumer_group"],
    )
    commit_lag = running_totals.where("consumer_group IS NOT NULL").drop(
        "messages", "first_arrival"
    )

    partition_stats = offset_ranges.groupBy(*TOPIC_PARTITION_COLS).agg(
        (F.max("last_offset") + 1).alias("end_offset"),
        F.sum("messages").alias("messages"),
        F.min("first_arrival").alias("first_arrival"),
    )
    subscriptions = (
        latest_commits.select("consumer_group", "topic")
        .distinct()
        .join(partition_stats, "topic")
    )
    return subscriptions.join(
        commit_lag, ["consumer_group", *TOPIC_PARTITION_COLS], "full_outer"
    ).selectExpr(
        "consumer_group",
        *TOPIC_PARTITION_COLS,
        "offset AS committed_offset",
        "end_offset",
        "if(offset IS NULL, messages, coalesce(unread, 0)) AS unread_messages",
        "if(offset IS NULL, first_arrival, oldest) AS oldest_unread",
    )


def _count_by_offset_range(
    messages: DataFrame, boundaries: DataFrame, arrival_col: str
) -> DataFrame:
    """Count distinct messages per offset range, splitting at each block start and each ``offset`` in ``boundaries``."""
    block_start = floor_to_multiple(F.col("offset"), OFFSET_BLOCK)
    block_key = F.concat_ws(":", *TOPIC_PARTITION_COLS, block_start).alias("block")
    boundaries_by_block = write_snapshot(
        boundaries.groupBy(block_key).agg(F.collect_set("offset").alias("cuts")), "cuts"
    )
    last_boundary = F.expr(
        "if(cuts IS NULL, NULL, array_max(filter(cuts, cut -> cut <= offset)))"
    )
    return (
        lookup_join(
            messages.select(*MESSAGE_ID_COLS, arrival_col, block_key),
            boundaries_by_block,
            "block",
        )
        .groupBy(
            *TOPIC_PARTITION_COLS, F.coalesce(last_boundary, block_start).alias("start")
        )
        .agg(
            F.bitmap_count(F.bitmap_construct_agg(F.col("offset") - block_start)).alias(
                "messages"
            ),
            F.min(arrival_col).alias("first_arrival"),
            F.max("offset").alias("last_offset"),
        )
        .withColumnRenamed("start", "offset")
    )
