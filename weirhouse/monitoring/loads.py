"""Load audits: freshness, duplicates, latency and bronze-to-silver reconciliation.

Silver tables must have the lineage columns ``kafka_topic``, ``kafka_partition``, ``kafka_offset`` and
``kafka_timestamp``, plus the write timestamp in ``load_time``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.clock import elapsed, utc_day
from weirhouse.operators.lookup import lookup_join, write_snapshot
from weirhouse.operators.quantiles import exact_percentiles
from weirhouse.sources.envelope import MESSAGE_ID_COLS, TOPIC_PARTITION_COLS

LINEAGE_COLUMNS = tuple(f"kafka_{name}" for name in MESSAGE_ID_COLS)


def measure_freshness(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each topic's row count and the age of its latest message at ``as_of`` (default: now)."""
    as_of_ts = F.current_timestamp() if as_of is None else F.lit(as_of)
    topic_stats_df = messages.groupBy("topic").agg(
        F.count("*").alias("row_count"), F.max("timestamp").alias("newest_timestamp")
    )
    return topic_stats_df.withColumns(
        {"as_of": as_of_ts, "age_ms": elapsed("newest_timestamp", as_of_ts)}
    )


def find_duplicate_loads(silver: DataFrame) -> DataFrame:
    """Return the duplicated messages in a silver table, with a summary of the loads that wrote them."""
    per_load_df = silver.groupBy(*LINEAGE_COLUMNS, "load_time").count()
    per_message_df = per_load_df.groupBy(*LINEAGE_COLUMNS).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("loads"),
        F.min("load_time").alias("first_load"),
        F.max("load_time").alias("last_load"),
    )
    return per_message_df.where("copies > 1")


def measure_load_latency(
    silver: DataFrame, target: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute exact median, p95 and maximum latency, and the row count over ``target``, per topic and load date."""
    group_cols = ["kafka_topic", "load_date"]
    latencies_df = silver.select(
        "kafka_topic",
        utc_day("load_time").alias("load_date"),
        elapsed("kafka_timestamp", "load_time").alias("latency_ms"),
    )
    percentiles_df = exact_percentiles(
        latencies_df, group_cols, "latency_ms", {"median_ms": 50, "p95_ms": 95}
    )
    tail_stats_df = latencies_df.groupBy(group_cols).agg(
        F.max("latency_ms").alias("max_ms"),
        F.count_if(F.col("latency_ms") > target // timedelta(milliseconds=1)).alias(
            "over_target"
        ),
    )
    return percentiles_df.join(tail_stats_df, group_cols)


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count ``loaded``, ``silver_only``, ``skipped`` and ``pending`` messages per topic partition.

    A message missing from silver counts as skipped if silver already has a later offset. Offsets are shuffled as
    bitmaps, at about one bit each, and intersection sizes are derived from the sizes of their unions.
    """
    partition_key = F.concat_ws(":", *TOPIC_PARTITION_COLS).alias("log")
    silver_offsets_df = silver.select(*LINEAGE_COLUMNS).toDF(*MESSAGE_ID_COLS)
    high_watermarks = write_snapshot(
        silver_offsets_df.groupBy(partition_key).agg(
            F.max("offset").alias("last_loaded")
        ),
        "load-marks",
    )
    bronze_offsets_df = lookup_join(
        bronze.select(*MESSAGE_ID_COLS, partition_key), high_watermarks, "log"
    )
    tagged_offsets_df = bronze_offsets_df.selectExpr(
        *MESSAGE_ID_COLS, "if(offset <= last_loaded, 'due', 'pending') AS side"
    ).union(silver_offsets_df.withColumn("side", F.lit("silver")))

    def count_distinct_offsets(*sides: str) -> Column:
        bit_position = F.when(
            F.col("side").isin(*sides), F.bitmap_bit_position("offset")
        )
        return F.bitmap_count(F.bitmap_construct_agg(bit_position)).alias(
            "_or_".join(sides)
        )

    bucket_counts_df = tagged_offsets_df.groupBy(
        *TOPIC_PARTITION_COLS, F.bitmap_bucket_number("offset")
    ).agg(
        count_distinct_offsets("due"),
        count_distinct_offsets("silver"),
        count_distinct_offsets("due", "silver"),
        count_distinct_offsets("pending"),
    )
    return bucket_counts_df.groupBy(*TOPIC_PARTITION_COLS).agg(
        F.expr("sum(due + silver - due_or_silver) AS loaded"),
        F.expr("sum(due_or_silver - due) AS silver_only"),
        F.expr("sum(due_or_silver - silver) AS skipped"),
        F.expr("sum(pending) AS pending"),
    )
