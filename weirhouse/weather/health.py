"""Monitoring reports for the platform's topics and history table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.monitoring import content, loads, offsets, traffic
from weirhouse.operators.graph import chain_roots
from weirhouse.sources.envelope import KAFKA_DATE_COL
from weirhouse.sources.replay import ARRIVAL_COL
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.weather.dataset import load_all_messages, load
from weirhouse.weather.fields import WIRE_NAMES

END_OF_ARCHIVE = datetime(2025, 3, 31, tzinfo=UTC)


def table_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = END_OF_ARCHIVE
) -> DataFrame:
    """Report each topic's ingested row count and the age of its latest message."""
    return loads.measure_freshness(load_all_messages(spark, data_dir), as_of)


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the offset that the consumer group should commit for each partition."""
    return (
        Lakehouse.scratch(spark)
        .replace(
            "bronze.offsets", offsets.end_offsets(load_all_messages(spark, data_dir))
        )
        .read()
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition of the topics it reads."""
    commits_df = load(spark, data_dir, "offset_commits")
    return offsets.measure_lag(
        load(spark, data_dir, "weather_messages"), commits_df, ARRIVAL_COL
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were never ingested. Ingestion does not fail or warn on data loss."""
    return offsets.find_gaps(load(spark, data_dir, "weather_messages"))


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages that a watermark of one hour, one day or three days could drop."""
    return offsets.measure_out_of_order(load(spark, data_dir, "weather_messages"))


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages duplicated in the history table by retried loads."""
    return loads.find_duplicate_loads(load(spark, data_dir, "weather_history"))


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topics with the history table, distinguishing skipped messages from pending ones."""
    return loads.reconcile(
        load(spark, data_dir, "weather_messages"),
        load(spark, data_dir, "weather_history"),
    )


def load_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history table's daily load latency against a ten-minute target."""
    return loads.measure_load_latency(load(spark, data_dir, "weather_history"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the observed payload fields, their JSON types, and whether the schema includes them."""
    return content.profile_payload_fields(
        load(spark, data_dir, "weather_messages"),
        list(WIRE_NAMES.values()),
        ARRIVAL_COL,
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history table's payload columns by day to help detect faulty loads."""
    return content.profile_columns(
        load(spark, data_dir, "weather_history"), KAFKA_DATE_COL, list(WIRE_NAMES)
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key and payload counts to size deduplication state and detect inactive producers."""
    return traffic.distinct_counts(load(spark, data_dir, "weather_messages"))


def approx_message_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of arrival delay and message size to tune watermarks and batch limits."""
    return traffic.delay_and_size_quantiles(
        load_all_messages(spark, data_dir), ARRIVAL_COL
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would skew a topic's partitions and merges."""
    return traffic.hot_keys(load(spark, data_dir, "weather_messages"))


def station_relay_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station's gateway and hop count, flagging broken or cyclic relay chains."""
    roots_df = chain_roots(load(spark, data_dir, "stations"), "station_id", "relay_id")
    return roots_df.selectExpr(
        "station_id", "outcome", "root AS gateway_id", "int(hops) AS hops"
    )
