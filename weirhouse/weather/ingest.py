"""Jobs that ingest topics into bronze and load the data downstream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.plans.settings import AVAILABLE_NOW_TRIGGER
from weirhouse.sources.broker import Subscription
from weirhouse.sources.envelope import (
    KAFKA_DATE_COL,
    MESSAGE_ID_COLS,
    TOPIC_PARTITION_COLS,
    to_bronze,
    with_text_payload,
)
from weirhouse.sources.files import Backlog
from weirhouse.sources.replay import Replay
from weirhouse.streaming.bronze import BronzeStream, create_bronze_table
from weirhouse.streaming.export import ExportStream
from weirhouse.streaming.query import await_queries_or_raise, build_stream_writer
from weirhouse.streaming.silver import SilverStream
from weirhouse.tables.base import Table
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.tables.layout import extract_batch_id
from weirhouse.weather import dataset
from weirhouse.weather.reports import compute_daily_peaks

BRONZE_READINGS = "bronze.readings"
SILVER_READINGS = "silver.readings"


def load_bronze(lakehouse: Lakehouse, data_dir: str) -> Table:
    """Bulk-load all reading messages into the bronze table, for jobs that use it as their source."""
    bronze = create_bronze_table(lakehouse, BRONZE_READINGS)
    bronze.append(
        to_bronze(dataset.load(lakehouse.spark, data_dir, "weather_messages"))
    )
    return bronze


def topic_to_bronze(
    spark: SparkSession, data_dir: str, topic: str = "sky_north_test_v2"
) -> DataFrame:
    """Ingest one topic into a date-partitioned bronze table and return its rows with hex keys and MD5-hashed values."""
    lakehouse = Lakehouse.scratch(spark)
    bronze_stream = BronzeStream(
        BRONZE_READINGS,
        "checkpoints/bronze",
        Subscription(topic),
        trigger=AVAILABLE_NOW_TRIGGER,
        progress_table="bronze.progress",
    )
    await_queries_or_raise(
        bronze_stream.start(lakehouse, dataset.create_readings_broker(spark, data_dir))
    )
    bronze_df = lakehouse.open(bronze_stream.table).read()
    return bronze_df.select(
        F.hex("key").alias("key_hex"),
        *MESSAGE_ID_COLS,
        "timestamp",
        "timestampType",
        F.md5("value").alias("value_md5"),
        F.array_size("headers").alias("header_count"),
        KAFKA_DATE_COL,
    )


def topic_to_text_table(
    spark: SparkSession, data_dir: str, topic: str = "sky_south_test_v2"
) -> DataFrame:
    """Stream one topic into a catalog table using Spark's built-in sink, decoding payloads as text."""
    lakehouse = Lakehouse.scratch(spark)
    messages_df = with_text_payload(
        dataset.create_readings_broker(spark, data_dir).subscribe(Subscription(topic))
    )
    table_name = lakehouse.declare("bronze.readings_text", messages_df.schema)
    await_queries_or_raise(
        build_stream_writer(
            lakehouse, messages_df, f"{topic}_text_stream", "checkpoints/text"
        ).toTable(table_name)
    )
    return spark.table(table_name).select(
        F.hex("key").alias("key_hex"),
        *MESSAGE_ID_COLS,
        "timestamp",
        "timestampType",
        "payload",
    )


def rate_limited_ingest(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = None,
    min_partitions: int | None = 4,
) -> DataFrame:
    """Ingest the backlog of all topics, limited to ``cap`` messages per batch, and return each message's batch ID.

    ``cap`` defaults to one eighth of the backlog, with a minimum of 1000.
    """
    lakehouse = Lakehouse.scratch(spark)
    backlog = Backlog(
        dataset.load(spark, data_dir, "weather_messages"), drop_copies=True
    )
    cap = cap or max(1000, math.ceil(backlog.size / 8))
    subscription = Subscription(max_offsets=cap, min_partitions=min_partitions)
    # Disable compaction to preserve the mapping from files to batch IDs.
    bronze_stream = BronzeStream(
        BRONZE_READINGS,
        "checkpoints/bronze",
        subscription,
        trigger=AVAILABLE_NOW_TRIGGER,
        compact_every=None,
    )
    await_queries_or_raise(
        bronze_stream.start(
            lakehouse, backlog.segmented(lakehouse.path("topics"), subscription)
        )
    )
    return (
        lakehouse.open(bronze_stream.table)
        .read()
        .select(*MESSAGE_ID_COLS, extract_batch_id().alias("batch_no"))
    )


def batch_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics in weekly batches and return the progress log of input row counts and end offsets."""
    lakehouse = Lakehouse.scratch(spark)
    weekly_replay = Replay(dataset.load(spark, data_dir, "weather_messages"))
    bronze_stream = BronzeStream(
        BRONZE_READINGS,
        "checkpoints/bronze",
        trigger=AVAILABLE_NOW_TRIGGER,
        progress_table="bronze.progress",
    )
    for messages_df in weekly_replay:
        await_queries_or_raise(bronze_stream.start_from(lakehouse, messages_df))
    batch_week = F.get(
        F.lit(weekly_replay.periods).cast("array<date>"), F.col("batch_no").cast("int")
    )
    progress_df = lakehouse.open("bronze.progress").read()
    return progress_df.select(
        batch_week.alias("batch_week"),
        *TOPIC_PARTITION_COLS,
        "input_rows",
        "end_offset",
        "logged_at",
    )


def topic_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from topics through bronze to silver, and return daily peaks per location."""
    lakehouse = Lakehouse.scratch(spark)
    bronze_stream = BronzeStream(
        BRONZE_READINGS, "checkpoints/bronze", trigger=AVAILABLE_NOW_TRIGGER
    )
    silver_stream = SilverStream(
        dataset.spec(spark, "readings"),
        SILVER_READINGS,
        "checkpoints/silver",
        source=bronze_stream.table,
        payload_schema=dataset.payload_schema(spark, "reading"),
    )
    await_queries_or_raise(
        bronze_stream.start(lakehouse, dataset.create_readings_broker(spark, data_dir))
    )
    return compute_daily_peaks(silver_stream.catch_up(lakehouse).read())


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze to warehouse staging directories using the standard load and a custom load of parsed readings.

    Returns control totals, computed from the staged files, that the warehouse uses to validate its bulk load.
    """
    lakehouse = Lakehouse.scratch(spark)
    load_bronze(lakehouse, data_dir)
    sql_by_load = {
        "standard": None,
        "custom": dataset.read_sql_file(spark, "loads/located_readings"),
    }
    stage_paths = {load: lakehouse.path(f"stage/{load}") for load in sql_by_load}
    export_streams = [
        ExportStream(
            BRONZE_READINGS,
            f"checkpoints/{load}",
            "parquet",
            {"path": stage_paths[load]},
            sql,
            AVAILABLE_NOW_TRIGGER,
        )
        for load, sql in sql_by_load.items()
    ]
    await_queries_or_raise(*(stream.start(lakehouse) for stream in export_streams))

    reader = spark.read.schema(
        "kafka_topic string, kafka_date date, kafka_timestamp timestamp"
    )
    standard_df, custom_df = (
        reader.parquet(path).withColumn("load", F.lit(load))
        for load, path in stage_paths.items()
    )
    return (
        standard_df.union(custom_df)
        .groupBy("load", "kafka_topic", KAFKA_DATE_COL)
        .agg(
            F.count("*").alias("row_count"),
            F.min("kafka_timestamp").alias("first_timestamp"),
            F.max("kafka_timestamp").alias("last_timestamp"),
        )
    )
