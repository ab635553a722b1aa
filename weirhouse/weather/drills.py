"""Operational tests that run restarts, crashes and retention on real data to verify exactly-once processing."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.monitoring.traffic import value_bytes
from weirhouse.plans.settings import AVAILABLE_NOW_TRIGGER
from weirhouse.plans.spec import Spec
from weirhouse.sources.envelope import (
    KAFKA_DATE_COL,
    MESSAGE_ID_COLS,
    TOPIC_PARTITION_COLS,
    to_bronze,
)
from weirhouse.sources.files import FileBroker
from weirhouse.sources.replay import ARRIVAL_COL, Replay
from weirhouse.streaming.bronze import BronzeStream, create_bronze_table
from weirhouse.streaming.query import Sink, await_queries_or_raise, start, await_queries
from weirhouse.streaming.silver import SilverStream
from weirhouse.streaming.sinks import make_merge_sink
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.weather import dataset
from weirhouse.weather.ingest import BRONZE_READINGS, SILVER_READINGS
from weirhouse.weather.merges import FEED_ORDER, STATIONS, load_stations

logger = logging.getLogger(__name__)

CUTOVER = datetime(2025, 3, 17, tzinfo=UTC)


class FailOnceSink:
    """Sink wrapper that fails once, after ``sink`` writes the given batch but before Spark commits the checkpoint."""

    MESSAGE = "Planned crash of a recovery drill"

    def __init__(self, sink: Sink, batch_number: int) -> None:
        self._sink = sink
        self._due: int | None = batch_number

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        self._sink(batch_df, number)
        if number == self._due:
            self._due = None
            raise RuntimeError(self.MESSAGE)


def interval_trigger_ingest(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    interval: str = "100 milliseconds",
) -> DataFrame:
    """Ingest the topics with both a long-running processing-time stream and an available-now stream.

    Returns row and byte counts per topic and day for both tables, which should match.
    """
    lakehouse = Lakehouse.scratch(spark)
    before_df, after_df = _split_at_cutover(
        dataset.load(spark, data_dir, "weather_messages"), cutover
    )
    broker = FileBroker(spark, lakehouse.path("topics"))
    streams = {
        mode: BronzeStream(
            f"bronze.by_{mode}", f"checkpoints/{mode}", region=mode, trigger=trigger
        )
        for mode, trigger in {
            "interval": interval,
            AVAILABLE_NOW_TRIGGER: AVAILABLE_NOW_TRIGGER,
        }.items()
    }

    broker.publish(before_df)
    interval_query = streams["interval"].start(lakehouse, broker)
    try:
        interval_query.processAllAvailable()
        broker.publish(after_df)
        await_queries_or_raise(streams[AVAILABLE_NOW_TRIGGER].start(lakehouse, broker))
        interval_query.processAllAvailable()
    finally:
        interval_query.stop()

    interval_df, available_now_df = (
        lakehouse.open(s.table).read().withColumn("trigger_mode", F.lit(mode))
        for mode, s in streams.items()
    )
    grouped = interval_df.union(available_now_df).groupBy(
        "trigger_mode", "topic", KAFKA_DATE_COL
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum(value_bytes()).alias("value_bytes")
    )


def two_hop_restart_resume(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Run the bronze and silver streams three times from their checkpoints, the last time with no new input.

    Returns the row count and offset range per run and topic partition.
    """
    lakehouse = Lakehouse.scratch(spark)
    broker = FileBroker(spark, lakehouse.path("topics"))
    bronze_stream = BronzeStream(
        BRONZE_READINGS, "checkpoints/bronze", trigger=AVAILABLE_NOW_TRIGGER
    )
    input_dfs = (
        *_split_at_cutover(dataset.load(spark, data_dir, "weather_messages"), cutover),
        None,
    )
    for run_no, input_df in enumerate(input_dfs, start=1):
        if input_df is not None:
            broker.publish(input_df)
        run_spec = Spec(select=[f"{run_no} AS run_no", *MESSAGE_ID_COLS, "payload"])
        silver_stream = SilverStream(
            run_spec, SILVER_READINGS, "checkpoints/silver", source=bronze_stream.table
        )
        await_queries_or_raise(bronze_stream.start(lakehouse, broker))
        silver_stream.catch_up(lakehouse)
    grouped = (
        lakehouse.open(SILVER_READINGS).read().groupBy("run_no", *TOPIC_PARTITION_COLS)
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def bronze_retention_tail(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    keep_from: date = date(2025, 3, 10),
) -> DataFrame:
    """Delete expired bronze partitions between two silver stream runs and return both tables' daily row counts."""
    lakehouse = Lakehouse.scratch(spark)
    before_df, after_df = _split_at_cutover(
        dataset.load(spark, data_dir, "weather_messages"), cutover
    )
    bronze = create_bronze_table(lakehouse, BRONZE_READINGS)
    spec = Spec(select=[*MESSAGE_ID_COLS, KAFKA_DATE_COL, "payload"])
    silver_stream = SilverStream(
        spec, SILVER_READINGS, "checkpoints/silver", source=BRONZE_READINGS
    )

    bronze.append(to_bronze(before_df))
    silver_stream.catch_up(lakehouse)
    bronze.delete_partitions(f"{KAFKA_DATE_COL} < '{keep_from}'")
    bronze.remove_replaced_files(timedelta(0))
    bronze.append(to_bronze(after_df))
    silver = silver_stream.catch_up(lakehouse)

    combined_df = (
        bronze.read()
        .selectExpr(KAFKA_DATE_COL, "true AS is_bronze")
        .union(silver.read().selectExpr(KAFKA_DATE_COL, "false"))
    )
    return combined_df.groupBy(KAFKA_DATE_COL).agg(
        F.expr("count_if(is_bronze) AS bronze_rows"),
        F.expr("count_if(NOT is_bronze) AS silver_rows"),
    )


def silver_schema_upgrade(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Resume a silver stream with an evolved schema and spec. The added columns are null in existing rows."""
    lakehouse = Lakehouse.scratch(spark)
    bronze = create_bronze_table(lakehouse, BRONZE_READINGS)
    input_dfs = _split_at_cutover(
        dataset.load(spark, data_dir, "weather_messages"), cutover
    )
    for input_df, spec_name, schema_name in zip(
        input_dfs, ("humidity", "humidity_and_sensors"), ("reading", "sensor_reading")
    ):
        bronze.append(to_bronze(input_df))
        silver_stream = SilverStream(
            dataset.spec(spark, spec_name),
            SILVER_READINGS,
            "checkpoints/silver",
            source=BRONZE_READINGS,
            payload_schema=dataset.payload_schema(spark, schema_name),
            add_columns=True,
        )
        silver_stream.catch_up(lakehouse)
    return spark.table(lakehouse.catalog_name(SILVER_READINGS))


def upsert_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the station change feed, crash after the second batch is written, restart, and return the stations.

    Changes with a null merge key never match, so a batch applied twice would produce a duplicate row.
    """
    lakehouse = Lakehouse.scratch(spark)
    spec = load_stations(
        lakehouse, data_dir, dataset.spec(spark, "stations_with_unkeyed")
    )
    stations_table = lakehouse.open(STATIONS)
    weekly_replay = Replay(dataset.load(spark, data_dir, "station_changes"))
    upsert_sink = make_merge_sink(
        stations_table,
        spec.upsert_rule(),
        lambda batch_df: spec.winners(batch_df, FEED_ORDER),
    )
    sink = FailOnceSink(
        upsert_sink, batch_number=min(1, len(weekly_replay.periods) - 1)
    )
    for changes_df in weekly_replay:
        start_query = partial(
            start,
            lakehouse,
            spec.apply(changes_df),
            sink,
            "station_drill_stream",
            "checkpoints/stations",
        )
        for failure in await_queries(start_query()):
            if FailOnceSink.MESSAGE not in str(failure):
                raise failure
            logger.info("Restarting from the checkpoint after the planned crash")
            await_queries_or_raise(start_query())
    return stations_table.read().drop(*spec.bucket_columns)


def _split_at_cutover(
    messages_df: DataFrame, cutover: datetime
) -> tuple[DataFrame, DataFrame]:
    return messages_df.where(F.col(ARRIVAL_COL) < cutover), messages_df.where(
        F.col(ARRIVAL_COL) >= cutover
    )
