"""Silver transformations that filter, deduplicate, parse and flatten messages, mostly driven by specs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.clock import utc_week
from weirhouse.monitoring.loads import LINEAGE_COLUMNS
from weirhouse.operators.dedup import DEFAULT_WATERMARK_DELAY
from weirhouse.plans.settings import AVAILABLE_NOW_TRIGGER
from weirhouse.sources.envelope import (
    MESSAGE_ID_COLS,
    to_bronze,
    with_kafka_date,
    with_text_payload,
)
from weirhouse.sources.replay import ARRIVAL_COL, BULK_WEEKS, Replay
from weirhouse.streaming.quarantine import (
    VERDICT_OK,
    make_quarantine_sink,
    validate_messages,
)
from weirhouse.streaming.query import drain, await_queries_or_raise, build_stream_writer
from weirhouse.streaming.silver import SilverStream
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.weather import dataset
from weirhouse.weather.fields import WIRE_NAMES, with_reading_fields
from weirhouse.weather.ingest import BRONZE_READINGS, SILVER_READINGS, load_bronze


def bronze_to_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from bronze and append one flattened silver row per message, with a message key and lineage columns."""
    lakehouse = Lakehouse.scratch(spark)
    load_bronze(lakehouse, data_dir)
    schema_ddl = (
        "message_key string, load_time timestamp, kafka_topic string, kafka_partition int, kafka_offset bigint, "
        f"kafka_timestamp timestamp, kafka_date date, {', '.join(f'{name} string' for name in WIRE_NAMES)}"
    )
    silver = lakehouse.create(SILVER_READINGS, StructType.fromDDL(schema_ddl))
    stream = SilverStream(
        dataset.spec(spark, "keyed_readings"),
        SILVER_READINGS,
        "checkpoints/silver",
        source=BRONZE_READINGS,
        payload_schema=dataset.payload_schema(spark, "reading"),
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    await_queries_or_raise(stream.start(lakehouse))
    return silver.read()


def spec_lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze through a spec of plain casts. Unparseable measures become null, even in ANSI mode."""
    lakehouse = Lakehouse.scratch(spark)
    load_bronze(lakehouse, data_dir)
    stream = SilverStream(
        dataset.spec(spark, "plain_casts"),
        "silver.measures",
        "checkpoints/silver",
        source=BRONZE_READINGS,
        payload_schema=dataset.payload_schema(spark, "reading"),
    )
    return stream.catch_up(lakehouse).read()


def text_table_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a catalog table of text payloads into a flat table, extracting fields by JSON path without a schema."""
    lakehouse = Lakehouse.scratch(spark)
    messages = with_text_payload(dataset.load(spark, data_dir, "weather_messages"))
    bronze = lakehouse.declare("bronze.readings_text", messages.schema)
    messages.write.insertInto(bronze)

    schema = StructType.fromDDL(dataset.SCHEMAS["weather_history"])
    silver = lakehouse.declare(SILVER_READINGS, schema)
    readings = (
        with_reading_fields(
            with_kafka_date(spark.readStream.table(bronze)),
            *WIRE_NAMES,
            payload="payload",
        )
        .withColumnsRenamed(
            {name: f"kafka_{name}" for name in (*MESSAGE_ID_COLS, "timestamp")}
        )
        .withColumn("load_time", F.current_timestamp())
        .select(schema.names)
    )
    await_queries_or_raise(
        build_stream_writer(
            lakehouse, readings, "flattening_stream", "checkpoints/silver"
        ).toTable(silver)
    )
    return spark.table(silver)


def envelope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select two weeks of keyed JSON messages by filtering on envelope fields and headers before parsing."""
    return dataset.spec(spark, "json_messages").apply(
        with_kafka_date(dataset.load(spark, data_dir, "weather_messages"))
    )


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message header, with its position, for tracing producers and routes."""
    return dataset.spec(spark, "headers").apply(
        dataset.load(spark, data_dir, "weather_messages")
    )


def parse_typed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse forecast messages into typed columns. Malformed payloads or fields produce nulls."""
    return _apply_forecast_spec(spark, data_dir, "forecast_summaries")


def explode_nested_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode forecasts into one row per forecast day and hour."""
    return _apply_forecast_spec(spark, data_dir, "forecast_hours")


def explode_sibling_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross product of forecast days and alerts within each message."""
    return _apply_forecast_spec(spark, data_dir, "forecast_day_alerts")


def full_spec_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find freezing, windy hours by streaming forecasts through a spec that uses every stage."""
    stream = SilverStream(
        dataset.spec(spark, "freezing_windy_hours"),
        "silver.freezing_windy_hours",
        "checkpoints/silver",
        payload_schema=dataset.payload_schema(spark, "forecast"),
        expire_keys=True,
    )
    return _replay_with_dedup(
        stream,
        dataset.load(spark, data_dir, "forecast_messages"),
        utc_week(ARRIVAL_COL, BULK_WEEKS),
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings to silver, quarantine the rest, and return the validation result for rows in both tables."""
    lakehouse = Lakehouse.scratch(spark)
    spec = dataset.spec(spark, "readings")
    messages = to_bronze(dataset.stream(spark, data_dir, "weather_messages"))
    validated = validate_messages(
        messages, dataset.payload_schema(spark, "reading"), "location"
    )
    silver = lakehouse.create(SILVER_READINGS, spec.shape(validated).schema)
    quarantine = lakehouse.create("silver.quarantine", validated.drop("payload").schema)
    drain(
        lakehouse,
        [validated],
        make_quarantine_sink(silver, spec.shape, quarantine),
        "quarantine",
    )

    valid_rows = (
        silver.read()
        .select(*LINEAGE_COLUMNS, F.lit(VERDICT_OK))
        .toDF(*MESSAGE_ID_COLS, "verdict")
    )
    return valid_rows.union(quarantine.read().select(*MESSAGE_ID_COLS, "verdict"))


def stream_late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first arrival per topic, key and timestamp, dropping late data behind the three-day watermark."""
    messages = dataset.load(spark, data_dir, "weather_messages").select(
        "topic", "key", "timestamp", ARRIVAL_COL
    )
    stream = SilverStream(
        dataset.spec(spark, "first_arrivals"), "silver.arrivals", "checkpoints/silver"
    )
    return _replay_with_dedup(stream, messages, utc_week(ARRIVAL_COL))


def stream_dedup_expiring(
    spark: SparkSession, data_dir: str, delay: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Drop duplicate payloads for at least ``delay`` and count the remaining copies of each payload.

    The state store holds a digest of each value, so state size does not depend on message size.
    """
    messages = dataset.load(spark, data_dir, "weather_messages").selectExpr(
        "topic",
        "key",
        "timestamp",
        "unhex(sha2(value, 256)) AS value_digest",
        "md5(value) AS value_md5",
        ARRIVAL_COL,
    )
    stream = SilverStream(
        dataset.spec(spark, "fresh_contents"),
        "silver.contents",
        "checkpoints/silver",
        watermark_delay=delay,
        expire_keys=True,
    )
    deduplicated = _replay_with_dedup(stream, messages, utc_week(ARRIVAL_COL))
    return deduplicated.groupBy(deduplicated.columns).agg(F.count("*").alias("kept"))


def deduplicate_messages(messages: DataFrame, delivery_date: Column) -> DataFrame:
    """Stream messages to silver in one batch per ``delivery_date``, dropping duplicate deliveries."""
    spark = messages.sparkSession
    stream = SilverStream(
        dataset.spec(spark, "unique_messages"),
        SILVER_READINGS,
        "checkpoints/silver",
        payload_schema=dataset.payload_schema(spark, "reading"),
        expire_keys=True,
    )
    return _replay_with_dedup(stream, messages, delivery_date)


def _replay_with_dedup(
    stream: SilverStream, archive: DataFrame, period: Column
) -> DataFrame:
    """Replay an archive through a stream whose spec deduplicates, restarting it for each period."""
    return stream.drain(
        Lakehouse.scratch(archive.sparkSession), Replay(archive, period)
    ).read()


def _apply_forecast_spec(
    spark: SparkSession, data_dir: str, spec_name: str
) -> DataFrame:
    forecasts = dataset.load(spark, data_dir, "forecast_messages")
    return dataset.spec(spark, spec_name).apply(
        forecasts, dataset.payload_schema(spark, "forecast")
    )
