"""Backfills and migrations for existing silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.monitoring.loads import LINEAGE_COLUMNS
from weirhouse.plans.settings import parse_starting_time
from weirhouse.sources.envelope import KAFKA_DATE_COL, MESSAGE_ID_COLS, with_kafka_date
from weirhouse.streaming.silver import SilverStream
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.weather import dataset
from weirhouse.weather.fields import UNITS, measure
from weirhouse.weather.ingest import SILVER_READINGS

FAULTY_DAYS = (date(2025, 3, 3), date(2025, 3, 4))


def silver_backfill(
    spark: SparkSession, data_dir: str, days: Sequence[date] = FAULTY_DAYS
) -> DataFrame:
    """Backfill the history partitions for ``days`` from source messages without rewriting other partitions."""
    history = Lakehouse.scratch(spark).replace(
        SILVER_READINGS,
        dataset.load(spark, data_dir, "weather_history"),
        [KAFKA_DATE_COL],
    )
    partition_filter = f"{KAFKA_DATE_COL} IN ({', '.join(f'date({day.isoformat()!r})' for day in days)})"
    # A range predicate on the raw timestamp lets the scan skip files.
    range_filter = (
        f"timestamp >= '{min(days)}' AND timestamp < date_add('{max(days)}', 1)"
    )
    messages = with_kafka_date(
        dataset.load(spark, data_dir, "weather_messages").where(range_filter)
    ).where(partition_filter)
    deduplicated = messages.select(
        *MESSAGE_ID_COLS, "timestamp", KAFKA_DATE_COL, "value"
    ).distinct()
    rebuilt = dataset.spec(spark, "readings").apply(
        deduplicated, dataset.payload_schema(spark, "reading")
    )
    history.overwrite(rebuilt, where=partition_filter)
    return history.read().select(
        *LINEAGE_COLUMNS, KAFKA_DATE_COL, "location", "temperature", "humidity", "wind"
    )


def typed_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history table in place, converting its measures from strings to numeric types."""
    lakehouse = Lakehouse.scratch(spark)
    untyped = lakehouse.replace(
        SILVER_READINGS, dataset.load(spark, data_dir, "weather_history")
    ).read()
    parse_failure_count = sum(
        (F.col(name).isNotNull() & measure(name).isNull()).cast("int") for name in UNITS
    )
    typed = untyped.select(
        *LINEAGE_COLUMNS,
        "kafka_timestamp",
        "location",
        *map(measure, UNITS),
        parse_failure_count.alias("unreadable"),
    )
    return lakehouse.replace(SILVER_READINGS, typed).read()


def replay_commits(
    lakehouse: Lakehouse, bronze_table: str, starting_time: str
) -> DataFrame:
    """Build a new silver table by replaying bronze readings committed at or after ``starting_time`` (UTC)."""
    spark = lakehouse.spark
    stream = SilverStream(
        dataset.spec(spark, "temperatures"),
        "silver.replayed",
        "checkpoints/replayed",
        source=bronze_table,
        payload_schema=dataset.payload_schema(spark, "reading"),
        starting_time=parse_starting_time(starting_time),
    )
    return stream.catch_up(lakehouse).read()
