"""Load the platform's input tables and the configuration files bundled with its jobs.

* ``weather_messages``, ``forecast_messages``: topic archives, including the time each message arrived at the
  broker. Rows with the same topic, partition and offset are duplicates.
* ``weather_history``: the silver table of readings, populated by earlier loads.
* ``stations``, ``station_changes``: a keyed table and its change feed. Rows with the same ``change_id`` are duplicates.
* ``weather_pages``: the pages fetched by the scraper.
* ``offset_commits``: the broker's log of consumer group offset commits.
* ``bronze_control``, ``silver_control``, ``config_files``: the control tables and the files they reference.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.plans.control import BRONZE_COLUMNS, SILVER_COLUMNS
from weirhouse.plans.spec import Spec, load_payload_schema
from weirhouse.session import catch_up_batch_bytes, configure_session
from weirhouse.sources.files import FileBroker
from weirhouse.storage import Storage, build_file_stream_reader, read_text

BUCKET_BYTES = 128 * 2**20

_MESSAGE_SCHEMA = (
    "key binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, value binary, "
    "headers array<struct<key: string, value: binary>>, arrived_at timestamp"
)
_STATION_SCHEMA = (
    "station_id bigint, location string, area string, status string, elevation_m double, relay_id bigint, "
    "revision int, changed_at timestamp"
)

SCHEMAS = {
    "weather_messages": _MESSAGE_SCHEMA,
    "forecast_messages": _MESSAGE_SCHEMA,
    "weather_history": (
        "location string, time string, info string, temperature string, precipitation string, humidity string, "
        "wind string, kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
        "kafka_date date, load_time timestamp"
    ),
    "stations": _STATION_SCHEMA,
    "station_changes": f"change_id bigint, op string, {_STATION_SCHEMA}, arrived_at timestamp",
    "weather_pages": "page_id bigint, city string, fetched_at timestamp, html string",
    "offset_commits": "consumer_group string, topic string, partition int, next_offset bigint, committed_at timestamp",
    "bronze_control": ", ".join(f"{name} string" for name in BRONZE_COLUMNS),
    "silver_control": ", ".join(f"{name} string" for name in SILVER_COLUMNS),
    "config_files": "path string, content string",
}

_CONFIG_ROOT = f"file:{Path(__file__).resolve().parent / 'config'}"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the file or directory ``<data_dir>/<table>.parquet``."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def load_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the messages from the reading and forecast topics."""
    return load(spark, data_dir, "weather_messages").union(
        load(spark, data_dir, "forecast_messages")
    )


def located_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``weather_history`` rows with a non-null location."""
    return load(spark, data_dir, "weather_history").where("location IS NOT NULL")


def build_table_glob(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Build a glob for the given tables, checking that each exists.

    Spark can stream a glob that matches files or directories, but does not fail if it matches nothing.
    """
    for path in (f"{data_dir}/{table}.parquet" for table in tables):
        if not Storage(spark, path).exists(path):
            raise FileNotFoundError(path)
    return f"{data_dir}/{{{','.join(tables)}}}.parquet"


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an input table in place, in micro-batches sized for the cluster."""
    reader = build_file_stream_reader(configure_session(spark), SCHEMAS[table]).option(
        "maxBytesPerTrigger", catch_up_batch_bytes(spark)
    )
    return reader.parquet(build_table_glob(spark, data_dir, table))


def key_buckets(
    spark: SparkSession, data_dir: str, table: str, share: float = 1
) -> int:
    """Return the bucket count for a keyed table holding a ``share`` of an input table, at about one file per bucket."""
    _, size_bytes = Storage(spark, data_dir).usage(f"{data_dir}/{table}.parquet")
    return max(1, math.ceil(share * size_bytes / BUCKET_BYTES))


def create_readings_broker(spark: SparkSession, data_dir: str) -> FileBroker:
    """Create a file-backed broker for the weather reading topics."""
    return FileBroker(
        configure_session(spark), build_table_glob(spark, data_dir, "weather_messages")
    )


def spec(spark: SparkSession, name: str) -> Spec:
    """Load a bundled transformation spec."""
    return Spec.load(spark, f"{_CONFIG_ROOT}/specs/{name}.json")


def payload_schema(spark: SparkSession, name: str) -> StructType:
    """Load a bundled payload schema: ``reading`` or ``forecast``."""
    return load_payload_schema(spark, f"{_CONFIG_ROOT}/schemas/{name}.json")


def read_sql_file(spark: SparkSession, name: str) -> str:
    """Read a bundled SQL merge or load statement."""
    return read_text(spark, f"{_CONFIG_ROOT}/{name}.sql")
