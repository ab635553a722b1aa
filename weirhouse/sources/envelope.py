"""The message envelope schema, as read from Spark's Kafka source and stored in bronze tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from weirhouse.functions.clock import utc_day
from weirhouse.functions.payloads import encode_json
from weirhouse.functions.text import utf8_text

HEADERS_TYPE = ArrayType(
    StructType([StructField("key", StringType()), StructField("value", BinaryType())])
)

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("value", BinaryType()),
        StructField("headers", HEADERS_TYPE),
    ]
)

KAFKA_DATE_COL = "kafka_date"
BRONZE_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField(KAFKA_DATE_COL, DateType())])

TOPIC_PARTITION_COLS = ("topic", "partition")
# These columns uniquely identify a message; rows with the same values are duplicate deliveries.
MESSAGE_ID_COLS = (*TOPIC_PARTITION_COLS, "offset")


def with_kafka_date(messages_df: DataFrame) -> DataFrame:
    """Add the bronze partition column: the UTC date of the message timestamp."""
    return messages_df.withColumn(KAFKA_DATE_COL, utc_day("timestamp"))


def to_bronze(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the bronze schema, preserving their raw bytes."""
    return with_kafka_date(messages_df.select(ENVELOPE_SCHEMA.names))


def with_text_payload(messages_df: DataFrame) -> DataFrame:
    """Select the envelope columns, dropping ``headers`` and decoding ``value`` into the text column ``payload``."""
    metadata_cols = [
        name for name in ENVELOPE_SCHEMA.names if name not in ("value", "headers")
    ]
    return messages_df.select(
        *metadata_cols, utf8_text(F.col("value")).alias("payload")
    )


def encode_messages(
    df: DataFrame,
    topic: str,
    timestamp: Column,
    data: Column,
    key: Column | None = None,
) -> DataFrame:
    """Encode rows as messages for publishing, with the JSON object ``{"data": <data>}`` as the value.

    Partition and offset are null, since the broker assigns them.
    """
    messages_df = df.select(
        (F.lit(None) if key is None else key).cast("binary").alias("key"),
        F.lit(topic).alias("topic"),
        timestamp.alias("timestamp"),
        F.lit(0).alias("timestampType"),
        encode_json(F.struct(data.alias("data"))).alias("value"),
    )
    return messages_df.to(ENVELOPE_SCHEMA)
