"""Quarantine invalid payloads with their raw bytes and rejection reason so they can be repaired and replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.payloads import (
    json_members,
    parse_json_variant,
    parse_json,
    with_pushdown_barrier,
)
from weirhouse.streaming.query import Sink
from weirhouse.streaming.sinks import Transform, make_append_sink, fan_out
from weirhouse.tables.base import Table

VERDICT_OK = "ok"


def validate_messages(
    messages_df: DataFrame, payload_schema: StructType, required_field: str
) -> DataFrame:
    """Add the parsed ``payload`` and a ``verdict`` column containing ``ok`` or the first validation failure.

    The failures are ``null_value``, ``empty_value``, ``not_json``, ``wrong_shape`` (``data`` is not an object)
    and ``no_<required_field>`` (that string field of ``data`` is missing, null or blank). Only rejected
    values are parsed a second time, to classify the failure.
    """
    document = parse_json_variant(F.col("value"))
    verdict = (
        F.when(F.trim(F.col("payload.data")[required_field]) != "", VERDICT_OK)
        .when(F.col("value").isNull(), "null_value")
        .when(F.length("value") == 0, "empty_value")
        .when(document.isNull(), "not_json")
        .when(json_members(document, "$.data").isNull(), "wrong_shape")
        .otherwise(f"no_{required_field}")
    )
    parsed_df = with_pushdown_barrier(
        messages_df, "payload", parse_json(F.col("value"), payload_schema)
    )
    return parsed_df.withColumn("verdict", verdict)


def make_quarantine_sink(
    silver_table: Table, transform: Transform, quarantine_table: Table
) -> Sink:
    """Return a sink that appends transformed valid messages to silver and raw invalid messages to quarantine."""
    is_valid = F.col("verdict") == VERDICT_OK
    return fan_out(
        make_append_sink(
            silver_table, lambda validated_df: transform(validated_df.where(is_valid))
        ),
        make_append_sink(
            quarantine_table,
            lambda validated_df: validated_df.where(~is_valid).drop("payload"),
        ),
    )
