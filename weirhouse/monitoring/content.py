"""Payload and column profiling to detect producer schema drift and fields corrupted during loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.payloads import json_members, json_type, parse_json_variant


def profile_payload_fields(
    messages: DataFrame, known_fields: Sequence[str], arrival_col: str
) -> DataFrame:
    """Profile the payloads' ``data`` fields by topic, name and JSON type, with counts and first/last seen times."""
    fields = json_members(parse_json_variant(F.col("value")), "$.data")
    return (
        messages.select(
            "topic", arrival_col, F.explode(fields).alias("field_name", "member")
        )
        .groupBy("topic", "field_name", json_type(F.col("member")).alias("json_type"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(arrival_col).alias("first_seen"),
            F.max(arrival_col).alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*known_fields))
    )


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and maximum length per ``group_col`` value and text column."""
    value_counts_df = (
        df.unpivot(group_col, list(columns), "column_name", "text")
        .groupBy(group_col, "column_name", "text")
        .count()
    )
    return value_counts_df.groupBy(group_col, "column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(text IS NULL, count, 0)) AS null_count"),
        F.expr("sum(if(trim(text) = '', count, 0)) AS blank_count"),
        F.expr("count(text) AS distinct_count"),
        F.expr("max(length(text)) AS max_length"),
    )
