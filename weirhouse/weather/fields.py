"""Helpers for extracting weather fields from message payloads and parsing numeric measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.payloads import (
    parse_json,
    with_pushdown_barrier,
    with_json_paths,
)
from weirhouse.functions.text import parse_int_measure

# Maps each silver column to its payload field name. Producers misspell "humidity".
WIRE_NAMES = {
    "location": "location",
    "time": "time",
    "info": "info",
    "temperature": "temperature",
    "precipitation": "precipitation",
    "humidity": "humidiy",
    "wind": "wind",
}

# Maps each numeric field to the unit suffix that producers append.
UNITS = {"temperature": None, "precipitation": "%", "humidity": "%", "wind": " mph"}


def measure(name: str) -> Column:
    """Strip a string column's unit suffix and parse it as an integer. Invalid values become null."""
    return parse_int_measure(F.col(name), UNITS[name]).alias(name)


def with_measures(readings_df: DataFrame, *names: str) -> DataFrame:
    """Parse the named columns as integers, dropping rows where any of them is null or invalid."""
    parsed_df = with_pushdown_barrier(
        readings_df, "_numbers", F.struct(*map(measure, names))
    )
    return (
        parsed_df.withColumns({name: F.col("_numbers")[name] for name in names})
        .drop("_numbers")
        .dropna(subset=names)
    )


def with_reading_fields(
    messages_df: DataFrame, *names: str, payload: str = "value"
) -> DataFrame:
    """Add the named reading fields as string columns, null if the payload is malformed or the field is missing."""
    return with_json_paths(
        messages_df,
        F.col(payload),
        {name: f"$.data.{WIRE_NAMES[name]}" for name in names},
    )


def with_data_struct(messages_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Add a ``data`` struct column containing only the payload fields listed in ``fields_ddl``."""
    schema = StructType.fromDDL(f"data struct<{fields_ddl}>")
    return with_pushdown_barrier(
        messages_df, "data", parse_json(F.col("value"), schema)["data"]
    )
