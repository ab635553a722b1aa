"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weirhouse.frames import create_small_df
from weirhouse.session import build_session
from weirhouse.weather.dataset import SCHEMAS

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


def create_local_session(base_dir: Path) -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("weirhouse-tests", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(**offset)


def make_message(
    offset: int,
    value: bytes | dict | None = b"{}",
    *,
    key: bytes | None = b"k",
    topic: str = "sky",
    partition: int = 0,
    timestamp: datetime = MONDAY,
    arrived_at: datetime | None = None,
    headers: list[dict | None] | None = None,
) -> tuple:
    """Build a Kafka message row. A dict value is serialized as JSON under the ``data`` key."""
    encoded = json.dumps({"data": value}).encode() if isinstance(value, dict) else value
    return (
        key,
        topic,
        partition,
        offset,
        timestamp,
        0,
        encoded,
        headers,
        arrived_at or timestamp,
    )


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS["weather_messages"])


def sheet(
    spark: SparkSession, columns: list[str], *rows: dict[str, str | None]
) -> DataFrame:
    """Build a control sheet DataFrame, filling columns missing from a row with null."""
    values = [[row.get(name) for name in columns] for row in rows]
    return create_small_df(
        spark, values, ", ".join(f"{name} string" for name in columns)
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring row order and float rounding differences."""

    def normalize_row(row: tuple) -> tuple:
        # Adding pi moves short decimals away from rounding boundaries, where they could round either way.
        return tuple(
            f"{value + math.pi:.9g}" if isinstance(value, float) else value
            for value in row
        )

    actual_counts = Counter(map(normalize_row, collect_rows(actual)))
    expected_counts = Counter(
        map(
            normalize_row,
            expected if isinstance(expected, list) else collect_rows(expected),
        )
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra + missing
    ), f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table, data_dir: str, query: str) -> None:
    """Assert that the result matches a query in column order, type category and values, ignoring extra columns."""
    expected = run_sql(data_dir, query)
    types = {field.name: _type_category(field.type) for field in expected.schema}
    assert [
        (field.name, _type_category(field.type))
        for field in result.schema
        if field.name in types
    ] == list(types.items())
    assert_same_rows(result.select(expected.column_names), expected)


def _type_category(data_type: pa.DataType) -> str:
    """Return the type's category. Numeric types share one, as Spark and DuckDB widen them differently."""
    is_numeric = (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_decimal(data_type)
    )
    return (
        "number"
        if is_numeric
        else str(data_type).removeprefix("large_").removesuffix("_view")
    )
