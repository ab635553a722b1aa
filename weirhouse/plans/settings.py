"""Parse hand-edited control sheet values into typed stream settings, applying defaults."""

from __future__ import annotations

import logging
import re
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import trimmed_or_null

logger = logging.getLogger(__name__)

# Trigger that processes all available data and then stops.
AVAILABLE_NOW_TRIGGER = "availablenow"

# Defaults for blank or unparsable control values. Compaction intervals are measured in batches.
DEFAULT_TRIGGER = "120 seconds"
DEFAULT_MAX_BYTES = "1g"
FALLBACK_MAX_OFFSETS = 1000
BRONZE_COMPACT_EVERY = 10
SILVER_COMPACT_EVERY = 100

_STARTING_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"


def with_bronze_settings(control_df: DataFrame) -> DataFrame:
    """Add typed settings columns to a bronze control sheet.

    A blank offset limit means unlimited, while a non-numeric one falls back to a conservative default. A
    non-positive compaction interval is invalid and becomes null.
    """
    compaction_interval = _parse_integer("optimize_batch_frequency")
    max_offsets = F.coalesce(
        _parse_integer("maxOffsetsPerTrigger"), F.lit(FALLBACK_MAX_OFFSETS)
    )
    return _with_optional_columns(
        control_df, "maxOffsetsPerTrigger", "minPartitions", "optimize_batch_frequency"
    ).withColumns(
        {
            "stream_name": F.concat(
                _trim_column("kafka_topic"),
                F.lit("_"),
                _trim_column("region"),
                F.lit("_stream"),
            ),
            **_build_trigger_columns(),
            "max_offsets": F.when(
                _trim_column("maxOffsetsPerTrigger").isNotNull(), max_offsets
            ),
            "min_partitions": _parse_integer("minPartitions"),
            "compacts": ~equals_ignore_case("optimized_write", "false"),
            "compact_every": F.when(
                compaction_interval.isNull(), BRONZE_COMPACT_EVERY
            ).when(compaction_interval > 0, compaction_interval),
        }
    )


def with_silver_settings(control_df: DataFrame) -> DataFrame:
    """Add typed settings to a silver control sheet. ``use_schema`` becomes a boolean, ``partition_cols`` an array."""
    partition_cols = F.transform(F.split("partition_cols", ";"), trimmed_or_null)
    starting_time = _parse_timestamp("delta_starting_timestamp")
    return _with_optional_columns(
        control_df, "partition_cols", "trigger_interval", "maxBytesPerTrigger"
    ).withColumns(
        {
            "checkpoint": F.concat(
                F.regexp_replace(_trim_column("silver_checkpoint"), r"/\z", ""),
                F.lit("/_delta"),
            ),
            "use_schema": equals_ignore_case("use_schema", "true"),
            "partition_cols": F.coalesce(F.array_compact(partition_cols), F.array()),
            **_build_trigger_columns(),
            "max_bytes": F.coalesce(
                _trim_column("maxBytesPerTrigger"), F.lit(DEFAULT_MAX_BYTES)
            ),
            "starting_time": starting_time,
            "start_invalid": _trim_column("delta_starting_timestamp").isNotNull()
            & starting_time.isNull(),
        }
    )


def parse_starting_time(text: str | None) -> datetime | None:
    """Parse ``YYYY-MM-DD[ HH:MM:SS]`` as UTC. Return ``None`` if blank or invalid, logging a warning if invalid."""
    if not (text := (text or "").strip(" ")):
        return None
    if re.fullmatch(_STARTING_TIME_PATTERN, text):
        with suppress(ValueError):
            return datetime.fromisoformat(text).replace(tzinfo=UTC)
    logger.warning(
        "Reading from the beginning: %r is not YYYY-MM-DD with an optional HH:MM:SS",
        text,
    )
    return None


def equals_ignore_case(column: str, expected: str) -> Column:
    """Check whether a column equals ``expected``, ignoring case and surrounding spaces. Never evaluates to null."""
    return F.coalesce(F.col(column).rlike(rf"(?i)\A *{expected} *\z"), F.lit(False))


def _trim_column(column: str) -> Column:
    return trimmed_or_null(F.col(column))


def _parse_integer(column: str) -> Column:
    return F.when(
        _trim_column(column).rlike(r"\A[+-]?[0-9]{1,18}\z"), _trim_column(column)
    ).cast("bigint")


def _parse_timestamp(column: str) -> Column:
    padded_timestamp = F.concat(
        F.rpad(_trim_column(column), len("YYYY-MM-DD HH:MM:SS"), " 00:00:00"),
        F.lit("Z"),
    )
    return F.when(
        _trim_column(column).rlike(rf"\A{_STARTING_TIME_PATTERN}\z"),
        padded_timestamp.try_cast("timestamp"),
    )


def _build_trigger_columns() -> dict[str, Column]:
    return {
        "trigger_interval": F.coalesce(
            _trim_column("trigger_interval"), F.lit(DEFAULT_TRIGGER)
        ),
        "drains": equals_ignore_case("trigger_interval", AVAILABLE_NOW_TRIGGER),
    }


def _with_optional_columns(control_df: DataFrame, *columns: str) -> DataFrame:
    """Add any optional ``columns`` missing from the control sheet as null strings."""
    return control_df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in columns
            if name not in control_df.columns
        }
    )
