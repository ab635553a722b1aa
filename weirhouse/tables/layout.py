"""Directory and file naming conventions for Parquet tables.

::

    <root>/_version=landed-<id>/kafka_date=2025-03-03/append-<commit time>-<batch>-00000-....parquet
    <root>/_version=written-<id>/kafka_date=2025-03-02/compact-<commit time>--00000-....parquet

Each file name starts with the kind and start time of the write that produced it. A ``written-`` directory is created
by a rewrite or compaction, and later appends add files to it. The catalog records which directory is active.
"""

from __future__ import annotations

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_COL = "_version"
WRITTEN_PREFIX = f"{VERSION_COL}=written-"
LANDED_PREFIX = f"{VERSION_COL}=landed-"
# Initial location of a new table. Only Spark's built-in sinks and SQL statements write to it.
DECLARED_DIR = f"{VERSION_COL}=declared"
# Appends are staged under this prefix, which streaming readers do not scan.
STAGED_PREFIX = "_staged-"

APPEND = "append"
REWRITE = "rewrite"
COMPACT = "compact"

_FILE_NAME_PATTERN = rf"^({APPEND}|{REWRITE}|{COMPACT})-(-?\d+)-(\d*)-"


def now_micros() -> int:
    """Return the current time in epoch microseconds, for use as a commit timestamp."""
    return time.time_ns() // 1000


def build_file_prefix(
    write_kind: str, commit_micros: int, batch_id: int | None = None
) -> str:
    """Build the file name prefix for a write's output files."""
    return f"{write_kind}-{commit_micros}-{'' if batch_id is None else batch_id}"


def extract_write_kind() -> Column:
    """Extract the write kind from each row's source file name; empty for files written by other tools."""
    return F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, 1)


def extract_commit_micros() -> Column:
    """Extract the commit timestamp, in epoch microseconds, from each row's source file name."""
    return F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, 2).try_cast(
        "bigint"
    )


def extract_batch_id() -> Column:
    """Extract the micro-batch ID from each row's source file name; null for files not written by a micro-batch."""
    return F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, 3).try_cast(
        "bigint"
    )


def extract_parent_dirs(depth: int) -> Column:
    """Extract the last ``depth`` directories from each row's source file path."""
    path_suffix = F.substring_index("_metadata.file_path", "/", -depth - 1)
    return percent_decode_path(F.substring_index(path_suffix, "/", depth))


def percent_decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
