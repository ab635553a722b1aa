"""Stream a Parquet table with Spark's file source, tolerating compaction and file expiry.

The stream reads a snapshot of the files active at its first start, then every file appended later, in any
directory. Later compactions and dropped partitions are ignored. A later merge or overwrite, or a file from another
tool, may contain rows that cannot be distinguished from those already processed, so the stream fails with an error.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import TYPE_CHECKING, TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weirhouse.functions.clock import to_micros
from weirhouse.functions.quoting import identifier
from weirhouse.storage import Storage, build_file_stream_reader, escape_glob
from weirhouse.tables import layout
from weirhouse.tables.layout import APPEND, COMPACT, REWRITE, VERSION_COL

if TYPE_CHECKING:
    from weirhouse.tables.parquet import ParquetTable


class _StartPosition(TypedDict):
    """A stream's starting commit timestamp, and the directories that were live or replaced when it first started."""

    at: int
    is_replay: bool
    live: list[str]
    replaced: list[str]


def parse_byte_size(size: str) -> int:
    """Parse a size such as ``512m`` or ``1g`` into bytes."""
    match = re.fullmatch(r"([1-9]\d*)([kmgtp]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"Not a size: {size!r}")
    return int(match[1]) * 1024 ** ("", *"kmgtp").index(match[2])


def tail_table(
    table: ParquetTable, checkpoint: str, since: datetime | None, max_bytes: str | None
) -> DataFrame:
    """Build the stream for :meth:`ParquetTable.tail`. Files are filtered by path, so skipped ones are never opened."""
    start = _get_or_create_start_position(table, checkpoint, since)
    write_kind = layout.extract_write_kind()
    directory = layout.extract_parent_dirs(len(table.partition_by) + 1)
    is_new_commit = layout.extract_commit_micros() >= start["at"]
    was_live = directory.isin(start["live"])
    was_replaced = directory.isin(start["replaced"])
    error_message = f"{table.name} was merged into, overwritten or written by other tools; tail it from a new checkpoint"
    error_expr = F.raise_error(error_message)
    file_filter = (
        F.when(
            write_kind == APPEND, is_new_commit if start["is_replay"] else ~was_replaced
        )
        .when((write_kind == REWRITE) & is_new_commit, error_expr)
        .when(write_kind.isin(REWRITE, COMPACT), was_live)
        .when(was_replaced, False)
        .otherwise(error_expr)
    )

    data_fields = [
        field for field in table.schema if field.name not in table.partition_by
    ]
    partition_fields = [
        StructField(VERSION_COL, StringType()),
        *(table.schema[column] for column in table.partition_by),
    ]
    reader = build_file_stream_reader(
        table.spark, StructType(data_fields + partition_fields)
    ).option("basePath", table.root)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", parse_byte_size(max_bytes))
    return (
        reader.parquet(table.folder_pattern())
        .where(file_filter)
        .select(*map(identifier, table.schema.names))
    )


def advance_replay_horizon(table: ParquetTable, directories: Iterable[str]) -> None:
    """Record that the commits in ``directories`` are about to be deleted and can no longer be replayed."""
    paths = (
        path
        for directory in directories
        for path in table.storage.glob(f"{escape_glob(directory)}/{APPEND}-*")
    )
    commit_times = [
        int(re.search(rf"/{APPEND}-(-?\d+)[^/]*$", path)[1]) for path in paths
    ]
    if commit_times:
        table.storage.make_folder(f"{table.root}/_deleted_through/{max(commit_times)}")


def _get_or_create_start_position(
    table: ParquetTable, checkpoint: str, since: datetime | None
) -> _StartPosition:
    """Return the stream's start position, computing it and saving it with the checkpoint on the first run."""
    storage = Storage(table.spark, checkpoint)
    path = f"{checkpoint}/starting-point.json"
    if not storage.exists(path):
        start = _get_current_position(table)
        if since is not None:
            start |= {
                "at": _find_first_commit(table, since),
                "is_replay": True,
                "live": [],
            }
        storage.write_text(path, json.dumps(start))
    return json.loads(storage.read_text(path))


def _get_current_position(table: ParquetTable) -> _StartPosition:
    storage = table.storage
    root = f"{table.root}/"
    now = layout.now_micros()
    # List storage before reading the catalog, so a directory published in between is not mistaken for a replaced one.
    data_dirs = {
        path
        for path in storage.glob(table.folder_pattern())
        if storage.matches(path, f"{{{APPEND},part}}-*")
    }
    live_dirs = set(table.folders().values())
    if any(
        not path.startswith(root) or storage.matches(path, "part-*")
        for path in live_dirs
    ):
        raise ValueError(
            f"{table.name} holds files written by other tools; overwrite it once before tailing it"
        )
    return _StartPosition(
        at=now,
        is_replay=False,
        live=[path.removeprefix(root) for path in live_dirs],
        replaced=[path.removeprefix(root) for path in data_dirs - live_dirs],
    )


def _find_first_commit(table: ParquetTable, since: datetime) -> int:
    since_micros = to_micros(since.astimezone(UTC) - datetime.fromtimestamp(0, UTC))
    deleted_commits = (
        int(path.rpartition("/")[2])
        for path in table.storage.glob(f"{table.root}/_deleted_through/*")
    )
    if any(commit >= since_micros for commit in deleted_commits):
        raise ValueError(
            f"{table.name} cannot be replayed from {since}: the files of later commits were deleted"
        )
    return since_micros
