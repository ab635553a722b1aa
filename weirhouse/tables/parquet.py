"""Plain Parquet catalog tables with a two-step commit protocol: stage, then publish.

Every write is an ordinary Spark write to a new directory, followed by a cheap, idempotent publish step:

* to append, a new partition's directory is renamed into place, or files are moved into an existing partition;
* to replace a partition, its catalog location is set to the new directory, and the old one is left in storage.

A marker file written between the two steps lets a retried micro-batch publish the first attempt's output instead
of writing it again. Readers need no special handling: the catalog is the source of truth.

Replacing a single partition is atomic; a write as a whole is not. Only one application may write to a table at a
time, but any number of streams within that application may append to it and compact it.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weirhouse.frames import measured, create_small_df
from weirhouse.functions.quoting import identifier
from weirhouse.operators.merge import (
    MergeRule,
    get_changed_rows,
    validate_merge_cardinality,
    get_inserted_rows,
    merge,
    get_retained_rows,
)
from weirhouse.storage import Storage, map_concurrently, escape_glob
from weirhouse.tables import layout
from weirhouse.tables.base import DEFAULT_RETENTION, Batch, Table
from weirhouse.tables.layout import (
    APPEND,
    COMPACT,
    LANDED_PREFIX,
    REWRITE,
    STAGED_PREFIX,
    VERSION_COL,
    WRITTEN_PREFIX,
)
from weirhouse.tables.partitions import PartitionManager
from weirhouse.tables.tail import advance_replay_horizon, tail_table

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
SMALL_FILE_BYTES = TARGET_FILE_BYTES // 4

_COMMIT = "_commit"
_MAX_PARTITIONS_TO_LIST = 100
# Large enough that a write's table partitions rarely hash to the same bucket. The task count depends on their sizes.
_WRITE_BUCKETS = 512
# Spark checkpoints retain this many batches by default, so older batches cannot be redelivered.
_MAX_RETAINED_MARKERS = 100


class ParquetTable(Table):
    """A Parquet table registered in the catalog at ``location``."""

    # Up to this size a merge simply shuffles the target rows, which takes fewer jobs than avoiding the shuffle.
    small_table_bytes = SMALL_FILE_BYTES

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        location: str,
        is_managed: bool = False,
    ) -> None:
        super().__init__(spark, name, schema, partition_by)
        parent, _, leaf = location.rstrip("/").rpartition("/")
        self.storage = Storage(spark, location)
        # A manually created table stores new versions in a sibling of its original directory.
        self.root = self.storage.qualified(
            parent
            if leaf.startswith(f"{VERSION_COL}=")
            else f"{parent}/{leaf}-versions"
        )
        self.partitions = PartitionManager(
            spark, name, [schema[column] for column in partition_by], is_managed
        )
        self._lock = threading.RLock()
        self._replaced_at: dict[str, float] = {}
        self._uncompacted: set[str] | None = None

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for this table."""
        self.spark.catalog.refreshTable(self.name)

    def folders(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Map each non-empty partition to its directory, optionally restricted to ``partitions``."""
        locations = self.partitions.folders()
        names = (
            locations.keys() if partitions is None else locations.keys() & partitions
        )
        non_empty = (
            name for name in names if self.storage.matches(locations[name], "[!_.]*")
        )
        return {name: self.storage.qualified(locations[name]) for name in non_empty}

    def folder_pattern(self) -> str:
        """Return a glob matching all active and replaced partition directories."""
        return f"{self.root}/{VERSION_COL}=*" + "/*=*" * len(self.partition_by)

    def tail(
        self,
        checkpoint: str,
        since: datetime | None = None,
        max_bytes: str | None = None,
    ) -> DataFrame:
        """Stream the files appended to the table; see :mod:`weirhouse.tables.tail`."""
        return tail_table(self, checkpoint, since, max_bytes)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._write(df, [], batch)

    def append_commits(self, df: DataFrame, commit_time_col: str) -> None:
        """Backfill historical commits, one per distinct value of the extra timestamp column ``commit_time_col``."""
        staging_schema = StructType([*self.schema, StructField(_COMMIT, LongType())])
        commits_df = df.withColumn(_COMMIT, F.unix_micros(commit_time_col)).to(
            staging_schema
        )
        commits_dir = self._new_version(STAGED_PREFIX)
        staging_dir = self._new_version(STAGED_PREFIX)
        rebalanced_df = commits_df.hint(
            "rebalance", _WRITE_BUCKETS, *self._partition_columns(), _COMMIT
        )
        rebalanced_df.write.partitionBy(*self.partition_by, _COMMIT).parquet(
            commits_dir
        )

        def stage_commit_file(path: str) -> None:
            directory, commit, name = path.replace(commits_dir, staging_dir).rsplit(
                "/", 2
            )
            self.storage.make_folder(directory)
            self.storage.move(
                path,
                f"{directory}/{layout.build_file_prefix(APPEND, int(commit.partition('=')[2]))}-{name}",
            )

        commit_dir_glob = commits_dir + "/*=*" * (len(self.partition_by) + 1)
        map_concurrently(
            stage_commit_file, self.storage.glob(f"{commit_dir_glob}/part-*")
        )
        self._publish(staging_dir, [])
        self.storage.remove(commits_dir)

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, where: str | None = None
    ) -> None:
        if where is None:
            self._write(df, self.partitions.names(), batch)
        else:
            self._write(df.where(where), self.partitions.meeting(where), batch)

    def merge(
        self, source_df: DataFrame, rule: MergeRule, batch: Batch | None = None
    ) -> None:
        """Merge ``source_df``, rewriting only partitions where a target row changes and appending to the rest."""
        if rule.situations == {"NOT MATCHED"}:
            self._insert_missing(source_df, rule, batch)
        elif not self.partition_by and self._are_small([""]):
            validate_merge_cardinality(self.read(), source_df, rule)
            self._write(merge(self.read(), source_df, rule), [""], batch)
        else:
            with measured(source_df):
                self._merge_where_it_changes(source_df, rule, batch)

    def delete_partitions(self, where: str) -> None:
        with self._turn():
            names = self.partitions.meeting(where)
            locations = self.folders(names)
            self.partitions.drop(names, self._new_version(LANDED_PREFIX))
            self._note_replaced(locations.values())

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the partitions whose average file size is under a quarter of ``target_bytes``.

        After the first call, only partitions written since the last compaction are checked. Merging small files
        reduces their total size, so a partition is compacted again if its output files are still too small.
        """
        with self._lock:
            candidates = self._uncompacted
            while fragmented := self._crowded(candidates, target_bytes / 4):
                file_counts = {
                    name: max(1, round(size / target_bytes))
                    for name, size in fragmented.items()
                }
                self._publish(
                    self._stage(self._spread_over_files(file_counts), COMPACT),
                    fragmented,
                )
                candidates = {
                    name for name, num_files in file_counts.items() if num_files > 1
                }
            self._uncompacted = set()

    def remove_replaced_files(self, retention: timedelta = DEFAULT_RETENTION) -> None:
        """Delete replaced directories once ``retention`` has passed. Those written by earlier runs are never deleted."""
        with self._lock:
            cutoff = time.monotonic() - retention.total_seconds()
            expired = [
                path
                for path, replaced_at in self._replaced_at.items()
                if replaced_at <= cutoff
            ]
            advance_replay_horizon(self, expired)
            map_concurrently(self.storage.remove, expired)
            for path in expired:
                del self._replaced_at[path]
            for version in {
                path.rsplit("/", len(self.partition_by))[0] for path in expired
            }.difference(expired):
                if not self.storage.glob(
                    version + "/*=*" * len(self.partition_by) + "/*"
                ):
                    self.storage.remove(version)

    def recover(self, batch: Batch) -> bool:
        staged_marker, published_marker = self._markers(batch)
        if self.storage.exists(staged_marker):
            self._publish(**json.loads(self.storage.read_text(staged_marker)))
            self.storage.move(staged_marker, published_marker)
            _, expired_marker = self._markers(
                batch._replace(number=batch.number - _MAX_RETAINED_MARKERS)
            )
            if self.storage.owns(expired_marker):
                self.storage.remove(expired_marker)
        return self.storage.exists(published_marker)

    def _write(self, df: DataFrame, replacing: list[str], batch: Batch | None) -> None:
        """Stage and publish ``df``. Appends skip the shuffle; compaction merges their small files later."""
        df = self.conform(df)
        write_kind = REWRITE if replacing else APPEND
        if replacing and self.partition_by:
            # Cluster rows by table partition. Adaptive query execution splits the oversized ones.
            df = df.hint("rebalance", _WRITE_BUCKETS, *self._partition_columns())
        if batch is None:
            self._publish(self._stage(df, write_kind), replacing)
        elif not self.recover(batch):
            pending_commit = {
                "version": self._stage(df, write_kind, batch.number),
                "replacing": replacing,
            }
            self.storage.write_text(self._markers(batch)[0], json.dumps(pending_commit))
            self.recover(batch)

    @contextmanager
    def _turn(self) -> Iterator[None]:
        """Hold the table lock while changing the catalog entry or active directories, then refresh the table."""
        with self._lock:
            yield
            self.refresh()

    def _markers(self, batch: Batch) -> tuple[str, str]:
        stem = f"{self.root}/_batches/{batch.stream_id}-{batch.number}"
        return f"{stem}.staged", f"{stem}.published"

    def _new_version(self, prefix: str) -> str:
        return self.storage.new_folder(f"{self.root}/{prefix}")

    def _stage(
        self, df: DataFrame, write_kind: str, batch_id: int | None = None
    ) -> str:
        version = self._new_version(
            STAGED_PREFIX if write_kind == APPEND else WRITTEN_PREFIX
        )
        options = {
            "mapreduce.output.basename": layout.build_file_prefix(
                write_kind, layout.now_micros(), batch_id
            ),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        df.write.partitionBy(*self.partition_by).options(**options).parquet(version)
        return version

    def _publish(self, version: str, replacing: Collection[str]) -> None:
        """Replace the partitions in ``replacing`` with their staged directories, and append the other staged files."""
        staged = set(
            map(
                self.partitions.name_of,
                self.storage.glob(version + "/*=*" * len(self.partition_by)),
            )
        )
        to_replace = staged.intersection(replacing)
        to_append = staged.difference(replacing)
        with self._turn():
            existing = set(self.partitions.names())
            landing_dir = self._new_version(LANDED_PREFIX)
            old_dirs = self.folders(existing & staged.union(replacing))
            new_dirs = {
                name: _build_partition_path(landing_dir, name)
                for name in to_append - old_dirs.keys()
            }
            new_dirs |= {
                name: _build_partition_path(version, name) for name in to_replace
            }
            self.partitions.add(
                {name: new_dirs[name] for name in new_dirs.keys() - existing}
            )
            map_concurrently(
                lambda name: self.partitions.relocate(name, new_dirs[name]),
                new_dirs.keys() & existing,
            )
            self.partitions.drop(set(replacing) - staged, landing_dir)

            target_dirs = {
                name: new_dirs.get(name) or old_dirs[name] for name in staged
            }
            map_concurrently(
                lambda name: self._move_in(
                    _build_partition_path(version, name),
                    target_dirs[name],
                    name in new_dirs,
                ),
                to_append,
            )
            self._note_replaced(set(old_dirs.values()) - set(target_dirs.values()))
            if self._uncompacted is not None:
                self._uncompacted |= staged
        if not to_replace and self.storage.owns(version):
            self.storage.remove(version)

    def _move_in(self, staging_dir: str, target_dir: str, is_new: bool) -> None:
        """Move staged files into a partition. A new, empty partition takes one rename regardless of file count."""
        self.storage.make_folder(target_dir)
        if is_new:
            self.storage.remove(target_dir)
            self.storage.move(staging_dir, target_dir)
        else:
            for path in self.storage.glob(f"{escape_glob(staging_dir)}/*.parquet"):
                self.storage.move(path, target_dir + path.removeprefix(staging_dir))

    def _note_replaced(self, paths: Collection[str]) -> None:
        self._replaced_at |= dict.fromkeys(
            filter(self.storage.owns, paths), time.monotonic()
        )
        for path in sorted(set(paths) - self._replaced_at.keys()):
            logger.warning(
                "%s no longer uses %s, which clean-up leaves since another run wrote it",
                self.name,
                path,
            )

    def _read_partitions(self, names: Collection[str]) -> DataFrame:
        return self.read().where(self.partitions.selecting(names))

    def _usage(self, partitions: Collection[str] | None) -> dict[str, tuple[int, int]]:
        locations = self.folders(partitions)
        return dict(
            zip(locations, map_concurrently(self.storage.usage, locations.values()))
        )

    def _crowded(
        self, partitions: Collection[str] | None, min_file_bytes: float
    ) -> dict[str, int]:
        """Return the size in bytes of each partition with multiple files averaging under ``min_file_bytes``."""
        stats = self._usage(partitions)
        self.refresh()
        return {
            name: size
            for name, (num_files, size) in stats.items()
            if num_files > max(1, size / min_file_bytes)
        }

    def _are_small(self, partitions: Collection[str]) -> bool:
        """Return whether the partitions total at most ``small_table_bytes``.

        More than ``_MAX_PARTITIONS_TO_LIST`` partitions are treated as large without listing their files.
        """
        if len(partitions) > _MAX_PARTITIONS_TO_LIST:
            return False
        return (
            sum(size for _, size in self._usage(partitions).values())
            <= self.small_table_bytes
        )

    def _insert_missing(
        self, source_df: DataFrame, rule: MergeRule, batch: Batch | None
    ) -> None:
        if self._are_small(self.partitions.names()):
            self.append(
                get_inserted_rows(self.read(), source_df, rule, small_target=True),
                batch,
            )
        else:
            with measured(source_df):
                self.append(get_inserted_rows(self.read(), source_df, rule), batch)

    def _merge_where_it_changes(
        self, source_df: DataFrame, rule: MergeRule, batch: Batch | None
    ) -> None:
        target_df = self.read()
        needs_full_rewrite = "NOT MATCHED BY SOURCE" in rule.situations
        partition_keys = [
            identifier(column) for column in self.partition_by if column in rule.keys
        ]
        if partition_keys and not needs_full_rewrite:
            target_df = self._read_partitions(
                self.partitions.holding(source_df.select(partition_keys))
            )
        validate_merge_cardinality(target_df, source_df, rule)

        if needs_full_rewrite:
            partitions = self.partitions.names()
        elif self.partition_by:
            partitions = self.partitions.holding(
                get_changed_rows(target_df, source_df, rule)
            )
        else:
            partitions = (
                [] if get_changed_rows(target_df, source_df, rule).isEmpty() else [""]
            )
        retained_df = get_retained_rows(
            self._read_partitions(partitions), source_df, rule
        )
        self._write(
            retained_df.union(get_inserted_rows(target_df, source_df, rule)),
            partitions,
            batch,
        )

    def _spread_over_files(self, file_counts: Mapping[str, int]) -> DataFrame:
        """Read the partitions in ``file_counts`` and repartition them into one task per output file."""
        *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
        task_ranges = list(zip(file_counts, task_offsets, file_counts.values()))
        task_ranges_df = create_small_df(
            self.spark, task_ranges, "_partition string, _first int, _files int"
        )
        df = self._read_partitions(file_counts).withColumns(
            {
                "_partition": layout.extract_parent_dirs(len(self.partition_by)),
                "_chunk": F.expr(
                    "xxhash64(_metadata.file_name, _metadata.row_index div 1024)"
                ),
            }
        )
        task_id = F.expr("int(_first + pmod(_chunk, _files))")
        return (
            df.join(F.broadcast(task_ranges_df), "_partition")
            .repartitionById(num_tasks, task_id)
            .to(self.schema)
        )


def _build_partition_path(version: str, partition: str) -> str:
    return f"{version}/{partition}".rstrip("/")
