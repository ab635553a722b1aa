"""Silver layer: transform bronze rows with a spec and append or merge them into a silver table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirhouse.frames import create_empty_df
from weirhouse.operators.dedup import DEFAULT_WATERMARK_DELAY
from weirhouse.operators.merge import MergeRule, merge
from weirhouse.plans.settings import (
    DEFAULT_MAX_BYTES,
    AVAILABLE_NOW_TRIGGER,
    SILVER_COMPACT_EVERY,
    parse_starting_time,
)
from weirhouse.plans.spec import Spec, SpecError, load_payload_schema
from weirhouse.plans.user_sql import parse_merge, placeholders
from weirhouse.session import NON_ANSI_CONF, catch_up_batch_bytes
from weirhouse.storage import resolve_path, read_text
from weirhouse.streaming.query import await_queries_or_raise, start
from weirhouse.streaming.sinks import (
    make_append_sink,
    chain_sinks,
    once,
    make_maintenance_sink,
)
from weirhouse.tables.base import DEFAULT_RETENTION, Batch, Table
from weirhouse.tables.lakehouse import Lakehouse


@dataclass(frozen=True)
class SilverStream:
    """Settings for a bronze-to-silver stream, which merges if its spec has merge keys and appends otherwise.

    ``merge_rule`` overrides the default upsert. Among a batch's rows with the same key and sequence, the row with
    the highest ``tie_break`` expression values is kept; these are not compared against existing target rows.
    ``add_columns`` enables schema evolution: newly selected columns are added to the target, null in existing rows.
    """

    spec: Spec
    table: str
    checkpoint: str
    source: str | None = None
    payload_schema: StructType | None = None
    partition_by: Sequence[str] = ()
    merge_rule: MergeRule | None = None
    tie_break: Sequence[str] = ()
    trigger: str | None = None
    starting_time: datetime | None = None
    max_bytes: str | None = DEFAULT_MAX_BYTES
    watermark_delay: str = DEFAULT_WATERMARK_DELAY
    expire_keys: bool = False
    add_columns: bool = False
    compact_every: int | None = SILVER_COMPACT_EVERY
    retention: timedelta = DEFAULT_RETENTION

    @classmethod
    def from_settings(
        cls, spark: SparkSession, row: Row, config_root: str
    ) -> SilverStream:
        """Build a stream from a row of :func:`~weirhouse.plans.settings.with_silver_settings` and its config files."""

        def get_config_path(column: str) -> str:
            if row[column] is None:
                raise SpecError(f"{column} is not set")
            return resolve_path(config_root, row[column])

        table = f"{row['silver_database']}.{row['silver_table']}"
        spec = Spec.load(spark, get_config_path("silver_transformation_json_path"))
        merge_rule = None
        if spec.merge_cols and row["silver_custom_merge_path"] is not None:
            merge_rule = parse_merge(
                spark,
                read_text(spark, get_config_path("silver_custom_merge_path")),
                spec.merge_cols,
            )
        return cls(
            spec,
            table,
            row["checkpoint"],
            source=f"{row['bronze_database']}.{row['bronze_table']}",
            payload_schema=(
                load_payload_schema(spark, get_config_path("schema_json_loc"))
                if row["use_schema"]
                else None
            ),
            partition_by=row["partition_cols"],
            merge_rule=merge_rule,
            trigger=row["trigger_interval"],
            starting_time=parse_starting_time(row["delta_starting_timestamp"]),
            max_bytes=row["max_bytes"],
        )

    @property
    def name(self) -> str:
        """The name of the streaming query."""
        return f"{self.table}_stream"

    def refine(self, df: DataFrame) -> DataFrame:
        """Apply the spec to a streaming or batch DataFrame using this stream's settings."""
        return self.spec.apply(
            df,
            self.payload_schema,
            watermark_delay=self.watermark_delay,
            expire_keys=self.expire_keys,
        )

    def start(self, lakehouse: Lakehouse) -> StreamingQuery:
        """Start streaming from the source table.

        If the spec deduplicates, ``max_bytes`` is ignored and all new commits are read in full. A size limit would
        split them by file, so a batch with a later date could advance the watermark past unprocessed earlier dates.
        """
        if self.source is None:
            raise ValueError(f"{self.name} has no source table")
        max_bytes = None if self.spec.stream_dedup else self.max_bytes
        source_df = lakehouse.open(self.source).tail(
            lakehouse.path(self.checkpoint), self.starting_time, max_bytes
        )
        return self.start_from(lakehouse, source_df)

    def catch_up(self, lakehouse: Lakehouse) -> Table:
        """Process the source backlog in batches sized for the cluster, then stop and return the target table."""
        await_queries_or_raise(
            replace(
                self,
                trigger=AVAILABLE_NOW_TRIGGER,
                max_bytes=str(catch_up_batch_bytes(lakehouse.spark)),
            ).start(lakehouse)
        )
        return lakehouse.open(self.table)

    def drain(self, lakehouse: Lakehouse, streams: Iterable[DataFrame]) -> Table:
        """Process each stream's available data sequentially, resuming from the checkpoint, and return the target."""
        for stream_df in streams:
            await_queries_or_raise(
                replace(self, trigger=AVAILABLE_NOW_TRIGGER).start_from(
                    lakehouse, stream_df
                )
            )
        return lakehouse.open(self.table)

    def start_from(self, lakehouse: Lakehouse, source_df: DataFrame) -> StreamingQuery:
        """Start streaming from ``source_df``, creating the target with the spec's columns if it is missing.

        The write is first planned on an empty DataFrame so that an incompatible spec fails before the query starts.
        """
        transformed_df = self.refine(source_df)
        empty_df = create_empty_df(lakehouse.spark, transformed_df.schema)
        if self.spec.merge_cols:
            target_df = (
                lakehouse.open(self.table).read()
                if lakehouse.exists(self.table)
                else empty_df
            )
            with self._merging(empty_df, target_df) as (changes_df, rule):
                merge(target_df, changes_df, rule)
        table = lakehouse.create(
            self.table,
            transformed_df.schema,
            [*self.partition_by, *self.spec.bucket_columns],
        )
        if self.add_columns:
            table = lakehouse.add_columns(self.table, transformed_df.schema)
        if not self.spec.merge_cols:
            table.conform(empty_df)

        def upsert(batch_df: DataFrame, batch: Batch) -> None:
            with self._merging(batch_df, table.read()) as (changes_df, rule):
                table.merge(changes_df, rule, batch)

        write_sink = (
            once(table, upsert) if self.spec.merge_cols else make_append_sink(table)
        )
        sink = chain_sinks(
            write_sink, make_maintenance_sink(table, self.compact_every, self.retention)
        )
        return start(
            lakehouse,
            transformed_df,
            sink,
            self.name,
            self.checkpoint,
            self.trigger,
            settings=NON_ANSI_CONF,
        )

    @contextmanager
    def _merging(
        self, batch_df: DataFrame, target_df: DataFrame
    ) -> Iterator[tuple[DataFrame, MergeRule]]:
        """Yield a batch's changes and merge rule, whose SQL can reference the source and target within the context."""
        deduplicated_df = self.spec.winners(batch_df, self.tie_break)
        if self.merge_rule is None:
            yield deduplicated_df, self.spec.upsert_rule()
            return
        with placeholders(deduplicated_df, target_df) as substitute:
            rule = self.merge_rule.reworded(substitute)
            yield (
                batch_df.sparkSession.sql(rule.source_query)
                if rule.source_query
                else deduplicated_df
            ), rule
