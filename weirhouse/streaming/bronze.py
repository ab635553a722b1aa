"""Bronze layer: ingest a topic's raw messages into a date-partitioned table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.plans.lineage import table_name
from weirhouse.plans.settings import BRONZE_COMPACT_EVERY
from weirhouse.sources.broker import Broker, Subscription
from weirhouse.sources.envelope import BRONZE_SCHEMA, KAFKA_DATE_COL, to_bronze
from weirhouse.streaming.progress import ProgressLog
from weirhouse.streaming.query import Sink, start
from weirhouse.streaming.sinks import (
    make_append_sink,
    best_effort,
    fan_out,
    chain_sinks,
    make_maintenance_sink,
)
from weirhouse.tables.base import DEFAULT_RETENTION, Table
from weirhouse.tables.lakehouse import TABLE_NAME_PATTERN, Lakehouse


def create_bronze_table(
    lakehouse: Lakehouse, name: str, topic: str | None = None
) -> Table:
    """Open a bronze table, creating it if it is missing."""
    return lakehouse.create(
        name,
        BRONZE_SCHEMA,
        [KAFKA_DATE_COL],
        _format_table_comment([topic] if topic else []),
    )


def create_bronze_tables(
    lakehouse: Lakehouse, config_df: DataFrame
) -> dict[str, list[str]]:
    """Create any missing tables in the bronze config, skipping invalid names, and return the topics per table."""
    name_col = table_name("bronze")
    grouped = config_df.where(name_col.rlike(rf"\A{TABLE_NAME_PATTERN}\z")).groupBy(
        F.lower(name_col)
    )
    topics_by_table = dict(
        grouped.agg(F.sort_array(F.collect_set("kafka_topic"))).collect()
    )
    for table in sorted(topics_by_table):
        lakehouse.declare(
            table,
            BRONZE_SCHEMA,
            [KAFKA_DATE_COL],
            _format_table_comment(topics_by_table[table]),
        )
    return topics_by_table


@dataclass(frozen=True)
class BronzeStream:
    """Settings for a bronze ingestion stream. Streams from several regions may share a ``table``.

    If ``progress_table`` is set, each partition's end offset is logged there after every batch.
    Files replaced by compaction are kept for ``retention``, which must exceed the lag of any reader.
    """

    table: str
    checkpoint: str
    subscription: Subscription = Subscription()
    region: str = "main"
    trigger: str | None = None
    compact_every: int | None = BRONZE_COMPACT_EVERY
    retention: timedelta = DEFAULT_RETENTION
    progress_table: str | None = None

    @classmethod
    def from_settings(cls, row: Row) -> BronzeStream:
        """Build a stream from a row of :func:`~weirhouse.plans.settings.with_bronze_settings`."""
        # A non-positive limit can never be satisfied, so treat it as unset.
        limits = {
            name: row[name]
            for name in ("max_offsets", "min_partitions")
            if (row[name] or 0) > 0
        }
        connection = {
            name: row[name] for name in ("server", "username_key", "password_key")
        }
        return cls(
            table=f"{row['bronze_database']}.{row['bronze_table']}",
            checkpoint=row["bronze_checkpoint"],
            subscription=Subscription(row["kafka_topic"], **limits, **connection),
            region=row["region"],
            trigger=row["trigger_interval"],
            compact_every=row["compact_every"] if row["compacts"] else None,
        )

    @property
    def name(self) -> str:
        """The name of the streaming query."""
        return f"{self.subscription.topic or 'all_topics'}_{self.region}_stream"

    def start(self, lakehouse: Lakehouse, broker: Broker) -> StreamingQuery:
        """Subscribe and start ingesting. If the broker tracks consumer offsets, commit them after each batch."""
        messages_df = to_bronze(broker.subscribe(self.subscription))
        sink = self._sink(lakehouse)
        if broker.keeps_offsets:
            commit_offsets = best_effort(
                lambda df, _: broker.acknowledge(self.subscription, df),
                "commit offsets",
            )
            sink = fan_out(sink, commit_offsets)
        settings = broker.stream_settings(self.subscription)
        return start(
            lakehouse,
            messages_df,
            sink,
            self.name,
            self.checkpoint,
            self.trigger,
            settings=settings,
        )

    def start_from(
        self, lakehouse: Lakehouse, messages_df: DataFrame
    ) -> StreamingQuery:
        """Start ingesting from a streaming DataFrame of message envelopes."""
        return start(
            lakehouse,
            to_bronze(messages_df),
            self._sink(lakehouse),
            self.name,
            self.checkpoint,
            self.trigger,
        )

    def _sink(self, lakehouse: Lakehouse) -> Sink:
        table = create_bronze_table(lakehouse, self.table, self.subscription.topic)
        progress_sinks = (
            [ProgressLog(lakehouse, self.progress_table)] if self.progress_table else []
        )
        return chain_sinks(
            make_append_sink(table),
            *progress_sinks,
            make_maintenance_sink(table, self.compact_every, self.retention),
        )


def _format_table_comment(topics: Sequence[str]) -> str:
    return f"Raw messages of {', '.join(topics) or 'any topic'}"
