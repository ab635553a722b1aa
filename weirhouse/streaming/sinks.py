"""Composable ``foreachBatch`` sinks. Writes are idempotent because Spark may replay a batch."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame

from weirhouse.frames import cached
from weirhouse.operators.lookup import BROADCAST_BYTES, Snapshot, lookup_join
from weirhouse.operators.merge import MergeRule
from weirhouse.storage import ScratchDir
from weirhouse.streaming.query import Sink
from weirhouse.tables.base import DEFAULT_RETENTION, Batch, Table

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def get_current_batch(rows: DataFrame, batch_id: int) -> Batch:
    """Return the query ID and batch ID of the micro-batch being processed."""
    stream_id = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if stream_id is None:
        raise RuntimeError("A sink can only be called by a running stream")
    return Batch(stream_id, batch_id)


def once(table: Table, write: Callable[[DataFrame, Batch], None]) -> Sink:
    """Return an idempotent sink that calls ``write`` for each batch not yet committed to ``table``."""

    def sink(rows: DataFrame, batch_id: int) -> None:
        batch = get_current_batch(rows, batch_id)
        if table.recover(batch):
            logger.info("%s already holds batch %d", table.name, batch_id)
            # Upstream stateful operators commit their state only when the batch is fully consumed.
            rows.write.format("noop").mode("append").save()
        else:
            write(rows, batch)

    return sink


def make_append_sink(table: Table, transform: Transform = _identity) -> Sink:
    """Return a sink that applies ``transform`` to each batch and appends the result to ``table``."""
    return once(table, lambda rows, batch: table.append(transform(rows), batch))


def make_merge_sink(
    table: Table, rule: MergeRule, transform: Transform = _identity
) -> Sink:
    """Return a sink that merges each transformed batch into ``table``. ``transform`` must return one row per key."""
    return once(table, lambda rows, batch: table.merge(transform(rows), rule, batch))


def make_enriched_append_sink(table: Table, lookup: Snapshot, join_key: str) -> Sink:
    """Return a sink that left-joins each batch to ``lookup`` on ``join_key``, drops the key and appends the result."""

    def write(rows: DataFrame, batch: Batch) -> None:
        # Cache the batch if the lookup is too large to broadcast, as that join scans the batch several times.
        with nullcontext() if lookup.size_bytes <= BROADCAST_BYTES else cached(rows):
            table.append(lookup_join(rows, lookup, join_key).drop(join_key), batch)

    return once(table, write)


def chain_sinks(*sinks: Sink) -> Sink:
    """Pass each batch to several sinks in order. Each rereads it, which is cheaper than caching for file sources."""

    def chained_sink(rows: DataFrame, batch_id: int) -> None:
        for sink in sinks:
            sink(rows, batch_id)

    return chained_sink


def fan_out(*sinks: Sink) -> Sink:
    """Like :func:`chain_sinks`, but materialize the batch first. Use when it is expensive to fetch or compute.

    The batch is staged as Parquet in the shared scratch directory, so each task reads one split with column pruning.
    A cached partition would be read in full, and is over ten times the size of its source message files.
    """

    def sink(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        staging_dir = ScratchDir(spark, "batch")
        try:
            rows.write.parquet(staging_dir.path)
            chain_sinks(*sinks)(
                spark.read.schema(rows.schema).parquet(staging_dir.path), batch_id
            )
        finally:
            staging_dir.discard()

    return sink


def best_effort(sink: Sink, description: str) -> Sink:
    """Wrap ``sink`` so that its exceptions are logged instead of failing the stream."""

    def guarded_sink(rows: DataFrame, batch_id: int) -> None:
        try:
            sink(rows, batch_id)
        except Exception:
            logger.exception("Could not %s after batch %d", description, batch_id)

    return guarded_sink


def make_maintenance_sink(
    table: Table, compact_every: int | None, retention: timedelta = DEFAULT_RETENTION
) -> Sink:
    """Return a sink that compacts and removes expired files every ``compact_every`` batches. ``None`` disables it."""

    def run_maintenance(_rows: DataFrame, batch_id: int) -> None:
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()
            table.remove_replaced_files(retention)

    return best_effort(run_maintenance, f"compact {table.name}")
