"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.plans.settings import DEFAULT_TRIGGER, AVAILABLE_NOW_TRIGGER
from weirhouse.session import overridden
from weirhouse.tables.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# No stream here chains stateful operators or waits for the watermark to emit. Late rows can therefore be filtered
# against the current watermark instead of the previous one, and no empty micro-batch is needed to advance it.
_SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# A query copies the session config on startup, so queries must not start concurrently.
_query_start_lock = threading.Lock()


def drains(trigger: str | None) -> bool:
    """Return whether the trigger is ``availablenow``, which processes all available data and then stops."""
    return (trigger or "").strip().lower() == AVAILABLE_NOW_TRIGGER


def parse_trigger(trigger: str | None) -> dict[str, bool | str]:
    """Return ``DataStreamWriter.trigger`` kwargs for ``availablenow`` (case-insensitive), an interval, or no value."""
    return (
        {"availableNow": True}
        if drains(trigger)
        else {"processingTime": (trigger or "").strip() or DEFAULT_TRIGGER}
    )


def build_stream_writer(
    lakehouse: Lakehouse,
    rows: DataFrame,
    name: str,
    checkpoint: str,
    trigger: str | None = AVAILABLE_NOW_TRIGGER,
) -> DataStreamWriter:
    """Build a writer for Spark's built-in sinks, with its query name and checkpoint scoped to the lakehouse."""
    writer = rows.writeStream.queryName(lakehouse.prefix + name).trigger(
        **parse_trigger(trigger)
    )
    return writer.option("checkpointLocation", lakehouse.path(checkpoint))


def start(
    lakehouse: Lakehouse,
    rows: DataFrame,
    sink: Sink,
    name: str,
    checkpoint: str,
    trigger: str | None = AVAILABLE_NOW_TRIGGER,
    *,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``sink``. ``settings`` apply only to this query."""
    aqe_conf = {_AQE_ENABLED_KEY: rows.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the sink's jobs need it to handle skew.
        with overridden(batch_df.sparkSession, aqe_conf):
            sink(batch_df, batch_id)
        logger.info("%s has written batch %d", name, batch_id)

    writer = build_stream_writer(lakehouse, rows, name, checkpoint, trigger).outputMode(
        output_mode
    )
    with _query_start_lock, overridden(
        rows.sparkSession, {**_SINGLE_STATEFUL_OPERATOR_CONF, **(settings or {})}
    ):
        return writer.foreachBatch(write_batch).start()


def drain(
    lakehouse: Lakehouse,
    streams: Iterable[DataFrame],
    sink: Sink,
    name: str,
    output_mode: str = "append",
) -> None:
    """Write each stream's available data to ``sink`` sequentially, resuming from a shared checkpoint."""
    for stream_df in streams:
        await_queries_or_raise(
            start(
                lakehouse,
                stream_df,
                sink,
                f"{name}_stream",
                f"checkpoints/{name}",
                output_mode=output_mode,
            )
        )


def await_queries(*queries: StreamingQuery) -> list[StreamingQueryException]:
    """Wait for all queries to terminate and return the exceptions of those that failed."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    return failures


def await_queries_or_raise(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any."""
    if failures := await_queries(*queries):
        raise failures[0]
