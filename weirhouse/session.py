"""Spark session setup, configuration defaults and the shared scratch directory."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Static configuration that can only be set when a session is created.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A group of streams runs more distinct stages than the default 100, and would recompile them for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULTS = {
    # Use RocksDB because deduplication state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects may contain duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let adaptive query execution (AQE) split and coalesce the partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

SINGLE_MACHINE_DEFAULTS = {
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Payloads compress so well that a few megabytes take seconds to parse, so split them across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "parquet.block.row.count.limit": "10000",
    # On a local disk the default manager spawns several processes for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# An invalid cast in a user's spec should return null, not fail the stream on the same message at every restart.
NON_ANSI_CONF = {"spark.sql.ansi.enabled": "false"}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. The master and the catalog come from ``spark-submit`` or ``settings``."""
    return configure_session(
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONF, **(settings or {})})
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply the library's defaults to any unset config keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(DEFAULTS)
    parallelism = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        defaults |= SINGLE_MACHINE_DEFAULTS | {
            SHUFFLE_PARTITIONS: str(max(parallelism, 8))
        }
    elif spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # AQE coalesces small shuffle partitions but cannot add any, so start with a high partition count.
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            max(200, 8 * parallelism)
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def catch_up_batch_bytes(spark: SparkSession) -> int:
    """Return a backlog batch size in bytes: large enough to use every core, yet cheap to retry after a crash."""
    return spark.sparkContext.defaultParallelism * 2**30


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config with ``settings``, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that every executor can reach: ``spark.checkpoint.dir``.

    A single machine without that setting gets a temporary folder that lasts as long as the process.
    """
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        scratch_dir = f"file:{_get_temp_dir().name}"
    return scratch_dir.rstrip("/")


@functools.cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="weirhouse-", ignore_cleanup_errors=True)
