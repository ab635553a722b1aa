"""Run the stream groups defined in the control tables and summarize their output."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.frames import create_empty_df, create_small_df
from weirhouse.plans.control import BRONZE_LAYER, SILVER_LAYER, Layer
from weirhouse.plans.lineage import table_name
from weirhouse.plans.settings import with_bronze_settings
from weirhouse.plans.validation import get_referenced_paths
from weirhouse.sources.broker import Subscription, consumer_group
from weirhouse.sources.envelope import KAFKA_DATE_COL, TOPIC_PARTITION_COLS, to_bronze
from weirhouse.sources.files import FileBroker
from weirhouse.streaming.bronze import create_bronze_tables
from weirhouse.streaming.groups import Outcome, run_module
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.weather import dataset
from weirhouse.weather.control import control_rows


def run_bronze_group(
    spark: SparkSession, data_dir: str, group_id: str = "1"
) -> DataFrame:
    """Run a group's topic-to-bronze streams until caught up and count the rows each wrote to its target table."""
    lakehouse = Lakehouse.scratch(spark)
    runs = _ingest_bronze_group(lakehouse, data_dir, group_id)
    streams = create_small_df(
        spark,
        [
            (
                run.row["pipeline_id"],
                run.stream.name,
                run.stream.table,
                run.stream.subscription.topic,
            )
            for run in runs
        ],
        "pipeline_id string, stream_name string, target string, topic string",
    )
    ingested = _read_target_tables(
        lakehouse, runs, f"target string, topic string, {KAFKA_DATE_COL} date"
    )
    topic_counts = (
        ingested.groupBy("target", "topic", KAFKA_DATE_COL)
        .count()
        .groupBy("target", "topic")
        .agg(F.sum("count").alias("topic_rows"), F.count("*").alias("topic_days"))
    )
    table_counts = topic_counts.groupBy("target").agg(
        F.sum("topic_rows").alias("table_rows")
    )
    stream_counts = (
        streams.join(topic_counts, ["target", "topic"], "left")
        .join(table_counts, "target", "left")
        .fillna(0)
    )
    return stream_counts.select(
        "pipeline_id", "stream_name", "target", "topic_rows", "topic_days", "table_rows"
    )


def ingest_and_commit_offsets(
    spark: SparkSession, data_dir: str, group_id: str = "1"
) -> DataFrame:
    """Run a bronze group until caught up and derive each consumer group's resume offset from the ingested rows.

    Returns that offset with the bronze row count and last ingested offset per partition. A Kafka-backed stream
    would commit this offset; archived topics have no consumer groups, so nothing is committed here.
    """
    lakehouse = Lakehouse.scratch(spark)
    runs = _ingest_bronze_group(lakehouse, data_dir, group_id)
    ingested = _read_target_tables(
        lakehouse, runs, "topic string, partition int, offset bigint"
    )
    return ingested.groupBy(*TOPIC_PARTITION_COLS, consumer_group()).agg(
        (F.max("offset") + 1).alias("committed_offset"),
        F.count("*").alias("landed_rows"),
        F.max("offset").alias("last_landed_offset"),
    )


def run_silver_group(
    spark: SparkSession, data_dir: str, group_id: str = "1"
) -> DataFrame:
    """Run a silver group until caught up, driven only by control rows and config files, and count rows per target."""
    lakehouse = Lakehouse.scratch(spark)
    silver_rows = _load_control_group(lakehouse, data_dir, SILVER_LAYER, group_id)
    _load_sources(lakehouse, data_dir, silver_rows)
    _write_config_files(lakehouse, data_dir, silver_rows, "config")
    runs = _run_until_caught_up(
        lakehouse, "BronzeToSilver", group_id=group_id, config_root="config"
    )

    def summarize_run(run: Outcome) -> tuple[str, ...]:
        columns = run.stream.refine(lakehouse.open(run.stream.source).read()).columns
        write_mode = "upsert" if run.stream.spec.merge_cols else "append"
        return run.row["pipeline_id"], run.stream.table, write_mode, ",".join(columns)

    schema_ddl = (
        "pipeline_id string, target string, write_mode string, column_names string"
    )
    streams = create_small_df(spark, list(map(summarize_run, runs)), schema_ddl)
    counts = (
        _read_target_tables(lakehouse, runs, "target string")
        .groupBy("target")
        .agg(F.count("*").alias("row_count"))
    )
    return (
        streams.join(counts, "target", "left")
        .fillna(0)
        .select(*streams.columns, "row_count")
    )


def run_silver_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the group of chained silver streams, which ends in a user-supplied ``MERGE`` file, until caught up."""
    return run_silver_group(spark, data_dir, group_id="2")


def _run_until_caught_up(
    lakehouse: Lakehouse, module_name: str, **parameters: str
) -> list[Outcome]:
    """Run a module until its streams have caught up and return the outcomes of those that started."""
    outcomes = run_module(
        lakehouse, module_name, json.dumps({**parameters, "drain": True})
    )
    return [outcome for outcome in outcomes if outcome.query]


def _load_control_group(
    lakehouse: Lakehouse, data_dir: str, layer: Layer, group_id: str
) -> DataFrame:
    """Populate a layer's control table and return the rows for ``group_id``."""
    control_table = lakehouse.replace(
        layer.control_table, control_rows(lakehouse.spark, data_dir, layer)
    )
    return control_table.read().where(F.col("group_id") == group_id)


def _ingest_bronze_group(
    lakehouse: Lakehouse, data_dir: str, group_id: str
) -> list[Outcome]:
    """Ingest a bronze group from archived topics, first splitting files that exceed its lowest ``max_offsets`` limit."""
    settings = with_bronze_settings(
        _load_control_group(lakehouse, data_dir, BRONZE_LAYER, group_id)
    )
    offset_limit = (
        settings.where("max_offsets > 0").agg(F.min("max_offsets")).first()[0]
    )
    spark = lakehouse.spark
    archive = FileBroker(
        spark,
        dataset.build_table_glob(
            spark, data_dir, "weather_messages", "forecast_messages"
        ),
    )
    broker = archive.fitting(
        Subscription(max_offsets=offset_limit), lakehouse.path("topics")
    )
    return _run_until_caught_up(
        lakehouse, "KafkaToBronze", group_id=group_id, topic_files=broker.path
    )


def _load_sources(lakehouse: Lakehouse, data_dir: str, silver_rows: DataFrame) -> None:
    """Bulk-load each bronze source table referenced by the silver control rows with the topics routed to it."""
    sources = silver_rows.select(table_name("bronze").alias("source"))
    routes = control_rows(lakehouse.spark, data_dir, BRONZE_LAYER).withColumn(
        "source", table_name("bronze")
    )
    messages = to_bronze(dataset.load_all_messages(lakehouse.spark, data_dir))
    for name, topics in create_bronze_tables(
        lakehouse, routes.join(sources, "source", "left_semi")
    ).items():
        lakehouse.open(name).append(messages.where(F.col("topic").isin(topics)))


def _write_config_files(
    lakehouse: Lakehouse, data_dir: str, silver_rows: DataFrame, config_dir: str
) -> None:
    """Write the spec, schema and merge files referenced by ``silver_rows``, skipping paths that could escape ``config_dir``."""
    files = dataset.load(lakehouse.spark, data_dir, "config_files").join(
        get_referenced_paths(silver_rows), "path", "left_semi"
    )
    for path, content in files.select("path", "content").collect():
        if ".." not in path.split("/"):
            lakehouse.storage.write_text(
                lakehouse.path(f"{config_dir}/{path}"), content
            )


def _read_target_tables(
    lakehouse: Lakehouse, runs: Iterable[Outcome], schema_ddl: str
) -> DataFrame:
    """Union the target tables of ``runs``. ``schema_ddl`` selects the columns and may include ``target``, the table name."""
    schema = StructType.fromDDL(schema_ddl)
    tables = {run.stream.table for run in runs}
    target_dfs = (
        lakehouse.open(name)
        .read()
        .withColumn("target", F.lit(name))
        .select(schema.names)
        for name in tables
    )
    return reduce(DataFrame.union, target_dfs, create_empty_df(lakehouse.spark, schema))
