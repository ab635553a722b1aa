"""Jobs that maintain keyed silver tables by merging incoming records in weekly batches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from weirhouse.operators.dedup import keep_first
from weirhouse.operators.merge import (
    KEY_BUCKET,
    MergeRule,
    preview_merge,
    with_key_bucket,
)
from weirhouse.plans.settings import AVAILABLE_NOW_TRIGGER
from weirhouse.plans.spec import Spec
from weirhouse.plans.user_sql import parse_merge
from weirhouse.sources.envelope import KAFKA_DATE_COL, MESSAGE_ID_COLS, to_bronze
from weirhouse.sources.replay import Replay, split_by_week
from weirhouse.streaming.bronze import create_bronze_table
from weirhouse.streaming.history import Scd2Sink
from weirhouse.streaming.query import drain, await_queries_or_raise
from weirhouse.streaming.silver import SilverStream
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.weather import dataset
from weirhouse.weather.ingest import BRONZE_READINGS, SILVER_READINGS

STATIONS = "silver.stations"
# Break ties on the sequence columns by keeping the latest change in the feed.
FEED_ORDER = ("change_id",)
MESSAGE_ORDER = ("kafka_offset", "kafka_partition", "kafka_topic")
# Rough estimate used to size the current conditions table.
MESSAGES_PER_LOCATION = 200


def bronze_to_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each location's current conditions from bronze in weekly batches."""
    lakehouse = Lakehouse.scratch(spark)
    messages_df = dataset.load(spark, data_dir, "weather_messages")
    bronze = create_bronze_table(lakehouse, BRONZE_READINGS)
    num_buckets = dataset.key_buckets(
        spark, data_dir, "weather_messages", share=1 / MESSAGES_PER_LOCATION
    )
    silver_stream = SilverStream(
        replace(dataset.spec(spark, "current_conditions"), key_buckets=num_buckets),
        "silver.conditions",
        "checkpoints/silver",
        source=BRONZE_READINGS,
        payload_schema=dataset.payload_schema(spark, "reading"),
        tie_break=MESSAGE_ORDER,
        max_bytes=None,
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    for week_df in split_by_week(messages_df):
        bronze.append(to_bronze(week_df))
        await_queries_or_raise(silver_stream.start(lakehouse))
    return lakehouse.open(silver_stream.table).read().drop(KEY_BUCKET)


def silver_custom_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the station change feed, including deletes, with a user-supplied ``MERGE`` instead of the default upsert."""
    spec = dataset.spec(spark, "stations_by_revision")
    rule = parse_merge(
        spark, dataset.read_sql_file(spark, "merges/station_changes"), spec.merge_cols
    )
    return _merge_station_changes(spark, data_dir, spec, rule)


def silver_user_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the station change feed to two tables with user-supplied SQL: a merge with subqueries, and an insert."""
    lakehouse = Lakehouse.scratch(spark)
    spec = dataset.spec(spark, "stations_by_revision")
    streams = {}
    for statement_type, file_name in {
        "merge": "relayed_stations",
        "insert": "newer_revisions",
    }.items():
        table_name = f"silver.stations_by_{statement_type}"
        lakehouse.replace(table_name, dataset.load(spark, data_dir, "stations"))
        rule = parse_merge(
            spark, dataset.read_sql_file(spark, f"merges/{file_name}"), spec.merge_cols
        )
        streams[statement_type] = SilverStream(
            spec,
            table_name,
            f"checkpoints/{statement_type}",
            merge_rule=rule,
            tie_break=FEED_ORDER,
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    for week_df in Replay(dataset.load(spark, data_dir, "station_changes")):
        await_queries_or_raise(
            *(stream.start_from(lakehouse, week_df) for stream in streams.values())
        )
    merged_df, inserted_df = (
        lakehouse.open(stream.table)
        .read()
        .selectExpr(f"'{statement_type}' AS statement", "*")
        for statement_type, stream in streams.items()
    )
    return merged_df.union(inserted_df)


def upsert_keep_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest record for each station by upserting on an ascending sequence column."""
    return _merge_station_changes(
        spark, data_dir, dataset.spec(spark, "stations_earliest")
    )


def upsert_two_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a station only if the change is at least as recent in both revision and timestamp."""
    return _merge_station_changes(
        spark, data_dir, dataset.spec(spark, "stations_by_revision_and_time")
    )


def upsert_sink_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update active stations only; changes to other stations are inserted as new rows."""
    return _merge_station_changes(
        spark, data_dir, dataset.spec(spark, "stations_active_only")
    )


def dedup_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes per station, keeping the highest revision and breaking ties by earliest timestamp."""
    changes_df = dataset.load(spark, data_dir, "station_changes")
    return keep_first(
        changes_df,
        ["station_id"],
        {"revision": False, "changed_at": True, "change_id": False},
    )


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting the full change feed would affect each station, without writing anything."""
    spec = dataset.spec(spark, "stations_with_unkeyed")
    deduplicated_df = spec.winners(
        dataset.load(spark, data_dir, "station_changes"), FEED_ORDER
    )
    return preview_merge(
        dataset.load(spark, data_dir, "stations"), deduplicated_df, spec.upsert_rule()
    ).selectExpr(
        "coalesce(t.station_id, s.station_id) AS station_id",
        "action",
        "s.change_id",
        "t.revision AS stored_revision",
        "s.revision AS new_revision",
    )


def insert_only_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing topic messages into the history table, scanning only recent partitions and rewriting none."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.replace(
        SILVER_READINGS,
        dataset.load(spark, data_dir, "weather_history"),
        [KAFKA_DATE_COL],
    )
    spec = dataset.spec(spark, "missing_readings")
    silver_stream = SilverStream(
        spec,
        SILVER_READINGS,
        "checkpoints/silver",
        payload_schema=dataset.payload_schema(spark, "reading"),
        merge_rule=MergeRule.insert_only(spec.merge_cols, spec.sink_filter),
    )
    # The merge cannot detect duplicates from earlier batches in partitions outside the sink filter, so deduplicate
    # those few messages using streaming state.
    messages_df = to_bronze(dataset.stream(spark, data_dir, "weather_messages"))
    sink_predicate = spec.sink_filter[0]
    older_df = messages_df.where(f"({sink_predicate}) IS NOT TRUE").dropDuplicates(
        list(MESSAGE_ID_COLS)
    )
    history_df = silver_stream.drain(
        lakehouse, [messages_df.where(sink_predicate).union(older_df)]
    ).read()
    return history_df.select(
        *spec.merge_cols, KAFKA_DATE_COL, "location", "temperature", "humidity", "wind"
    )


def forecast_composite_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecast per location and date. Each batch rewrites only its forecast date partitions."""
    silver_stream = SilverStream(
        dataset.spec(spark, "newest_forecasts"),
        "silver.forecasts",
        "checkpoints/silver",
        payload_schema=dataset.payload_schema(spark, "forecast"),
        partition_by=["forecast_date"],
        tie_break=(*MESSAGE_ORDER, "day_pos"),
    )
    weekly_replay = Replay(dataset.load(spark, data_dir, "forecast_messages"))
    forecasts_df = silver_stream.drain(Lakehouse.scratch(spark), weekly_replay).read()
    return forecasts_df.select(
        "location", "forecast_date", "issued_at", "model", "high", "low", "rain"
    )


def station_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of station status from an out-of-order change feed."""
    lakehouse = Lakehouse.scratch(spark)
    stations_df = dataset.load(spark, data_dir, "stations")
    initial_versions_df = stations_df.selectExpr(
        "station_id", "changed_at", "status", "CAST(NULL AS bigint) AS change_id"
    )
    history_sink = Scd2Sink(
        lakehouse,
        "silver.station_history",
        initial_versions_df.schema,
        key="station_id",
        time="changed_at",
        value="status",
        rank="change_id",
        key_buckets=dataset.key_buckets(spark, data_dir, "stations"),
    )
    history_sink.add(initial_versions_df)
    weekly_replay = Replay(dataset.load(spark, data_dir, "station_changes"))
    drain(
        lakehouse,
        map(dataset.spec(spark, "station_versions").apply, weekly_replay),
        history_sink,
        "station_history",
    )
    return history_sink.periods.read().drop(KEY_BUCKET)


def load_stations(lakehouse: Lakehouse, data_dir: str, spec: Spec) -> Spec:
    """Write the stations table with a key bucket count based on its size, and return ``spec`` with that count."""
    spec = replace(
        spec, key_buckets=dataset.key_buckets(lakehouse.spark, data_dir, "stations")
    )
    stations_df = with_key_bucket(
        dataset.load(lakehouse.spark, data_dir, "stations"),
        spec.merge_cols,
        spec.key_buckets,
    )
    partitioned_df = (
        stations_df.repartition(KEY_BUCKET) if spec.bucket_columns else stations_df
    )
    lakehouse.replace(STATIONS, partitioned_df, spec.bucket_columns)
    return spec


def _merge_station_changes(
    spark: SparkSession, data_dir: str, spec: Spec, rule: MergeRule | None = None
) -> DataFrame:
    lakehouse = Lakehouse.scratch(spark)
    spec = load_stations(lakehouse, data_dir, spec)
    silver_stream = SilverStream(
        spec, STATIONS, "checkpoints/stations", merge_rule=rule, tie_break=FEED_ORDER
    )
    return (
        silver_stream.drain(
            lakehouse, Replay(dataset.load(spark, data_dir, "station_changes"))
        )
        .read()
        .drop(KEY_BUCKET)
    )
