"""Streaming aggregations, sessionization, alerts and joins over weather readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.frames import create_empty_df
from weirhouse.functions.clock import utc_week
from weirhouse.functions.text import trimmed_or_null
from weirhouse.monitoring.traffic import sliding_throughput
from weirhouse.operators.dedup import keep_first
from weirhouse.operators.lookup import write_snapshot
from weirhouse.operators.merge import MergeClause, MergeRule
from weirhouse.sources.envelope import KAFKA_DATE_COL, MESSAGE_ID_COLS, with_kafka_date
from weirhouse.sources.replay import ARRIVAL_COL, Replay
from weirhouse.streaming.aftermath import (
    PostTriggerAggregator,
    union_triggers_and_readings,
)
from weirhouse.streaming.alerts import AlertRule, ThresholdAlertSink
from weirhouse.streaming.query import drain
from weirhouse.streaming.sessions import SessionTracker
from weirhouse.streaming.sinks import make_enriched_append_sink, make_merge_sink
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.weather import dataset
from weirhouse.weather.fields import (
    measure,
    with_data_struct,
    with_measures,
    with_reading_fields,
)

STRONG_WIND_RULE = AlertRule(
    key="location",
    measure="wind",
    raise_at=25,
    clear_at=15,
    time=ARRIVAL_COL,
    ties=MESSAGE_ID_COLS,
)


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput per topic over sliding one-hour windows. Each batch rewrites only affected week partitions."""

    def compute_throughput(df: DataFrame) -> DataFrame:
        return sliding_throughput(df, ARRIVAL_COL).withColumn(
            "week", utc_week("window_start")
        )

    lakehouse = Lakehouse.scratch(spark)
    messages_df = dataset.load(spark, data_dir, "weather_messages").select(
        "topic", "timestamp", "value", ARRIVAL_COL
    )
    throughput_table = lakehouse.create(
        "silver.throughput", compute_throughput(messages_df).schema, ["week"]
    )
    sink = make_merge_sink(
        throughput_table, MergeRule.upsert(["topic", "window_start", "week"])
    )
    drain(
        lakehouse,
        map(compute_throughput, Replay.in_bulk(messages_df)),
        sink,
        "throughput",
        output_mode="update",
    )
    return throughput_table.read().drop("week")


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily temperature summary per location by merging each batch's aggregates, including all late data.

    The summary is partitioned by week, and each batch rewrites only the partitions it has readings for.
    """

    def aggregate_daily(df: DataFrame) -> DataFrame:
        readings_df = with_reading_fields(
            with_kafka_date(df), "location", "temperature"
        ).where("location IS NOT NULL")
        grouped = with_measures(readings_df, "temperature").groupBy(
            "location", KAFKA_DATE_COL, F.trunc(KAFKA_DATE_COL, "week").alias("week")
        )
        return grouped.agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )

    update_exprs = {
        "readings": "t.readings + s.readings",
        "total": "t.total + s.total",
        "min_temperature": "least(t.min_temperature, s.min_temperature)",
        "max_temperature": "greatest(t.max_temperature, s.max_temperature)",
    }
    clauses = MergeClause("MATCHED", "UPDATE", values=update_exprs), MergeClause(
        "NOT MATCHED", "INSERT"
    )
    lakehouse = Lakehouse.scratch(spark)
    messages_df = dataset.load(spark, data_dir, "weather_messages").select(
        "timestamp", "value", ARRIVAL_COL
    )
    summary_table = lakehouse.create(
        "silver.daily_summary", aggregate_daily(messages_df).schema, ["week"]
    )
    sink = make_merge_sink(
        summary_table,
        MergeRule.on_keys(["location", KAFKA_DATE_COL, "week"], *clauses),
        aggregate_daily,
    )
    drain(lakehouse, Replay(messages_df), sink, "daily_summary")
    return summary_table.read().selectExpr(
        "location",
        KAFKA_DATE_COL,
        "readings",
        "min_temperature",
        "max_temperature",
        "total / readings AS mean_temperature",
    )


def stream_producer_sessions(
    spark: SparkSession, data_dir: str, session_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Sessionize each producer's activity, using the message key to identify the producer."""
    lakehouse = Lakehouse.scratch(spark)
    arrivals_df = (
        dataset.load(spark, data_dir, "weather_messages")
        .where("key IS NOT NULL")
        .select("key", ARRIVAL_COL)
    )
    tracker = SessionTracker(
        lakehouse,
        "silver.sessions",
        arrivals_df.schema,
        ["key"],
        ARRIVAL_COL,
        session_gap,
    )
    drain(lakehouse, Replay.in_bulk(arrivals_df), tracker, "sessions")
    return tracker.sessions().selectExpr(
        "hex(key) AS key_hex", "session_start", "session_end", "row_count"
    )


def stream_wind_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = STRONG_WIND_RULE
) -> DataFrame:
    """Return the messages that raised or cleared a location's wind alert."""

    def extract_wind_readings(df: DataFrame) -> DataFrame:
        return with_reading_fields(df, "location", "wind").select(
            *MESSAGE_ID_COLS, ARRIVAL_COL, "location", measure("wind")
        )

    lakehouse = Lakehouse.scratch(spark)
    messages_df = dataset.load(spark, data_dir, "weather_messages").select(
        *MESSAGE_ID_COLS, "value", ARRIVAL_COL
    )
    alert_sink = ThresholdAlertSink(
        lakehouse, "silver.wind_alerts", extract_wind_readings(messages_df).schema, rule
    )
    drain(
        lakehouse,
        map(extract_wind_readings, Replay.in_bulk(messages_df)),
        alert_sink,
        "wind_alerts",
    )
    return alert_sink.output.read().select(
        *MESSAGE_ID_COLS, ARRIVAL_COL, "location", "event", "wind"
    )


def stream_station_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the ID, area and elevation of the lowest-ID active station at its location."""
    lakehouse = Lakehouse.scratch(spark)
    active_df = dataset.load(spark, data_dir, "stations").where("status = 'active'")
    candidates_df = active_df.select(
        _place(), "station_id", "area", "elevation_m"
    ).where("place IS NOT NULL")
    station_lookup = write_snapshot(
        keep_first(candidates_df, ["place"], {"station_id": True}), "stations"
    )

    messages_df = dataset.stream(spark, data_dir, "weather_messages")
    readings_df = with_reading_fields(messages_df, "location").select(
        *MESSAGE_ID_COLS, "location", _place()
    )
    output_schema = (
        create_empty_df(spark, readings_df.schema)
        .join(station_lookup.rows, "place")
        .drop("place")
        .schema
    )
    enriched_table = lakehouse.create("silver.enriched_readings", output_schema)
    drain(
        lakehouse,
        [readings_df],
        make_enriched_append_sink(enriched_table, station_lookup, "place"),
        "enriched_readings",
    )
    return enriched_table.read()


def stream_alert_readings_join(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=1)
) -> DataFrame:
    """For each wind warning, return the count and maximum wind speed of same-key readings within ``span`` after it."""

    def build_events(forecasts_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        parsed_df = with_data_struct(
            forecasts_df, "alerts: array<struct<kind: string>>"
        )
        warnings_df = parsed_df.where("array_contains(data.alerts.kind, 'wind')")
        readings_df = with_reading_fields(messages_df, "wind").select(
            *MESSAGE_ID_COLS, "key", ARRIVAL_COL, measure("wind")
        )
        return union_triggers_and_readings(
            warnings_df.select(*MESSAGE_ID_COLS, "key", ARRIVAL_COL), readings_df
        )

    lakehouse = Lakehouse.scratch(spark)
    source_dfs = [
        dataset.load(spark, data_dir, table_name).select(
            *MESSAGE_ID_COLS, "key", "value", ARRIVAL_COL
        )
        for table_name in ("forecast_messages", "weather_messages")
    ]
    aggregator = PostTriggerAggregator(
        lakehouse,
        "silver.wind_warnings",
        build_events(*source_dfs).schema,
        key="key",
        time=ARRIVAL_COL,
        measure="wind",
        span=span,
    )
    aligned_replays = Replay.together(*map(Replay.in_bulk, source_dfs))
    drain(
        lakehouse,
        (build_events(*stream_dfs) for stream_dfs in aligned_replays),
        aggregator,
        "wind_warnings",
    )
    return aggregator.results().selectExpr(
        *MESSAGE_ID_COLS, "readings", "peak AS max_wind"
    )


def _place() -> Column:
    """Normalize the location name for use as a join key."""
    return F.lower(trimmed_or_null(F.translate("location", "+", " "))).alias("place")
