"""Dashboard queries over the silver history and the topics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.clock import elapsed, floor_timestamp
from weirhouse.functions.text import title_case, trimmed_or_null
from weirhouse.monitoring.loads import LINEAGE_COLUMNS
from weirhouse.sources.envelope import (
    KAFKA_DATE_COL,
    MESSAGE_ID_COLS,
    with_text_payload,
)
from weirhouse.weather.dataset import load, located_readings
from weirhouse.weather.fields import UNITS, measure, with_measures

HOME_LOCATION = "Varnowick"


def compute_daily_peaks(readings: DataFrame) -> DataFrame:
    """Aggregate silver readings into the distinct message count and maximum of each measure per location and day."""
    messages = (
        readings.where("location IS NOT NULL")
        .select(*LINEAGE_COLUMNS, "location", KAFKA_DATE_COL, *map(measure, UNITS))
        .distinct()
    )
    max_exprs = (F.max(name).alias(name) for name in UNITS)
    return messages.groupBy("location", KAFKA_DATE_COL).agg(
        F.count("*").alias("messages"), *max_exprs
    )


def location_reading_report(
    spark: SparkSession, data_dir: str, location: str = HOME_LOCATION
) -> DataFrame:
    """Return the numeric maximum of each measure per message timestamp for one location."""
    readings = load(spark, data_dir, "weather_history").where(
        F.col("location") == location
    )
    return readings.groupBy("kafka_timestamp").agg(
        *(F.max(measure(name)).alias(name) for name in UNITS)
    )


def latest_max_series(
    spark: SparkSession, data_dir: str, num_points: int = 2
) -> DataFrame:
    """Return the maximum temperature across locations for each of the latest ``num_points`` message timestamps.

    These timestamps fall within the latest non-empty hours, so only those hours are parsed and shuffled.
    """
    history = load(spark, data_dir, "weather_history")
    hours = history.select(
        floor_timestamp("kafka_timestamp", timedelta(hours=1)).alias("hour")
    ).distinct()
    cutoff = hours.orderBy(F.desc("hour")).limit(num_points).agg(F.min("hour")).scalar()
    recent_by_timestamp = history.where(F.col("kafka_timestamp") >= cutoff).groupBy(
        "kafka_timestamp"
    )
    series = recent_by_timestamp.agg(F.max(measure("temperature")).alias("temperature"))
    return series.orderBy(F.desc("kafka_timestamp")).limit(num_points)


def latest_messages(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of the history table."""
    sort_order = map(
        F.desc,
        (
            "kafka_timestamp",
            "kafka_offset",
            "kafka_partition",
            "kafka_topic",
            "load_time",
        ),
    )
    return load(spark, data_dir, "weather_history").orderBy(*sort_order).limit(limit)


def preview_rows(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary messages with their payloads decoded as text."""
    messages = with_text_payload(load(spark, data_dir, "weather_messages"))
    return messages.select(*MESSAGE_ID_COLS, "timestamp", "payload").limit(limit)


def recent_readings(
    spark: SparkSession,
    data_dir: str,
    location: str = HOME_LOCATION,
    span: timedelta = timedelta(minutes=60),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a location's readings after ``as_of - span``. ``as_of`` defaults to its latest reading's timestamp."""
    readings = load(spark, data_dir, "weather_history").where(
        F.col("location") == location
    )
    # Use a literal reference time so the scan can skip all but the latest files.
    if as_of is None:
        reference_time = F.timestamp_micros(
            F.lit(
                readings.agg(F.unix_micros(F.max("kafka_timestamp"))).first()[0]
            ).cast("long")
        )
    else:
        reference_time = F.lit(as_of)
    age = elapsed("kafka_timestamp", reference_time, timedelta(seconds=1)).alias(
        "age_seconds"
    )
    recent = readings.where(F.col("kafka_timestamp") > reference_time - F.lit(span))
    return recent.select(
        *LINEAGE_COLUMNS, "kafka_timestamp", "info", "temperature", age
    )


def normalize_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location spelling with its normalized name, row count and number of spellings sharing that name."""
    clean_name = title_case(trimmed_or_null(F.regexp_replace("location", "[ +]+", " ")))
    spellings = (
        located_readings(spark, data_dir)
        .groupBy("location")
        .agg(clean_name.alias("clean_name"), F.count("*").alias("row_count"))
    )
    spelling_counts = spellings.groupBy(F.col("clean_name").alias("name")).agg(
        F.count("row_count").alias("spellings")
    )
    return spellings.join(spelling_counts, F.expr("clean_name <=> name")).drop("name")


def temperature_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics per topic, location and day, with subtotals and a grand total.

    A rollup duplicates its input for each grouping level, so readings are pre-aggregated by day.
    """
    group_cols = ("kafka_topic", "location", KAFKA_DATE_COL)
    readings = with_measures(load(spark, data_dir, "weather_history"), "temperature")
    daily_stats = readings.groupBy(*group_cols).agg(
        F.count("*").alias("count"),
        F.sum("temperature").alias("total"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
    )
    totals = daily_stats.rollup(*group_cols).agg(
        F.expr(
            "element_at(array('day', 'location', 'topic', 'all'), bit_count(grouping_id()) + 1) AS level"
        ),
        F.expr("sum(count) AS readings"),
        F.expr("min(lowest) AS min_temperature"),
        F.expr("max(highest) AS max_temperature"),
        F.expr("sum(total) / sum(count) AS mean_temperature"),
    )
    return totals.select(
        "level",
        *group_cols,
        "readings",
        "min_temperature",
        "max_temperature",
        "mean_temperature",
    )


def daily_hottest_locations(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Rank each day's top ``places`` locations by maximum temperature, with the time each first reached it."""
    readings = with_measures(located_readings(spark, data_dir), "temperature")
    first_seen = readings.groupBy(KAFKA_DATE_COL, "location", "temperature").agg(
        F.min("kafka_timestamp").alias("first_time")
    )
    peaks = first_seen.groupBy(KAFKA_DATE_COL, "location").agg(
        F.max("temperature").alias("max_temperature"),
        F.max_by("first_time", "temperature").alias("peak_time"),
    )
    rank_window = Window.partitionBy(KAFKA_DATE_COL).orderBy(
        F.desc("max_temperature"), "peak_time", "location"
    )
    ranked = peaks.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= places
    )
    return ranked.select(
        KAFKA_DATE_COL, "place", "location", "max_temperature", "peak_time"
    )
