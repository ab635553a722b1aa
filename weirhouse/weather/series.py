"""Skew-tolerant time series per location. A location with a third of all readings can still be split across tasks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.clock import to_micros, floor_timestamp
from weirhouse.functions.text import trimmed_or_null
from weirhouse.operators.ordered import RunningAggregate, with_running_aggregates
from weirhouse.operators.runs import collapse_runs
from weirhouse.operators.skew import choose_time_block
from weirhouse.weather.dataset import located_readings
from weirhouse.weather.fields import with_measures

HOUR = timedelta(hours=1)


def compute_hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the number of ``readings`` and mean ``temperature`` per location and observed ``hour_start``."""
    hour_start = floor_timestamp("kafka_timestamp", HOUR).alias("hour_start")
    hourly_groups = with_measures(readings, "temperature").groupBy(
        "location", hour_start
    )
    return hourly_groups.agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("temperature")
    )


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's temperatures with the change from the previous point and the rolling 24-hour mean and max."""
    readings = with_measures(located_readings(spark, data_dir), "temperature")
    points = readings.groupBy("location", "kafka_timestamp").agg(
        F.max("temperature").alias("temperature")
    )
    window_micros = to_micros(24 * HOUR)
    temperature = F.col("temperature")
    aggregates = {
        "previous": RunningAggregate.max(
            F.struct("kafka_timestamp", temperature)
        ).before_row(),
        "points_24h": RunningAggregate.sum(F.lit(1)).within(window_micros),
        "total_24h": RunningAggregate.sum(temperature).within(window_micros),
        "max_24h": RunningAggregate.max(temperature).within(window_micros),
    }
    rolling_stats = with_running_aggregates(
        points,
        ["location"],
        F.unix_micros("kafka_timestamp"),
        to_micros(choose_time_block(spark)),
        aggregates,
    )
    return rolling_stats.selectExpr(
        *points.columns,
        "temperature - previous.temperature AS temperature_change",
        "points_24h",
        "total_24h / points_24h AS mean_24h",
        "max_24h",
    )


def hourly_series_fill(
    spark: SparkSession, data_dir: str, carry: timedelta = 6 * HOUR
) -> DataFrame:
    """Resample each location's temperatures to one row per hour, forward-filling observed values for up to ``carry``."""
    next_observed = F.lead("hour_start").over(
        Window.partitionBy("location").orderBy("hour_start")
    )
    intervals = (
        compute_hourly_temperatures(located_readings(spark, data_dir))
        .withColumn("last_hour", F.coalesce(next_observed - F.lit(HOUR), "hour_start"))
        .withColumnRenamed("hour_start", "observed_hour")
    )
    hourly_series = intervals.withColumn(
        "hour_start", F.explode(F.sequence("observed_hour", "last_hour", F.lit(HOUR)))
    )
    is_observed = F.col("hour_start") == F.col("observed_hour")
    is_within_fill_limit = F.col("hour_start") <= F.col("observed_hour") + F.lit(carry)
    return hourly_series.select(
        "location",
        "hour_start",
        F.when(is_observed, F.col("readings")).otherwise(0).alias("readings"),
        F.when(is_within_fill_limit, F.col("temperature")).alias("temperature"),
        F.when(is_observed, "observed")
        .when(is_within_fill_limit, "carried")
        .otherwise("missing")
        .alias("origin"),
    )


def condition_spells(
    spark: SparkSession, data_dir: str, max_pause: timedelta = 2 * HOUR
) -> DataFrame:
    """Collapse consecutive readings with the same weather condition into intervals per location."""
    points = (
        located_readings(spark, data_dir)
        .groupBy("location", "kafka_timestamp")
        .agg(F.min(F.lower(trimmed_or_null(F.col("info")))).alias("condition"))
        .where("condition IS NOT NULL")
    )
    intervals = collapse_runs(
        points, ["location"], "kafka_timestamp", "condition", max_pause
    )
    return intervals.selectExpr(
        "location",
        "condition",
        "run_start AS spell_start",
        "run_end AS spell_end",
        "points",
    )
