"""Jobs that join forecasts with observed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.clock import utc_day
from weirhouse.operators.ordered import as_of_join
from weirhouse.sources.envelope import MESSAGE_ID_COLS, TOPIC_PARTITION_COLS
from weirhouse.weather.dataset import load
from weirhouse.weather.fields import measure, with_data_struct, with_reading_fields


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and mean absolute error of forecast daily highs, by model and lead time in days.

    Identical predictions are pre-aggregated, so a location with many forecasts adds only a few rows to the join.
    """
    observed_df = (
        with_reading_fields(
            load(spark, data_dir, "weather_messages"), "location", "temperature"
        )
        .groupBy("location", utc_day("timestamp").alias("date"))
        .agg(F.max(measure("temperature")).alias("observed_high"))
        .dropna()
    )
    fields_ddl = "location: string, issued_at: timestamp, model: string, days: array<struct<date: date, high: int>>"
    forecasts_df = (
        with_data_struct(load(spark, data_dir, "forecast_messages"), fields_ddl)
        .select(*MESSAGE_ID_COLS, "data.*")
        .distinct()
    )
    predicted_df = (
        forecasts_df.select("location", "issued_at", "model", F.inline("days"))
        .dropna(subset=["issued_at", "high"])
        .groupBy(
            "location",
            "date",
            "model",
            "high",
            F.datediff("date", utc_day("issued_at")).alias("lead_days"),
        )
        .count()
    )
    errors_df = predicted_df.join(observed_df, ["location", "date"]).withColumn(
        "error", F.expr("double(high) - observed_high")
    )
    return errors_df.groupBy("model", "lead_days").agg(
        F.expr("sum(count) AS pairs"),
        F.expr("sum(error * count) / sum(count) AS bias"),
        F.expr("sum(abs(error) * count) / sum(count) AS mean_abs_error"),
    )


def reading_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading message to the latest forecast message for its key as of the reading's timestamp."""
    readings_df = load(spark, data_dir, "weather_messages").select(
        *MESSAGE_ID_COLS, "key", "timestamp"
    )
    forecasts_df = with_data_struct(
        load(spark, data_dir, "forecast_messages"), "model: string"
    )
    candidates_df = forecasts_df.select(
        "key", "timestamp", "offset", "partition", "topic", "data.model"
    )
    joined_df = as_of_join(
        readings_df,
        candidates_df,
        ["key"],
        "timestamp",
        "forecast",
        rank_only=TOPIC_PARTITION_COLS,
        distinct=True,
    )
    return joined_df.selectExpr(
        *MESSAGE_ID_COLS,
        "timestamp",
        "forecast.offset AS forecast_offset",
        "forecast.timestamp AS forecast_timestamp",
        "forecast.model",
    )
