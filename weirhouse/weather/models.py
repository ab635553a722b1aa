"""Machine learning models trained on the silver history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.monitoring.loads import LINEAGE_COLUMNS
from weirhouse.operators.clustering import k_means
from weirhouse.operators.lookup import write_snapshot
from weirhouse.weather.dataset import load, located_readings
from weirhouse.weather.fields import UNITS, with_measures
from weirhouse.weather.series import compute_hourly_temperatures

TRAINED_UNTIL = datetime(2025, 2, 24, tzinfo=UTC)

# Clipping limits for an hourly mean's deviation from the previous hour (step) and the trailing 24-hour mean (anomaly).
# Any excess likely comes from a faulty reading and gets its own coefficient so that outliers do not distort the fit.
ORDINARY_DEGREES = {"step": 6, "anomaly": 15}

# Knots for each measure's piecewise linear effect on the log-odds of rain or snow.
WET_WEATHER_KNOTS = {
    "temperature": (-20, 35, 65, 120),
    "precipitation": (0, 100),
    "humidity": (0, 100),
    "wind": (0, 25, 80),
}


def location_climate_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, min_readings: int = 10
) -> DataFrame:
    """Cluster locations into climate types using k-means on mean temperature, humidity and wind."""
    mean_cols = {name: f"mean_{name}" for name in ("temperature", "humidity", "wind")}
    features_df = (
        with_measures(located_readings(spark, data_dir), *mean_cols)
        .groupBy("location")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(name).alias(mean_col) for name, mean_col in mean_cols.items()),
        )
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )
    return k_means(
        features_df,
        list(mean_cols.values()),
        num_clusters,
        start_order=["mean_temperature", "location"],
    )


def temperature_forecast_model(
    spark: SparkSession,
    data_dir: str,
    lead_hours: int = 3,
    trained_until: datetime = TRAINED_UNTIL,
) -> DataFrame:
    """Forecast each location's hourly temperature ``lead_hours`` ahead, for hours from ``trained_until`` onward.

    A linear regression predicts the change since the forecast origin. Its features are the hour of day and, to
    capture mean reversion, the origin hour's deviations from the previous hour and the trailing 24-hour mean.
    """
    hourly_window = Window.partitionBy("location").orderBy(
        F.expr("unix_seconds(hour_start) div 3600")
    )

    def lagged_mean(max_lag: int, min_lag: int) -> Column:
        """Return the mean temperature from ``max_lag`` to ``min_lag`` hours before the forecast origin, inclusive."""
        return F.avg("temperature").over(
            hourly_window.rangeBetween(-lead_hours - max_lag, -lead_hours - min_lag)
        )

    hourly_df = compute_hourly_temperatures(located_readings(spark, data_dir)).select(
        "location",
        F.col("hour_start").alias("target_hour"),
        lagged_mean(0, 0).alias("earlier_mean"),
        F.col("temperature").alias("actual"),
        F.coalesce(lagged_mean(0, 0) - lagged_mean(1, 1), F.lit(0.0)).alias("step"),
        (lagged_mean(0, 0) - lagged_mean(23, 0)).alias("anomaly"),
    )
    is_training = F.col("target_hour") < trained_until
    snapshot = write_snapshot(
        hourly_df.where("earlier_mean IS NOT NULL"),
        "examples",
        training=F.count_if(is_training),
    )
    feature_exprs = [f"double(hour(target_hour) = {hour})" for hour in range(24)]
    for name, limit in ORDINARY_DEGREES.items():
        clipped_expr = f"least(greatest({name}, -{limit}), {limit})"
        feature_exprs += [f"{clipped_expr} / 10", f"({name} - {clipped_expr}) / 10"]

    predicted_change = F.lit(0.0)
    if training_count := snapshot.metrics["training"]:
        training_df = snapshot.rows.where(is_training).select(
            _build_feature_vector(feature_exprs),
            F.expr("actual - earlier_mean AS label"),
        )
        # The regularization is weak enough to matter only for features with very few training examples.
        estimator = LinearRegression(
            solver="normal", regParam=2.5 / training_count, standardization=False
        )
        predicted_change = _compute_linear_score(
            estimator.fit(training_df), feature_exprs
        )
    predicted = (F.col("earlier_mean") + predicted_change).alias("predicted")
    return snapshot.rows.where(~is_training).select(
        "location", "target_hour", "earlier_mean", "actual", predicted
    )


def wet_weather_classifier(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Predict the probability of rain or snow for each reading from ``trained_until`` onward, using its four measures.

    A logistic regression is fitted to the distinct combinations of measures and label, weighted by their counts,
    so the cost per iteration does not grow with the size of the history table.
    """
    readings_df = with_measures(load(spark, data_dir, "weather_history"), *UNITS)
    labelled_df = readings_df.withColumn("is_wet", F.col("info").rlike("(?i)rain|snow"))
    feature_exprs = [
        f"double(least(greatest({name}, {low}), {high}) - {low}) / {high - low}"
        for name, knots in WET_WEATHER_KNOTS.items()
        for low, high in pairwise(knots)
    ]
    is_training = F.col("kafka_timestamp") < trained_until
    examples_df = labelled_df.where(is_training & F.col("is_wet").isNotNull())
    snapshot = write_snapshot(
        examples_df.groupBy(*UNITS, "is_wet").count(),
        "examples",
        labels=F.collect_set("is_wet"),
    )

    labels = snapshot.metrics["labels"]
    if len(labels) == 2:
        training_df = snapshot.rows.select(
            _build_feature_vector(feature_exprs),
            F.expr("double(is_wet) AS label"),
            "count",
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            training_df
        )
        probability = 1 / (1 + F.exp(-_compute_linear_score(model, feature_exprs)))
    else:
        probability = F.lit(float(labels[0]) if labels else 0.5)
    return labelled_df.where(~is_training).select(
        *LINEAGE_COLUMNS, "is_wet", probability.alias("wet_probability")
    )


def _build_feature_vector(feature_exprs: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )


def _compute_linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_exprs: Sequence[str]
) -> Column:
    """Express a fitted model's linear predictor in SQL, so scoring uses Spark codegen without building vectors."""
    terms = (
        f"double('{weight}') * ({feature_expr})"
        for weight, feature_expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(" + ".join(terms)) + model.intercept
