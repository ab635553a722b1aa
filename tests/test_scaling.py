"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_message, messages, sample_dir
from weirhouse.frames import measured
from weirhouse.operators.merge import MergeRule, get_inserted_rows, get_retained_rows
from weirhouse.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)
from weirhouse.session import overridden
from weirhouse.sources.envelope import KAFKA_DATE_COL, MESSAGE_ID_COLS, to_bronze
from weirhouse.weather import (
    dataset,
    forecasts,
    health,
    merges,
    refine,
    reports,
    series,
)

BATCH_JOBS = [
    forecasts.forecast_accuracy,
    forecasts.reading_latest_forecast,
    health.consumer_lag,
    health.load_latency_daily,
    health.offset_gaps,
    health.payload_field_drift,
    health.watermark_sizing,
    merges.merge_dry_run,
    refine.explode_sibling_arrays,
    reports.normalize_location_names,
    reports.temperature_summary_totals,
    series.condition_spells,
    series.hourly_series_fill,
    series.rolling_temperature,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables():
    return sample_dir("sf0.001")


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_plan_avoids_python_udfs_cross_joins_single_partitions_and_forced_broadcasts(
    spark, plan_of, tables, job
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition|Broadcast",
            plan_of(job(spark, tables)),
        )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, plan_of, tables):
    plan = plan_of(reports.location_reading_report(spark, tables))
    assert "EqualTo(location,Varnowick)" in plan and "load_time" not in plan


@pytest.mark.parametrize("job", [reports.recent_readings, refine.envelope_filter])
def test_time_range_filters_are_pushed_down(spark, plan_of, tables, job):
    assert re.search(
        r"PushedFilters: .*GreaterThan\w*\(\w*timestamp,", plan_of(job(spark, tables))
    )


def test_offset_reports_do_not_read_payloads(spark, plan_of, tables):
    assert "value:binary" not in plan_of(health.offset_gaps(spark, tables))


def test_payload_is_parsed_once_for_multiple_filters(spark, plan_of, tables):
    messages_df = dataset.load(spark, tables, "forecast_messages")
    transformed_df = dataset.spec(spark, "newest_forecasts").apply(
        messages_df, dataset.payload_schema(spark, "forecast")
    )
    assert plan_of(transformed_df).count("from_json") == 1


@pytest.mark.parametrize(
    "job", [merges.dedup_by_sequence, reports.daily_hottest_locations]
)
def test_window_group_limit_is_applied_before_shuffle(spark, plan_of, tables, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, tables)))


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(100_000).withColumn("key", F.lit("hot"))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_aggregates(
            skewed_df,
            ["key"],
            F.col("id"),
            500,
            {"total": RunningAggregate.sum(F.col("id"))},
        )
        partition_counts = (
            totals_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("total"))
            .collect()
        )
    assert max(count for _, count in partition_counts) < 25_000


def test_forecast_join_shuffles_readings_once(spark, plan_of, tables):
    plan = plan_of(forecasts.reading_latest_forecast(spark, tables))
    offset_attr = re.search(r"AdaptiveSparkPlan\nOutput .*? (offset#\d+)L", plan)[1]
    assert len(re.findall(rf"Exchange\nInput .*{offset_attr}L", plan)) == 1


def test_as_of_join_deduplicates_before_sorting(spark, plan_of):
    left_df = spark.range(5000).selectExpr(
        "'hot' AS key", "timestamp_seconds(id div 4999) AS time", "id div 4999 AS copy"
    )
    joined_df = as_of_join(
        left_df, left_df.select("key", "time"), ["key"], "time", "latest", distinct=True
    )
    assert (
        re.search(r"HashAggregate\n.*\nKeys .*copy#", plan_of(joined_df))
        and joined_df.count() == 2
    )


def test_sink_filter_prunes_merge_target_partitions(spark, lakehouse, plan_of):
    bronze_df = to_bronze(
        messages(spark, make_message(1), make_message(2, timestamp=at(days=9)))
    )
    target_df = lakehouse.replace("db.target", bronze_df, [KAFKA_DATE_COL]).read()
    plan = plan_of(
        get_inserted_rows(
            target_df,
            bronze_df,
            MergeRule.insert_only(
                MESSAGE_ID_COLS, [f"{KAFKA_DATE_COL} >= '2025-03-10'"]
            ),
        )
    )
    assert re.search(rf"PartitionFilters: .*{KAFKA_DATE_COL}#\d+ >= 2025-03-10", plan)


def test_small_batch_merge_does_not_shuffle_large_target(spark, plan_of):
    with measured(spark.range(10).distinct()) as source_df:
        plan = plan_of(
            get_retained_rows(spark.range(10**12), source_df, MergeRule.upsert(["id"]))
        )
    assert "BroadcastHashJoin LeftOuter" in plan and "SortMergeJoin" not in plan
