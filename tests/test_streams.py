"""Tests for bronze and silver streams and stateful sinks across micro-batches, restarts and failures."""

from __future__ import annotations

import os
import random
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, at, make_message, messages, collect_rows
from weirhouse.frames import cached, create_small_df
from weirhouse.functions.clock import utc_day
from weirhouse.plans.settings import AVAILABLE_NOW_TRIGGER
from weirhouse.plans.spec import Spec
from weirhouse.plans.user_sql import parse_merge
from weirhouse.session import overridden
from weirhouse.sources.replay import ARRIVAL_COL, Replay
from weirhouse.storage import Storage
from weirhouse.streaming.aftermath import PostTriggerAggregator
from weirhouse.streaming.alerts import AlertRule, ThresholdAlertSink
from weirhouse.streaming.history import Scd2Sink
from weirhouse.streaming.quarantine import make_quarantine_sink, validate_messages
from weirhouse.streaming.query import (
    await_queries_or_raise,
    start,
    parse_trigger,
    await_queries,
)
from weirhouse.streaming.sessions import SessionTracker
from weirhouse.streaming.silver import SilverStream
from weirhouse.streaming.sinks import make_append_sink, fan_out
from weirhouse.weather.drills import FailOnceSink

HOUR = timedelta(hours=1)


def feed(lakehouse, sink, *batches, prepare=lambda df: df):
    """Process each DataFrame as one micro-batch and return the failures.

    The query restarts for each batch and is retried once after a failure.
    """
    input_path, failures = lakehouse.path("inbox"), []
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_path)
        stream_df = prepare(
            lakehouse.spark.readStream.schema(batch_df.schema).parquet(input_path)
        )
        if batch_failures := await_queries(
            start(lakehouse, stream_df, sink, "feed", "checkpoint")
        ):
            failures += batch_failures
            await_queries_or_raise(
                start(lakehouse, stream_df, sink, "feed", "checkpoint")
            )
    return failures


def fail_once(monkeypatch, target, method_name):
    def restore_and_raise(*_):
        monkeypatch.undo()
        raise OSError("made-up outage")

    monkeypatch.setattr(target, method_name, restore_and_raise)


def test_trigger_settings():
    assert parse_trigger(" AvailableNow") == {"availableNow": True}
    assert parse_trigger(" 5 minutes ") == {"processingTime": "5 minutes"}
    assert (
        parse_trigger(None) == parse_trigger(" ") == {"processingTime": "120 seconds"}
    )


@pytest.mark.parametrize(("expire_keys", "again"), [(False, []), (True, [(b"a", 13)])])
def test_deduplication_drops_late_rows_and_optionally_expires_keys(
    spark, lakehouse, expire_keys, again
):
    batches = [
        [(b"a", 1), (b"b", 1)],
        [(b"a", 2), (b"c", 10)],
        [(b"late", 7), (b"d", 8)],
        [(b"a", 13)],
    ]
    rows = [
        make_message(
            day, key=key, timestamp=at(days=day), arrived_at=at(days=batch_index)
        )
        for batch_index, batch in enumerate(batches)
        for key, day in batch
    ]
    spec = Spec(stream_dedup=["key"], select=["key", "offset"])
    stream = SilverStream(
        spec,
        "silver.once",
        "checkpoints/silver",
        expire_keys=expire_keys,
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    for source_df in Replay(messages(spark, *rows), utc_day(ARRIVAL_COL)):
        await_queries_or_raise(stream.start_from(lakehouse, source_df))
    assert_same_rows(
        lakehouse.open(stream.table).read(),
        [(b"a", 1), (b"b", 1), (b"c", 10), (b"d", 8), *again],
    )


def test_deduplication_state_recovers_from_failure_after_write(spark, lakehouse):
    spec = Spec(stream_dedup=["offset"], select=["offset"])
    table = lakehouse.create("silver.once", StructType.fromDDL("offset long"))
    batches = messages(spark, make_message(1), make_message(2)), messages(
        spark, make_message(2), make_message(3)
    )
    assert (
        len(
            feed(
                lakehouse,
                FailOnceSink(make_append_sink(table), 0),
                *batches,
                prepare=spec.apply,
            )
        )
        == 1
    )
    assert_same_rows(table.read(), [(1,), (2,), (3,)])


def test_custom_merge_supports_source_query_over_batch_and_target(spark, lakehouse):
    statement = """
        MERGE INTO @silver_table t USING (
            SELECT key AS closes, * FROM @temp_table  -- ends the current row (if any)
            UNION ALL SELECT NULL, * FROM @temp_table SEMI JOIN @silver_table USING (key)
        ) s ON t.key = s.closes AND t.is_current
        WHEN MATCHED THEN UPDATE SET is_current = false
        WHEN NOT MATCHED THEN INSERT *
    """
    spec = Spec(
        select=["key", "offset", "true AS is_current"],
        merge_cols=["key"],
        sequence_dict={"offset": False},
    )
    stream = SilverStream(
        spec,
        "silver.kept",
        "checkpoints/silver",
        merge_rule=parse_merge(spark, statement, ["key"]),
    )
    weekly_replay = Replay(
        messages(
            spark, *(make_message(week, timestamp=at(weeks=week)) for week in range(3))
        )
    )
    assert_same_rows(
        stream.drain(lakehouse, weekly_replay).read(),
        [(b"k", 0, False), (b"k", 1, False), (b"k", 2, True)],
    )


def test_routes_each_message_to_silver_or_quarantine_despite_failure_between_writes(
    spark, lakehouse, monkeypatch
):
    # Synthetic corrupt payloads.
    expected_errors = {
        None: "null_value",
        b"": "empty_value",
        b" ": "not_json",
        b'{"data": {"place": "\xff"}}': "not_json",
    }
    expected_errors |= dict.fromkeys(
        [b"null", b"7", b'[{"data": {}}]', b'{"data": []}', b'{"Data": {}}'],
        "wrong_shape",
    )
    expected_errors |= dict.fromkeys(
        [b'{"data": "{}"}', b'{"data": null}', b'{"data": ""}'], "wrong_shape"
    )
    expected_errors |= dict.fromkeys(
        [b'{"data": {}}', b'{"data": {"place": " "}}', b'{"data": {"place": null}}'],
        "no_place",
    )
    valid_messages = [make_message(0, {"place": place}) for place in ("x", "\t", 0, {})]
    messages_df = messages(
        spark, *(make_message(0, value) for value in expected_errors), *valid_messages
    ).select("value")

    silver = lakehouse.create("silver.good", StructType.fromDDL("place string"))
    quarantine = lakehouse.create(
        "silver.bad", StructType.fromDDL("value binary, verdict string")
    )
    sink = make_quarantine_sink(
        silver, lambda valid_df: valid_df.select("payload.data.place"), quarantine
    )
    fail_once(monkeypatch, quarantine, "append")
    schema = StructType.fromDDL("data struct<place: string>")
    assert feed(
        lakehouse,
        sink,
        messages_df,
        prepare=lambda stream_df: validate_messages(stream_df, schema, "place"),
    )
    assert_same_rows(silver.read(), [("x",), ("\t",), ("0",), ("{}",)])
    assert_same_rows(quarantine.read(), list(expected_errors.items()))


def test_fan_out_computes_batch_once_and_splits_large_partitions(spark):
    row_counter = spark.sparkContext.accumulator(0)
    partition_counts = []

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def record_partition_counts(batch_df, _batch_id):
        partition_counts.append(
            [
                count
                for _, count in collect_rows(
                    batch_df.groupBy(F.spark_partition_id()).count()
                )
            ]
        )

    df = spark.range(40_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS value"
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "256k",
            "parquet.block.row.count.limit": "5000",
        },
    ):
        fan_out(record_partition_counts, record_partition_counts)(
            df.mapInArrow(count_rows, df.schema), 0
        )
    assert row_counter.value == 40_000 and list(map(sum, partition_counts)) == [
        40_000,
        40_000,
    ]
    assert max(map(max, partition_counts)) <= 10_000


def test_fan_out_deletes_temp_files_on_success_and_failure(spark):
    files = []

    def record_input_files(batch_df, batch_id):
        files.extend(batch_df.inputFiles())
        if batch_id:
            raise OSError("made-up outage")

    fan_out(record_input_files)(spark.range(3), 0)
    with pytest.raises(OSError):
        fan_out(record_input_files)(spark.range(3), 1)
    assert files and not any(Storage(spark, path).exists(path) for path in files)


def test_sessions_span_batches_and_are_evicted_from_state_when_closed(spark, lakehouse):
    batches = [
        create_small_df(
            spark,
            [(key, at(minutes=minute)) for key, minute in batch],
            "key string, time timestamp",
        )
        for batch in ([("a", 0), ("b", 60)], [], [("a", 60), ("a", 60), ("b", 121)])
    ]
    tracker = SessionTracker(
        lakehouse, "silver.sessions", batches[0].schema, ["key"], "time", HOUR
    )
    assert feed(lakehouse, FailOnceSink(tracker, 2), *batches)
    assert_same_rows(
        tracker.output.read(),
        [("a", at(), at(hours=1), 3), ("b", at(hours=1), at(hours=1), 1)],
    )
    assert_same_rows(tracker.state.read(), [("b", at(minutes=121), at(minutes=121), 1)])


def test_alerts_alternate_between_raised_and_cleared_across_batches(spark, lakehouse):
    wind_readings = [
        [(0, 10), (1, 25), (1, 25), (2, 40)],
        [(3, 16), (4, 30), (5, None)],
        [(6, 15), (7, 24), (8, 0), (9, 26)],
    ]
    batches = [
        create_small_df(
            spark,
            [("x", at(hours=n // 3), n, wind) for n, wind in batch],
            "k string, t timestamp, n int, w int",
        )
        for batch in wind_readings
    ]
    alert_sink = ThresholdAlertSink(
        lakehouse,
        "silver.alerts",
        batches[0].schema,
        AlertRule("k", "w", 25, 15, "t", ["n"]),
    )
    feed(lakehouse, alert_sink, *batches)
    assert_same_rows(
        alert_sink.output.read().select("n", "event"),
        [(1, "raised"), (6, "cleared"), (9, "raised")],
    )


def test_post_trigger_aggregator_matches_across_batches_and_evicts_expired_rows(
    spark, lakehouse
):
    events = [
        [
            ("a", 0, None),
            ("a", 0, 1),
            ("a", -1, 90),
            (None, 0, None),
            (None, 1, 91),
            ("b", 10, 5),
        ],
        [("a", 0, 1), ("a", 59.999, 2), ("a", 60, 92), ("b", 5, None)],
        [("a", 500, None)],
    ]
    schema = "key string, time timestamp, wind int, is_trigger boolean"
    batches = [
        create_small_df(
            spark,
            [
                (key, at(minutes=minute), wind, wind is None)
                for key, minute, wind in batch
            ],
            schema,
        )
        for batch in events
    ]
    aggregator = PostTriggerAggregator(
        lakehouse,
        "silver.after",
        batches[0].schema,
        key="key",
        time="time",
        measure="wind",
        span=HOUR,
    )
    feed(lakehouse, aggregator, *batches)
    expected = [
        ("a", at(), 2, 2),
        (None, at(), 0, None),
        ("b", at(minutes=5), 1, 5),
        ("a", at(minutes=500), 0, None),
    ]
    assert_same_rows(aggregator.results(), expected)
    assert aggregator.state.read().count() == 1


def test_post_trigger_aggregator_computes_join_once_per_batch(spark, lakehouse):
    schema = "key string, time timestamp, wind int, is_trigger boolean"
    events_df = create_small_df(
        spark, [("a", at(), None, True), ("a", at(hours=9), 1, False)], schema
    )
    aggregator = PostTriggerAggregator(
        lakehouse,
        "silver.after",
        events_df.schema,
        key="key",
        time="time",
        measure="wind",
        span=HOUR,
    )
    with cached(aggregator.advance(events_df)) as updated_state_df:
        finalized_df, _ = aggregator.split(updated_state_df, 0)
        plan = finalized_df._jdf.queryExecution().optimizedPlan()
        assert plan.collectLeaves().size() <= 3 and "Join" not in plan.toString()


def test_post_trigger_aggregator_matches_brute_force_with_duplicates_nulls_and_skew(
    spark, lakehouse
):
    rng = random.Random(3)
    keys = ["hot"] * 5 + ["a", "b", "", None]
    events = [
        (
            n,
            rng.choice(keys),
            at(minutes=5 * rng.randrange(200)),
            rng.choice([None, *range(9)]),
            rng.random() < 0.1,
        )
        for n in range(600)
    ]
    null_time_rows = [(-1, "hot", None, None, True), (-2, "hot", None, 99, False)]
    earlier_rows, later_rows = (
        [row for row in events if (row[2] < at(hours=8)) == is_early]
        for is_early in (True, False)
    )
    schema = "number int, key string, time timestamp, wind int, is_trigger boolean"
    batches = [
        create_small_df(spark, rows, schema)
        for rows in (
            2 * earlier_rows + null_time_rows,
            [],
            later_rows + later_rows[::3],
        )
    ]
    aggregator = PostTriggerAggregator(
        lakehouse,
        "silver.after",
        batches[0].schema,
        key="key",
        time="time",
        measure="wind",
        span=HOUR,
    )
    feed(lakehouse, aggregator, *batches)

    def compute_expected_aggregates(key, trigger_time):
        readings = [row for row in events if not row[4] and key is not None]
        wind_speeds = [
            wind
            for _, k, t, wind, _ in readings
            if k == key and trigger_time <= t < trigger_time + HOUR
        ]
        return len(wind_speeds), max(
            (wind for wind in wind_speeds if wind is not None), default=None
        )

    expected = [
        (n, key, time, *compute_expected_aggregates(key, time))
        for n, key, time, _, is_trigger in events
        if is_trigger
    ]
    assert_same_rows(aggregator.results(), expected)


def test_scd2_late_updates_split_and_merge_validity_periods(spark, lakehouse):
    versions = [
        [(1, 0, "up", 1), (1, 20, "up", 2), (2, 0, "up", 3), (2, 9, None, 4)],
        [(1, 9, "off", 5), (2, 9, "up", 6)],
    ]
    schema = "id int, time timestamp, status string, rank int"
    batches = [
        create_small_df(
            spark, [(key, at(days=day), *rest) for key, day, *rest in batch], schema
        )
        for batch in versions
    ]
    scd2_sink = Scd2Sink(
        lakehouse,
        "silver.history",
        batches[0].schema,
        key="id",
        time="time",
        value="status",
        rank="rank",
    )
    feed(lakehouse, scd2_sink, *batches)
    expected = [
        (1, "up", at(), at(days=9), False),
        (1, "off", at(days=9), at(days=20), False),
        (1, "up", at(days=20), None, True),
        (2, "up", at(), None, True),
    ]
    assert_same_rows(scd2_sink.periods.read(), expected)
