"""Compare block-wise operators with brute-force results on skewed random data where one key has half the rows."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at
from weirhouse.frames import create_small_df
from weirhouse.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)
from weirhouse.operators.quantiles import exact_percentiles
from weirhouse.operators.runs import (
    collapse_runs,
    merge_sessions,
    build_partial_sessions,
)

KEYS = ["hot"] * 5 + ["a", "b", "c", "", None]


def random_points(seed, count, values, span=300):
    """Generate sorted (key, position, value) rows with distinct positions per key."""
    rng = random.Random(seed)
    points = {
        (rng.choice(KEYS), rng.randrange(-span, span)): rng.choice(values)
        for _ in range(count)
    }
    return sorted(
        ((*key_position, value) for key_position, value in points.items()),
        key=lambda row: (repr(row[0]), row[1]),
    )


@pytest.mark.parametrize("block_width", [1, 5, 20])
def test_running_and_rolling_aggregates(spark, block_width):
    points = random_points(block_width, 600, [None, *range(-9, 10)])
    value_col = F.col("value")
    aggregates = {
        "total": RunningAggregate.sum(value_col),
        "least_before": RunningAggregate.min(value_col).before_row(),
        "recent_total": RunningAggregate.sum(value_col).within(40),
        "recent_peak": RunningAggregate.max(value_col).within(
            60, includes_far_end=False
        ),
    }
    df = create_small_df(spark, points, "key string, position int, value int")

    def aggregate_range(agg_func, key, start, end):
        values = [
            v for k, p, v in points if k == key and start <= p <= end and v is not None
        ]
        return agg_func(values) if values else None

    def compute_expected_aggregates(key, position):
        return (
            aggregate_range(sum, key, -math.inf, position),
            aggregate_range(min, key, -math.inf, position - 1),
            aggregate_range(sum, key, position - 40, position),
            aggregate_range(max, key, position - 59, position),
        )

    expected = [(*point, *compute_expected_aggregates(*point[:2])) for point in points]
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], F.col("position"), block_width, aggregates
        ),
        expected,
    )


def test_window_size_must_be_multiple_of_block_width(spark):
    with pytest.raises(ValueError, match="whole number of blocks"):
        with_running_aggregates(
            spark.range(1),
            [],
            F.col("id"),
            10,
            {"total": RunningAggregate.sum(F.col("id")).within(25)},
        )


def test_as_of_join(spark):
    rng = random.Random(1)
    left_rows = [
        (rng.choice(KEYS), at(minutes=rng.randrange(600)), number)
        for number in range(300)
    ] + [("hot", None, -1)]
    right_rows = [
        (rng.choice(KEYS), at(minutes=rng.randrange(5, 40) * 10), rank)
        for rank in range(60)
    ]
    joined_df = as_of_join(
        create_small_df(spark, left_rows, "key string, time timestamp, number int"),
        create_small_df(
            spark,
            [*right_rows, ("hot", None, 99)],
            "key string, time timestamp, rank int",
        ),
        ["key"],
        "time",
        "latest",
    )

    def get_latest_rank(key, time):
        candidates = [
            (t, rank)
            for k, t, rank in right_rows
            if key is not None and time and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    assert_same_rows(
        joined_df.select("number", "latest.rank"),
        [(n, get_latest_rank(key, time)) for key, time, n in left_rows],
    )


@pytest.mark.parametrize(("distinct", "flood"), [(False, 0), (True, 0), (True, 3000)])
def test_as_of_join_handles_duplicates_ties_and_nulls(spark, distinct, flood):
    rng = random.Random(4)
    times = [None, *(at(minutes=minute) for minute in range(-90, 300, 30))]
    left_rows = [
        (rng.choice(KEYS), rng.choice(times), rng.choice([None, 1, 2]))
        for _ in range(400)
    ]
    left_rows += [("hot", at(), number % 3) for number in range(flood)] + [
        (None, None, None)
    ] * flood
    right_rows = [
        (rng.choice(KEYS), rng.choice(times), rank, rng.choice([None, -rank]))
        for rank in range(40)
    ]
    left_df = create_small_df(
        spark, left_rows, "key string, time timestamp, number int"
    )
    right_df = create_small_df(
        spark, 2 * right_rows, "key string, time timestamp, rank int, value int"
    )

    def join(left, right):
        return as_of_join(
            left,
            right,
            ["key"],
            "time",
            "latest",
            rank_only=["rank"],
            distinct=distinct,
        )

    def get_latest_match(key, time):
        candidates = [
            rest
            for k, *rest in right_rows
            if key is not None and k == key and time and rest[0] and rest[0] <= time
        ]
        return max(candidates)[::2] if candidates else (None, None)

    expected = [
        (*row, *get_latest_match(*row[:2]))
        for row in (set(left_rows) if distinct else left_rows)
    ]
    assert_same_rows(
        join(left_df, right_df).select(*left_df.columns, "latest.*"), expected
    )
    assert_same_rows(
        join(left_df, right_df.limit(0)), [(*row[:3], None) for row in expected]
    )
    assert join(left_df.limit(0), right_df).isEmpty()


@pytest.mark.parametrize(
    ("block_minutes", "pause_minutes"), [(1, 4), (7, None), (60, 4)]
)
def test_collapse_runs(spark, block_minutes, pause_minutes):
    points = random_points(block_minutes, 700, ["sun"] * 6 + ["rain", None])
    expected = []
    for key, series in groupby(points, lambda point: point[0]):
        runs = []
        for _, minute, value in series:
            if (
                runs
                and runs[-1][0] == value
                and minute - runs[-1][-1] <= (pause_minutes or math.inf)
            ):
                runs[-1].append(minute)
            else:
                runs.append([value, minute])
        for (value, *minutes), next_run in zip(runs, [*runs[1:], None]):
            next_start = next_run and at(minutes=next_run[1])
            expected.append(
                (
                    key,
                    value,
                    at(minutes=minutes[0]),
                    at(minutes=minutes[-1]),
                    len(minutes),
                    next_start,
                )
            )

    timestamped_rows = [
        (key, at(minutes=minute), value) for key, minute, value in points
    ]
    df = create_small_df(
        spark, timestamped_rows, "key string, time timestamp, sky string"
    )
    max_gap = pause_minutes and timedelta(minutes=pause_minutes)
    assert_same_rows(
        collapse_runs(
            df, ["key"], "time", "sky", max_gap, timedelta(minutes=block_minutes)
        ),
        expected,
    )


def test_session_continues_when_gap_equals_timeout(spark):
    minutes = [0, 0, 59, 119, 179.001, 200]
    timeout = timedelta(hours=1)
    events_df = create_small_df(
        spark,
        [("k", at(minutes=minute)) for minute in minutes],
        "key string, time timestamp",
    )
    sessions_df = merge_sessions(
        build_partial_sessions(events_df, ["key"], "time", timeout), ["key"], timeout
    )
    assert_same_rows(
        sessions_df,
        [
            ("k", at(), at(minutes=119), 4),
            ("k", at(minutes=179.001), at(minutes=200), 2),
        ],
    )


def test_exact_percentiles(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.choice([7, rng.randrange(-500, 500)]))
        for _ in range(900)
    ] + [("alone", -3)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for k, value in rows if k == key)
        expected.append(
            (
                key,
                len(values),
                *(
                    values[math.ceil(len(values) * p / 100) - 1]
                    for p in percentiles.values()
                ),
            )
        )
    df = create_small_df(spark, [*rows, ("hot", None)], "key string, value long")
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, bin_width=16), expected
    )
