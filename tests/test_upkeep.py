"""Tests for weather jobs that take a table or stream as input."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_same_rows, at, make_message, messages
from weirhouse.functions.clock import utc_day
from weirhouse.sources.envelope import with_kafka_date
from weirhouse.sources.replay import ARRIVAL_COL
from weirhouse.streaming.bronze import create_bronze_table
from weirhouse.weather.refine import deduplicate_messages
from weirhouse.weather.repairs import replay_commits

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def archive(spark):
    late_message = make_message(3, None, arrived_at=at(days=2))
    return messages(
        spark,
        make_message(1),
        make_message(1),
        make_message(2, b"four", timestamp=at(days=1)),
        late_message,
    )


@pytest.fixture
def bronze(lakehouse, archive):
    table = create_bronze_table(lakehouse, "bronze.sky")
    table.append_commits(with_kafka_date(archive), ARRIVAL_COL)
    return table


@pytest.mark.parametrize(
    ("start", "offsets"),
    [("2025-03-04", [2, 3]), ("2025-03-04 00:00:01", [3]), ("soon", [1, 1, 2, 3])],
)
def test_replay_reads_whole_commits_or_all_rows_if_start_time_is_invalid(
    lakehouse, bronze, start, offsets
):
    assert_same_rows(
        replay_commits(lakehouse, "bronze.sky", start).select("offset"),
        [(offset,) for offset in offsets],
    )


def test_deduplicates_messages_without_dropping_late_data(archive):
    assert_same_rows(
        deduplicate_messages(archive, utc_day(ARRIVAL_COL)).select("offset"),
        [(1,), (2,), (3,)],
    )
