"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import create_local_session
from weirhouse.tables.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def lakehouse(spark: SparkSession) -> Iterator[Lakehouse]:
    yield Lakehouse.scratch(spark)
    for query in spark.streams.active:
        query.stop()
    spark.sparkContext.setLogLevel("OFF")
