"""Tests for the calls made to the Kafka and Delta connectors. Neither connector is run here."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest
from pyspark.sql.types import StructType

from tests.support import at
from weirhouse.operators.merge import MergeRule
from weirhouse.session import get_scratch_dir
from weirhouse.tables.base import Batch
from weirhouse.tables.delta import DeltaTable

# Fake credentials for these tests.
SECRETS = {"name": "reader", "pass": 'not"real', "north": "broker.example:9093"}


def test_delta_streaming_read_ignores_deletes():
    session = MagicMock()
    DeltaTable(session, "db.t", StructType(), []).tail("checkpoint", at(hours=12), "1g")
    session.readStream.options.assert_called_once_with(
        ignoreDeletes="true",
        maxBytesPerTrigger="1g",
        startingTimestamp="2025-03-03T12:00:00+00:00",
    )


def test_delta_writes_use_expected_txn_options_and_merge_sql():
    table = DeltaTable(MagicMock(), "db.t", StructType(), [])
    df = MagicMock()
    table.append(df, Batch("stream", 3))
    df.to().write.format("delta").options.assert_called_once_with(
        txnAppId="stream", txnVersion="3"
    )
    table.merge(df, MergeRule.insert_only(["id"], ["tag != '{}'"]), Batch("stream", 4))
    df.sparkSession.sql.assert_called_once_with(
        "MERGE INTO db.t `t` USING {changes} `s` ON s.`id` = t.`id` AND (t.tag != '{{}}') "
        "WHEN NOT MATCHED AND (true) THEN INSERT *",
        changes=df,
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)
