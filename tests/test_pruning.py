"""Check that pruning the payload schema to the fields a spec reads gives the same results as a full parse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_message, messages
from weirhouse.functions.payloads import parse_json
from weirhouse.plans.spec import Spec

HOURS = "hours:array<struct<hour:int,wind:int>>"
DAYS = f"days:array<struct<high:int,{HOURS}>>"
FULL_SCHEMA = f"place:string,run:int,{DAYS}"
EXPLODE_DAYS = {"payload.data.days": "day"}


@pytest.mark.parametrize(
    "spec, parsed",
    [
        (Spec(select=["PAYLOAD.Data.Place"]), "place:string"),
        (
            Spec(select=["payload.data.place"], where=["payload.data.run > 0"]),
            "place:string,run:int",
        ),
        (
            Spec(explode=EXPLODE_DAYS, select=["day.high"]),
            "days:array<struct<high:int>>",
        ),
        (
            Spec(
                explode=EXPLODE_DAYS,
                pos_explode={"day.hours": "at; slot"},
                select=["at", "slot.wind"],
            ),
            "days:array<struct<hours:array<struct<wind:int>>>>",
        ),
        (
            Spec(explode={**EXPLODE_DAYS, "day.hours": "slot"}, select=["slot.*"]),
            f"days:array<struct<{HOURS}>>",
        ),
        (Spec(explode=EXPLODE_DAYS, select=["day.high", "to_json(day) AS text"]), DAYS),
        (
            Spec(
                explode={"array_distinct(payload.data.days)": "day"},
                select=["day.high"],
            ),
            DAYS,
        ),
        (Spec(select=["payload.data.days[0]['high'] AS high"]), DAYS),
        (Spec(select=["payload.data.place", "hash(payload) AS digest"]), FULL_SCHEMA),
        (Spec(select=["payload.data.place", "hash(*) AS digest"]), FULL_SCHEMA),
        (Spec(where=["payload.data.run > 0"]), FULL_SCHEMA),
    ],
)
def test_prunes_unused_fields_without_changing_results(spark, spec, parsed):
    schema = StructType.fromDDL(f"data struct<{FULL_SCHEMA}>")
    assert spec.fields_read(schema).simpleString() == f"struct<data:struct<{parsed}>>"

    days = [{"high": 9, "hours": [{"hour": 1, "wind": wind}, None]} for wind in (2, 3)]
    # Synthetic payload with malformed JSON inside a field that some of the specs prune.
    malformed_payload = b'{"data":{"place":"C","days":[{"high":}]}}'
    payloads = [
        {"place": "A", "run": 4, "days": days},
        {"place": "B"},
        None,
        malformed_payload,
    ]
    messages_df = messages(
        spark,
        *(make_message(offset, payload) for offset, payload in enumerate(payloads)),
    )
    unpruned_df = spec.shape(
        messages_df.withColumn("payload", parse_json(F.col("value"), schema))
    )
    assert spec.apply(messages_df, schema).collect() == unpruned_df.collect()
