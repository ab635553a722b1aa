"""Check that the README examples run as written."""

from __future__ import annotations

import re
from pathlib import Path

from tests.support import sample_dir
from weirhouse.plans.spec import Spec
from weirhouse.streaming.silver import SilverStream
from weirhouse.weather import dataset

README = (Path(__file__).resolve().parent.parent / "README.md").read_text(
    encoding="utf-8"
)


def example(language):
    return re.search(rf"```{language}\n(.*?)```", README, re.DOTALL)[1]


def test_example_spec_writes_one_row_per_merge_key(spark, lakehouse):
    spec = Spec.parse(example("json"))
    schema = dataset.payload_schema(spark, "forecast")
    forecasts_df = dataset.stream(spark, sample_dir("sf0.001"), "forecast_messages")
    table = SilverStream(
        spec, "silver.highs", "checkpoint", payload_schema=schema
    ).drain(lakehouse, [forecasts_df])
    assert (
        0
        < table.read().count()
        == table.read().select(*spec.merge_cols).distinct().count()
    )
