"""End-to-end tests for a deployment driven by CSV control sheets and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.support import at, sheet
from weirhouse.cli import main
from weirhouse.plans.control import BRONZE_COLUMNS, write_sheet

EXAMPLES = Path(__file__).resolve().parent.parent / "examples"


def bronze_row(region, **overrides):
    region_config = {
        "kafka_topic": f"{region}_{{env}}",
        "bronze_checkpoint": f"checkpoints/{region}",
        "pipeline_id": region,
    }
    defaults = {
        "group_id": "1",
        "bronze_database": "bronze",
        "bronze_table": "sky",
        "trigger_interval": "AvailableNow",
    }
    return {"region": region, **region_config, **defaults, **overrides}


def silver_row(table, source_table, spec_path, **overrides):
    return {
        **dict(zip(("bronze_database", "bronze_table"), source_table.split("."))),
        **{
            "pipeline_id": table,
            "silver_table": table,
            "silver_checkpoint": f"checkpoints/{table}",
        },
        **{
            "group_id": "1",
            "silver_database": "silver",
            "trigger_interval": "availablenow",
        },
        "silver_transformation_json_path": spec_path,
        **overrides,
    }


@pytest.fixture
def command(lakehouse):
    common_args = ["--root", lakehouse.root, "--prefix", lakehouse.prefix]
    return lambda *args: main([*common_args, *args], lakehouse.spark)


def test_invalid_control_sheet_returns_nonzero_exit_code(spark, lakehouse, command):
    write_sheet(
        sheet(spark, BRONZE_COLUMNS, bronze_row("north"), bronze_row("north")),
        lakehouse.path("sheet"),
    )
    assert command("refresh", "bronze", "--file_location", lakehouse.path("sheet")) == 1
    assert not lakehouse.exists("bronze.metadata_table")
