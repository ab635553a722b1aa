"""Tests for specs, control sheets and their settings."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    at,
    make_message,
    messages,
    collect_rows,
    sheet,
)
from weirhouse.frames import create_small_df
from weirhouse.plans.control import (
    BRONZE_COLUMNS,
    BRONZE_LAYER,
    SILVER_COLUMNS,
    DuplicateKeyError,
    read_sheet,
    refresh_control_table,
    write_sheet,
)
from weirhouse.plans.settings import (
    with_bronze_settings,
    parse_starting_time,
    with_silver_settings,
)
from weirhouse.plans.spec import Spec, SpecError, load_payload_schema
from weirhouse.plans.validation import find_validation_errors


def test_empty_entries_are_unset_and_unknown_keys_are_logged(caplog):
    assert (
        Spec.parse(
            '{"watermark_col": "", "merge_cols": [], "explode": null, "Select": ["x"]}'
        )
        == Spec()
    )
    assert "Select" in caplog.text


@pytest.mark.parametrize(
    "text",
    [
        # Synthetic invalid specs.
        '{"select": ["topic",',
        '["select"]',
        '{"select": "topic"}',
        '{"merge_cols": ["id"], "sequence_dict": {}}',
        '{"merge_cols": ["id"], "sequence_dict": {"at": "false"}}',
        '{"pos_explode": {"headers": "header"}}',
    ],
)
def test_rejects_invalid_spec(text):
    with pytest.raises(SpecError):
        Spec.parse(text)


@pytest.mark.parametrize(
    ("name", "content"),
    [("schema.avsc", StructType().json()), ("schema.json", '{"a": 1}')],
)
def test_rejects_invalid_schema_file(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    with pytest.raises(SpecError):
        load_payload_schema(spark, str(tmp_path / name))


def test_stage_order_is_independent_of_spec_key_order(spark):
    spec_config = {
        "where": ["doubled > 2"],
        "select": ["offset", "place", "cell * 2 AS doubled"],
        "pos_explode": {"line": "place; cell"},
        "explode": {"payload.data.grid": "line"},
        "stream_dedup": ["offset"],
        "stream_filter": ["key IS NOT NULL"],
    }
    payload = {"grid": [[1, 2, None, 3], None, [], [4]]}
    messages_df = messages(
        spark,
        make_message(1, {"grid": [[9]]}, key=None),
        make_message(1, payload),
        make_message(1, payload),
        make_message(2, None),
    )
    result_df = Spec.parse(json.dumps(spec_config)).apply(
        messages_df, StructType.fromDDL("data struct<grid: array<array<int>>>")
    )
    assert_same_rows(result_df, [(1, 1, 4), (1, 3, 6), (1, 0, 8)])


def test_sheet_csv_round_trip(spark, tmp_path):
    cells = [
        " padded ",
        "  ",
        "2,500",
        'say "hi"',
        "two\nlines",
        "back\\slash\\",
        "#1",
        "null",
        "Älby",
        None,
    ]
    sheet_df = create_small_df(
        spark, [(cell, cell) for cell in cells], "first string, second string"
    )
    write_sheet(sheet_df, str(tmp_path / "sheet"))
    assert_same_rows(read_sheet(spark, str(tmp_path / "sheet")), sheet_df.toArrow())


def test_read_sheet_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        'pipeline_id,region\r\n1,"a,b"\r\n2,'.encode("utf-8-sig")
    )
    sheet_df = read_sheet(spark, str(tmp_path / "sheet.csv")).select(
        "pipeline_id", "region"
    )
    assert_same_rows(sheet_df, [("1", "a,b"), ("2", None)])


def test_refresh_preserves_control_table_on_failure_and_overwrites_schema_on_success(
    lakehouse, tmp_path
):
    path = tmp_path / "sheet.csv"
    header = "pipeline_id,kafka_topic,region,bronze_table,bronze_checkpoint"
    path.write_text(f"{header}\n1,a_{{env}},,t1,c1\n2,a_prd,,t2,{{ENV}}\n")
    refresh_control_table(lakehouse, BRONZE_LAYER, str(path))
    with pytest.raises(
        DuplicateKeyError, match="2 rows share kafka_topic,region 'a_prd'"
    ):
        refresh_control_table(lakehouse, BRONZE_LAYER, str(path), "prd")
    control_df = lakehouse.open("bronze.metadata_table").read()
    assert_same_rows(
        control_df,
        [("1", "a_test", None, "t1", "c1"), ("2", "a_prd", None, "t2", "{ENV}")],
    )

    path.write_text(f"{header},owner\n3,b,north,t,c,{{env}}\n")
    refreshed_table = refresh_control_table(lakehouse, BRONZE_LAYER, str(path), "stg")
    assert_same_rows(refreshed_table.read(), [("3", "b", "north", "t", "c", "{env}")])
    with pytest.raises(ValueError, match="environment"):
        refresh_control_table(lakehouse, BRONZE_LAYER, str(path), "dev")


def test_bronze_numeric_settings_and_defaults(spark):
    cases = {
        None: (None, None, 10),
        " ": (None, None, 10),
        " +7 ": (7, 7, 7),
        "0": (0, 0, None),
        "-5": (-5, -5, None),
    }
    cases |= dict.fromkeys(["1.5", "20k", "1" * 19], (1000, None, 10))
    columns = ("maxOffsetsPerTrigger", "minPartitions", "optimize_batch_frequency")
    settings_df = with_bronze_settings(
        sheet(spark, BRONZE_COLUMNS, *(dict.fromkeys(columns, cell) for cell in cases))
    )
    assert collect_rows(
        settings_df.select("max_offsets", "min_partitions", "compact_every")
    ) == list(cases.values())


def test_missing_optional_columns_use_defaults(spark):
    settings = with_bronze_settings(
        sheet(spark, BRONZE_COLUMNS, {}).drop("minPartitions", "maxOffsetsPerTrigger")
    ).first()
    assert (
        settings["trigger_interval"],
        settings["max_offsets"],
        settings["compacts"],
    ) == ("120 seconds", None, True)


def test_sheet_and_scalar_starting_time_parsers_are_consistent(spark, caplog):
    cases = {
        " 2024-02-29 ": datetime(2024, 2, 29, tzinfo=UTC),
        "2025-03-10 06:30:00": at(days=7, hours=6.5),
    }
    invalid = [
        "2025-02-30",
        "2025-3-1",
        "17/03/2025",
        "2025-03-10T06:30:00",
        "2025-03-10 06:30",
        "2025-03-10 23:59:60",
    ]
    cases |= dict.fromkeys([None, " ", *invalid])
    settings_df = with_silver_settings(
        sheet(
            spark,
            SILVER_COLUMNS,
            *({"delta_starting_timestamp": cell} for cell in cases),
        )
    )
    expected = [(time, cell in invalid) for cell, time in cases.items()]
    assert (
        collect_rows(settings_df.select("starting_time", "start_invalid")) == expected
    )
    assert [parse_starting_time(cell) for cell in cases] == list(cases.values())
    assert caplog.text.count("Reading from the beginning") == len(invalid)


def test_reports_all_validation_errors_per_row(spark):
    files = {
        "list": "[]",
        "trailing": "{} {}",
        "empty": "{}",
        "odd": '{"merge_cols": ["a"], "pos_explode": {"a": 1}}',
    }
    spec_path_col = "silver_transformation_json_path"
    rows = [
        {"pipeline_id": path, spec_path_col: path, "silver_custom_merge_path": "empty"}
        for path in files
    ]
    rows.append(
        {
            "pipeline_id": None,
            "use_schema": " True ",
            "schema_json_loc": "x",
            "silver_custom_merge_path": "x",
        }
    )
    files_df = create_small_df(
        spark, list(files.items()), "path string, content string"
    )
    expected = [
        ("list", "spec_malformed"),
        ("trailing", "spec_malformed"),
        ("empty", "merge_unused"),
    ]
    expected += [("odd", "no_sequence"), ("odd", "bad_position")]
    expected += [
        (None, error)
        for error in (
            "spec_missing",
            "schema_missing",
            "schema_suffix",
            "merge_missing",
        )
    ]
    assert_same_rows(
        find_validation_errors(sheet(spark, SILVER_COLUMNS, *rows, *rows), files_df),
        expected,
    )
