"""Validate the files referenced by silver control rows before any stream starts."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.frames import create_small_df
from weirhouse.functions.payloads import (
    json_members,
    json_type,
    parse_json_variant,
    with_pushdown_barrier,
)
from weirhouse.plans.control import SILVER_FILE_COLUMNS
from weirhouse.plans.settings import equals_ignore_case
from weirhouse.plans.spec import SPEC_KEYS
from weirhouse.storage import resolve_path, read_text


def find_validation_errors(control_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the distinct ``pipeline_id`` and ``problem`` pairs for a silver control sheet.

    The sheet's environment must already be substituted. ``files_df`` has one row per configuration file, with
    its ``path`` and ``content``.
    """
    paths_df = files_df.select("path")
    joined_df = (
        control_df.join(
            _extract_spec_metadata(files_df),
            F.col("silver_transformation_json_path") == F.col("spec_path"),
            "left",
        )
        .join(
            paths_df.toDF("schema_path"),
            F.col("schema_json_loc") == F.col("schema_path"),
            "left",
        )
        .join(
            paths_df.toDF("merge_path"),
            F.col("silver_custom_merge_path") == F.col("merge_path"),
            "left",
        )
    )
    uses_schema = equals_ignore_case("use_schema", "true")
    has_custom_merge = F.col("silver_custom_merge_path").isNotNull()
    checks = {
        "spec_missing": F.col("spec_path").isNull(),
        "spec_malformed": ~F.col("is_object"),
        "unknown_key": F.col("has_unknown_key"),
        "no_sequence": F.col("has_merge_cols") & ~F.col("has_sequence"),
        "bad_position": F.col("has_bad_position"),
        "merge_unused": F.col("is_object")
        & has_custom_merge
        & ~F.col("has_merge_cols"),
        "schema_missing": uses_schema & F.col("schema_path").isNull(),
        "schema_suffix": uses_schema & ~F.col("schema_json_loc").endswith(".json"),
        "merge_missing": has_custom_merge & F.col("merge_path").isNull(),
    }
    error_codes = F.array_compact(
        F.array(*(F.when(failed, error_code) for error_code, failed in checks.items()))
    )
    return joined_df.select(
        "pipeline_id", F.explode(error_codes).alias("problem")
    ).distinct()


def read_referenced_files(control_df: DataFrame, config_root: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each file a silver control sheet references, skipping missing files."""
    spark, files = control_df.sparkSession, []
    for [path] in get_referenced_paths(control_df).collect():
        with suppress(FileNotFoundError):
            files.append((path, read_text(spark, resolve_path(config_root, path))))
    return create_small_df(spark, files, "path string, content string")


def get_referenced_paths(control_df: DataFrame) -> DataFrame:
    """Return each distinct spec, schema or merge file ``path`` in a silver control sheet."""
    return (
        control_df.select(F.explode(F.array(*SILVER_FILE_COLUMNS)).alias("path"))
        .dropna()
        .distinct()
    )


def _extract_spec_metadata(files_df: DataFrame) -> DataFrame:
    """Parse every file as a spec and return the flags used by the validation checks."""
    parsed_df = with_pushdown_barrier(
        files_df, "entries", json_members(parse_json_variant(F.col("content")))
    )

    def get_entry(key: str) -> Column:
        return F.try_element_at("entries", F.lit(key))

    def is_set(key: str) -> Column:
        return F.coalesce(
            ~F.to_json(get_entry(key)).isin("null", '""', "[]", "{}"), F.lit(False)
        )

    def is_invalid_pos_explode(aliases: Column) -> Column:
        return (json_type(aliases) != "string") | (
            F.regexp_count(aliases.cast("string"), F.lit(";")) != 1
        )

    return parsed_df.select(
        F.col("path").alias("spec_path"),
        F.col("entries").isNotNull().alias("is_object"),
        F.exists(F.map_keys("entries"), lambda key: ~key.isin(*SPEC_KEYS)).alias(
            "has_unknown_key"
        ),
        is_set("merge_cols").alias("has_merge_cols"),
        is_set("sequence_dict").alias("has_sequence"),
        F.exists(
            F.map_values(json_members(get_entry("pos_explode"))), is_invalid_pos_explode
        ).alias("has_bad_position"),
    )
