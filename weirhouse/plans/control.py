"""Control sheets (manually edited CSV files with one row per stream) and the control tables they are loaded into."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weirhouse.tables.base import Table
from weirhouse.tables.lakehouse import Lakehouse

ENVIRONMENTS = ("test", "stg", "prd")
DEFAULT_ENVIRONMENT = "test"

# Column headers of the bronze and silver control sheets.
BRONZE_COLUMNS = (
    "pipeline_id group_id kafka_topic username_key password_key server region bronze_table bronze_database "
    "bronze_checkpoint trigger_interval maxOffsetsPerTrigger minPartitions partition_cols optimized_write "
    "optimize_batch_frequency"
).split()
SILVER_COLUMNS = (
    "pipeline_id group_id bronze_database bronze_table silver_database silver_table silver_checkpoint "
    "silver_transformation_json_path use_schema schema_json_loc partition_cols silver_custom_merge_path "
    "trigger_interval delta_starting_timestamp maxBytesPerTrigger"
).split()
SILVER_FILE_COLUMNS = (
    "silver_transformation_json_path",
    "schema_json_loc",
    "silver_custom_merge_path",
)

# Spreadsheet-style CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_DUPLICATES_SHOWN = 20


@dataclass(frozen=True)
class Layer:
    """A layer's control sheet definition: the columns with ``{env}`` placeholders and the unique key constraints."""

    name: str
    env_columns: tuple[str, ...]
    key_sets: tuple[tuple[str, ...], ...]

    @property
    def control_table(self) -> str:
        """The name of this layer's default control table."""
        return f"{self.name}.metadata_table"

    def for_env(
        self, sheet: DataFrame, env: str | Column = DEFAULT_ENVIRONMENT
    ) -> DataFrame:
        """Substitute ``env`` for every ``{env}`` placeholder in this layer's environment columns."""
        return sheet.withColumns(
            {
                name: F.replace(name, F.lit("{env}"), F.lit(env))
                for name in self.env_columns
            }
        )

    def key_violations(
        self, sheet: DataFrame, envs: Sequence[str] = ENVIRONMENTS
    ) -> DataFrame:
        """Return duplicate key values, checking all key sets and environments in a single aggregation."""
        resolved = self.for_env(
            sheet.withColumn("env", F.explode(F.lit(list(envs)))), F.col("env")
        )
        key_structs = [
            F.struct(
                F.lit(",".join(key_set)).alias("key_set"),
                F.col(key_set[0]).alias("first_value"),
                F.get(F.array(*key_set), 1).alias("second_value"),
            )
            for key_set in self.key_sets
        ]
        key_values = resolved.select(
            "env", F.lit(self.name).alias("layer"), F.inline(F.array(*key_structs))
        )
        return (
            key_values.groupBy(key_values.columns)
            .agg(F.count("*").alias("row_count"))
            .where("row_count > 1")
        )


BRONZE_LAYER = Layer(
    "bronze",
    env_columns=("kafka_topic", "bronze_table", "bronze_checkpoint"),
    key_sets=(
        ("pipeline_id",),
        ("kafka_topic", "region"),
        ("bronze_table", "region"),
        ("bronze_checkpoint",),
    ),
)
SILVER_LAYER = Layer(
    "silver",
    env_columns=(
        "bronze_table",
        "silver_table",
        "silver_checkpoint",
        *SILVER_FILE_COLUMNS,
    ),
    key_sets=(("pipeline_id",), ("silver_table",), ("silver_checkpoint",)),
)
LAYERS = {layer.name: layer for layer in (BRONZE_LAYER, SILVER_LAYER)}


class DuplicateKeyError(ValueError):
    """Raised when a control sheet has duplicate keys. ``clashes`` holds the first few violations."""

    def __init__(self, layer: Layer, env: str, violations: Sequence[Row]) -> None:
        details = "; ".join(
            f"{row['row_count']} rows share {row['key_set']} {row['first_value']!r}"
            for row in violations
        )
        super().__init__(f"The {layer.name} sheet is refused for {env}: {details}")
        self.clashes = violations


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV control sheet with a header row. All columns are strings, and empty cells are null."""
    return spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Export control rows to a new directory as CSV that round-trips through :func:`read_sheet`."""
    sheet.write.csv(path, **_CSV_OPTIONS)


def refresh_control_table(
    lakehouse: Lakehouse,
    layer: Layer,
    file_location: str,
    env: str = DEFAULT_ENVIRONMENT,
    table_name: str | None = None,
) -> Table:
    """Overwrite a control table's data and schema from a sheet. Duplicate keys raise before anything is written."""
    if env not in ENVIRONMENTS:
        raise ValueError(
            f"Unknown environment {env!r}; choose from {', '.join(ENVIRONMENTS)}"
        )
    sheet = read_sheet(lakehouse.spark, file_location)
    if violations := layer.key_violations(sheet, [env]).take(_MAX_DUPLICATES_SHOWN):
        raise DuplicateKeyError(layer, env, violations)
    return lakehouse.replace(
        table_name or layer.control_table, layer.for_env(sheet, env)
    )
