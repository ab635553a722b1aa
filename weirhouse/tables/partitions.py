"""Manage a Parquet table's partitions and their locations in the catalog.

A partition is identified by its relative path, such as ``kafka_date=2025-03-03``. An unpartitioned table has a single
partition whose name is the empty string.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from weirhouse.functions.quoting import identifier, literal
from weirhouse.tables.layout import percent_decode_path

# Spark's placeholder for a null partition value in a path.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionManager:
    """Lists, adds, relocates and drops the partitions of the catalog table ``table``."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        fields: Sequence[StructField],
        is_managed: bool,
    ) -> None:
        self._spark = spark
        self._table = table
        self._fields = fields
        self._is_managed = is_managed

    def names(self) -> list[str]:
        """Return all partition names."""
        return _collect_first_column(self._listing()) if self._fields else [""]

    def meeting(self, predicate: str) -> list[str]:
        """Return the partitions matching a SQL predicate, which may only reference partition columns."""
        if not self._fields:
            raise ValueError(f"{self._table} is not partitioned")
        partitions_df = (
            self._listing()
            .toDF("_name")
            .select("_name", *self.values_in(F.col("_name")))
        )
        # The alias prevents the predicate from resolving columns outside this projection.
        return _collect_first_column(partitions_df.alias("partitions").where(predicate))

    def holding(self, df: DataFrame) -> list[str]:
        """Return the partitions that match at least one row on the partition columns present in ``df``."""
        indices = [
            i for i, field in enumerate(self._fields) if field.name in df.columns
        ]
        value_exprs = (
            f"nullif(string({identifier(self._fields[i].name)}), '')" for i in indices
        )
        distinct_values = set(
            map(tuple, df.selectExpr(*value_exprs).distinct().collect())
        )
        return [
            name
            for name in self.names()
            if tuple(_parse_partition_values(name)[i] for i in indices)
            in distinct_values
        ]

    def values_in(self, name: Column) -> list[Column]:
        """Parse a partition name into typed partition columns."""
        values = []
        for i, field in enumerate(self._fields):
            raw_value = F.nullif(
                F.substring_index(F.split(name, "/")[i], "=", -1),
                F.lit(HIVE_DEFAULT_PARTITION),
            )
            values.append(
                percent_decode_path(raw_value).cast(field.dataType).alias(field.name)
            )
        return values

    def selecting(self, names: Collection[str]) -> str:
        """Build a SQL predicate that matches exactly the given partitions."""
        if not names or not self._fields:
            return str(bool(names))
        return self._selecting(
            self._fields, [_parse_partition_values(name) for name in names]
        )

    def name_of(self, location: str) -> str:
        """Extract the partition name from its directory path."""
        return (
            "/".join(location.split("/")[-len(self._fields) :]) if self._fields else ""
        )

    def folders(self) -> dict[str, str]:
        """Map each partition to its location in one catalog call. SQL would need one statement per partition."""
        state = self._spark._jsparkSession.sessionState()
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        table_id = state.sqlParser().parseTableIdentifier(self._table)
        if self._fields:
            jvm_partitions = state.catalog().listPartitions(
                table_id, self._spark._jvm.scala.Option.empty()
            )
            entries = map(jvm_partitions.apply, range(jvm_partitions.size()))
        else:
            entries = [state.catalog().getTableMetadata(table_id)]
        locations = (hadoop_path(entry.location()).toString() for entry in entries)
        return {self.name_of(location): location for location in locations}

    def add(self, locations: Mapping[str, str]) -> None:
        """Register new partitions at the given locations."""
        if locations:
            clauses = " ".join(
                f"{self._spec(name)} LOCATION {literal(path)}"
                for name, path in locations.items()
            )
            self._spark.sql(f"ALTER TABLE {self._table} ADD {clauses}")

    def relocate(self, name: str, location: str) -> None:
        """Set a partition's location atomically. Readers see either the old files or the new ones."""
        self._spark.sql(
            f"ALTER TABLE {self._table} {self._spec(name)} SET LOCATION {literal(location)}"
        )

    def drop(self, names: Collection[str], placeholder_dir: str) -> None:
        """Drop partitions from the catalog, keeping their data files.

        Dropping a managed table's partition deletes its files, so it is first repointed under ``placeholder_dir``.
        """
        if self._is_managed:
            for name in names:
                self.relocate(name, f"{placeholder_dir}/{name}")
        if names:
            self._spark.sql(
                f"ALTER TABLE {self._table} DROP IF EXISTS {', '.join(map(self._spec, names))}"
            )

    def _listing(self) -> DataFrame:
        return self._spark.sql(f"SHOW PARTITIONS {self._table}")

    def _spec(self, name: str) -> str:
        if not self._fields:
            return ""
        pairs = (
            f"{identifier(field.name)} = {literal(value)}"
            for field, value in zip(self._fields, _parse_partition_values(name))
        )
        return f"PARTITION ({', '.join(pairs)})"

    @staticmethod
    def _selecting(
        fields: Sequence[StructField], partitions: list[list[str | None]]
    ) -> str:
        def cast_literal(field: StructField, value: str | None) -> str:
            return f"CAST({literal(value)} AS {field.dataType.simpleString()})"

        # Per-column IN lists enable metastore partition pruning; the tuple IN list makes the match exact.
        predicates = []
        for field, values in zip(fields, map(set, zip(*partitions))):
            in_clause = f"{identifier(field.name)} IN ({', '.join(cast_literal(field, value) for value in values)})"
            predicates.append(
                f"({in_clause} OR {identifier(field.name)} IS NULL)"
                if None in values
                else in_clause
            )
        if len(fields) > 1:
            tuples = ", ".join(
                f"({', '.join(map(cast_literal, fields, values))})"
                for values in partitions
            )
            predicates.append(
                f"({', '.join(identifier(field.name) for field in fields)}) IN ({tuples})"
            )
        return " AND ".join(predicates)


def _parse_partition_values(name: str) -> list[str | None]:
    raw_values = (segment.partition("=")[2] for segment in name.split("/"))
    return [
        None if value == HIVE_DEFAULT_PARTITION else unquote(value)
        for value in raw_values
    ]


def _collect_first_column(df: DataFrame) -> list[str]:
    return [row[0] for row in df.collect()]
