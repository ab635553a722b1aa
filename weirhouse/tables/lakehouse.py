"""Manage the databases, tables and checkpoints of a deployment."""

from __future__ import annotations

import atexit
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.functions.quoting import identifier, literal
from weirhouse.session import configure_session
from weirhouse.storage import ScratchDir, Storage, resolve_path
from weirhouse.tables.base import Table
from weirhouse.tables.delta import DeltaTable
from weirhouse.tables.layout import DECLARED_DIR
from weirhouse.tables.parquet import ParquetTable

logger = logging.getLogger(__name__)

TABLE_NAME_PATTERN = r"[A-Za-z0-9_]+\.[A-Za-z0-9_]+"
TABLE_FORMATS = ("parquet", "delta")


@dataclass(frozen=True)
class TableDescription:
    """Catalog metadata for a table. ``details`` has entries such as ``Provider`` and ``Comment``."""

    column_types: dict[str, str]
    partition_by: list[str]
    details: dict[str, str]

    @property
    def is_managed(self) -> bool:
        """Whether the table is managed, meaning that dropping it or a partition also deletes the data files."""
        return self.details.get("Type") == "MANAGED"


class Lakehouse:
    """Creates and opens tables named ``<database>.<table>``, storing new ones under ``root``.

    ``prefix`` is prepended to every database and stream name, so that several deployments can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        table_format: str = "parquet",
    ) -> None:
        if table_format not in TABLE_FORMATS:
            raise ValueError(
                f"Unknown table format {table_format!r}; choose from {', '.join(TABLE_FORMATS)}"
            )
        self.spark = configure_session(spark)
        self.storage = Storage(spark, root)
        self.root = self.storage.qualified(root)
        self.prefix = prefix
        self._table_format = table_format
        self._open_tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, isolated lakehouse in the shared scratch directory. It lasts until the process exits."""
        lakehouse = cls(
            spark,
            ScratchDir(spark, "lakehouse").path,
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(lakehouse._forget_scratch_databases)
        return lakehouse

    def path(self, location: str) -> str:
        """Resolve ``location`` against the root. Absolute paths are returned unchanged."""
        return resolve_path(self.root, location)

    def catalog_name(self, name: str) -> str:
        """Return the table's quoted SQL identifier, including the database prefix."""
        database, table = _split_table_name(name)
        return identifier(self.prefix + database, table)

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(name))

    def table_names(self, database: str) -> list[str]:
        """Return the sorted table names in a database, excluding temporary views."""
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {self._database(database)}"
        ).collect()
        return sorted(row["tableName"] for row in table_rows if not row["isTemporary"])

    def describe(self, name: str) -> TableDescription:
        """Read a table's columns, partitioning and details from the catalog."""
        rows = [
            row[:2]
            for row in self.spark.sql(
                f"DESCRIBE EXTENDED {self.catalog_name(name)}"
            ).collect()
        ]
        sections, heading = defaultdict(dict), "columns"
        for label, value in rows:
            if label.startswith("# "):
                heading = label
            elif label:
                sections[heading][label] = value
        return TableDescription(
            sections["columns"],
            list(sections["# col_name"]),
            sections["# Detailed Table Information"],
        )

    def declare(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        comment: str = "",
    ) -> str:
        """Create a table and its database if they do not exist, and return the table's catalog name."""
        if self.exists(name):
            return self.catalog_name(name)
        database, table = _split_table_name(name)
        database_dir = f"{self.root}/{database}"
        if self.storage.glob(f"{database_dir}/{table}-*"):
            logger.warning(
                "%s was dropped or forgotten and starts empty; old checkpoints will not refill it",
                name,
            )
        location = f"{database_dir}/{table}-{uuid.uuid4().hex[:12]}"
        if self._table_format == "parquet":
            location += f"/{DECLARED_DIR}"
            self.storage.make_folder(location)

        clauses = [
            f"({schema.toNullable().toDDL()}) USING {self._table_format} LOCATION {literal(location)}"
        ]
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            )
        if self._table_format == "delta" and (
            num_indexed_cols := _count_columns_before_payload(schema)
        ):
            clauses.append(
                f"TBLPROPERTIES ('delta.dataSkippingNumIndexedCols' = {num_indexed_cols})"
            )
        if comment:
            clauses.append(f"COMMENT {literal(comment)}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(database)} LOCATION {literal(database_dir)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name(name)} {' '.join(clauses)}"
        )
        return self.catalog_name(name)

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        comment: str = "",
    ) -> Table:
        """Open a table, creating it if needed. An existing table keeps its schema and data."""
        if self.catalog_name(name) not in self._open_tables:
            self.declare(name, schema, partition_by, comment)
        return self.open(name)

    def open(self, name: str) -> Table:
        """Open an existing Parquet or Delta table. Callers share one cached instance, which serializes writes."""
        catalog_name = self.catalog_name(name)
        if catalog_name not in self._open_tables:
            if not self.exists(name):
                raise ValueError(f"There is no table {name}")
            description = self.describe(name)
            table_args = (
                self.spark,
                catalog_name,
                self.spark.table(catalog_name).schema,
                description.partition_by,
            )
            match description.details.get("Provider", "").lower():
                case "parquet":
                    table = ParquetTable(
                        *table_args,
                        description.details["Location"],
                        description.is_managed,
                    )
                case "delta":
                    table = DeltaTable(*table_args)
                case _:
                    raise ValueError(f"{name} is neither a Parquet nor a Delta table")
            self._open_tables.setdefault(catalog_name, table)
        return self._open_tables[catalog_name]

    def add_columns(self, name: str, schema: StructType) -> Table:
        """Add any columns of ``schema`` that are missing from the table, without rewriting data files."""
        table = self.open(name)
        existing_cols = {column.lower() for column in table.schema.names}
        if missing := StructType(
            [
                field
                for field in schema.toNullable()
                if field.name.lower() not in existing_cols
            ]
        ):
            self.spark.sql(f"ALTER TABLE {table.name} ADD COLUMNS ({missing.toDDL()})")
            table.schema = table.read().schema
        return table

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Create or replace table ``name`` with the data and schema of ``df``, which may read from that same table.

        The replacement is fully written to a staging table first, so a failed job leaves the original unchanged.
        """
        self._refuse_managed(name)
        suffix = uuid.uuid4().hex[:12]
        staging_name = f"{name}_draft_{suffix}" if self.exists(name) else name
        try:
            self.create(staging_name, df.schema, partition_by).append(df)
        except Exception:
            self.drop(staging_name)
            raise
        if staging_name != name:
            self._rename(name, f"{name}_old_{suffix}")
            self._rename(staging_name, name)
            self.drop(f"{name}_old_{suffix}")
        return self.open(name)

    def drop(self, name: str) -> None:
        """Drop a table from the catalog if it exists, keeping its data files."""
        self._refuse_managed(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(name)}")
        self._open_tables.pop(self.catalog_name(name), None)

    def _forget_scratch_databases(self) -> None:
        # The session may have been stopped already.
        with suppress(Py4JError, PySparkException, OSError):
            for database in self.spark.catalog.listDatabases(f"{self.prefix}*"):
                if self.storage.qualified(database.locationUri).startswith(
                    f"{self.root}/"
                ):
                    self.spark.sql(f"DROP DATABASE {identifier(database.name)} CASCADE")

    def _refuse_managed(self, name: str) -> None:
        if self.exists(name) and self.describe(name).is_managed:
            raise ValueError(
                f"{name} is a managed table, whose files would be deleted; drop it yourself first"
            )

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name(name)} RENAME TO {self.catalog_name(new_name)}"
        )
        self._open_tables.pop(self.catalog_name(name), None)

    def _database(self, name: str) -> str:
        return identifier(self.prefix + name)


def _count_columns_before_payload(schema: StructType) -> int | None:
    """Return the number of columns before the binary ``value`` column, or None if there is no such column.

    Statistics on raw payloads are expensive and do not help data skipping, so collection stops at that column.
    """
    return next(
        (
            index
            for index, field in enumerate(schema)
            if field.simpleString() == "value:binary"
        ),
        None,
    )


def _split_table_name(name: str) -> list[str]:
    if not re.fullmatch(TABLE_NAME_PATTERN, name):
        raise ValueError(f"Not a <database>.<table> name: {name!r}")
    return name.lower().split(".")
