"""The format-independent table interface used by streams."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.functions.quoting import identifier
from weirhouse.operators.merge import MergeRule

DEFAULT_RETENTION = timedelta(days=7)


class Batch(NamedTuple):
    """A micro-batch identifier. The stream ID comes from the checkpoint, so it is stable across restarts."""

    stream_id: str
    number: int


class Table(ABC):
    """A table in the session's catalog. Writes that specify a :class:`Batch` are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.table(self.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast ``df`` to the table schema. Missing columns become null; unknown columns raise an error."""
        input_columns = {name.lower() for name in df.columns}
        if unknown_columns := input_columns - {
            name.lower() for name in self.schema.names
        }:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        return df.to(self.schema)

    def recover(self, batch: Batch) -> bool:
        """Complete any interrupted write of ``batch`` and return whether recomputing it can be skipped."""
        return False

    @abstractmethod
    def tail(
        self,
        checkpoint: str,
        since: datetime | None = None,
        max_bytes: str | None = None,
    ) -> DataFrame:
        """Stream the existing rows and all later appends, or only the commits made at or after ``since``.

        The stream using ``checkpoint`` ignores later compactions and dropped partitions.
        A later rewrite of existing rows fails the stream to prevent silent data loss.
        ``since`` applies only on the first start. ``max_bytes``, such as ``1g``, limits the batch size.
        """

    @abstractmethod
    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to the table."""

    @abstractmethod
    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, where: str | None = None
    ) -> None:
        """Overwrite the whole table, or only the partitions matching the SQL predicate ``where``."""

    @abstractmethod
    def merge(
        self, changes_df: DataFrame, rule: MergeRule, batch: Batch | None = None
    ) -> None:
        """Merge ``changes_df`` into the table according to ``rule``."""

    @abstractmethod
    def delete_partitions(self, where: str) -> None:
        """Delete the partitions matching the SQL predicate ``where``."""

    @abstractmethod
    def compact(self) -> None:
        """Rewrite small files into large ones."""

    @abstractmethod
    def remove_replaced_files(self, retention: timedelta = DEFAULT_RETENTION) -> None:
        """Delete data files that have been unreferenced for longer than ``retention``."""

    def _partition_columns(self) -> list[str]:
        return [identifier(name) for name in self.partition_by]
