"""Delta Lake tables. The session must have the Delta package, extension and catalog configured.

Delta provides atomic commits, concurrent writes from multiple applications, and file-level rewrites for merges.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, DataFrameWriter

from weirhouse.operators.merge import MergeRule
from weirhouse.session import overridden
from weirhouse.tables.base import DEFAULT_RETENTION, Batch, Table

logger = logging.getLogger(__name__)


class DeltaTable(Table):
    """A catalog table whose provider is ``delta``."""

    def tail(
        self,
        checkpoint: str,
        since: datetime | None = None,
        max_bytes: str | None = None,
    ) -> DataFrame:
        options = {"ignoreDeletes": "true"}
        if max_bytes:
            options["maxBytesPerTrigger"] = max_bytes
        if since is not None:
            options["startingTimestamp"] = since.astimezone(UTC).isoformat()
        return self.spark.readStream.options(**options).table(self.name)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._writer(df, batch).mode("append").saveAsTable(self.name)

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, where: str | None = None
    ) -> None:
        if where is None:
            writer = self._writer(df, batch)
        else:
            writer = self._writer(df.where(where), batch).option("replaceWhere", where)
        writer.mode("overwrite").saveAsTable(self.name)

    def merge(
        self, changes_df: DataFrame, rule: MergeRule, batch: Batch | None = None
    ) -> None:
        prefix, _, suffix = rule.to_sql(self.name, "{changes}").partition("{changes}")
        statement = "{changes}".join(
            part.replace("{", "{{").replace("}", "}}") for part in (prefix, suffix)
        )
        txn_conf = {
            f"spark.databricks.delta.write.{key}": value
            for key, value in _get_txn_options(batch).items()
        }
        with overridden(changes_df.sparkSession, txn_conf):
            changes_df.sparkSession.sql(statement, changes=changes_df)

    def delete_partitions(self, where: str) -> None:
        self.spark.sql(f"DELETE FROM {self.name} WHERE {where}")

    def compact(self) -> None:
        self.spark.sql(f"OPTIMIZE {self.name}")

    def remove_replaced_files(self, retention: timedelta = DEFAULT_RETENTION) -> None:
        """Log a warning without deleting any files. Run Delta's ``VACUUM`` on the table instead."""
        logger.warning(
            "The replaced files of %s stay until VACUUM is run on it", self.name
        )

    def _writer(self, df: DataFrame, batch: Batch | None) -> DataFrameWriter:
        return self.conform(df).write.format("delta").options(**_get_txn_options(batch))


def _get_txn_options(batch: Batch | None) -> dict[str, str]:
    """Return the idempotent write options that let Delta skip an already committed batch."""
    return (
        {"txnAppId": batch.stream_id, "txnVersion": str(batch.number)} if batch else {}
    )
