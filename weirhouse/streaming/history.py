"""Maintain a type 2 slowly changing dimension (SCD2) from changes that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.frames import create_empty_df
from weirhouse.operators.dedup import keep_first
from weirhouse.operators.merge import KEY_BUCKET, with_key_bucket
from weirhouse.operators.runs import collapse_runs
from weirhouse.streaming.sinks import once
from weirhouse.tables.base import Batch
from weirhouse.tables.lakehouse import Lakehouse


class Scd2Sink:
    """Maintain the table ``name`` with one row per key and validity period of ``value``.

    Among a key's versions with equal ``time``, the highest ``rank`` is used. A late-arriving version can make a
    previously redundant version start a new period, so all versions are kept in ``<name>_versions``. Each batch
    recomputes the periods of the affected keys and overwrites only the key buckets that contain them.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        name: str,
        schema: StructType,
        *,
        key: str,
        time: str,
        value: str,
        rank: str,
        key_buckets: int = 1,
    ) -> None:
        self._key = key
        self._time = time
        self._value = value
        self._rank = rank
        self._bucketed = partial(with_key_bucket, keys=[key], buckets=key_buckets)
        empty_df = self._bucketed(create_empty_df(lakehouse.spark, schema))
        partition_by = [KEY_BUCKET] if key_buckets > 1 else []
        self.versions = lakehouse.create(
            f"{name}_versions", empty_df.schema, partition_by
        )
        self.periods = lakehouse.create(
            name, self._bucketed(self._periods(empty_df)).schema, partition_by
        )

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        once(self.periods, self.add)(batch_df, number)

    def add(self, versions_df: DataFrame, batch: Batch | None = None) -> None:
        """Merge new versions into the history, ignoring rows with a null key or time."""
        incoming_df, predicate = (
            self._bucketed(versions_df.dropna(subset=[self._key, self._time])),
            None,
        )
        self.versions.append(incoming_df, batch)
        if self.periods.partition_by:
            buckets = ", ".join(
                str(bucket)
                for (bucket,) in incoming_df.select(KEY_BUCKET).distinct().collect()
            )
            predicate = f"{KEY_BUCKET} IN ({buckets or 'NULL'})"
        stored_versions_df, periods_df = (
            table.read().where(predicate or "true")
            for table in (self.versions, self.periods)
        )
        affected_keys_df = incoming_df.select(self._key).distinct()
        rebuilt_df = self._bucketed(
            self._periods(
                stored_versions_df.join(affected_keys_df, self._key, "left_semi")
            )
        )
        self.periods.overwrite(
            periods_df.join(affected_keys_df, self._key, "left_anti").unionByName(
                rebuilt_df
            ),
            batch,
            predicate,
        )

    def _periods(self, versions_df: DataFrame) -> DataFrame:
        deduplicated_df = keep_first(
            versions_df, [self._key, self._time], {self._rank: False}
        )
        return collapse_runs(
            deduplicated_df, [self._key], self._time, self._value
        ).select(
            self._key,
            self._value,
            F.col("run_start").alias("valid_from"),
            F.col("next_start").alias("valid_to"),
            F.col("next_start").isNull().alias("is_current"),
        )
