"""Sessionize events per key across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.clock import to_micros
from weirhouse.operators.runs import merge_sessions, build_partial_sessions
from weirhouse.streaming.state import StatefulSink
from weirhouse.tables.lakehouse import Lakehouse


class SessionTracker(StatefulSink):
    """Write a session once the stream's event time is more than ``max_pause`` past the session's last event.

    Batches must arrive in ``time`` order. Unlike with ``session_window``, open sessions can be queried at any time.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        time: str,
        max_pause: timedelta,
    ) -> None:
        self._keys = keys
        self._time = time
        self._max_pause = max_pause
        super().__init__(lakehouse, name, schema)

    def sessions(self) -> DataFrame:
        """Return all sessions so far, both closed and open."""
        return self.output.read().unionByName(self.state.read())

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return build_partial_sessions(batch_df, self._keys, self._time, self._max_pause)

    def advance(self, df: DataFrame) -> DataFrame:
        return merge_sessions(df, self._keys, self._max_pause)

    def split(
        self, updated_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        end_micros = F.unix_micros("session_end")
        is_open = end_micros + to_micros(self._max_pause) >= F.lit(
            updated_df.agg(F.max(end_micros)).first()[0]
        )
        return updated_df.where(~is_open), updated_df.where(is_open)
