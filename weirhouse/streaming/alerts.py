"""Threshold alerts with hysteresis: separate raise and clear thresholds prevent flapping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.clock import to_micros
from weirhouse.operators.ordered import RunningAggregate, with_running_aggregates
from weirhouse.operators.skew import choose_time_block
from weirhouse.streaming.state import StatefulSink
from weirhouse.tables.lakehouse import Lakehouse


@dataclass(frozen=True)
class AlertRule:
    """Raise an alert per ``key`` when ``measure >= raise_at`` and clear it when ``measure <= clear_at``.

    Readings are ordered by ``time``, then by the tie-breaker columns in ``ties``.
    """

    key: str
    measure: str
    raise_at: float
    clear_at: float
    time: str
    ties: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.clear_at >= self.raise_at:
            raise ValueError(
                "An alert must clear below the value at which it is raised"
            )


class ThresholdAlertSink(StatefulSink):
    """Append the readings at which an alert is ``raised`` or ``cleared``. Batches must arrive in event-time order.

    Readings between the thresholds are dropped, and any other reading determines the key's status regardless
    of its previous status. An event is therefore a remaining reading whose status differs from the preceding
    one, which avoids a sequential scan per key. The state stores the events of the currently active alerts.
    """

    def __init__(
        self, lakehouse: Lakehouse, name: str, schema: StructType, rule: AlertRule
    ) -> None:
        self._rule = rule
        super().__init__(lakehouse, name, schema)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        measure = F.col(self._rule.measure)
        event = F.when(measure >= self._rule.raise_at, "raised").when(
            measure <= self._rule.clear_at, "cleared"
        )
        return (
            batch_df.withColumn("event", event)
            .dropna(subset=[self._rule.key, "event"])
            .distinct()
        )

    def advance(self, df: DataFrame) -> DataFrame:
        rule = self._rule
        block_micros = to_micros(choose_time_block(df.sparkSession))
        aggregates = {
            "_previous": RunningAggregate.max(
                F.struct(rule.time, *rule.ties, "event")
            ).before_row()
        }
        lagged_df = with_running_aggregates(
            df,
            [rule.key],
            F.unix_micros(rule.time),
            block_micros,
            aggregates,
            rule.ties,
        )
        return lagged_df.where("event != coalesce(_previous.event, 'cleared')").drop(
            "_previous"
        )

    def split(
        self, updated_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        latest = F.max_by(F.struct("*"), F.struct(self._rule.time, *self._rule.ties))
        latest_events_df = (
            updated_df.groupBy(self._rule.key)
            .agg(latest.alias("latest"))
            .select("latest.*")
        )
        return updated_df.where("is_new"), latest_events_df.where("event = 'raised'")
