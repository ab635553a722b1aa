"""Aggregate a stream-stream interval join without materializing the joined pairs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.clock import floor_to_multiple, to_micros
from weirhouse.operators.ordered import RunningAggregate, with_running_aggregates
from weirhouse.streaming.state import StatefulSink
from weirhouse.tables.lakehouse import Lakehouse

_BLOCKS_PER_SPAN = 4


def union_triggers_and_readings(
    triggers_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Union the two inputs of :class:`PostTriggerAggregator`. Each needs the key, the event time and a unique ID."""
    flagged_df = triggers_df.withColumn("is_trigger", F.lit(True))
    return flagged_df.unionByName(
        readings_df.withColumn("is_trigger", F.lit(False)), allowMissingColumns=True
    )


class PostTriggerAggregator(StatefulSink):
    """Compute the count and maximum of same-key readings in the ``span`` starting at each trigger event.

    Rows are deduplicated. One stream may lag the other by up to ``tolerance``. Rows older than ``span`` plus
    ``tolerance`` are evicted from state, and the results for evicted triggers are written as final.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        name: str,
        schema: StructType,
        *,
        key: str,
        time: str,
        measure: str,
        span: timedelta,
        tolerance: timedelta = timedelta(hours=1),
    ) -> None:
        self._key = key
        self._time = time
        self._measure = measure
        self._span = to_micros(span)
        self._tolerance = to_micros(tolerance)
        super().__init__(lakehouse, name, schema)

    def results(self) -> DataFrame:
        """Return all triggers so far with ``readings`` and ``peak``, which may still increase for recent triggers."""
        return self.output.read().unionByName(
            self._figures(self.advance(self.state.read()))
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.where(F.col("is_trigger") | F.col(self._key).isNotNull())

    def advance(self, df: DataFrame) -> DataFrame:
        # The aggregation scans these rows several times, so flag them before they are cached.
        return self._near_triggers(df.drop("is_new").distinct())

    def split(
        self, updated_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        event_micros = F.unix_micros(self._time)
        is_recent = event_micros + self._span + self._tolerance >= F.lit(
            updated_df.agg(F.max(event_micros)).first()[0]
        )
        return self._figures(updated_df).where(~is_recent), updated_df.where(is_recent)

    def output_schema(self, reduced_df: DataFrame) -> StructType:
        trigger_schema = reduced_df.drop("is_trigger", self._measure).schema
        return (
            StructType([*trigger_schema])
            .add("readings", "long")
            .add("peak", reduced_df.schema[self._measure].dataType)
        )

    def _figures(self, events_df: DataFrame) -> DataFrame:
        is_reading = ~F.col("is_trigger")
        aggregates = {
            "readings": RunningAggregate.sum(is_reading.cast("bigint")),
            "peak": RunningAggregate.max(F.when(is_reading, F.col(self._measure))),
        }
        aggregated_df = with_running_aggregates(
            events_df.where("_is_near").drop("_is_near"),
            [self._key],
            -F.unix_micros(self._time),
            self._span // _BLOCKS_PER_SPAN,
            {
                name: agg.within(self._span, includes_far_end=False)
                for name, agg in aggregates.items()
            },
            ties=["is_trigger"],
        )
        return aggregated_df.where("is_trigger").drop("is_trigger", self._measure)

    def _near_triggers(self, events_df: DataFrame) -> DataFrame:
        """Add ``_is_near``: whether the row's key has a trigger in the same or previous span-sized time bucket.

        Only these rows can affect the result. Triggers are replicated into the next bucket only to flag its rows.
        """
        bucket = floor_to_multiple(F.unix_micros(self._time), self._span)
        target_buckets = F.when(
            F.col("is_trigger"), F.array(bucket, bucket + self._span)
        ).otherwise(F.array(bucket))
        exploded_df = events_df.withColumn("_slot", F.explode(target_buckets))
        flagged_df = exploded_df.withColumn(
            "_is_near",
            F.bool_or("is_trigger").over(Window.partitionBy("_slot", self._key)),
        )
        return flagged_df.where(F.col("_slot") == bucket).drop("_slot")
