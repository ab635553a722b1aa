"""Replay archived data as a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.clock import utc_week
from weirhouse.storage import ScratchDir

ARRIVAL_COL = "arrived_at"
BULK_WEEKS = 2

_PERIOD_COL = "_period"


class Replay:
    """A scratch copy of an archive, partitioned by period (UTC arrival week by default) without a shuffle.

    Iterating yields streams that each include one more period than the last. Running each to completion from the
    same checkpoint makes every period exactly one micro-batch, read in parallel regardless of size. The copy is
    deleted when iteration ends, so fully process each stream before requesting the next.
    """

    def __init__(self, df: DataFrame, period: Column | None = None) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._copy = ScratchDir(self._spark, "replay")
        period_start = utc_week(ARRIVAL_COL) if period is None else period
        df.withColumn(_PERIOD_COL, period_start).write.partitionBy(_PERIOD_COL).parquet(
            self._copy.path
        )
        partition_dirs = self._copy.storage.glob(f"{self._copy.path}/{_PERIOD_COL}=*")
        self.periods = sorted(
            date.fromisoformat(partition_dir.rpartition("=")[2])
            for partition_dir in partition_dirs
        )

    @classmethod
    def in_bulk(cls, df: DataFrame) -> Replay:
        """Replay in two-week periods to reduce per-batch overhead. Use when results do not depend on batch size."""
        return cls(df, utc_week(ARRIVAL_COL, BULK_WEEKS))

    def __iter__(self) -> Iterator[DataFrame]:
        return (stream_df for [stream_df] in Replay.together(self))

    @staticmethod
    def together(*replays: Replay) -> Iterator[list[DataFrame]]:
        """Replay several archives in sync, yielding one stream per archive for each period found in any of them."""
        periods = sorted({period for replay in replays for period in replay.periods})
        # Empty archives yield one set of empty streams, so that consumers still create their tables.
        for num_periods in range(1, max(len(periods), 1) + 1):
            yield [replay._stream(periods[:num_periods]) for replay in replays]
        for replay in replays:
            replay._copy.discard()

    def _stream(self, periods: Sequence[date]) -> DataFrame:
        partition_values = ",".join(map(date.isoformat, periods))
        return self._spark.readStream.schema(self._schema).parquet(
            f"{self._copy.path}/{_PERIOD_COL}={{{partition_values}}}"
        )


def split_by_week(df: DataFrame) -> list[DataFrame]:
    """Split an archive into one batch per UTC arrival week, in order. An empty archive returns one empty batch."""
    mondays = sorted(
        row[0] for row in df.select(utc_week(ARRIVAL_COL)).distinct().collect()
    )
    week_starts = [datetime.combine(monday, time(), UTC) for monday in mondays]
    arrival_time = F.col(ARRIVAL_COL)
    return [
        df.where((arrival_time >= start) & (arrival_time < start + timedelta(weeks=1)))
        for start in week_starts
    ] or [df]
