"""Materialised intermediate results and skew-tolerant left joins against them."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from weirhouse.functions.quoting import identifier
from weirhouse.operators.skew import find_hot_values
from weirhouse.storage import ScratchDir

BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialised in the shared scratch directory to truncate its lineage and survive executor loss."""

    rows: DataFrame
    row_count: int
    size_bytes: int
    metrics: dict[str, Any]
    folder: ScratchDir


def write_snapshot(df: DataFrame, label: str, **metrics: Column) -> Snapshot:
    """Materialise ``df``, collecting its uncompressed size and the aggregates in ``metrics`` during the write."""
    spark = df.sparkSession
    observation = Observation()
    scratch_dir = ScratchDir(spark, label)
    metric_exprs = {
        "_rows": F.count("*"),
        "_bytes": F.sum(sum(map(_field_bytes, df.schema))),
        **metrics,
    }
    df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    ).write.parquet(scratch_dir.path)
    snapshot_df = spark.read.schema(df.schema).parquet(scratch_dir.path)
    observed = observation.get
    return Snapshot(
        snapshot_df,
        observed.pop("_rows"),
        observed.pop("_bytes") or 0,
        observed,
        scratch_dir,
    )


def lookup_join(
    facts: DataFrame,
    lookup: Snapshot,
    join_key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``facts`` to a lookup table that is unique on ``join_key``.

    A lookup no larger than ``broadcast_bytes`` is broadcast in full. Otherwise, only the rows for the hot keys
    in ``facts`` (at most a thousand) are broadcast, and the remaining facts shuffle evenly.
    """
    if lookup.size_bytes <= broadcast_bytes:
        return facts.join(F.broadcast(lookup.rows), join_key, "left")
    is_hot = F.col(join_key).isNull() | F.col(join_key).isin(
        find_hot_values(facts, F.col(join_key))
    )
    hot_joined = facts.where(is_hot).join(
        F.broadcast(lookup.rows.where(is_hot)), join_key, "left"
    )
    return hot_joined.unionByName(
        facts.where(~is_hot).join(lookup.rows, join_key, "left")
    )


def _field_bytes(field: StructField) -> Column:
    value = F.col(identifier(field.name))
    if not isinstance(field.dataType, AtomicType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 8
