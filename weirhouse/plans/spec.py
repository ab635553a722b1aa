"""Transformation specs: JSON objects of SQL fragments that define bronze-to-silver transformations.

The fragments run with the session's privileges and may call its registered functions, so treat specs as code.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.payloads import parse_json, with_pushdown_barrier
from weirhouse.functions.text import utf8_text
from weirhouse.operators.dedup import DEFAULT_WATERMARK_DELAY, drop_repeats, keep_first
from weirhouse.operators.merge import KEY_BUCKET, MergeRule, with_key_bucket
from weirhouse.plans.pruning import prune_schema
from weirhouse.session import NON_ANSI_CONF, overridden
from weirhouse.storage import read_text

logger = logging.getLogger(__name__)

# Spec keys in the order they are applied, mapped to the JSON types of the value and of its items.
SPEC_KEYS: dict[str, tuple[type, type]] = {
    "stream_filter": (list, str),
    "stream_dedup": (list, str),
    "watermark_col": (str, str),
    "explode": (dict, str),
    "pos_explode": (dict, str),
    "select": (list, str),
    "where": (list, str),
    "merge_cols": (list, str),
    "sequence_dict": (dict, bool),
    "sink_filter": (list, str),
}


class SpecError(ValueError):
    """Raised when a spec, schema file or merge file is invalid."""


@dataclass(frozen=True)
class Spec:
    """A parsed transformation spec for streaming or batch DataFrames. Failed casts return null.

    If ``key_buckets`` exceeds 1, the target is partitioned by a hash bucket of the merge key, so that a batch
    rewrites only the buckets containing changed rows. A table's bucket count must never change.
    """

    stream_filter: Sequence[str] = ()
    stream_dedup: Sequence[str] = ()
    watermark_col: str = "timestamp"
    explode: Mapping[str, str] = field(default_factory=dict)
    pos_explode: Mapping[str, str] = field(default_factory=dict)
    select: Sequence[str] = ()
    where: Sequence[str] = ()
    merge_cols: Sequence[str] = ()
    sequence_dict: Mapping[str, bool] = field(default_factory=dict)
    sink_filter: Sequence[str] = ()
    key_buckets: int = 1

    def __post_init__(self) -> None:
        if self.merge_cols and not self.sequence_dict:
            raise SpecError(
                "merge_cols needs a sequence_dict to choose among the rows of one key"
            )
        for aliases in self.pos_explode.values():
            if aliases.count(";") != 1:
                raise SpecError(
                    f"A pos_explode entry must read 'position;name', not {aliases!r}"
                )

    @classmethod
    def parse(cls, text: str) -> Spec:
        """Parse a spec from JSON. Empty entries are treated as unset, and unknown keys are ignored with a warning."""
        try:
            entries = json.loads(text)
        except json.JSONDecodeError as error:
            raise SpecError(f"The spec is not JSON: {error}") from error
        if not isinstance(entries, dict):
            raise SpecError("The spec is not a JSON object")
        if unknown_keys := sorted(entries.keys() - SPEC_KEYS):
            logger.warning("Ignoring unknown spec keys: %s", ", ".join(unknown_keys))
        entries = {key: entries[key] for key in SPEC_KEYS if entries.get(key)}
        for key, entry in entries.items():
            container_type, item_type = SPEC_KEYS[key]
            items = entry.values() if isinstance(entry, dict) else entry
            if not (
                isinstance(entry, container_type)
                and all(isinstance(item, item_type) for item in items)
            ):
                raise SpecError(f"The spec's {key} has the wrong type: {entry!r}")
        return cls(**entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Spec:
        """Load a spec from a file."""
        return cls.parse(read_text(spark, path))

    def apply(
        self,
        df: DataFrame,
        payload_schema: StructType | None = None,
        *,
        watermark_delay: str = DEFAULT_WATERMARK_DELAY,
        expire_keys: bool = False,
    ) -> DataFrame:
        """Filter, deduplicate, parse, explode, posexplode, project and filter again, in that order.

        If ``df`` has a ``value`` column, add ``payload``: parsed with ``payload_schema``, or else decoded as text.
        """
        with overridden(df.sparkSession, NON_ANSI_CONF):
            for condition in self.stream_filter:
                df = df.where(condition)
        if self.stream_dedup:
            df = drop_repeats(
                df, self.stream_dedup, self.watermark_col, watermark_delay, expire_keys
            )
        if payload_schema is not None:
            df = with_pushdown_barrier(
                df,
                "payload",
                parse_json(F.col("value"), self.fields_read(payload_schema)),
            )
        elif "value" in df.columns:
            df = df.withColumn("payload", utf8_text(F.col("value")))
        return self.shape(df)

    def fields_read(self, payload_schema: StructType) -> StructType:
        """Prune the payload schema to the fields the spec may read. Without ``select``, return the full schema."""
        if not self.select:
            return payload_schema
        pos_exploded_arrays = [
            (array_expr, aliases.split(";")[1].strip())
            for array_expr, aliases in self.pos_explode.items()
        ]
        exploded_arrays = [*self.explode.items(), *pos_exploded_arrays]
        return prune_schema(
            "payload", payload_schema, exploded_arrays, [*self.select, *self.where]
        )

    def shape(self, df: DataFrame) -> DataFrame:
        """Apply the post-parsing steps to a DataFrame that already has its ``payload`` column."""
        with overridden(df.sparkSession, NON_ANSI_CONF):
            for array_expr, alias in self.explode.items():
                df = df.withColumn(alias, F.explode(F.expr(array_expr)))
            for array_expr, aliases in self.pos_explode.items():
                df = df.select(
                    "*",
                    F.posexplode(F.expr(array_expr)).alias(
                        *map(str.strip, aliases.split(";"))
                    ),
                )
            if self.select:
                df = df.selectExpr(*self.select)
            for condition in self.where:
                df = df.where(condition)
        return with_key_bucket(df, self.merge_cols, self.key_buckets)

    @property
    def bucket_columns(self) -> list[str]:
        """A list containing the key bucket column, or an empty list if bucketing is disabled."""
        return [KEY_BUCKET] if self.key_buckets > 1 else []

    def winners(
        self, batch_df: DataFrame, tiebreakers: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate by merge key, keeping the first row by ``sequence_dict``, then ``tiebreakers`` descending."""
        tiebreak_order = {
            sort_expr: False
            for sort_expr in tiebreakers
            if sort_expr not in self.sequence_dict
        }
        return keep_first(
            batch_df, self.merge_cols, {**self.sequence_dict, **tiebreak_order}
        )

    def upsert_rule(self) -> MergeRule:
        """Build the default upsert rule, used when no custom merge is given."""
        return MergeRule.upsert(
            [*self.merge_cols, *self.bucket_columns],
            self.sequence_dict,
            self.sink_filter,
        )


def load_payload_schema(spark: SparkSession, path: str) -> StructType:
    """Load a schema in Spark's JSON format from a ``.json`` file."""
    if not path.endswith(".json"):
        raise SpecError(f"The name of a schema file must end in .json: {path}")
    schema_json = read_text(spark, path)
    try:
        return StructType.fromJson(json.loads(schema_json))
    except (ValueError, KeyError, TypeError) as error:
        raise SpecError(f"{path} is not a Spark schema: {error}") from error
