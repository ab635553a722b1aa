"""``MERGE`` implemented with joins, for table formats that do not support row-level updates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from weirhouse.functions.quoting import identifier, type_to_sql

MatchType = Literal["MATCHED", "NOT MATCHED", "NOT MATCHED BY SOURCE"]

KEY_BUCKET = "key_bucket"

_MATCH_CONDITIONS = {
    "MATCHED": "_stored AND _incoming",
    "NOT MATCHED": "_stored IS NULL",
    "NOT MATCHED BY SOURCE": "_incoming IS NULL",
}


@dataclass(frozen=True)
class MergeClause:
    """A single ``WHEN`` clause. ``values`` maps columns to SQL expressions; ``None`` uses the source columns."""

    situation: MatchType
    action: Literal["UPDATE", "DELETE", "INSERT"]
    condition: str = "true"
    values: Mapping[str, str] | None = None

    def assignments(
        self, source_alias: str, source_columns: Sequence[str]
    ) -> dict[str, str]:
        """Return the SQL expression for each assigned column, keyed by lowercase column name."""
        if self.action == "DELETE":
            return {}
        if self.values is None:
            return {
                name.lower(): identifier(source_alias, name) for name in source_columns
            }
        return {name.lower(): sql for name, sql in self.values.items()}

    def to_sql(self) -> str:
        """Render the clause as SQL."""
        if self.action == "DELETE":
            action_sql = "DELETE"
        elif self.values is None:
            action_sql = "UPDATE SET *" if self.action == "UPDATE" else "INSERT *"
        elif self.action == "UPDATE":
            action_sql = "UPDATE SET " + ", ".join(
                f"{identifier(name)} = {sql}" for name, sql in self.values.items()
            )
        else:
            action_sql = f"INSERT ({', '.join(map(identifier, self.values))}) VALUES ({', '.join(self.values.values())})"
        return f"WHEN {self.situation} AND ({self.condition}) THEN {action_sql}"


@dataclass(frozen=True)
class MergeRule:
    """The join condition and clauses of a merge. The first clause that matches a row is applied.

    As in SQL, ``on`` must match each target row to at most one source row. Setting ``keys`` declares that the
    source is unique on them and that ``on`` requires them to be equal, which skips the cardinality check and enables
    partition pruning. ``source_query`` is an optional user-supplied ``SELECT`` that derives the changes from a batch.
    """

    on: str
    clauses: Sequence[MergeClause]
    keys: Sequence[str] = ()
    target_alias: str = "t"
    source_alias: str = "s"
    source_query: str | None = None

    @classmethod
    def on_keys(
        cls, keys: Sequence[str], *clauses: MergeClause, sink_filter: Sequence[str] = ()
    ) -> MergeRule:
        """Build a rule that matches on key equality, so null keys never match.

        Each ``sink_filter`` predicate must start with a target column. A target row that fails a predicate is not
        matched, and a source row with the same key is treated as new.
        """
        conditions = [f"s.{identifier(key)} = t.{identifier(key)}" for key in keys]
        conditions += [f"(t.{predicate.strip()})" for predicate in sink_filter]
        return cls(" AND ".join(conditions), clauses, keys)

    @classmethod
    def upsert(
        cls,
        keys: Sequence[str],
        sequence: Mapping[str, bool] | None = None,
        sink_filter: Sequence[str] = (),
    ) -> MergeRule:
        """Build a rule that inserts new keys and updates matched rows if every sequence column allows it.

        The source value must be strictly less than the target's for an ascending column, and greater than or
        equal to it for a descending one. A null on either side blocks the update.
        """
        update_conditions = [
            f"s.{column} < t.{column}" if ascending else f"s.{column} >= t.{column}"
            for column, ascending in (sequence or {}).items()
        ]
        update = MergeClause(
            "MATCHED", "UPDATE", " AND ".join(update_conditions) or "true"
        )
        return cls.on_keys(
            keys, update, MergeClause("NOT MATCHED", "INSERT"), sink_filter=sink_filter
        )

    @classmethod
    def insert_only(
        cls, keys: Sequence[str], sink_filter: Sequence[str] = ()
    ) -> MergeRule:
        """Build a rule that inserts new keys and leaves existing rows unchanged."""
        return cls.on_keys(
            keys, MergeClause("NOT MATCHED", "INSERT"), sink_filter=sink_filter
        )

    @property
    def situations(self) -> set[MatchType]:
        """The match types covered by the rule's clauses."""
        return {clause.situation for clause in self.clauses}

    def reworded(self, rewrite_sql: Callable[[str], str]) -> MergeRule:
        """Return a copy of the rule with ``rewrite_sql`` applied to every SQL fragment."""

        def rewrite_clause(clause: MergeClause) -> MergeClause:
            values = clause.values and {
                name: rewrite_sql(sql) for name, sql in clause.values.items()
            }
            return replace(
                clause, condition=rewrite_sql(clause.condition), values=values
            )

        query = self.source_query and rewrite_sql(self.source_query)
        return replace(
            self,
            on=rewrite_sql(self.on),
            clauses=list(map(rewrite_clause, self.clauses)),
            source_query=query,
        )

    def to_sql(self, target: str, source: str) -> str:
        """Render the rule as a ``MERGE INTO`` statement over the given relations."""
        header = (
            f"MERGE INTO {target} {identifier(self.target_alias)} "
            f"USING {source} {identifier(self.source_alias)} ON {self.on}"
        )
        return " ".join([header, *(clause.to_sql() for clause in self.clauses)])


def merge(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the merged target, computed with a single full outer join.

    That join shuffles both sides and cannot be split on skew. For a large target, use the union of
    :func:`get_retained_rows` and :func:`get_inserted_rows` instead.
    """
    return _apply_clauses(target, changes, rule, "full_outer")


def get_retained_rows(
    target: DataFrame, changes: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the target rows after updates and deletes. The target is not shuffled if ``changes`` is small."""
    return _apply_clauses(target, changes, rule, "left_outer")


def get_inserted_rows(
    target: DataFrame,
    changes: DataFrame,
    rule: MergeRule,
    *,
    small_target: bool = False,
) -> DataFrame:
    """Return the rows that the merge inserts. Only the target columns in the join condition are read."""
    source = changes.alias(rule.source_alias)
    if small_target or not rule.keys:
        unmatched = source.join(
            target.alias(rule.target_alias), F.expr(rule.on), "left_anti"
        )
    else:
        # Unlike an anti join, an inner join can broadcast a small source and split skewed target keys.
        keys = {
            f"_key_{index}": identifier(rule.source_alias, name)
            for index, name in enumerate(rule.keys)
        }
        matched_keys = (
            _join_changes(target, changes, rule, "inner")
            .select(*keys.values())
            .toDF(*keys)
            .distinct()
        )
        join_condition = " AND ".join(
            f"{source_col} = {key_alias}" for key_alias, source_col in keys.items()
        )
        unmatched = source.join(matched_keys, F.expr(join_condition), "left_anti")
    return _apply_clauses(target.where("false"), unmatched, rule, "right_outer")


def get_changed_rows(
    target: DataFrame, changes: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the target rows that a matching source row would update or delete."""
    predicate = (
        " OR ".join(
            _test(clause) for clause in rule.clauses if clause.situation == "MATCHED"
        )
        or "false"
    )
    matched = _join_changes(target, changes, rule, "inner").where(predicate)
    return matched.select(
        *(identifier(rule.target_alias, name) for name in target.columns)
    )


def validate_merge_cardinality(
    target: DataFrame, changes: DataFrame, rule: MergeRule
) -> None:
    """Raise ``ValueError`` if multiple source rows match the same target row. Skipped if the rule declares keys."""
    if (
        not rule.keys
        and len(
            {
                _join_changes(target, changes, rule, how).count()
                for how in ("inner", "left_semi")
            }
        )
        > 1
    ):
        raise ValueError("Several changes match the same stored row")


def with_key_bucket(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add ``key_bucket``, a hash partition column for keyed tables with no date column. No-op for a single bucket."""
    if buckets == 1:
        return rows
    return rows.withColumn(
        KEY_BUCKET, F.pmod(F.xxhash64(*map(identifier, keys)), F.lit(buckets))
    )


def preview_merge(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Join target and source rows under the rule's aliases, and add the ``action`` that a merge would take.

    The action is ``insert``, ``update`` or ``delete`` where a clause applies, and ``untouched`` for a target row
    with no source match. A source row that matches no clause is ``blocked`` if a condition evaluated to null,
    and ``stale`` otherwise.
    """
    action_cases = [
        f"WHEN {_test(clause)} THEN '{clause.action.lower()}'"
        for clause in rule.clauses
    ]
    blocked_cases = [
        f"WHEN {_MATCH_CONDITIONS[clause.situation]} AND ({clause.condition}) IS NULL THEN 'blocked'"
        for clause in rule.clauses
    ]
    action_sql = " ".join(
        [
            "CASE",
            *action_cases,
            "WHEN _incoming IS NULL THEN 'untouched'",
            *blocked_cases,
            "ELSE 'stale' END",
        ]
    )
    return (
        _join_changes(target, changes, rule, "full_outer")
        .withColumn("action", F.expr(action_sql))
        .drop("_stored", "_incoming")
    )


def _join_changes(
    target: DataFrame, changes: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    """Join target and source, adding flags that distinguish a missing side from an all-null row."""
    flagged_target = target.selectExpr("*", "true AS _stored").alias(rule.target_alias)
    flagged_source = changes.selectExpr("*", "true AS _incoming").alias(
        rule.source_alias
    )
    return flagged_target.join(flagged_source, F.expr(rule.on), how)


def _test(clause: MergeClause) -> str:
    return f"{_MATCH_CONDITIONS[clause.situation]} AND ({clause.condition})"


def _apply_clauses(
    target: DataFrame, changes: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    """Find the index of the first matching clause for each joined row and compute the resulting target row."""
    indexed_clauses = list(enumerate(rule.clauses))
    assignments = [
        clause.assignments(rule.source_alias, changes.columns)
        for clause in rule.clauses
    ]
    target_columns = {name.lower() for name in target.columns}
    for clause, clause_assignments in zip(rule.clauses, assignments):
        # The source may have extra columns or omit target columns. Both at once suggests a misspelled name.
        unknown_columns = clause_assignments.keys() - target_columns
        if unknown_columns and (
            clause.values is not None or target_columns - clause_assignments.keys()
        ):
            raise ValueError(
                f"The merge target has no column {', '.join(sorted(unknown_columns))}"
            )

    clause_cases = " ".join(
        f"WHEN {_test(clause)} THEN {index}" for index, clause in indexed_clauses
    )
    retain_cases = " ".join(
        f"WHEN {index} THEN {clause.action != 'DELETE'}"
        for index, clause in indexed_clauses
    )
    return (
        _join_changes(target, changes, rule, how)
        .selectExpr("*", f"CASE {clause_cases} END AS _clause")
        .where(f"CASE _clause {retain_cases} ELSE _stored END")
        .selectExpr(
            *(
                _merged_column_sql(field, rule.target_alias, assignments)
                for field in target.schema
            )
        )
    )


def _merged_column_sql(
    field: StructField, target_alias: str, assignments: Sequence[Mapping[str, str]]
) -> str:
    target_col = identifier(target_alias, field.name)
    branches = [
        f"WHEN {index} THEN CAST(({value}) AS {type_to_sql(field.dataType)})"
        for index, clause_assignments in enumerate(assignments)
        if (value := clause_assignments.get(field.name.lower()))
    ]
    return (
        f"CASE _clause {' '.join(branches)} ELSE {target_col} END AS {identifier(field.name)}"
        if branches
        else target_col
    )
