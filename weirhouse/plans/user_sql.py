"""User-supplied SQL files that override the default write.

In these files ``@silver_table`` refers to the target and ``@temp_table`` to the batch. A ``MERGE INTO``
statement is parsed by Spark's parser into a :class:`MergeRule`, so it also runs on Parquet tables.
An ``INSERT INTO`` is rewritten as a merge whose condition never matches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from weirhouse.operators.merge import MergeClause, MergeRule, MatchType
from weirhouse.plans.spec import SpecError

TARGET_PLACEHOLDER = "silver_table"
SOURCE_PLACEHOLDER = "temp_table"

_SUBQUERY_PREFIX = "_subquery_"
_INSERT_PATTERN = re.compile(
    rf"(?is)(?:\s|--[^\n]*\n|/\*.*?\*/)*INSERT\s+INTO\s+(?:TABLE\s+)?@{TARGET_PLACEHOLDER}\b\s*"
    r"(?:\((?P<columns>[\w`\s,]+)\)|(?P<by_name>BY\s+NAME))?(?P<query>.*?)[\s;]*"
)


@contextmanager
def placeholders(
    batch: DataFrame, stored: DataFrame | None = None
) -> Iterator[Callable[[str], str]]:
    """Yield a function that replaces SQL placeholders with temp views of ``batch`` and the ``stored`` target rows.

    The views are dropped on exit.
    """
    views = {}
    with ExitStack() as stack:
        for placeholder, df in {
            SOURCE_PLACEHOLDER: batch,
            TARGET_PLACEHOLDER: stored,
        }.items():
            if df is not None:
                # Use a global temp view because a micro-batch has its own session.
                view_name = f"{placeholder}_{uuid.uuid4().hex}"
                df.createGlobalTempView(view_name)
                stack.callback(batch.sparkSession.catalog.dropGlobalTempView, view_name)
                views[f"@{placeholder}"] = f"global_temp.{view_name}"
        yield partial(re.sub, "|".join(views), lambda match: views[match[0]])


def run_query(sql: str, batch: DataFrame) -> DataFrame:
    """Run a ``SELECT`` over a batch."""
    with placeholders(batch) as substitute:
        return batch.sparkSession.sql(substitute(sql))


def parse_merge(spark: SparkSession, sql: str, keys: Sequence[str]) -> MergeRule:
    """The rule of a ``MERGE INTO @silver_table`` or ``INSERT INTO @silver_table`` statement.

    The batch will have one row per ``keys``. Subqueries see the target as it was before the batch.
    """
    if insert_match := _INSERT_PATTERN.fullmatch(sql):
        # UNION ALL resolves columns by position and takes their names from its first query, matching INSERT semantics.
        union_prefix = (
            ""
            if insert_match["by_name"]
            else f"SELECT {insert_match['columns'] or '*'} FROM @{TARGET_PLACEHOLDER} WHERE false UNION ALL"
        )
        query = f"{union_prefix} ({insert_match['query']}\n)"
        sql = f"MERGE INTO @{TARGET_PLACEHOLDER} USING ({query}) ON false WHEN NOT MATCHED THEN INSERT *"
    sql, source_queries = _extract_subqueries(
        spark, sql, r"\bUSING\s*\(", f"USING @{SOURCE_PLACEHOLDER} "
    )
    sql, subqueries = _extract_subqueries(
        spark, sql, r"\((?=\s*(?:SELECT|WITH|FROM|--|/\*))", f"({_SUBQUERY_PREFIX}{{}})"
    )

    def restore_subquery(match: re.Match) -> str:
        subquery = subqueries[int(match[2])]
        return match[1] + subquery if match[1] else f"({subquery})"

    rule = _build_merge_rule(
        spark, sql, keys, source_queries[0] if source_queries else None
    )
    return rule.reworded(
        partial(
            re.sub,
            rf"(?i)(\bIN \(|\bEXISTS\()?{_SUBQUERY_PREFIX}(\d+)",
            restore_subquery,
        )
    )


def _build_merge_rule(
    spark: SparkSession, sql: str, keys: Sequence[str], source_query: str | None
) -> MergeRule:
    try:
        plan = _parse_plan(spark, sql)
    except ParseException as error:
        raise SpecError(f"The merge file is not valid SQL: {error}") from error
    if plan.nodeName() != "MergeIntoTable":
        raise SpecError(
            "The merge file must hold one MERGE INTO or INSERT INTO statement"
        )

    actions_by_match_type: dict[MatchType, JavaObject] = {
        "MATCHED": plan.matchedActions(),
        "NOT MATCHED": plan.notMatchedActions(),
        "NOT MATCHED BY SOURCE": plan.notMatchedBySourceActions(),
    }
    aliases = _get_relation_alias(
        plan.targetTable(), TARGET_PLACEHOLDER
    ), _get_relation_alias(plan.sourceTable(), SOURCE_PLACEHOLDER)
    equalities = list(_iter_equality_operands(plan.mergeCondition()))
    joins_on_keys = all(
        {f"{alias}.{key}".lower() for alias in aliases} in equalities for key in keys
    )
    return MergeRule(
        _expression_to_sql(plan.mergeCondition()),
        [
            _build_merge_clause(match_type, action)
            for match_type, actions in actions_by_match_type.items()
            for action in _iter_scala_seq(actions)
        ],
        keys if joins_on_keys and source_query is None else (),
        *aliases,
        source_query,
    )


def _parse_plan(spark: SparkSession, sql: str) -> JavaObject:
    statement = sql.replace(f"@{TARGET_PLACEHOLDER}", TARGET_PLACEHOLDER).replace(
        f"@{SOURCE_PLACEHOLDER}", SOURCE_PLACEHOLDER
    )
    return spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)


def _extract_subqueries(
    spark: SparkSession, sql: str, start_pattern: str, replacement: str
) -> tuple[str, list[str]]:
    """Extract each subquery between ``start_pattern`` and its closing parenthesis.

    Return the SQL with ``replacement``, formatted with the subquery's index, in place of each one, along with the
    subqueries. Spark cannot convert a parsed query back to SQL, so their original text is preserved.
    """
    subqueries, position = [], 0
    while start_match := re.compile(start_pattern, re.IGNORECASE).search(sql, position):
        position = start_match.start() + 1
        for end_match in re.compile(r"\)").finditer(sql, start_match.end()):
            subquery = sql[start_match.end() : end_match.start()]
            rewritten_sql = (
                sql[: start_match.start()]
                + replacement.format(len(subqueries))
                + sql[end_match.end() :]
            )
            # If the SQL still parses with invalid tokens here, the match is inside a comment or string literal.
            probe_sql = f"{sql[: start_match.start()]} ? ? ? {sql[end_match.end() :]}"
            if (
                _is_parsable(spark, f"SELECT * FROM ({subquery})")
                and _is_parsable(spark, rewritten_sql)
                and not _is_parsable(spark, probe_sql)
            ):
                sql = rewritten_sql
                subqueries.append(subquery)
                break
    return sql, subqueries


def _is_parsable(spark: SparkSession, sql: str) -> bool:
    with suppress(ParseException):
        return _parse_plan(spark, sql) is not None
    return False


def _iter_equality_operands(condition: JavaObject) -> Iterator[set[str]]:
    """Yield the lowercased operands of each equality predicate in a conjunction."""
    if condition.nodeName() == "And":
        for child in _iter_scala_seq(condition.children()):
            yield from _iter_equality_operands(child)
    elif condition.nodeName() == "EqualTo":
        yield {
            operand.sql().lower() for operand in _iter_scala_seq(condition.children())
        }


def _build_merge_clause(match_type: MatchType, action: JavaObject) -> MergeClause:
    action_type = action.nodeName().removesuffix("Action")
    condition = (
        _expression_to_sql(action.condition().get())
        if action.condition().isDefined()
        else "true"
    )
    assignments = None
    if action_type in ("Update", "Insert"):
        assignments = {
            assignment.key().nameParts().last(): _expression_to_sql(assignment.value())
            for assignment in _iter_scala_seq(action.assignments())
        }
    return MergeClause(
        match_type, action_type.removesuffix("Star").upper(), condition, assignments
    )


def _expression_to_sql(expression: JavaObject) -> str:
    """Convert an expression to SQL. Reject ``ILIKE`` with a custom escape character, which Spark would drop."""
    stack = [expression]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ILike" and node.escapeChar() != "\\":
            raise SpecError(
                "A merge clause cannot use ILIKE with ESCAPE; use lower() and LIKE instead"
            )
        stack += _iter_scala_seq(node.children())
    return expression.sql()


def _get_relation_alias(relation: JavaObject, placeholder: str) -> str:
    """Return a relation's alias, or its name if unaliased. The relation must refer to ``placeholder``."""
    alias = placeholder
    if relation.nodeName() == "SubqueryAlias":
        alias = relation.alias()
        relation = relation.child()
    if relation.nodeName() != "UnresolvedRelation" or relation.name() != placeholder:
        raise SpecError(f"The merge must name @{placeholder} here, not another table")
    return alias


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
