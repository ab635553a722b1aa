"""Tests for merge rules, SQL statement parsing and both join strategies."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.operators.dedup import keep_first
from weirhouse.operators.merge import (
    MergeClause,
    MergeRule,
    get_inserted_rows,
    merge,
    preview_merge,
    get_retained_rows,
)
from weirhouse.plans.spec import SpecError
from weirhouse.plans.user_sql import parse_merge, placeholders, run_query

COLUMNS = "id int, a int, b int, note string"


def merged(spark, target_rows, source_rows, rule):
    """Return the merge result after asserting that all merge strategies produce the same rows."""
    target_df = create_small_df(spark, target_rows, COLUMNS)
    source_df = create_small_df(spark, source_rows, COLUMNS)
    result = merge(target_df, source_df, rule).toArrow()
    for small_target in (False, True):
        inserted_df = get_inserted_rows(
            target_df, source_df, rule, small_target=small_target
        )
        assert_same_rows(
            get_retained_rows(target_df, source_df, rule).union(inserted_df), result
        )
    return result


@pytest.mark.parametrize(("ascending", "replaced"), [(False, {2, 3}), (True, {1})])
def test_upsert_updates_ties_when_descending_and_skips_null_sequences(
    spark, ascending, replaced
):
    target_rows = [
        (key, a, 0, "old") for key, a in {1: 5, 2: 5, 3: 5, 4: None, 5: 5}.items()
    ]
    source_rows = [
        (key, a, 0, None) for key, a in {1: 4, 2: 5, 3: 6, 4: 5, 5: None}.items()
    ]
    expected = [
        new if new[0] in replaced else old for old, new in zip(target_rows, source_rows)
    ]
    assert_same_rows(
        merged(
            spark, target_rows, source_rows, MergeRule.upsert(["id"], {"a": ascending})
        ),
        expected,
    )


def test_upsert_requires_all_sequence_conditions(spark):
    sequence = {"a": False, "b": False}
    old = (1, 1, 5, "old")
    new = (1, 2, 1, "new")
    assert_same_rows(
        keep_first(create_small_df(spark, [old, new], COLUMNS), ["id"], sequence), [new]
    )
    assert_same_rows(
        merged(spark, [old], [new], MergeRule.upsert(["id"], sequence)), [old]
    )


def test_null_keys_never_match_and_all_null_rows_are_preserved(spark):
    target_rows = [(None, 1, 1, "old"), (None,) * 4]
    source_rows = [(None, 2, 2, "new")]
    assert_same_rows(
        merged(spark, target_rows, source_rows, MergeRule.upsert(["id"], {"a": False})),
        target_rows + source_rows,
    )


def test_sink_filter_preserves_excluded_rows_and_reinserts_their_keys(spark):
    target_rows = [
        (1, 0, 0, "live"),
        (1, 0, 1, "live"),
        (2, 0, 0, "closed"),
        (3, 0, 0, None),
    ]
    source_rows = [(key, 9, 9, "new") for key in (1, 2, 3)]
    rule = MergeRule.upsert(["id"], {"a": False}, ["note = 'live' OR t.note = 'new'"])
    assert_same_rows(
        merged(spark, target_rows, source_rows, rule),
        [source_rows[0], *source_rows, *target_rows[2:]],
    )


def test_merge_statement_supports_all_clause_types(spark):
    statement = """
        MERGE INTO @silver_table USING @temp_table AS src ON @silver_table.id <=> src.id  -- null matches null
        WHEN MATCHED AND src.note ILIKE 'IT\\'s gone%' THEN DELETE
        WHEN MATCHED AND src.a BETWEEN 1 AND 5 THEN UPDATE SET @silver_table.a = @silver_table.a + src.a, NOTE = 'sum'
        WHEN MATCHED THEN UPDATE SET *
        WHEN NOT MATCHED AND src.a IS NOT NULL THEN INSERT (id, note) VALUES (src.id, upper(src.note))
        WHEN NOT MATCHED BY SOURCE AND @silver_table.b < 0 THEN DELETE;
    """
    target_rows = [
        (1, 1, 1, "x"),
        (2, 1, 1, "x"),
        (None, 1, 1, "x"),
        (4, 1, 1, "x"),
        (5, 1, -1, "x"),
    ]
    source_rows = [
        (1, 2, 2, "it's gone now"),
        (2, 2, 2, "y"),
        (None, 9, 9, "y"),
        (6, 2, 2, "y"),
        (7, None, 2, "y"),
    ]
    expected = [
        (2, 3, 1, "sum"),
        (None, 9, 9, "y"),
        (4, 1, 1, "x"),
        (6, None, None, "Y"),
    ]
    rule = parse_merge(spark, statement, ["id"])
    assert_same_rows(merged(spark, target_rows, source_rows, rule), expected)
    assert (
        parse_merge(spark, rule.to_sql("@silver_table", "@temp_table"), ["id"]) == rule
    )


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            """MERGE INTO @silver_table t USING @temp_table s ON t.id = s.id
            WHEN MATCHED AND s.a IN (SELECT a + 1 FROM @silver_table) THEN UPDATE SET note = '(SELECT 1)'
            WHEN NOT MATCHED AND EXISTS (SELECT 1 FROM @silver_table o WHERE o.id = s.b)
            THEN INSERT (id, a) VALUES (s.id, (SELECT max(a) FROM @temp_table))""",
            [(1, 1, 1, "(SELECT 1)"), (2, 9, None, None)],
        ),
        (
            "INSERT INTO @silver_table SELECT b, a, id, note FROM @temp_table WHERE a = 9;",
            [(7, 9, 3, "y")],
        ),
        (
            "-- two columns\ninsert into @silver_table (b, id) VALUES (4, 5)",
            [(5, None, 4, None)],
        ),
    ],
)
def test_subqueries_in_clauses_and_inserts(spark, statement, expected):
    target_rows = [(1, 1, 1, "x")]
    source_rows = [(1, 2, 1, "y"), (2, 3, 1, "y"), (3, 9, 7, "y")]
    target_df, batch_df = (
        create_small_df(spark, rows, "id int, a int, b int, note string")
        for rows in (target_rows, source_rows)
    )
    with placeholders(batch_df, target_df) as resolve_placeholders:
        rule = parse_merge(spark, statement, ["id"]).reworded(resolve_placeholders)
        result_df = merge(
            target_df,
            spark.sql(rule.source_query) if rule.source_query else batch_df,
            rule,
        )
    assert_same_rows(
        result_df, target_rows + expected if rule.source_query else expected
    )


@pytest.mark.parametrize(
    "statement",
    [
        "MERGE INTO",
        "DELETE FROM @silver_table",
        "MERGE INTO @silver_table t USING @temp_table s ON NOT t.note ILIKE 'a#_' ESCAPE '#' WHEN MATCHED THEN DELETE",
        "MERGE INTO other t USING @temp_table s ON t.id = s.id WHEN MATCHED THEN DELETE",
    ],
)
def test_rejects_unsupported_statements(spark, statement):
    with pytest.raises(SpecError):
        parse_merge(spark, statement, ["id"])


@pytest.mark.parametrize(
    ("condition", "keys"),
    [
        ("t.a > 0 AND (S.id = t.`id`)", ["id"]),
        ("s.id = t.id OR t.a > 0", ()),
        ("s.a = t.a", ()),
    ],
)
def test_detects_merge_keys_only_when_condition_requires_equality(
    spark, condition, keys
):
    statement = f"MERGE INTO @silver_table t USING @temp_table s ON {condition} WHEN MATCHED THEN DELETE"
    assert parse_merge(spark, statement, ["id"]).keys == keys


def test_rejects_multiple_source_rows_matching_one_target_row(spark, lakehouse):
    table = lakehouse.replace(
        "db.target", create_small_df(spark, [(1, 0, 0, "old")], COLUMNS)
    )
    source_df = create_small_df(spark, [(1, 0, 0, "one"), (2, 0, 0, "other")], COLUMNS)
    with pytest.raises(ValueError, match="Several changes"):
        table.merge(
            source_df, MergeRule("s.a = t.a", [MergeClause("MATCHED", "UPDATE")])
        )


def test_preserves_target_only_columns_and_rejects_unknown_source_columns(spark):
    target_df = create_small_df(spark, [(1, 1, 1, "kept")], COLUMNS)
    rule = MergeRule.upsert(["id"])
    source_df = create_small_df(spark, [(1, 2), (2, 2)], "id int, A int")
    assert_same_rows(
        merge(target_df, source_df, rule), [(1, 2, 1, "kept"), (2, 2, None, None)]
    )
    with pytest.raises(ValueError, match="no column noet"):
        merge(target_df, source_df.selectExpr("*", "'x' AS noet"), rule)


def test_user_query_allows_braces(spark):
    assert (
        run_query("SELECT '{id}' || id FROM @temp_table", spark.range(1)).first()[0]
        == "{id}0"
    )


def test_preview_merge_labels_each_action(spark):
    target_df = create_small_df(
        spark, [(key, 5, 0, "") for key in (1, 2, 3, 4)], COLUMNS
    )
    source_df = create_small_df(
        spark,
        [(key, a, 0, "") for key, a in {1: 5, 2: 4, 3: None, 5: None}.items()],
        COLUMNS,
    )
    actions_df = preview_merge(
        target_df, source_df, MergeRule.upsert(["id"], {"a": False})
    )
    expected = [
        (1, "update"),
        (2, "stale"),
        (3, "blocked"),
        (4, "untouched"),
        (5, "insert"),
    ]
    assert_same_rows(actions_df.selectExpr("coalesce(t.id, s.id)", "action"), expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(0, 99), st.tuples(st.integers(0, 3), st.integers(0, 2)), min_size=6
    )
)
def test_upsert_with_unique_sequence_is_independent_of_batch_boundaries(
    spark, key_and_batch_by_sequence
):
    source_rows = [
        (key, sequence, batch_id, "")
        for sequence, (key, batch_id) in sorted(key_and_batch_by_sequence.items())
    ]
    target_rows = []
    rule = MergeRule.upsert(["id"], {"a": False})
    for batch_id in range(3):
        latest_df = keep_first(
            create_small_df(spark, source_rows, COLUMNS).where(f"b = {batch_id}"),
            ["id"],
            {"a": False},
        )
        target_rows = collect_rows(
            merge(create_small_df(spark, target_rows, COLUMNS), latest_df, rule)
        )
    assert sorted(target_rows) == sorted({row[0]: row for row in source_rows}.values())
