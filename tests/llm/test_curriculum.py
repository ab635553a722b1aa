"""Tests for curriculum mixing, checked against iterative budget redistribution and numerical integration."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import collect_rows
from weirhouse.frames import create_small_df
from weirhouse.llm.curriculum import allocate_documents, mix, word_count

SCHEDULES = {
    "rising": [0.0, 4.0],
    "peaked": [1.0, 3.0, 0.0, 0.0, 2.0],
    "scarce": [9.0, 9.0],
    None: [12.0, 2.0],
}
ROWS = [
    *edge_case_rows(),
    *(
        (n, generate_text(n, 50 + n % 200), "rising" if n % 3 else "peaked")
        for n in range(600)
    ),
    *((1000 + n, generate_text(n, 20), "scarce") for n in range(5)),
    (2000, "left out", "unscheduled"),
]


def allocation_args(spark):
    schedules_df = create_small_df(
        spark, list(SCHEDULES.items()), "source string, weights array<double>"
    )
    return schedules_df, word_count("text"), 1.5, 2


def cumulative_weight(weights, position):
    grid = np.linspace(0, position, 2001)
    return np.trapezoid(np.interp(grid, np.linspace(0, 1, len(weights)), weights), grid)


def reference_targets(sizes, weights):
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if s not in capped and weight * scale > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: weight * scale for source, weight in weights.items()
            } | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def allotted(spark):
    return (
        allocate_documents(documents(spark, ROWS), *allocation_args(spark))
        .toArrow()
        .to_pylist()
    )


def test_source_allocations_are_within_half_a_document_of_capped_targets(allotted):
    sizes, allocated_sizes = Counter(), Counter()
    for row in allotted:
        assert (
            row["size"] == len((row["text"] or "").encode().split())
            and row["key"] == "own key"
        )
        assert row["taken"] == len(row["positions"]) * row["size"] <= 2 * row["size"]
        sizes[row["source"]] += row["size"]
        allocated_sizes[row["source"]] += row["taken"]
    assert len(allotted) == len(ROWS)

    targets = reference_targets(
        sizes,
        {
            source: cumulative_weight(weights, 1)
            for source, weights in SCHEDULES.items()
        },
    )
    assert (
        allocated_sizes["scarce"] == 2 * sizes["scarce"]
        and allocated_sizes["unscheduled"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in allotted if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(allocated_sizes[source] - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_document_midpoints_align_with_cumulative_schedule(allotted):
    for source, weights in SCHEDULES.items():
        source_rows = [row for row in allotted if row["source"] == source]
        positions, sizes = np.array(
            sorted(
                (pos, row["size"]) for row in source_rows for pos in row["positions"]
            )
        ).T
        cumulative_targets = [
            source_rows[0]["target"]
            * cumulative_weight(weights, pos)
            / cumulative_weight(weights, 1)
            for pos in positions
        ]
        assert cumulative_targets == pytest.approx(
            np.cumsum(sizes) - sizes / 2, abs=0.5
        )


def test_mix_is_sorted_by_position_regardless_of_input_partitioning(spark, allotted):
    input_df = documents(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix(input_df, *allocation_args(spark))
    assert mixed_df.columns == input_df.columns
    occurrences = sorted(
        (pos, row["doc_id"], row["text"])
        for row in allotted
        for pos in row["positions"]
    )
    assert [row[:2] for row in collect_rows(mixed_df)] == [
        occurrence[1:] for occurrence in occurrences
    ]


def test_mix_is_empty_without_documents_or_words(spark):
    assert mix(documents(spark, []), *allocation_args(spark)).count() == 0
    allocated_df = allocate_documents(
        documents(spark, [(1, None, "rising")]), *allocation_args(spark)
    )
    assert collect_rows(allocated_df.select("target", "taken")) == [(0.0, 0)]
