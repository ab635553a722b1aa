"""Tests for SimHash, the vantage-point tree join and connected components against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    edge_case_rows,
    measure_peak_memory,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.llm.components import connected_components
from weirhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from weirhouse.llm.vantage import HammingBound, VantageTree, find_spanning_edges
from weirhouse.operators.lookup import write_snapshot


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    unsigned = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def near_pairs(fingerprints, radius):
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    ]


@given(st.text("aAbÉé \t\n\x0b\x1c\u00a0😀", max_size=60))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("words", range(7))
@pytest.mark.parametrize(
    "word_length, gap", [(1, 70_000), (70_000, 1), (32_768, 1), (32_767, 1)]
)
def test_shingles_span_long_words_and_whitespace_runs(words, word_length, gap):
    text = "".join(letter * word_length + " " * gap for letter in "aBcdefg"[:words])
    assert fingerprint(text.encode()) == reference_fingerprint(text)


def test_fingerprint_peak_memory_is_below_input_size_for_long_text():
    text = f"{generate_text(0, 1000)} ".encode() * 600
    assert measure_peak_memory(lambda: fingerprint(text)) < len(text)


def test_triangle_inequality_prunes_most_leaves_without_missing_matches():
    points = np.unique(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    tree = VantageTree(points, [HammingBound(~np.uint64(0), 1)], 50)
    visits = list(tree.route(points ^ np.uint64(1 << 17), overlap=True))
    assert all(
        np.isin(tree.leaves[leaf], queries).all() for leaf, queries in visits
    ) and len(visits) == len(tree.leaves)
    assert sum(len(queries) for _, queries in visits) < 0.03 * len(points) * len(
        tree.leaves
    )


@pytest.mark.parametrize("radius", [1, 4, 6])
def test_sharded_spanning_edges_preserve_connected_components(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(900):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2))),
        }
    fingerprints |= {
        base ^ rng.getrandbits(24) & rng.getrandbits(24) for _ in range(900)
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    snapshot = write_snapshot(
        create_small_df(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        "test",
    )
    edges = collect_rows(find_spanning_edges(snapshot, radius, shard_size=300))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, radius)
    )


def test_connected_components_resolves_chain_and_star_over_multiple_passes(spark):
    edges = [
        *((n, n + 1) for n in range(200)),
        *((1500, n) for n in range(1000, 2000)),
        (5000, 5001),
    ]
    labels = dict(
        collect_rows(
            connected_components(
                create_small_df(spark, edges, "left long, right long"), 70
            ).rows
        )
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert (
        len(set(labels.values()))
        == len({(labels[node], component) for node, component in expected.items()})
        == 3
    )


def test_near_duplicate_grouping_and_removal_handle_edge_cases(spark):
    original = generate_text(0, 1500)
    rows = [
        *edge_case_rows(),
        *((n, generate_text(n, 80)) for n in range(1, 40)),
        *((100 + n, original.upper()) for n in range(40)),
    ]
    rows += [(200 + n, f"{original} {generate_text(n, n)}") for n in range(30)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(fingerprints, near_pairs(fingerprints, 4))
    min_doc_ids = {}
    for (doc_id, _), value in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0] or 0)
    ):
        min_doc_ids.setdefault(groups[value], doc_id)
    assert len(min_doc_ids) < len(set(fingerprints))

    df = documents(spark, rows)
    expected = [
        (doc_id, value, min_doc_ids[groups[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert_same_rows(near_duplicate_groups(df), expected)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted(
        (groups[reference_fingerprint(row[1])], row[0])
        for row in collect_rows(deduped_df)
    ) == sorted(min_doc_ids.items())


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
