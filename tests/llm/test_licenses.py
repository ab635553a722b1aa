"""Tests for template automata, checked against regular expressions, and for license scanning on synthetic notices."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows
from weirhouse.llm.licenses import Template, scan_licenses, load_standard_templates
from weirhouse.llm.templates import Automaton, Span, words_of

# Pairs of template markup and the equivalent regex, in which each letter represents one word.
LEAF_PARTS = [
    ("a", "a"),
    ("b", "b"),
    ('<<var;name="x";max="2">>', ".{0,2}"),
    ('<<var;match="a b|c">>', "(ab|c)"),
]
PARTS = st.recursive(
    st.sampled_from(LEAF_PARTS),
    lambda children: st.lists(children, min_size=1, max_size=3).map(
        lambda parts: (
            f"<<beginOptional>>{join_parts(parts)[0]}<<endOptional>>",
            f"({join_parts(parts)[1]})?",
        )
    ),
    max_leaves=5,
)


def join_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def spans(template, text):
    return list(Automaton(template).spans(words_of(text.encode())))


@given(st.lists(PARTS, max_size=4), st.text("abc", max_size=6))
def test_automaton_accepts_same_inputs_as_regex(parts, letters):
    markup, pattern = join_parts(parts)
    matches = spans(f"open {markup} close", f"open {' '.join(letters)} close")
    assert bool(matches) == bool(re.fullmatch(pattern, letters))


def test_required_text_must_match_ignoring_case_and_punctuation():
    template = '<<beginOptional>>By <<var;name="who">><<endOptional>> Use is <<beginOptional>>now<<endOptional>> free.'
    assert spans(template, "so, by Some Body: USE -- is now free; use is free") == [
        Span(1, 8, 5),
        Span(8, 11, 3),
    ]
    assert spans(template, "use is not free, usé is free, use is") == []


@pytest.mark.parametrize(
    "template",
    ["<<beginOptional>>a", "a<<endOptional>>", "a <<other>>", '<<var;name="x">>'],
)
def test_rejects_invalid_markup(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_each_standard_template_matches_only_its_own_label():
    automata = [
        (Automaton(template.wording), template.label)
        for template in load_standard_templates()
    ]
    for label, markup, _ in load_standard_templates():
        substituted = re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r" \1 ", markup)
        words = words_of(
            re.sub(
                "<<.*?>>", " ", re.sub("<<var.*?>>", " someone ", substituted)
            ).encode()
        )
        assert {
            matched_label
            for automaton, matched_label in automata
            if list(automaton.spans(words))
        } == {label}


def test_scan_covers_full_text_and_handles_edge_cases(spark):
    notices = {
        f"{generate_text(1, 50_000)} Licensed under CC BY-NC 4.0.": (
            ["cc-by-nc"],
            5 / 6,
        ),
        "Released under the MIT License. MIT\nlicense": (["mit", "named"], 5 / 6),
        "Released under the MIT Licenses; some rights reserved": ([], 0.0),
    }
    rows = [*edge_case_rows(), *enumerate(notices)]
    scanned_df = scan_licenses(
        documents(spark, rows),
        [Template("named", "mit license"), *load_standard_templates()],
    )
    expected = []
    for doc_id, text in rows:
        labels, score = notices.get(text, ([], 0.0))
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        expected.append((doc_id, len(words), ",".join(labels), score))
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "n_words", "array_join(labels, ',')", "score"),
        expected,
    )
    assert scan_licenses(documents(spark, []), load_standard_templates()).count() == 0
