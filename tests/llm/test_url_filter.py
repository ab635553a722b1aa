"""Tests for URL rules, and for the character n-gram models against a pure-Python reference."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tests.llm.support import generate_text, with_colliding_columns
from tests.support import assert_same_rows, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.llm.url_filter import ALLOW, BLOCK, Rule, UrlModels, classify_urls

RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "com", "/"),
]


def pages(spark, rows):
    return with_colliding_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )


def reference_margin(examples, url, order=2, min_count=3):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            ([padded[i - n : i] for n in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts = {ALLOW: defaultdict(Counter), BLOCK: defaultdict(Counter)}
    for text, label in examples:
        for contexts, char in extract_ngrams(text):
            for context in contexts:
                counts[label][context][char] += 1

    def probability(label, contexts, char):
        result = 1 / 256
        for context in contexts:
            char_counts = counts[label][context]
            if (
                char_counts
                and counts[ALLOW][context].total() + counts[BLOCK][context].total()
                >= min_count
            ):
                result = (char_counts[char] + len(char_counts) * result) / (
                    char_counts.total() + len(char_counts)
                )
        return result

    return sum(
        math.log(probability(ALLOW, *ngram) / probability(BLOCK, *ngram))
        for ngram in extract_ngrams(url)
    ) / (len(url) + 1)


def test_margins_match_reference_implementation(spark):
    examples = [
        *((generate_text(n, 3), ALLOW) for n in range(20)),
        *((f"win-{n}-😀", BLOCK) for n in range(20)),
    ]
    urls = ["", "ta ko", "win-7-😀😀", "unseen\n", generate_text(99, 500)]
    models = UrlModels.fit(
        create_small_df(spark, examples, "url string, verdict string"), order=2
    )
    margins_df = models.margins(
        create_small_df(spark, list(enumerate(urls)), "url_id long, url string")
    )
    assert_same_rows(
        margins_df,
        [(url_id, reference_margin(examples, url)) for url_id, url in enumerate(urls)],
    )


def test_classify_urls_applies_rules_and_falls_back_to_models(spark):
    training_urls = [
        f"https://{generate_text(n, 1)}.example.org/library/essay-{n}"
        for n in range(80)
    ]
    training_urls += [
        f"http://win-casino{n}.example.com/jackpot?bet={n}" for n in range(80)
    ]
    cases = {
        "HTTP://Blog.EXAMPLE.org/es/Uno?x=/#y": (
            "blog.example.org",
            "/es/Uno",
            "example.org/es/",
            BLOCK,
        ),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
        "http://win-casino1.example.org/jackpot?bet=1": (
            "win-casino1.example.org",
            "/jackpot",
            "org/",
            ALLOW,
        ),
        "https://ta.example.net/library/essay-500": (
            "ta.example.net",
            "/library/essay-500",
            None,
            ALLOW,
        ),
        "http://win-casino500.example.net/jackpot?bet=5": (
            "win-casino500.example.net",
            "/jackpot",
            None,
            BLOCK,
        ),
        "x://É.org?to=http://example.com/": ("É.org", "", None),
        "https://example.net/"
        + "ab" * 30_000: ("example.net", "/" + "ab" * 30_000, None),
        "example.org/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [
        *enumerate([*training_urls, *cases]),
        (0, training_urls[0]),
        (None, training_urls[0]),
    ]
    classified_rows = collect_rows(classify_urls(pages(spark, rows), RULES))
    assert Counter((row[0], row[5]) for row in classified_rows) == Counter(rows)
    for _, *actual, url, acceptance in classified_rows:
        expected = cases.get(url, ())
        assert (
            tuple(actual[: len(expected)]) == expected
            and actual[3] in (ALLOW, BLOCK)
            and 0 <= acceptance <= 1
        )


def test_classify_urls_defaults_to_allow_without_training_data(spark):
    assert classify_urls(pages(spark, []), RULES).count() == 0
    classified_df = classify_urls(pages(spark, [(1, "https://example.net/")]), [])
    assert collect_rows(classified_df.select("rule", "verdict", "acceptance")) == [
        (None, ALLOW, 0.5)
    ]
