"""Tests for HTML block parsing, shared token run detection and per-host boilerplate removal."""

from __future__ import annotations

from html.parser import HTMLParser
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_colliding_columns
from tests.support import assert_same_rows
from weirhouse.frames import create_small_df
from weirhouse.llm import html_blocks, main_text
from weirhouse.llm.html_blocks import parse_blocks
from weirhouse.llm.main_text import ExtractionConfig, extract_main_text
from weirhouse.llm.suffix_array import (
    count_streams_per_run,
    max_stream_counts,
    build_suffix_array,
)

TOKENS = st.lists(st.integers(0, 2), max_size=25)
NOTICE = "We keep no records of your visit, and everything on this site is invented."


def paragraphs(seed):
    return [f"Story {seed}", generate_text(seed, 40), generate_text(1000 + seed, 25)]


def unmarked_page(seed):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    article = "".join(f"<div>{text}</div>" for text in paragraphs(seed))
    return f"<div>Home</div><div>About us</div><div>Shop</div><div>Contact</div>{article}<div>{NOTICE} No. {seed}</div>"


def main_texts(*pages):
    return ExtractionConfig().main_texts([tuple(parse_blocks(page)) for page in pages])


@given(TOKENS)
def test_suffix_array_is_sorted_lexicographically(tokens):
    tokens = [*tokens, -1]
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(st.lists(TOKENS, min_size=1, max_size=5), st.integers(1, 5))
def test_shared_runs_match_brute_force_search(streams, min_run):
    texts = ["".join(map(str, stream)) for stream in streams]
    for text, max_counts in zip(
        texts, max_stream_counts([np.array(stream, int) for stream in streams], min_run)
    ):
        stream_counts = [
            sum(text[i : i + min_run] in other for other in texts)
            for i in range(len(text) - min_run + 1)
        ]
        assert max_counts.tolist() == [
            max(stream_counts[max(0, i - min_run + 1) : i + 1], default=1)
            for i in range(len(text))
        ]


@given(
    st.lists(st.lists(st.integers(0, 1) | st.integers(0, 9)), min_size=1),
    st.integers(1, 5),
    st.integers(0, 5),
)
def test_counts_are_exact_at_or_above_min_count(streams, min_run, min_count):
    texts = ["".join(map(str, stream)) for stream in streams]
    runs = [text[i : i + min_run] for text in texts for i in range(len(text))]
    counts = count_streams_per_run(
        [np.array(stream, int) for stream in streams], min_run, min_count
    )
    for run, count in zip(runs, counts, strict=True):
        expected_count = (
            sum(run in text for text in texts) if len(run) == min_run else 1
        )
        assert count == expected_count or (count == 1 and expected_count < min_count)


def test_sorts_only_candidate_suffixes_up_to_run_length():
    streams = [
        np.concatenate([np.arange(100), 1000 * page + np.arange(900)])
        for page in range(1, 6)
    ]
    with patch.object(np, "argsort", wraps=np.argsort) as argsort_spy:
        assert count_streams_per_run(streams, 8).tolist() == ([5] * 93 + [1] * 907) * 5
    assert (
        argsort_spy.call_count <= 4
        and max(len(call.args[0]) for call in argsort_spy.call_args_list) <= 5 * 101
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x263A;\n c<br>d<b>e</b><p> <p>f",
            "a &lt; b ☺ c de\n\nf",
        ),
        (
            '<title>t</title><script>x="</p>y"</script><style>p{}</style><!-- c --><![odd[ x ]]>text',
            "text",
        ),
        (
            "<nav>n</nav><p>out<article><header><h1>T</h1>by me</header>body<aside>s</aside></article>",
            "T\n\nbody",
        ),
        (
            '<main><p>body</main><section id="comments"><article>first!</article></section><div>out</div>',
            "body",
        ),
        (
            '<div class="has-sidebar"><p class="ad top">buy<p>body<form>mail</form><div hidden>h</div></div>',
            "body",
        ),
        (
            '<ul><li><a href="/">Home</a><li><a href="/b">B</a></ul><p>see <a href="/">this</a> page',
            "see this page",
        ),
        (
            "<article><p><b>one<p>two</b> three</i></article><footer>f",
            "one\n\ntwo three",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only furniture</nav>", ""),
    ],
)
def test_single_page_extraction_uses_only_markup(html, text):
    assert main_texts(html) == [text]


def test_repeated_and_attributeless_tags_use_fast_paths():
    with (
        patch.object(
            html_blocks, "_DESCRIPTIVE", wraps=html_blocks._DESCRIPTIVE
        ) as regex_spy,
        patch.object(
            HTMLParser,
            "parse_starttag",
            autospec=True,
            side_effect=HTMLParser.parse_starttag,
        ) as starttag_spy,
    ):
        blocks = parse_blocks('<div class="entry"><p>one <b>two</b></p></div>' * 100)
    assert [block.text for block in blocks] == ["one two"] * 100
    assert regex_spy.sub.call_count <= 3 and starttag_spy.call_count == 100


MARKUP = "<p>|</p>|<P>|<p/>|</p >|<li>|<a>|<a href>|</a>|<br>|<nav>|<script>|</script>|<title>|<!--|-->|<|>|<i id='|x| "


@given(st.lists(st.sampled_from(MARKUP.split("|"))).map("".join))
def test_attributeless_tag_fast_path_matches_full_parser(html):
    with patch.object(html_blocks, "_ORDINARY", frozenset()):
        expected = parse_blocks(html)
    assert parse_blocks(html) == expected


def test_removes_notice_in_all_articles_but_keeps_quotation_in_some():
    articles = [
        [*paragraphs(seed), *[generate_text(77, 60)] * (seed < 4)] for seed in range(10)
    ]
    pages = [
        f"<article><p>{'<p>'.join(article)}<p>{NOTICE}</article>"
        for article in articles
    ]
    assert main_texts(*pages) == ["\n\n".join(article) for article in articles]


def test_duplicate_article_is_not_treated_as_boilerplate():
    duplicates = [unmarked_page(0) + f"<div class=ad>offer {i}</div>" for i in range(4)]
    assert (
        main_texts(*duplicates, *map(unmarked_page, range(1, 7)))[:4]
        == ["\n\n".join(paragraphs(0))] * 4
    )


@pytest.mark.parametrize(
    "element, host_pages", [("div", 3), ("div", 40), ("main", 40), ("article", 40)]
)
def test_removes_long_boilerplate_from_short_posts(element, host_pages):
    posts = [generate_text(seed, 20) for seed in range(host_pages)]
    pages = [
        f"<{element}><p>{generate_text(501, 200)}<p>{post}<p>{generate_text(502, 200)}</{element}>"
        for post in posts
    ]
    assert main_texts(*pages) == posts


def test_boilerplate_only_page_yields_empty_text():
    posts = ["", *(generate_text(seed, 20) for seed in range(10))]
    assert main_texts(
        *(f"<p>{generate_text(501, 400)}<p>{post}" for post in posts), "<p>bare"
    ) == [*posts, "bare"]


@pytest.mark.parametrize("element, host_pages", [("div", 4), ("article", 40)])
def test_keeps_repeated_article_when_host_has_no_others(element, host_pages):
    pages = [
        f"<{element}>{generate_text(1, 60)}</{element}><p class=ad>offer {i}"
        for i in range(host_pages)
    ]
    assert main_texts(*pages) == [generate_text(1, 60)] * host_pages


def test_removes_boilerplate_per_host_even_when_sharded(spark):
    rows = [
        (
            n,
            f"https://Big.example.org/{n}",
            unmarked_page(n),
            "\n\n".join(paragraphs(n)),
        )
        for n in range(120)
    ]
    rows += [
        rows[0],
        (
            200,
            "https://other.example.org/",
            f"<p>{NOTICE}<p>own words",
            f"{NOTICE}\n\nown words",
        ),
        (
            201,
            "https://long.example.org/",
            f"<p>{generate_text(5, 80_000)}",
            generate_text(5, 80_000),
        ),
        (202, "https://empty.example.org/", None, ""),
        (203, None, "", ""),
        (None, None, "bare text", "bare text"),
    ]
    pages_df = with_colliding_columns(
        create_small_df(
            spark, rows, "page_id long, url string, html string, text string"
        )
    )
    extracted_df = extract_main_text(pages_df, ExtractionConfig(shard_pages=30))
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def extract_host_texts(spark, pages, config):
    rows = [
        (page_id, f"https://big.example.org/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    extracted_df = extract_main_text(
        create_small_df(spark, rows, "page_id long, url string, html string"), config
    )
    return [row.text for row in sorted(extracted_df.collect())]


@pytest.mark.parametrize(
    "extraction", [ExtractionConfig(), ExtractionConfig(shard_pages=28)]
)
def test_page_frequencies_are_computed_over_entire_host(spark, extraction):
    # The notice appears on exactly 5% of the distinct pages, and the quotation on one page fewer.
    articles = [
        [generate_text(seed, 30), *[generate_text(7777, 20)] * (50 <= seed < 99)]
        for seed in range(1000)
    ]
    pages = [
        "<p>" + "<p>".join([*article, *[NOTICE] * (seed < 50)])
        for seed, article in enumerate(articles)
    ]
    seeds_with_duplicates = [*range(1000), *[50] * 200]
    texts = extract_host_texts(
        spark, [pages[seed] for seed in seeds_with_duplicates], extraction
    )
    assert texts == ["\n\n".join(articles[seed]) for seed in seeds_with_duplicates]


@pytest.mark.parametrize(
    "extraction",
    [ExtractionConfig(shard_pages=100), ExtractionConfig(shard_bytes=1000)],
)
def test_sharding_does_not_change_extracted_text(spark, extraction):
    paragraph_mask = np.random.default_rng(0).random((800, 40)) < np.linspace(
        0.005, 0.08, 40
    )
    pages = [
        "".join(
            f"<p>{generate_text(int(seed), 5 + int(seed) % 20)}"
            for seed in np.flatnonzero(row)
        )
        for row in paragraph_mask
    ]
    assert extract_host_texts(spark, pages, extraction) == main_texts(*pages)


def test_skips_recount_for_shards_that_reported_all_boilerplate(spark):
    call_count = spark.sparkContext.accumulator(0)

    def counted_pages_spy(shard, metadata):
        # This runs on a worker, where the module is not patched, so the call below does not recurse.
        call_count.add(1)
        return main_text._counted_pages(shard, metadata)

    with patch.object(main_text, "_counted_pages", counted_pages_spy):
        texts = extract_host_texts(
            spark, map(unmarked_page, range(600)), ExtractionConfig(shard_pages=200)
        )
    assert texts == ["\n\n".join(paragraphs(seed)) for seed in range(600)]
    assert call_count.value == 3
