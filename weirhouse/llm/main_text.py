"""Main-text extraction that detects each host's template from content repeated across its pages.

A suffix array over the token streams of a host's pages finds the long token runs that distinct pages share.
Blocks covered by these runs are removed as boilerplate, and unique blocks are kept. Repetition cannot detect
boilerplate that varies between pages, such as adverts and comments, or any boilerplate on a single-page host.
Blocks that the markup identifies as outside the article are therefore dropped as well.

A host too large for one suffix array is split into shards, whose counts are summed before blocks are classified.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from weirhouse.llm.arrays import EncodedWords, lengths_to_offsets, concat_ranges
from weirhouse.llm.html_blocks import ARTICLE, FURNITURE, PLAIN, Block, parse_blocks
from weirhouse.llm.keyed import left_join_lookup
from weirhouse.llm.suffix_array import (
    max_covering_counts,
    count_streams_per_run,
    max_stream_counts,
)
from weirhouse.llm.tasks import arrow_schema, ship_library, sanitize_text
from weirhouse.llm.url_filter import parse_host_and_path
from weirhouse.operators.lookup import write_snapshot

Page = tuple[Block, ...]

_TEXTS_SCHEMA = "page_id long, url string, text string"
_FINGERPRINTS_SCHEMA = "host string, shards long, shard long, fingerprint binary"
_COUNTS_SCHEMA = "host string, shards long, shard long, host_pages long, shard_pages long, run long, sharers long"
_RUN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _Tokens:
    """The tokens of deduplicated pages, with each page's block offset and token offset."""

    pages: list[Page]
    words: EncodedWords
    block_bounds: np.ndarray
    token_bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> _Tokens:
        distinct = list(dict.fromkeys(pages))
        # Prefix each block with its HTML tag so that short template items still add up to long runs.
        tagged = [f"<{block.tag}> {block.text}" for page in distinct for block in page]
        words = EncodedWords.of(pa.array(tagged, pa.large_string()))
        block_bounds = lengths_to_offsets(list(map(len, distinct)))
        return cls(
            distinct,
            words,
            block_bounds,
            lengths_to_offsets(words.lengths)[block_bounds],
        )

    def streams(self) -> list[np.ndarray]:
        return np.split(self.words.codes, self.token_bounds[1:-1])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and hash of each ``length``-token run within a page. Hashes are stable across shards."""
        starts = concat_ranges(
            self.token_bounds[:-1],
            np.maximum(np.diff(self.token_bounds) - length + 1, 0),
        )
        token_hashes = self.words.hashes()[self.words.codes]
        run_hashes = token_hashes.copy()
        for shift in range(1, length):
            run_hashes *= _RUN_MULTIPLIER
            run_hashes[:-shift] += token_hashes[shift:]
        return starts, run_hashes[starts].view(np.int64)

    def find(
        self, target_hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of each matching run and its index in ``target_hashes``, which must be sorted."""
        starts, hashes = self.runs(length)
        indices = np.searchsorted(target_hashes, hashes)
        is_match = (indices < len(target_hashes)) & (
            np.append(target_hashes, 0)[indices] == hashes
        )
        return starts[is_match], indices[is_match]


@dataclass(frozen=True)
class ExtractionConfig:
    """Boilerplate detection thresholds and shard size limits.

    A run of ``min_run`` tokens is boilerplate if it appears on at least ``min_share`` of a host's distinct pages
    and on at least ``min_pages``. Inside a marked-up article, ``article_share`` and ``article_pages`` apply, because
    articles quote each other. A host that exceeds ``shard_pages`` or ``shard_bytes`` is hash-partitioned into shards
    of about that size. These two settings control task size and do not affect the output.

    A run that reaches both ``sitewide_share`` and ``sitewide_pages`` is not treated as a republished article.
    """

    min_run: int = 8
    min_share: float = 0.05
    article_share: float = 0.6
    article_pages: int = 6
    shard_pages: int = 400
    shard_bytes: int = 8 * 2**20
    min_pages: int = 2
    sitewide_share: float = 0.9
    sitewide_pages: int = 3

    def main_texts(self, pages: Sequence[Page]) -> list[str]:
        """Return the main text of each page, given all pages of a host."""
        tokens = _Tokens.of(pages)
        support = np.concatenate(max_stream_counts(tokens.streams(), self.min_run))
        return self._remaining(pages, tokens, support, len(tokens.pages))

    def shard_texts(
        self,
        pages: Sequence[Page],
        run_hashes: np.ndarray,
        page_counts: np.ndarray,
        host_pages: int,
    ) -> list[str]:
        """Return a shard's main texts, given the sorted hashes and page counts of the host's frequent runs."""
        tokens = _Tokens.of(pages)
        starts, run_indices = tokens.find(run_hashes, self.min_run)
        counts_by_start = np.ones(len(tokens.words.codes), np.int64)
        counts_by_start[starts] = page_counts[run_indices]
        return self._remaining(
            pages,
            tokens,
            max_covering_counts(counts_by_start, self.min_run),
            host_pages,
        )

    def _remaining(
        self,
        pages: Sequence[Page],
        tokens: _Tokens,
        support: np.ndarray,
        host_pages: int,
    ) -> list[str]:
        # A block's page count is the highest count reached by over half of its words (the lower median).
        support = np.delete(support, lengths_to_offsets(tokens.words.lengths)[:-1])
        lengths = tokens.words.lengths - 1
        sort_offsets = np.repeat(np.arange(len(lengths)), lengths) * (
            support.max(initial=0) + 1
        )
        page_counts = (np.sort(sort_offsets + support) - sort_offsets)[
            lengths_to_offsets(lengths)[:-1] + (lengths - 1) // 2
        ]
        text_by_page = {
            page: self._unique_text(page, page_counts[start:stop], host_pages)
            for page, start, stop in zip(
                tokens.pages, tokens.block_bounds, tokens.block_bounds[1:]
            )
        }
        return [text_by_page[page] for page in pages]

    def _unique_text(self, page: Page, page_counts: np.ndarray, host_pages: int) -> str:
        zone = max((block.zone for block in page), default=FURNITURE)
        content = [
            (block.text, count)
            for block, count in zip(page, page_counts.tolist())
            if block.zone == zone != FURNITURE
            and not (zone == PLAIN and block.is_links and block.tag != "h1")
        ]
        # Sitewide blocks are boilerplate, however little other content the page has. A page with no other content
        # may be the host's only article, so keep it if it is marked up as one or the host is too small to tell.
        sitewide_threshold = max(
            self.sitewide_share * host_pages,
            self.article_pages if zone == ARTICLE else self.sitewide_pages,
        )
        non_sitewide = [
            (text, count)
            for text, count in content
            if count < max(sitewide_threshold, self.min_pages)
        ]
        if non_sitewide or (zone != ARTICLE and host_pages >= self.article_pages):
            content = non_sitewide
        if not content:
            return ""
        # To preserve articles that the host publishes several times, boilerplate must appear on at least twice as
        # many pages as the least frequent 10% of the text.
        counts, lengths = zip(*sorted((count, len(text)) for text, count in content))
        threshold = max(
            2 * counts[np.searchsorted(np.cumsum(lengths), sum(lengths) / 10)],
            self.min_pages,
        )
        if zone == ARTICLE:
            threshold = max(
                threshold, self.article_pages, self.article_share * host_pages
            )
        return "\n\n".join(
            text
            for text, count in content
            if count < max(threshold, self.min_share * host_pages)
        )


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Remove boilerplate and return one row per page with ``page_id``, ``url`` and ``text``.

    ``text`` holds the retained blocks in order, separated by blank lines. Pages are parsed in full on the map side,
    and only their visible text is shuffled, once. Null or empty HTML, or a page with only boilerplate elements,
    yields an empty text. Pages without a host are treated as one host. Every input row produces an output row, even
    with a null or duplicate id, but identical pages are counted once. Other columns are ignored.
    """
    ship_library(pages.sparkSession)
    host, _ = parse_host_and_path(sanitize_text(F.col("url")))
    pages_with_host = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), host, "html"
    )
    size_ratio = F.greatest(
        F.count("*") / config.shard_pages,
        F.sum(F.octet_length("html")) / config.shard_bytes,
    )
    large_hosts = write_snapshot(
        pages_with_host.groupBy("host")
        .agg(F.ceil(size_ratio).alias("shards"))
        .where("shards > 1"),
        "hosts",
    )

    def parse_html(html: pa.Array) -> pa.Array:
        return pa.array(
            [_serialize_blocks(parse_blocks(page.as_py())) for page in html],
            pa.binary(),
        )

    def extract_host_texts(host_table: pa.Table) -> pa.Table:
        return _with_texts(
            host_table, config.main_texts(_deserialize_pages(host_table))
        )

    blocks = F.arrow_udf(parse_html, "binary")(sanitize_text(F.col("html")))
    parsed = left_join_lookup(pages_with_host, large_hosts, "host").select(
        "page_id", "url", "host", "shards", blocks.alias("blocks")
    )
    texts = (
        parsed.where("shards IS NULL")
        .groupBy("host")
        .applyInArrow(extract_host_texts, _TEXTS_SCHEMA)
    )
    if not large_hosts.row_count:
        return texts
    sharded = parsed.where("shards IS NOT NULL").withColumn(
        "shard", F.pmod(F.xxhash64("page_id", "url"), "shards")
    )
    return texts.union(_extract_sharded_texts(sharded, config))


def _extract_sharded_texts(sharded: DataFrame, config: ExtractionConfig) -> DataFrame:
    """Extract the main texts of sharded hosts, with the same result as a single suffix array per host.

    Counts below half of ``min_share`` cannot affect the result, even when doubled for a republished article. Each
    shard reports the runs that reach a quarter of that share locally, so its unreported runs are below a quarter.
    This gives an upper bound on each run's total, and only candidates that could reach half are counted exactly:
    a shard that did not report every candidate recounts them, including single occurrences. The number of
    candidates scales with page length, not host size.
    """
    host_min_share = config.min_share / 2
    shard_min_share = config.min_share / 4
    min_run = config.min_run
    fingerprints_schema = arrow_schema(_FINGERPRINTS_SCHEMA)
    counts_schema = arrow_schema(_COUNTS_SCHEMA)

    def fingerprint_pages(shard: pa.Table) -> pa.Table:
        return pa.table(
            [shard["host"], shard["shards"], shard["shard"], _fingerprints(shard)],
            schema=fingerprints_schema,
        )

    def build_counts_table(
        shard: pa.Table,
        side_input: pa.Table,
        run_hashes: np.ndarray,
        page_counts: np.ndarray,
    ) -> pa.Table:
        metadata = [shard[name][0] for name in ("host", "shards", "shard")]
        metadata += side_input["host_pages"].drop_null()[0], len(
            side_input["fingerprint"].drop_null()
        )
        return pa.table(
            [
                *(pa.repeat(value, len(run_hashes)) for value in metadata),
                run_hashes,
                page_counts,
            ],
            schema=counts_schema,
        )

    def count_frequent_runs(shard: pa.Table, side_input: pa.Table) -> pa.Table:
        if not (pages := _counted_pages(shard, side_input)):
            return counts_schema.empty_table()
        tokens = _Tokens.of(pages)
        starts, hashes = tokens.runs(min_run)
        min_count = shard_min_share * len(tokens.pages)
        page_counts = count_streams_per_run(tokens.streams(), min_run, min_count)[
            starts
        ]
        is_frequent = page_counts >= min_count
        run_hashes, first_indices = np.unique(hashes[is_frequent], return_index=True)
        return build_counts_table(
            shard, side_input, run_hashes, page_counts[is_frequent][first_indices]
        )

    def recount_candidates(shard: pa.Table, side_input: pa.Table) -> pa.Table:
        run_hashes = np.unique(side_input["run"].drop_null().to_numpy())
        reported = side_input.select(["run", "sharers"]).drop_null()
        if len(reported) == len(run_hashes) > 0:
            return build_counts_table(
                shard,
                side_input,
                reported["run"].to_numpy(),
                reported["sharers"].to_numpy(),
            )
        if not len(run_hashes) or not (pages := _counted_pages(shard, side_input)):
            return counts_schema.empty_table()
        tokens = _Tokens.of(pages)
        starts, run_indices = tokens.find(run_hashes, min_run)
        page_run_keys = np.unique(
            np.searchsorted(tokens.token_bounds, starts, "right") * len(run_hashes)
            + run_indices
        )
        run_indices, page_counts = np.unique(
            page_run_keys % len(run_hashes), return_counts=True
        )
        return build_counts_table(
            shard, side_input, run_hashes[run_indices], page_counts
        )

    def extract_shard_texts(shard: pa.Table, side_input: pa.Table) -> pa.Table:
        if not len(shard):
            return _with_texts(shard, [])
        totals = side_input.select(["run", "sharers"]).drop_null().sort_by("run")
        run_hashes = totals["run"].to_numpy()
        page_counts = totals["sharers"].to_numpy()
        return _with_texts(
            shard,
            config.shard_texts(
                _deserialize_pages(shard),
                run_hashes,
                page_counts,
                side_input["host_pages"][0].as_py(),
            ),
        )

    def apply_per_shard(
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        # Every pass reuses the same shuffle. The side inputs also derive from it, so fresh column ids are needed.
        grouped_pages = sharded.toDF(*sharded.columns).groupBy("host", "shard")
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), side_inputs
        )
        return grouped_pages.cogroup(
            combined.toDF(*combined.columns).groupBy("host", "shard")
        ).applyInArrow(func, schema)

    def select_candidates(shard_counts: DataFrame) -> DataFrame:
        run_window = Window.partitionBy("host", "run")
        upper_bound = F.sum("sharers").over(run_window) + shard_min_share * (
            F.col("host_pages") - F.sum("shard_pages").over(run_window)
        )
        with_bounds = shard_counts.withColumns(
            {
                "most": upper_bound,
                "first": F.min("shard").over(run_window),
                "reporter": F.col("shard"),
            }
        )
        # Route each count back to its shard. The first reporting shard also sends the run hash to all other shards.
        target_shards = F.when(
            F.col("reporter") == F.col("first"), _all_shards()
        ).otherwise(F.array("reporter"))
        routed = with_bounds.where(
            F.col("most") >= host_min_share * F.col("host_pages")
        ).withColumn("shard", F.explode(target_shards))
        return routed.selectExpr(
            "host",
            "shard",
            "host_pages",
            "run",
            "if(shard = reporter, sharers, NULL) AS sharers",
        )

    def aggregate_counts(shard_counts: DataFrame) -> DataFrame:
        totals = shard_counts.groupBy("host", "shards", "host_pages", "run").agg(
            F.sum("sharers").alias("sharers")
        )
        return _replicate_to_shards(
            totals.where(F.col("sharers") >= host_min_share * F.col("host_pages"))
        )

    # Duplicate pages stay spread across shards, and are counted only in the lowest-numbered shard that has a copy.
    fingerprints = sharded.groupBy("host", "shard").applyInArrow(
        fingerprint_pages, _FINGERPRINTS_SCHEMA
    )
    distinct_pages = fingerprints.groupBy("host", "shards", "fingerprint").agg(
        F.min("shard").alias("shard")
    )
    host_sizes = _replicate_to_shards(
        distinct_pages.groupBy("host", "shards").agg(
            F.count("shard").alias("host_pages")
        )
    )
    candidates = select_candidates(
        apply_per_shard(count_frequent_runs, _COUNTS_SCHEMA, distinct_pages, host_sizes)
    )
    frequent_runs = aggregate_counts(
        apply_per_shard(recount_candidates, _COUNTS_SCHEMA, distinct_pages, candidates)
    )
    return apply_per_shard(
        extract_shard_texts, _TEXTS_SCHEMA, host_sizes, frequent_runs
    )


def _all_shards() -> Column:
    return F.sequence(F.lit(0), F.col("shards") - 1)


def _replicate_to_shards(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", F.explode(_all_shards()))


def _serialize_blocks(blocks: Sequence[Block]) -> bytes:
    return zlib.compress(
        json.dumps(blocks, ensure_ascii=False).encode(), zlib.Z_BEST_SPEED
    )


def _deserialize_pages(table: pa.Table) -> list[Page]:
    return [
        tuple(map(Block._make, json.loads(zlib.decompress(page))))
        for page in table["blocks"].to_pylist()
    ]


def _fingerprints(table: pa.Table) -> list[bytes]:
    return [
        xxh3_128_digest(zlib.decompress(page)) for page in table["blocks"].to_pylist()
    ]


def _counted_pages(shard: pa.Table, side_input: pa.Table) -> list[Page]:
    """Return the shard's pages that have no duplicate in a lower-numbered shard."""
    assigned = set(side_input["fingerprint"].drop_null().to_pylist())
    return _deserialize_pages(
        shard.filter(
            pa.array(
                [fingerprint in assigned for fingerprint in _fingerprints(shard)],
                pa.bool_(),
            )
        )
    )


def _with_texts(table: pa.Table, texts: Sequence[str]) -> pa.Table:
    return table.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
