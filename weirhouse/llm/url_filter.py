"""URL filtering with rules and the likelihood ratio of two character language models, using only DataFrame functions.

Rules label the URLs they match, and those labels train two Markov models: one for allowed and one for blocked URLs.
Both are variable-order: a context is used only if it occurs often enough, and is interpolated with shorter contexts
using Witten-Bell smoothing. A URL's margin is the difference between its per-character log-likelihoods. One fifth
of the labeled URLs is held out to calibrate margins into probabilities.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.keyed import left_join_lookup
from weirhouse.operators.lookup import Snapshot, write_snapshot

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_FOLDS = 5


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModels:
    """Counts for both models, per ``gram`` (a context plus its next character) and per ``context``."""

    order: int
    grams: Snapshot
    contexts: Snapshot

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 4, min_count: int = 3) -> UrlModels:
        """Fit both models on all ``examples`` (``url``, ``verdict``), with contexts of up to ``order`` characters."""
        verdict_counts = [
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in (ALLOW, BLOCK)
        ]
        windows_df = (
            examples.select("verdict", _windows(order))
            .groupBy("window")
            .agg(*verdict_counts)
        )
        counts_df = (
            _suffixes(windows_df, order)
            .groupBy("gram")
            .agg(*(F.sum(name).alias(name) for name in (ALLOW, BLOCK)))
        )
        ngrams = write_snapshot(counts_df, "url-grams")
        contexts_df = ngrams.rows.groupBy(_context().alias("context")).agg(
            *(F.sum(name).alias(f"{name}_total") for name in (ALLOW, BLOCK)),
            *(
                F.count_if(F.col(name) > 0).alias(f"{name}_kinds")
                for name in (ALLOW, BLOCK)
            ),
        )
        frequent_contexts_df = contexts_df.where(
            F.col(f"{ALLOW}_total") + F.col(f"{BLOCK}_total") >= min_count
        )
        return cls(order, ngrams, write_snapshot(frequent_contexts_df, "url-contexts"))

    def margins(self, urls: DataFrame) -> DataFrame:
        """Compute the ``margin`` of ``url`` for each ``url_id``. Positive values favor the allowed-URL model."""
        windows_df = urls.select("url_id", _windows(self.order))
        suffixes_df = write_snapshot(
            _suffixes(windows_df.select("window").distinct(), self.order),
            "url-suffixes",
        ).rows
        counts_df = left_join_lookup(
            left_join_lookup(suffixes_df, self.grams, "gram").withColumn(
                "context", _context()
            ),
            self.contexts,
            "context",
        )
        sorted_levels = F.array_sort(
            F.collect_list(
                F.struct(F.length("gram"), *counts_df.drop("window").columns)
            )
        )
        ratios_df = counts_df.groupBy("window").agg(sorted_levels.alias("levels"))
        ratios_df = ratios_df.select(
            "window",
            F.log(_smoothed_probability(ALLOW) / _smoothed_probability(BLOCK)).alias(
                "ratio"
            ),
        )
        scored_df = left_join_lookup(
            windows_df, write_snapshot(ratios_df, "url-ratios"), "window"
        )
        return scored_df.groupBy("url_id").agg(F.avg("ratio").alias("margin"))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``url`` and ``acceptance``.

    The longest matching rule sets the verdict, with ties going to the earlier rule. If none matches, a URL is allowed
    when ``acceptance``, the calibrated probability of the allowed class, is at least ``threshold``.

    A URL that is null or has no ``://`` gets an empty host and path, and a null URL is scored as an empty string.
    Every row is classified, even if its id is null or duplicated, but URLs are deduplicated for training. If the
    rules label too few URLs to calibrate, ``acceptance`` falls back to the smoothed fraction of allowed URLs, or 0.5
    if none are labeled. Other columns are ignored.
    """
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    parsed_df = pages.select(
        "page_id", "url", F.md5(url).alias("url_id"), *parse_host_and_path(url)
    )
    parsed_df = parsed_df.withColumn("ruling", _match_longest_rule(rules))

    urls_df = write_snapshot(
        parsed_df.select("url_id", url.alias("url"), "ruling.verdict").distinct(),
        "urls",
    ).rows
    is_holdout = F.crc32("url_id") % _FOLDS == 0
    labeled_df = urls_df.where(F.isnotnull("verdict"))
    margins = write_snapshot(
        UrlModels.fit(labeled_df.where(~is_holdout)).margins(urls_df), "url-margins"
    )
    slope, intercept = _fit_calibration(
        labeled_df.where(is_holdout).join(margins.rows, "url_id")
    )

    acceptance = 0.5 + 0.5 * F.tanh((slope * F.col("margin") + intercept) / 2)
    verdict = F.coalesce(
        "ruling.verdict", F.when(acceptance >= threshold, ALLOW).otherwise(BLOCK)
    )
    return left_join_lookup(parsed_df, margins, "url_id").select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "url",
        acceptance.alias("acceptance"),
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (first ``://`` to ``/``, ``?`` or ``#``, A-Z lowercased) and the path (up to ``?`` or ``#``)."""
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _windows(order: int) -> Column:
    """Explode ``url`` into sliding windows: each character or end marker with its ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    ).alias("window")


def _suffixes(windows_df: DataFrame, order: int) -> DataFrame:
    return windows_df.withColumn(
        "gram",
        F.explode(
            F.array(*(F.substring("window", -n, n) for n in range(1, order + 2)))
        ),
    )


def _context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _smoothed_probability(verdict: str) -> Column:
    """Apply Witten-Bell smoothing, weighting the lower-order estimate by each context's distinct successor count."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        count = F.coalesce(level[verdict], F.lit(0))
        total = level[f"{verdict}_total"]
        num_successors = level[f"{verdict}_kinds"]
        return F.when(
            total > 0,
            (count + num_successors * lower_order_prob) / (total + num_successors),
        ).otherwise(lower_order_prob)

    return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)


def _fit_calibration(holdout_df: DataFrame) -> tuple[float, float]:
    """Fit the log-odds slope and intercept, assuming each verdict's margins are Gaussian with a shared variance."""
    moments = (
        holdout_df.groupBy("verdict")
        .agg(F.count("*"), F.avg("margin"), F.var_pop("margin"))
        .collect()
    )
    stats = {verdict: values for verdict, *values in moments}
    (allow_count, allow_mean, allow_var), (block_count, block_mean, block_var) = (
        stats.get(v, (0, 0, 0)) for v in (ALLOW, BLOCK)
    )
    prior_log_odds = math.log((allow_count + 1) / (block_count + 1))
    if not (allow_count and block_count):
        return 0.0, prior_log_odds
    pooled_var = max(
        (allow_count * allow_var + block_count * block_var)
        / (allow_count + block_count),
        1e-9,
    )
    slope = max(allow_mean - block_mean, 0) / pooled_var
    return slope, prior_log_odds - slope * (allow_mean + block_mean) / 2
