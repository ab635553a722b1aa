"""Suffix arrays over integer tokens, used to find long token runs shared by multiple streams."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from weirhouse.llm.arrays import lengths_to_offsets, concat_ranges


def build_suffix_array(
    tokens: np.ndarray, prefix_length: float = math.inf
) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last token must be unique.

    Each round sorts only the suffixes that are still tied, so text without long repeats needs few rounds.
    The relative order of suffixes that share their first ``prefix_length`` tokens is unspecified.
    """
    suffix_array = np.arange(len(tokens))
    rank = np.zeros(len(tokens), np.int64)
    tied = np.arange(len(tokens))
    keys = tokens
    depth = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        if depth >= prefix_length:
            break
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = rank[suffix_array[tied]] * len(tokens) + rank[suffix_array[tied] + depth]
        depth *= 2
    return suffix_array


def max_stream_counts(streams: Sequence[np.ndarray], min_run: int) -> list[np.ndarray]:
    """Return, per token, the maximum number of streams (at least 1) sharing a covering run of ``min_run``+ tokens."""
    support = max_covering_counts(count_streams_per_run(streams, min_run), min_run)
    return np.split(
        support, lengths_to_offsets([len(stream) for stream in streams])[1:-1]
    )


def count_streams_per_run(
    streams: Sequence[np.ndarray], min_run: int, min_count: float = 2
) -> np.ndarray:
    """Count the streams (at least 1) containing the ``min_run``-token run that starts at each token, in stream order.

    Streams hold non-negative token codes and are concatenated with a unique separator after each, so suffixes that
    start with the same run are adjacent in the suffix array. Counts below ``min_count`` may be underreported: a run
    containing a token that occurs fewer times cannot reach the threshold, so it skips sorting and gets a count of 1.
    """
    lengths = np.array([len(stream) + 1 for stream in streams])
    starts, run_ids = _find_repeated_runs(
        *_find_frequent_spans(streams, min_run, max(min_count, 2)), min_run
    )
    stream_ids = np.repeat(np.arange(len(streams)), lengths)
    stream_counts = np.ones(len(stream_ids), np.int64)
    stream_counts[starts] = np.bincount(
        np.unique(run_ids * len(streams) + stream_ids[starts]) // len(streams)
    )[run_ids]
    return np.delete(stream_counts, np.cumsum(lengths) - 1)


def max_covering_counts(stream_counts: np.ndarray, min_run: int) -> np.ndarray:
    """Return the maximum stream count of the runs covering each token, given counts indexed by run start."""
    support = stream_counts.copy()
    for shift in range(1, min_run):
        np.maximum(support[shift:], stream_counts[:-shift], out=support[shift:])
    return support


def _find_frequent_spans(
    streams: Sequence[np.ndarray], min_length: int, min_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans of ``min_length``+ tokens that each occur ``min_count``+ times, and their mask in the joined streams.

    The infrequent token that ends each span is replaced with a unique separator.
    """
    tokens = np.concatenate(
        [
            part
            for stream_id, stream in enumerate(streams)
            for part in (stream, [-1 - stream_id])
        ]
    )
    tokens += len(streams)
    ends = np.flatnonzero(np.bincount(tokens)[tokens] < min_count)
    tokens[ends] = -1 - ends
    lengths = np.diff(ends, prepend=-1)
    span_mask = np.repeat(lengths > min_length, lengths)
    return tokens[span_mask], span_mask


def _find_repeated_runs(
    tokens: np.ndarray, span_mask: np.ndarray, run_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets in the joined streams and the run ids of all repeated ``run_length``-token runs."""
    suffix_array = build_suffix_array(tokens, run_length)
    matches = np.arange(1, len(suffix_array))
    for depth in range(run_length):
        matches = matches[
            tokens[suffix_array[matches] + depth]
            == tokens[suffix_array[matches - 1] + depth]
        ]
    is_new_run = np.ones(len(suffix_array), bool)
    is_new_run[matches] = False
    run_ids = np.cumsum(is_new_run)

    repeated = np.flatnonzero(np.bincount(run_ids)[run_ids] > 1)
    return np.flatnonzero(span_mask)[suffix_array[repeated]], run_ids[repeated]
