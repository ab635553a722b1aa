"""Katz's Good-Turing discounts and back-off weights.

Discounted counts are fixed-point values in units of ``1 / UNIT``, so their sums are exact regardless of summation
order and every context's probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

UNIT = 4096
# Counts above this threshold are considered reliable.
MAX_DISCOUNTED = 5

_WEIGHT_STEPS = 2.0**32


class Discounts:
    """Discounts for one n-gram order. ``spectrum`` maps each count to the number of n-grams with that count.

    The discount cutoff is lowered until all Katz discount ratios lie between 0 and 1. If the spectrum is too sparse
    for any cutoff, an absolute discount of 0.5 is used. Reliable counts are discounted by one fixed-point unit, so
    that no word has zero probability.
    """

    def __init__(self, spectrum: Mapping[int, int]) -> None:
        num_ngrams = np.array(
            [spectrum.get(count, 0) for count in range(MAX_DISCOUNTED + 2)], float
        )
        discounts = np.full(len(num_ngrams), 0.5)
        for cutoff in range(MAX_DISCOUNTED, 1, -1):
            counts = np.arange(1, cutoff + 1)
            if (
                not num_ngrams[1 : cutoff + 2].all()
                or (cutoff + 1) * num_ngrams[cutoff + 1] >= num_ngrams[1]
            ):
                continue
            correction = (cutoff + 1) * num_ngrams[cutoff + 1] / num_ngrams[1]
            ratios = (
                (counts + 1) * num_ngrams[counts + 1] / (counts * num_ngrams[counts])
                - correction
            ) / (1 - correction)
            if ((ratios > 1 / UNIT) & (ratios < 1)).all():
                discounts = np.bincount(counts, counts * (1 - ratios), len(num_ngrams))
                break
        self._freed = np.append(0, np.maximum(np.rint(discounts[1:] * UNIT), 1)).astype(
            np.int64
        )

    def freed(self, counts: np.ndarray) -> np.ndarray:
        """Return the mass deducted from each count and reserved for unseen n-grams, in fixed-point units."""
        return self._freed.take(counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, in fixed-point units."""
        return counts * UNIT - self.freed(counts)


def backoff_weights(
    freed: np.ndarray,
    count: np.ndarray,
    lower_kept: np.ndarray,
    lower_count: np.ndarray,
) -> np.ndarray:
    """Compute back-off weights, encoded as non-negative integers.

    Each weight redistributes exactly the context's reserved mass to its unseen words. ``freed`` and ``lower_kept``
    are sums over the words seen after the context: ``freed`` of their discounts, and ``lower_kept`` of their
    discounted counts in the lower-order context, which occurs ``lower_count`` times. An unseen context has weight 1.
    """
    is_context = freed > 0
    reserved_mass = freed[is_context] / count[is_context]
    lower_unseen_mass = (lower_count * UNIT - lower_kept)[is_context] / lower_count[
        is_context
    ]
    quantized = np.zeros(len(freed), np.int64)
    quantized[is_context] = np.rint(
        np.log10(reserved_mass / lower_unseen_mass) * _WEIGHT_STEPS
    )
    return quantized << 1 ^ quantized >> 63


def decode_log_weights(encoded: np.ndarray) -> np.ndarray:
    """Decode zigzag-encoded back-off weights to their base-10 logarithms."""
    return (encoded >> 1 ^ -(encoded & 1)) / _WEIGHT_STEPS
