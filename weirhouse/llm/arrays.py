"""NumPy helpers for ragged arrays, hashing and dictionary encoding of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. An empty segment sums to zero."""
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    )


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique`` with its inverse for non-negative integers.

    Uses a plain sort when each key and its index can be packed into one int64.
    """
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        return np.unique(keys, return_inverse=True)
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> index_bits
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty(len(keys), np.int64)
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), inverse


def hash_uint64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * _MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MULTIPLIERS[1]
    return keys ^ (keys >> 31)


@dataclass(frozen=True)
class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded, so each distinct word is processed only once."""

    distinct: list[bytes]
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Encode ``texts``. ``codes`` holds each word's index in ``distinct``, ``lengths`` each text's word count."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
        distinct = (
            encoded.dictionary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return cls(distinct, encoded.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each distinct word."""
        return np.fromiter(
            map(xxh64_intdigest, self.distinct), np.uint64, len(self.distinct)
        )
