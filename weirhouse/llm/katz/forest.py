"""NumPy-backed n-gram tries and the varint-encoded columns used to shuffle and store them.

One Spark row per n-gram would be several times larger than the source text. Instead, a single row holds all of
a task's n-grams for one partition, at about four bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import ior

import numpy as np
import pyarrow as pa

from weirhouse.llm.arrays import lengths_to_offsets, unique_with_inverse


def pack(values: np.ndarray, row_offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode non-negative integers into a single binary value, or one per slice between ``row_offsets``."""
    bits = int(values.max(initial=0)).bit_length()
    values, widths = values.astype(np.min_scalar_type((1 << bits) - 1)), np.ones(
        len(values), np.uint8
    )
    for shift in range(7, bits, 7):
        widths += values >= 1 << shift
    byte_offsets = np.zeros(len(values) + 1, np.int64)
    byte_offsets[1:] = widths
    byte_offsets.cumsum(out=byte_offsets)
    packed = np.empty(byte_offsets[-1] + bits // 7, np.uint8)
    _write_varints(packed, byte_offsets[:-1], values)
    offsets = byte_offsets[[0, -1] if row_offsets is None else row_offsets]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a varint-encoded column into a flat integer array."""
    padded = b"".join([*column.to_pylist(), bytes(3)])
    packed = np.frombuffer(padded, np.uint8)[:-3]
    is_start = np.ones(len(packed), bool)
    np.less(packed[:-1], 128, out=is_start[1:])
    return _read_varints(
        np.ndarray(len(packed), "<u4", padded, strides=1), np.flatnonzero(is_start)
    )


def _write_varints(packed: np.ndarray, starts: np.ndarray, values: np.ndarray) -> None:
    """Write varints last byte first, so bytes written past the end of a short value are overwritten by later values."""
    has_more = values > 127
    if count := np.count_nonzero(has_more):
        remaining = np.flatnonzero(has_more) if 3 * count < len(values) else slice(None)
        _write_varints(packed[1:], starts[remaining], values[remaining] >> 7)
    packed[starts] = values.astype(np.uint8) | has_more.view(np.uint8) << 7


def _read_varints(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode varints four bytes at a time. ``windows[i]`` holds the four bytes at offset ``i`` as one integer."""
    groups = windows.take(starts)
    stop_bits = ~groups & 0x80808080
    groups &= stop_bits ^ stop_bits - 1
    groups = groups & 0x007F007F | (groups & 0x7F007F00) >> 1
    values = (groups & 0x3FFF | groups >> 16 << 14).astype(np.int64)
    if len(remaining := np.flatnonzero(stop_bits == 0)):
        values[remaining] |= _read_varints(windows[4:], starts[remaining]) << 28
    return values


def radix_sort_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Stable-sort rows of non-negative integers and return the sorted columns and each row's original index.

    Radix digits span several columns, so a trigram and its tree ID usually take two passes. Each digit is packed
    into one integer with its row index and sorted directly, which is much faster than ``argsort``.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    widths = [int(column.max(initial=1)).bit_length() for column in columns[::-1]]
    digit_widths = [
        min(63 - index_bits, remaining_bits)
        for remaining_bits in range(sum(widths), 0, index_bits - 63)
    ]
    passes, digits = [], []
    for width, keys in zip(
        digit_widths, _repack_bits(columns[::-1], widths, digit_widths)
    ):
        for previous_pass in passes:
            keys = keys.take(previous_pass & (1 << index_bits) - 1)
        # NumPy's stable sort uses a linear-time radix sort for integers of up to 16 bits.
        sort_order = (
            keys.astype(np.uint16).argsort(kind="stable") if width <= 16 else None
        )
        keys <<= index_bits
        keys |= indices
        if sort_order is None:
            keys.sort()
        passes.append(keys if sort_order is None else keys.take(sort_order))
    while passes:
        keys = passes.pop().take(indices) if digits else passes.pop()
        indices = keys & (1 << index_bits) - 1
        keys >>= index_bits
        digits.insert(0, keys)
    return list(_repack_bits(digits, digit_widths, widths))[::-1], indices


def _repack_bits(
    fields: Sequence[np.ndarray], widths: list[int], new_widths: list[int]
) -> Iterator[np.ndarray]:
    """Concatenate the bits of ``fields``, least significant first, and split them into arrays of ``new_widths``."""
    for low, high in pairwise(accumulate(new_widths, initial=0)):
        parts = []
        for field, (start, end) in zip(fields, pairwise(accumulate(widths, initial=0))):
            if start < high and low < end:
                part = field & (1 << high - start) - 1 if end > high else field
                parts.append(
                    part << start - low if start >= low else part >> low - start
                )
        yield reduce(ior, parts)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _run_ids(is_start: np.ndarray) -> np.ndarray:
    ids = is_start.astype(np.int64)
    ids[:1] = 0
    return ids.cumsum(out=ids)


@dataclass(frozen=True)
class TrieForest:
    """Tries of equal depth, stored per level as sorted parent and word arrays. Level 0's parents are tree IDs."""

    parents: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def grow(
        cls, tree_ids: np.ndarray, paths: Sequence[np.ndarray]
    ) -> tuple[TrieForest, np.ndarray]:
        """Return a forest with path ``paths[0][i], paths[1][i], ...`` in tree ``tree_ids[i]``, and each path's leaf."""
        (nodes, *levels), sort_order = radix_sort_rows([tree_ids, *paths])
        forest, is_new = cls([], []), _is_run_start(nodes)
        for words in levels:
            is_new |= _is_run_start(words)
            run_starts = np.flatnonzero(is_new)
            forest.parents.append(nodes.take(run_starts))
            forest.words.append(words.take(run_starts))
            nodes = _run_ids(is_new)
        leaves = np.empty_like(nodes)
        leaves[sort_order] = nodes
        return forest, leaves

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, depth: int) -> TrieForest:
        """Deserialize the output of :meth:`columns`, using row indices as tree IDs."""
        forest = cls([], [])
        for level in range(depth):
            deltas = unpack(rows[f"words_{level}"])
            is_first = (deltas.astype(np.uint8) & 1).view(bool)
            deltas >>= 1
            parents = _run_ids(is_first)
            prefix_sums = np.zeros(len(deltas) + 1, np.int64)
            words = deltas.cumsum(out=prefix_sums[1:])
            words -= prefix_sums.take(np.flatnonzero(is_first)).take(parents)
            forest.parents.append(parents)
            forest.words.append(words)
        return forest

    def trees(self) -> np.ndarray:
        """Return the tree IDs in ascending order."""
        return self.parents[0][self._cuts(0)[:-1]]

    def columns(self) -> dict[str, pa.Array]:
        """Serialize to one row per tree. Word IDs are delta-encoded among siblings, with a first-child flag bit."""
        columns = {}
        for level, (parents, words) in enumerate(zip(self.parents, self.words)):
            is_first = _is_run_start(parents)
            deltas = words.astype(np.min_scalar_type(2 * int(words.max(initial=0))))
            deltas[1:] -= deltas[:-1] * ~is_first[1:]
            columns[f"words_{level}"] = self.per_tree(level, deltas << 1 | is_first)
        return columns

    def per_tree(self, level: int, values: np.ndarray) -> pa.Array:
        """Pack a level's per-node values into one row per tree."""
        return pack(values, self._cuts(level))

    def merged(self) -> tuple[TrieForest, np.ndarray]:
        """Merge all trees into one and return it with a mapping from original leaves to merged leaves."""
        forest, nodes = TrieForest([], []), None
        for parents, words in zip(self.parents, self.words):
            nodes = forest._add_level(
                np.zeros_like(parents) if nodes is None else nodes[parents], words
            )
        return forest, nodes

    def find(self, other: TrieForest) -> list[np.ndarray]:
        """Map each node of ``other``, by level, to the node with the same path in this single-tree forest, or -1."""
        matches: list[np.ndarray] = []
        for level, words in enumerate(other.words):
            parents = (
                matches[-1].take(other.parents[level])
                if level
                else np.zeros_like(words)
            )
            matches.append(self._children(level, parents, words))
        return matches

    def lineage(self, level: int, nodes: np.ndarray) -> list[np.ndarray]:
        """Return the ancestors of ``nodes`` at each level, starting at level 0, followed by ``nodes``."""
        return (
            [*self.lineage(level - 1, self.parents[level][nodes]), nodes]
            if level
            else [nodes]
        )

    def totals(self, level: int, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` grouped by ``nodes``, returning an exact integer total for every node in the level."""
        totals = np.zeros(len(self.words[level]), np.int64)
        np.add.at(totals, nodes, values)
        return totals

    def _add_level(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        word_bits = int(words.max(initial=0)).bit_length()
        keys, nodes = unique_with_inverse(parents << word_bits | words)
        self.parents.append(keys >> word_bits)
        self.words.append(keys & (1 << word_bits) - 1)
        return nodes

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Look up nodes by parent and word (-1 if missing). Most contexts have one child and need no binary search."""
        level_parents = self.parents[level]
        level_words = self.words[level]
        nodes = np.append(np.flatnonzero(_is_run_start(level_parents)), -1).take(
            parents
        )
        unresolved = np.flatnonzero(
            (np.append(level_words, -1).take(nodes) != words) & (nodes >= 0)
        )
        radix = 1 + max(words.max(initial=0), level_words.max(initial=0))
        keys = level_parents * radix + level_words
        search_keys = parents.take(unresolved) * radix + words.take(unresolved)
        indices = np.searchsorted(keys, search_keys)
        nodes[unresolved] = np.where(
            keys.take(indices, mode="clip") == search_keys, indices, -1
        )
        return nodes

    def _cuts(self, level: int) -> np.ndarray:
        if level:
            return np.searchsorted(self.parents[level], self._cuts(level - 1))
        return np.append(
            np.flatnonzero(_is_run_start(self.parents[0])), len(self.parents[0])
        )
