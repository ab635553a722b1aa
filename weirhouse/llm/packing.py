"""Best-fit decreasing bin packing of token pieces into fixed-capacity sequences.

Best-fit decreasing depends only on lengths, and places pieces of equal length consecutively. The packing plan is
therefore computed from a length histogram, using a segment tree over the bins' remaining capacities, and Spark then
assigns each piece its position. The result matches a single pass over the whole corpus, with no space wasted at
partition boundaries.

Global packing would break a curriculum order, so ordered pieces are instead packed per window on the executors.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirhouse.frames import create_small_df
from weirhouse.llm.arrays import concat_ranges
from weirhouse.llm.keyed import with_prefix_sum
from weirhouse.llm.tasks import ship_library
from weirhouse.operators.lookup import write_snapshot

# About one step of a large training run, within which the order does not matter.
WINDOW_SEQUENCES = 4096
# Bounds a task's memory when the pieces are tiny.
WINDOW_PIECES = 2**19


class BinAssignment(NamedTuple):
    """Assignment of ``pieces`` equal-length pieces, starting at ``first_piece``, to adjacent bins, ``per_bin`` each."""

    length: int
    first_piece: int
    pieces: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Bin ranges indexed by remaining capacity, with a segment tree for best-fit lookup in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._ranges_below = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, bins: range) -> None:
        """Add bins whose remaining capacity is ``free_space``."""
        if bins:
            self._ranges[free_space].append(bins)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Remove a range of best-fit bins for ``length``, and return their remaining capacity and the range."""
        node = self._leaves + length
        while not self._ranges_below[node]:
            while node % 2:
                node //= 2
            if not node:
                raise LookupError(f"No bin has room for {length} tokens")
            node += 1
        while node < self._leaves:
            node = 2 * node if self._ranges_below[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return free_space, self._ranges[free_space].pop()

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._ranges_below[node] += delta
            node //= 2


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[BinAssignment]:
    """Assign pieces, given as a count per length, to their best-fit bins in order of decreasing length.

    A bin that has just received a piece remains the best fit for the next one as long as it fits, so one tree
    lookup assigns a whole batch. Each length splits at most two bin ranges, and a bin holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the bound on the number of assignments depends only on the capacity.
    """
    open_bins = OpenBins(capacity)
    open_bins.put(capacity, range(sum(length_counts.values())))
    for length in sorted(length_counts, reverse=True):
        assigned = 0
        while remaining := length_counts[length] - assigned:
            free_space, bins = open_bins.take_tightest(length)
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            yield BinAssignment(
                length,
                assigned,
                bins_used * per_bin,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.put(free_space, bins[bins_used:])
            open_bins.put(free_space - per_bin * length, bins[:bins_used])
            assigned += bins_used * per_bin


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    ``pieces`` must have a ``length`` from 1 to ``capacity``; any other value raises ``ValueError``. All columns are
    preserved, including nulls, except that ``sequence_id`` and ``offset`` are overwritten. Duplicate rows are packed
    separately, and the order of equal-length pieces is unspecified. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    validated = _stored(pieces, capacity)

    # The file name and row index in the snapshot distinguish even identical rows.
    metadata = validated.metadataColumn("_metadata")
    tiebreaker = F.xxhash64(metadata["file_name"], metadata["row_index"])
    rows = validated.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        tiebreaker.alias("draw"),
    )
    length_counts = dict(rows.groupBy("length").count().collect())
    assignments = create_small_df(
        spark,
        list(best_fit_decreasing(length_counts, capacity)),
        ", ".join(f"{n} long" for n in BinAssignment._fields),
    )

    piece_index = F.col("before") - F.col("first_piece")
    return (
        with_prefix_sum(rows, "length", F.lit(1), F.col("draw"))
        .join(F.broadcast(assignments), "length")
        .where((piece_index >= 0) & (piece_index < F.col("pieces")))
        .select(
            "row.*",
            (F.col("first_bin") + F.expr("(before - first_piece) DIV per_bin")).alias(
                "sequence_id"
            ),
            (F.col("filled") + piece_index % F.col("per_bin") * F.col("length")).alias(
                "offset"
            ),
        )
    )


def reading_order() -> tuple[Column, Column]:
    """Return the sort keys ``stretch`` and ``turn``, which restore write order and distinguish duplicate rows.

    ``stretch`` identifies the file split that a task reads; Spark schedules splits by size, not in file order.
    Rows that are not read directly from files sort by partition.
    """
    file_name = F.input_file_name()
    block_start = F.input_file_block_start()
    # Sort by file name length first, so that part 100000 follows part 99999.
    split_key = F.format_string(
        "%05d %s %019d %010d",
        F.length(file_name),
        file_name,
        block_start,
        F.spark_partition_id(),
    )
    return split_key.alias("stretch"), F.monotonically_increasing_id().alias("turn")


def pack_in_order(
    pieces: DataFrame,
    capacity: int,
    window_sequences: int = WINDOW_SEQUENCES,
    window_pieces: int = WINDOW_PIECES,
) -> DataFrame:
    """Like :func:`pack`, but preserve document order when sequences are read by ascending ``sequence_id``.

    ``pieces`` must also have ``piece`` and its documents' two :func:`reading_order` columns; those two are dropped.
    A new window starts after every ``window_sequences`` times ``capacity`` tokens and after every ``window_pieces``
    pieces. Each window is packed independently by a task that receives only the lengths. A sequence's id is the
    number of tokens before its earliest piece. Nulls, duplicate rows, invalid lengths and empty input are handled
    as in :func:`pack`.
    """
    ship_library(pieces.sparkSession)
    validated = _stored(pieces, capacity)

    def exclusive_prefix_sum(value: Column, window_spec: WindowSpec) -> Column:
        return (
            F.sum(value).over(
                window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    def pack_window(window: pa.Table) -> pa.Table:
        window = window.sort_by("before")
        bins, offsets = _assign_bins(window["length"].to_numpy(), capacity)
        first_in_bin = np.unique(bins, return_index=True)[1][bins]
        assignment_cols = {
            "sequence_id": window["before"].take(first_in_bin),
            "offset": offsets,
        }
        return pa.table(
            {
                "turn": window["turn"],
                "piece": window["piece"].cast(pa.int32()),
                **assignment_cols,
            }
        )

    lengths = validated.select("stretch", "turn", "piece", "length")
    across_splits = Window.orderBy("stretch")
    within_split = Window.partitionBy("stretch").orderBy("turn", "piece")
    split_totals = lengths.groupBy("stretch").agg(
        F.sum("length").alias("tokens"), F.count("*").alias("pieces")
    )
    split_offsets = split_totals.withColumns(
        {
            name: exclusive_prefix_sum(F.col(name), across_splits)
            for name in ("tokens", "pieces")
        }
    )
    token_offset = F.col("tokens") + exclusive_prefix_sum(F.col("length"), within_split)
    piece_index = F.col("pieces") + exclusive_prefix_sum(F.lit(1), within_split)
    assignments = (
        lengths.join(split_offsets, "stretch")
        .select(
            "turn",
            "piece",
            "length",
            token_offset.alias("before"),
            piece_index.alias("number"),
        )
        .withColumn(
            "window",
            F.expr(
                f"before DIV {window_sequences * capacity} + number DIV {window_pieces}"
            ),
        )
        .groupBy("window")
        .applyInArrow(
            pack_window, "turn long, piece int, sequence_id long, offset long"
        )
    )
    # Assignments are a small fraction of each partition's bytes, and a shuffle hash join avoids sorting the token ids.
    rows = validated.select(
        "turn", "piece", F.struct("*").dropFields("stretch", "turn").alias("row")
    )
    return rows.join(assignments.hint("shuffle_hash"), ["turn", "piece"]).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, ``doc_ids`` and ``offsets``. Pieces must have ``ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _stored(pieces: DataFrame, capacity: int) -> DataFrame:
    has_invalid_length = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    snapshot = write_snapshot(
        pieces.drop("sequence_id", "offset"),
        "pieces",
        misfits=F.count_if(has_invalid_length),
    )
    if snapshot.metrics["misfits"]:
        raise ValueError(
            f"{snapshot.metrics['misfits']} pieces are not 1 to {capacity} tokens long"
        )
    return snapshot.rows


def _assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each piece, in input order."""
    assignments = BinAssignment(
        *np.array(list(best_fit_decreasing(Counter(lengths.tolist()), capacity))).T
    )
    per_piece = BinAssignment(
        *(np.repeat(field, assignments.pieces) for field in assignments)
    )
    relative_bins, indices_in_bin = np.divmod(
        concat_ranges(np.zeros_like(assignments.pieces), assignments.pieces),
        per_piece.per_bin,
    )
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    return (per_piece.first_bin + relative_bins)[rank], (
        per_piece.filled + indices_in_bin * per_piece.length
    )[rank]
