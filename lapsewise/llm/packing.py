"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from a length histogram, whose size depends only on the capacity. Each piece is then assigned by
its row number in length order. The result matches that of a single global packer, regardless of
how the data is partitioned.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    struct,
    when,
)

from lapsewise.errors import InputError
from lapsewise.functions.numbers import quoted
from lapsewise.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    release_freed_memory,
    iter_slices,
)
from lapsewise.llm.frames import MaterializedRows, temp_column_name, sanitize_text
from lapsewise.llm.shipping import ship_package
from lapsewise.llm.subwords import Subwords
from lapsewise.sources.reports import create_local_df


class Placement(NamedTuple):
    """Assignment of a range of equal-length pieces to sequences.

    The pieces at positions ``[first, end)`` fill consecutive sequences starting at ``sequence``.
    Each sequence receives ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first: int
    end: int
    sequence: int
    per_sequence: int
    offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer: Subwords, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields one piece containing only
    ``end_id``; long text is never truncated. Every row is processed, including duplicates and rows
    with a null id. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_slices(batch["text"]):
                ids, offsets = tokenizer.encode(texts, end_id)
                n_pieces = -(-np.diff(offsets) // capacity)
                doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
                bounds = np.append(
                    concat_ranges(offsets[:-1], n_pieces, capacity), len(ids)
                )
                start = bounds[:-1] - offsets[doc_indices]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_indices),
                        "piece": (start // capacity).astype(np.int32),
                        "start": start,
                        "length": np.diff(bounds),
                        "ids": to_binary_array(ids.astype("<u4", copy=False), bounds),
                    }
                )
                doc_ids = doc_ids[len(texts) :]
        release_freed_memory()

    ship_package()
    input_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return input_df.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    Reads ``doc_id``, ``piece`` and ``length``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are ordered by
    id, nulls first, and duplicate rows are placed separately. A piece with a null or zero length
    takes no space and gets nulls in both columns. A piece longer than ``capacity`` raises
    ``InputError``. Empty input produces empty output.
    """
    materialized = MaterializedRows(pieces)
    length = when(col("length") > 0, least("length", lit(capacity + 1)))
    counts = dict(
        materialized.table.where(length.isNotNull()).groupBy(length).count().collect()
    )
    if capacity + 1 in counts:
        raise InputError(f"{counts[capacity + 1]} piece(s) are longer than {capacity}")

    position_col = temp_column_name("position")
    placement_col = temp_column_name("place")
    schema = ", ".join(f"{quoted(name)} long" for name in Placement._fields)
    placements = [placement._asdict() for placement in plan_packing(counts, capacity)]
    plan_df = create_local_df(pieces.sparkSession, placements, schema).select(
        struct("*").alias(placement_col)
    )
    sort_keys = [coalesce(length, lit(capacity + 1)), col("doc_id"), col("piece")]
    numbered_df = materialized.numbered(sort_keys, position_col)

    run = col(placement_col)
    rank = col(position_col) - col(placement_col)["first"]
    join_condition = (
        (col("length") == run["length"])
        & (rank >= 0)
        & (col(position_col) < run["end"])
    )
    output_columns = {
        "sequence_id": run["sequence"]
        + call_function("div", rank, run["per_sequence"]),
        "offset": run["offset"] + rank % run["per_sequence"] * run["length"],
    }
    joined_df = numbered_df.join(broadcast(plan_df), join_condition, "left")
    return joined_df.withColumns(output_columns).drop(position_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Null and duplicate document ids are preserved. Pieces with a null ``sequence_id`` are excluded,
    and other columns are dropped. Empty input produces empty output.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    assigned_df = packed.where("sequence_id IS NOT NULL")
    grouped_df = assigned_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a bin-packing plan for ``counts[length]`` pieces of each length.

    A sequence holds at most two large pieces (those over a third of the capacity), so these are
    paired first: the longest with the longest other piece that fits. The remaining pieces are
    packed using best-fit decreasing.

    Each length splits at most two sequence ranges, and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths, so the plan's size is bounded in terms of the capacity.
    """
    planner = _Planner(counts, capacity)
    planner.match(sorted(length for length in counts if 3 * length > capacity))
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        planner.best_fit(length)
    return planner.placements


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


class _Planner:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        lengths = sorted(counts)
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = dict(counts)
        self._ends = dict(
            zip(lengths, accumulate(counts[length] for length in lengths))
        )
        self._by_room: list[_SequenceRange] = []
        self._n_sequences = 0

    def match(self, sorted_lengths: list[int]) -> None:
        while sorted_lengths:
            longest = sorted_lengths[-1]
            n_remaining = self._left[longest]
            n_candidates = (
                len(sorted_lengths) if n_remaining > 1 else len(sorted_lengths) - 1
            )
            n_fitting = bisect_right(
                sorted_lengths, self._capacity - longest, hi=n_candidates
            )
            selected = [longest, *sorted_lengths[:n_fitting][-1:]]
            sequences = self._open(
                min(self._left[x] // selected.count(x) for x in selected)
            )
            for length in selected:
                sequences = self._place(length, sequences, 1)
                if not self._left[length]:
                    sorted_lengths.remove(length)
            insort(self._by_room, sequences)

    def best_fit(self, length: int) -> None:
        """Place all pieces of ``length`` in the sequences with the least free space that fits.

        A best-fit sequence remains the best fit as it fills, so it can be filled in one step.
        """
        while n_remaining := self._left[length]:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                free_space, first, count = self._by_room.pop(best_index)
            else:
                free_space, first, count = self._open(
                    max(n_remaining // (self._capacity // length), 1)
                )
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(count, n_remaining // per_sequence)
            filled = self._place(
                length, _SequenceRange(free_space, first, n_used), per_sequence
            )
            insort(self._by_room, filled)
            if n_used < count:
                insort(
                    self._by_room,
                    _SequenceRange(free_space, first + n_used, count - n_used),
                )

    def _open(self, count: int) -> _SequenceRange:
        self._n_sequences += count
        return _SequenceRange(self._capacity, self._n_sequences - count, count)

    def _place(
        self, length: int, sequences: _SequenceRange, per_sequence: int
    ) -> _SequenceRange:
        n_placed = sequences.count * per_sequence
        first = self._ends[length] - self._left[length]
        offset = self._capacity - sequences.room
        self.placements.append(
            Placement(
                length, first, first + n_placed, sequences.first, per_sequence, offset
            )
        )
        self._left[length] -= n_placed
        return sequences._replace(room=sequences.room - per_sequence * length)
