"""Array helpers for the work inside a task.

Many texts are handled at once as one flat array with offsets: segment ``i`` of ``values`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 64 << 20
MAX_AGGREGATION_BYTES = 16 << 20

_CACHE_PAGES = 32
# 2^64 divided by the golden ratio, an odd multiplier that spreads bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of its segment."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """For each start in turn, ``length`` numbers that count up from it."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_filled = offsets[:-1] < offsets[1:]
    sums[is_filled] = np.add.reduceat(values, offsets[:-1][is_filled], dtype=sums.dtype)
    return sums


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, none of them negative, in ascending order, and how often each occurs."""
    values = np.sort(values)
    firsts = np.flatnonzero(np.diff(values, prepend=values.dtype.type(-1)) > 0)
    return values[firsts], np.diff(firsts, append=len(values))


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """``values % divisor``, by way of division, which NumPy vectorises."""
    return values - values // divisor * divisor


def spans(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole segments that hold at most ``size`` values plus one segment each."""
    firsts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts or blobs, so that memory follows bytes, not rows."""
    is_text = texts.type in (pa.string(), pa.large_string())
    for first, end in spans(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), size
    ):
        yield texts[first:end].cast(pa.string() if is_text else pa.binary())
    pa.default_memory_pool().release_unused()


def release_freed_memory() -> None:
    """Hand freed memory back to the system, since a worker lives on into other jobs' tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def aggregate_counts(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_AGGREGATION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Add up ``count`` over rows that agree in all other columns, as far as memory allows.

    Sums that fill half of ``max_bytes`` are passed on, so a key may come out more than once.
    """

    def add_up(some: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(some)
        groups = rows.group_by(
            rows.drop_columns("count").column_names, use_threads=False
        )
        sums = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return sums.select(rows.column_names).combine_chunks().to_batches()

    held, n_bytes = [], 0
    for batch in batches:
        held.append(batch)
        n_bytes += batch.nbytes
        if n_bytes > max_bytes:
            held = add_up(held)
            n_bytes = sum(one.nbytes for one in held)
            if n_bytes > max_bytes / 2:
                yield from held
                held, n_bytes = [], 0
    if held:
        yield from add_up(held)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in the lists, with offsets. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Each segment's memory as one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(
    blobs: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The content of strings or binary values as numbers, with offsets. Nothing is copied."""
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.large_binary())
    _, bounds, content = blobs.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    wide = flatten_binary_array(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """For every code point, whether its Unicode category begins with one of the prefixes."""
    return np.any(
        [
            np.char.startswith(_get_unicode_categories(), prefix.encode())
            for prefix in prefixes
        ],
        0,
    )


@cache
def _get_unicode_categories() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(map(unicodedata.category, characters), "S2")


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``width`` unsigned values within a segment, with offsets."""
    hashes = np.full(max(len(values) - width + 1, 0), _GOLDEN_RATIO_64)
    for shift in range(width):
        hashes = mix64(hashes + values[shift : shift + len(hashes)])
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


@dataclass(frozen=True)
class Parts:
    """Texts cut into parts, such as words, so that each distinct part is worked on only once.

    ``index`` has a segment per text, which gives the place in ``distinct`` of each of its parts.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, offsets: np.ndarray) -> "Parts":
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, lists: pa.ListArray) -> "Parts":
        return cls.of(
            lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        )

    @classmethod
    def words(cls, texts: pa.StringArray) -> "Parts":
        parts = cls.split(pc.ascii_split_whitespace(texts))
        return parts.where(pc.binary_length(parts.distinct).to_numpy() > 0)

    @classmethod
    def cut(cls, texts: pa.StringArray, is_start: np.ndarray) -> "Parts":
        """Cut before every marked byte, and between texts."""
        content, offsets = flatten_binary_array(texts)
        is_bound = np.append(is_start, True)
        is_bound[offsets] = True
        bounds = np.flatnonzero(is_bound)
        return cls.of(
            to_binary_array(content, bounds).view(pa.string()),
            np.searchsorted(bounds, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, is_kept: np.ndarray) -> "Parts":
        """Keep the marked distinct parts."""
        if is_kept.all():
            return self
        stays = is_kept.take(self.index)
        index = (np.cumsum(is_kept, dtype=np.int32) - 1).take(self.index[stays])
        offsets = lengths_to_offsets(segment_sums(stays, self.offsets))
        return Parts(self.distinct.filter(is_kept), index, offsets)

    def total(self, per_distinct: np.ndarray) -> np.ndarray:
        """Sum a value over each text's parts."""
        return segment_sums(per_distinct.take(self.index), self.offsets)

    def chain(self, per_distinct: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Join a list of numbers over each text's parts."""
        values, offsets = flatten_list_array(per_distinct.take(self.index))
        return values, offsets[self.offsets]


def lookup_byte_pairs(content: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For every byte, the entry of a 256 by 256 table for the byte before it and itself."""
    pairs = content.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return table.ravel().take(pairs)


class StringCache:
    """Remembers a costly function of single strings across batches, within a memory limit.

    Entries are kept in pages, so that growing copies little. When the memo is full, it drops the
    later half of them: common strings turn up early.
    """

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pages: list[pa.RecordBatch] = []

    def __call__(self, distinct: pa.StringArray) -> pa.Array:
        known = pa.chunked_array([page["string"] for page in self._pages], pa.string())
        found = pc.index_in(known, distinct).combine_chunks()
        places = []
        answers = []
        for page in self._pages:
            here = found[: len(page)]
            found = found[len(page) :]
            places.append(here.drop_null().to_numpy())
            answers.append(page["answer"].filter(here.is_valid()))

        is_new = np.ones(len(distinct), bool)
        for answered in places:
            is_new[answered] = False
        new = distinct.filter(is_new)
        places.append(np.flatnonzero(is_new))
        answers.append(self._compute(new))
        self._remember(pa.record_batch({"string": new, "answer": answers[-1]}))

        rows = np.empty(len(distinct), np.int64)
        rows[np.concatenate(places)] = np.arange(len(distinct))
        return pa.concat_arrays(answers).take(rows)

    def _remember(self, entries: pa.RecordBatch) -> None:
        if self._pages and self._pages[-1].nbytes < self._max_bytes / _CACHE_PAGES:
            entries = pa.concat_batches([self._pages.pop(), entries])
        self._pages.append(entries)
        if sum(page.nbytes for page in self._pages) > self._max_bytes:
            del self._pages[len(self._pages) // 2 :]
