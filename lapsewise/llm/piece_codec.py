"""Encode and decode text with a SentencePiece BPE model.

Text starts as individual characters. A priority queue holds every adjacent pair that forms a
vocabulary piece, and the highest-scoring pair is merged next, with ties going to the leftmost. A
merge cannot span two characters that are never adjacent in any piece, so text is split into
segments at those boundaries and each distinct segment is encoded once per worker. The
``sentencepiece`` library loads the model, normalises the text, and validates each batch of results.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from lapsewise.errors import InputError
from lapsewise.llm.batches import (
    StringCache,
    Parts,
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    lookup_byte_pairs,
    spans,
)
from lapsewise.llm.frames import to_struct_array, apply_text_udf

IDS_PER_SLICE = 1 << 20

# sentencepiece accepts and returns Python lists, so validate in chunks of about this many ids.
IDS_PER_CHECK = 1 << 16

_SPACE_MARK = "▁"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceCodec:
    """Column functions for a SentencePiece model, which must use BPE with byte fallback.

    Every ``check_every``-th row of a batch is validated against ``sentencepiece``, and a mismatch
    fails the job. All rows are validated by default; increase the interval once a model is trusted.

    Each result depends only on its input value, which may be of any length. Other columns are
    ignored, duplicate rows get identical results, and empty input produces empty output.
    """

    model: bytes = field(repr=False)
    check_every: int = 1

    @classmethod
    def load(cls, path: str | Path, check_every: int = 1) -> "PieceCodec":
        return cls(Path(path).read_bytes(), check_every)

    def encode(self, text: Column | str, add_end: bool = True) -> Column:
        """Encode text as an array of token ids.

        Null or empty text yields only the EOS id, or an empty array if ``add_end`` is false.
        """
        return apply_text_udf(
            lambda texts: _get_codec_impl(self).encode(texts, add_end),
            "array<int>",
            text,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Null arrays, null ids and control ids produce no text.

        Each invalid UTF-8 byte is replaced with U+FFFD. An out-of-vocabulary id fails the job.
        """

        def decode(id_lists: pa.Array) -> pa.Array:
            return _get_codec_impl(self).decode(id_lists)

        return arrow_udf(decode, "string")(array_compact(ids).cast("array<int>"))

    def round_trip(self, text: Column | str, add_end: bool = True) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.StringArray) -> pa.Array:
            ids = _get_codec_impl(self).encode(texts, add_end)
            return to_struct_array(
                {"ids": ids, "decoded": _get_codec_impl(self).decode(ids)}
            )

        return apply_text_udf(encode_and_decode, "ids array<int>, decoded string", text)


def merge_symbols(segment: str, costs: dict[str, float]) -> list[str]:
    """Merge adjacent symbols, lowest cost first, until no pair forms a vocabulary piece.

    A symbol is a span of the segment: ``ends`` maps its start to its end, and ``starts`` is the
    inverse mapping. A heap entry is stale once either of its two spans has changed.
    """
    length, get_cost = len(segment), costs.get
    ends = list(range(1, length + 2))
    starts = list(range(-1, length))
    heap = [
        (cost, start, start + 1, start + 2)
        for start in range(length - 1)
        if (cost := get_cost(segment[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (cost := get_cost(segment[starts[start] : end])) is not None:
            heappush(heap, (cost, starts[start], start, end))
        if end < length and (cost := get_cost(segment[start : ends[end]])) is not None:
            heappush(heap, (cost, start, end, ends[end]))
    return [segment[start : ends[start]] for start in range(length) if ends[start]]


class _CodecImpl:
    def __init__(self, codec: PieceCodec):
        self._library = processor = SentencePieceProcessor(
            model_proto=codec.model, num_threads=1
        )
        self._check_every = codec.check_every
        self._n_ids = processor.get_piece_size()
        self._id_of: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = [self._register(token_id) for token_id in range(self._n_ids)]
        if len(self._byte_ids) < 256:
            raise InputError("the SentencePiece model has no byte fallback")
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self._id_of.items()
        }
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._id_of):
            self._cuts[list(piece[:-1]), list(piece[1:])] = False
        self._stretch_ids = StringCache(self._encode_stretches)

        # Lookup table layout: mid-text surface forms, start-of-text forms, then one invalid byte.
        leading_surfaces = list(surfaces)
        for token_id in self._id_of.values():
            leading_surfaces[token_id] = processor.decode([token_id]).encode()
        self._surfaces = pa.array([*surfaces, *leading_surfaces, b"\xff"], pa.binary())
        self._is_control = np.array([not surface for surface in surfaces])
        self._is_continuation = np.zeros(self._n_ids, bool)
        self._is_continuation[[self._byte_ids[byte] for byte in range(0x80, 0xC0)]] = (
            True
        )
        self._keeps_opening = self._is_control.copy()
        self._keeps_opening[self._id_of[" "]] = not processor.decode(
            [self._id_of[" "]] * 2
        )

    def encode(self, texts: pa.StringArray, add_end: bool) -> pa.ListArray:
        strings = texts.to_pylist()
        normalized_strings = [
            text.replace(_SPACE_MARK, " ") for text in self._library.normalize(strings)
        ]
        normalized = pa.array(normalized_strings, pa.string())
        segments = Parts.cut(
            normalized,
            lookup_byte_pairs(flatten_binary_array(normalized)[0], self._cuts),
        )
        ids, offsets = segments.chain(self._stretch_ids(segments.distinct))
        for sample_texts, sample_ids in self._to_check(strings, ids, offsets):
            for text, actual, expected in zip(
                sample_texts,
                sample_ids,
                self._library.encode(sample_texts),
                strict=True,
            ):
                if actual != expected:
                    raise InputError(
                        f"merging by score does not encode {_describe_text(text)}"
                    )
        if add_end:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids, offsets = flatten_list_array(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._n_ids:
            raise InputError(f"ids must lie between 0 and {self._n_ids - 1}")
        texts: list[str] = []
        for start, end in spans(offsets, IDS_PER_SLICE):
            texts += map(
                _decode_utf8_lossy,
                self._spell(*flatten_list_array(id_lists[start:end])),
            )
        for sample_texts, sample_ids in self._to_check(texts, ids, offsets):
            for text, expected in zip(
                sample_texts, self._library.decode(sample_ids), strict=True
            ):
                if text != expected:
                    raise InputError(
                        f"the library does not decode ids to {_describe_text(text)}"
                    )
        return pa.array(texts, pa.string())

    def _to_check(
        self, texts: list[str], ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[list[str], list[list[int]]]]:
        """Yield the texts and ids sampled for validation, one chunk per ``sentencepiece`` call."""
        for start, end in spans(offsets, IDS_PER_CHECK):
            if rows := range(
                start + -start % self._check_every, end, self._check_every
            ):
                id_lists = [
                    ids[offsets[row] : offsets[row + 1]].tolist() for row in rows
                ]
                yield [texts[row] for row in rows], id_lists

    def _register(self, token_id: int) -> bytes:
        """Register a token id by type and return its mid-text surface form as bytes."""
        piece = self._library.id_to_piece(token_id)
        if self._library.is_byte(token_id):
            self._byte_ids[int(piece[3:5], 16)] = token_id
            return bytes.fromhex(piece[3:5])
        if self._library.is_control(token_id) or self._library.is_unknown(token_id):
            return self._library.decode([token_id]).encode()
        piece = piece.replace(_SPACE_MARK, " ")
        self._id_of[piece] = token_id
        return piece.encode()

    def _encode_stretches(self, segments: pa.StringArray) -> pa.ListArray:
        ids, offsets = [], [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            for symbol in merge_symbols(segment, self._costs):
                if symbol in self._id_of:
                    ids.append(self._id_of[symbol])
                else:
                    ids += [self._byte_ids[byte] for byte in symbol.encode()]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _spell(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        surface_indices = ids.copy()
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            positions, ends = positions[positions < ends], ends[positions < ends]
            surface_indices[positions] += self._n_ids
            still_leading = self._keeps_opening[ids[positions]]
            positions = positions[still_leading] + 1
            ends = ends[still_leading]
        # A control id terminates a byte sequence, so a multi-byte character cannot span it.
        is_invalid_continuation = self._is_control.take(
            ids[:-1]
        ) & self._is_continuation.take(ids[1:])
        surface_indices[1:][is_invalid_continuation] = 2 * self._n_ids
        content, byte_offsets = flatten_binary_array(
            self._surfaces.take(surface_indices)
        )
        return to_binary_array(content, byte_offsets[offsets]).to_pylist()


@lru_cache(maxsize=2)
def _get_codec_impl(codec: PieceCodec) -> _CodecImpl:
    return _CodecImpl(codec)


def _decode_utf8_lossy(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        escaped = content.decode(errors="surrogateescape")
        return _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)


def _describe_text(text: str) -> str:
    """Identify a text by its length and hash, so that its content never appears in logs."""
    return f"the text of {len(text)} characters with SHA-256 {sha256(text.encode()).hexdigest()}"
