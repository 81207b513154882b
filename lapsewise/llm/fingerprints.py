"""Document fingerprints based on content-defined chunking.

A rolling gear hash is computed over a text's bytes, and a chunk ends where its leading bits are
zero. Boundaries therefore depend on the content, so an insertion only affects nearby chunks. The
boundary condition is stricter before the target size and looser after it (normalised chunking),
which concentrates chunk sizes around the target.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    lit,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from lapsewise.llm.batches import to_list_array, flatten_binary_array
from lapsewise.llm.frames import apply_text_udf

TARGET_CHUNK_BYTES = 64
WINDOW_BYTES = 16
LENGTH_MASK = (1 << 15) - 1

_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


def fingerprint(
    text: Column | str = "text", target_bytes: int = TARGET_CHUNK_BYTES
) -> Column:
    """Return a text's distinct chunk hashes as an array of longs in deterministic order.

    Each long packs a 49-bit digest in the high bits and the chunk's byte length in the low bits.
    Chunk sizes range from a quarter of ``target_bytes`` to four times it. A shorter remainder is
    merged into the last chunk, because on its own it would match unrelated texts by chance.

    A null or empty text has no chunks, and long texts are not truncated. Equal texts have equal
    fingerprints, since the result depends on no other column or row. An empty input produces no
    rows.
    """
    if (
        target_bytes.bit_count() != 1
        or not 4 * WINDOW_BYTES <= target_bytes <= LENGTH_MASK // 4
    ):
        raise ValueError("the typical size must be a power of two from 64 to 4096")
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, target_bytes), "array<long>", text
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction of the ``query`` fingerprint's bytes in chunks shared with ``reference``.

    An empty ``query`` scores 1 against an empty ``reference`` and 0 against any other. Returns null
    if either input is null.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return when(
        array_size(query) == 0, (array_size(reference) == 0).cast("double")
    ).otherwise(ratio)


def gear_hashes(content: np.ndarray) -> np.ndarray:
    """Return the 16-bit rolling hash ``hash = 2 * hash + gear[byte]`` after each byte.

    A byte is shifted out after 16 steps, so doubling the window four times replaces a per-byte loop.
    """
    hashes, width = _GEAR_TABLE.take(content), 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sum_chunk_bytes(chunks: Column | str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
    )


def _compute_fingerprints(texts: pa.StringArray, target_bytes: int) -> pa.ListArray:
    """Chunk and hash each text in a batch.

    The minimum chunk size covers the hash window, so no boundary depends on the previous text.
    """
    content, offsets = flatten_binary_array(texts)
    hashes = gear_hashes(content)
    data = content.tobytes()
    find_strict = (hashes < (1 << 16) // (2 * target_bytes)).tobytes().find
    find_loose = (hashes < (1 << 16) // (target_bytes // 2)).tobytes().find
    min_bytes = target_bytes // 4
    max_bytes = target_bytes * 4

    chunk_hashes, chunk_offsets, start = [], [0], 0
    for text_end in offsets[1:].tolist():
        chunks = set()
        while start < text_end:
            end = (
                find_strict(1, start + min_bytes - 1, start + target_bytes - 1) + 1
                or find_loose(1, start + target_bytes - 1, start + max_bytes) + 1
                or start + max_bytes
            )
            if end + min_bytes > text_end:
                end = text_end
            chunks.add(xxh3_64_intdigest(data[start:end]) & ~LENGTH_MASK | end - start)
            start = end
        chunk_hashes += sorted(chunks)
        chunk_offsets.append(len(chunk_hashes))
    return to_list_array(
        np.array(chunk_hashes, np.uint64).view(np.int64), np.array(chunk_offsets)
    )
