"""Shingle sets, filtered to the shingles that occur in more than one distinct text.

Exact document frequencies would normally require shuffling one row per shingle. Instead, distinct
texts are partitioned into blocks of a few megabytes, and shingles are hash-partitioned into the
same number of buckets. Each block sends each bucket one request row with a four-byte key and a
count per shingle, and receives a one-byte frequency level per shingle. Key collisions can only
overestimate a frequency, so they never cause a missed match.

The number of rows a task sends is capped. When there are more buckets than that, requests are
routed over several hops, each of which aggregates the requests of many senders and repartitions
them by the next digit of the bucket ID. Responses follow the same route in reverse.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, sha2, unhex, xxhash64

from lapsewise.llm.batches import (
    Parts,
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_slices,
    count_unique_values,
    window_hashes,
)
from lapsewise.llm.frames import sanitize_text
from lapsewise.llm.shipping import ship_package

BLOCK_BYTES = 4 << 20
MAX_FAN_OUT = 8192
HASH_SLICE_BYTES = 1 << 20
MAX_CACHED_TEXTS = 100_000

_LEVELS_PER_DOUBLING = 4
_REQUEST_SCHEMA = "sender long, receiver long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, receiver long, levels binary"


def text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def shared_shingles(docs: DataFrame, width: int, n_blocks: int) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``n_shingles`` and ``shared`` shingles.

    ``shared`` lists 64-bit hashes in a globally consistent order, rarest first.
    ``commonness`` increases with the mean log frequency of the text's shingles.
    """
    route = Route.between(n_blocks)

    def build_requests(block: pa.Table) -> pa.Table:
        shingles = _BlockShingles.of(block, width)
        counts = np.bincount(shingles.shingle)
        return route.questions(1, block["block"][0].as_py(), shingles.distinct, counts)

    def select_shared_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = _collect_ordered_responses(responses)
        encoded = block["text"].cast(pa.binary()).to_pylist()
        digests = pa.array(
            [hashlib.sha256(text).digest() for text in encoded], pa.binary()
        )
        return (
            _BlockShingles.of(block, width)
            .sets(levels)
            .add_column(0, "digest", digests)
        )

    ship_package()
    texts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _deduplicate_texts, "text string"
    )
    texts_with_block = texts.withColumn("block", pmod(xxhash64("text"), lit(n_blocks)))
    blocks = texts_with_block.repartition("block").distinct().groupBy("block")
    responses = route.answers(blocks.applyInArrow(build_requests, _REQUEST_SCHEMA))
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        select_shared_shingles,
        "digest binary, n_shingles long, commonness double, shared array<long>",
    )


def shingle_hashes(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``width``-word shingles. A shorter text with any words yields one shingle."""
    words = Parts.words(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = hash_strings(words.distinct).take(words.index)
    padded = np.insert(hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    return window_hashes(padded, lengths_to_offsets(words.counts + pad_lengths), width)


@dataclass(frozen=True)
class Route:
    """Routes requests from blocks to buckets in ``n_hops`` shuffles with a fixed ``fan_out``.

    Task IDs are numbers in base ``fan_out``. Each hop drops the last digit of the sending block's
    ID and adds the next digit of the bucket ID, derived from the upper 32 bits of the shingle hash.
    """

    n_hops: int
    fan_out: int

    @classmethod
    def between(cls, n_blocks: int) -> "Route":
        n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_blocks)
        return cls(n_hops, next(n for n in count(1) if n**n_hops >= n_blocks))

    def questions(
        self, hop: int, sender: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Split sorted hashes into one request per receiver. The last hop keeps the low 32 bits."""
        bucket_prefixes = (hashes >> np.uint64(32)).astype(
            np.int64
        ) * self.fan_out**hop >> 32
        bucket_prefixes, sizes = count_unique_values(bucket_prefixes)
        n_origins = self.fan_out ** (self.n_hops - hop)
        return pa.table(
            {
                "sender": np.full(len(bucket_prefixes), sender),
                "receiver": bucket_prefixes * n_origins
                + sender // self.fan_out % n_origins,
                "keys": to_binary_array(
                    hashes.astype(self._key_type(hop)), lengths_to_offsets(sizes)
                ),
                "counts": to_binary_array(
                    np.minimum(counts, 255).astype(np.uint8), lengths_to_offsets(sizes)
                ),
            }
        )

    def answers(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        """Return each shingle's log-frequency level; 0 means it occurs in only one text."""

        def aggregate_counts(
            group: pa.Table,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, _ = flatten_binary_array(
                group["keys"].combine_chunks(), self._key_type(hop)
            )
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            counts, _ = flatten_binary_array(group["counts"].combine_chunks())
            return unique_keys, np.bincount(inverse, counts), inverse

        def build_responses(group: pa.Table, levels: np.ndarray) -> pa.Table:
            packed_levels = to_binary_array(
                levels, flatten_binary_array(group["counts"].combine_chunks())[1]
            )
            return group.select(["sender", "receiver"]).append_column(
                "levels", packed_levels
            )

        def compute_levels(group: pa.Table) -> pa.Table:
            _, counts, inverse = aggregate_counts(group)
            return build_responses(
                group,
                (_LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)[inverse],
            )

        def forward_requests(group: pa.Table) -> pa.Table:
            return self.questions(
                hop + 1, group["receiver"][0].as_py(), *aggregate_counts(group)[:2]
            )

        def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
            return build_responses(
                group,
                _collect_ordered_responses(responses).take(aggregate_counts(group)[2]),
            )

        by_receiver = requests.groupBy("receiver")
        if hop == self.n_hops:
            return by_receiver.applyInArrow(compute_levels, _RESPONSE_SCHEMA)
        responses = self.answers(
            by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA), hop + 1
        )
        return by_receiver.cogroup(responses.groupBy("sender")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    def _key_type(self, hop: int) -> str:
        return "u4" if hop == self.n_hops else "u8"


@dataclass(frozen=True)
class _BlockShingles:
    """A block's sorted ``distinct`` shingle hashes and its (``text``, ``shingle``) index pairs."""

    n_texts: int
    distinct: np.ndarray
    text: np.ndarray
    shingle: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_BlockShingles":
        hashes, offsets = _hash_shingles_in_chunks(
            block["text"].combine_chunks(), width
        )
        order = np.argsort(hashes)
        hashes = hashes[order]
        is_new = _mark_run_starts(hashes)
        distinct = hashes[is_new]
        pairs = offsets_to_segment_ids(offsets)[order]
        del hashes, order
        pairs <<= 32
        pairs |= np.cumsum(is_new, dtype=np.uint32) - np.uint32(1)
        pairs.sort()
        pairs = pairs[_mark_run_starts(pairs)]
        return cls(block.num_rows, distinct, pairs >> 32, pairs.astype(np.uint32))

    def sets(self, levels: np.ndarray) -> pa.Table:
        pair_levels = levels.take(self.shingle)
        text_ids = self.text[pair_levels > 0]
        shingle_ids = self.shingle[pair_levels > 0]
        rarest_first = np.argsort(
            text_ids << 8 | pair_levels[pair_levels > 0], kind="stable"
        )
        shared = self.distinct.take(shingle_ids[rarest_first]).view(np.int64)
        n_shingles = np.bincount(self.text, minlength=self.n_texts)
        return pa.table(
            {
                "n_shingles": n_shingles,
                "commonness": np.bincount(self.text, pair_levels, self.n_texts)
                / n_shingles.clip(1),
                "shared": to_list_array(
                    shared,
                    lengths_to_offsets(np.bincount(text_ids, minlength=self.n_texts)),
                ),
            }
        )


def _hash_shingles_in_chunks(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``shingle_hashes`` in chunks, since tokenizing uses many times a text's size in memory."""
    hashes, offsets = zip(
        *(
            shingle_hashes(chunk, width)
            for chunk in iter_slices(texts, HASH_SLICE_BYTES)
        )
    )
    return np.concatenate(hashes), lengths_to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _mark_run_starts(ascending: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(ascending), bool)
    is_first[1:] = ascending[1:] != ascending[:-1]
    return is_first


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate before the shuffle so that a heavily duplicated text does not skew its block."""
    seen: set[bytes] = set()
    for batch in batches:
        texts = batch["text"].unique()
        digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
        is_new = pa.array([digest not in seen for digest in digests], pa.bool_())
        yield pa.record_batch({"text": texts.filter(is_new)})
        if len(seen) > MAX_CACHED_TEXTS:
            seen.clear()
        seen.update(digests)


def _collect_ordered_responses(responses: pa.Table) -> np.ndarray:
    return flatten_binary_array(
        responses.sort_by("receiver")["levels"].combine_chunks()
    )[0]
