"""Exact term counts per language and source, from sparse document vectors.

MLlib's ``CountVectorizer`` fits each language's vocabulary, with no size limit, and converts the
documents to sparse vectors. These are summed per group like a ``Summarizer`` would, first within
each task and then across tasks, except that the sums stay sparse: dense sums would make every task
hold a vocabulary-sized vector for each source.

A vectorizer collects and broadcasts its vocabulary, so the size is estimated first and oversized
vocabularies are hash-partitioned across several vectorizers. Rare languages share one vectorizer,
with a language prefix on each term. Neither affects the counts, because every term is filtered
independently.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    lit,
    octet_length,
    replace,
    split,
    trim,
    unwrap_udt,
    when,
)

from lapsewise.functions.numbers import quoted
from lapsewise.llm.batches import (
    Parts,
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    hash_strings,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    iter_slices,
    count_unique_values,
)
from lapsewise.llm.frames import apply_text_udf, apply_batch_udf, sanitize_text
from lapsewise.sources import files
from lapsewise.sources.parquet import write_table
from lapsewise.sources.scratch import materialize, new_scratch_path, scratch_scope

MIN_DOCUMENTS = 3
NO_VOCABULARY_LIMIT = 2**31 - 1

# Languages with a smaller fraction of the documents share a single vectorizer.
DEDICATED_VECTORIZER_FRACTION = 1 / 32

# Memory budget per vocabulary, and the memory overhead per term on top of its text.
MAX_VOCABULARY_BYTES = 128 << 20
TERM_OVERHEAD_BYTES = 120

BLOCK_TERMS = 4096
MAX_TASK_ENTRIES = 2_000_000

TERM_SUMS_SCHEMA = (
    "lang string, block long, source string, total long,"
    " slots array<int>, counts array<long>, terms array<string>"
)
_PARTIAL_SUMS_SCHEMA = (
    "lang string, source string, block int, slots array<int>, counts array<long>"
)

_TERM_SAMPLING_MODULUS = 16
_SPACE = ord(" ")
# Lowercases ASCII letters, maps other ASCII bytes to a space, and leaves non-ASCII bytes unchanged.
_NORMALIZATION_TABLE = np.array(
    [
        *(
            ord(chr(byte).lower()) if chr(byte).isalpha() else _SPACE
            for byte in range(128)
        )
    ]
    + [*range(128, 256)],
    np.uint8,
)


def term_sums(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    max_vocabulary_bytes: int = MAX_VOCABULARY_BYTES,
) -> DataFrame:
    """Count terms per source, keeping those in at least ``min_documents`` documents of a language.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each
    language's terms are partitioned into blocks. In each block, the row with a null ``source``
    lists the ``terms`` and their language-wide ``counts``. Every source that uses any of them has a
    row with its own ``counts``, where ``slots`` indexes into that list. ``total`` is the sum of a
    row's counts.

    A null text, language or source is treated as an empty string, and long texts are not truncated.
    Duplicate rows count as separate documents. Other columns are ignored. The result is empty if no
    term meets the threshold.
    """
    if min_documents < 1:
        raise ValueError("a term must be in at least one document")
    spark = docs.sparkSession
    output_dir = new_scratch_path(spark, "term-sums")
    part_paths = []
    sanitized_df = docs.select(
        sanitize_text(quoted(lang_col)).alias("lang"),
        sanitize_text(quoted(source_col)).alias("source"),
        "text",
    )
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=min_documents,
        vocabSize=NO_VOCABULARY_LIMIT,
    )

    def write_term_sums(texts: DataFrame, proxy_docs: DataFrame) -> None:
        model = vectorizer.fit(proxy_docs)
        terms = pc.replace_substring_regex(
            pa.array(model.vocabulary, pa.string()), "^.*:", ""
        )
        if len(terms):
            vocabulary = spark.sparkContext.broadcast(terms)
            vectors_df = model.transform(texts.withColumn("terms", split("text", " ")))
            part_paths.append(files.join(output_dir, str(len(part_paths))))
            write_table(
                _aggregate_term_vectors(vectors_df, vocabulary, len(part_paths)),
                part_paths[-1],
            )
            vocabulary.unpersist()

    with scratch_scope(spark):
        for language_df in _split_by_language(sanitized_df):
            with scratch_scope(spark):
                for partition in _split_by_vocabulary_size(
                    language_df, min_documents, max_vocabulary_bytes
                ):
                    write_term_sums(*partition)
    return spark.read.schema(TERM_SUMS_SCHEMA).parquet(*part_paths)


def spaced_terms(texts: pa.StringArray) -> pa.StringArray:
    """Normalize each text to terms separated by one space, with at most one space at either end."""
    text_bytes, offsets = flatten_binary_array(texts)
    normalized = _NORMALIZATION_TABLE.take(text_bytes)
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    return to_binary_array(
        normalized[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))
    ).view(pa.string())


def _split_by_language(df: DataFrame) -> list[DataFrame]:
    """Normalize the texts and return one DataFrame per common language, plus one for the rest."""
    lang_counts = df.groupBy("lang").count()
    min_count = lang_counts.agg(F.sum("count") * DEDICATED_VECTORIZER_FRACTION).scalar()
    common_langs = sorted(
        row.lang for row in lang_counts.where(col("count") >= min_count).collect()
    )
    partition_id = array_position(lit(common_langs).cast("array<string>"), col("lang"))
    df = df.withColumns(
        {"part": partition_id, "text": trim(apply_text_udf(spaced_terms, "string"))}
    )

    prefix = concat(F.hex("lang"), lit(":"))
    prefixed_text = concat(prefix, replace("text", lit(" "), concat(lit(" "), prefix)))
    text = when(col("part") == 0, prefixed_text).otherwise(col("text"))
    return _materialize_partitions(df.where("text <> ''").withColumn("text", text))


def _split_by_vocabulary_size(
    texts: DataFrame, min_documents: int, max_bytes: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (texts, proxy documents) pairs, partitioned so each vocabulary fits ``max_bytes``."""
    proxy_docs = materialize(_build_proxy_documents(texts, min_documents))
    n_parts = math.ceil(
        _estimate_vocabulary_bytes(proxy_docs, min_documents) / max_bytes
    )
    if n_parts <= 1:
        yield texts, proxy_docs
        return
    terms_by_partition = apply_batch_udf(
        lambda batch: _hash_partition_terms(batch, n_parts),
        "map<long, string>",
        col("text"),
    )
    exploded_df = texts.select(
        "lang", "source", explode(terms_by_partition).alias("part", "text")
    )
    for partition_df in _materialize_partitions(exploded_df):
        yield partition_df, _build_proxy_documents(partition_df, min_documents)


def _materialize_partitions(df: DataFrame) -> list[DataFrame]:
    """Write ``df`` partitioned by ``part`` in one pass, so each partition can be scanned alone."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "parts")
    df.write.parquet(path, partitionBy="part")
    partition_dirs = [
        name for name in files.list_names(spark, path) if name.startswith("part=")
    ]
    return [
        spark.read.schema(df.drop("part").schema).parquet(files.join(path, n))
        for n in partition_dirs
    ]


def _build_proxy_documents(texts: DataFrame, min_documents: int) -> DataFrame:
    """Build ``terms`` lists from which a vectorizer learns the same vocabulary as from the texts.

    Each slice of a few megabytes of text yields up to ``min_documents`` lists, where the n-th holds
    the terms with a document frequency of at least n in that slice. This makes fitting much cheaper
    and keeps the vectorizer's 32-bit document counters from overflowing.
    """

    def build_proxy_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                terms = Parts.words(text_slice)
                term_doc_keys, _ = count_unique_values(
                    terms.index * np.int64(len(text_slice))
                    + offsets_to_segment_ids(terms.offsets)
                )
                doc_freqs = np.bincount(term_doc_keys // len(text_slice))
                for min_freq in range(1, min(min_documents, doc_freqs.max()) + 1):
                    frequent_terms = terms.distinct.filter(doc_freqs >= min_freq)
                    offsets = np.append(
                        np.arange(0, len(frequent_terms), BLOCK_TERMS),
                        len(frequent_terms),
                    )
                    yield pa.record_batch(
                        {"terms": to_list_array(frequent_terms, offsets)}
                    )

    return texts.select("text").mapInArrow(build_proxy_batches, "terms array<string>")


def _estimate_vocabulary_bytes(proxy_docs: DataFrame, min_documents: int) -> int:
    """Estimate the vocabulary's memory size from exact counts of a 1-in-16 hash sample of terms."""
    terms_df = proxy_docs.select(explode("terms").alias("term"))
    sample_counts = (
        terms_df.where(F.hash("term") % _TERM_SAMPLING_MODULUS == 0)
        .groupBy("term")
        .count()
    )
    frequent_terms = sample_counts.where(col("count") >= min_documents)
    sample_bytes = frequent_terms.agg(
        F.sum(octet_length("term") + TERM_OVERHEAD_BYTES)
    ).first()[0]
    return _TERM_SAMPLING_MODULUS * (sample_bytes or 0)


def _hash_partition_terms(texts: pa.StringArray, n_parts: int) -> pa.MapArray:
    """Hash-partition each text's terms into a map of partition id to space-separated terms."""
    terms = Parts.words(texts)
    partition_ids = (hash_strings(terms.distinct) % np.uint64(n_parts)).astype(np.int64)
    group_keys = (
        offsets_to_segment_ids(terms.offsets) * n_parts + partition_ids[terms.index]
    )
    grouped_terms = terms.distinct.take(terms.index[np.argsort(group_keys)])
    group_keys, group_sizes = count_unique_values(group_keys)
    map_offsets = pa.array(
        np.searchsorted(group_keys, np.arange(len(texts) + 1) * n_parts), pa.int32()
    )
    joined_terms = pc.binary_join(
        to_list_array(grouped_terms, lengths_to_offsets(group_sizes)), " "
    )
    return pa.MapArray.from_arrays(map_offsets, group_keys % n_parts, joined_terms)


def _aggregate_term_vectors(
    vectors_df: DataFrame, vocabulary: Broadcast, vectorizer_id: int
) -> DataFrame:
    """Aggregate one vectorizer's document vectors into ``term_sums`` rows.

    The vocabulary is ordered by frequency, so terms are assigned to blocks round-robin. To avoid
    skew, a hot source's documents are pre-aggregated map-side and its partial sums are spread over
    all tasks.
    """
    n_blocks = math.ceil(len(vocabulary.value) / BLOCK_TERMS)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulator = _SparseAccumulator(n_blocks)
        for batch in batches:
            indices, offsets = flatten_list_array(batch["indices"])
            slots, blocks = np.divmod(indices, n_blocks)
            accumulator.add(
                batch,
                blocks * BLOCK_TERMS + slots,
                flatten_list_array(batch["values"])[0],
                offsets,
            )
            if accumulator.n_merged > MAX_TASK_ENTRIES:
                yield accumulator.by_block()
                accumulator = _SparseAccumulator(n_blocks)
        yield accumulator.by_block()

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulator = _SparseAccumulator(1)
        for batch in batches:
            slots, offsets = flatten_list_array(batch["slots"])
            accumulator.add(
                batch, slots, flatten_list_array(batch["counts"])[0], offsets
            )
            block = batch["block"][0].as_py()
        source_sums = accumulator.by_block()
        slots, offsets = flatten_list_array(source_sums["slots"])
        counts, _ = flatten_list_array(source_sums["counts"])
        used_slots, slots = np.unique(slots, return_inverse=True)
        lang_counts = np.zeros(len(used_slots), np.int64)
        np.add.at(lang_counts, slots, counts)

        n_rows = len(source_sums) + 1
        offsets = np.append(offsets, offsets[-1] + len(used_slots))
        slots = np.append(slots, np.arange(len(used_slots)))
        counts = np.append(counts, lang_counts)
        terms = vocabulary.value.take(used_slots.astype(np.int64) * n_blocks + block)
        yield pa.record_batch(
            {
                "lang": pa.repeat(source_sums["lang"][0], n_rows),
                "block": np.full(n_rows, (vectorizer_id << 32) + block),
                "source": pa.concat_arrays(
                    [source_sums["source"], pa.nulls(1, pa.string())]
                ),
                "total": segment_sums(counts, offsets),
                "slots": to_list_array(slots.astype(np.int32), offsets),
                "counts": to_list_array(counts, offsets),
                "terms": to_list_array(
                    terms, np.append(np.zeros(n_rows, int), len(used_slots))
                ),
            }
        )

    entries_df = vectors_df.select(
        "lang", "source", unwrap_udt("vector").alias("vector")
    )
    entries_df = entries_df.select("lang", "source", "vector.indices", "vector.values")
    partial_sums = entries_df.mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
    return partial_sums.groupBy("lang", "block").applyInArrow(
        merge_partial_sums, TERM_SUMS_SCHEMA
    )


class _SparseAccumulator:
    """Accumulates a sparse vector of integer counts for each (language, source) group."""

    def __init__(self, n_blocks: int):
        self._n_blocks = n_blocks
        self._groups: dict[tuple[str, str], int] = {}
        self._entries = pa.table(
            {"cell": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)}
        )
        self.n_merged = 0

    def add(
        self,
        batch: pa.RecordBatch,
        indices: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Add each row's vector, a segment of ``indices`` and ``counts``, to its group's sum."""
        group_keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        group_ids = np.array(
            [self._groups.setdefault(key, len(self._groups)) for key in group_keys], int
        )
        flat_indices = (
            np.repeat(group_ids * self._n_blocks * BLOCK_TERMS, np.diff(offsets))
            + indices
        )
        new_entries = pa.table({"cell": flat_indices, "count": counts.astype(np.int64)})
        self._entries = pa.concat_tables([self._entries, new_entries])
        if len(self._entries) > self.n_merged + MAX_TASK_ENTRIES:
            self._merge()

    def by_block(self) -> pa.RecordBatch:
        """Return the current sums, with one row per non-empty (group, block) pair."""
        self._merge()
        flat_indices, counts = (column.to_numpy() for column in self._entries.columns)
        sort_order = np.argsort(flat_indices)
        row_keys, slots = np.divmod(flat_indices[sort_order], BLOCK_TERMS)
        row_keys, row_lengths = count_unique_values(row_keys)
        group_ids, blocks = np.divmod(row_keys, self._n_blocks)
        return pa.record_batch(
            {
                "lang": pa.array([lang for lang, _ in self._groups], pa.string()).take(
                    group_ids
                ),
                "source": pa.array(
                    [source for _, source in self._groups], pa.string()
                ).take(group_ids),
                "block": blocks.astype(np.int32),
                "slots": to_list_array(
                    slots.astype(np.int32), lengths_to_offsets(row_lengths)
                ),
                "counts": to_list_array(
                    counts[sort_order], lengths_to_offsets(row_lengths)
                ),
            }
        )

    def _merge(self) -> None:
        merged = self._entries.group_by("cell", use_threads=False).aggregate(
            [("count", "sum")]
        )
        self._entries = pa.table({"cell": merged["cell"], "count": merged["count_sum"]})
        self.n_merged = len(merged)
