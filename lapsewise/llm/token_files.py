"""Read and write token ids as flat binary files that a trainer can memory-map.

The output directory holds parts that, read in order, list all documents by ascending ``doc_id``.
Each part consists of three headerless little-endian files:

- ``<name>.bin``: the token ids, as uint16 if they fit, otherwise uint32;
- ``<name>.idx``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``<name>.doc``: the int64 ``doc_id`` of each document.

The Parquet table ``manifest`` has one row per part, including its ``base``, the number of tokens in
all preceding parts. It is written last and references only files from successful tasks, so a task
retry or an aborted job never exposes a partially written part to readers.
"""

import re
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from lapsewise.errors import InputError
from lapsewise.llm.batches import to_binary_array, iter_slices, spans
from lapsewise.llm.frames import estimate_partition_count, sanitize_text
from lapsewise.llm.shipping import ship_package
from lapsewise.llm.subwords import Subwords
from lapsewise.sources import files
from lapsewise.sources.scratch import materialize

PART_BYTES = 256 << 20
IDS_PER_READ = 1 << 20

_PART_SCHEMA = "part int, name string, n_documents long, n_null_ids long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: Subwords,
    eos_id: int,
    n_parts: int | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, write the files and return the manifest.

    ``output_dir`` must be accessible to PyArrow on every executor and must not already contain a
    manifest. If ``n_parts`` is not set, one part is written per ``part_bytes`` of text. If that
    gives fewer parts than the session has shuffle partitions, the session's settings determine the
    partitioning instead.

    A null or empty text is encoded as just ``eos_id``, and long texts are never truncated. Null
    ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all kept, ordered by a hash
    of their text. Other columns are ignored. Empty input produces no parts.
    """
    ship_package()
    spark = docs.sparkSession
    manifest_path = files.join(output_dir, "manifest")
    if files.exists(spark, manifest_path):
        raise InputError(f"{output_dir} already holds token files")
    fs, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    fs.mkdirs(hadoop_path)
    uri = files.absolute_uri(spark, output_dir)
    id_bytes = 2 if max(tokenizer.n_ids - 1, eos_id) < 1 << 16 else 4

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_part(batches, uri, tokenizer, eos_id, id_bytes)

    # The input partition id acts as a salt, so even exact duplicates can land in different parts.
    keyed_df = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        xxhash64(sanitize_text()).alias("tie"),
        spark_partition_id().alias("origin"),
    )
    n_parts = n_parts or _estimate_part_count(docs, part_bytes)
    repartition_args = [n_parts] if n_parts else []
    partitioned_df = keyed_df.repartitionByRange(
        *repartition_args, "doc_id", "tie", "origin"
    )
    parts_df = partitioned_df.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write_part, _PART_SCHEMA
    )
    # The prefix sum runs in a single task, but only over one row per part.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base_offset = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    parts_df = materialize(parts_df).withColumns(
        {"base": base_offset, "id_bytes": lit(id_bytes)}
    )
    parts_df.write.parquet(manifest_path)
    return spark.read.schema(parts_df.schema).parquet(manifest_path)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. ``ids`` holds little-endian uint32
    values, regardless of their width on disk.
    """
    ship_package()
    uri = files.absolute_uri(spark, input_dir)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(uri, part)

    manifest_df = spark.read.parquet(files.join(input_dir, "manifest"))
    parts_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "part")
    return parts_df.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def _estimate_part_count(docs: DataFrame, part_bytes: int) -> int | None:
    """Estimate the part count, or return None if the session has enough shuffle partitions."""
    n_parts = estimate_partition_count(docs, octet_length("text"), part_bytes)
    n_shuffle_partitions = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return n_parts if n_parts > n_shuffle_partitions else None


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: Subwords,
    eos_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    if batch is None:
        return
    fs, output_dir = _resolve_file_system(uri)
    partition_id = TaskContext.get().partitionId()
    name = files.unique_name(f"tokens-{partition_id:06d}")
    n_documents = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(fs.open_output_stream(f"{output_dir}/{name}.{suffix}"))
            for suffix in ("bin", "idx", "doc")
        )
        offset_file.write(np.zeros(1, "<u8"))
        while batch is not None:
            doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += batch.num_rows
            n_null_ids += batch["doc_id"].null_count
            for texts in iter_slices(batch["text"]):
                token_ids, offsets = tokenizer.encode(texts, eos_id)
                token_file.write(token_ids.astype(f"<u{id_bytes}"))
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += len(token_ids)
            batch = next(batches, None)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [name],
            "n_documents": [n_documents],
            "n_null_ids": [n_null_ids],
            "n_tokens": [n_tokens],
        }
    )


def _read_part(uri: str, part: dict) -> Iterator[pa.RecordBatch]:
    """Read one part, memory-mapping local files and using range reads for object stores."""
    fs, input_dir = _resolve_file_system(uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    id_bytes = part["id_bytes"]
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(open_file(f"{input_dir}/{part['name']}.{suffix}"))
            for suffix in ("bin", "idx", "doc")
        )
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
        for start, end in spans(offsets, IDS_PER_READ):
            span_offsets = offsets[start : end + 1]
            token_file.seek(span_offsets[0] * id_bytes)
            token_ids = np.frombuffer(
                token_file.read_buffer((span_offsets[-1] - span_offsets[0]) * id_bytes),
                f"<u{id_bytes}",
            )
            if len(token_ids) != span_offsets[-1] - span_offsets[0]:
                raise InputError(f"{part['name']}.bin is shorter than its offsets say")
            is_null = np.arange(start, end) < part["n_null_ids"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:end], mask=is_null),
                    "start": part["base"] + span_offsets[:-1],
                    "n_tokens": np.diff(span_offsets),
                    "ids": to_binary_array(
                        token_ids.astype("<u4"), span_offsets - span_offsets[0]
                    ),
                }
            )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Only the S3 scheme names differ."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
