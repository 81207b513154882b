"""DataFrame helpers shared by the corpus operators."""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sha2,
    sort_array,
    zeroifnull,
)

from lapsewise.functions.numbers import quoted
from lapsewise.llm.batches import iter_slices
from lapsewise.llm.shipping import ship_package
from lapsewise.operators.joins import join_group_stats
from lapsewise.operators.ordering import BLOCK_COL, Blocks, with_row_index
from lapsewise.sources.scratch import materialize


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def assign_fold(n_folds: int) -> Column:
    """Assign a stable fold from the CRC-32 of ``doc_id`` as a string. Null ids go to fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")), lit(0)) % n_folds


def apply_text_udf(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    return apply_batch_udf(func, return_type, sanitize_text(text))


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply a vectorised function to non-null strings or blobs, a few megabytes at a time.

    The UDF is marked nondeterministic only to stop the optimiser from duplicating it in filters.
    """
    ship_package()

    def apply_to_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_slices(values)])

    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(column)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.record_batch(dict(fields)).to_struct_array()


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    struct_col = temp_column_name("fields")
    rows = rows.withColumn(struct_col, struct)
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def estimate_partition_count(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Return the number of partitions of about ``partition_size`` needed, at least one."""
    return max(1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / partition_size))


def with_rank(
    rows: DataFrame,
    output_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group.

    Large groups are range-partitioned on ``order_by`` and sorted in blocks. The ``tiebreakers``
    columns order rows with equal sort keys, and may hold large values.
    """
    blocks = Blocks.choose(rows, partition_by, order_by)
    rows = blocks.assign(rows)
    keys = [*partition_by, BLOCK_COL]
    block_sizes = (
        rows.where(blocks.in_cut_group).groupBy(*keys).agg(count("*").alias("_size"))
    )
    offset = F.sum("_size").over(
        Window.partitionBy(*partition_by).orderBy(BLOCK_COL)
    ) - col("_size")
    block_offsets = block_sizes.select(*keys, offset.alias("_earlier")).where(
        "_earlier > 0"
    )
    rank_in_block = row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, *tiebreakers)
    )
    rank = zeroifnull("_earlier") + rank_in_block
    return (
        join_group_stats(rows, block_offsets, keys)
        .withColumn(output_col, rank)
        .drop(BLOCK_COL, "_earlier")
    )


def hash_sorted_values(rows: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the hex ``sha256`` of each key's values, sorted ascending and joined by commas.

    Large groups are sorted and concatenated in blocks across tasks. Hashing cannot be parallelised,
    so a key's blocks are then streamed through one task, which holds only a few at a time.
    """
    rows = materialize(rows.select(key_col, value_col))
    blocks = Blocks.choose(rows, [key_col], [value_col])
    joined_values = array_join(
        sort_array(collect_list(value_col)).cast("array<string>"), ","
    )
    small_group_hashes = (
        rows.where(~blocks.in_cut_group)
        .groupBy(key_col)
        .agg(sha2(joined_values, 256).alias("sha256"))
    )
    if not blocks.n_cuts:
        return small_group_hashes

    def hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[key_col], batch["text"].to_pylist())
        )
        for key, group in groupby(pairs, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, text) in enumerate(group):
                digest.update(f",{text}".encode() if index else text.encode())
            yield pa.record_batch(
                {key_col: pa.repeat(key, 1), "sha256": [digest.hexdigest()]}
            )

    block_values = blocks.assign(rows.where(blocks.in_cut_group)).groupBy(
        key_col, BLOCK_COL
    )
    block_values = (
        block_values.agg(joined_values.alias("text"))
        .repartition(key_col)
        .sortWithinPartitions(key_col, BLOCK_COL)
    )
    return small_group_hashes.union(
        block_values.mapInArrow(hash_blocks, small_group_hashes.schema.toNullable())
    )


class MaterializedRows:
    """Rows materialised to shared storage, with a unique row id to distinguish duplicates."""

    def __init__(self, rows: DataFrame):
        self.id = temp_column_name("row")
        self.table = materialize(
            rows.withColumn(self.id, monotonically_increasing_id())
        )

    def numbered(self, order_by: Sequence[Column], output_col: str) -> DataFrame:
        """Add a gapless 0-based row index. Ties get consecutive indices and spread across tasks."""
        sort_keys = [
            key.alias(f"key_{index}")
            for index, key in enumerate([*order_by, col(self.id)])
        ]
        row = F.struct(
            *(quoted(column) for column in self.table.columns if column != self.id)
        )
        keyed = self.table.select(*sort_keys, row.alias("row"))
        indexed, _ = with_row_index(
            keyed, list(map(col, keyed.columns[:-1])), "position"
        )
        return indexed.select(
            col("row").withField(output_col, col("position")).alias("row")
        ).select("row.*")
