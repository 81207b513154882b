"""Change detection for incremental processing, so that a rerun recomputes only what changed.

Digests are sums of 64-bit row hashes, so they are independent of row order and file layout. Each
task computes a partial sum, so the input rows are never shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructType

from lapsewise.functions.numbers import quoted
from lapsewise.sources.skipping import compute_covering_ranges, build_range_predicate

# Period key for rows with a null timestamp.
NULL_PERIOD_KEY = "none"

BLOCK_ROWS = 256
MAX_BLOCKS = 16_384

CHANGE_TYPES = ("inserted", "updated", "deleted")

_INT64_INFO = np.iinfo(np.int64)
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

Digests = Mapping[str, str]


def format_period_key(period: Column) -> Column:
    """Format a date as the string key of its digest."""
    return coalesce(period.cast("string"), lit(NULL_PERIOD_KEY))


def sum_row_hashes(rows: DataFrame) -> Column:
    """Return an aggregate that sums the row hashes. Unlike with XOR, duplicates do not cancel."""
    return F.sum(_row_hash(rows).cast("decimal(20, 0)"))


def compute_period_digests(rows: DataFrame, period: Column) -> dict[str, str]:
    """Compute a digest over all columns for each non-empty period, such as a day or a month.

    Digests have the form ``<row count>:<hash sum>``. Only one per calendar period is collected.
    """
    digest = concat_ws(":", count("*"), sum_row_hashes(rows))
    return dict(rows.groupBy(format_period_key(period)).agg(digest).collect())


def count_undated_rows(digests: Digests) -> int:
    return int(digests.get(NULL_PERIOD_KEY, "0").partition(":")[0])


def find_changed_periods(previous: Digests, now: Digests) -> list[str]:
    """Return the keys of the periods with inserted, updated or deleted rows."""
    return sorted(key for key in {*previous, *now} if previous.get(key) != now.get(key))


def in_periods(period: Column, period_keys: Iterable[str]) -> Column:
    """Return a predicate for whether ``period`` is in ``period_keys``. Null dates never match."""
    dates = [lit(key).cast("date") for key in period_keys if key != NULL_PERIOD_KEY]
    return period.isNotNull() & period.isin(dates)


def diff_rows_by_block(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``diff_rows`` efficiently for two large, mostly identical tables.

    Rows are bucketed into blocks by key, and only blocks whose digests differ are shuffled and
    compared. If the first key is an integer, blocks are key ranges, so the second scan can skip
    key-sorted files outside the changed ranges.
    """
    new_df = new_df.select(*map(quoted, old_df.columns))
    key_field = old_df.schema[keys[0]]
    key_name = quoted(key_field.name)
    is_integer_key = isinstance(key_field.dataType, IntegralType)
    n_rows, min_key, max_key = old_df.agg(
        count("*"), F.min(key_name), F.max(key_name)
    ).first()
    n_blocks = min(n_rows // BLOCK_ROWS, MAX_BLOCKS)
    if n_blocks < 2:
        return diff_rows(old_df, new_df, keys)

    if is_integer_key:
        shift = ((max_key - min_key) // n_blocks).bit_length() or 1
        underflow_block = (min_key >> shift) - 1
        overflow_block = (max_key >> shift) + 1
        block_expr = f"least(greatest(shiftright(bigint({key_name}), {shift}), {underflow_block}L), {overflow_block}L)"
    else:
        block_expr = f"pmod(xxhash64({', '.join(map(quoted, keys))}), {n_blocks})"

    def hash_rows(rows: DataFrame) -> DataFrame:
        return rows.select(
            expr(block_expr).alias("block"), _row_hash(rows).alias("hash")
        )

    # Rows present in both tables cancel out under XOR.
    block_xors = (
        hash_rows(old_df)
        .union(hash_rows(new_df))
        .groupBy("block")
        .agg(bit_xor("hash").alias("rest"))
    )
    changed_blocks = [row.block for row in block_xors.where("rest <> 0").collect()]
    in_changed_block = (
        expr(f"{block_expr} IN ({', '.join(map(str, changed_blocks))})")
        if changed_blocks
        else lit(False)
    )
    if is_integer_key:
        key_ranges = [
            (
                _INT64_INFO.min if start == underflow_block else start << shift,
                _INT64_INFO.max if end == overflow_block else ((end + 1) << shift) - 1,
            )
            for start, end in compute_covering_ranges(np.array(changed_blocks))
        ]
        in_changed_block = (
            build_range_predicate(key_field, key_ranges) & in_changed_block
        )
    return diff_rows(
        old_df.where(in_changed_block), new_df.where(in_changed_block), keys
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with its ``change`` and the row ``before`` and ``after``.

    ``change`` is ``inserted``, ``updated`` or ``deleted``. Both tables must have the same columns
    and unique, non-null keys. The comparison is null-safe, and NaN equals NaN.
    """

    def prepare_join_side(rows: DataFrame, alias: str) -> DataFrame:
        rows = rows.select(*map(quoted, old_df.columns))
        return rows.select(
            struct(*map(quoted, keys)).alias("key"),
            struct(*map(quoted, old_df.columns)).alias(alias),
            struct(*_comparable_columns(rows)).alias(f"{alias}_values"),
        )

    joined_df = prepare_join_side(old_df, "before").join(
        prepare_join_side(new_df, "after"), "key", "full"
    )
    return joined_df.where("NOT before_values <=> after_values").selectExpr(
        "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'"
        " ELSE 'updated' END AS change",
        "before",
        "after",
    )


def change_counts() -> list[Column]:
    """Return the aggregate expressions ``n_inserted``, ``n_updated`` and ``n_deleted``."""
    return [
        count_if(col("change") == change).alias(f"n_{change}")
        for change in CHANGE_TYPES
    ]


def _comparable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, nested ones as JSON: maps lack equality and hashes skip nested nulls."""
    return [
        (
            to_json(quoted(field.name), _MICROSECOND_TIMESTAMP_FORMATS).alias(
                field.name
            )
            if isinstance(field.dataType, ArrayType | MapType | StructType)
            else col(quoted(field.name))
        )
        for field in rows.schema
    ]


def _row_hash(rows: DataFrame) -> Column:
    """Hash each column along with a null indicator, because Spark's hash skips nulls."""
    return xxhash64(
        *(
            part
            for value in _comparable_columns(rows)
            for part in (value, value.isNull())
        )
    )
