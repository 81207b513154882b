"""Data skipping for key-sorted Parquet files using range predicates.

Parquet stores min/max statistics per column for every row group and page. In files sorted by key
these ranges do not overlap, so a scan for a few keys reads about one page per key, regardless of
table size.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegralType, StructField, TimestampType

from lapsewise.functions.numbers import quoted

# A page is the smallest unit that a scan can read.
PAGE_ROWS = 2048
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(PAGE_ROWS)}

# Maximum ranges in one scan's predicate. Additional ranges are split across several scans.
MAX_RANGES = 64
MAX_SCANS = 32

# Estimated overhead per scan, in rows read: a fixed cost for planning, plus a fraction of the total
# row count for opening the files.
SCAN_COST_ROWS = 100_000
FILE_OPEN_COST_FRACTION = 0.01

KeyRange = tuple[int, int]


class KeyStats(NamedTuple):
    """Row count and min/max key of files sorted by the integer column ``key``."""

    key: str
    n_rows: int
    least: int
    greatest: int


def range_partition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys``, so each output file holds a contiguous key range."""
    columns = [quoted(key) for key in keys]
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def supports_data_skipping(field: StructField) -> bool:
    """Return whether the column is an integer or a timestamp (treated as epoch microseconds)."""
    return isinstance(field.dataType, IntegralType | TimestampType)


def compute_covering_ranges(
    values: np.ndarray, max_ranges: int = MAX_RANGES
) -> list[KeyRange]:
    """Return up to ``max_ranges`` closed ranges that cover the integers as tightly as possible."""
    values = np.unique(values).astype(np.int64)
    if not len(values):
        return []
    # Viewing the gaps as unsigned keeps them correct even when the int64 difference overflows.
    gaps = np.diff(values).view(np.uint64)
    widest = np.argsort(gaps, kind="stable")[::-1][: max_ranges - 1]
    breaks = np.sort(widest[gaps[widest] > 1])
    starts = values[np.append(0, breaks + 1)]
    ends = values[np.append(breaks, -1)]
    return list(zip(starts.tolist(), ends.tolist()))


def plan_range_scans(values: np.ndarray, stats: KeyStats) -> list[Sequence[KeyRange]]:
    """Return disjoint ranges covering the values within the min/max of ``stats``, grouped by scan.

    The number of scans is doubled when the skipped rows outweigh the overhead, assuming uniformly
    distributed stored keys. That assumption affects only how much is read, never the result.
    """
    values = values[(stats.least <= values) & (values <= stats.greatest)]
    rows_per_key = stats.n_rows / (stats.greatest - stats.least + 1)
    scan_cost = SCAN_COST_ROWS + FILE_OPEN_COST_FRACTION * stats.n_rows

    def estimate_cost(scans: list[Sequence[KeyRange]]) -> float:
        widths = [end - start for ranges in scans for start, end in ranges]
        return (
            len(scans) * scan_cost
            + len(widths) * PAGE_ROWS
            + sum(widths) * rows_per_key
        )

    scan_limit = min(int(stats.n_rows / scan_cost) + 1, MAX_SCANS)
    candidates = (
        compute_covering_ranges(values, MAX_RANGES << n)
        for n in range(scan_limit.bit_length())
    )
    return min(
        (list(batched(ranges, MAX_RANGES)) for ranges in candidates), key=estimate_cost
    )


def build_range_predicate(field: StructField, ranges: Sequence[KeyRange]) -> Column:
    """Build a Parquet pushdown predicate that matches keys in any of the ascending ranges.

    Parquet reduces a long ``IN`` list to its min and max, but evaluates comparisons individually.
    The comparisons are nested as a binary search, so only a few are evaluated per row.
    """
    name = quoted(field.name)
    template = (
        "timestamp_micros({}L)" if isinstance(field.dataType, TimestampType) else "{}L"
    )

    def build_sql(subset: Sequence[KeyRange]) -> str:
        if len(subset) == 1:
            start, end = map(template.format, subset[0])
            return f"{name} >= {start} AND {name} <= {end}"
        lower = subset[: len(subset) // 2]
        upper = subset[len(subset) // 2 :]
        split = template.format(upper[0][0])
        return f"({name} < {split} AND {build_sql(lower)} OR {name} >= {split} AND {build_sql(upper)})"

    return expr(build_sql(ranges)) if ranges else lit(False)
