"""Exact, linearly interpolated quantiles that never collect a column's values on one node.

The built-in ``percentile`` collects every distinct value of a group in one task. For whole columns
we instead refine histograms around the target ranks, which takes two or three scans and shuffles
only bucket counts. For groups we use running counts. Null and NaN are ignored throughout.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    broadcast,
    coalesce,
    col,
    expr,
    isnan,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import IntegralType

from lapsewise.functions.numbers import complex_literal, floor_div, quoted
from lapsewise.operators.columns import unpivot_numeric_columns
from lapsewise.operators.ordering import running_aggregates, total
from lapsewise.sources.reports import create_local_df

QUARTILES = (0.25, 0.5, 0.75)

# At this accuracy, the sketch's rank error is at most 1/10,000 of the value count.
SKETCH_ACCURACY = 10_000

CELLS_PER_LOG_UNIT = 48
SLICES_PER_PASS = 2**17
MIN_SLICES_PER_RANGE = 2**12


@dataclass(frozen=True)
class Distribution:
    """A column's value and missing counts, and its values at the requested zero-based ranks."""

    n_values: int
    n_missing: int
    ranked: dict[int, float | int] = field(default_factory=dict)

    def exact_quantile(self, q: float) -> Fraction | None:
        return (
            _interpolate(q, self.n_values, self.ranked.__getitem__)
            if self.n_values
            else None
        )

    def quantile(self, q: float) -> float | None:
        return float(self.exact_quantile(q)) if self.n_values else None

    def median_filled_quantile(self, q: float) -> float | None:
        """Return the quantile the column would have after median imputation."""
        if not self.n_values:
            return None

        def value_at(rank: int) -> float:
            original_rank = _rank_before_imputation(rank, self.n_values, self.n_missing)
            return (
                self.quantile(0.5)
                if original_rank is None
                else self.ranked[original_rank]
            )

        return float(_interpolate(q, self.n_values + self.n_missing, value_at))


def compute_distributions(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    *,
    median_filled: bool = False,
    weight: str | None = None,
) -> dict[str, Distribution]:
    """Compute the order statistics needed to evaluate the given quantiles for each column.

    With ``median_filled``, read the results with ``median_filled_quantile``, which avoids imputing
    the column and scanning it again. ``weight`` names a column of frequency weights.
    """

    def get_ranks(_: str, n_values: int, n_missing: int) -> set[int]:
        if not median_filled:
            return _bracketing_ranks(quantiles, n_values)
        imputed_ranks = _bracketing_ranks(quantiles, n_values + n_missing)
        original_ranks = {
            _rank_before_imputation(rank, n_values, n_missing) for rank in imputed_ranks
        }
        return (original_ranks - {None}) | _bracketing_ranks([0.5], n_values)

    return order_statistics(df, columns, get_ranks, weight)


def quantile(
    df: DataFrame, column: str, q: float, weight: str | None = None
) -> float | None:
    return compute_distributions(df, [column], [q], weight=weight)[column].quantile(q)


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[str, int, int], Iterable[int]],
    weight: str | None = None,
) -> dict[str, Distribution]:
    """Find each column's values at the ranks returned by ``get_ranks(name, n_values, n_missing)``.

    The first scan builds a histogram on a fixed logarithmic grid. Each later scan splits the ranges
    that contain an unresolved rank into at least 4,096 slices, so five suffice even for 64 bits.
    """
    if not columns:
        return {}
    all_integers = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in columns
    )
    values = _unpivot_with_grid_cell(
        df, columns, weight, "long" if all_integers else "double"
    )
    histogram = values.groupBy("position", "cell").agg(*_range_aggregates())
    cells_by_column: dict[str, dict] = {name: {} for name in columns}
    for row in histogram.collect():
        cells_by_column[columns[row.position]][row.cell] = row

    distributions, ranges = {}, []
    for name, cells in cells_by_column.items():
        n_missing = cells.pop(None).size if None in cells else 0
        n_values = sum(row.size for row in cells.values())
        distributions[name] = Distribution(n_values, n_missing)
        target_ranks = (
            tuple(sorted(get_ranks(name, n_values, n_missing))) if n_values else ()
        )
        n_below = 0
        for cell, row in sorted(cells.items()):
            ranges.append(
                _ValueRange(
                    name, cell, row.low, row.high, n_below, row.size, target_ranks
                )
            )
            n_below += row.size

    while ranges := _settle(ranges, distributions):
        ranges = _refine_ranges(df, ranges, weight)
    return distributions


def grouped_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return ``n_values`` and one column per named quantile for each group with at least one value.

    Quantiles of an integer column, such as epoch microseconds, are rounded down to integers.
    """
    value = col(column)
    running_counts = running_aggregates(
        df.where(value.isNotNull() & ~isnan(value)),
        by,
        [column],
        before=[total("n", lit(1))],
        after=[total("n", lit(1))],
    )
    group_size = col("n_before") + col("n") + col("n_after")
    is_integer = isinstance(df.schema[column].dataType, IntegralType)

    def build_quantile_expr(q: Fraction) -> Column:
        # Ranks are scaled by q's denominator, so that comparing them with q * (n - 1) is exact.
        target = (group_size - 1) * q.numerator
        first_rank = col("n_before")
        last_rank = col("n_before") + col("n") - 1
        lower = F.max(when(first_rank * q.denominator <= target, value))
        upper = F.min(when(last_rank * q.denominator >= target, value))
        step = (upper - lower) * (F.max(target) % q.denominator)
        return lower + (
            floor_div(step, q.denominator) if is_integer else step / q.denominator
        )

    return running_counts.groupBy(*by).agg(
        coalesce(F.sum("n"), lit(0)).alias("n_values"),
        *(
            build_quantile_expr(as_fraction(q)).alias(name)
            for name, q in quantiles.items()
        ),
    )


def approx_quantiles(value: Column | str, quantiles: Sequence[float]) -> Column:
    """Return an aggregate that estimates an array of quantiles in one pass with a mergeable sketch."""
    return approx_percentile(
        value, complex_literal(list(quantiles), "array<double>"), SKETCH_ACCURACY
    )


def as_fraction(proportion: float) -> Fraction:
    """Convert a float such as 0.6 to its intended fraction, to avoid rounding errors in ranks."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {proportion}")
    return Fraction(proportion).limit_denominator(10**6)


@dataclass(frozen=True)
class _ValueRange:
    """A column's ``size`` values in [``low``, ``high``], preceded by ``below`` smaller values."""

    column: str
    cell: int
    low: float | int
    high: float | int
    below: int
    size: int
    ranks: tuple[int, ...]


def _unpivot_with_grid_cell(
    df: DataFrame, columns: Sequence[str], weight: str | None, sql_type: str
) -> DataFrame:
    row_weight = (col(weight) if weight else lit(1)).alias("copies")
    if sql_type == "long":
        integers = array(*(col(quoted(name)).cast("long") for name in columns))
        values = df.select(row_weight, posexplode(integers).alias("position", "value"))
    else:
        values = unpivot_numeric_columns(df, columns, row_weight)
    # Every nonzero double exceeds exp(-745) in magnitude, so this is positive and grows with |value|.
    magnitude = f"floor((ln(abs(double(value))) + 746) * {CELLS_PER_LOG_UNIT})"
    return values.withColumn(
        "cell", expr(f"IF(value = 0, 0, bigint(sign(value)) * {magnitude})")
    )


def _range_aggregates() -> list[Column]:
    return [
        expr(sql)
        for sql in ("sum(copies) AS size", "min(value) AS low", "max(value) AS high")
    ]


def _settle(
    ranges: Iterable[_ValueRange], distributions: Mapping[str, Distribution]
) -> list[_ValueRange]:
    """Record the ranks resolved by each range's bounds; return the ranges with unresolved ranks."""
    unresolved_ranges = []
    for value_range in ranges:
        first = value_range.below
        last = value_range.below + value_range.size - 1
        unresolved_ranks = []
        for rank in value_range.ranks[
            bisect_left(value_range.ranks, first) : bisect_right(
                value_range.ranks, last
            )
        ]:
            if rank == last:
                distributions[value_range.column].ranked[rank] = value_range.high
            elif rank == first or value_range.low == value_range.high:
                distributions[value_range.column].ranked[rank] = value_range.low
            else:
                unresolved_ranks.append(rank)
        if unresolved_ranks:
            unresolved_ranges.append(
                replace(value_range, ranks=tuple(unresolved_ranks))
            )
    return unresolved_ranges


def _refine_ranges(
    df: DataFrame, ranges: Sequence[_ValueRange], weight: str | None
) -> list[_ValueRange]:
    """Split ranges into equal-width slices; return those with a target rank, at most one per rank."""
    columns = sorted({value_range.column for value_range in ranges})
    sql_type = "long" if isinstance(ranges[0].low, int) else "double"
    bounds = create_local_df(
        df.sparkSession,
        [
            {
                "span": index,
                "position": columns.index(value_range.column),
                **vars(value_range),
            }
            for index, value_range in enumerate(ranges)
        ],
        f"span int, position int, cell long, low {sql_type}, high {sql_type}",
    )
    n_slices = max(SLICES_PER_PASS // len(ranges), MIN_SLICES_PER_RANGE)
    offsets = [
        [rank - value_range.below for rank in value_range.ranks]
        for value_range in ranges
    ]
    matching_slices = (
        _unpivot_with_grid_cell(df, columns, weight, sql_type)
        .join(broadcast(bounds), ["position", "cell"])
        .where("value >= low AND value <= high")
        .groupBy(
            "span", expr(f"floor((value - low) / (high - low) * {n_slices}) AS slice")
        )
        .agg(*_range_aggregates())
        .withColumn(
            "before", expr("sum(size) OVER (PARTITION BY span ORDER BY slice) - size")
        )
        .withColumn("offsets", complex_literal(offsets, "array<array<long>>"))
        .where(
            "exists(offsets[span], wanted -> wanted >= before AND wanted < before + size)"
        )
        .drop("offsets")
        .collect()
    )
    return [
        replace(
            ranges[row.span],
            low=row.low,
            high=row.high,
            below=ranges[row.span].below + row.before,
            size=row.size,
        )
        for row in matching_slices
    ]


def _bracketing_ranks(quantiles: Iterable[float], size: int) -> set[int]:
    positions = [as_fraction(q) * (size - 1) for q in quantiles]
    return {*map(math.floor, positions), *map(math.ceil, positions)}


def _interpolate(
    q: float, size: int, value_at: Callable[[int], float | int]
) -> Fraction:
    position = as_fraction(q) * (size - 1)
    lower = Fraction(value_at(math.floor(position)))
    upper = Fraction(value_at(math.ceil(position)))
    return lower + (upper - lower) * (position % 1)


def _rank_before_imputation(rank: int, n_values: int, n_missing: int) -> int | None:
    """Map a rank after median imputation to its original rank, or None for an imputed value.

    Imputed values all sort into the middle of the column.
    """
    middle = n_values // 2
    if rank < middle:
        return rank
    return None if rank < middle + n_missing else rank - n_missing
