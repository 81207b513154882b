"""Running aggregates and row indexes over ordered groups of any size.

A plain window sorts each group in one task. This module first range-partitions the rows into blocks
of similar size, so a large group is distributed over many tasks. Each block then receives one
summary row per direction with its group's aggregates over the preceding or following blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from lapsewise.functions.numbers import complex_literal
from lapsewise.operators.columns import with_pushdown_barrier
from lapsewise.operators.joins import SKEW_SAMPLE_FRACTION
from lapsewise.session import BUCKETS_PER_PARTITION, get_shuffle_bucket_count

BLOCK_COL = "_block"
MAX_BLOCKS = 32_768
MIN_BLOCK_ROWS = 128
SAMPLES_PER_BLOCK = 32
ROWS_PER_SORT = 500_000

_SIDE_COL = "_side"


@dataclass(frozen=True)
class Measure:
    """An aggregate that supports partial aggregation.

    Each row contributes ``value`` to a column called ``name``. ``collapse`` aggregates that column
    over rows, and ``merge`` combines the partial results over a window frame.
    """

    name: str
    value: Column
    collapse: Column
    merge: Callable[[WindowSpec], Column]


def total(name: str, value: Column) -> Measure:
    sum_expr = F.sum(name)
    return Measure(
        name, value, sum_expr, lambda window: coalesce(sum_expr.over(window), lit(0))
    )


def count_measure(name: str, condition: Column) -> Measure:
    return total(name, when(condition, 1).otherwise(0))


def least(name: str, value: Column) -> Measure:
    return Measure(name, value, F.min(name), F.min(name).over)


def greatest(name: str, value: Column) -> Measure:
    return Measure(name, value, F.max(name), F.max(name).over)


@dataclass(frozen=True)
class Blocks:
    """Fixed range boundaries that split large ordered groups into blocks of similar size.

    The boundaries (``cuts``) are values of the sort key (``place``) taken from a bounded sample.
    They only affect load balancing, never the result.
    ``has_heavy_ties`` means the sample contains a hot key, whose rows no boundary can split.
    ``n_sorts`` is the number of tasks needed to keep each task's sort small.
    """

    place: Column
    cuts: Column
    n_cuts: int
    in_cut_group: Column
    has_heavy_ties: bool
    n_sorts: int

    @classmethod
    def choose(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        sample: DataFrame | None = None,
    ) -> "Blocks":
        """Choose block boundaries by counting and sampling the rows, in two scans.

        Passing a random ``sample`` of ``SKEW_SAMPLE_FRACTION`` of the rows avoids both scans,
        unless the sample is too small.
        """
        n_rows = (
            rows.count()
            if sample is None
            else round(sample.count() / SKEW_SAMPLE_FRACTION)
        )
        n_sorts = math.ceil(n_rows / ROWS_PER_SORT)
        n_buckets = max(
            get_shuffle_bucket_count(rows.sparkSession), BUCKETS_PER_PARTITION * n_sorts
        )
        n_blocks = min(n_buckets, MAX_BLOCKS, n_rows // MIN_BLOCK_ROWS)
        sort_key = struct(*by, *order)
        if n_blocks < 2:
            return cls(sort_key, lit(None), 0, lit(False), False, n_sorts)

        fraction = n_blocks * SAMPLES_PER_BLOCK / n_rows
        if sample is not None and fraction <= SKEW_SAMPLE_FRACTION:
            rows = sample
            fraction = fraction / SKEW_SAMPLE_FRACTION
        sampled_keys = rows.select(*by, *order).sample(fraction, seed=0)
        bounds_df = sampled_keys.agg(
            sort_array(collect_list(sort_key)).alias("draws")
        ).selectExpr(
            f"filter(draws, (draw, index) -> (index + 1) % {SAMPLES_PER_BLOCK} = 0) AS cuts"
        )
        bounds = array_distinct("cuts")
        bounds_json, group_hashes, has_heavy_ties = bounds_df.select(
            to_json(bounds),
            transform(
                bounds, lambda bound: F.hash(lit(0), *(bound[name] for name in by))
            ),
            size(bounds) < size("cuts"),
        ).first()
        # Use the same type for keys and boundaries to avoid a cast at each binary search step.
        key_type = bounds_df.schema["cuts"].dataType.elementType.toNullable()
        bounds_literal = sort_array(from_json(lit(bounds_json), ArrayType(key_type)))
        in_cut_group = F.hash(lit(0), *by).isin(sorted(set(group_hashes)))
        sort_key = sort_key.cast(key_type)
        return cls(
            sort_key,
            bounds_literal,
            len(group_hashes),
            in_cut_group,
            has_heavy_ties,
            n_sorts,
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's block number. Tied rows share a block, as do the rows of an unsplit group.

        The binary search is a loop because unrolling it would copy all boundaries into every step.
        """
        if not self.n_cuts:
            return with_pushdown_barrier(rows, BLOCK_COL, lit(0))

        def advance(index: Column, step: Column) -> Column:
            is_greater = col("_place") > get(self.cuts, index + step - 1)
            return when(is_greater, index + step).otherwise(index)

        steps = complex_literal(_binary_search_steps(self.n_cuts), "array<int>")
        block = when(isnull("_place"), 0).otherwise(aggregate(steps, lit(0), advance))
        keyed_df = rows.withColumn("_place", when(self.in_cut_group, self.place))
        return keyed_df.withColumn(BLOCK_COL, block).drop("_place")

    def spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Repartition by group and block if the session has too few shuffle partitions."""
        if self.n_sorts <= int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return rows
        return rows.repartition(self.n_sorts, *by, BLOCK_COL)


def with_count_below(
    rows: DataFrame, name: str, ascending: Column, value: Column, max_length: int
) -> DataFrame:
    """Add the number of elements in a sorted array strictly less than ``value``, by binary search.

    The steps are unrolled, so they run as generated code that reads a joined array in place.
    """
    rows = rows.withColumns({name: lit(0), "_ascending": ascending, "_sought": value})
    for step in _binary_search_steps(max_length):
        is_greater = f"_sought > get(_ascending, {name} + {step} - 1)"
        rows = rows.withColumn(name, expr(f"IF({is_greater}, {name} + {step}, {name})"))
    return with_pushdown_barrier(rows.drop("_ascending", "_sought"), name, col(name))


def running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    own: Sequence[Measure] = (),
    before: Sequence[Measure] = (),
    after: Sequence[Measure] = (),
    probes: Column | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return one row per distinct key (``by`` and ``order``) with its group's running aggregates.

    Every measure produces a column with its aggregate for that key. Measures in ``before`` also
    produce ``<name>_before`` over strictly earlier keys, and those in ``after`` produce
    ``<name>_after`` over strictly later keys. ``probes`` is a predicate on the order columns that
    marks lookup rows, which contribute to no measure. It restricts the result to their keys, which
    avoids aggregating the other rows by key.

    The rows are shuffled once, or twice if a hot key requires pre-aggregation.
    They are scanned several times, so materialise them first if they are expensive to compute.
    Passing a ``sample`` (see ``Blocks.choose``) avoids two of these scans.
    """
    blocks = Blocks.choose(rows, by, order, sample)
    measures = {measure.name: measure for measure in (*own, *before, *after)}
    values = [measure.value.alias(name) for name, measure in measures.items()]
    agg_exprs = [measure.collapse.alias(name) for name, measure in measures.items()]
    rows = blocks.assign(rows).select(
        *by, BLOCK_COL, lit(0).alias(_SIDE_COL), *order, *values
    )
    block_totals = (
        rows.where(blocks.in_cut_group).groupBy(*by, BLOCK_COL).agg(*agg_exprs)
    )

    running_cols = {}
    sides = (("before", before, -1, asc), ("after", after, 1, desc))
    for suffix, side_measures, side, direction in sides:
        if not side_measures:
            continue
        across_blocks = _preceding_rows_window(by, [direction(BLOCK_COL)])
        summary_cols = [
            measure.merge(across_blocks).alias(measure.name)
            for measure in side_measures
        ]
        summary_df = block_totals.select(
            *by, BLOCK_COL, lit(side).alias(_SIDE_COL), *summary_cols
        )
        rows = rows.unionByName(summary_df, allowMissingColumns=True)
        within_block = _preceding_rows_window(
            [*by, BLOCK_COL], [direction(name) for name in (_SIDE_COL, *order)]
        )
        running_cols |= {
            f"{measure.name}_{suffix}": measure.merge(within_block)
            for measure in side_measures
        }

    key_cols = [*by, BLOCK_COL, _SIDE_COL, *order]
    if blocks.has_heavy_ties:
        rows = blocks.spread(rows.groupBy(*key_cols).agg(*agg_exprs), by)
    elif probes is None:
        rows = (
            blocks.spread(rows.repartition(*by, BLOCK_COL), by)
            .groupBy(*key_cols)
            .agg(*agg_exprs)
        )
    else:
        rows = blocks.spread(rows, by)
    rows = rows.withColumns(running_cols).where(f"{_SIDE_COL} = 0")
    if probes is not None:
        rows = rows.where(probes).drop(*measures).distinct()
    return rows.drop(BLOCK_COL, _SIDE_COL)


def with_row_index(
    rows: DataFrame, order: Sequence[Column], name: str
) -> tuple[DataFrame, int]:
    """Add each row's zero-based index in a total ascending order; also return the row count."""
    sort_keys = {f"_order_{index}": key for index, key in enumerate(order)}
    keyed_df = rows.withColumns(sort_keys)
    blocks = Blocks.choose(keyed_df, [], list(sort_keys))
    assigned_df = blocks.assign(keyed_df)
    block_sizes = dict(assigned_df.groupBy(BLOCK_COL).count().collect())
    offsets = [
        0,
        *accumulate(block_sizes.get(block, 0) for block in range(blocks.n_cuts + 1)),
    ]
    index_in_block = (
        row_number().over(Window.partitionBy(BLOCK_COL).orderBy(*sort_keys)) - 1
    )
    row_index = (
        get(complex_literal(offsets, "array<long>"), col(BLOCK_COL)) + index_in_block
    )
    return (
        assigned_df.withColumn(name, row_index).drop(BLOCK_COL, *sort_keys),
        offsets[-1],
    )


def _binary_search_steps(length: int) -> list[int]:
    return [2**power for power in reversed(range(length.bit_length()))]


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
