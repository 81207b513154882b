"""Sampling, splits and cross-validation folds, all independent of row order and partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from lapsewise.errors import InputError, TrainingError
from lapsewise.functions.numbers import RATIO_EPSILON, complex_literal
from lapsewise.functions.times import EPOCH, timestamp_literal
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.ordering import with_row_index
from lapsewise.operators.quantiles import (
    as_fraction,
    compute_distributions,
    order_statistics,
)

SEED = 42
SAMPLE_SIZE = 1000
TRAIN_FRACTION = 0.8
HOLDOUT_FRACTION = 0.2
NUM_FOLDS = 5


@dataclass(frozen=True)
class ClassCounts:
    negatives: int
    positives: int

    @classmethod
    def of(cls, examples: DataFrame) -> "ClassCounts":
        """Count rows per class, raising ``InputError`` if any ``label`` is not 0 or 1."""
        label = col("label")
        n_rows, *class_counts = examples.agg(
            count("*"), count_if(label == 0), count_if(label == 1)
        ).first()
        if n_rows != sum(class_counts):
            raise InputError(
                f"{n_rows - sum(class_counts)} row(s) have a label other than 0 and 1"
            )
        return cls(*class_counts)

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def one_class(self) -> bool:
        return not (self.negatives and self.positives)

    def require_both(self, subset_name: str) -> None:
        if self.one_class:
            raise TrainingError(f"{subset_name} need both classes but have {self}")


@dataclass(frozen=True)
class TemporalSplit:
    """A time-based split: training rows are at or before the cutoff, validation rows after it.

    Rows with a null timestamp belong to neither set. ``cutoff`` is an exact value in epoch
    microseconds, or None if no row has a timestamp.
    """

    time: str
    cutoff: Fraction | None

    @property
    def is_train(self) -> Column:
        cutoff_micros = None if self.cutoff is None else math.floor(self.cutoff)
        return col(self.time) <= timestamp_literal(cutoff_micros)

    @property
    def is_valid(self) -> Column:
        return ~self.is_train

    @property
    def name(self) -> Column:
        return when(self.is_train, "train").when(self.is_valid, "valid")

    @property
    def subsets(self) -> dict[str, Column]:
        return {"all": lit(True), "train": self.is_train, "valid": self.is_valid}

    @property
    def cutoff_time(self) -> datetime | None:
        """The cutoff as a datetime, rounded to the nearest microsecond."""
        return (
            None
            if self.cutoff is None
            else EPOCH + timedelta(microseconds=round(self.cutoff))
        )


@dataclass(frozen=True)
class Holdout:
    """A predicate selecting the holdout set, with class counts for it and the remaining rows."""

    is_held_out: Column
    held_out: ClassCounts
    rest: ClassCounts


def sample_entities(
    anchors: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of up to ``size`` anchors, deterministic for a given seed."""
    anchor_keys = anchors.select(*ANCHOR_KEY)
    return anchor_keys.orderBy(xxhash64(lit(seed), *ANCHOR_KEY), *ANCHOR_KEY).limit(
        size
    )


def temporal_split(
    df: DataFrame, time_col: str, fraction: float = TRAIN_FRACTION
) -> TemporalSplit:
    """Split at the interpolated ``fraction`` quantile of ``time_col``, keeping ties together."""
    timestamps = df.select(unix_micros(time_col).alias("micros"))
    cutoff = compute_distributions(timestamps, ["micros"], [fraction])[
        "micros"
    ].exact_quantile(fraction)
    return TemporalSplit(time_col, cutoff)


def stratified_split(
    examples: DataFrame,
    key: Sequence[str] = ("user_id",),
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> Holdout:
    """Hold out exactly ``ceil(fraction * n)`` rows, stratified by label. ``key`` must be unique.

    Within each class, the rows with the lowest key hashes are held out. The hash threshold is an
    order statistic, so no sort or shuffle is needed. Raises ``TrainingError`` unless the remaining
    rows contain both classes.
    """
    counts = ClassCounts.of(examples)
    if not counts.rows:
        return Holdout(lit(False), counts, counts)
    holdout_size = math.ceil(as_fraction(fraction) * counts.rows)
    positives = math.floor(
        Fraction(holdout_size * counts.positives, counts.rows) + Fraction(1, 2)
    )
    holdout_counts = ClassCounts(holdout_size - positives, positives)
    remaining_counts = ClassCounts(
        counts.negatives - holdout_counts.negatives, counts.positives - positives
    )
    remaining_counts.require_both("the rows outside the holdout")

    key_hash = xxhash64(lit(seed), *key)
    class_filters = {"negatives": col("label") == 0, "positives": col("label") == 1}
    quotas = {name: quota for name, quota in vars(holdout_counts).items() if quota}
    hashes = examples.select(
        *(when(class_filters[name], key_hash).alias(name) for name in quotas)
    )
    thresholds = order_statistics(
        hashes, list(quotas), lambda name, *_: [quotas[name] - 1]
    )
    is_held_out = lit(False)
    for name, quota in quotas.items():
        is_held_out |= class_filters[name] & (
            key_hash <= thresholds[name].ranked[quota - 1]
        )
    return Holdout(is_held_out, holdout_counts, remaining_counts)


def stratified_folds(
    examples: DataFrame, order_by: Sequence[str], n_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold`` by splitting each class, in sort order, into near-equal contiguous blocks.

    Block sizes match a round-robin assignment of the first row's class followed by the other
    class, so fold sizes differ by at most one, both per class and overall.
    """
    counts = ClassCounts.of(examples)
    first_row = examples.orderBy(*_nulls_last(order_by)).select("label").first()
    first_label = first_row.label if first_row else 0
    class_boundary = counts.positives if first_label else counts.negatives
    block_sizes = [
        len(range(fold, stop, n_folds)) - len(range(fold, start, n_folds))
        for start, stop in ((0, class_boundary), (class_boundary, counts.rows))
        for fold in range(n_folds)
    ]
    indexed_df, _ = with_row_index(
        examples, [col("label") != first_label, *_nulls_last(order_by)], "fold"
    )
    block_ends = complex_literal(list(accumulate(block_sizes)), "array<long>")
    block_index = F.size(F.filter(block_ends, lambda end: end <= col("fold")))
    return indexed_df.withColumn("fold", (block_index % n_folds).cast("long"))


def expanding_folds(
    df: DataFrame, order_by: Sequence[str], n_folds: int = NUM_FOLDS
) -> tuple[DataFrame, list[range]]:
    """Add ``row_position`` in sort order (nulls last) and return each fold's test range.

    Each fold trains on all rows before its test range. The test sets are equal in size and cover
    the end of the table; any remainder goes to the first training set. No folds are returned if
    there are too few rows.
    """
    indexed_df, n_rows = with_row_index(df, _nulls_last(order_by), "row_position")
    test_size = n_rows // (n_folds + 1)
    test_starts = (
        range(n_rows - n_folds * test_size, n_rows, test_size) if test_size else []
    )
    return indexed_df, [range(start, start + test_size) for start in test_starts]


def time_series_folds(
    df: DataFrame, order_by: Sequence[str], n_folds: int = NUM_FOLDS
) -> DataFrame:
    """Repeat each row per expanding-window ``fold`` it is in, with a train or test ``role``."""
    indexed_df, test_ranges = expanding_folds(df, order_by, n_folds)
    folds = complex_literal(
        [
            {"fold": fold, "start": test.start, "stop": test.stop}
            for fold, test in enumerate(test_ranges)
        ],
        "array<struct<fold: long, start: long, stop: long>>",
    )
    position = col("row_position")
    role = when(position < col("_fold.start"), "train").otherwise("test")
    fold_rows = indexed_df.withColumn("_fold", explode(folds)).where(
        position < col("_fold.stop")
    )
    return fold_rows.withColumns({"fold": col("_fold.fold"), "role": role}).drop(
        "_fold"
    )


def label_balance(examples: DataFrame, subsets: dict[str, Column]) -> DataFrame:
    """Return class counts, a single-class flag and the class weight per subset, even if empty."""
    subset_stats = []
    for name, in_subset in subsets.items():
        positives = count_if(in_subset & (col("label") == 1))
        negatives = count_if(in_subset & (col("label") == 0))
        weight = when(positives > 0, negatives / (positives + RATIO_EPSILON)).otherwise(
            1.0
        )
        subset_stats.append(
            struct(
                lit(name).alias("split"),
                count_if(in_subset).alias("n_rows"),
                positives.alias("n_positive"),
                negatives.alias("n_negative"),
                ((positives == 0) | (negatives == 0)).alias("one_class"),
                weight.alias("scale_pos_weight"),
            )
        )
    return examples.agg(array(*subset_stats).alias("subsets")).select(inline("subsets"))


def _nulls_last(order_by: Sequence[str]) -> list[Column]:
    return [key for name in order_by for key in (col(name).isNull(), col(name))]
