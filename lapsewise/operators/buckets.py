"""Median-impute a column and bucket it into quantile or equal-width bins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewise.functions.bins import Bins
from lapsewise.functions.features import coalesce_means
from lapsewise.functions.numbers import number
from lapsewise.operators.quantiles import compute_distributions


def evenly_spaced_quantiles(n_bins: int) -> list[float]:
    """Return the quantile levels from 0 to 1 that bound ``n_bins`` equal-frequency bins."""
    return [i / n_bins for i in range(n_bins + 1)]


def quantile_bucket(df: DataFrame, column: str, n_bins: int = 5) -> DataFrame:
    """Median-impute the column and add the ``Bins.describe`` columns for equal-frequency bins.

    Bin edges are deduplicated, so there may be fewer than ``n_bins``; a constant column has none.
    """
    quantiles = evenly_spaced_quantiles(n_bins)
    distribution = compute_distributions(df, [column], quantiles, median_filled=True)[
        column
    ]
    bins = Bins.from_quantiles(
        [distribution.median_filled_quantile(q) for q in quantiles]
    )
    return _fill_and_bin(df, column, distribution.quantile(0.5), bins)


def equal_width_bucket(df: DataFrame, column: str, n_bins: int = 5) -> DataFrame:
    """Median-impute the column and add the ``Bins.describe`` columns for equal-width bins."""
    distribution = compute_distributions(df, [column], [0, 0.5, 1])[column]
    bins = Bins.equal_width(distribution.quantile(0), distribution.quantile(1), n_bins)
    return _fill_and_bin(df, column, distribution.quantile(0.5), bins)


def _fill_and_bin(
    df: DataFrame, column: str, median: float | None, bins: Bins
) -> DataFrame:
    imputed_df = df.withColumn(column, coalesce_means(number(column), default=median))
    return imputed_df.withColumns(bins.describe(col(column)))
