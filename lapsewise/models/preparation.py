"""Imputation and robust scaling, fitted on the training set and saved with the model.

MLlib's ``Imputer`` and ``RobustScaler`` use approximate, uninterpolated quantiles, and the scaler
zeroes a column whose IQR is zero, so both steps use column expressions over exact quantiles here.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from lapsewise.functions.numbers import number
from lapsewise.operators.columns import (
    aggregate_per_column,
    require_columns,
    unpivot_numeric_columns,
)
from lapsewise.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    compute_distributions,
)

# Prefixes of count and percentage columns, where a missing value means zero.
ZERO_FILLED_PREFIXES = ("num_", "pct_")


@dataclass(frozen=True)
class PreparedFeature:
    """Imputes missing values with ``fill``, then scales values as ``(x - centre) / divisor``."""

    name: str
    fill: float = 0.0
    centre: float = 0.0
    divisor: float = 1.0

    @property
    def column(self) -> Column:
        return (
            coalesce(number(self.name), lit(self.fill)) - self.centre
        ) / self.divisor


@dataclass(frozen=True)
class Preparation:
    """A model's ordered input features and their preprocessing parameters."""

    features: tuple[PreparedFeature, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        *,
        impute: Literal["zero", "median"] = "zero",
        scale: bool = False,
    ) -> "Preparation":
        """Fit the fill values and, with ``scale``, the median and IQR of the imputed data.

        ``impute="median"`` uses the training median, except for count, percentage and empty
        columns, which are filled with 0. A column with zero IQR is centred but not scaled. All
        statistics come from a single quantile computation.
        """
        require_columns(train_df, features, source="the training set")
        zero_fill_cols = [
            name
            for name in features
            if impute == "zero" or name.startswith(ZERO_FILLED_PREFIXES)
        ]
        cols_to_fit = [name for name in features if scale or name not in zero_fill_cols]
        prepared = {name: PreparedFeature(name) for name in features}
        if not cols_to_fit:
            return cls(tuple(prepared.values()))

        train_df = train_df.withColumns(
            {name: prepared[name].column for name in zero_fill_cols}
        )
        distributions = compute_distributions(
            train_df, cols_to_fit, QUARTILES if scale else [], median_filled=True
        )
        for name, dist in distributions.items():
            median = dist.quantile(0.5) or 0.0
            fill = 0.0 if name in zero_fill_cols else median
            if scale and dist.n_values:
                iqr = dist.median_filled_quantile(0.75) - dist.median_filled_quantile(
                    0.25
                )
                prepared[name] = PreparedFeature(name, fill, median, iqr or 1.0)
            else:
                prepared[name] = PreparedFeature(name, fill)
        return cls(tuple(prepared.values()))

    @classmethod
    def from_json(cls, entries: Sequence[dict[str, Any]]) -> "Preparation":
        return cls(tuple(PreparedFeature(**entry) for entry in entries))

    def to_json(self) -> list[dict[str, Any]]:
        return [asdict(feature) for feature in self.features]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its preprocessed value, which is never null or NaN."""
        require_columns(df, self.names)
        return df.withColumns(
            {feature.name: feature.column for feature in self.features}
        )

    def assemble(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the preprocessed features as an MLlib vector, leaving the input columns unchanged."""
        require_columns(df, self.names)
        input_cols = {
            f"{output_col}_{index}": feature.column
            for index, feature in enumerate(self.features)
        }
        assembler = VectorAssembler(inputCols=list(input_cols), outputCol=output_col)
        return assembler.transform(df.withColumns(input_cols)).drop(*input_cols)


def approx_scaler_statistics(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's approximate quartiles and scaling divisor in a single pass."""
    stats_df = aggregate_per_column(
        unpivot_numeric_columns(train_df, features),
        features,
        count("value").alias("n_values"),
        approx_quantiles("value", QUARTILES).alias("quartiles"),
    )
    q25, median, q75 = (get("quartiles", index) for index in range(len(QUARTILES)))
    return stats_df.select(
        col("column_name").alias("feature"),
        coalesce("n_values", lit(0)).alias("n_values"),
        q25.alias("q25"),
        median.alias("median"),
        q75.alias("q75"),
        when(q75 > q25, q75 - q25).otherwise(1.0).alias("divisor"),
    )
