"""Feature selection.

Each filter returns a report with one row per feature and a boolean ``dropped`` column. Only those
rows are ever collected; ``split_kept_and_dropped`` converts them to lists of names.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from lapsewise.errors import InputError
from lapsewise.functions.numbers import number, quoted, sample_std
from lapsewise.operators.columns import (
    resolve_column_name,
    join_column_reports,
    numeric_columns,
    aggregate_per_column,
    unpivot_numeric_columns,
)
from lapsewise.operators.labels import OUTCOME_COLUMNS
from lapsewise.operators.leakage import (
    LEAK_CORRELATION_THRESHOLD,
    label_correlations,
    threshold_leak_scan,
)
from lapsewise.operators.profiling import column_profile

logger = logging.getLogger(__name__)

# Accepted label column names for a training set, in order of preference.
LABEL_NAMES = ("label", "churn", "target")

# Columns with these prefixes are row identifiers, not features.
KEY_PREFIXES = ("user_id", "event_timestamp", "event_ts", "last_order_ts", "timestamp")

# Fallback features for when no saved feature matches a column.
DEFAULT_FEATURES = (
    "avg_order_value_7d",
    "avg_order_value_30d",
    "avg_order_value_60d",
    "pct_active_60d",
    "orders_30d",
    "avg_order_value",
    "num_orders_60d",
)


def with_standard_label(df: DataFrame) -> DataFrame:
    """Find the label column, rename it to ``label`` and cast it to long."""
    renamed_df = df.withColumnRenamed(resolve_column_name(df, LABEL_NAMES), "label")
    return renamed_df.withColumn("label", col("label").try_cast("long"))


def get_candidate_features(df: DataFrame) -> list[str]:
    """Return the numeric columns that are neither keys nor outcomes, in schema order."""
    numeric_cols = numeric_columns(df, exclude=OUTCOME_COLUMNS)
    return [name for name in numeric_cols if not name.startswith(KEY_PREFIXES)]


def resolve_feature_list(
    df: DataFrame, saved_features: Sequence[str] | DataFrame = ()
) -> list[str]:
    """Return the saved features that exactly match a candidate, in order, or else the defaults.

    ``saved_features`` is a list of names, or a DataFrame with ``feature_name`` and ``list_order``.
    """
    candidates = get_candidate_features(df)
    if isinstance(saved_features, DataFrame):
        matched_df = saved_features.where(col("feature_name").isin(candidates))
        positions = (
            matched_df.groupBy("feature_name").agg(F.min("list_order")).collect()
        )
        saved_features = [
            name for name, _ in sorted(positions, key=lambda row: (row[1], row[0]))
        ]
    if features := [
        name for name in dict.fromkeys(saved_features) if name in candidates
    ]:
        return features
    logger.warning(
        "no saved feature is a column of the table, so the defaults are used"
    )
    if features := [name for name in DEFAULT_FEATURES if name in candidates]:
        return features
    raise InputError("the table has none of the saved or default features")


def build_model_input(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each row's user ID, label and feature array, filling missing values with 0."""
    values = array(*(coalesce(number(name), lit(0.0)) for name in features))
    return df.select(
        "user_id",
        "label",
        lit(len(features)).cast("long").alias("n_features"),
        values.alias("features"),
    )


def select_informative(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the features that vary or, if none do, those with any non-null value.

    ``list_order`` ranks the selected features by name. The windows process only one row per feature.
    """
    profile = column_profile(df, features).withColumnRenamed("column_name", "feature")
    any_varies = bool_or("varies").over(Window.partitionBy())
    flagged_df = profile.withColumn(
        "selected", when(any_varies, col("varies")).otherwise(col("n_values") > 0)
    )
    list_order = row_number().over(Window.partitionBy("selected").orderBy("feature"))
    return flagged_df.select(
        "feature",
        "n_values",
        "varies",
        "selected",
        when(col("selected"), list_order).cast("long").alias("list_order"),
        (~col("selected")).alias("dropped"),
    )


def drop_near_constant(
    df: DataFrame,
    features: Sequence[str],
    zero_frac: float = 0.9,
    min_std: float = 1e-6,
) -> DataFrame:
    """Drop features that are zero in over ``zero_frac`` of the rows, near-constant or all null."""
    value = col("value")
    stats_df = aggregate_per_column(
        unpivot_numeric_columns(df, features),
        features,
        (count_if(value == 0) / count("*")).alias("zero_frac"),
        sample_std(value).alias("std"),
        F.max(value).alias("any_value"),
    )
    is_dropped = (
        (col("zero_frac") > zero_frac)
        | (col("std") < min_std)
        | col("any_value").isNull()
    )
    return stats_df.select(
        col("column_name").alias("feature"),
        "zero_frac",
        "std",
        coalesce(is_dropped, lit(False)).alias("dropped"),
    )


def drop_low_variance(
    df: DataFrame,
    features: Sequence[str],
    zero_frac: float = 0.995,
    min_std: float = 1e-8,
) -> DataFrame:
    """Drop features that have low variance after filling missing values with 0.

    ``verdict`` is the first match among ``constant``, ``zeros`` (at least ``zero_frac``),
    ``deviation`` (standard deviation below ``min_std``) and ``keep``.
    """
    filled = coalesce("value", lit(0.0))
    stats_df = aggregate_per_column(
        unpivot_numeric_columns(df, features),
        features,
        (count_if(filled == 0) / count("*")).alias("zero_frac"),
        sample_std(filled).alias("std"),
        (F.min(filled) < F.max(filled)).alias("varies"),
    )
    verdict = (
        when(~col("varies").eqNullSafe(True), "constant")
        .when(col("zero_frac") >= zero_frac, "zeros")
        .when(col("std") < min_std, "deviation")
        .otherwise("keep")
    )
    return stats_df.select(
        col("column_name").alias("feature"),
        "zero_frac",
        "std",
        verdict.alias("verdict"),
        (verdict != "keep").alias("dropped"),
    )


def drop_leaky_features(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = "label",
    accuracy_threshold: float = 0.999,
    correlation_threshold: float = LEAK_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Drop features that leak the label through a single threshold or a very high correlation.

    ``verdict`` is ``threshold``, ``correlation`` (computed over non-null values) or ``keep``.
    """
    df = df.select(*map(quoted, features), label_col)
    accuracy_df = threshold_leak_scan(df, features, label_col).select(
        "feature", "accuracy"
    )
    correlation_df = label_correlations(df, features, label_col).select(
        col("column_name").alias("feature"), col("corr_present").alias("correlation")
    )
    verdict = (
        when(col("accuracy") >= accuracy_threshold, "threshold")
        .when(F.abs("correlation") > correlation_threshold, "correlation")
        .otherwise("keep")
    )
    return join_column_reports(correlation_df, accuracy_df, "feature").select(
        "feature",
        "accuracy",
        "correlation",
        verdict.alias("verdict"),
        (verdict != "keep").alias("dropped"),
    )


def split_kept_and_dropped(
    report_df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the kept and dropped names from a filter's report, each in ``features`` order."""
    dropped = {
        row.feature for row in report_df.where("dropped").select("feature").collect()
    }
    return (
        [name for name in features if name not in dropped],
        [name for name in features if name in dropped],
    )
