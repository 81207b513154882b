"""Checks that detect target leakage in feature columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    row_number,
    when,
)

from lapsewise.functions.numbers import complex_literal, correlation, number
from lapsewise.operators.columns import (
    column_name_at_position,
    aggregate_per_column,
    unpivot_numeric_columns,
)
from lapsewise.operators.ordering import with_count_below
from lapsewise.operators.quantiles import approx_quantiles, compute_distributions

# Features with at most this many distinct values use each as a threshold; others use percentiles.
MAX_DISCRETE_VALUES = 10
PERCENTILES = [percent / 100 for percent in range(1, 100)]
HALF_PERCENTILES = [step / 200 for step in range(201)]

# Value imputed for nulls when evaluating a threshold rule.
MISSING_FILL_VALUE = -1.0

LEAK_ACCURACY_THRESHOLD = 0.995
LEAK_CORRELATION_THRESHOLD = 0.8
TOP_CORRELATIONS = 20


def label_correlations(
    df: DataFrame, columns: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Compute each numeric column's correlation with the label.

    ``corr_zero_filled`` treats nulls as 0, while ``corr_present`` skips them, leaving ``n_present``
    rows. ``equals_label`` is true if the column equals the label on every row (null-safe).
    """
    value, outcome = col("value"), col("outcome")
    zero_filled = [coalesce(column, lit(0.0)) for column in (value, outcome)]
    correlations = aggregate_per_column(
        unpivot_numeric_columns(df, columns, number(label_col).alias("outcome")),
        columns,
        count(value).alias("n_present"),
        correlation(*zero_filled).alias("corr_zero_filled"),
        correlation(value, outcome).alias("corr_present"),
        bool_and(value.eqNullSafe(outcome)).alias("equals_label"),
    )
    return correlations.fillna({"n_present": 0, "equals_label": False})


def rank_correlations(
    correlations: DataFrame, top_n: int = TOP_CORRELATIONS
) -> DataFrame:
    """Add ``corr_rank`` to the ``top_n`` strongest zero-filled correlations, breaking ties by name.

    The input has one row per column, so an unpartitioned window is safe.
    """
    abs_corr = F.round(F.abs("corr_zero_filled"), 12)
    rank = row_number().over(Window.orderBy(abs_corr.desc_nulls_last(), "column_name"))
    return correlations.withColumn(
        "corr_rank", when(abs_corr.isNotNull() & (rank <= top_n), rank).cast("long")
    )


def threshold_leak_scan(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = "label",
    min_accuracy: float = LEAK_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Find each feature's most accurate single-threshold rule, skipping all-null features.

    Direction ``gt`` predicts label 1 above the threshold and ``le`` at or below it. Ties go to the
    lowest threshold, then to ``gt``. ``is_leak`` flags rules that reach ``min_accuracy``.
    """
    distributions = compute_distributions(df, features, PERCENTILES)
    distributions = {
        name: dist for name, dist in distributions.items() if dist.n_values
    }
    thresholds = {
        name: map(dist.quantile, PERCENTILES) for name, dist in distributions.items()
    }
    observed_values = {
        name: dist.ranked.values() for name, dist in distributions.items()
    }
    return _find_best_threshold_rules(
        df,
        thresholds | _collect_low_cardinality_values(df, observed_values),
        label_col,
        min_accuracy,
    )


def approx_threshold_leak_scan(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = "label",
    min_accuracy: float = LEAK_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Like ``threshold_leak_scan``, but take thresholds from a single-pass quantile sketch.

    Accuracies are still exact. Testing every half percentile, plus the fill value for nulls, keeps
    the accuracy within about 0.005 of the best rule at any threshold.
    """
    sketches = unpivot_numeric_columns(df, features).groupBy("position")
    sketches = sketches.agg(approx_quantiles("value", HALF_PERCENTILES).alias("values"))
    quantile_estimates = {
        features[position]: values for position, values in sketches.collect() if values
    }
    thresholds = {
        name: [*values, min(max(MISSING_FILL_VALUE, values[0]), values[-1])]
        for name, values in quantile_estimates.items()
    }
    return _find_best_threshold_rules(
        df,
        thresholds | _collect_low_cardinality_values(df, quantile_estimates),
        label_col,
        min_accuracy,
    )


def _collect_low_cardinality_values(
    df: DataFrame, observed_values: Mapping[str, Iterable[float]]
) -> dict[str, list[float]]:
    """Collect the distinct values of each low-cardinality feature.

    Features that already have too many distinct ``observed_values`` are not scanned.
    """
    feature_names = [
        name
        for name, values in observed_values.items()
        if len(set(values)) <= MAX_DISCRETE_VALUES
    ]
    if not feature_names:
        return {}
    rank = row_number().over(Window.partitionBy("position").orderBy("value"))
    ranked_df = (
        unpivot_numeric_columns(df, feature_names)
        .dropna()
        .distinct()
        .withColumn("place", rank)
    )
    smallest_values: dict[str, list[float]] = {}
    # Spark applies the rank limit within each task, before the window's shuffle.
    for row in ranked_df.where(col("place") <= MAX_DISCRETE_VALUES + 1).collect():
        smallest_values.setdefault(feature_names[row.position], []).append(row.value)
    return {
        name: values
        for name, values in smallest_values.items()
        if len(values) <= MAX_DISCRETE_VALUES
    }


def _find_best_threshold_rules(
    df: DataFrame,
    thresholds: Mapping[str, Iterable[float]],
    label_col: str,
    min_accuracy: float,
) -> DataFrame:
    """Return each feature's best rule, scored from one histogram of labels binned by threshold."""
    feature_names = list(thresholds)
    sorted_thresholds = [sorted(set(thresholds[name])) for name in feature_names]
    candidate_thresholds = get(
        complex_literal(sorted_thresholds, "array<array<double>>"), col("position")
    )
    binned_df = with_count_below(
        unpivot_numeric_columns(df, feature_names, number(label_col).alias("outcome")),
        "bin",
        candidate_thresholds,
        coalesce("value", lit(MISSING_FILL_VALUE)),
        max(map(len, sorted_thresholds), default=0),
    )
    histogram = binned_df.groupBy("position", "bin").agg(
        count("*").alias("rows"),
        count("value").alias("present"),
        count_if(col("outcome") == 1).alias("positives"),
        count_if(col("outcome") == 0).alias("negatives"),
    )

    feature_window = Window.partitionBy("position")
    cumulative_net_positives = F.sum(col("positives") - col("negatives")).over(
        feature_window.orderBy("bin")
    )
    rules = histogram.select(
        "position",
        get(candidate_thresholds, col("bin")).alias("threshold"),
        F.sum("rows").over(feature_window).alias("n_rows"),
        F.sum("present").over(feature_window).alias("n_values"),
        (F.sum("positives").over(feature_window) - cumulative_net_positives).alias(
            "gt"
        ),
        (F.sum("negatives").over(feature_window) + cumulative_net_positives).alias(
            "le"
        ),
    ).where(col("threshold").isNotNull())

    n_correct = greatest("gt", "le")
    rank_window = feature_window.orderBy(n_correct.desc(), "threshold")
    best_rules = rules.withColumn("place", row_number().over(rank_window)).where(
        col("place") == 1
    )
    accuracy = n_correct / col("n_rows")
    return best_rules.select(
        column_name_at_position(feature_names).alias("feature"),
        "n_values",
        accuracy.alias("accuracy"),
        "threshold",
        when(col("gt") == n_correct, "gt").otherwise("le").alias("direction"),
        (accuracy >= min_accuracy).alias("is_leak"),
    )
