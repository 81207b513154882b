"""Column profiling, leakage detection and feature selection queries on the training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapsewise.operators import leakage, profiling, selection
from lapsewise.operators.columns import join_column_reports, numeric_columns
from lapsewise.operators.selection import get_candidate_features
from lapsewise.plans import audits as jobs
from lapsewise.plans.training_sets import TRAINING_FEATURES
from lapsewise.queries import data_folder as data
from lapsewise.sources import files
from lapsewise.sources.scratch import materialize, new_scratch_path


def audit_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column for constant values, nulls, and equality or correlation with the label."""
    return jobs.audit_training_set(spark, data.path(data_dir, "churn_examples")).table


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed feature's null fraction, median and distribution in training and validation."""
    examples_path = data.path(data_dir, "churn_examples")
    feature_list_path = data.path(data_dir, "feature_list")
    return jobs.feature_drift_report(spark, examples_path, feature_list_path).table


def feature_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sparse, null-heavy and uninformative columns under the strict and inclusive thresholds."""
    n_distinct = when(col("is_numeric"), col("n_distinct"))
    flags = profiling.STRICT_THRESHOLDS.flags(n_distinct)
    inclusive_flags = profiling.INCLUSIVE_THRESHOLDS.flags(n_distinct)
    flags |= {
        f"{name}_inclusive": inclusive_flags[name]
        for name in ("high_zero", "nan_heavy")
    }
    return profiling.exact_column_profile(data.examples(spark, data_dir)).select(
        "column_name",
        "null_frac",
        "zero_frac",
        n_distinct.alias("n_distinct"),
        *(flag.alias(name) for name, flag in flags.items()),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and exact constant flags and null fractions in one pass."""
    return profiling.approx_column_profile(data.examples(spark, data_dir)).select(
        "column_name", "approx_distinct", "null_frac", "mostly_null", "is_constant"
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 numeric columns most correlated with the label, treating nulls as 0."""
    examples = data.examples(spark, data_dir)
    correlations = leakage.label_correlations(
        examples, numeric_columns(examples, exclude=["label"])
    )
    top_correlations = leakage.rank_correlations(correlations).where(
        "corr_rank IS NOT NULL"
    )
    return top_correlations.selectExpr(
        "corr_rank", "column_name", "corr_zero_filled AS label_corr"
    )


def threshold_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best single-threshold classifier and flag near-perfect accuracy as leakage."""
    examples = data.examples(spark, data_dir)
    return leakage.threshold_leak_scan(examples, get_candidate_features(examples)).drop(
        "n_values"
    )


def approx_threshold_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold leak scan with approximate percentiles as thresholds."""
    examples = data.examples(spark, data_dir)
    return leakage.approx_threshold_leak_scan(
        examples, get_candidate_features(examples)
    )


def select_informative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the numeric columns that are usable as features, and write their names as JSON."""
    examples = data.examples(spark, data_dir)
    candidates = sorted(get_candidate_features(examples))
    selection_report = materialize(selection.select_informative(examples, candidates))
    selected, _ = selection.split_kept_and_dropped(selection_report, candidates)
    output_dir = new_scratch_path(spark, "selection")
    files.write_json(spark, selected, files.join(output_dir, TRAINING_FEATURES))
    return selection_report.drop("dropped")


def drop_near_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that are mostly zero, have near-zero variance or are entirely null."""
    examples = data.examples(spark, data_dir)
    return selection.drop_near_constant(examples, get_candidate_features(examples))


def drop_leaky_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that leak the label through a single threshold or a very high correlation."""
    examples = data.examples(spark, data_dir)
    return selection.drop_leaky_features(
        examples, get_candidate_features(examples)
    ).drop("dropped")


def drop_low_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature on the training rows and flag variance too low for calibration."""
    train = data.read_training_rows(spark, data_dir)
    features = get_candidate_features(train)
    profile = profiling.exact_column_profile(train, features).select(
        col("column_name").alias("feature"), "n_distinct", "null_frac"
    )
    selection_report = selection.drop_low_variance(train, features).drop("dropped")
    return join_column_reports(profile, selection_report, "feature")


def late_arrival_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and window, count the anchors that include purchases received after the anchor time."""
    anchors_path = data.path(data_dir, "entity_anchors")
    events_path = data.path(data_dir, "activity_log")
    return jobs.late_arrival_leak_audit(
        spark, anchors_path, events_path, new_scratch_path(spark, "audit")
    ).table
