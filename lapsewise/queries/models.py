"""Queries that train, calibrate and apply gradient-boosted trees. Each trains its own model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewise.models import churn_model
from lapsewise.models.boosting import Boosting
from lapsewise.models.training import (
    BASELINE_BOOSTING,
    CLASSIFIER_BOOSTING,
    CROSS_VALIDATION_BOOSTING,
)
from lapsewise.plans import audits, end_to_end
from lapsewise.plans import models as jobs
from lapsewise.plans.result import JobResult
from lapsewise.queries import data_folder as data
from lapsewise.sources import files
from lapsewise.sources.reports import create_local_df
from lapsewise.sources.scratch import new_scratch_path

_LOSS_CURVE_SCHEMA = """
    boost_round long, n_train long, n_valid long, train_loss double, valid_loss double,
    is_best boolean
"""
_CALIBRATION_SCHEMA = """
    method string, positives_in_calib long, auc_before double, auc_after double,
    brier_before double, brier_after double,
    dropped_features array<string>, features_used array<string>,
    prob_true array<double>, prob_pred array<double>
"""


def train_baseline_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = BASELINE_BOOSTING
) -> DataFrame:
    """Train the baseline model with early stopping and return validation scores and predictions."""
    result, _ = _train_baseline(spark, data_dir, boosting)
    n_features = lit(len(result.report["features"])).cast("long").alias("n_features")
    return result.table.select("user_id", "label", n_features, "score", "predicted")


def early_stopping_curve(
    spark: SparkSession, data_dir: str, boosting: Boosting = BASELINE_BOOSTING
) -> DataFrame:
    """Return the baseline's training and validation loss per boosting round, flagging the best."""
    report = _train_baseline(spark, data_dir, boosting)[0].report
    losses = zip(report["loss"]["train"], report["loss"]["valid"])
    rows = [
        {
            "boost_round": boost_round,
            "n_train": report["class_balance"]["train"]["n_rows"],
            "n_valid": report["class_balance"]["valid"]["n_rows"],
            "train_loss": train_loss,
            "valid_loss": valid_loss,
            "is_best": boost_round == report["best_size"],
        }
        for boost_round, (train_loss, valid_loss) in enumerate(losses, start=1)
    ]
    return create_local_df(spark, rows, _LOSS_CURVE_SCHEMA)


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = BASELINE_BOOSTING
) -> DataFrame:
    """Rank the baseline model's features by split count."""
    _, model_path = _train_baseline(spark, data_dir, boosting)
    return churn_model.feature_importance(spark, model_path)


def audit_saved_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = BASELINE_BOOSTING
) -> DataFrame:
    """Reload the baseline model and report its score distribution and AUC over all examples."""
    _, model_path = _train_baseline(spark, data_dir, boosting)
    return audits.audit_saved_model(
        spark, data.path(data_dir, "churn_examples"), model_path
    ).table


def score_with_saved_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = BASELINE_BOOSTING
) -> DataFrame:
    """Reload the baseline model and return its score and prediction for every example."""
    _, model_path = _train_baseline(spark, data_dir, boosting)
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "scores")
    return jobs.score_table(spark, examples_path, model_path, output_dir).table


def train_classifier(
    spark: SparkSession, data_dir: str, boosting: Boosting = CLASSIFIER_BOOSTING
) -> DataFrame:
    """Train on the default features without early stopping and return validation probabilities."""
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "model")
    return jobs.train_classifier(
        spark, examples_path, output_dir, boosting=boosting
    ).table.select(
        "user_id", "label", col("score").alias("churn_probability"), "predicted"
    )


def calibrate_churn_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = CLASSIFIER_BOOSTING
) -> DataFrame:
    """Fit a classifier on the saved feature list, calibrate it and return the report."""
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "model")
    result = jobs.calibrate_churn_model(
        spark,
        examples_path,
        output_dir,
        data.feature_list(spark, data_dir),
        boosting=boosting,
    )
    return create_local_df(spark, [result.report], _CALIBRATION_SCHEMA)


def calibrate_cross_validated(
    spark: SparkSession, data_dir: str, boosting: Boosting = CLASSIFIER_BOOSTING
) -> DataFrame:
    """Return validation probabilities from five calibrated fold models, along with their mean."""
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "model")
    scored = jobs.calibrate_cross_validated(
        spark, examples_path, output_dir, boosting=boosting
    ).table
    return scored.select(
        "user_id",
        "label",
        col("member_scores").alias("fold_probabilities"),
        col("score").alias("churn_probability"),
    )


def time_series_cross_validation(
    spark: SparkSession, data_dir: str, boosting: Boosting = CROSS_VALIDATION_BOOSTING
) -> DataFrame:
    """Return the AUC of gradient-boosted trees on each of five expanding-window folds."""
    examples_path = data.path(data_dir, "churn_examples")
    return jobs.cross_validate(spark, examples_path, boosting=boosting).table


def baseline_from_log(
    spark: SparkSession, data_dir: str, boosting: Boosting = BASELINE_BOOSTING
) -> DataFrame:
    """Run the baseline pipeline on the event log and return validation scores and predictions."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "baseline")
    result = end_to_end.baseline_from_log(spark, log_path, output_dir, boosting)
    n_features = lit(len(result.report["features"])).cast("long").alias("n_features")
    return result.table.select(
        "user_id", "as_of_ts", "label", n_features, "score", "predicted"
    )


def churn_end_to_end(
    spark: SparkSession, data_dir: str, boosting: Boosting = CLASSIFIER_BOOSTING
) -> DataFrame:
    """Predict each user's calibrated churn probability at their penultimate event in the log."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "churn")
    return end_to_end.churn_end_to_end(spark, log_path, output_dir, boosting).table


def score_current_users(
    spark: SparkSession, data_dir: str, boosting: Boosting = CLASSIFIER_BOOSTING
) -> DataFrame:
    """Predict each user's churn probability as of their latest event, using only the event log."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "churn")
    return end_to_end.score_current_users(spark, log_path, output_dir, boosting).table


def score_from_feature_view(
    spark: SparkSession, data_dir: str, boosting: Boosting = CLASSIFIER_BOOSTING
) -> DataFrame:
    """Predict churn from stored features for validation anchors and users in the serving table."""
    table_names = ("entity_anchors", "stat_snapshots", "activity_log")
    input_paths = (data.path(data_dir, name) for name in table_names)
    output_dir = new_scratch_path(spark, "view")
    return end_to_end.score_from_feature_view(
        spark, *input_paths, output_dir, boosting
    ).table


def _train_baseline(
    spark: SparkSession, data_dir: str, boosting: Boosting
) -> tuple[JobResult, str]:
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "model")
    result = jobs.train_baseline_model(
        spark, examples_path, output_dir, boosting=boosting
    )
    return result, files.join(output_dir, jobs.BASELINE_MODEL)
