"""Queries that evaluate and calibrate logged model scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from lapsewise.functions.times import timestamp_literal, utc_month
from lapsewise.operators import metrics
from lapsewise.operators.events import drop_invalid_timestamps
from lapsewise.plans import monitoring as jobs
from lapsewise.plans import outcomes
from lapsewise.plans.monitoring import MODEL_KEY
from lapsewise.queries import data_folder as data
from lapsewise.sources.scratch import new_scratch_path


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(data.scores(spark, data_dir), MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 without sorting its scores."""
    return metrics.approx_roc_auc(data.scores(spark, data_dir), MODEL_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and accuracy at the 0.5 threshold."""
    return metrics.confusion_matrix(data.scores(spark, data_dir), MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support by model and class, with macro and weighted means."""
    return metrics.classification_report(data.scores(spark, data_dir), MODEL_KEY)


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predicted positives and true positives at every decision threshold."""
    return metrics.threshold_sweep(data.scores(spark, data_dir), MODEL_KEY)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score and count its scores outside [0, 1]."""
    return metrics.brier_score(data.scores(spark, data_dir), MODEL_KEY)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's predicted and observed churn rate in ten probability bins."""
    return metrics.calibration_curve(data.scores(spark, data_dir), MODEL_KEY)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, quartiles and maximum of each model's scores."""
    return metrics.score_distribution(data.scores(spark, data_dir), MODEL_KEY)


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate, AUC, accuracy and Brier score per model and UTC month."""
    scores = drop_invalid_timestamps(data.scores(spark, data_dir), "scored_ts")
    return metrics.model_quality(
        scores.withColumn("month", utc_month("scored_ts")), [*MODEL_KEY, "month"]
    )


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scores to probabilities with per-model sigmoid calibration (Platt scaling)."""
    scores_path = data.path(data_dir, "score_log")
    output_dir = new_scratch_path(spark, "calibration")
    calibrated = jobs.calibrate_scores(spark, scores_path, output_dir, "sigmoid").table
    return calibrated.select("score_id", *MODEL_KEY, "calibrated")


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scores to probabilities with per-model isotonic regression."""
    scores_path = data.path(data_dir, "score_log")
    output_dir = new_scratch_path(spark, "calibration")
    calibrated = jobs.calibrate_scores(spark, scores_path, output_dir, "isotonic").table
    return calibrated.select("score_id", *MODEL_KEY, "calibrated")


def recalibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's Brier score on later rows before and after calibrating on earlier ones."""
    scores_path = data.path(data_dir, "score_log")
    output_dir = new_scratch_path(spark, "calibration")
    return jobs.recalibration_report(spark, scores_path, output_dir).table


def settle_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels for unlabelled scores where the event log determines the outcome."""
    scores_path = data.path(data_dir, "score_log")
    log_path = data.path(data_dir, "activity_log")
    result = outcomes.backfill_score_labels(
        spark, scores_path, log_path, new_scratch_path(spark, "scores")
    )
    return result.table.select("score_id", "next_purchase_ts", "label")


def score_outcome_changes(
    spark: SparkSession, data_dir: str, earlier_run: datetime = data.PREVIOUS_RUN_TS
) -> DataFrame:
    """Return the rows upserted by a label backfill over the full score and event logs.

    The table is first populated with the data available before ``earlier_run``. The changes are new
    scores, labels that have since matured, and outcomes revised by a new or late-arriving purchase.
    """
    scores = data.scores(spark, data_dir)
    in_earlier_run = isnull("scored_ts") | (
        col("scored_ts") < timestamp_literal(earlier_run)
    )
    labelled_scores = outcomes.LabelledScores(spark, new_scratch_path(spark, "scores"))
    labelled_scores.update(
        scores.where(in_earlier_run),
        data.read_events_received_before(spark, data_dir, earlier_run),
    )
    return labelled_scores.update(scores, data.events(spark, data_dir)).selectExpr(
        "after.score_id",
        "change",
        "before.label AS previous_label",
        "after.label",
        "after.next_purchase_ts",
    )
