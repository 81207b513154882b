"""Jobs that train, calibrate, evaluate and apply churn models."""

import logging
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.errors import InputError, TrainingError
from lapsewise.models import training
from lapsewise.models.boosting import Boosting
from lapsewise.models.churn_model import (
    FEATURE_LIST_FILE,
    ChurnModel,
    feature_importance,
)
from lapsewise.models.preparation import Preparation
from lapsewise.operators import metrics
from lapsewise.operators.events import repair_timestamps
from lapsewise.operators.profiling import exact_column_profile
from lapsewise.operators.selection import (
    DEFAULT_FEATURES,
    get_candidate_features,
    drop_low_variance,
    resolve_feature_list,
    split_kept_and_dropped,
    with_standard_label,
)
from lapsewise.operators.splits import TemporalSplit, label_balance, temporal_split
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.parquet import write_table
from lapsewise.sources.reports import collect_records
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import find_first_existing_path, read_table

logger = logging.getLogger(__name__)

EXAMPLE_TIME_COL = "event_timestamp"
MAX_LISTED_FEATURES = 100_000

# Model subdirectories within a job's output directory.
BASELINE_MODEL = "baseline_model"
CLASSIFIER_MODEL = "classifier_model"
CALIBRATED_MODEL = "calibrated_model"

CROSS_VALIDATION_FEATURES = (
    "avg_order_value_7d",
    "avg_order_value_30d",
    "pct_active_60d",
    "orders_30d",
    "avg_order_value",
)


def read_examples(
    spark: SparkSession, path: str, time: str = EXAMPLE_TIME_COL
) -> DataFrame:
    """Read a training set, with the label column named ``label`` and ``time`` as a UTC timestamp."""
    examples = read_table(spark, path, ["user_id", time])
    return with_standard_label(repair_timestamps(examples, [time]))


def split_examples(
    spark: SparkSession, path: str, time: str = EXAMPLE_TIME_COL
) -> tuple[DataFrame, TemporalSplit]:
    """Read a training set and return it with its temporal train/validation split."""
    examples = read_examples(spark, path, time)
    split = temporal_split(examples, time)
    logger.info("training rows of %s end at %s", path, split.cutoff_time)
    return examples, split


def read_feature_list(spark: SparkSession, path: str) -> list[str]:
    """Read feature names from a ``.json`` list or a table of ``feature_name`` and ``list_order``.

    If the list is missing or unreadable, logs a warning and returns an empty list, which selects
    the default features.
    """
    try:
        if str(path).endswith(".json"):
            names = files.read_json(spark, find_first_existing_path(spark, [path]))
        else:
            names_df = read_table(spark, path, ["feature_name", "list_order"])
            names_df = names_df.dropna(subset=["feature_name"])
            rows = names_df.orderBy("list_order", "feature_name").take(
                MAX_LISTED_FEATURES + 1
            )
            names = [row.feature_name for row in rows]
        if not isinstance(names, list) or not all(
            isinstance(name, str) for name in names
        ):
            raise ValueError("it is not a list of names")
    except (ValueError, PySparkException, Py4JJavaError) as error:
        logger.warning(
            "cannot read the feature list %s: %s", path, str(error).partition("\n")[0]
        )
        return []
    if len(names) > MAX_LISTED_FEATURES:
        raise InputError(f"{path} lists over {MAX_LISTED_FEATURES} features")
    return names


def prepare_features(
    spark: SparkSession,
    examples_path: str,
    output_dir: str,
    scale: bool,
    time: str = EXAMPLE_TIME_COL,
) -> JobResult:
    """Impute and optionally scale all features using statistics from the training split.

    The statistics are saved to ``preparation.json``, which ``Preparation.from_json`` reads.
    """
    examples, split = split_examples(spark, examples_path, time)
    train_df = examples.where(split.is_train)
    features = get_candidate_features(examples)
    preparation = Preparation.fit(train_df, features, impute="median", scale=scale)
    files.write_json(
        spark, preparation.to_json(), files.join(output_dir, "preparation.json")
    )
    prepared_df = examples.where(col(time).isNotNull()).select(
        "user_id",
        split.name.alias("split"),
        *(feature.column.alias(feature.name) for feature in preparation.features),
    )
    return JobResult(prepared_df, {"features": preparation.to_json()})


def train_baseline_model(
    spark: SparkSession,
    examples_path: str,
    output_dir: str,
    time: str = EXAMPLE_TIME_COL,
    boosting: Boosting = training.BASELINE_BOOSTING,
    patience: int = training.EARLY_STOPPING_PATIENCE,
) -> JobResult:
    """Screen features, train with early stopping, and save ``baseline_model`` and its report.

    Returns the validation scores. Feature screening uses all rows, so that a column with leakage
    in either split is excluded.
    """
    examples = read_examples(spark, examples_path, time)
    split, (features, dropped) = run_in_parallel(
        spark,
        lambda: temporal_split(examples, time),
        lambda: training.screen_features(examples, get_candidate_features(examples)),
    )
    train_df = examples.where(split.is_train)
    valid_df = examples.where(split.is_valid)
    model, loss_curve = training.train_baseline(
        train_df, valid_df, features, boosting, patience
    )
    model_path = files.join(output_dir, BASELINE_MODEL)
    model.save(spark, model_path)

    scores = model.score(valid_df).select("user_id", "label", "score", "predicted")
    scores = write_table(scores, files.join(output_dir, "baseline_validation_scores"))
    class_balance, [auc_row], [confusion], class_metrics, importance = run_in_parallel(
        spark,
        lambda: collect_records(label_balance(examples, split.subsets)),
        lambda: collect_records(metrics.roc_auc(scores)),
        lambda: collect_records(metrics.confusion_matrix(scores)),
        lambda: collect_records(
            metrics.classification_report(scores), order="class_name"
        ),
        lambda: collect_records(
            feature_importance(spark, model_path), order="importance_rank"
        ),
    )
    report = {
        "cutoff": split.cutoff_time.isoformat(),
        "class_balance": {row.pop("split"): row for row in class_balance},
        "features": features,
        "dropped_features": dropped,
        "best_size": loss_curve.best_size,
        "validation": {"auc": auc_row["auc"], **confusion, "classes": class_metrics},
        "importance": importance,
    }
    logger.info("baseline model: %s", report)
    report["loss"] = vars(loss_curve)
    files.write_json(spark, report, files.join(output_dir, "baseline_report.json"))
    return JobResult(scores, report)


def train_classifier(
    spark: SparkSession,
    examples_path: str,
    output_dir: str,
    features: Sequence[str] = DEFAULT_FEATURES,
    time: str = EXAMPLE_TIME_COL,
    boosting: Boosting = training.CLASSIFIER_BOOSTING,
) -> JobResult:
    """Fit and save ``classifier_model`` on the training split; return scored validation rows."""
    examples, split = split_examples(spark, examples_path, time)
    model = training.train_classifier(
        examples.where(split.is_train), features, boosting
    )
    model.save(spark, files.join(output_dir, CLASSIFIER_MODEL))
    return JobResult(model.score(examples.where(split.is_valid)))


def calibrate_cross_validated(
    spark: SparkSession,
    examples_path: str,
    output_dir: str,
    features: Sequence[str] = DEFAULT_FEATURES,
    time: str = EXAMPLE_TIME_COL,
    boosting: Boosting = training.CLASSIFIER_BOOSTING,
) -> JobResult:
    """Save five calibrated fold models as ``calibrated_model``; return scored validation rows."""
    examples, split = split_examples(spark, examples_path, time)
    train_df = examples.where(split.is_train)
    preparation = Preparation.fit(train_df, features)
    model = training.calibrate_by_folds(
        train_df, preparation, [time, "user_id"], boosting
    )
    model.save(spark, files.join(output_dir, CALIBRATED_MODEL))
    return JobResult(model.score(examples.where(split.is_valid)))


def calibrate_churn_model(
    spark: SparkSession,
    examples_path: str,
    output_dir: str,
    saved_features: Sequence[str] | DataFrame | None = None,
    time: str = EXAMPLE_TIME_COL,
    boosting: Boosting = training.CLASSIFIER_BOOSTING,
) -> JobResult:
    """Fit and calibrate a classifier on a saved feature list, excluding low-variance features.

    The list defaults to that of the baseline model in ``output_dir``, and falls back to the seven
    default features if it is unreadable or matches no columns. Saves ``calibrated_model`` and
    ``calibration_report.json``, and returns the validation scores.
    """
    if saved_features is None:
        saved_features = read_feature_list(
            spark, files.join(output_dir, BASELINE_MODEL, FEATURE_LIST_FILE)
        )
    examples, split = split_examples(spark, examples_path, time)
    train_df = examples.where(split.is_train)
    candidates = resolve_feature_list(examples, saved_features)
    profile = exact_column_profile(train_df, candidates)
    (features, dropped), feature_stats = run_in_parallel(
        spark,
        lambda: split_kept_and_dropped(
            drop_low_variance(train_df, candidates), candidates
        ),
        lambda: collect_records(
            profile.select("column_name", "n_distinct", "null_frac"), "column_name"
        ),
    )
    logger.info("the features on the training rows: %s", feature_stats)
    if not features:
        raise TrainingError(
            f"all features are too flat to train on: {', '.join(dropped)}"
        )
    return fit_calibrated_model(
        examples, split, features, dropped, output_dir, boosting
    )


def fit_calibrated_model(
    examples: DataFrame,
    split: TemporalSplit,
    features: Sequence[str],
    dropped_features: Sequence[str],
    output_dir: str,
    boosting: Boosting,
) -> JobResult:
    """Fit and calibrate on the training split, evaluate on validation, and save model and report."""
    spark = examples.sparkSession
    train_df = examples.where(split.is_train)
    valid_df = examples.where(split.is_valid)
    fit_result = training.train_calibrated(
        train_df, features, [split.time, "user_id"], boosting
    )

    def evaluate(model: ChurnModel) -> tuple[DataFrame, Any]:
        scores = materialize(model.score(valid_df).select("user_id", "label", "score"))
        return scores, metrics.model_quality(scores).first()

    (_, metrics_before), (scores, metrics_after), _ = run_in_parallel(
        spark,
        lambda: evaluate(fit_result.uncalibrated),
        lambda: evaluate(fit_result.model),
        lambda: fit_result.model.save(spark, files.join(output_dir, CALIBRATED_MODEL)),
    )
    curve = collect_records(metrics.calibration_curve(scores), order="bin")
    report = {
        "method": fit_result.method,
        "positives_in_calib": fit_result.holdout.held_out.positives,
        "auc_before": metrics_before.auc,
        "auc_after": metrics_after.auc,
        "brier_before": metrics_before.brier,
        "brier_after": metrics_after.brier,
        "dropped_features": list(dropped_features),
        "features_used": list(features),
        "prob_true": [point["prob_true"] for point in curve],
        "prob_pred": [point["prob_pred"] for point in curve],
        "class_counts": {
            "fitting": vars(fit_result.holdout.rest),
            "holdout": vars(fit_result.holdout.held_out),
        },
        "validation": {
            "n_rows": metrics_after.n_rows,
            "churn_rate": metrics_after.churn_rate,
        },
    }
    logger.info("calibrated model: %s", report)
    files.write_json(spark, report, files.join(output_dir, "calibration_report.json"))
    return JobResult(scores, report)


def cross_validate(
    spark: SparkSession,
    examples_path: str,
    features: Sequence[str] = CROSS_VALIDATION_FEATURES,
    time: str = EXAMPLE_TIME_COL,
    boosting: Boosting = training.CROSS_VALIDATION_BOOSTING,
) -> JobResult:
    """Evaluate boosted trees with five-fold expanding-window time series cross-validation."""
    examples = read_examples(spark, examples_path, time)
    fold_metrics = materialize(
        training.time_series_cv(examples, features, [time, "user_id"], boosting)
    )
    return JobResult(
        fold_metrics, {"folds": collect_records(fold_metrics, order="fold")}
    )


def score_table(
    spark: SparkSession, table_path: str, model_path: str, output_dir: str
) -> JobResult:
    """Overwrite ``predictions`` with a saved model's score and predicted label for every row."""
    scored = ChurnModel.load(spark, model_path).score(
        read_table(spark, table_path, ["user_id"])
    )
    predictions = scored.select("user_id", "score", "predicted")
    return JobResult(write_table(predictions, files.join(output_dir, "predictions")))
