"""Train churn models from labelled DataFrames. This module does not read or write job files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col

from lapsewise.errors import TrainingError
from lapsewise.functions.numbers import quoted
from lapsewise.models.boosting import (
    Boosting,
    LossCurve,
    fit_trees,
    fit_trees_with_early_stopping,
)
from lapsewise.models.churn_model import ChurnModel, Curve, EnsembleMember
from lapsewise.models.preparation import Preparation
from lapsewise.operators.calibration import ISOTONIC_MIN_POSITIVES
from lapsewise.operators.columns import require_columns
from lapsewise.operators.leakage import LEAK_ACCURACY_THRESHOLD
from lapsewise.operators.metrics import roc_auc
from lapsewise.operators.selection import (
    drop_leaky_features,
    drop_near_constant,
    split_kept_and_dropped,
)
from lapsewise.operators.splits import (
    NUM_FOLDS,
    ClassCounts,
    Holdout,
    expanding_folds,
    stratified_folds,
    stratified_split,
)
from lapsewise.session import run_in_parallel
from lapsewise.sources.reports import create_local_df
from lapsewise.sources.scratch import materialize

logger = logging.getLogger(__name__)

BASELINE_BOOSTING = Boosting(loss="squared")
CLASSIFIER_BOOSTING = Boosting()
CROSS_VALIDATION_BOOSTING = Boosting(n_trees=200, max_depth=5, min_leaf_rows=20)
EARLY_STOPPING_PATIENCE = 50

# A holdout with fewer positives is too small to calibrate on.
HOLDOUT_MIN_POSITIVES = 50


@dataclass(frozen=True)
class CalibratedFit:
    model: ChurnModel
    uncalibrated: ChurnModel
    method: str
    holdout: Holdout


def screen_features(
    examples: DataFrame, features: Sequence[str]
) -> tuple[list[str], dict[str, str]]:
    """Drop near-constant and leaky features; return the remaining ones and the drop reasons."""
    non_constant, near_constant = split_kept_and_dropped(
        drop_near_constant(examples, features), features
    )
    drop_reasons = dict.fromkeys(near_constant, "near_constant")
    for row in drop_leaky_features(examples, non_constant).collect():
        if row.dropped:
            drop_reasons[row.feature] = f"leak_by_{row.verdict}"
        elif row.accuracy >= LEAK_ACCURACY_THRESHOLD:
            logger.warning(
                "keeping %s, a likely leak: accuracy %.4f", row.feature, row.accuracy
            )
    for name, reason in drop_reasons.items():
        logger.info("dropping feature %s: %s", name, reason)
    selected_features = [name for name in non_constant if name not in drop_reasons]
    if not selected_features:
        raise TrainingError(f"no feature is left after screening: {drop_reasons}")
    return selected_features, drop_reasons


def train_baseline(
    train: DataFrame,
    valid: DataFrame,
    features: Sequence[str],
    boosting: Boosting = BASELINE_BOOSTING,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> tuple[ChurnModel, LossCurve]:
    """Median-impute and scale the features, then fit boosted trees with early stopping."""
    preparation = Preparation.fit(train, features, impute="median", scale=True)
    trees, loss_curve = fit_trees_with_early_stopping(
        train, valid, preparation, boosting, patience
    )
    return ChurnModel(preparation, [EnsembleMember(trees)]), loss_curve


def train_classifier(
    train: DataFrame,
    features: Sequence[str] | Preparation,
    boosting: Boosting = CLASSIFIER_BOOSTING,
) -> ChurnModel:
    """Fit without early stopping, on zero-filled, unscaled features unless given a ``Preparation``.

    Raises if the training data contains only one class.
    """
    class_counts = ClassCounts.of(train)
    class_counts.require_both("the training rows")
    is_prepared = isinstance(features, Preparation)
    preparation = features if is_prepared else Preparation.fit(train, features)
    trees = fit_trees(
        train, preparation, boosting.relaxed_for(class_counts, len(preparation.names))
    )
    return ChurnModel(preparation, [EnsembleMember(trees)])


def calibrate_by_folds(
    train: DataFrame,
    preparation: Preparation,
    order: Sequence[str],
    boosting: Boosting = CLASSIFIER_BOOSTING,
    n_folds: int = NUM_FOLDS,
) -> ChurnModel:
    """Calibrate by cross-validation: fit a sigmoid on each fold and its trees on the others."""
    columns = map(quoted, dict.fromkeys([*order, "label", *preparation.names]))
    folds_df = materialize(stratified_folds(train.select(*columns), order, n_folds))
    class_counts = ClassCounts.of(folds_df)
    class_counts.require_both("the training rows")
    if class_counts.rows < n_folds:
        raise TrainingError(
            f"{class_counts.rows} training rows cannot fill {n_folds} folds"
        )

    def fit_member(fold: int) -> EnsembleMember:
        trees = fit_trees(folds_df.where(col("fold") != fold), preparation, boosting)
        model = ChurnModel(preparation, [EnsembleMember(trees)])
        return _calibrate_member(model, folds_df.where(col("fold") == fold), "sigmoid")

    fit_tasks = (partial(fit_member, fold) for fold in range(n_folds))
    return ChurnModel(preparation, run_in_parallel(train.sparkSession, *fit_tasks))


def choose_calibration_method(holdout_counts: ClassCounts) -> str:
    """Return the most flexible calibration method that the holdout's class counts support."""
    if holdout_counts.positives < HOLDOUT_MIN_POSITIVES or holdout_counts.one_class:
        return "sigmoid_cv"
    return (
        "isotonic" if holdout_counts.positives >= ISOTONIC_MIN_POSITIVES else "sigmoid"
    )


def train_calibrated(
    train: DataFrame,
    features: Sequence[str],
    order: Sequence[str],
    boosting: Boosting = CLASSIFIER_BOOSTING,
) -> CalibratedFit:
    """Fit a classifier on 80% of the rows and calibrate it by a method the 20% holdout supports.

    ``order`` lists the time column, followed by any columns needed to uniquely identify a row.
    """
    holdout = stratified_split(train, key=order, seed=boosting.seed)
    method = choose_calibration_method(holdout.held_out)
    logger.info(
        "fitting on %s; holdout %s; method %s", holdout.rest, holdout.held_out, method
    )
    fit_df = train.where(~holdout.is_held_out)
    preparation = Preparation.fit(fit_df, features, scale=True)
    boosting = boosting.relaxed_for(holdout.rest, len(features))

    def fit_uncalibrated() -> ChurnModel:
        return ChurnModel(
            preparation, [EnsembleMember(fit_trees(fit_df, preparation, boosting))]
        )

    if method == "sigmoid_cv":
        fit_calibrated_cv = partial(
            calibrate_by_folds, train, preparation, order, boosting
        )
        uncalibrated, model = run_in_parallel(
            train.sparkSession, fit_uncalibrated, fit_calibrated_cv
        )
    else:
        uncalibrated = fit_uncalibrated()
        member = _calibrate_member(
            uncalibrated, train.where(holdout.is_held_out), method
        )
        model = ChurnModel(preparation, [member])
    return CalibratedFit(model, uncalibrated, method, holdout)


def time_series_cv(
    examples: DataFrame,
    features: Sequence[str],
    order: Sequence[str],
    boosting: Boosting = CROSS_VALIDATION_BOOSTING,
    n_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Run expanding-window cross-validation; return per-fold sizes and test AUC, and the mean AUC.

    Folds train only on earlier rows. The unpartitioned window is safe: it has one row per fold.
    """
    spark = examples.sparkSession
    columns = list(dict.fromkeys([*order, "label", *features]))
    require_columns(examples, columns, source="the training set")
    indexed_df, test_ranges = expanding_folds(
        examples.select(*map(quoted, columns)), order, n_folds
    )
    if not test_ranges:
        size_fields = "fold long, n_train long, n_test long, test_positives long"
        return create_local_df(spark, [], f"{size_fields}, auc double, mean_auc double")
    indexed_df, position = materialize(indexed_df), col("row_position")
    preparation = Preparation.fit(indexed_df, features)

    def score_fold(fold: int, test_range: range) -> DataFrame:
        trees = fit_trees(
            indexed_df.where(position < test_range.start), preparation, boosting
        )
        test_df = indexed_df.where(
            position.between(test_range.start, test_range.stop - 1)
        )
        scores = (
            ChurnModel(preparation, [EnsembleMember(trees)])
            .score(test_df)
            .select("score", "label")
        )
        return materialize(
            scores.selectExpr(
                "*", f"{fold}L AS fold", f"{test_range.start}L AS n_train"
            )
        )

    fold_scores = run_in_parallel(
        spark, *(partial(score_fold, *fold) for fold in enumerate(test_ranges))
    )
    return roc_auc(
        reduce(DataFrame.unionByName, fold_scores), by=["fold", "n_train"]
    ).select(
        "fold",
        "n_train",
        (col("n_positive") + col("n_negative")).alias("n_test"),
        col("n_positive").alias("test_positives"),
        "auc",
        avg("auc").over(Window.partitionBy()).alias("mean_auc"),
    )


def _calibrate_member(
    model: ChurnModel, holdout_df: DataFrame, method: str
) -> EnsembleMember:
    """Return the model's single member with a calibration curve fitted on held-out rows."""
    scores = materialize(model.score(holdout_df).select("score", "label"))
    return EnsembleMember(model.members[0].trees, Curve.fit(scores, method))
