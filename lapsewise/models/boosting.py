"""Train MLlib gradient-boosted trees, with or without early stopping."""

import logging
import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import islice
from typing import Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from lapsewise.errors import TrainingError
from lapsewise.models.block_boosting import BlockBoosting
from lapsewise.models.preparation import Preparation
from lapsewise.operators.splits import SEED, ClassCounts
from lapsewise.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

GBTModel = GBTClassificationModel | GBTRegressionModel

FEATURES_COL = "_features"

# Every tree level is a Spark job over all rows. Each task shuffles a full set of histograms and
# reports to the driver regardless of its row count, so prefer larger tasks over more tasks.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
# Add tasks in multiples of 12, which divide evenly across most executor and core counts.
TASK_COUNT_MULTIPLE = 12

# Block boosting is cheaper per row than MLlib's fit, but more expensive per tree level and node.
MIN_BLOCK_FIT_ROWS = 750_000
MAX_BLOCK_FIT_DEPTH = 8

# Above this many training rows, the loss rarely plateaus within a short initial fit.
MAX_SHORT_FIT_ROWS = 1_000_000

# Allow single-row leaves below this many positives, or at or below this many features.
MIN_POSITIVES_WARNING = 10
MIN_FEATURES_WARNING = 3


@dataclass(frozen=True)
class Boosting:
    """GBT hyperparameters. Squared loss gives scores near [0, 1], logistic loss probabilities."""

    n_trees: int = 300
    max_depth: int = 6
    min_leaf_rows: int = 5
    max_bins: int = 255
    learning_rate: float = 0.1
    seed: int = SEED
    loss: Literal["logistic", "squared"] = "logistic"
    balance_classes: bool = False

    def relaxed_for(self, counts: ClassCounts, n_features: int) -> "Boosting":
        """Return these settings, allowing single-row leaves if positives or features are few."""
        has_limited_data = (
            counts.positives < MIN_POSITIVES_WARNING
            or n_features <= MIN_FEATURES_WARNING
        )
        return replace(self, min_leaf_rows=1) if has_limited_data else self

    def estimator(self) -> GBTClassifier | GBTRegressor:
        gbt = {"logistic": GBTClassifier, "squared": GBTRegressor}[self.loss](
            featuresCol=FEATURES_COL,
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            # MLlib's gradients are twice the usual ones, so halve the step to match learning_rate.
            stepSize=self.learning_rate / 2,
            seed=self.seed,
        )
        return gbt.setWeightCol("weight") if self.balance_classes else gbt


@dataclass(frozen=True)
class LossCurve:
    """Training and validation loss after each tree, up to the point at which training stopped."""

    train: tuple[float, ...]
    valid: tuple[float, ...]

    @property
    def best_size(self) -> int:
        """The smallest tree count minimizing validation loss, or all trees without validation."""
        return _best_num_trees(self.valid) if self.valid else len(self.train)


def fit_trees(
    train_df: DataFrame, preparation: Preparation, boosting: Boosting
) -> GBTModel:
    return _fit_all_trees(
        _prepare_training_rows(train_df, preparation, boosting), boosting
    )


def fit_trees_with_early_stopping(
    train_df: DataFrame,
    valid_df: DataFrame,
    preparation: Preparation,
    boosting: Boosting,
    patience: int,
) -> tuple[GBTModel, LossCurve]:
    """Train until validation loss has not improved for ``patience`` trees; keep the best iteration.

    MLlib supports neither patience nor warm starts, so first fit ``2 * patience`` trees. Only if
    early stopping has not triggered is a full fit run, which reproduces the same initial trees.
    Large training sets either use block boosting, which ends exactly at the stopping point, or go
    straight to the full fit. All paths give the same result.
    """
    train_rows = _prepare_training_rows(train_df, preparation, boosting)

    def evaluate_losses(model: GBTModel, df: DataFrame) -> list[float]:
        if boosting.loss == "squared":
            return model.evaluateEachIteration(df, "squared")
        return model.evaluateEachIteration(df)

    if valid_df.isEmpty():
        logger.warning("there are no validation rows, so boosting cannot stop early")
        model = _fit_all_trees(train_rows, boosting)
        return model, LossCurve(tuple(evaluate_losses(model, train_rows)), ())

    valid_rows = _prepare_training_rows(valid_df, preparation, boosting)
    if _can_use_block_boosting(train_rows, boosting):
        return _fit_blocks_with_early_stopping(
            train_rows, valid_rows, boosting, patience
        )
    initial_n_trees = (
        2 * patience if train_rows.count() <= MAX_SHORT_FIT_ROWS else boosting.n_trees
    )
    for n_trees in sorted({min(initial_n_trees, boosting.n_trees), boosting.n_trees}):
        model = replace(boosting, n_trees=n_trees).estimator().fit(train_rows)
        valid_losses = evaluate_losses(model, valid_rows)
        if stop_at := find_stopping_point(valid_losses, patience):
            break
    curve = LossCurve(
        tuple(evaluate_losses(model, train_rows)[:stop_at]),
        tuple(valid_losses[:stop_at]),
    )
    return _truncate_ensemble(model, curve.best_size), curve


def find_stopping_point(losses: Sequence[float], patience: int) -> int | None:
    """Return the tree count at which the loss has not improved for ``patience`` trees, or None."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return index + 1
    return None


def _best_num_trees(losses: Sequence[float]) -> int:
    return losses.index(min(losses)) + 1


def _fit_all_trees(train_rows: DataFrame, boosting: Boosting) -> GBTModel:
    if not _can_use_block_boosting(train_rows, boosting):
        return boosting.estimator().fit(train_rows)
    trainer = BlockBoosting(boosting.estimator(), train_rows)
    return trainer.model(list(trainer.grow()))


def _fit_blocks_with_early_stopping(
    train_rows: DataFrame, valid_rows: DataFrame, boosting: Boosting, patience: int
) -> tuple[GBTModel, LossCurve]:
    """Train trees in batches sized to the remaining patience, validating after each batch."""
    trainer = BlockBoosting(boosting.estimator(), train_rows)
    trees, best_size, stop_at = [], 1, None
    with closing(trainer.grow()) as tree_iter, trainer.losses_on(
        valid_rows
    ) as evaluate_losses:
        while not stop_at and len(trees) < boosting.n_trees:
            trees += islice(tree_iter, max(best_size + patience - len(trees), 1))
            valid_losses = evaluate_losses(trees)
            best_size, stop_at = _best_num_trees(valid_losses), find_stopping_point(
                valid_losses, patience
            )
    with trainer.losses_on(train_rows) as evaluate_losses:
        curve = LossCurve(tuple(evaluate_losses(trees)), tuple(valid_losses))
    return trainer.model(trees[:best_size]), curve


def _can_use_block_boosting(train_rows: DataFrame, boosting: Boosting) -> bool:
    is_supported = (
        0 < boosting.max_depth <= MAX_BLOCK_FIT_DEPTH and not boosting.balance_classes
    )
    return is_supported and train_rows.count() >= MIN_BLOCK_FIT_ROWS


def _prepare_training_rows(
    df: DataFrame, preparation: Preparation, boosting: Boosting
) -> DataFrame:
    """Return labels and feature vectors, deterministically partitioned and sorted by row hash.

    MLlib's fit depends on partitioning, so the partition count must not depend on the cluster.
    """
    counts = ClassCounts.of(df)
    if not counts.rows:
        raise TrainingError("there are no training rows")
    n_tasks = min(
        math.ceil(counts.rows / MIN_ROWS_PER_TASK),
        math.ceil(counts.rows / (MAX_ROWS_PER_TASK * TASK_COUNT_MULTIPLE))
        * TASK_COUNT_MULTIPLE,
    )
    row_hash = xxhash64(
        *sorted({"user_id", "as_of_ts", "label"} & set(df.columns)), FEATURES_COL
    )
    rows = preparation.assemble(df, FEATURES_COL).select(
        "label", FEATURES_COL, row_hash.alias("layout")
    )
    rows = (
        rows.repartition(n_tasks, "layout")
        .sortWithinPartitions("layout")
        .drop("layout")
    )
    if boosting.balance_classes:
        pos_weight = 1.0 if counts.one_class else counts.negatives / counts.positives
        rows = rows.withColumn(
            "weight", when(col("label") == 1, pos_weight).otherwise(1.0)
        )
    return checkpoint(rows)


def _truncate_ensemble(model: GBTModel, n_trees: int) -> GBTModel:
    """Keep the first ``n_trees`` trees, using a JVM constructor PySpark does not expose."""
    java_model = model._java_obj
    trees = java_model.trees()[:n_trees]
    weights = java_model.treeWeights()[:n_trees]
    truncated = model._new_java_obj(
        java_model.getClass().getName(), model.uid, trees, weights
    )
    return type(model)(truncated).setFeaturesCol(FEATURES_COL)
