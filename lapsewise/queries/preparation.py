"""Queries that split the training examples and preprocess their features."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapsewise.functions.times import timestamp_literal
from lapsewise.models import preparation
from lapsewise.operators import selection, splits
from lapsewise.plans.models import EXAMPLE_TIME_COL, prepare_features, split_examples
from lapsewise.queries import data_folder as data
from lapsewise.sources.scratch import new_scratch_path
from lapsewise.sources.tables import read_table

logger = logging.getLogger(__name__)

_TIME_ORDER = [EXAMPLE_TIME_COL, "user_id"]


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to a split by time, reserving the latest 20% for validation."""
    examples, split = split_examples(spark, data.path(data_dir, "churn_examples"))
    return examples.select(
        "user_id",
        split.name.alias("split"),
        timestamp_literal(split.cutoff_time).alias("cutoff_ts"),
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the positive class weight, overall and per temporal split."""
    examples, split = split_examples(spark, data.path(data_dir, "churn_examples"))
    return splits.label_balance(examples, split.subsets)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exactly 20% of the training rows as a holdout set, stratified by label."""
    train_df = data.read_training_rows(spark, data_dir)
    holdout = splits.stratified_split(train_df)
    logger.info("holding out %s and keeping %s", holdout.held_out, holdout.rest)
    holdout_counts = holdout.held_out
    class_quota = when(col("label") == 1, holdout_counts.positives).otherwise(
        holdout_counts.negatives
    )
    return train_df.select(
        "user_id",
        "label",
        class_quota.cast("long").alias("class_quota"),
        holdout.is_held_out.alias("held_out"),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five stratified folds without shuffling."""
    folds = splits.stratified_folds(
        data.read_training_rows(spark, data_dir), _TIME_ORDER
    )
    return folds.select("user_id", "label", "fold")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test rows of five expanding-window folds."""
    folds = splits.time_series_folds(data.examples(spark, data_dir), _TIME_ORDER)
    return folds.select("fold", "user_id", "row_position", "role")


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's label and features, ordered by a possibly stale saved feature list."""
    examples = read_table(spark, data.path(data_dir, "churn_examples"), ["user_id"])
    examples = selection.with_standard_label(examples)
    feature_names = selection.resolve_feature_list(
        examples, data.feature_list(spark, data_dir)
    )
    logger.info("using the features %s", ", ".join(feature_names))
    return selection.build_model_input(examples, feature_names)


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with zero or the training median."""
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "preparation")
    return prepare_features(spark, examples_path, output_dir, scale=False).table


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the imputed features by their training median and interquartile range."""
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "preparation")
    return prepare_features(spark, examples_path, output_dir, scale=True).table


def approx_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each feature over the training rows."""
    train_df = data.read_training_rows(spark, data_dir)
    return preparation.approx_scaler_statistics(
        train_df, selection.get_candidate_features(train_df)
    )
