"""End-to-end pipelines that compute churn probabilities from the event log."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewise.functions.features import recency_days
from lapsewise.functions.times import timestamp_literal
from lapsewise.models import training
from lapsewise.models.boosting import Boosting
from lapsewise.models.churn_model import ChurnModel
from lapsewise.models.preparation import Preparation, PreparedFeature
from lapsewise.operators.anchors import ANCHOR_KEY, LAST, PENULTIMATE
from lapsewise.operators.census import LogCensus
from lapsewise.operators.events import max_timestamp_micros
from lapsewise.operators.feature_view import USER_STATS
from lapsewise.operators.metrics import roc_auc
from lapsewise.plans.events import read_events
from lapsewise.plans.features import build_feature_table
from lapsewise.plans.models import (
    CALIBRATED_MODEL,
    CLASSIFIER_MODEL,
    fit_calibrated_model,
    split_examples,
    train_baseline_model,
)
from lapsewise.plans.result import JobResult
from lapsewise.plans.serving import ServingTable
from lapsewise.plans.training_sets import (
    TRAINING_FEATURES,
    TRAINING_SET,
    build_feature_view_training_set,
    build_training_dataset,
)
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.parquet import write_table
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import find_first_existing_path, read_table

logger = logging.getLogger(__name__)

PROBABILITIES_TABLE = "churn_probabilities"
CURRENT_SCORES_TABLE = "current_scores"
VIEW_MODEL = "view_model"

# Input features of the model trained on the feature view, with their fill values for nulls.
VIEW_PREPARATION = Preparation(
    (
        PreparedFeature("orders_30d", fill=0.0),
        PreparedFeature("avg_order_value", fill=0.0),
        PreparedFeature("recency_days", fill=9999.0),
    )
)


def churn_end_to_end(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    boosting: Boosting = training.CLASSIFIER_BOOSTING,
) -> JobResult:
    """Write features, training set, calibrated model and ``churn_probabilities`` to one directory.

    Feature screening, training and calibration use only the earliest 80% of users. After an
    interruption, the same call resumes at the first incomplete stage. Changing the event log or
    the settings restarts the pipeline from the beginning.
    """
    dataset_path = files.join(output_dir, TRAINING_SET)
    scores_path = files.join(output_dir, PROBABILITIES_TABLE)

    def fit_model() -> None:
        examples, split = split_examples(spark, dataset_path, "as_of_ts")
        candidates = files.read_json(spark, files.join(output_dir, TRAINING_FEATURES))
        features, dropped = training.screen_features(
            examples.where(split.is_train), candidates
        )
        fit_calibrated_model(
            examples, split, features, list(dropped), output_dir, boosting
        )

    def write_probabilities() -> None:
        examples, split = split_examples(spark, dataset_path, "as_of_ts")
        scored = ChurnModel.load(spark, files.join(output_dir, CALIBRATED_MODEL)).score(
            examples
        )
        probability = col("score").alias("churn_probability")
        output_df = scored.select(
            *ANCHOR_KEY, "label", split.name.alias("split"), probability
        )
        write_table(output_df, scores_path)

    stages = {
        "features": lambda: build_feature_table(
            spark, events_path, output_dir, PENULTIMATE
        ),
        "training_set": lambda: build_training_dataset(spark, events_path, output_dir),
        "model": fit_model,
        "probabilities": write_probabilities,
    }
    inputs = {
        "log": files.fingerprint(spark, find_first_existing_path(spark, [events_path])),
        **asdict(boosting),
    }
    stages_run = run_stages(spark, stages, inputs, files.join(output_dir, "_progress"))
    return JobResult(read_table(spark, scores_path), {"stages_run": stages_run})


def baseline_from_log(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    boosting: Boosting = training.BASELINE_BOOSTING,
) -> JobResult:
    """Write penultimate-event features, training set and early-stopped baseline to one directory.

    Returns the validation scores joined with their anchors, and the baseline report.
    """
    build_feature_table(spark, events_path, output_dir, PENULTIMATE)
    dataset = build_training_dataset(spark, events_path, output_dir).table
    dataset_path = files.join(output_dir, TRAINING_SET)
    baseline = train_baseline_model(
        spark, dataset_path, output_dir, "as_of_ts", boosting
    )
    return JobResult(
        dataset.select(*ANCHOR_KEY).join(baseline.table, "user_id"), baseline.report
    )


def score_current_users(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    boosting: Boosting = training.CLASSIFIER_BOOSTING,
) -> JobResult:
    """Train on all penultimate-event rows, then overwrite ``current_scores`` for every user."""
    census = LogCensus.take(read_events(spark, events_path))
    build_features = partial(
        build_feature_table, spark, events_path, output_dir, census=census
    )

    def train_model() -> ChurnModel:
        build_features(PENULTIMATE)
        examples = build_training_dataset(spark, events_path, output_dir).table
        features = files.read_json(spark, files.join(output_dir, TRAINING_FEATURES))
        return training.train_classifier(examples, features, boosting)

    model, current_features = run_in_parallel(
        spark, train_model, lambda: build_features(LAST)
    )
    model.save(spark, files.join(output_dir, CLASSIFIER_MODEL))
    scores = model.score(current_features.table).select(
        *ANCHOR_KEY,
        "num_orders_90d",
        col("score").alias("churn_probability"),
        "predicted"
    )
    written_df = write_table(scores, files.join(output_dir, CURRENT_SCORES_TABLE))
    return JobResult(written_df, {"features": model.features})


def score_from_feature_view(
    spark: SparkSession,
    anchors_path: str,
    snapshots_path: str,
    events_path: str,
    output_dir: str,
    boosting: Boosting = training.CLASSIFIER_BOOSTING,
) -> JobResult:
    """Train on the feature view's point-in-time values, then score users from its serving table.

    This way training and serving read the same stored features. Writes ``view_model``, the
    ``serving`` table and ``current_scores``, which covers every user whose snapshot has not expired
    as of the latest snapshot time. Returns those rows (split ``serve``) unioned with the scored
    validation rows.
    """
    input_paths = anchors_path, snapshots_path, events_path
    serving = ServingTable(spark, files.join(output_dir, "serving"))
    model_path = files.join(output_dir, VIEW_MODEL)
    examples = build_feature_view_training_set(spark, *input_paths, output_dir).table
    train_df = examples.where("split = 'train'").withColumn(
        "recency_days", recency_days()
    )
    training.train_classifier(train_df, VIEW_PREPARATION, boosting).save(
        spark, model_path
    )
    model = ChurnModel.load(spark, model_path)

    def score_rows(df: DataFrame) -> DataFrame:
        probability = col("score").alias("churn_probability")
        df = model.score(df.withColumn("recency_days", recency_days()))
        return df.select(
            "split", *ANCHOR_KEY, *model.features, "label", probability, "predicted"
        )

    valid_scores = materialize(score_rows(examples.where("split = 'valid'")))
    auc_row = roc_auc(
        valid_scores.withColumnRenamed("churn_probability", "score")
    ).first()
    report = {"features": model.features, "validation_auc": auc_row.auc}
    logger.info("trained on view %s: %s", USER_STATS.name, report)

    serving.restate(read_table(spark, snapshots_path))
    latest_ts = timestamp_literal(max_timestamp_micros(serving.read(), USER_STATS.time))
    null_label = lit(None).cast("long")
    unexpired_df = serving.read_with_expiry().where("NOT expired")
    unexpired_df = unexpired_df.withColumns(
        {"split": lit("serve"), "as_of_ts": latest_ts, "label": null_label}
    )
    current_scores = write_table(
        score_rows(unexpired_df), files.join(output_dir, CURRENT_SCORES_TABLE)
    )
    return JobResult(valid_scores.unionByName(current_scores), report)


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], Any]],
    inputs: Mapping[str, Any],
    progress_dir: str,
) -> list[str]:
    """Run the stages not yet completed for these inputs, in order, and return their names.

    Progress is stored as a series of atomically published checkpoints. A stage is complete only
    once a checkpoint lists it, so an interrupted stage's partial output is overwritten, never read.
    """
    checkpoint = files.read_latest_json(spark, progress_dir) or {}
    is_resumed = checkpoint.get("inputs") == inputs
    finished = checkpoint["finished"] if is_resumed else []

    def write_checkpoint() -> None:
        files.publish_json_version(
            spark, {"inputs": inputs, "finished": finished}, progress_dir
        )

    if is_resumed:
        logger.info("resuming after the stages %s", finished)
    else:
        # Invalidate the previous run's checkpoint before its output files are overwritten.
        write_checkpoint()
    pending = [name for name in stages if name not in finished]
    for name in pending:
        stages[name]()
        finished.append(name)
        write_checkpoint()
    return pending
