"""Queries that run each streaming job over all available input and return its final output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.functions.features import (
    active_day_share,
    recency_days,
    sudden_drop_flag,
)
from lapsewise.models.boosting import Boosting
from lapsewise.models.training import CLASSIFIER_BOOSTING
from lapsewise.operators.anchors import ANCHOR_KEY
from lapsewise.operators.windows import window_columns
from lapsewise.plans.serving import ServingTable
from lapsewise.plans.incremental import IncrementalFeatures
from lapsewise.plans.models import CLASSIFIER_MODEL, train_classifier
from lapsewise.queries import data_folder as data
from lapsewise.sources import files
from lapsewise.sources.scratch import new_scratch_path
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import VersionedTable
from lapsewise.streaming import alerts, events, labels, serving
from lapsewise.streaming.io import await_all

logger = logging.getLogger(__name__)

# The user ID and default feature columns, with the types used in the examples table.
EXAMPLE_SCHEMA = """
    user_id long, avg_order_value_7d double, avg_order_value_30d double, avg_order_value_60d double,
    pct_active_60d double, orders_30d double, avg_order_value double, num_orders_60d long
"""


def stream_ingest_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw feed, add each event's UTC date and log the rejected row count."""
    output_dir = new_scratch_path(spark, "ingest")
    valid_query, rejected_query = events.ingest_event_feed(
        spark, data.path(data_dir, "event_feed"), output_dir
    )
    await_all(valid_query, rejected_query)
    n_rejected = read_table(spark, files.join(output_dir, "rejected")).count()
    logger.info("set aside %d row(s) with an unreadable time", n_rejected)
    return read_table(spark, files.join(output_dir, "events")).select(
        "user_id", "event_ts", "event_day", "is_purchase", "order_value"
    )


def stream_lifetime_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime purchase count, mean amount and latest event time."""
    log_path = data.path(data_dir, "activity_log")
    output_path = new_scratch_path(spark, "rollup")
    events.maintain_lifetime_rollup(spark, log_path, output_path).awaitTermination()
    return VersionedTable(spark, output_path).read()


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trailing-window features as of their latest event."""
    log_path = data.path(data_dir, "activity_log")
    output_path = new_scratch_path(spark, "features")
    events.maintain_user_features(spark, log_path, output_path).awaitTermination()
    features = IncrementalFeatures(spark, output_path).read()
    return features.select(
        *ANCHOR_KEY,
        recency_days().alias("recency_days"),
        *window_columns("num_orders", "avg_amount"),
        active_day_share().alias("pct_active_60d"),
        sudden_drop_flag().alias("sudden_drop_flag"),
    )


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn label and its resolution time for each anchor with a known outcome."""
    anchors_path = data.path(data_dir, "entity_anchors")
    log_path = data.path(data_dir, "activity_log")
    output_path = new_scratch_path(spark, "labels")
    labels.maintain_churn_labels(
        spark, anchors_path, log_path, output_path
    ).awaitTermination()
    return labels.ChurnLabels(spark, output_path).read()


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each lapse of 30 days after a purchase, with the next purchase time."""
    log_path = data.path(data_dir, "activity_log")
    output_path = new_scratch_path(spark, "alerts")
    alerts.maintain_lapse_alerts(spark, log_path, output_path).awaitTermination()
    return alerts.LapseAlerts(spark, output_path).read()


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest snapshot with an expiry flag."""
    snapshots_path = data.path(data_dir, "stat_snapshots")
    output_path = new_scratch_path(spark, "serving")
    serving.maintain_serving_table(
        spark, snapshots_path, output_path
    ).awaitTermination()
    return ServingTable(spark, output_path).read_with_expiry()


def stream_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity row with its point-in-time features and their age."""
    anchors_path = data.path(data_dir, "entity_anchors")
    output_path = new_scratch_path(spark, "lookup")
    snapshots_path = data.path(data_dir, "stat_snapshots")
    serving.look_up_features(
        spark, anchors_path, snapshots_path, output_path
    ).awaitTermination()
    return VersionedTable(spark, output_path).read().drop("snapshot_ts")


def stream_score_examples(
    spark: SparkSession, data_dir: str, boosting: Boosting = CLASSIFIER_BOOSTING
) -> DataFrame:
    """Train and save a classifier, then predict each example's churn probability in a stream."""
    examples_path = data.path(data_dir, "churn_examples")
    output_dir = new_scratch_path(spark, "scores")
    train_classifier(spark, examples_path, output_dir, boosting=boosting)
    model_path = files.join(output_dir, CLASSIFIER_MODEL)
    serving.score_rows(
        spark, examples_path, EXAMPLE_SCHEMA, model_path, output_dir
    ).awaitTermination()
    return read_table(spark, files.join(output_dir, "predictions")).select(
        "user_id", col("score").alias("churn_probability"), "predicted"
    )


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts and the Brier score per model and UTC day."""
    scores_path = data.path(data_dir, "score_log")
    output_path = new_scratch_path(spark, "quality")
    serving.maintain_model_quality(spark, scores_path, output_path).awaitTermination()
    return VersionedTable(spark, output_path).read()
