"""Queries for churn labels, training sets and label quality reports."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lapsewise.functions.features import recency_bucket, recency_days, sudden_drop_flag
from lapsewise.operators.anchors import ANCHOR_KEY, PENULTIMATE
from lapsewise.operators.events import (
    LogExtract,
    normalize_events_by_rule,
    max_timestamp_micros,
    materialize_purchases,
)
from lapsewise.operators.features import user_features
from lapsewise.operators.labels import (
    OUTCOME_COLUMNS,
    censoring_report,
    churn_labels,
    churn_rate_by,
    labelled_users,
    with_label,
)
from lapsewise.operators.leakage import LEAK_CORRELATION_THRESHOLD, label_correlations
from lapsewise.operators.selection import get_candidate_features
from lapsewise.operators.windows import WINDOW_DAYS, window_columns
from lapsewise.plans import training_sets as jobs
from lapsewise.plans.events import union_event_logs, read_events
from lapsewise.plans.features import build_feature_table
from lapsewise.queries import data_folder as data
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.reports import create_local_df
from lapsewise.sources.scratch import new_scratch_path
from lapsewise.sources.tables import read_table

PENDING_ORDER_STATUS = "P"

_INPUT_REPORT_SCHEMA = """
    source string, n_events long, n_untimed long, n_purchases long, log_end timestamp
"""
_SUMMARY_SCHEMA = """
    n_rows long, n_features long, n_positive long, n_negative long, n_no_next long,
    churn_window_days long
"""


def orders_churn_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's trailing spend and churn label as of their penultimate order.

    Every order is an event, but orders with a pending or null status do not count as purchases.
    """
    orders = read_table(spark, data.path(data_dir, "orders"), ["o_orderstatus"])
    events = normalize_events_by_rule(
        orders,
        col("o_orderstatus") != PENDING_ORDER_STATUS,
        user="o_custkey",
        time="o_orderdate",
        amount="o_totalprice",
    )
    spend_columns = window_columns("num_orders", "sum_amount")
    return labelled_users(events).select(*ANCHOR_KEY, *spend_columns, *OUTCOME_COLUMNS)


def combined_log_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anchors, recent spend and churn labels for the union of the main log and raw feed."""
    source_paths = [
        data.path(data_dir, "activity_log"),
        data.path(data_dir, "event_feed"),
    ]
    return labelled_users(union_event_logs(spark, source_paths).table).select(
        *ANCHOR_KEY, "n_events_total", "num_orders_30d", "sum_amount_30d", "label"
    )


def churn_labels_at_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next purchase and the churn label for each supplied anchor."""
    purchases = materialize_purchases(data.events(spark, data_dir), with_amounts=False)
    return churn_labels(purchases, data.anchors(spark, data_dir))


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: one row per user with penultimate-event features and outcomes.

    The persisted dataset excludes uninformative features; this query joins them back in.
    """
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "training-set")
    features = build_feature_table(spark, log_path, output_dir, PENULTIMATE).table
    dataset = jobs.build_training_dataset(spark, log_path, output_dir).table
    feature_names = sorted(get_candidate_features(features))
    if dropped_features := [
        name for name in feature_names if name not in dataset.columns
    ]:
        dataset = dataset.join(features.select("user_id", *dropped_features), "user_id")
    return dataset.select(*ANCHOR_KEY, *feature_names, *OUTCOME_COLUMNS)


def training_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's metadata: row, usable feature and class counts."""
    features = user_features(
        data.events(spark, data_dir), PENULTIMATE, keep=["next_purchase_ts"]
    )
    summary = jobs.summarize_training_set(
        with_label(features), jobs.select_usable_features(features)
    )
    metadata_path = files.join(
        new_scratch_path(spark, "training-set"), f"{jobs.TRAINING_SET}.json"
    )
    files.write_json(spark, summary, metadata_path)
    return create_local_df(spark, [summary], _SUMMARY_SCHEMA)


def label_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows kept and dropped for labelling per log, counted while materializing purchases."""

    def collect_stats(source: str) -> dict[str, Any]:
        extract = LogExtract.take(
            read_events(spark, data.path(data_dir, source)), with_amounts=False
        )
        return {**vars(extract), "source": source, "log_end": extract.end}

    reports = run_in_parallel(
        spark,
        *(partial(collect_stats, source) for source in ("activity_log", "event_feed")),
    )
    return create_local_df(spark, reports, _INPUT_REPORT_SCHEMA)


def purchase_level_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set with trailing-window features and a churn label at each purchase."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "training-set")
    return jobs.build_purchase_level_training_set(spark, log_path, output_dir).table


def feature_view_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set from a point-in-time join of supplied anchors and stored features."""
    input_paths = (
        data.path(data_dir, name)
        for name in ("entity_anchors", "stat_snapshots", "activity_log")
    )
    return jobs.build_feature_view_training_set(
        spark, *input_paths, new_scratch_path(spark, "training-set")
    ).table


def label_censoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churn rate and the number of right-censored labels at five horizons."""
    events = data.events(spark, data_dir)
    return censoring_report(
        labelled_users(events), max_timestamp_micros(events), horizons=WINDOW_DAYS
    )


def churn_rate_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by recency bucket and sudden-drop flag, as a baseline for models."""
    return churn_rate_by(
        labelled_users(data.events(spark, data_dir)),
        recency_bucket(recency_days()).alias("recency_bucket"),
        sudden_drop_flag().alias("sudden_drop_flag"),
    )


def outcome_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check log features and the ``days_to_next`` outcome for leakage by label correlation."""
    users = labelled_users(data.events(spark, data_dir)).withColumn(
        "recency_days", recency_days()
    )
    audit_columns = [
        "n_events_total",
        "recency_days",
        "days_to_next",
        *window_columns("num_orders"),
    ]
    is_suspect = coalesce(
        F.abs("corr_present") > LEAK_CORRELATION_THRESHOLD, lit(False)
    )
    return label_correlations(users, audit_columns).select(
        "column_name",
        "n_present",
        "corr_zero_filled",
        "corr_present",
        is_suspect.alias("suspect"),
    )
