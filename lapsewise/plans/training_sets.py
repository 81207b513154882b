"""Jobs that join features and churn labels into training sets."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lapsewise.errors import TrainingError
from lapsewise.functions.features import active_day_share
from lapsewise.functions.numbers import quoted
from lapsewise.operators.anchors import ANCHOR_KEY, LAST, PENULTIMATE
from lapsewise.operators.columns import dedupe_column_names
from lapsewise.operators.events import (
    LogExtract,
    drop_invalid_timestamps,
    materialize_purchases,
    stored_timed_rows,
)
from lapsewise.operators.feature_view import USER_STATS, snapshots_as_of
from lapsewise.operators.labels import CHURN_HORIZON_DAYS, churn_labels
from lapsewise.operators.selection import (
    get_candidate_features,
    split_kept_and_dropped,
    select_informative,
)
from lapsewise.operators.splits import label_balance, temporal_split
from lapsewise.operators.timeline import trailing_aggregates
from lapsewise.operators.windows import window_columns
from lapsewise.plans.events import log_null_timestamp_rows, read_anchors, read_events
from lapsewise.plans.features import feature_table_name
from lapsewise.plans.result import JobResult
from lapsewise.session import run_in_parallel
from lapsewise.sources import files
from lapsewise.sources.parquet import write_table
from lapsewise.sources.reports import collect_records
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import find_first_existing_path, read_table

logger = logging.getLogger(__name__)

TRAINING_SET = "training_dataset"
TRAINING_FEATURES = "training_features.json"


def build_training_dataset(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    features_path: str | None = None,
    horizon_days: int = CHURN_HORIZON_DAYS,
) -> JobResult:
    """Label a feature table and write it with its usable features, sorted by name.

    ``features_path`` defaults to the penultimate-event table in ``output_dir``, falling back to
    the last-event table. A training set built from the penultimate-event table is also written
    with a ``_penultimate`` suffix. The event log is scanned once; rows dropped from it and from
    the feature table are counted as they are read.
    """
    default_paths = [
        files.join(output_dir, feature_table_name(n)) for n in (PENULTIMATE, LAST)
    ]
    source_path = find_first_existing_path(
        spark, [features_path] if features_path else default_paths
    )
    features = read_anchors(spark, source_path)
    events = read_events(spark, events_path)
    valid_rows = drop_invalid_timestamps(features, "as_of_ts")
    feature_cols, extract, (anchors, n_null_ts_rows) = run_in_parallel(
        spark,
        lambda: select_usable_features(valid_rows),
        lambda: LogExtract.take(events, with_amounts=False),
        lambda: stored_timed_rows(features.select(*ANCHOR_KEY), "as_of_ts"),
    )
    log_null_timestamp_rows(source_path, n_null_ts_rows, "as_of_ts")
    log_null_timestamp_rows(events_path, extract.n_untimed)
    if not feature_cols:
        raise TrainingError(f"{source_path} has no usable feature")

    labels = churn_labels(extract.purchases, anchors, horizon_days)
    labelled = valid_rows.select(*ANCHOR_KEY, *map(quoted, feature_cols)).join(
        labels, ANCHOR_KEY
    )
    dataset = write_table(
        dedupe_column_names(labelled), files.join(output_dir, TRAINING_SET)
    )
    if feature_table_name(PENULTIMATE) in source_path:
        write_table(dataset, files.join(output_dir, f"{TRAINING_SET}_penultimate"))
    report = summarize_training_set(dataset, feature_cols, horizon_days) | {
        "feature_source": source_path,
        "n_untimed_feature_rows": n_null_ts_rows,
        "n_events": extract.n_events,
        "n_untimed_events": extract.n_untimed,
        "n_purchases": extract.n_purchases,
    }
    files.write_json(spark, feature_cols, files.join(output_dir, TRAINING_FEATURES))
    files.write_json(spark, report, files.join(output_dir, f"{TRAINING_SET}.json"))
    return JobResult(dataset, report)


def select_usable_features(df: DataFrame) -> list[str]:
    """Return the sorted names of the informative numeric columns, excluding keys and outcomes."""
    candidates = sorted(get_candidate_features(df))
    if not candidates:
        return []
    return split_kept_and_dropped(select_informative(df, candidates), candidates)[0]


def summarize_training_set(
    labelled: DataFrame, features: Sequence[str], horizon_days: int = CHURN_HORIZON_DAYS
) -> dict[str, Any]:
    """Return a training set's row, class and feature counts. Warns if a class is missing."""
    counts = labelled.agg(
        count("*").alias("n_rows"),
        count_if(col("label") == 1).alias("n_positive"),
        count_if(col("label") == 0).alias("n_negative"),
        count_if(col("next_purchase_ts").isNull()).alias("n_no_next"),
    ).first()
    if not (counts.n_positive and counts.n_negative):
        logger.warning(
            "all labels are equal; do the anchors leave later events to label from?"
        )
    return {
        **counts.asDict(),
        "n_features": len(features),
        "churn_window_days": horizon_days,
    }


def build_purchase_level_training_set(
    spark: SparkSession, events_path: str, output_dir: str
) -> JobResult:
    """Write one training row per user and distinct purchase timestamp, instead of one per user."""
    orders = materialize_purchases(read_events(spark, events_path))
    anchors = orders.select("user_id", col("event_ts").alias("as_of_ts"))
    window_features, labels = run_in_parallel(
        spark,
        lambda: trailing_aggregates(orders, anchors),
        lambda: churn_labels(orders, anchors),
    )
    dataset = window_features.join(labels, ANCHOR_KEY).select(
        *ANCHOR_KEY,
        *window_columns("num_orders", "avg_amount"),
        active_day_share().alias("pct_active_60d"),
        "days_to_next",
        "label",
    )
    return JobResult(
        write_table(dataset, files.join(output_dir, "purchase_level_training_set"))
    )


def build_feature_view_training_set(
    spark: SparkSession,
    anchors_path: str,
    snapshots_path: str,
    events_path: str,
    output_dir: str,
) -> JobResult:
    """Write the point-in-time features, label and temporal split for each distinct anchor."""
    anchors = read_anchors(spark, anchors_path)
    orders = materialize_purchases(read_events(spark, events_path), with_amounts=False)
    features, labels = run_in_parallel(
        spark,
        lambda: snapshots_as_of(anchors, read_table(spark, snapshots_path)),
        lambda: materialize(churn_labels(orders, anchors)),
    )
    split = temporal_split(labels, "as_of_ts")
    dataset = features.join(labels, ANCHOR_KEY).select(
        *ANCHOR_KEY, *USER_STATS.fields.names, "label", split.name.alias("split")
    )
    path = files.join(output_dir, "feature_view_training_set")
    table = write_table(dataset, path)
    report = {"splits": collect_records(label_balance(table, split.subsets))}
    files.write_json(spark, report, f"{path}.json")
    return JobResult(table, report)
