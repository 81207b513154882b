"""Queries for feature tables, trailing window aggregates and spend buckets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull

from lapsewise.functions.numbers import number
from lapsewise.functions.times import timestamp_literal
from lapsewise.operators import timeline
from lapsewise.operators.anchors import ANCHOR_KEY, LAST, PENULTIMATE, with_anchor
from lapsewise.operators.buckets import equal_width_bucket, quantile_bucket
from lapsewise.operators.events import (
    drop_invalid_timestamps,
    normalize_events,
    materialize_purchases,
)
from lapsewise.operators.windows import (
    compare_window_profiles,
    unpivot_windows,
    window_columns,
)
from lapsewise.plans import features as jobs
from lapsewise.plans.incremental import IncrementalFeatures
from lapsewise.queries import data_folder as data
from lapsewise.sources.reports import create_local_df
from lapsewise.sources.scratch import new_scratch_path
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import LoadId

_SUMMARY_SCHEMA = """
    n_rows long, n_users long, n_numeric long,
    high_zero array<string>, nan_heavy array<string>, low_unique array<string>,
    windows_days array<long>, drop_zero_frac double, drop_nan_frac double, nth_from_last long
"""


def user_features_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 39-column feature table as of each user's last event, for scoring."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "features")
    return jobs.build_feature_table(spark, log_path, output_dir, LAST).table


def user_features_penultimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 39-column feature table as of each user's penultimate event, for training."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "features")
    return jobs.build_feature_table(spark, log_path, output_dir, PENULTIMATE).table


def user_features_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 35-column feature table whose windows include each user's last event."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "features")
    return jobs.build_inclusive_feature_table(spark, log_path, output_dir).table


def user_features_at_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 39-column feature table as of each supplied anchor."""
    log_path = data.path(data_dir, "activity_log")
    anchors_path = data.path(data_dir, "entity_anchors")
    output_dir = new_scratch_path(spark, "features")
    return jobs.build_features_at_anchors(
        spark, log_path, anchors_path, output_dir
    ).table


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penultimate feature table's metadata: size, low-quality columns and settings."""
    log_path = data.path(data_dir, "activity_log")
    output_dir = new_scratch_path(spark, "features")
    report = jobs.build_feature_table(spark, log_path, output_dir, PENULTIMATE).report
    return create_local_df(spark, [report], _SUMMARY_SCHEMA)


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and the first and last order times as of each supplied anchor."""
    anchors = data.anchors(spark, data_dir)
    history = timeline.materialize_history(
        data.events(spark, data_dir), anchors, with_amounts=False
    )
    return timeline.history_summary(history, anchors)


def trailing_windows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases over the five trailing windows that exclude each supplied anchor."""
    orders = materialize_purchases(data.events(spark, data_dir))
    anchors = data.anchors(spark, data_dir)
    return unpivot_windows(timeline.trailing_aggregates(orders, anchors))


def trailing_windows_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases over the five windows that include each supplied anchor; never null."""
    orders = materialize_purchases(data.events(spark, data_dir))
    anchors = data.anchors(spark, data_dir)
    aggregates = unpivot_windows(
        timeline.trailing_aggregates(orders, anchors, inclusive=True)
    )
    return aggregates.drop("active_days", "last_order_ts").fillna(0.0, ["avg_amount"])


def window_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and inclusive window aggregates as of each user's last event."""
    events = drop_invalid_timestamps(data.events(spark, data_dir))
    return compare_window_profiles(with_anchor(events, LAST))


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = data.PREVIOUS_RUN_TS,
) -> DataFrame:
    """Build features from events received before a cutoff, then incrementally load the rest."""
    raw_events = read_table(spark, data.path(data_dir, "activity_log"), ["received_ts"])
    is_recent = col("received_ts") >= timestamp_literal(second_load_from)
    features = IncrementalFeatures(spark, new_scratch_path(spark, "features"))
    features.load(
        normalize_events(raw_events.where(~is_recent | isnull("received_ts"))),
        LoadId("first"),
    )
    features.load(normalize_events(raw_events.where(is_recent)), LoadId("second"))
    return features.read().select(
        *ANCHOR_KEY,
        "last_order_ts",
        "n_events_total",
        *window_columns("num_orders", "sum_amount"),
        "action",
    )


def spend_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each example's imputed 30-day mean spend into quintiles."""
    return quantile_bucket(_get_imputed_spend(spark, data_dir), "filled_value")


def spend_equal_width_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each example's imputed 30-day mean spend into five equal-width bins."""
    return equal_width_bucket(_get_imputed_spend(spark, data_dir), "filled_value")


def _get_imputed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = coalesce(number("avg_order_value_30d"), number("avg_order_value_60d"))
    return data.examples(spark, data_dir).select("user_id", spend.alias("filled_value"))
