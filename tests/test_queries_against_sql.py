"""Every query expressible in SQL must match DuckDB on both the shop and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewise.queries import (
    audits,
    audits_sql,
    events,
    events_sql,
    feature_store,
    feature_store_sql,
    features,
    features_sql,
    labels,
    labels_sql,
    preparation,
    preparation_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_tables_equal, run_sql

REFERENCE_SQL_BY_QUERY = {
    events.normalize_event_feed: events_sql.NORMALIZE_EVENT_FEED,
    events.normalize_typed_events: events_sql.NORMALIZE_TYPED_EVENTS,
    events.invalid_time_report: events_sql.INVALID_TIME_REPORT,
    events.lifetime_rollup: events_sql.LIFETIME_ROLLUP,
    events.nth_from_last_anchors: events_sql.NTH_FROM_LAST_ANCHORS,
    events.history_as_of: events_sql.HISTORY_AS_OF,
    features.user_features_last_event: features_sql.USER_FEATURES_LAST_EVENT,
    features.user_features_penultimate: features_sql.USER_FEATURES_PENULTIMATE,
    features.user_features_inclusive: features_sql.USER_FEATURES_INCLUSIVE,
    features.user_features_at_anchors: features_sql.USER_FEATURES_AT_ANCHORS,
    features.feature_table_summary: features_sql.FEATURE_TABLE_SUMMARY,
    features.history_summary: features_sql.HISTORY_SUMMARY,
    features.trailing_windows_strict: features_sql.TRAILING_WINDOWS_STRICT,
    features.trailing_windows_inclusive: features_sql.TRAILING_WINDOWS_INCLUSIVE,
    features.window_profile_comparison: features_sql.WINDOW_PROFILE_COMPARISON,
    features.incremental_feature_refresh: features_sql.INCREMENTAL_FEATURE_REFRESH,
    features.spend_quantile_buckets: features_sql.SPEND_QUANTILE_BUCKETS,
    features.spend_equal_width_buckets: features_sql.SPEND_EQUAL_WIDTH_BUCKETS,
    labels.orders_churn_entry: labels_sql.ORDERS_CHURN_ENTRY,
    labels.combined_log_churn_labels: labels_sql.COMBINED_LOG_CHURN_LABELS,
    labels.churn_labels_at_anchors: labels_sql.CHURN_LABELS_AT_ANCHORS,
    labels.build_training_dataset: labels_sql.BUILD_TRAINING_DATASET,
    labels.training_set_summary: labels_sql.TRAINING_SET_SUMMARY,
    labels.label_input_report: labels_sql.LABEL_INPUT_REPORT,
    labels.purchase_level_training_set: labels_sql.PURCHASE_LEVEL_TRAINING_SET,
    labels.feature_view_training_set: labels_sql.FEATURE_VIEW_TRAINING_SET,
    labels.label_censoring_report: labels_sql.LABEL_CENSORING_REPORT,
    labels.churn_rate_by_recency: labels_sql.CHURN_RATE_BY_RECENCY,
    labels.outcome_leak_audit: labels_sql.OUTCOME_LEAK_AUDIT,
    feature_store.repair_feature_export: feature_store_sql.REPAIR_FEATURE_EXPORT,
    feature_store.merge_export_into_snapshots: feature_store_sql.MERGE_EXPORT_INTO_SNAPSHOTS,
    feature_store.materialize_feature_view: feature_store_sql.MATERIALIZE_FEATURE_VIEW,
    feature_store.serving_table_changes: feature_store_sql.SERVING_TABLE_CHANGES,
    feature_store.sync_serving_table: feature_store_sql.SYNC_SERVING_TABLE,
    feature_store.online_feature_lookup: feature_store_sql.ONLINE_FEATURE_LOOKUP,
    feature_store.point_in_time_features: feature_store_sql.POINT_IN_TIME_FEATURES,
    feature_store.feature_view_coverage: feature_store_sql.FEATURE_VIEW_COVERAGE,
    feature_store.feature_view_miss_causes: feature_store_sql.FEATURE_VIEW_MISS_CAUSES,
    feature_store.monthly_feature_backfill: feature_store_sql.MONTHLY_FEATURE_BACKFILL,
    feature_store.monthly_snapshot_refresh: feature_store_sql.MONTHLY_SNAPSHOT_REFRESH,
    feature_store.serve_features_from_log: feature_store_sql.SERVE_FEATURES_FROM_LOG,
    feature_store.training_serving_skew: feature_store_sql.TRAINING_SERVING_SKEW,
    feature_store.rollup_beside_snapshot: feature_store_sql.ROLLUP_BESIDE_SNAPSHOT,
    feature_store.future_leak_check: feature_store_sql.FUTURE_LEAK_CHECK,
    audits.audit_training_set: audits_sql.AUDIT_TRAINING_SET,
    audits.feature_drift_report: audits_sql.FEATURE_DRIFT_REPORT,
    audits.feature_diagnostics: audits_sql.FEATURE_DIAGNOSTICS,
    audits.label_correlations: audits_sql.LABEL_CORRELATIONS,
    audits.threshold_leak_scan: audits_sql.THRESHOLD_LEAK_SCAN,
    audits.select_informative_features: audits_sql.SELECT_INFORMATIVE_FEATURES,
    audits.drop_near_constant_features: audits_sql.DROP_NEAR_CONSTANT_FEATURES,
    audits.drop_leaky_features: audits_sql.DROP_LEAKY_FEATURES,
    audits.drop_low_variance_features: audits_sql.DROP_LOW_VARIANCE_FEATURES,
    audits.late_arrival_leak_audit: audits_sql.LATE_ARRIVAL_LEAK_AUDIT,
    preparation.temporal_split: preparation_sql.TEMPORAL_SPLIT,
    preparation.label_balance: preparation_sql.LABEL_BALANCE,
    preparation.stratified_folds: preparation_sql.STRATIFIED_FOLDS,
    preparation.time_series_folds: preparation_sql.TIME_SERIES_FOLDS,
    preparation.model_frame: preparation_sql.MODEL_FRAME,
    preparation.impute_features: preparation_sql.IMPUTE_FEATURES,
    preparation.robust_scale_features: preparation_sql.ROBUST_SCALE_FEATURES,
    scores.roc_auc: scores_sql.ROC_AUC,
    scores.confusion_matrix: scores_sql.CONFUSION_MATRIX,
    scores.classification_report: scores_sql.CLASSIFICATION_REPORT,
    scores.decision_threshold_sweep: scores_sql.DECISION_THRESHOLD_SWEEP,
    scores.brier_score: scores_sql.BRIER_SCORE,
    scores.calibration_curve: scores_sql.CALIBRATION_CURVE,
    scores.score_distribution: scores_sql.SCORE_DISTRIBUTION,
    scores.monthly_model_quality: scores_sql.MONTHLY_MODEL_QUALITY,
    scores.calibrate_sigmoid: scores_sql.CALIBRATE_SIGMOID,
    scores.settle_score_outcomes: scores_sql.SETTLE_SCORE_OUTCOMES,
    scores.score_outcome_changes: scores_sql.SCORE_OUTCOME_CHANGES,
    streams.stream_ingest_event_feed: streams_sql.INGESTED_EVENTS,
    streams.stream_lifetime_rollup: events_sql.LIFETIME_ROLLUP,
    streams.stream_user_features: streams_sql.CURRENT_USER_FEATURES,
    streams.stream_churn_labels: streams_sql.DECIDED_CHURN_LABELS,
    streams.stream_lapse_alerts: streams_sql.LAPSE_ALERTS,
    streams.stream_online_features: streams_sql.ONLINE_FEATURES,
    streams.stream_feature_lookup: streams_sql.LOOKED_UP_FEATURES,
    streams.stream_model_quality: streams_sql.DAILY_MODEL_QUALITY,
}


@pytest.fixture(scope="module")
def comparisons(spark, request, shop_dir, odd_dir):
    """Run the selected comparisons concurrently, since Spark is mostly idle on small tables."""
    data_dirs = {"shop": shop_dir, "odd": odd_dir}

    def assert_matches_sql(query, folder):
        assert_tables_equal(
            query(spark, data_dirs[folder]),
            run_sql(REFERENCE_SQL_BY_QUERY[query], data_dirs[folder]),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["folder"]): pool.submit(assert_matches_sql, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["shop", "odd"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query, folder):
    comparisons[query, folder].result()
