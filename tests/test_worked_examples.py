"""Test the named queries on small tables with hand-computed expected values."""

from datetime import UTC, date, datetime
from statistics import correlation

import pytest

from lapsewise.queries import (
    audits,
    events,
    feature_store,
    features,
    labels,
    preparation,
)
from tests.tables import (
    ANCHORS_SCHEMA,
    EVENTS_SCHEMA,
    NAN,
    SNAPSHOTS_SCHEMA,
    collect_by_key,
    day,
    rows_of,
    write_rows,
)

MAY, JUNE, JULY = (datetime(2024, month, 1, tzinfo=UTC) for month in (5, 6, 7))

# At their penultimate events, user 1 returns after 10 days, user 2 after 45, and users 3 and 4
# never. The log ends on day 100, and user 5 has no valid timestamp.
EVENT_ROWS = [
    (1, day(0), 1, 10.0),
    (1, day(7), 1, 30.0),
    (1, day(17), 1, 50.0),
    (2, day(0), 1, 20.0),
    (2, day(40), 0, None),
    (2, day(85), 1, None),
    (3, day(80), 0, None),
    (3, day(100), 0, None),
    (3, None, 1, 99.0),
    (4, day(1), 0, None),
    (5, None, 0, None),
]
ANCHOR_ROWS = [
    *((1, day(n)) for n in (5, 5, 40, 95)),
    (2, day(62)),
    (9, day(6)),
    (9, None),
]
SNAPSHOT_ROWS = [
    (1, day(1), 1.0, 10.0, day(0)),
    (1, day(3), 4.0, NAN, day(4)),
    (2, day(61), 0.0, 20.0, None),
    (2, None, 7.0, 7.0, day(7)),
]
LABELS = [1, 0, 0, 1, 0, 0, 0, 1, 1, 0, 1]
NEAR_COPY_OF_LABELS = [1, 0, 0, 1, 0, 0, 0, 1, 1, 1, 1]
SPEND = [1, 2, 3, 4, 5, 6, 7, 8, None, 6.5, 9]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    write_rows(data_dir / "activity_log.parquet", EVENTS_SCHEMA, EVENT_ROWS)
    write_rows(data_dir / "entity_anchors.parquet", ANCHORS_SCHEMA, ANCHOR_ROWS)
    write_rows(data_dir / "stat_snapshots.parquet", SNAPSHOTS_SCHEMA, SNAPSHOT_ROWS)
    write_rows(
        data_dir / "churn_examples.parquet",
        "user_id long, event_timestamp timestamp, copy long, nearly long, spend double, label long",
        [
            (n, day(n), LABELS[n], NEAR_COPY_OF_LABELS[n], SPEND[n], LABELS[n])
            for n in range(11)
        ],
    )
    feature_rows = [("spend", 1), ("Nearly", 2), ("label", 3)]
    write_rows(
        data_dir / "feature_list.parquet",
        "feature_name string, list_order long",
        feature_rows,
    )
    return str(data_dir)


def test_invalid_time_report(spark, folder):
    assert rows_of(events.invalid_time_report(spark, folder)) == [
        ("activity_log", 11, 2, 5, 1),
        ("churn_examples", 11, 0, 11, 0),
        ("entity_anchors", 7, 1, 3, 0),
        ("stat_snapshots", 4, 1, 2, 0),
    ]


def test_label_censoring_report(spark, folder):
    assert rows_of(labels.label_censoring_report(spark, folder)) == [
        (7, 4, 4, 2, 0, 1.0),
        (14, 4, 3, 1, 0, 0.75),
        (30, 4, 3, 1, 1, 0.75),
        (60, 4, 2, 0, 1, 0.5),
        (90, 4, 2, 0, 1, 0.5),
    ]


def test_churn_rate_by_recency(spark, folder):
    assert rows_of(labels.churn_rate_by_recency(spark, folder)) == [
        ("0-7", 0, 1, 0, 0.0),
        ("31-60", 1, 1, 1, 1.0),
        (">180", 0, 2, 2, 1.0),
    ]


def test_outcome_leak_audit(spark, folder):
    audit = collect_by_key(labels.outcome_leak_audit(spark, folder), "column_name")
    assert audit["days_to_next"] == {
        "column_name": "days_to_next",
        "n_present": 2,
        "corr_zero_filled": pytest.approx(correlation([10, 45, 0, 0], [0, 1, 1, 1])),
        "corr_present": pytest.approx(1),
        "suspect": True,
    }
    assert audit["n_events_total"]["corr_present"] == pytest.approx(-(3**-0.5))
    assert not audit["n_events_total"]["suspect"]


def test_window_profile_comparison(spark, folder):
    assert rows_of(features.window_profile_comparison(spark, folder)) == [
        (7, 4, 2, 0, 2, 0, 50),
        (14, 4, 2, 1, 3, 30, 80),
        (30, 4, 2, 2, 4, 40, 90),
        (60, 4, 2, 2, 4, 40, 90),
        (90, 4, 2, 3, 5, 60, 110),
    ]


def test_purchase_level_training_set(spark, folder):
    columns = "user_id as_of_ts num_orders_7d avg_amount_90d pct_active_60d days_to_next label"
    assert rows_of(
        labels.purchase_level_training_set(spark, folder), *columns.split()
    ) == [
        (1, day(0), 0, None, 0, 7, 0),
        (1, day(7), 1, 10, 1 / 60, 10, 0),
        (1, day(17), 0, 20, 2 / 60, None, 1),
        (2, day(0), 0, None, 0, 85, 1),
        (2, day(85), 0, 20, 0, None, 1),
    ]


def test_feature_view_training_set(spark, folder):
    assert rows_of(labels.feature_view_training_set(spark, folder)) == [
        (1, day(5), 4, None, day(4), 0, "train"),
        (1, day(40), 4, None, day(4), 1, "train"),
        (1, day(95), None, None, None, 1, "valid"),
        (2, day(62), 0, 20, None, 0, "train"),
        (9, day(6), None, None, None, 1, "train"),
    ]


def test_feature_view_coverage(spark, folder):
    assert rows_of(feature_store.feature_view_coverage(spark, folder)) == [
        (date(2024, 4, 1), 2, 1, 0, 1, 2),
        (date(2024, 5, 1), 1, 1, 0, 0, 37),
        (date(2024, 6, 1), 1, 1, 0, 0, 1),
        (date(2024, 7, 1), 1, 0, 1, 0, None),
    ]


def test_future_leak_check_detects_leakage(spark, folder):
    assert rows_of(feature_store.future_leak_check(spark, folder)) == [(4, 2, 1, 1)]


def test_serve_features_from_log(spark, folder):
    # In June, user 2's only purchase is 60.5 days old, so the monthly median is imputed. User 1's
    # July snapshot is the only one that month, so there is no mean order value to impute from.
    assert rows_of(feature_store.serve_features_from_log(spark, folder)) == [
        (1, day(5), None, None, None, None),
        (1, day(5), None, None, None, None),
        (1, day(40), MAY, 3, 30, day(17)),
        (1, day(95), JULY, 0, None, day(17)),
        (2, day(62), JUNE, 0, 40, day(0)),
        (9, day(6), None, None, None, None),
        (9, None, None, None, None, None),
    ]


def test_training_serving_skew(spark, folder):
    april, june = date(2024, 4, 1), date(2024, 6, 1)
    assert rows_of(feature_store.training_serving_skew(spark, folder)) == [
        (april, "avg_order_value", 2, 0, 1, 1, 0, 0),
        (april, "last_order_ts", 2, 0, 0, 2, 1, 2),
        (april, "orders_30d", 2, 0, 0, 2, 1, 1.5),
        (june, "avg_order_value", 1, 1, 0, 0, 0, None),
        (june, "last_order_ts", 1, 0, 1, 0, 0, None),
        (june, "orders_30d", 1, 0, 0, 1, 0, 0),
    ]


def test_stratified_folds(spark, folder):
    # Of the nine training rows, class 1 gets row indices 0 to 3 and class 0 gets 4 to 8.
    folds = rows_of(preparation.stratified_folds(spark, folder), "user_id", "fold")
    assert folds == list(enumerate([0, 0, 1, 1, 2, 3, 4, 2, 3]))


def test_feature_drift_report(spark, folder):
    assert rows_of(audits.feature_drift_report(spark, folder)) == [
        ("spend", 1 / 9, 0, 4.5, 7.75, 0.75)
    ]


def test_audits_distinguish_exact_and_near_copies_of_label(spark, folder):
    label_copies_df = audits.audit_training_set(spark, folder).where("equals_label")
    assert rows_of(label_copies_df, "column_name") == [("copy",)]
    assert rows_of(audits.drop_leaky_features(spark, folder), "feature", "verdict") == [
        ("copy", "threshold"),
        ("nearly", "correlation"),
        ("spend", "keep"),
    ]
    assert rows_of(audits.label_correlations(spark, folder))[:2] == [
        (1, "copy", pytest.approx(1)),
        (2, "nearly", pytest.approx(5 / 6)),
    ]
