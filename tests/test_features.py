import json
import statistics

import pytest
from pyspark.sql.functions import col, lit

from lapsewise.errors import InputError, TrainingError
from lapsewise.operators.features import (
    user_features,
    user_features_at,
    user_features_inclusive,
)
from lapsewise.operators.labels import churn_labels, labelled_users
from lapsewise.operators.profiling import SparsityThresholds
from lapsewise.operators.timeline import trailing_aggregates
from lapsewise.operators.windows import WINDOW_DAYS, summarize_users
from lapsewise.plans.events import read_events
from lapsewise.plans.features import build_feature_table, build_inclusive_feature_table
from lapsewise.plans.training_sets import build_training_dataset
from lapsewise.queries.events_sql import nth_anchor_sql
from lapsewise.queries.features_sql import strict_features_sql
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import (
    ANCHORS_SCHEMA,
    EVENTS_SCHEMA,
    MICROSECOND,
    BASE_TIME,
    collect_by_key,
    day,
    rows_of,
    table,
    write_rows,
)

# Users 1-5 are anchored at BASE_TIME: their penultimate event, or their only event for user 3.
EXAMPLE_EVENTS = [
    *(
        (1, day(d), 1, v)
        for d, v in {-90: 10, -60: 20, -30: 30, -7: 40, -1: 60, 0: 100, 30: 500}.items()
    ),
    *[(2, day(-45), 1, 80), (2, BASE_TIME, 0, None), (2, day(31), 1, 5)],
    (3, BASE_TIME, 0, None),
    *[(4, day(-7.5), 1, None), (4, BASE_TIME, 0, None), (4, BASE_TIME, 0, None)],
    *[
        (5, day(-2), 1, 300),
        (5, day(-47 / 24), 1, 300),
        (5, BASE_TIME, 0, None),
        (5, day(1), 1, 1),
    ],
    (6, None, 1, 7),
]


@pytest.fixture
def log_path(tmp_path):
    return write_rows(tmp_path / "log.parquet", EVENTS_SCHEMA, EXAMPLE_EVENTS)


def column(rows_by_user, column_name):
    return [rows_by_user[user_id][column_name] for user_id in sorted(rows_by_user)]


def test_strict_features_match_expected_values(spark):
    users = collect_by_key(
        user_features(table(spark, EVENTS_SCHEMA, EXAMPLE_EVENTS), n=2), "user_id"
    )
    assert [users[1][f"num_orders_{days}d"] for days in WINDOW_DAYS] == [2, 2, 3, 4, 5]
    assert [users[1][f"sum_amount_{days}d"] for days in WINDOW_DAYS] == [
        100,
        100,
        130,
        150,
        160,
    ]
    expected = {
        "n_events_total": [6, 2, 1, 3, 3],
        "avg_amount_30d": [130 / 3, None, None, None, 300],
        "std_amount_60d": [17.078251, 0, 0, 0, 0],
        "pct_active_60d": [4 / 60, 1 / 60, 0, 1 / 60, 1 / 60],
        "recency_days": [0, 45, None, 7.5, 47 / 24],
        "recency_bucket": ["0-7", "31-60", ">180", "8-30", "0-7"],
        "sudden_drop_flag": [0, 1, 0, 0, 0],
        "recent_big_spender": [0, 0, 0, 0, 1],
        "freq_ratio_30_60": [0.75, 0, None, 1, 1],
        "avg_order_value": [37.5, 80, 80, 80, 300],
        "avg_amount_30d_filled": [130 / 3, 80, 80, 80, 300],
        "avg_amount_30d_q": [
            "(43.332, 72.667]",
            *["(72.667, 80.0]"] * 3,
            "(124.0, 300.0]",
        ],
    }
    for name, values in expected.items():
        assert column(users, name) == pytest.approx(values), name


def test_inclusive_features_match_expected_values(spark):
    events_to_base_time = [
        row for row in EXAMPLE_EVENTS if row[1] is None or row[1] <= BASE_TIME
    ]
    users = collect_by_key(
        user_features_inclusive(table(spark, EVENTS_SCHEMA, events_to_base_time)),
        "user_id",
    )
    assert [users[1][f"num_orders_{days}d"] for days in WINDOW_DAYS] == [2, 3, 3, 4, 5]
    assert [users[1][f"sum_amount_{days}d"] for days in WINDOW_DAYS] == [
        160,
        200,
        200,
        230,
        250,
    ]
    assert column(users, "recency_days") == [0, 45, 999, 7, 1, 999]
    assert column(users, "value_ratio_7_60")[1:4] == [0, None, None]
    assert (users[6]["as_of_ts"], users[6]["n_events_total"]) == (None, 0)


def test_churn_label_requires_gap_strictly_over_30_days(spark):
    events = table(spark, EVENTS_SCHEMA, EXAMPLE_EVENTS)
    users = collect_by_key(labelled_users(events), "user_id")
    assert column(users, "days_to_next") == [30, 31, None, None, 1]
    assert column(users, "label") == [0, 1, 1, 1, 0]

    anchors = table(
        spark,
        ANCHORS_SCHEMA,
        [(2, day(1) - MICROSECOND), (2, day(1)), (2, day(31)), (2, None)],
    )
    assert [row[-1] for row in rows_of(churn_labels(events, anchors))] == [1, 0, 1]


def test_user_features_at_handles_duplicates_nulls_invalid_flags_and_empty_inputs(
    spark,
):
    duplicates = [(1, day(-2), 1, 5.0)] * 2
    non_purchases = [(1, day(-3), flag, 9.0) for flag in (None, -1, 0, 2)]
    events = table(
        spark,
        EVENTS_SCHEMA,
        [*duplicates, *non_purchases, (1, day(-1), 1, None), (1, None, 1, 9.0)],
    )
    anchors = table(
        spark,
        ANCHORS_SCHEMA,
        [(1, BASE_TIME), (1, BASE_TIME), (1, None), (2, BASE_TIME)],
    )
    columns = (
        "user_id",
        "n_events_total",
        "first_order_ts",
        "num_orders_7d",
        "sum_amount_7d",
    )
    defaults = (0, None, 0, 0)
    features = user_features_at(events, anchors)
    assert rows_of(features, *columns) == [(1, 7, day(-2), 3, 10), (2, *defaults)]
    without_events = user_features_at(events.limit(0), anchors)
    assert rows_of(without_events, *columns) == [(1, *defaults), (2, *defaults)]
    assert user_features_at(events, anchors.limit(0)).isEmpty()


def test_future_events_do_not_leak_into_features(spark):
    events = table(spark, EVENTS_SCHEMA, EXAMPLE_EVENTS)
    anchors = table(
        spark, ANCHORS_SCHEMA, [(user_id, BASE_TIME) for user_id in range(1, 6)]
    )
    past_events = events.where(col("event_ts") <= BASE_TIME)
    assert_tables_equal(
        user_features_at(past_events, anchors), user_features(events, n=2)
    )


def test_empty_log_returns_empty_tables_with_all_columns(spark):
    empty_df = table(spark, EVENTS_SCHEMA, [])
    assert user_features(empty_df, n=2).toArrow().shape == (0, 39)
    assert user_features_inclusive(empty_df).toArrow().shape == (0, 35)


@pytest.mark.parametrize("inclusive", [False, True])
def test_trailing_aggregates_match_summarize_users_across_window_lengths(
    spark, inclusive
):
    events = table(
        spark, EVENTS_SCHEMA, [(1, day(-i / 3), 1, i % 11) for i in range(-3, 700)]
    )
    windows = (1, 60, 63, 64, 200)
    trailing_df = trailing_aggregates(
        events, table(spark, ANCHORS_SCHEMA, [(1, BASE_TIME)]), windows, inclusive
    )
    summary_df = summarize_users(
        events.withColumn("as_of_ts", lit(BASE_TIME)), windows, inclusive
    )
    assert_tables_equal(trailing_df, summary_df.select(*trailing_df.columns))
    assert rows_of(summary_df, "active_days_60d", "active_days_200d") == [(61, 201)]


def test_stddev_and_sum_are_numerically_stable_with_large_amounts(spark):
    in_window = {
        offset: 1e9 + offset / 64 for offset in (-6.9, -6.8, -5, -3.2, -3.1, -0.2, -0.1)
    }
    out_of_window = {-7.1: 1e150, 0.1: -1e150}
    events = table(
        spark,
        EVENTS_SCHEMA,
        [(1, day(d), 1, value) for d, value in (in_window | out_of_window).items()],
    )
    result = trailing_aggregates(
        events, table(spark, ANCHORS_SCHEMA, [(1, BASE_TIME)]), [7]
    ).first()
    assert result.std_amount_7d == pytest.approx(
        statistics.stdev(in_window.values()), rel=1e-5
    )
    assert result.sum_amount_7d == pytest.approx(sum(in_window.values()), rel=1e-15)


def test_feature_job_writes_table_metadata_and_sample(spark, log_path, tmp_path):
    thresholds = SparsityThresholds(zero_frac=0.7, null_frac=0.5, min_unique=3)
    result = build_feature_table(
        spark, log_path, tmp_path, n=2, limits=thresholds, with_sample=True
    )
    report = json.loads((tmp_path / "user_features_penultimate.json").read_text())
    assert report == result.report
    assert (report["n_rows"], report["n_users"], report["n_numeric"]) == (5, 5, 34)
    assert (report["n_untimed_events"], report["n_users_fell_back"]) == (1, 1)
    assert (
        "sudden_drop_flag" in report["high_zero"]
        and "num_orders_60d" not in report["high_zero"]
    )
    assert report["nan_heavy"][:3] == [
        "avg_amount_7d",
        "avg_amount_14d",
        "avg_amount_30d",
    ]
    assert (
        "recent_big_spender" in report["low_unique"]
        and "user_id" not in report["low_unique"]
    )
    assert len(result.table.columns) == 39
    assert rows_of(spark.read.parquet(str(tmp_path / "entity_sample"))) == [
        (u, BASE_TIME) for u in range(1, 6)
    ]


def test_inclusive_job_reports_data_quality_checks(spark, log_path, tmp_path):
    report = build_inclusive_feature_table(spark, log_path, tmp_path).report
    assert (report["n_users"], report["n_future_orders"], report["drop_zero_frac"]) == (
        6,
        0,
        0.9,
    )


def test_training_set_prefers_penultimate_features(spark, log_path, tmp_path, caplog):
    def write_features(table_name, anchors):
        rows = [
            (user_id, anchor, user_id * 2.0, 7, user_id)
            for user_id, anchor in anchors.items()
        ]
        write_rows(
            tmp_path / table_name / "part.parquet",
            f"{ANCHORS_SCHEMA}, z double, flat long, a long",
            rows,
        )

    with pytest.raises(InputError, match="no table"):
        build_training_dataset(spark, log_path, tmp_path)

    write_features("user_features_last_event", {1: day(30), 5: day(1)})
    assert build_training_dataset(spark, log_path, tmp_path).report["n_negative"] == 0
    assert "all labels are equal" in caplog.text
    assert not (tmp_path / "training_dataset_penultimate").exists()

    write_features(
        "user_features_penultimate", {1: BASE_TIME, 2: BASE_TIME, 3: BASE_TIME, 6: None}
    )
    build_training_dataset(spark, log_path, tmp_path)
    report = json.loads((tmp_path / "training_dataset.json").read_text())
    counts = [
        report[name]
        for name in ("n_rows", "n_positive", "n_no_next", "n_untimed_feature_rows")
    ]
    assert counts == [3, 2, 1, 1]
    assert json.loads((tmp_path / "training_features.json").read_text()) == ["a", "z"]
    training_df, penultimate_df = (
        spark.read.parquet(str(tmp_path / f"training_dataset{suffix}"))
        for suffix in ("", "_penultimate")
    )
    assert (
        training_df.columns
        == "user_id as_of_ts a z next_purchase_ts days_to_next label".split()
    )
    assert_tables_equal(training_df, penultimate_df)


def test_training_set_raises_without_usable_features(spark, log_path, tmp_path):
    schema = f"{ANCHORS_SCHEMA}, empty double, days_to_next double"
    features_path = write_rows(
        tmp_path / "given.parquet",
        schema,
        [(1, BASE_TIME, None, 1.0), (2, BASE_TIME, None, 2.0)],
    )
    with pytest.raises(TrainingError, match="no usable feature"):
        build_training_dataset(spark, log_path, tmp_path, features_path)


def test_features_at_third_to_last_event_match_reference_sql(spark, odd_dir):
    features = user_features(read_events(spark, f"{odd_dir}/activity_log.parquet"), n=3)
    assert_tables_equal(
        features, run_sql(strict_features_sql(nth_anchor_sql(3)), odd_dir)
    )


def test_window_aggregates_use_filter_clauses_to_skip_out_of_window_events(spark):
    events = table(
        spark,
        EVENTS_SCHEMA,
        [(1, day(-1), 0, 5.0), (1, day(-9), 1, 7.0), (1, None, 1, 3.0)],
    )
    summary = summarize_users(events.withColumn("as_of_ts", lit(BASE_TIME)), [7])
    window_df = summary.select(summary.colRegex("`.*_7d`"))
    assert tuple(window_df.first()) == (0, 0.0, None, 0.0, 0, None)
    assert (
        window_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FILTER (WHERE")
        == 6
    )
