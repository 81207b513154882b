"""Test correctness and plan scalability under skew, with one user owning a third of the events."""

import numpy as np
import pytest
from pyspark.sql.functions import count, lit

from lapsewise.operators.anchors import last_event_anchor, with_anchor
from lapsewise.operators.feature_view import point_in_time_lookup
from lapsewise.operators.joins import join_group_stats, detect_hot_keys, skew_join
from lapsewise.operators.timeline import trailing_aggregates
from lapsewise.plans.events import read_events
from lapsewise.queries import (
    feature_store,
    features,
    features_sql,
    labels,
    labels_sql,
    preparation,
    scores,
)
from tests.comparison import assert_tables_equal, run_sql
from tests.skewed_tables import (
    CLOCKLESS,
    GUEST,
    N_EVENTS,
    max_partition_rows,
    get_query_plan,
)
from tests.tables import BASE_TIME, SNAPSHOTS_SCHEMA, day, rows_of, table


@pytest.fixture
def events(spark, skewed_dir):
    return read_events(spark, f"{skewed_dir}/activity_log.parquet")


def test_detects_hot_keys(events):
    hot_keys_df = (
        events.where(detect_hot_keys(events, ["user_id"])).select("user_id").distinct()
    )
    assert rows_of(hot_keys_df) == [(CLOCKLESS,), (GUEST,)]
    assert detect_hot_keys(events.where("user_id > 0"), ["user_id"]) is None


@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_preserves_duplicate_entity_rows_without_partition_skew(spark):
    users = spark.range(N_EVENTS, numPartitions=8).selectExpr(
        "int(IF(id % 3 = 0, 0, id)) AS user_id"
    )
    snapshots = table(
        spark,
        SNAPSHOTS_SCHEMA,
        [(user, day(-1), 2.0, None, None) for user in (GUEST, 1)],
    )
    result_df = point_in_time_lookup(
        users.withColumn("as_of_ts", lit(BASE_TIME)), snapshots
    )
    assert rows_of(result_df.agg(count("*"), count("orders_30d"))) == [
        (N_EVENTS, N_EVENTS / 3 + 1)
    ]
    assert max_partition_rows(result_df) < N_EVENTS / 8


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_events_are_spread_across_partitions(events):
    assert max_partition_rows(with_anchor(events, 2)) < N_EVENTS / 8
    assert (
        max_partition_rows(skew_join(events, last_event_anchor(events), ["user_id"]))
        < N_EVENTS / 8
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_with_key_counts_spreads_hot_keys_and_keeps_nulls_and_duplicates(
    spark,
):
    df = spark.range(N_EVENTS, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key",
        "id DIV 6 AS value",
    )
    key_counts = df.groupBy("key").count().where("key IS NULL OR key <> 7")
    joined = skew_join(df, key_counts, ["key"], "left", size="count")
    assert rows_of(joined) == rows_of(df.join(key_counts, "key", "left"))
    assert max_partition_rows(joined) < N_EVENTS / 3
    assert detect_hot_keys(key_counts.where("key > 0"), ["key"], size="count") is None


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            features.user_features_penultimate,
            features_sql.USER_FEATURES_PENULTIMATE,
            id="strict",
        ),
        pytest.param(
            features.user_features_inclusive,
            features_sql.USER_FEATURES_INCLUSIVE,
            id="inclusive",
        ),
        pytest.param(
            features.trailing_windows_strict,
            features_sql.TRAILING_WINDOWS_STRICT,
            id="windows",
        ),
        pytest.param(
            features.user_features_at_anchors,
            features_sql.USER_FEATURES_AT_ANCHORS,
            id="anchors",
        ),
        pytest.param(
            labels.churn_labels_at_anchors,
            labels_sql.CHURN_LABELS_AT_ANCHORS,
            id="labels",
        ),
    ],
)
def test_results_match_reference_sql_on_skewed_data(spark, skewed_dir, query, sql):
    assert_tables_equal(query(spark, skewed_dir), run_sql(sql, skewed_dir))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_group_stats_are_broadcast_only_within_limit(
    spark, capsys, limit, is_broadcast
):
    df = table(spark, "name string", [["a"], ["b"], [None]])
    stats_df = table(spark, "name string, figure long", [("a", 1), (None, 2)])
    joined = join_group_stats(df, stats_df, ["name"], max_broadcast=limit)
    assert ("BroadcastHashJoin" in get_query_plan(joined, capsys)) == is_broadcast
    assert rows_of(joined) == [("a", 1), ("b", None), (None, 2)]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [
        features.trailing_windows_strict,
        labels.churn_labels_at_anchors,
        labels.orders_churn_entry,
        feature_store.point_in_time_features,
        preparation.time_series_folds,
        scores.monthly_model_quality,
        scores.score_distribution,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_dir, capsys, query
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    for forbidden_node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert forbidden_node not in plan


def test_label_query_pushes_down_purchase_filter_and_prunes_columns(
    spark, odd_dir, capsys
):
    plan = get_query_plan(labels.churn_labels_at_anchors(spark, odd_dir), capsys)
    assert "EqualTo(is_purchase,1)" in plan
    assert "order_value" not in plan and "received_ts" not in plan


@pytest.mark.usefixtures("nothing_is_small")
def test_single_user_burst_is_split_across_partitions_with_correct_aggregates(spark):
    n_burst = N_EVENTS // 3
    events = spark.range(N_EVENTS, numPartitions=8).selectExpr(
        f"IF(id < {n_burst}, {GUEST}, id) AS user_id",
        "timestamp_millis(IF(id = 0, -3 * 86400000, id)) AS event_ts",
        "1L AS is_purchase",
        "double(id) AS order_value",
    )
    windows = trailing_aggregates(
        events, events.withColumnRenamed("event_ts", "as_of_ts"), [7]
    )
    assert max_partition_rows(windows) < N_EVENTS / 5

    result_pdf = windows.toArrow().to_pandas()
    burst_pdf = result_pdf[result_pdf.user_id == GUEST].sort_values("as_of_ts")[2:]
    n_prior = np.arange(2, n_burst)
    assert len(result_pdf) == N_EVENTS and np.array_equal(
        burst_pdf.num_orders_7d, n_prior
    )
    assert np.allclose(
        burst_pdf.std_amount_7d, np.sqrt(n_prior * (n_prior + 1) / 12), rtol=1e-10
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_group_stats_join_avoids_skew_above_broadcast_limit(events):
    anchored = join_group_stats(
        events, last_event_anchor(events), ["user_id"], max_broadcast=10
    )
    assert max_partition_rows(anchored) < N_EVENTS / 8
    assert anchored.where("event_ts <= as_of_ts").count() == events.dropna().count()
