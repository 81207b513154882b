"""Test that jobs stay within their scan limits and small loads do not shuffle large tables."""

import pytest
from pyspark.sql.functions import col, lit, when

from lapsewise.operators.joins import join_group_stats, detect_hot_keys
from lapsewise.operators.labels import labelled_users
from lapsewise.operators.timeline import history_summary, materialize_history
from lapsewise.plans.events import read_events
from lapsewise.plans.feature_store import merge_export_into_snapshots
from lapsewise.plans.incremental import IncrementalFeatures
from lapsewise.plans.serving import ServingTable
from lapsewise.queries import events, feature_store, features, labels, scores
from lapsewise.sources.parquet import write_table
from lapsewise.sources.versioned import LoadId
from lapsewise.streaming.labels import ChurnLabels
from tests.comparison import assert_tables_equal
from tests.metering import metered
from tests.skewed_tables import (
    CLOCKLESS,
    GUEST,
    N_EVENTS,
    max_partition_rows,
    get_query_plan,
)
from tests.tables import (
    ANCHORS_SCHEMA,
    EVENTS_SCHEMA,
    BASE_TIME,
    SNAPSHOTS_SCHEMA,
    day,
    rows_of,
    table,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("nothing_is_small")

N_STORED_ROWS = 20_000
SMALL_SNAPSHOT_BATCH = [(user, day(2), 1.0, 1.0, BASE_TIME) for user in (-5, 5, 15_000)]


def make_snapshots_df(spark, n_users: int, event_ts):
    users = spark.range(n_users).withColumnRenamed("id", "user_id")
    values = {
        "event_ts": event_ts,
        "orders_30d": 0.0,
        "avg_order_value": 0.0,
        "last_order_ts": BASE_TIME,
    }
    return users.withColumns({name: lit(value) for name, value in values.items()})


@pytest.mark.parametrize(
    ("query", "most_scans"),
    [
        (features.user_features_penultimate, 4),
        (features.user_features_inclusive, 4),
        (features.user_features_at_anchors, 1),
        (features.history_summary, 1),
        (features.trailing_windows_strict, 1),
        (labels.churn_labels_at_anchors, 1),
        (labels.build_training_dataset, 5),
        (labels.purchase_level_training_set, 1),
        (feature_store.monthly_feature_backfill, 1),
        (feature_store.serve_features_from_log, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_activity_log_scan_count_is_within_limit(
    spark, skewed_dir, tmp_path, query, most_scans
):
    with metered(spark, tmp_path / "log") as metrics:
        query(spark, skewed_dir).toArrow()
    assert 0 < metrics.scans_of("activity_log.parquet") <= most_scans


def test_materialized_history_is_partitioned_evenly_without_extra_scan(spark, tmp_path):
    n_events = 200_000
    spark.range(n_events, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {GUEST}, id % 1999) AS user_id",
        "timestamp_seconds(id) AS event_ts",
        "bigint(id % 7 = 0) AS is_purchase",
        "1D AS order_value",
    ).write.parquet(str(tmp_path / "events"))
    anchors = table(spark, ANCHORS_SCHEMA, [(user, BASE_TIME) for user in range(1999)])
    history = materialize_history(read_events(spark, str(tmp_path / "events")), anchors)
    with metered(spark, tmp_path / "log") as metrics:
        counts = history_summary(history, anchors).toArrow()["n_events_total"]
    assert sum(counts.to_pylist()) == n_events
    assert 0 < metrics.rows_read_from("/table-") < 2.1 * n_events
    assert metrics.most_rows_shuffled_to_a_task < n_events / 3


def test_newton_iterations_do_not_rescan_score_log(spark, odd_dir, tmp_path):
    with metered(spark, tmp_path / "log") as metrics:
        scores.recalibration_report(spark, odd_dir).toArrow()
    assert metrics.scans_of("score_log.parquet") == 1


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir"])
def test_sigmoid_calibration_fits_in_two_scans_and_applies_in_one(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    with metered(spark, tmp_path / "log") as metrics:
        scores.calibrate_sigmoid(spark, data_dir).toArrow()
    assert metrics.scans_of("score_log.parquet") == 3


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (labels.combined_log_churn_labels, "event_feed"),
        (labels.label_input_report, "activity_log"),
        (events.normalize_typed_events, "events"),
        (feature_store.merge_export_into_snapshots, "stat_exports"),
        (scores.settle_score_outcomes, "activity_log"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_counting_dropped_rows_needs_no_extra_scan(
    spark, odd_dir, tmp_path, query, source
):
    with metered(spark, tmp_path / "log") as metrics:
        query(spark, odd_dir).toArrow()
    assert metrics.scans_of(f"/{source}.parquet") == 1


def test_hot_key_filter_is_pushed_down(spark, skewed_dir, capsys):
    events_df = read_events(spark, f"{skewed_dir}/activity_log.parquet")
    plan = get_query_plan(
        events_df.where(detect_hot_keys(events_df, ["user_id"])), capsys
    )
    assert f"In(user_id, [{CLOCKLESS},{GUEST}])" in plan


def test_hot_keys_above_broadcast_limit_are_salted(spark, capsys):
    df = spark.range(N_EVENTS, numPartitions=16).selectExpr(
        "greatest(id % 10, 5) AS name"
    )
    stats_df = table(
        spark, "name long, figure long", [(key, -key) for key in range(5, 10)]
    )
    joined = join_group_stats(df, stats_df, ["name"], max_broadcast=1)
    assert "Broadcast" not in get_query_plan(joined, capsys)
    assert joined.where("figure = -name").count() == N_EVENTS
    assert max_partition_rows(joined) < N_EVENTS / 3


def test_small_load_does_not_shuffle_serving_table(spark, tmp_path):
    serving_table = ServingTable(spark, tmp_path / "serving")
    serving_table.materialize(make_snapshots_df(spark, N_STORED_ROWS, BASE_TIME))
    serving_table.materialize(make_snapshots_df(spark, N_STORED_ROWS // 2, day(3)))
    with metered(spark, tmp_path / "log") as metrics:
        serving_table.materialize(table(spark, SNAPSHOTS_SCHEMA, SMALL_SNAPSHOT_BATCH))
    assert 0 < metrics.shuffled_rows < 100
    assert rows_of(serving_table.read().where("orders_30d = 1"), "user_id") == [
        (-5,),
        (15_000,),
    ]


def test_small_export_does_not_shuffle_snapshots(spark, tmp_path):
    snapshots_path = tmp_path / "snapshots"
    merged_path = tmp_path / "merged"
    write_table(make_snapshots_df(spark, N_STORED_ROWS, day(2)), snapshots_path)
    merge_export_into_snapshots(spark, snapshots_path, snapshots_path, merged_path)
    export_path = write_rows(
        tmp_path / "export.parquet", SNAPSHOTS_SCHEMA, SMALL_SNAPSHOT_BATCH
    )
    with metered(spark, tmp_path / "log") as metrics:
        result = merge_export_into_snapshots(
            spark, export_path, snapshots_path, merged_path
        ).table
    assert 0 < metrics.shuffled_rows < 100
    assert (
        result.where("orders_30d = 1").count() == 3
        and result.count() == N_STORED_ROWS + 1
    )


def test_small_refresh_shuffles_few_rows_and_expired_purchases_are_not_stored(
    spark, tmp_path
):
    history = spark.range(2 * N_STORED_ROWS).selectExpr(
        "id DIV 2 AS user_id",
        f"timestamp_seconds({BASE_TIME.timestamp():.0f} - id % 2 * 91 * 86400) AS event_ts",
        "1L AS is_purchase",
        "1D AS order_value",
    )
    feature_table = IncrementalFeatures(spark, tmp_path / "features")
    feature_table.load(history, LoadId("history"))
    assert feature_table.purchases.read().count() == N_STORED_ROWS
    with metered(spark, tmp_path / "log") as metrics:
        feature_table.load(
            table(spark, EVENTS_SCHEMA, [(n, day(1), 0, None) for n in (-5, 5)]),
            LoadId("new"),
        )
    assert 0 < metrics.shuffled_rows < 1000
    changed_df = feature_table.read().where("action <> 'kept'")
    assert rows_of(changed_df, "user_id", "n_events_total", "num_orders_7d") == [
        (-5, 1, 0),
        (5, 3, 1),
    ]


def test_refresh_scans_events_twice_even_with_hot_key(spark, skewed_dir, tmp_path):
    events_df = read_events(spark, f"{skewed_dir}/activity_log.parquet")
    feature_table = IncrementalFeatures(spark, tmp_path / "features")
    for batch_id in (0, 1):
        with metered(spark, tmp_path / f"log{batch_id}") as metrics:
            feature_table.load(
                events_df.where(f"pmod(hash(event_ts), 2) = {batch_id}"),
                LoadId("feed", batch_id),
            )
        assert metrics.scans_of("activity_log.parquet") == 2
    actual_df = feature_table.read().drop("action")
    assert_tables_equal(
        actual_df, labelled_users(events_df, n=1).select(*actual_df.columns)
    )


def test_small_event_batch_does_not_shuffle_label_table(spark, tmp_path):
    def make_batch(anchors, event_rows):
        return table(spark, EVENTS_SCHEMA, event_rows).unionByName(
            anchors, allowMissingColumns=True
        )

    as_of_ts = when(col("id") == 7, lit(day(-25))).otherwise(lit(BASE_TIME))
    anchors = spark.range(N_STORED_ROWS).select(
        col("id").alias("user_id"), as_of_ts.alias("as_of_ts")
    )
    label_table = ChurnLabels(spark, tmp_path / "labels")
    for batch_id in (0, 1):
        batch_anchors = anchors.where(col("user_id") % 2 == batch_id)
        label_table.load(
            make_batch(batch_anchors, [(1, day(1), 0, None)]), LoadId("feed", batch_id)
        )
    with metered(spark, tmp_path / "log") as metrics:
        label_table.load(
            make_batch(anchors.limit(0), [(5, day(5), 1, 9.0)]), LoadId("feed", 2)
        )
    assert 0 < metrics.shuffled_rows < 200
    assert rows_of(label_table.read(), "user_id", "label") == [(5, 0), (7, 1)]


def test_snapshot_corrections_rewrite_only_affected_rows(spark, tmp_path):
    snapshots_path = tmp_path / "snapshots"
    merged_path = tmp_path / "merged"
    rows = [(user, day(user % 200), 0.0, 0.0, None) for user in range(N_STORED_ROWS)]
    export_path = write_rows(
        tmp_path / "export.parquet", SNAPSHOTS_SCHEMA, SMALL_SNAPSHOT_BATCH
    )
    merge_export_into_snapshots(
        spark,
        export_path,
        write_rows(snapshots_path, SNAPSHOTS_SCHEMA, rows),
        merged_path,
    )
    corrected_rows = [
        (1, day(1), 7.0, 0.0, None),
        (5, day(2), 0.0, 0.0, None),
        (6, None, 0, 0, None),
    ]
    write_rows(snapshots_path, SNAPSHOTS_SCHEMA, [*corrected_rows, *rows[2:]])
    with metered(spark, tmp_path / "log") as metrics:
        result = merge_export_into_snapshots(
            spark, export_path, snapshots_path, merged_path
        )
    assert metrics.written_rows < 1000 and metrics.shuffled_rows < N_STORED_ROWS / 4
    assert metrics.scans_of("export.parquet") == 0
    assert result.report == {"n_untimed_export_rows": 0, "n_untimed_snapshot_rows": 1}
    actual_rows = rows_of(
        result.table.where("user_id IN (0, 1, 5)"), "user_id", "orders_30d", "action"
    )
    assert actual_rows == [(1, 7, "kept"), (5, 0, "kept"), (5, 1, "updated")]
