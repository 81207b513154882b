from datetime import date

import pytest

from lapsewise.errors import InputError
from lapsewise.operators.feature_view import (
    USER_STATS,
    conform_to_view,
    point_in_time_lookup,
)
from lapsewise.operators.labels import labelled_users
from lapsewise.plans.backfill import backfill_monthly_snapshots
from lapsewise.plans.events import read_events
from lapsewise.plans.feature_store import (
    merge_export_into_snapshots,
    repair_feature_export,
)
from lapsewise.plans.incremental import IncrementalFeatures
from lapsewise.plans.serving import ServingTable, serve_features_from_log
from lapsewise.sources import versioned
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import LoadId, VersionedTable
from tests.comparison import assert_tables_equal
from tests.stops import stopped_at
from tests.tables import (
    ANCHORS_SCHEMA,
    EVENTS_SCHEMA,
    MICROSECOND,
    NAN,
    BASE_TIME,
    SNAPSHOTS_SCHEMA,
    day,
    rows_of,
    table,
    write_rows,
)


def test_point_in_time_lookup_serves_snapshot_within_ttl(spark):
    snapshots_df = table(
        spark,
        SNAPSHOTS_SCHEMA,
        [(1, BASE_TIME, 2.0, None, None), (1, BASE_TIME, NAN, 9.0, BASE_TIME)],
    )
    lookup_times = [
        BASE_TIME - MICROSECOND,
        BASE_TIME,
        day(90),
        day(90) + MICROSECOND,
        None,
    ]
    entities_df = table(
        spark,
        f"request long, {ANCHORS_SCHEMA}",
        [(n, 1, ts) for n, ts in enumerate(lookup_times)],
    )
    actual = rows_of(
        point_in_time_lookup(entities_df, snapshots_df),
        "request",
        "orders_30d",
        "avg_order_value",
    )
    assert actual == [
        (0, None, None),
        (1, 2.0, None),
        (2, 2.0, None),
        (3, None, None),
        (4, None, None),
    ]


def test_source_must_match_feature_view_schema(spark):
    with pytest.raises(
        InputError, match="event_ts:timestamp, but its source has event_ts:bigint"
    ):
        USER_STATS.check(
            table(
                spark,
                SNAPSHOTS_SCHEMA.replace("event_ts timestamp", "event_ts long"),
                [],
            )
        )
    with pytest.raises(InputError, match="orders_30d"):
        USER_STATS.check(table(spark, SNAPSHOTS_SCHEMA, []).drop("orders_30d"))
    with pytest.raises(InputError, match="event_ts"):
        conform_to_view(table(spark, "user_id long", []))


def test_repair_casts_existing_columns_recovers_from_crash_and_is_idempotent(
    spark, tmp_path
):
    rows = [(1, "2024-04-01T09:00:00-03:00", 3, "keep"), (2, None, None, None)]
    schema = "user_id int, event_ts string, orders_30d int, note string"
    export_path = write_rows(tmp_path / "export.parquet", schema, rows)
    output_path = tmp_path / "working"
    with stopped_at("_versions", skip=1):
        repair_feature_export(spark, export_path, output_path)
    assert rows_of(read_table(spark, output_path)) == rows

    result = repair_feature_export(spark, export_path, output_path)
    assert rows_of(result.table) == [(1, BASE_TIME, 3.0, "keep"), (2, None, None, None)]
    assert list(result.report["types_before"].values()) == [
        "int",
        "string",
        "int",
        "string",
    ]
    assert list(result.report["types_after"].values()) == [
        "bigint",
        "timestamp",
        "double",
        "string",
    ]
    assert_tables_equal(
        repair_feature_export(spark, export_path, output_path).table, result.table
    )
    assert VersionedTable(spark, output_path).version == 2


def test_merge_is_idempotent_after_crash(spark, odd_dir, tmp_path):
    def run_merge():
        input_paths = (
            f"{odd_dir}/stat_exports.parquet",
            f"{odd_dir}/stat_snapshots.parquet",
        )
        return merge_export_into_snapshots(spark, *input_paths, tmp_path)

    with stopped_at("_versions", skip=1):
        run_merge()
    assert rows_of(read_table(spark, tmp_path).select("action").distinct()) == [
        ("kept",)
    ]
    first_result = run_merge()
    assert first_result.report["n_untimed_export_rows"] > 0
    assert_tables_equal(
        run_merge().table.drop("action"), first_result.table.drop("action")
    )


def test_repair_and_merge_pick_up_appended_input(spark, tmp_path):
    export_path = tmp_path / "export"
    snapshots_path = tmp_path / "snapshots"

    def write_batch(directory, name, user_ids, orders_30d):
        write_rows(
            directory / name,
            SNAPSHOTS_SCHEMA,
            [(user_id, BASE_TIME, orders_30d, None, None) for user_id in user_ids],
        )

    def run_jobs():
        repaired_df = repair_feature_export(
            spark, export_path, tmp_path / "repaired"
        ).table
        merged_df = merge_export_into_snapshots(
            spark, export_path, snapshots_path, tmp_path / "merged"
        ).table
        versions = [
            VersionedTable(spark, tmp_path / name).version
            for name in ("repaired", "merged")
        ]
        return (
            repaired_df.count(),
            rows_of(merged_df, "user_id", "orders_30d", "action"),
            versions,
        )

    write_batch(export_path, "first", [1, 2], 9.0)
    write_batch(snapshots_path, "first", [2, 3], 1.0)
    assert run_jobs()[:2] == (
        2,
        [(1, 9, "inserted"), (2, 9, "updated"), (3, 1, "kept")],
    )
    write_batch(export_path, "second", [3, 4], 8.0)
    write_batch(snapshots_path, "second", [1, 5], 2.0)
    second_run = run_jobs()
    updated_rows = [(1, 9, "updated"), (2, 9, "updated"), (3, 8, "updated")]
    assert second_run[:2] == (4, [*updated_rows, (4, 8, "inserted"), (5, 2, "kept")])
    assert run_jobs() == second_run


def test_serving_from_changed_log_removes_stale_rows(spark, tmp_path):
    anchors_path = write_rows(
        tmp_path / "anchors.parquet", ANCHORS_SCHEMA, [(1, day(40)), (2, day(40))]
    )
    for buyer_id, amount in ((1, 10.0), (2, 30.0), (None, None)):
        rows = (
            [(buyer_id, BASE_TIME, 1, amount), (3, day(35), 0, None)]
            if buyer_id
            else []
        )
        log_path = write_rows(tmp_path / "log.parquet", EVENTS_SCHEMA, rows)
        served_df = serve_features_from_log(
            spark, log_path, anchors_path, tmp_path
        ).table
        expected = [(buyer_id, amount)] if buyer_id else []
        for actual_df in (served_df.dropna(), read_table(spark, tmp_path / "serving")):
            assert rows_of(actual_df, "user_id", "avg_order_value") == expected


def test_serving_table_keeps_latest_snapshot_on_out_of_order_loads(spark, tmp_path):
    rows = [
        (1, day(1), 9.0, 9.0, BASE_TIME),
        (1, day(5), None, 5.0, None),
        (2, day(2), 2.0, 2.0, None),
    ]
    source_df = table(spark, SNAPSHOTS_SCHEMA, [*rows, (2, day(7), 7.0, 7.0, None)])
    for start, end in ((day(3), day(5)), (day(0), day(2)), (day(3), day(5))):
        ServingTable(spark, tmp_path).materialize(source_df, start, end)
    serving_table = ServingTable(spark, tmp_path)
    assert rows_of(serving_table.read()) == rows[1:]
    assert rows_of(
        serving_table.read_with_expiry(now=day(95)), "user_id", "expired"
    ) == [
        (1, False),
        (2, True),
    ]


def test_backfill_resumes_and_reruns_single_months(spark, tmp_path):
    log_path = write_rows(
        tmp_path / "log.parquet",
        EVENTS_SCHEMA,
        [(1, BASE_TIME, 1, 10.0), (2, day(100), 0, None)],
    )
    output_path = tmp_path / "snapshots"
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    with stopped_at("_finished", skip=1):
        backfill_monthly_snapshots(spark, log_path, output_path, months_per_write=1)
    resumed = backfill_monthly_snapshots(spark, log_path, output_path)
    assert resumed.report == {"months_written": [str(june)]}
    # By June the purchase is 60.5 days old, so the user still has a row but no 60-day average.
    assert rows_of(resumed.table, "orders_30d", "avg_order_value") == [
        (0, None),
        (1, 10),
    ]

    june_files = set((output_path / f"month={june}").iterdir())
    corrected_log_path = write_rows(
        tmp_path / "corrected.parquet",
        EVENTS_SCHEMA,
        [(1, BASE_TIME, 1, 30.0), (2, day(100), 0, None)],
    )
    rerun = backfill_monthly_snapshots(
        spark, corrected_log_path, output_path, months=[may]
    )
    assert rows_of(rerun.table, "orders_30d", "avg_order_value") == [(0, None), (1, 30)]
    assert set((output_path / f"month={june}").iterdir()) == june_files

    empty_log_path = write_rows(tmp_path / "nothing.parquet", EVENTS_SCHEMA, [])
    assert (
        backfill_monthly_snapshots(
            spark, empty_log_path, output_path, months=[may]
        ).table.count()
        == 1
    )
    assert (
        backfill_monthly_snapshots(
            spark, empty_log_path, tmp_path / "fresh"
        ).table.count()
        == 0
    )


def test_out_of_order_loads_with_crashes_and_replays_match_full_rebuild(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    events_df = read_events(spark, f"{odd_dir}/activity_log.parquet")

    def load_batch(batch_id):
        batch_df = events_df.where(f"pmod(hash(event_ts, order_value), 3) = {batch_id}")
        IncrementalFeatures(spark, tmp_path).load(batch_df, LoadId(f"part {batch_id}"))

    load_batch(2)
    with stopped_at("/features/_versions"):
        load_batch(0)
    for batch_id in (1, 0, 0, 2):
        load_batch(batch_id)
    store = IncrementalFeatures(spark, tmp_path)
    features_df = store.read().drop("action")
    assert_tables_equal(
        features_df, labelled_users(events_df, n=1).select(*features_df.columns)
    )
    assert (
        store.purchases.read().count()
        < events_df.where("is_purchase = 1").count() * 0.8
    )


def test_incremental_load_handles_empty_batches_duplicates_and_nulls(spark, tmp_path):
    duplicate_rows = [(1, day(-1), 1, 5.0)] * 2
    rows_with_nulls = [
        (1, day(-2), 1, None),
        (1, day(-3), None, 9.0),
        (1, None, 1, 9.0),
        (2, None, 1, 9.0),
    ]
    store = IncrementalFeatures(spark, tmp_path)
    for batch_id, rows in enumerate(
        [
            [],
            duplicate_rows + rows_with_nulls,
            [],
            [(1, BASE_TIME, 2, 9.0), *duplicate_rows],
        ]
    ):
        store.load(table(spark, EVENTS_SCHEMA, rows), LoadId("feed", batch_id))
    columns = (
        "user_id",
        "as_of_ts",
        "n_events_total",
        "num_orders_7d",
        "sum_amount_7d",
        "action",
    )
    assert rows_of(store.read(), *columns) == [(1, BASE_TIME, 7, 5, 20, "updated")]
    assert "n_arrived" not in store.read().columns
