"""Tests for the serving table and for incremental reruns of ``serve_features_from_log``."""

import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from lapsewise.errors import InputError
from lapsewise.operators.feature_view import get_latest_snapshots
from lapsewise.plans.backfill import MonthlySnapshots
from lapsewise.plans.serving import ServingTable, serve_features_from_log
from lapsewise.queries.feature_store_sql import (
    MONTHLY_FEATURE_BACKFILL,
    SERVE_FEATURES_FROM_LOG,
)
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import VersionedTable
from tests.comparison import assert_tables_equal, run_sql
from tests.stops import stopped_at
from tests.tables import (
    ANCHORS_SCHEMA,
    EVENTS_SCHEMA,
    MICROSECOND,
    BASE_TIME,
    SNAPSHOTS_SCHEMA,
    day,
    rows_of,
    table,
    write_rows,
)

LATEST_SNAPSHOTS_SQL = f"""
    SELECT * FROM ({MONTHLY_FEATURE_BACKFILL})
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY user_id)"""
# Four month starts fall within the 90 days after this timestamp.
END_OF_JANUARY = datetime(2025, 1, 31, 12, tzinfo=UTC)


def snapshots(spark, *rows):
    return table(
        spark,
        SNAPSHOTS_SCHEMA,
        [(user_id, day(offset), n, None, None) for user_id, offset, n in rows],
    )


class ServingScenario:
    """Holds 18 months of synthetic events and entity rows, plus the job's output directory."""

    def __init__(self, spark, folder):
        rng = random.Random(3)
        self.spark = spark
        self.data = folder
        self.out = folder / "out"
        self.events = [
            (
                rng.randrange(60),
                day(rng.uniform(0, 540)),
                rng.randrange(2),
                rng.randrange(99),
            )
            for _ in range(900)
        ]
        self.anchors = [
            (rng.randrange(60), day(rng.uniform(0, 560))) for _ in range(500)
        ]
        self.anchors += [(100, day(330)), (100, day(470)), (100, None)]

    def run(self) -> dict:
        log_path = write_rows(
            self.data / "activity_log.parquet", EVENTS_SCHEMA, self.events
        )
        anchors_path = write_rows(
            self.data / "entity_anchors.parquet", ANCHORS_SCHEMA, self.anchors
        )
        result = serve_features_from_log(self.spark, log_path, anchors_path, self.out)
        assert_tables_equal(result.table, run_sql(SERVE_FEATURES_FROM_LOG, self.data))
        for table_name, sql in (
            ("snapshots", MONTHLY_FEATURE_BACKFILL),
            ("serving", LATEST_SNAPSHOTS_SQL),
        ):
            stored_df = read_table(self.spark, self.out / table_name).drop("month")
            assert_tables_equal(stored_df, run_sql(sql, self.data))
        return result.report

    def files(self, table_name: str) -> set:
        return set(self.out.glob(f"{table_name}/*/*.parquet"))


@pytest.fixture
def shop(spark, tmp_path):
    scenario = ServingScenario(spark, tmp_path)
    assert len(scenario.run()["months_written"]) == 17
    return scenario


def test_lookup_distinguishes_served_expired_and_unknown_users(spark, tmp_path):
    serving_table = ServingTable(spark, tmp_path)
    entities_df = table(
        spark, "user_id long, status long", [(n, 0) for n in (1, 1, 2, 3, None)]
    )
    with pytest.raises(InputError, match="no table"):
        serving_table.look_up(entities_df, BASE_TIME)
    serving_table.materialize(snapshots(spark, (1, 1, 4.0), (1, 0, 9.0), (2, 0, 5.0)))
    columns = "user_id", "snapshot_ts", "orders_30d", "status"
    assert rows_of(serving_table.look_up(entities_df, day(91)), *columns) == [
        (1, day(1), 4, "served"),
        (1, day(1), 4, "served"),
        (2, BASE_TIME, None, "expired"),
        (3, None, None, "unknown"),
        (None, None, None, "unknown"),
    ]
    assert (
        serving_table.look_up(entities_df, day(91) + MICROSECOND)
        .where("status = 'served'")
        .isEmpty()
    )


def test_catch_up_resumes_from_last_committed_watermark(spark, tmp_path):
    def catch_up(rows, end_ts, **options):
        changes_df = ServingTable(spark, tmp_path).catch_up(
            snapshots(spark, *rows), end_ts, **options
        )
        return rows_of(changes_df, "user_id", "event_ts", "previous_ts")

    snapshot_rows = [(1, 1, 1.0), (1, 7, 1.0), (2, 30, 1.0)]
    assert catch_up(snapshot_rows, day(5).replace(tzinfo=None)) == [(1, day(1), None)]
    snapshot_rows.append((3, 4, 1.0))
    with stopped_at("_versions"):
        catch_up(snapshot_rows, day(20))
    assert catch_up(snapshot_rows, day(10)) == [(1, day(7), day(1))]
    assert catch_up(snapshot_rows, day(2)) == catch_up(snapshot_rows, day(10)) == []
    assert catch_up(snapshot_rows, day(10), late_days=6) == [(3, day(4), None)]


def test_restate_can_revert_users_to_older_snapshots_or_delete_them(spark, tmp_path):
    unchanged_rows = [(1, 0, 1.0), (2, 0, 1.0), (3, 1, 1.0), (6, 9, 1.0)]
    serving_table = ServingTable(spark, tmp_path)
    serving_table.restate(
        snapshots(spark, *unchanged_rows, (2, 5, 2.0), (4, 6, 1.0), (5, 7, 9.0))
    )
    corrected_df = snapshots(
        spark, *unchanged_rows, (3, 8, 1.0), (5, 7, 3.0), (7, 5, 1.0)
    )
    serving_table.restate(corrected_df, since=day(5))
    assert_tables_equal(serving_table.read(), get_latest_snapshots(corrected_df))
    latest_part = pq.read_table(max(tmp_path.glob("part-*")))
    assert sorted(latest_part["user_id"].to_pylist()) == [2, 3, 4, 5, 7]


def test_rerun_writes_only_affected_partitions_and_rows(spark, shop):
    def rerun():
        files_before = {
            name: shop.files(name)
            for name in ("snapshots", "served_features", "serving")
        }
        report = shop.run()
        new_files = {
            name: shop.files(name) - paths for name, paths in files_before.items()
        }
        for name, report_key in (
            ("snapshots", "months_written"),
            ("served_features", "months_served"),
        ):
            assert {path.parent.name[6:] for path in new_files[name]} == set(
                report[report_key]
            )
        n_serving_rows = sum(
            pq.read_metadata(path).num_rows for path in new_files["serving"]
        )
        return report["months_written"], report["months_served"], n_serving_rows

    shop.events = [*shop.events[::-1], (5, day(100), 0, 3), (5, None, 1, 3)]
    assert rerun() == ([], [], 0)
    assert VersionedTable(spark, shop.out / "serving").version == 1

    months = [f"2025-0{month}-01" for month in range(2, 8)]
    shop.events.append((100, END_OF_JANUARY, 1, None))
    assert rerun() == (months[:4], months, 1)
    shop.events.pop()
    assert rerun() == (months[:4], months, 1)

    shop.anchors = [*shop.anchors[:-1], (7, END_OF_JANUARY)]
    assert rerun() == ([], ["2025-01-01", "none"], 0)


@pytest.mark.parametrize(
    ("record", "skip"),
    [
        ("/snapshots/_finished", 1),
        ("/served_features/_finished", 1),
        ("/serving/_versions", 0),
    ],
)
def test_change_reverted_after_crash_leaves_no_stale_data(shop, record, skip):
    shop.events += [
        (100, END_OF_JANUARY, 1, 500),
        (101, day(535), 1, 1),
        (101, day(600), 0, None),
    ]
    with stopped_at(record, skip):
        shop.run()
    del shop.events[-3:]
    shop.run()


def test_purchase_exactly_at_month_start_refreshes_that_month(spark, tmp_path):
    may_start = datetime(2024, 5, 1, tzinfo=UTC)
    monthly_snapshots = MonthlySnapshots(spark, tmp_path)
    events = [(1, BASE_TIME, 1, 1.0), (2, day(70), 0, None)]
    assert monthly_snapshots.refresh(table(spark, EVENTS_SCHEMA, events)) == [
        "2024-05-01",
        "2024-06-01",
    ]
    events.append((1, may_start + MICROSECOND, 1, 1.0))
    assert monthly_snapshots.refresh(table(spark, EVENTS_SCHEMA, events)) == [
        "2024-06-01"
    ]
    events.append((1, may_start, 1, 1.0))
    assert monthly_snapshots.backfill(table(spark, EVENTS_SCHEMA, events)) == []
    assert monthly_snapshots.refresh(table(spark, EVENTS_SCHEMA, events)) == [
        "2024-05-01",
        "2024-06-01",
    ]
    assert rows_of(monthly_snapshots.table.read(["2024-05-01"]), "last_order_ts") == [
        (may_start,)
    ]


def test_partition_with_unmanaged_file_is_not_overwritten(spark, tmp_path):
    (tmp_path / "month=2024-05-01").mkdir()
    (tmp_path / "month=2024-05-01" / "notes.txt").write_text("keep")
    with pytest.raises(InputError, match="notes.txt"):
        MonthlySnapshots(spark, tmp_path).refresh(table(spark, EVENTS_SCHEMA, []))
